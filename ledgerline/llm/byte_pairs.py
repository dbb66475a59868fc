"""Byte-level BPE encoding and decoding by the last token of every prefix.

The encoding of a prefix of a piece is a prefix of tokens, so one token ends
it: the only one that both ends the bytes read so far and may follow the last
token of what it leaves. Storing that token for every prefix gives the whole
encoding backwards from the end, lets more bytes be appended without touching
what is known, and confines the work after an edit to its surroundings.

Tokens are stored packed, four bytes each, least significant byte first, as
data loaders read them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How texts are cut into pieces before encoding; no token spans two pieces.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A piece never holds white space after anything else, so a text may be cut there.
_CUT = regex.compile(r"(?<=\S)(?=\s)")
BLOCK_CHARACTERS = 1 << 18
# Pieces and token pairs a task remembers; it then starts anew.
REMEMBERED = 1 << 19


class _Memory(dict):
    """Results of a function by argument, forgotten when there are too many."""

    def __init__(self, function) -> None:
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self._function(key)
        return value


class BytePairs:
    """The vocabulary of a rank file: a token in base64 and its rank per line.
    Bytes are handled as characters 0 to 255, for the automaton's sake."""

    def __init__(self, ranks: bytes) -> None:
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.endings.add_word(token, (rank, len(token)))
        self.longest = max(map(len, self.ranks), default=0)
        self.endings.make_automaton()
        self._merges, self._fits = _Memory(self._merge), _Memory(self._follow)
        self.pieces = _Memory(self._encode_piece)

    def _merge(self, rank: int) -> list[tuple[int, str, str]] | None:
        """The merges that build a token: rank, first and last part after each;
        None for a token that merging never builds."""
        parts, steps = list(self.tokens[rank]), []
        while len(parts) > 1:
            options = [(self.ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.ranks]
            if not options:
                return None
            lowest, at = min(options)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((lowest, parts[0], parts[-1]))
        return steps

    def _follow(self, pair: tuple[int, int]) -> bool:
        """Whether both tokens remain when the bytes of both are merged: no
        merge across the border comes before those that build the tokens."""
        left, right = (self._merges[token] for token in pair)
        if left is None or right is None:
            return False
        end, start = self.tokens[pair[0]][-1], self.tokens[pair[1]][0]
        i = j = 0
        never = 1 << 32
        while True:
            one = left[i][0] if i < len(left) else never
            other = right[j][0] if j < len(right) else never
            across = self.ranks.get(end + start, never)
            if across < one and across <= other and across < never:  # the leftmost of equal ranks merges first
                return False
            if one == other == never:
                return True
            if one <= other:
                end, i = left[i][2], i + 1
            else:
                start, j = right[j][1], j + 1

    def last_tokens(self, piece: str, known: Sequence[int] = (-1,)) -> list[int]:
        """For each prefix of ``piece`` the last token of its encoding, -1 for
        the empty one. ``known`` holds those of a shorter prefix."""
        last = [*known, *[-1] * (len(piece) + 1 - len(known))]
        done = len(known) - 1
        fits = self._fits
        for at, (token, length) in self.endings.iter(piece, max(0, done - self.longest)):
            end = at + 1
            if end > done and last[end] < 0:
                before = last[end - length]
                if (before >= 0 and fits[before, token]) or (end == length and self._merges[token] is not None):
                    last[end] = token
        return last

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        last, out, end = self.last_tokens(data), [], len(data)
        while end:
            token = last[end]
            out.append(token.to_bytes(4, "little"))
            end -= len(self.tokens[token])
        return b"".join(reversed(out))

    def encode(self, text: str) -> bytes:
        """Packed tokens of a text."""
        out, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK_CHARACTERS)
            end = cut.start() if cut else len(text)
            out.append(b"".join(map(self.pieces.__getitem__, PIECES.findall(text, start, end))))
            start = end
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed tokens stand for."""
        return "".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).encode("latin-1")

    def encode_again(self, before: str, packed: bytes, after: str) -> bytes:
        """Packed tokens of ``after``, given those of ``before``: what both
        texts begin and end with keeps its tokens, from the nearest cuts on."""
        shared = _shared(before, after)
        heads = [m.start() for m in _CUT.finditer(before, max(0, shared - BLOCK_CHARACTERS), shared)]
        head = heads[-1] if heads and heads[-1] < shared else 0
        room = min(len(before), len(after)) - head
        tail = _shared(before[: -room - 1 : -1], after[: -room - 1 : -1])
        cut = _CUT.search(before, len(before) - tail + 1) if tail > 1 else None
        tail = len(before) - cut.start() if cut else 0
        ends = np.cumsum([len(self.tokens[token]) for token in np.frombuffer(packed, "<u4").tolist()])
        kept = int(np.searchsorted(ends, len(before[:head].encode()), "right")) if head else 0
        rest = int(np.searchsorted(ends, len(before[: len(before) - tail].encode()), "right")) if tail else len(ends)
        middle = self.encode(after[head : len(after) - tail])
        return packed[: 4 * kept] + middle + packed[4 * rest :]


def _shared(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


_LOADED: dict[int, BytePairs] = {}


def _loaded(ranks: bytes) -> BytePairs:
    """The vocabulary, built once in each Python worker."""
    key = hash(ranks)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairs(ranks)
    return _LOADED[key]


def _read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _with_column(rows: DataFrame, name: str, function, inputs: Sequence[str], ranks: bytes) -> DataFrame:
    """``rows`` with binary column ``name``, the result of ``function`` for the
    columns ``inputs`` of every row."""
    schema = rows.drop(name).withColumn(name, rows[inputs[0]].cast("binary")).schema
    kept = [c for c in rows.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(ranks)
        for batch in batches:
            columns = [batch.column(c) for c in inputs]
            # Few rows at a time, so that long texts never lie in memory together.
            for at in range(0, batch.num_rows, 64):
                part = [function(vocabulary, *(c[i].as_py() for c in columns)) for i in range(at, min(at + 64, batch.num_rows))]
                rest = batch.slice(at, 64)
                yield pa.RecordBatch.from_arrays([*[rest.column(c) for c in kept], pa.array(part, pa.binary())], [*kept, name])

    return rows.mapInArrow(run, schema)


def encode_texts(documents: DataFrame, rank_file: str, text_column: str = "text", token_column: str = "tokens") -> DataFrame:
    """``documents`` with ``token_column``: the packed tokens of each whole text.

    A NULL or empty text has no tokens. Special tokens are ordinary text. Other
    columns pass through, but a column named ``token_column`` is replaced. The
    rank file is read where the job starts and sent to the tasks.
    """
    return _with_column(
        documents, token_column, lambda v, text: v.encode(text or ""), [text_column], _read_ranks(rank_file)
    )


def decode_texts(encoded: DataFrame, rank_file: str, token_column: str = "tokens", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_column``: the bytes that the tokens stand for.
    NULL tokens give none. They are UTF-8 if the tokens are those of a text."""
    return _with_column(
        encoded, text_column, lambda v, packed: v.decode(packed or b""), [token_column], _read_ranks(rank_file)
    )


def encode_changed_texts(
    versions: DataFrame, rank_file: str, old_column: str, new_column: str, token_column: str = "tokens"
) -> DataFrame:
    """``versions`` with ``token_column`` brought from the old text's tokens to
    those of the new text. Only the surroundings of the change are encoded."""
    return _with_column(
        versions.withColumnRenamed(token_column, "_old_tokens"),
        token_column,
        lambda v, old, packed, new: v.encode_again(old or "", packed or b"", new or ""),
        [old_column, "_old_tokens", new_column],
        _read_ranks(rank_file),
    ).drop("_old_tokens")
