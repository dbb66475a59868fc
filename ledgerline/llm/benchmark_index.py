"""Finding benchmark passages in a corpus with a positional inverted index.

The index is a table with one row per document: its words sorted by term, each
with its position. It is stored once and read for every search. A passage is
looked up from its rarest words: their postings, moved back by the word's place
in the passage, are the only places where the passage can stand, and the other
words' postings must agree there, exactly for phrases and within a few words
for nearby matches. As all postings of a document are stored together, no list
of a frequent word gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC, blocks, ranges, word_hashes
from ledgerline.session import fresh_path

# Test items looked up at once. A larger benchmark is searched in more steps,
# so what each task holds stays bounded.
ITEM_BYTES = 16 << 20
# Postings a task searches at once; a longer document is searched whole.
POSTINGS = 1 << 18


@dataclass
class _Items:
    """Test items as one array of word hashes, with the places to look from."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray  # distinct words, sorted
    anchor_terms: np.ndarray | None = None  # the word of each anchor, sorted
    anchor_item: np.ndarray | None = None
    anchor_offset: np.ndarray | None = None

    def choose_anchors(self, counts: np.ndarray, window: int) -> None:
        """From every window the word that the corpus has least often."""
        rarity = counts[np.searchsorted(self.terms, self.words)]
        chosen = set()
        for item, (start, end) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True)):
            for first in range(start, max(end - window, start) + (end > start)):
                place = first + int(np.argmin(rarity[first : min(first + window, end)]))
                chosen.add((item, place - start))
        item, offset = np.array(sorted(chosen), dtype=np.int64).reshape(-1, 2).T
        terms = self.words[self.bounds[item] + offset]
        order = np.argsort(terms, kind="stable")
        self.anchor_terms, self.anchor_item, self.anchor_offset = terms[order], item[order], offset[order]


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers starts[i] .. starts[i] + counts[i] - 1 for every i in turn,
    and the i each belongs to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner], owner


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and their positions, sorted by word, then position."""
    for batch in batches:
        texts, sizes = batch.column("text"), [np.zeros(1, np.int64)]
        terms, positions = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, last in blocks(texts):
            words, bounds = word_hashes(texts.slice(first, last - first), ALPHANUMERIC)
            size = np.diff(bounds)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((words, owner))
            sizes.append(size)
            terms.append(words[order])
            positions.append(order - bounds[:-1][owner])
        ends = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms).view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(positions).astype(np.int32))),
            ],
            ["id", "terms", "positions"],
        )


def index_words(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the positional index of all documents to ``path``, which must be
    new and on shared storage, and return it: ``id``, ``terms`` (hashed words,
    sorted) and ``positions`` (of the same words, from 0). A text without
    words, NULL included, has empty lists."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    rows.mapInArrow(_post, f"id {kind}, terms array<long>, positions array<int>").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _lists(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The postings of some neighbouring documents at a time: the number of the
    first one, terms, places (positions counted through these documents) and
    the place at which each document begins."""
    offsets = batch.column("terms").offsets.to_numpy().astype(np.int64)
    terms = batch.column("terms").values.to_numpy().view(np.uint64)
    moved = batch.column("positions").offsets.to_numpy().astype(np.int64)
    positions = batch.column("positions").values.to_numpy()
    for first, last in ranges(offsets, POSTINGS):
        bounds = offsets[first : last + 1] - offsets[first]
        places = positions[moved[first] : moved[last]] + np.repeat(bounds[:-1], np.diff(bounds))
        yield first, terms[offsets[first] : offsets[last]], places, bounds


def _by_place(terms: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The term posted at every place."""
    out = np.empty_like(terms)
    out[places] = terms
    return out


def _count_terms(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in batches:
            words = batch.column("terms").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            counts += np.bincount(at[terms[at] == words], minlength=len(terms))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    return run


def _postings_of(wanted: np.ndarray, terms: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every posting of a word in the sorted array ``wanted``: where it
    stands there, once for each equal one, and the place posted."""
    low = np.searchsorted(wanted, terms, "left")
    count = np.searchsorted(wanted, terms, "right") - low
    met = np.flatnonzero(count)
    which, owner = _spread(low[met], count[met])
    return which, places[met][owner]


def _find(
    items: _Items, terms: np.ndarray, places: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (first and last word, inclusive) and item numbers of all windows
    that occur in the documents with these postings."""
    anchor, posted = _postings_of(items.anchor_terms, terms, places)
    words = _by_place(terms, places)
    # Where the whole item would begin; each place once.
    item = items.anchor_item[anchor]
    begin = posted - items.anchor_offset[anchor]
    document = np.searchsorted(bounds, posted, "right") - 1
    place = np.unique(np.stack([document, item, begin]), axis=1)
    document, item, begin = place
    if not len(item):
        return item, item, item
    # The part of the item that lies within the document.
    length = np.diff(items.bounds)[item]
    skip = np.maximum(bounds[document] - begin, 0)
    size = np.maximum(np.minimum(begin + length, bounds[document + 1]) - begin - skip, 0)
    at, owner = _spread(begin + skip, size)
    in_item = at - begin[owner] + items.bounds[item[owner]]
    same = words[at] == items.words[in_item]
    # Length of the run of agreeing words that ends at each word.
    index = np.arange(len(same))
    fresh = np.concatenate([[True], owner[1:] != owner[:-1]])
    stop = np.maximum.accumulate(np.where(~same, index, np.where(fresh, index - 1, -1)))
    need = np.minimum(length, window)[owner]
    full = np.flatnonzero(index - stop >= need)
    return at[full] - need[full] + 1, at[full], item[owner[full]]


def _near(items: _Items, counts: np.ndarray, window: int, slack: int):
    """Add to each document's list the items of which all words of a window
    stand within ``slack`` words of their place, seen from the rarest one."""
    rarity = counts[np.searchsorted(items.terms, items.words)]
    spans = []
    for number, (start, end) in enumerate(zip(items.bounds[:-1], items.bounds[1:], strict=True)):
        for first in range(start, max(end - window, start) + (end > start)):
            size = min(window, end - first)
            spans.append((number, first, size, int(np.argmin(rarity[first : first + size]))))
    item, first, size, rarest = np.array(spans, dtype=np.int64).reshape(-1, 4).T
    order = np.argsort(items.words[first + rarest], kind="stable")
    item, first, size, rarest = item[order], first[order], size[order], rarest[order]
    anchors = items.words[first + rarest]

    def search(terms: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        span, posted = _postings_of(anchors, terms, places)
        words = _by_place(terms, places)
        begin = posted - rarest[span]
        document = np.searchsorted(bounds, posted, "right") - 1
        for place in range(window):
            open_ = place < size[span]
            wanted = items.words[np.minimum(first[span] + place, len(items.words) - 1)]
            met = ~open_
            for shift in range(-slack, slack + 1):
                at = begin + place + shift
                inside = (at >= bounds[document]) & (at < bounds[document + 1])
                met |= inside & (words[np.clip(at, 0, len(words) - 1)] == wanted)
            span, begin, document = span[met], begin[met], document[met]
        return np.unique(np.stack([document, item[span]]), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("items").to_pylist()
            for start, terms, places, bounds in _lists(batch):
                if len(terms) and len(anchors):
                    for d, i in search(terms, places, bounds).T.tolist():
                        found[start + d].append(items.ids[i])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "terms", "positions")), pa.array(found, pa.list_(pa.string()))],
                ["id", "terms", "positions", "items"],
            )

    return run


def _mark(items: _Items, window: int, last_step: bool):
    """Add the hit stretches and the items found to each document's lists. The
    last step lets the postings go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, found = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for first, terms, places, bounds in _lists(batch):
                start, end, item = _find(items, terms, places, bounds, window)
                document = np.searchsorted(bounds, start, "right") - 1
                for d, i in np.unique(np.stack([document, item]), axis=1).T.tolist():
                    found[first + d].append(items.ids[i])
                change = np.zeros(len(terms) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, end + 1, -1)
                covered = np.cumsum(change[:-1]) > 0
                edge = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
                opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                # A stretch may run over the end of a text into the next one.
                for a, b in zip(opens.tolist(), closes.tolist(), strict=True):
                    d = int(np.searchsorted(bounds, a, "right")) - 1
                    while a < b:
                        stop = min(b, int(bounds[d + 1]))
                        if stop > a:
                            hits[first + d].append([a - int(bounds[d]), stop - int(bounds[d])])
                        a, d = max(stop, a), d + 1
            postings = [batch.column(c) for c in ("terms", "positions")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    *(pa.nulls(len(p), p.type) if last_step else p for p in postings),
                    batch.column("n_words"),
                    pa.array(hits, pa.list_(pa.list_(pa.int64()))),
                    pa.array(found, pa.list_(pa.string())),
                ],
                ["id", "terms", "positions", "n_words", "hits", "items"],
            )

    return run


def _read_items(benchmark: DataFrame, part: int, parts: int) -> _Items:
    own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
    texts = own.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
    words, bounds = word_hashes(texts, ALPHANUMERIC)
    return _Items(np.array(own.column("id").to_pylist(), dtype=object), words, bounds, np.unique(words))


def _searches(index: DataFrame, items: DataFrame) -> Iterator[tuple[_Items, np.ndarray, bool]]:
    """The benchmark in blocks of bounded size: items, how often the corpus has
    each of their words, and whether the block is the last."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // ITEM_BYTES) or 1
    for part in range(parts):
        block = _read_items(items, part, parts)
        counts = np.ones(len(block.terms), np.int64)
        if len(block.terms):
            for term, n in index.select("terms").mapInArrow(_count_terms(block.terms), "term long, n long").groupBy("term").sum("n").collect():
                counts[term] += n
        yield block, counts, part == parts - 1


def find_nearby_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Per document, the ``items`` of a benchmark that it holds nearly word for
    word: every word of a window stands at most ``slack`` words from its place,
    counted from the window's rarest word. Words may be swapped or a few put in
    between, and one word may stand for two equal ones of the window; without
    ``slack`` only exact phrases are found.

    Windows, words, NULLs, empty tables and repeated ids are treated as in
    :func:`find_benchmark_passages`. Returns the id and the item ids, sorted as
    text, each once.
    """
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("id"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text")
    )
    index = index_words(documents, fresh_path(documents.sparkSession, "postings"), id_column, text_column)
    found = index.withColumn("items", F.array().cast("array<string>"))
    schema = found.schema
    for block, counts, _ in _searches(index, items):
        found = found.mapInArrow(_near(block, counts, window, slack), schema)
    listed = F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull())))
    return found.select(F.col("id").alias(id_column), listed.alias("items"))


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Per document, what it shares with the items of a benchmark.

    A window is ``window`` neighbouring words of an item, or the whole item if
    that has fewer words but not none. Words are runs of ASCII letters, digits
    and characters beyond ASCII, A-Z as a-z. Returns the id, ``n_words``,
    ``hits`` (stretches of words that lie in an occurring window, as first
    word and the word after the last; merge them before counting if the
    benchmark was searched in several steps), ``n_hit`` (words in them) and
    ``items`` (ids of the items found, as sorted text, each once).

    A NULL text has no words, as document or as item; an item without an id
    marks words but is not listed. Rows that repeat an id are separate. With an
    empty benchmark nothing is hit; without documents the result is empty.
    """
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("id"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text")
    )
    index = index_words(documents, fresh_path(documents.sparkSession, "postings"), id_column, text_column)
    found = index.select(
        "id", "terms", "positions", F.size("terms").cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    steps = 0
    for block, counts, last in _searches(index, items):
        block.choose_anchors(counts, window)
        found = found.mapInArrow(_mark(block, window, last), schema)
        steps += 1
    covered = F.when(F.lit(steps == 1), F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h[1] - h[0])).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h[0], h[1] - 1))))).cast("long")
    )
    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        "hits",
        covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))).alias("items"),
    )
