"""Scoring texts with a weighted backoff automaton over words.

The states are histories of up to two words. A state has an arc, weighted with
a log-probability, for each word kept as its successor, and a failure arc, with
a penalty, to the state of the shorter history; the last one knows every word
of the corpus by its frequency. A text is read once from left to right: each
word takes an arc of the current state or follows failure arcs until one fits.

Every word, pair and triple of the corpus counts. Up to FREQUENT tokens, each
task holds the whole automaton. The tokens of a larger corpus are dealt into
buckets by the word before them: a bucket sees all that ever stood around its
words, so it finds the arcs and penalties of its tokens by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import blocks, mix, word_hashes

END_WORD = np.uint64(0x5EED5EED5EED5EED)  # stands for the end of a text
START_WORD = np.uint64(0x57A2757A2757A275)  # before the first word
NO_WORD = np.uint64(0)  # before the start
# Tokens of a corpus whose automaton every task can hold. Of a larger corpus,
# a task holds the words that make up at least 1 / FREQUENT of it.
FREQUENT = 1 << 20
SHIFT = 21  # bits of a word's number, the start of a text included
DISCOUNT = 0.75  # taken from the count of every kept pair and triple
# Tokens a task gathers before it counts them.
HELD_TOKENS = 1 << 22
# Tokens a task gathers before it deals them, and about those of a bucket.
DEALT_TOKENS = 1 << 21
BUCKET_TOKENS = 1 << 21


def _place(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _before(values: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """The value before each token; ``first`` at the start of a text."""
    out = np.full(len(values), first)
    out[1:] = values[:-1]
    out[starts] = first
    return out


def _follow(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A history and its next word as one number, or -1 if either is -1."""
    return np.where((history >= 0) & (word >= 0), (history << SHIFT) | word, -1)


@dataclass
class Automaton:
    """Words, pairs and triples are sorted; pairs hold the numbers of two
    words, triples the number of a pair and of a word. The start of a text is
    the number after the last word. Weights and penalties are log10."""

    words: np.ndarray
    counts: np.ndarray
    word_arcs: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    triples: np.ndarray
    pair_arcs: np.ndarray
    triple_arcs: np.ndarray
    word_fail: np.ndarray
    pair_fail: np.ndarray

    @classmethod
    def of_words(cls, words: np.ndarray, counts: np.ndarray, word_arcs: np.ndarray) -> Automaton:
        codes, weights = np.zeros(0, np.int64), np.zeros(0)
        return cls(words, counts, word_arcs, codes, codes, codes, weights, weights, np.zeros(len(words) + 1), weights)

    def add_pairs(self, pairs: np.ndarray, counts: np.ndarray, texts: int) -> None:
        """States of one word: arcs to the words that followed it."""
        history, word = pairs >> SHIFT, pairs & ((1 << SHIFT) - 1)
        total = np.append(self.counts, texts)
        self.pairs, self.pair_counts = pairs, counts
        self.pair_arcs, self.word_fail = _smooth(history, counts, total, self.word_arcs[word])
        self.pair_fail = np.zeros(len(pairs))

    def add_triples(self, triples: np.ndarray, counts: np.ndarray) -> None:
        """States of two words."""
        history, word = triples >> SHIFT, triples & ((1 << SHIFT) - 1)
        shorter = _place(self.pairs, _follow(self.pairs[history] & ((1 << SHIFT) - 1), word))
        self.triples = triples
        self.triple_arcs, self.pair_fail = _smooth(history, counts, self.pair_counts, self.pair_arcs[shorter])

    def read(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token its number, the pair and the triple it completes as
        codes, and the states before it: a word and a pair, or -1."""
        word = _place(self.words, tokens)
        newer = _before(word, starts, len(self.words))
        pair_code = _follow(newer, word)
        pair = _place(self.pairs, pair_code)
        history = _before(pair, starts, -1)
        return word, newer, pair_code, pair, history, np.where(pair >= 0, _follow(history, word), -1)

    def weigh(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number and log-probability. For words without a number
        only the penalties of the failure arcs are given."""
        word, newer, _, pair, history, triple_code = self.read(tokens, starts)
        triple = _place(self.triples, triple_code)
        weight = np.where(word >= 0, _at(self.word_arcs, word), 0) + np.where(newer >= 0, self.word_fail[newer], 0)
        weight = np.where(pair >= 0, _at(self.pair_arcs, pair), weight)
        weight += np.where(history >= 0, _at(self.pair_fail, history), 0)
        return word, np.where(triple >= 0, _at(self.triple_arcs, triple), weight)


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return values[places] if len(values) else np.zeros(len(places))


def _smooth(history: np.ndarray, counts: np.ndarray, total: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arc weights by absolute discounting. What a history's arcs leave over
    goes to its failure arc, in proportion to the shorter history."""
    arcs = (counts - DISCOUNT) / total[history]
    left = 1 - np.bincount(history, arcs, len(total))
    missing = 1 - np.bincount(history, 10.0**lower, len(total))
    return np.log10(arcs), np.log10(np.maximum(left, 1e-12) / np.maximum(missing, 1e-12))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts, with the end after each text's last word."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END_WORD), bounds + np.arange(len(bounds))


def _count(automaton: Automaton | None, length: int):
    """Counts of all words, or of pairs or triples with kept parts."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            texts = batch.column("text")
            for first, last in blocks(texts):
                codes, bounds = _tokens(texts.slice(first, last - first))
                if automaton is not None:
                    codes = automaton.read(codes, bounds[:-1])[2 if length == 2 else 5]
                    codes = codes[codes >= 0]
                held.append(codes)
                if sum(map(len, held)) >= HELD_TOKENS:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    return run


def _read(automaton: Automaton):
    """Per text: tokens, those known, and their sums under both models."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column("text"), []
            for first, last in blocks(texts):
                tokens, bounds = _tokens(texts.slice(first, last - first))
                starts = bounds[:-1]
                word, path = automaton.weigh(tokens, starts)
                known = word >= 0
                base = np.where(known, np.log10(_at(automaton.counts, word) + 1.0), 0)
                sums = [np.add.reduceat(values, starts) for values in (known.astype(np.int64), base, path)]
                out.append((np.diff(bounds), *sums))
            if out:
                columns = [pa.array(np.concatenate(parts)) for parts in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("held_out"), *columns],
                    ["id", "held_out", "n_tokens", "n_known", "base", "path"],
                )

    return run


@dataclass
class Buckets:
    """Which bucket a token belongs to. A word's ``home`` is the bucket of all
    tokens after it. ``common`` words, sorted, have ``parts`` buckets from
    their home on, which share their tokens by the word before."""

    count: int
    common: np.ndarray
    homes: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, total: int, common: np.ndarray, counts: np.ndarray) -> Buckets:
        count, order = total // BUCKET_TOKENS + 1, np.argsort(common)
        parts = counts[order] * 2 // BUCKET_TOKENS + 1
        return cls(count, common[order], count + np.cumsum(parts) - parts, parts)

    def home(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's home, and its place among the common words or -1."""
        place = _place(self.common, before)
        home = (mix(before) % np.uint64(self.count)).astype(np.int64)
        return np.where(place >= 0, _at(self.homes, place), home).astype(np.int64), place

    def bucket(self, earlier: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        home, place = self.home(before)
        by = mix(np.where(before == START_WORD, word, earlier))
        parts = np.where(place >= 0, _at(self.parts, place), 1).astype(np.uint64)
        return home + (by % parts).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, list[np.ndarray]]]:
    """Neighbouring texts with about DEALT_TOKENS tokens: their rows, the place
    of each token's text among them, and each token after the two before it."""
    held: list[tuple] = []

    def stretch() -> tuple[pa.Table, np.ndarray, list[np.ndarray]]:
        rows, sizes, *words = zip(*held, strict=True)
        sizes = np.concatenate(sizes)
        return pa.Table.from_batches(rows), np.repeat(np.arange(len(sizes)), sizes), [np.concatenate(w) for w in words]

    for batch in batches:
        for first, last in blocks(batch.column("text")):
            rows = batch.slice(first, last - first)
            tokens, bounds = _tokens(rows.column("text"))
            before = _before(tokens, bounds[:-1], START_WORD)
            rows = rows.select([name for name in rows.schema.names if name != "text"])
            held.append((rows, np.diff(bounds), _before(before, bounds[:-1], NO_WORD), before, tokens))
            if sum(len(part[-1]) for part in held) >= DEALT_TOKENS:
                yield stretch()
                held = []
    if held:
        yield stretch()


def _lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def _flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All values of a column of lists."""
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column(name).chunks]
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False)


def _split(name: str, values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.ListArray]:
    """Small numbers from -1 on as their 16 low bits and the rest, which is
    mostly 0 and then takes no room when compressed."""
    values = values + 1
    return {f"{name}_low": _lists(values.astype(np.int16), bounds), f"{name}_high": _lists((values >> 16).astype(np.int8), bounds)}


def _joined(table: pa.Table, name: str) -> np.ndarray:
    low = _flat(table, f"{name}_low", np.int16).view(np.uint16)
    return (_flat(table, f"{name}_high", np.int64) << 16) + low - 1


def _deal(automaton: Automaton, buckets: Buckets):
    """One row per bucket and stretch of texts, with its tokens as lists.
    Words are given by their rank, or as -1 and by hash if the automaton has none.
    The texts themselves follow in a bucket below 0, with their tokens, those
    with a rank, and what these add to the base."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        ranks = np.argsort(np.argsort(-automaton.counts, kind="stable"))
        for count, (texts, text, words) in enumerate(_stretches(batches)):
            stretch, held_out = (task << 32) + count, texts.column("held_out").to_numpy()
            ids, number = texts.column("id").combine_chunks(), _place(automaton.words, words[2])
            ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
            known, ends = number >= 0, np.array([0, len(texts)])
            base = np.where(known, np.log10(_at(automaton.counts, number) + 1.0), 0)
            sums = [np.bincount(text, weights, len(texts)) for weights in (None, known, base)]
            whole = {"ids": ids, "held_out": held_out, "n_tokens": sums[0], "n_known": sums[1].astype(np.int64), "base": sums[2]}
            whole = {name: _lists(values, ends) for name, values in whole.items()}

            # By the word before, which then takes little room.
            bucket = buckets.bucket(*words)
            order = np.lexsort((words[1], bucket))
            found, starts = np.unique(bucket[order], return_index=True)
            bounds = np.append(starts, len(order))
            dealt = {"held_out": _lists(held_out[text[order]], bounds)} | _split("text", text[order], bounds)
            rank, first = np.where(known, _at(ranks, number), -1).astype(np.int64), np.flatnonzero(np.diff(text, prepend=-1))
            for i in (2, 1, 0):
                rare = np.flatnonzero(rank[order] < 0)
                dealt |= _split(f"word{i}", rank[order], bounds)
                dealt[f"rare{i}"] = _lists(words[i][order[rare]].view(np.int64), np.searchsorted(rare, bounds))
                rank = _before(rank, first, -1)
            kinds = {name: values.type for name, values in (whole | dealt).items()}
            for numbers, columns in ((found, dealt), (np.array([-1 - task]), whole)):
                lists = [columns.get(name, pa.nulls(len(numbers), kind)) for name, kind in kinds.items()]
                out = pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array(np.full(len(numbers), stretch)), *lists], ["bucket", "stretch", *kinds]
                )
                yield from (out.slice(at, 1) for at in range(len(out)))

    return run


def _share(known: np.ndarray, buckets: Buckets):
    """Counts that a bucket cannot take from its own tokens: of words beyond
    ``known``, and of the words after common ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, text, (_, before, word) in _stretches(batches):
            held_out = texts.column("held_out").to_numpy()[text]
            home, place = buckets.home(before)
            rare, common = np.flatnonzero(_place(known, word) < 0), np.flatnonzero((place >= 0) & ~held_out)
            at = np.concatenate([rare, common])
            history = np.concatenate([np.full(len(rare), NO_WORD), before[common]])
            keys = mix(mix(history + home[at].astype(np.uint64)) + word[at])
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            n = np.bincount(group, ~held_out[at], len(first)).astype(np.int64)
            columns = [history[first].view(np.int64), word[at][first].view(np.int64), home[at][first], n]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["history", "word", "home", "n"])

    return run


def _failure(history: np.ndarray, seen: np.ndarray, lower: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Penalty of each history's failure arc, 0 for histories never seen.
    ``lower`` is the probability of each successor after the shorter history."""
    left = DISCOUNT * np.bincount(history, seen, len(total)) / np.maximum(total, 1)
    missing = 1 - np.bincount(history, np.where(seen, lower, 0), len(total))
    return np.where(total > 0, np.log10(np.maximum(left, 1e-12) / np.maximum(missing, 1e-12)), 0)


def _weigh_bucket(automaton: Automaton, buckets: Buckets, totals: dict[str, float]):
    """What a bucket's tokens add to each text: one row per stretch of texts."""
    names = ["stretch", "ids", "held_out", "n_tokens", "text", "n_known", "base", "path"]

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        if len(table) and table.column("bucket")[0].as_py() < 0:
            none = pa.nulls(len(table), pa.list_(pa.float64()))
            text = pa.nulls(len(table), pa.list_(pa.int32()))
            return pa.table([{"text": text, "path": none}[name] if name in ("text", "path") else table.column(name) for name in names], names)
        text, train = _joined(table, "text"), ~_flat(table, "held_out", bool)

        # Numbers of words: the known ones first, then those of this bucket.
        hashes = [_flat(table, f"rare{i}", np.int64).view(np.uint64) for i in range(3)]
        after = shared.column("word").to_numpy().view(np.uint64)
        history = shared.column("history").to_numpy().view(np.uint64)
        shared_n = shared.column("n").to_numpy()
        own = np.unique(np.concatenate([*hashes, after, history, [NO_WORD]]))
        size, ranked = len(automaton.words), np.argsort(-automaton.counts, kind="stable")

        def number(values: np.ndarray) -> np.ndarray:
            place = _place(automaton.words, values)
            return np.where(place >= 0, place, size + np.searchsorted(own, values))

        words = []
        for i in range(3):
            rank = _joined(table, f"word{i}")
            word = _at(ranked, rank).astype(np.int64)
            word[rank < 0] = size + np.searchsorted(own, hashes[i])
            words.append(word)
        earlier, before, word = words
        after, single = number(after), history == NO_WORD
        counts = np.append(automaton.counts, np.zeros(len(own), np.int64))
        counts[after[single]] = shared_n[single]

        # Single words, and the words after them.
        frequency = np.where(counts > 0, counts - totals["discount"], totals["discount"] * totals["distinct"]) / max(totals["tokens"], 1)
        common = np.zeros(len(counts), bool)
        common[number(buckets.common)[np.isin(buckets.common, history)]] = True
        codes = np.concatenate([(before << 32) | word, (number(history[~single]) << 32) | after[~single]])
        codes, pair = np.unique(codes, return_inverse=True)
        n = np.bincount(pair, np.concatenate([train & ~common[before], shared_n[~single]]), len(codes))
        pair = pair[: len(word)]
        total = np.bincount(codes >> 32, n, len(counts))
        seen, follower = n > 0, frequency[codes & 0xFFFFFFFF]
        arcs = (n - DISCOUNT) / np.maximum(total[codes >> 32], 1)
        fail = _failure(codes >> 32, seen, follower, total)
        lower = np.where(seen, arcs, 10 ** fail[codes >> 32] * follower)

        # Pairs of words, and the words after them.
        inside = np.flatnonzero(earlier != size)  # NO_WORD is the first of ``own``
        histories, state = np.unique((earlier[inside] << 32) | before[inside], return_inverse=True)
        codes, where = np.unique((state << 32) | pair[inside], return_inverse=True)
        n = np.bincount(where, train[inside], len(codes))
        total = np.bincount(codes >> 32, n, len(histories))
        shorter = lower[codes & 0xFFFFFFFF]
        fail = _failure(codes >> 32, n > 0, shorter, total)[codes >> 32]
        weight = np.log10(lower)[pair]
        arcs = np.log10(np.maximum(n - DISCOUNT, DISCOUNT / 4) / np.maximum(total[codes >> 32], 1))
        weight[inside] = np.where(n > 0, arcs, fail + np.log10(shorter))[where]

        sizes = [len(lists) for chunk in table.column("held_out").chunks for lists in chunk]
        sums, bounds = [], np.cumsum([0, *sizes])
        rare = (word >= size) & (counts[word] > 0)
        base = np.where(rare, np.log10(counts + 1.0)[word], 0)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            own = text[first:last]
            found = np.flatnonzero(np.bincount(own))
            sums.append((found.astype(np.int32), *(np.bincount(own, values[first:last])[found] for values in (rare, base, weight))))
        ends = np.cumsum([0, *(len(part[0]) for part in sums)])
        found, rare, base, weight = map(np.concatenate, zip(*sums, strict=True)) if sums else np.zeros((4, 0))
        columns = [found.astype(np.int32), rare.astype(np.int64), base, weight]
        empty = [pa.nulls(len(table), table.schema.field(name).type) for name in names[1:4]]
        return pa.table([table.column("stretch"), *empty, *(_lists(values, ends) for values in columns)], names)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The texts of a stretch with the sums over all buckets."""
    whole = table.filter(pc.is_valid(table.column("ids")))
    dealt = table.filter(pc.is_null(table.column("ids")))
    ids = pa.chunked_array([chunk.flatten() for chunk in whole.column("ids").chunks])
    text, sums = _flat(dealt, "text", np.int32), []
    for name, kind in (("n_known", np.int64), ("base", float), ("path", float)):
        added = np.bincount(text, _flat(dealt, name, kind), len(ids))
        sums.append(pa.array((added if name == "path" else added + _flat(whole, name, kind)).astype(kind)))
    return pa.table(
        [ids, pa.array(_flat(whole, "held_out", bool)), pa.array(_flat(whole, "n_tokens", np.int64)), *sums],
        ["id", "held_out", "n_tokens", "n_known", "base", "path"],
    )


def _read_dealt(rows: DataFrame, automaton: Automaton, words: DataFrame, totals: dict[str, float]) -> DataFrame:
    """What ``_read`` gives, for a corpus whose automaton no task can hold."""
    kind = rows.schema["id"].dataType.simpleString()
    large = words.where((F.col("n") * 2 > BUCKET_TOKENS) & (F.col("code") != int(END_WORD.view(np.int64)))).toArrow()
    common, counts = large.column("code").to_numpy().view(np.uint64), large.column("n").to_numpy()
    if totals["texts"] * 2 > BUCKET_TOKENS:
        common, counts = np.append(common, START_WORD), np.append(counts, totals["texts"])
    buckets = Buckets.of(totals["tokens"], common, counts)

    texts = f"ids array<{kind}>, held_out array<boolean>, n_tokens array<long>"
    split = "{0}_low array<short>, {0}_high array<byte>"
    lists = ", ".join([split.format("text"), *(f"{split.format(f'word{i}')}, rare{i} array<long>" for i in (2, 1, 0))])
    dealt = rows.mapInArrow(
        _deal(automaton, buckets), f"bucket long, stretch long, {texts}, n_known array<long>, base array<double>, {lists}"
    )
    key = ["history", "word"]
    shared = (
        rows.mapInArrow(_share(automaton.words, buckets), "history long, word long, home long, n long")
        .repartition(*key)
        .groupBy(*key, "home")
        .agg(F.sum("n").alias("n"))
        .withColumn("n", F.sum("n").over(Window.partitionBy(*key)))
        .where("n > 0")
    )
    parts = [(int(home), int(home + part)) for home, count in zip(buckets.homes, buckets.parts, strict=True) for part in range(count)]
    parts = rows.sparkSession.createDataFrame(parts, "home long, part long")
    shared = shared.join(F.broadcast(parts), "home", "left").select(F.coalesce("part", "home").alias("bucket"), *key, "n")
    sums = dealt.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        _weigh_bucket(automaton, buckets, totals),
        f"stretch long, {texts}, text array<int>, n_known array<long>, base array<double>, path array<double>",
    )
    return sums.groupBy("stretch").applyInArrow(
        _add_up, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, path double"
    )


def _sorted_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All codes, sorted, and their counts."""
    found = counts.toArrow()
    codes, n = found.column("code").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(codes)
    return codes[order], n[order]


def train(texts: DataFrame) -> tuple[Automaton, DataFrame, dict[str, float]]:
    """The automaton of a ``text`` column, the counts of all its words and
    their totals: ``tokens``, ``distinct``, ``texts``, and the ``discount``
    taken from each word's count for words never seen. Beyond FREQUENT tokens
    the automaton has only the frequent words, without longer histories."""

    def counts(automaton: Automaton | None, length: int) -> DataFrame:
        return texts.mapInArrow(_count(automaton, length), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))

    words = counts(None, 1).checkpoint()
    ends = F.col("code") == int(END_WORD.astype(np.int64))
    total, distinct, once, twice, n_texts = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
        F.coalesce(F.sum(F.when(ends, F.col("n"))), F.lit(0)),
    ).first()
    discount = min(once / (once + 2 * twice), 0.95) if once else 0.5
    codes, n = _sorted_counts(words.where(F.col("n") * FREQUENT >= total))
    hashes = codes.view(np.uint64)
    order = np.argsort(hashes)
    automaton = Automaton.of_words(hashes[order], n[order], np.log10((n[order] - discount) / max(total, 1)))
    if total <= FREQUENT:
        automaton.add_pairs(*_sorted_counts(counts(automaton, 2)), n_texts)
        automaton.add_triples(*_sorted_counts(counts(automaton, 3)))
    return automaton, words, {"tokens": total, "distinct": distinct, "texts": n_texts, "discount": discount}


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", fold: int = 2, folds: int = 7) -> DataFrame:
    """Log10 probability of every text under a model of the other folds.

    A row is held out if the CRC-32 of its id, as text, leaves ``fold`` when
    divided by ``folds``; all other rows train the model. Tokens are words cut
    at ASCII white space, A-Z as a-z, and one end. Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``
    (the automaton). Both models count all unseen words as one word.

    A NULL text is empty and has only its end. A row without an id trains the
    model. Rows that repeat an id are scored separately. Without training rows
    every token is unseen; an empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
    rows = documents.select(
        F.col(id_column).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )
    automaton, words, totals = train(rows.where(~F.col("held_out")).select("text"))
    total, distinct, discount = totals["tokens"], totals["distinct"], totals["discount"]
    unseen = float(np.log10(discount * distinct / total)) if total else 0.0

    if total <= FREQUENT:
        kind = documents.schema[id_column].dataType.simpleString()
        read = rows.mapInArrow(
            _read(automaton), f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, path double"
        )
    else:
        read = _read_dealt(rows, automaton, words, totals)
        unseen = 0.0  # is in the path
    return read.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("path") + (F.col("n_tokens") - F.col("n_known")) * F.lit(unseen)).alias("score"),
    )
