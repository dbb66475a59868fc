"""Near-duplicate documents by MinHash banding and Bayesian verification.

Candidates are texts whose signatures agree in a whole band. Their signatures
are then compared batch by batch; a pair is dropped as soon as the posterior
probability of its being similar enough falls below a chosen miss
probability. The rest is decided on the full shingle sets.

A group of thousands of similar texts would give millions of pairs, so pairs
are never listed within a bucket. The text that shares most buckets leads
each of its buckets, and others are compared with their leaders. Only texts
that are unlike a leader meet the leader's other candidates, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import connected_components
from ledgerline.llm.words import blocks, mix, runs, word_hashes

HASHES, BANDS, BATCH = 128, 32, 32
ROWS = HASHES // BANDS
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
# Texts of a group compared at once by one task.
BLOCK = 512
FILTER_BITS = 1 << 22


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """After each batch of hashes, the fewest matches with which the
    similarity still reaches ``threshold`` with probability ``miss``, given a
    uniform prior. That posterior is a binomial sum."""
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, matches = 0.0, -1
        while total < miss:
            matches += 1
            total += comb(n + 1, matches) * threshold**matches * (1 - threshold) ** (n + 1 - matches)
        out.append(matches)
    return out


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    for first, last in blocks(texts):
        hashes, bounds = word_hashes(texts.slice(first, last - first))
        shingles, owner = runs(hashes, bounds, words)
        cuts = np.searchsorted(owner, np.arange(last - first + 1))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(shingles[start:end])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (size < 1 << 16 or last == first):
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for k in range(HASHES):
            out[first:last, k] = np.minimum.reduceat((values * _FACTORS[k]) >> np.uint64(32), starts)
        first = last
    return out


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _describe(words: int):
    """Per text: the number of shingles, a key of the set, its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            full = [s for s in sets if len(s)]
            made = signatures(full).astype(np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(31) + made[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            held = np.array([len(s) > 0 for s in sets], dtype=bool)
            ends = np.concatenate([[0], np.cumsum(held) * BANDS]).astype(np.int32)
            set_keys = np.zeros(len(sets), np.int64)
            set_keys[held] = [_set_key(s) for s in full]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_keys, mask=~held),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_set_key(s): s for s in shingle_sets(batch.column("text"), words) if len(s)}
            full = list(sets.values())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(sets), pa.int64()),
                    pa.array([row.tobytes() for row in signatures(full)], pa.binary()),
                    pa.array([s.tobytes() for s in full], pa.binary()),
                ],
                ["set_key", "signature", "shingles"],
            )

    return run


class _Texts:
    """Signatures and shingle sets of some texts, ready to be compared."""

    def __init__(self, signature: pa.Array, shingles: pa.Array) -> None:
        self.signature = np.array([np.frombuffer(s, np.uint32) for s in signature.to_pylist()]).reshape(-1, HASHES)
        self.sets = [np.frombuffer(s, np.uint64) for s in shingles.to_pylist()]
        self.sizes = np.array([len(s) for s in self.sets], dtype=np.int64)

    def alike(self, one: int, others: _Texts, which: np.ndarray, threshold: float, fewest: list[int]) -> np.ndarray:
        """Of ``which`` texts of ``others``, those similar to text ``one``."""
        a, b = self.sizes[one], others.sizes[which]
        which = which[np.minimum(a, b) >= threshold * np.maximum(a, b) - 1e-9]
        matches = np.zeros(len(which), np.int64)
        for batch, least in enumerate(fewest):
            span = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (others.signature[which, span] == self.signature[one, span]).sum(axis=1)
            which, matches = which[matches >= least], matches[matches >= least]
        if not len(which):
            return which
        mine = self.sets[one]
        theirs = np.concatenate([others.sets[i] for i in which])
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        sizes = others.sizes[which]
        common = np.add.reduceat((mine[at] == theirs).astype(np.int64), np.cumsum(sizes) - sizes)
        # Whole numbers, so that a similarity of exactly the threshold counts.
        return which[100 * common >= round(100 * threshold) * (a + sizes - common)]


def _compare_pairs(threshold: float, fewest: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones = _Texts(batch.column("signature"), batch.column("shingles"))
            others = _Texts(batch.column("leader_signature"), batch.column("leader_shingles"))
            linked = [len(ones.alike(i, others, np.array([i]), threshold, fewest)) > 0 for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("set_key"), pa.array(linked, pa.bool_())],
                ["leader", "set_key", "linked"],
            )

    return run


def _compare_blocks(threshold: float, fewest: list[int]):
    """Links of texts unlike their leader with a block of its candidates. Of
    the links found only those are returned that join texts not yet joined."""

    def run(members: pa.Table, unlike: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if members.num_rows and unlike.num_rows:
            ones = _Texts(unlike.column("signature"), unlike.column("shingles"))
            others = _Texts(members.column("signature"), members.column("shingles"))
            keys = members.column("set_key").to_numpy()
            # Members like the leader are joined through it already.
            linked = members.column("linked").to_numpy()
            root: dict[int, int] = {}

            def top(node: int) -> int:
                while root.get(node, node) != node:
                    root[node] = root.get(root[node], root[node])
                    node = root[node]
                return node

            leader = unlike.column("leader")[0].as_py()
            root.update({int(k): leader for k in keys[linked]})
            for i, key in enumerate(unlike.column("set_key").to_pylist()):
                rest = np.flatnonzero(linked | (keys > key))
                for j in ones.alike(i, others, rest, threshold, fewest):
                    a, b = top(key), top(int(keys[j]))
                    if a != b:
                        root[a] = b
                        found.append((key, int(keys[j])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is probably among ``ids``. The ids are kept as a table of
    FILTER_BITS bits, which is 65,536 rows at most however many ids there are,
    so it can be broadcast and spares most texts the next steps."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = (
        ids.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("_cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("_bits"))
    )
    return (
        rows.withColumn("_slot", slot)
        .withColumn("_cell", F.shiftright("_slot", 6))
        .join(F.broadcast(bits), "_cell")
        .where("(_bits & shiftleft(1L, int(_slot % 64))) <> 0")
        .drop("_slot", "_cell", "_bits")
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-7,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``threshold`` (in whole hundredths), directly or through others.

    A shingle is ``words`` neighbouring words, cut at ASCII white space, A-Z
    as a-z; a text with fewer words is one shingle. Returns per row the id,
    ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (whether it is that document).

    Texts without words, NULL included, are linked with nothing. Rows that
    repeat an id are compared like others; with equal ids more than one row of
    a group can be kept. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = rows.mapInArrow(
        _describe(words), "id long, n_shingles long, set_key long, bands array<long>"
    ).checkpoint()
    sets = described.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"))
    buckets = (
        described.where("set_key is not null")
        .select("set_key", F.explode("bands").alias("band"))
        .distinct()
    )
    crowded = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(crowded, "band").checkpoint()
    known = members.groupBy("set_key").agg(F.sum("n").alias("met"))
    leaders = (
        members.join(known, "set_key")
        .groupBy("band")
        .agg(F.max(F.struct("met", "set_key")).alias("top"))
        .select("band", F.col("top.set_key").alias("leader"))
    )
    pairs = members.join(leaders, "band").where("leader <> set_key").select("leader", "set_key").distinct().checkpoint()

    involved = pairs.select("set_key").union(pairs.select("leader")).distinct()
    full = (
        _likely_rows(rows, sets.join(involved, "set_key").select("id"))
        .mapInArrow(_full_sets(words), "set_key long, signature binary, shingles binary")
        .join(involved, "set_key", "left_semi")
        .dropDuplicates(["set_key"])
        .checkpoint()
    )
    fewest = fewest_matches(threshold, miss)
    as_leader = full.toDF("leader", "leader_signature", "leader_shingles")
    compared = (
        pairs.join(full, "set_key")
        .join(as_leader, "leader")
        .mapInArrow(_compare_pairs(threshold, fewest), "leader long, set_key long, linked boolean")
        .checkpoint()
    )

    groups = (
        compared.groupBy("leader")
        .agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("linked")).alias("unlike"))
        .where("all > 1 and unlike > 0")
        .select(
            "leader",
            F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
            F.ceil(F.col("unlike") / BLOCK).cast("int").alias("chunks"),
        )
    )
    open_ = compared.join(groups, "leader").join(full, "set_key")
    place = F.xxhash64("set_key")
    one_side = open_.withColumn("block", F.pmod(place, "blocks").cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    other_side = (
        open_.where(~F.col("linked"))
        .withColumn("chunk", F.pmod(place, "chunks").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    columns = ["leader", "block", "chunk", "set_key", "linked", "signature", "shingles"]
    cell = ["leader", "block", "chunk"]
    more = (
        one_side.select(*columns)
        .groupBy(*cell)
        .cogroup(other_side.select(*columns).toDF(*columns).groupBy(*cell))
        .applyInArrow(_compare_blocks(threshold, fewest), "a long, b long")
    )
    links = compared.where("linked").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).union(more)
    components = connected_components(links)
    grouped = (
        sets.join(components, F.col("set_key") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "set_key"))
        .select("set_key", "id", "component")
    )
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_key", "component_id")
    return (
        described.drop("bands")
        .join(named, "set_key", "left")
        .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
