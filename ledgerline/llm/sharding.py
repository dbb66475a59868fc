"""A uniform random shuffle of all rows into shards of exact size.

How many rows each partition sends to each shard is drawn first, as a matrix
whose row and column sums are fixed. Given that matrix, every partition can
permute its rows on its own, and every shard can permute what it receives:
together these steps give each order of all rows the same chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Partitions of the communication matrix, and blocks that a shard's slots are
# numbered in. Both only bound the rows one task sorts.
PARTITIONS = 4096
BLOCKS = 512


def communication_matrix(sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard: one draw from the
    multivariate hypergeometric law for each partition, out of the room that
    earlier partitions left. Shard sizes differ by at most one row."""
    total = int(sizes.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    draws = np.random.Generator(np.random.PCG64(seed))
    matrix = np.zeros((len(sizes), shards), dtype=np.int64)
    for number, size in enumerate(sizes):
        for shard in range(shards - 1):
            others = int(room[shard + 1 :].sum())
            left = int(size - matrix[number, :shard].sum())
            matrix[number, shard] = _hypergeometric(draws, int(room[shard]), others, left)
        matrix[number, -1] = size - matrix[number, :-1].sum()
        room -= matrix[number]
    return matrix


def _hypergeometric(draws: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """numpy samples populations under 10**9 exactly. Beyond that the law is
    normal to within a rounded row, and shard sizes stay exact all the same."""
    if sample == 0 or good == 0:
        return 0
    if bad == 0:
        return sample
    if good + bad < 10**9:
        return int(draws.hypergeometric(good, bad, sample))
    share = good / (good + bad)
    spread = (sample * share * (1 - share) * (good + bad - sample) / (good + bad - 1)) ** 0.5
    return min(max(round(draws.normal(sample * share, spread)), sample - bad, 0), good, sample)


def shuffle_into_shards(
    documents: DataFrame, shards: int = 8, id_column: str = "doc_id", seed: int = 29
) -> DataFrame:
    """All rows and columns of ``documents`` with ``shard`` (0 to
    ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    Shard sizes differ by at most one row. The result is the same on every run
    as long as ids are; rows that repeat an id may swap places. Rows without
    an id are shuffled like others. An empty table gives an empty result.
    Columns of the input named like the new ones are replaced.
    """
    rows = documents.drop("shard", "slot")
    # Every column that can be hashed tells rows with the same id apart.
    hashed = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    marked = rows.withColumn("_a", F.xxhash64(F.lit(seed), *hashed))
    marked = marked.withColumn("_p", F.pmod("_a", F.lit(PARTITIONS)).cast("int"))
    return _place(marked, shards, seed).select(*[F.col(f"`{c}`") for c in rows.columns], "shard", "slot")


def _place(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    spark = rows.sparkSession
    sizes = np.zeros(PARTITIONS, dtype=np.int64)
    for number, count in rows.groupBy("_p").count().collect():
        sizes[number] = count
    matrix = communication_matrix(sizes, shards, seed)
    limits = spark.createDataFrame(
        [(n, [int(x) for x in row]) for n, row in enumerate(np.cumsum(matrix, axis=1))],
        "_p int, _limits array<long>",
    )
    local = Window.partitionBy("_p").orderBy(F.xxhash64(F.lit(seed + 1), "_a"), "_a")

    def dealt(frame: DataFrame) -> DataFrame:
        ranked = frame.withColumn("_rank", F.row_number().over(local))
        return (
            ranked.join(F.broadcast(limits), "_p")  # one row for each of PARTITIONS
            .withColumn("shard", F.size(F.filter("_limits", lambda x: x < F.col("_rank"))))
            .withColumn("_order", F.xxhash64(F.lit(seed + 2), "_a"))
            .withColumn("_block", F.pmod("_order", F.lit(BLOCKS)).cast("int"))
            .drop("_rank", "_limits")
        )

    counts = np.zeros((shards, BLOCKS), dtype=np.int64)
    for shard, block, count in dealt(rows.select("_a", "_p")).groupBy("shard", "_block").count().collect():
        counts[shard, block] = count
    first = np.cumsum(counts, axis=1) - counts
    offsets = spark.createDataFrame(
        [(s, b, int(first[s, b])) for s in range(shards) for b in range(BLOCKS)],
        "shard int, _block int, _first long",
    )
    within = Window.partitionBy("shard", "_block").orderBy("_order", "_a")
    return (
        dealt(rows)
        .withColumn("_slot", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_block"])  # shards * BLOCKS rows
        .withColumn("slot", F.col("_first") + F.col("_slot") - 1)
        .drop("_order", "_block", "_slot", "_first")
    )
