"""Exact nearest neighbours of 64-bit codes by multi-index hashing.

A code is cut into segments, and each segment is indexed by its value. If no
segment of a code is within radius r of the query's, the code differs from the
query by at least segments * (r + 1) bits. So the search looks up ever larger
radii until the k-th best distance found lies below that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 14
_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
# Values by the number of bits set: what to flip for each radius.
_FLIPS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT_BITS + 1)]


def sign_code(vector: Column) -> Column:
    """The signs of a vector's first 64 values as bits; NULL for a NULL or
    empty vector."""
    bits = F.transform(
        F.slice(vector, 1, 64), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    )
    return F.when(F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


class _Index:
    """One table per segment: code numbers sorted by the segment's value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.tables = codes, []
        for segment in range(SEGMENTS):
            values = self._cut(codes, segment).astype(np.int64)
            starts = np.zeros((1 << SEGMENT_BITS) + 1, np.int64)
            np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS), out=starts[1:])
            self.tables.append((np.argsort(values, kind="stable"), starts))

    @staticmethod
    def _cut(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * SEGMENT_BITS)) & np.uint64((1 << SEGMENT_BITS) - 1)

    def search(self, query: np.uint64, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the k nearest codes, equal distances by
        id."""
        seen = np.zeros(len(self.codes), dtype=bool)
        best, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, flips in enumerate(_FLIPS):
            found = []
            for segment, (order, starts) in enumerate(self.tables):
                values = (self._cut(query, segment) ^ flips).astype(np.int64)
                low, count = starts[values], starts[values + 1] - starts[values]
                low, count = low[count > 0], count[count > 0]
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                found.append(order[at])
            new = np.concatenate(found)
            new = np.unique(new[~seen[new]])
            seen[new] = True
            best = np.concatenate([best, new])
            distance = np.concatenate([distance, np.bitwise_count(self.codes[new] ^ query).astype(np.int64)])
            top = np.lexsort((ids[best], distance))[:k]
            best, distance = best[top], distance[top]
            if len(best) == k and distance[-1] < SEGMENTS * (radius + 1) or seen.all():
                break
        return best, distance


def _search_block(k: int):
    def run(codes: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], []]
        if codes.num_rows and queries.num_rows:
            ids = codes.column("id").to_numpy()
            index = _Index(codes.column("code").to_numpy().view(np.uint64))
            for query, code in zip(queries.column("id").to_pylist(), queries.column("code").to_numpy().view(np.uint64), strict=True):
                best, distance = index.search(code, ids, k)
                for column, values in zip(columns, (np.full(len(best), query), ids[best], distance), strict=True):
                    column.append(values)
        joined = [np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in columns]
        return pa.table(dict(zip(("query_id", "id", "distance"), joined, strict=True)))

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by
    Hamming distance. Both have the columns ``id`` and ``code`` (long).

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``; of equal
    distances the smaller id comes first. A query that is itself among the
    codes finds itself. Codes are indexed in blocks and every block answers
    every query, so the work of a task is bounded and at most ``k`` rows of a
    block leave it.

    Rows without id or code neither ask nor answer. Rows that repeat an id
    each take a rank. With fewer than ``k`` codes all are returned.
    """
    held = "id is not null and code is not null"
    codes = codes.select(F.col("id").cast("long"), "code").where(held)
    queries = queries.select(F.col("id").cast("long"), "code").where(held)
    blocks = -(-codes.count() // BLOCK_CODES) or 1
    chunks = -(-queries.count() // BLOCK_QUERIES) or 1
    place = F.xxhash64("id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    one = codes.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("chunk", every(chunks))
    other = queries.withColumn("chunk", F.pmod(place, F.lit(chunks)).cast("int")).withColumn("block", every(blocks))
    found = (
        one.groupBy("block", "chunk")
        .cogroup(other.groupBy("block", "chunk"))
        .applyInArrow(_search_block(k), "query_id long, id long, distance long")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance"))
    )
