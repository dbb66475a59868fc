"""Drawing the documents that look most like a target set.

Words, hashed into buckets, are counted in the corpus and in the target. The
log-ratio of both frequencies is a bucket's gain, and a document's weight is the
sum of its words' gains. Adding Gumbel noise to the weights and keeping the
highest draws without replacement in proportion to the weights.

The lowest score drawn is found without sorting the corpus: the median of the
partitions' medians, weighted by their sizes, always lies above a quarter and
below another quarter of what is left, so each step discards at least a quarter.
Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC, blocks, text_bytes
from ledgerline.operators.compare import with_position

# Left with this many rows or fewer, the search sorts them.
SORTED_ROWS = 10_000
# Longer words are left to zlib, one at a time.
_SHORT_WORD = 48


def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32: eight steps of its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALL = np.uint32(0xFFFFFFFF)


def _continue_crc(state: np.ndarray, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC states after one more word each, data[first:end]."""
    state, lengths = state.copy(), end - first
    reading = np.flatnonzero(lengths > 0)
    for step in range(_SHORT_WORD):
        if not len(reading):
            return state
        before = state[reading]
        state[reading] = _CRC[(before ^ data[first[reading] + step]) & 0xFF] ^ (before >> 8)
        reading = reading[lengths[reading] > step + 1]
    for i in reading:
        state[i] = zlib.crc32(data[first[i] + _SHORT_WORD : end[i]], int(state[i] ^ _ALL)) ^ 0xFFFFFFFF
    return state


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, the text it belongs to, and each text's
    number of words. Features are runs of 1 to ``longest`` words joined by one
    space; the bucket is their CRC-32 modulo ``buckets``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ALPHANUMERIC[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    begins = np.unique(offsets[:-1][offsets[:-1] < len(data)])  # a word also begins with its text
    starts[begins] = inside[begins]
    first = np.flatnonzero(starts)
    ends = inside[:-1] & ~inside[1:]
    ends[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    end = np.flatnonzero(ends) + 1
    data = _LOWER[data]
    bounds = np.searchsorted(first, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    state = np.full(len(first), _ALL)
    for length in range(1, min(longest, len(first)) + 1):
        if length > 1:  # every run but the last grows by a space and the next word
            state = _CRC[(state[:-1] ^ 32) & 0xFF] ^ (state[:-1] >> 8)
        state = _continue_crc(state, data, first[length - 1 :], end[length - 1 :])
        whole = owner[: len(state)] == owner[length - 1 :]
        found.append(((state ^ _ALL) % buckets)[whole].astype(np.int64))
        owners.append(owner[: len(state)][whole])
    return np.concatenate(found), np.concatenate(owners), np.diff(bounds)


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for first, last in blocks(texts):
                found, _, _ = feature_buckets(texts.slice(first, last - first), longest, buckets)
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return run


def count_features(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all rows of a one-column table of texts."""
    rows = texts.mapInArrow(_count(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log-ratio of each bucket's add-one frequencies."""
    size, total, sought = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (sought + size))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _weigh(longest: int, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column("text"), [[], [], []]
            for first, last in blocks(texts):
                found, owner, words = feature_buckets(texts.slice(first, last - first), longest, len(gains))
                features = np.bincount(owner, minlength=last - first)
                weight = np.bincount(owner, gains[found], last - first)  # exact: far below 2^53
                for column, values in zip(columns, (words, features, weight.astype(np.int64)), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in columns]],
                ["id", "n_words", "n_features", "weight"],
            )

    return run


# Highest score first; the row number makes every key unique.
_ORDER = [("score", "descending"), ("id", "ascending"), ("row", "ascending")]


def _median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        keys = pa.Table.from_batches(held)
        middle = pc.sort_indices(keys, sort_keys=_ORDER)[(keys.num_rows - 1) // 2].as_py()
        found = keys.slice(middle, 1).append_column("n", pa.array([keys.num_rows]))
        yield from found.combine_chunks().to_batches()


def _up_to(key) -> Column:
    """Whether a row comes no later than ``key`` in the order above."""
    score, name, row = F.col("score"), F.col("id"), F.col("row")
    if key.id is None:
        earlier, same = name.isNotNull(), name.isNull()
    else:
        earlier, same = F.coalesce(name < F.lit(key.id), F.lit(False)), name.eqNullSafe(F.lit(key.id))
    return (score > key.score) | ((score == key.score) & (earlier | (same & (row <= key.row))))


def find_cutoff(keys: DataFrame, count: int):
    """The last of the ``count`` first rows of ``keys`` (score, id, row), from
    the highest score down. ``keys`` must be stored and have more rows."""
    left = keys.select("score", "id", "row")
    schema = f"score long, id {left.schema['id'].dataType.simpleString()}, row long, n long"
    after = before = None
    while True:
        rows = left
        if before is not None:
            rows = rows.where(_up_to(before))
        if after is not None:
            rows = rows.where(~_up_to(after))
        medians = rows.mapInArrow(_median, schema).collect()  # one row per partition
        total = sum(m.n for m in medians)
        if total <= SORTED_ROWS:
            return rows.orderBy(F.desc("score"), F.asc_nulls_last("id"), "row").limit(count).collect()[-1]
        medians.sort(key=lambda m: (-m.score, m.id is None, m.id if m.id is not None else 0, m.row))
        passed = np.cumsum([m.n for m in medians])
        pivot = medians[int(np.searchsorted(passed, total / 2))]
        reached = rows.where(_up_to(pivot)).count()
        if reached >= count:
            before = pivot
        else:
            after, count = pivot, count - reached


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more,
    those most like the texts of ``target`` more often.

    Returns a row per document: the id, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the documents drawn from the highest score and is
    NULL for all others. The draw depends on ids and ``seed`` alone, so reruns
    agree.

    A NULL text has no words and a weight of 0. Documents without an id share
    one random number and come last among equal scores. Rows that repeat an id
    are drawn separately. Without target texts, common words count against a
    document. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(
        count_features(rows.select("text"), longest, buckets),
        count_features(target.select(F.col(text_column).cast("string").alias("text")), longest, buckets),
    )
    kind = documents.schema[id_column].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(longest, gains), f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = weighed.select("*", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row"))
    scored = scored.checkpoint()
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    within = long_enough & _up_to(find_cutoff(scored.where(long_enough), drawn)) if drawn else F.lit(False)
    first = scored.where(within).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    ranked = with_position(first, "rank").unionByName(scored.where(~within).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
