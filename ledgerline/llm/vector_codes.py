"""Compressing vectors to short codes: k-means on every part of a vector.

Each part of a vector carries, from round to round, its few nearest codebook
entries with a lower bound of the distance to each, and one outer bound for all
other entries. After the entries have moved, the bounds shrink by as much. An
entry whose bound still exceeds the distance to the present one is ruled out;
the distances to the rest are computed anew. Components, distances and bounds
are integers, so equal inputs give equal codes on any machine.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_path

SCALE = 4096
# Squared distances of whole vectors stay below 2^57, their roots below 2^29.
_FAR, _NO_DISTANCE = 1 << 30, np.iinfo(np.int64).max
# The bounds kept cover what all but this share of parts needed last time.
_RARE = 0.01


def _root(squares: np.ndarray) -> np.ndarray:
    """Square roots, rounded down."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return roots - (roots * roots > squares)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.square(parts - entries).sum(axis=-1)


def _nearest(parts: np.ndarray, entries: np.ndarray, held: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From all distances: the ``held`` nearest entries, bounds for all but the
    first and for the entries left out, and the smallest distance."""
    found = _distances(parts[:, None], entries[None])
    order = np.argsort(found, axis=1, kind="stable")  # of equal distances the lower index
    found = np.take_along_axis(found, order, 1)
    bounds = np.full((len(parts), held), _FAR)
    known = _root(found[:, 1 : held + 1])
    bounds[:, : known.shape[1]] = known
    return order[:, :held], bounds, found[:, 0]


def _update(
    parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, near: np.ndarray, bounds: np.ndarray, held: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries, bounds and smallest distance after the entries moved,
    and how many of the bounds each part had to look behind."""
    count = near.shape[1]
    low = np.empty((len(parts), count + 1), np.int64)
    own = _distances(parts, entries[near[:, 0]])
    low[:, 0] = _root(own)
    low[:, 1:-1] = np.maximum(bounds[:, :-1] - moves[near[:, 1:]], 0)
    low[:, -1] = np.maximum(bounds[:, -1] - moves.max(), 0)
    unsure = np.square(low[:, 1:]) <= own[:, None]
    depth = np.where(unsure, np.arange(1, count + 1), 0).max(axis=1)
    anew = unsure[:, -1]
    # Of the entries that may be as near, compare distance, then index.
    key = np.full((len(parts), count), _NO_DISTANCE)
    key[:, 0] = own * len(entries) + near[:, 0]
    for place in range(1, count):
        rows = np.flatnonzero(unsure[:, place - 1] & ~anew)
        entry = near[rows, place]
        exact = _distances(parts[rows], entries[entry])
        key[rows, place], low[rows, place] = exact * len(entries) + entry, _root(exact)
    best = key.argmin(axis=1)
    smallest = np.take_along_axis(key, best[:, None], 1)[:, 0] // len(entries)
    rank = low[:, :-1].copy()
    rank[np.arange(len(parts)), best] = -1
    order = np.argsort(rank, axis=1, kind="stable")
    near, outer = np.take_along_axis(near, order, 1), low[:, -1]
    bounds = np.column_stack([np.take_along_axis(low[:, :-1], order, 1)[:, 1:], outer])
    if held < count:  # the outer bound now covers the entries given up
        bounds = np.column_stack([bounds[:, : held - 1], bounds[:, held - 1 :].min(axis=1)])
        near = near[:, :held]
    if anew.any():
        near[anew], bounds[anew], smallest[anew] = _nearest(parts[anew], entries, held)
    return near, bounds, smallest, depth


def _matrix(batch: pa.RecordBatch, name: str, *shape: int) -> np.ndarray:
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(batch.num_rows, *shape)


def _lists(values: np.ndarray) -> pa.Array:
    flat = values.reshape(len(values), -1)
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel().astype(np.int32)))


def _assign(books: np.ndarray, moves: np.ndarray | None, held: int):
    """One assignment of all parts; ``moves`` is None the first time."""
    count, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, done = _matrix(batch, "vector", count, width), []
            if moves is not None:
                before = batch.column("near").value_lengths()[0].as_py() // count
                near, bounds = _matrix(batch, "near", count, before), _matrix(batch, "bounds", count, before)
            for part in range(count):
                if moves is None:
                    found = _nearest(vectors[:, part], books[part], held)
                    done.append((*found, np.zeros(batch.num_rows, np.int64)))
                else:
                    done.append(_update(vectors[:, part], books[part], moves[part], near[:, part], bounds[:, part], held))
            near, bounds, error, depth = (np.stack(values, axis=1) for values in zip(*done, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("label"), batch.column("vector"),
                    _lists(near), _lists(bounds), _lists(depth), pa.array(error.sum(axis=1)),
                ],
                ["id", "label", "vector", "near", "bounds", "depth", "error"],
            )

    return run


def _sum_up(books: np.ndarray):
    """Per task: components and members of every entry, and how often each
    number of bounds was needed (under entry -1)."""
    count, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size, width), np.int64), np.zeros((count, size), np.int64)
        needed = np.zeros(size + 2, np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch, "vector", count, width)
                near = _matrix(batch, "near", count, -1)[:, :, 0]
                for part in range(count):
                    np.add.at(sums[part], near[:, part], vectors[:, part])
                    members[part] += np.bincount(near[:, part], minlength=size)
                needed += np.bincount(_matrix(batch, "depth", -1).ravel(), minlength=size + 2)
        part, entry = (axis.ravel() for axis in np.indices((count, size)))
        columns = [
            np.append(part, np.full(size + 2, -1)), np.append(entry, np.arange(size + 2)), np.append(members.ravel(), needed),
        ]
        totals = np.concatenate([sums.reshape(-1, width), np.zeros((size + 2, width), np.int64)])
        offsets = pa.array(np.arange(len(totals) + 1, dtype=np.int32) * width)
        values = [*map(pa.array, columns), pa.ListArray.from_arrays(offsets, pa.array(totals.ravel()))]
        yield pa.RecordBatch.from_arrays(values, ["part", "entry", "members", "sums"])

    return run


def _codes(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = _matrix(batch, "near", count, -1)[:, :, 0].astype(np.uint8)
                text = pa.array([row.tobytes().hex() for row in codes])
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), text, batch.column("error")], ["id", "label", "code", "error"])

    return run


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a round's table, written by this run and read no more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """A code for every vector, with codebooks of up to 256 ``entries`` for
    each of its equal ``parts``, learnt from all vectors in ``rounds`` rounds.

    Returns the id, ``code`` (two hex digits a part), ``error`` (squared distance
    to the codebook's vector, in steps of 1/4096), ``label_error`` (summed over
    equal labels) and ``codebooks_sha256``. The first entries are those of the
    smallest ids, so reruns agree.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left
    out. Most vectors have one length, a multiple of ``parts``; those of another
    length get a NULL code and error. Components are cut to a range of several
    thousand either way, beyond which squares would overflow. Rows that repeat
    an id or lack it are coded each on its own; with fewer vectors than
    ``entries`` the codebooks are smaller. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector")).where(usable)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = length.n if length else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width, limit = length // parts, math.isqrt((1 << 57) // max(length, 1)) // 2 - 1
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(limit))), F.lit(-float(limit)))).cast("int"))
    fitting = rows.where(F.size("vector") == length).withColumn("vector", whole)

    base = fresh_path(spark, "vector-codes")
    state = _stored(fitting, f"{base}/vectors")
    first = state.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    kinds = {f.name: f.dataType.simpleString() for f in fitting.schema.fields}
    kept = f"id {kinds['id']}, label {kinds['label']}"
    schema = f"{kept}, vector array<int>, near array<int>, bounds array<int>, depth array<int>, error long"
    held, moves, path = max(1, min(entries // 4, len(first))), None, f"{base}/vectors"
    for step in range(rounds + 1 if first else 0):
        state = _stored(state.mapInArrow(_assign(books, moves, held), schema), f"{base}/{step}")
        _delete(spark, path)
        path = f"{base}/{step}"
        if step == rounds:
            break
        added = (
            state.mapInArrow(_sum_up(books), "part long, entry long, members long, sums array<long>")
            .select("part", "entry", "members", F.posexplode("sums").alias("place", "value"))
            .groupBy("part", "entry", "place")
            .agg(F.sum("members").alias("members"), F.sum("value").alias("value"))
            .collect()  # one row per codebook component
        )
        moved, needed = books.copy(), {}
        for r in added:
            if r.part < 0:
                needed[r.entry] = r.members
            elif r.members:
                moved[r.part, r.entry, r.place] = r.value // r.members
        moves = _root(np.square(moved - books).sum(axis=2)) + 1
        books = moved
        if step:  # keep as many bounds as nearly all parts looked behind
            often = [depth for depth, n in needed.items() if n > _RARE * sum(needed.values())]
            held = max(1, entries // 8, min(held, max(often, default=held)))
            held = min(held, len(first))

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    if first:
        coded = state.mapInArrow(_codes(parts), f"{kept}, code string, error long")
    else:
        coded = state.select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    other = rows.where(F.size("vector") != length).select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = coded.unionByName(other)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
