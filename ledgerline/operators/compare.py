"""Comparing tables as multisets of rows.

Two sides are compared by tagging their rows -1 (expected) and +1
(actual), stacking them and grouping by every column: a group whose
weights do not cancel is a difference. Grouping treats NULL as equal to
NULL, counts repeats, ignores order and partitioning, and needs one
shuffle with map-side pre-aggregation, so a row repeated millions of times
costs one partial count per task, not one row per repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_W = "_weight"


def _comparable(df: DataFrame) -> DataFrame:
    """Columns that cannot be grouped (VARIANT) are compared as JSON text."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "variant":
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def weighted_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Every distinct row with ``expected_copies`` and ``actual_copies``."""
    columns = expected.columns
    stacked = (
        _comparable(expected).select(*columns, F.lit(1).alias("_e"), F.lit(0).alias("_a"))
        .unionByName(_comparable(actual).select(*columns, F.lit(0).alias("_e"), F.lit(1).alias("_a")))
    )
    return stacked.groupBy(*columns).agg(
        F.sum("_e").cast("bigint").alias("expected_copies"),
        F.sum("_a").cast("bigint").alias("actual_copies"),
    )


def diff_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows removed from and added to ``expected`` to give ``actual``.

    Output: ``side`` ('removed' or 'added'), every column, and ``copies``,
    the surplus count. A changed row appears once on each side; the result
    is empty exactly when the two are equal as multisets.
    """
    if [c.lower() for c in expected.columns] != [c.lower() for c in actual.columns]:
        raise ValueError(f"column lists differ: {expected.columns} vs {actual.columns}")
    counts = weighted_counts(expected, actual)
    delta = F.col("actual_copies") - F.col("expected_copies")
    return counts.where(delta != 0).select(
        F.when(delta < 0, F.lit("removed")).otherwise(F.lit("added")).alias("side"),
        *expected.columns,
        F.abs(delta).alias("copies"),
    )


def diff_totals(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: expected_rows, actual_rows, removed_rows, added_rows."""
    counts = weighted_counts(expected, actual)
    delta = F.col("actual_copies") - F.col("expected_copies")
    return counts.agg(
        F.coalesce(F.sum("expected_copies"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("actual_copies"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(F.when(delta < 0, -delta)), F.lit(0)).cast("bigint").alias("removed_rows"),
        F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).cast("bigint").alias("added_rows"),
    )


def differing_parts(expected: DataFrame, actual: DataFrame, part: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Parts in which two tables differ as multisets: part, expected_rows and
    actual_rows. ``part`` names the part of a row, such as its sale day.

    Each side is reduced to a digest per part within its tasks: the row count
    and the sums of two independent 64-bit hashes of the rows. So no row is
    shuffled, whatever order or files it lies in. Equal parts have equal digests;
    different ones agree by chance about once in 2^128.
    """
    columns = list(columns or expected.columns)

    def digests(df: DataFrame, side: str) -> DataFrame:
        values = [F.col(c) for c in columns]
        nulls = F.array(*[c.isNull() for c in values])  # a hash passes over NULLs
        return df.groupBy(part.alias("part")).agg(
            F.lit(side).alias("side"),
            F.count(F.lit(1)).alias("n"),
            F.struct(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64(*values, nulls).cast("decimal(20,0)")).alias("one"),
                F.sum(F.xxhash64(F.lit("other"), *values, nulls).cast("decimal(20,0)")).alias("other"),
            ).alias("digest"),
        )

    both = digests(expected, "expected").unionByName(digests(actual, "actual")).groupBy("part")
    sides = both.pivot("side", ["expected", "actual"]).agg(F.first("n").alias("n"), F.first("digest").alias("digest"))
    return sides.where(~F.col("expected_digest").eqNullSafe(F.col("actual_digest"))).select(
        "part",
        F.coalesce("expected_n", F.lit(0)).alias("expected_rows"),
        F.coalesce("actual_n", F.lit(0)).alias("actual_rows"),
    )


def changed_rows(expected: DataFrame, actual: DataFrame, part: Column) -> tuple[int, int]:
    """How many rows were removed from and added to ``expected``. Rows are
    compared only within parts whose digests differ."""
    parts = [r.part for r in differing_parts(expected, actual, part).collect()]  # one row per part
    if not parts:
        return 0, 0
    within = part.isin([p for p in parts if p is not None])
    if None in parts:
        within = F.coalesce(within, F.lit(False)) | part.isNull()
    totals = diff_totals(expected.where(within), actual.where(within)).first()
    return totals.removed_rows, totals.added_rows


def golden_compare(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: expected_rows, actual_rows, missing_rows (expected more often
    than present), extra_rows (the reverse) and passed (both 0 and the
    column names equal)."""
    same_columns = expected.columns == actual.columns
    if not same_columns:
        actual = actual.toDF(*expected.columns) if len(actual.columns) == len(expected.columns) else None
    if actual is None:
        raise ValueError("column counts differ")
    totals = diff_totals(expected, actual)
    return totals.select(
        "expected_rows",
        "actual_rows",
        F.col("removed_rows").alias("missing_rows"),
        F.col("added_rows").alias("extra_rows"),
        (F.lit(same_columns) & (F.col("removed_rows") == 0) & (F.col("added_rows") == 0)).alias("passed"),
    )


def changes_by_key(baseline: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Per key value whose rows differ: change ('added', 'removed' or
    'changed'), baseline_rows and current_rows.

    Rows are first counted per whole row, shuffled on every column, so the
    rows of one key spread over many tasks; the per-key totals are then
    aggregated partially in each task before a second, small shuffle on the
    key. A key (or NULL, which is one key value like any other) holding a
    third of all rows therefore never lands whole in one task.
    """
    columns = baseline.columns
    stacked = baseline.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_c")).unionByName(
        current.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_c"))
    )
    per_row = stacked.groupBy(*columns).agg(F.sum("_b").alias("_b"), F.sum("_c").alias("_c"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_b").cast("bigint").alias("baseline_rows"),
        F.sum("_c").cast("bigint").alias("current_rows"),
        F.max((F.col("_b") != F.col("_c")).cast("int")).alias("_differs"),
    )
    return per_key.where(F.col("_differs") == 1).select(
        key,
        F.when(F.col("baseline_rows") == 0, F.lit("added"))
        .when(F.col("current_rows") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change"),
        "baseline_rows",
        "current_rows",
    )


def latest_snapshot(snapshots: DataFrame, columns: Sequence[str], at: str = "snapshot_at") -> DataFrame:
    """Rows of the newest snapshot, without the time column. The newest time
    is a scalar subquery, so only that snapshot's rows are read after it."""
    newest = snapshots.agg(F.max(at)).scalar()
    return snapshots.where(F.col(at) == newest).select(*columns)


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, name: str = "_pos") -> DataFrame:
    """``df`` plus ``name``, the 1-based position of each row in its current
    order (partition by partition, row by row), without moving any row.

    Rows are tagged with their partition and index once and checkpointed,
    so both uses below see the same tags. Each partition's offset comes from
    the per-partition row counts, one small row per partition, which is
    all that is broadcast.
    """
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() % F.lit(1 << _ROW_BITS)).alias("_idx"),
    ).checkpoint(eager=True)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + F.col("_idx") + 1).alias(name))
    )
