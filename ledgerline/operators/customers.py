"""Customer data quality and customer scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.time import utc_date
from ledgerline.schemas import CUSTOMER_COLUMNS

_SPACES = " 　"  # ASCII and ideographic space


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(_SPACES))


def clean_customers(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers with standard names, genders and prefectures.

    Names lose outer spaces and keep one space between words. 'F' or ' Female '
    becomes 'female', and likewise 'male'. A prefecture may lack its last
    character ('東京' for '東京都'). Other genders and prefectures stay as they
    are; cleaning twice changes nothing.
    """
    names = regions.select(F.col("prefecture").alias("_full")).distinct()
    spellings = names.select(F.col("_full").alias("_text"), "_full", F.lit(0).alias("_cut")).unionByName(
        names.select(F.expr("left(_full, char_length(_full) - 1)").alias("_text"), "_full", F.lit(1).alias("_cut"))
    )
    # A full name wins over a shortened one; a text that shortens two names is left alone.
    known = (
        spellings.groupBy("_text", "_cut")
        .agg(F.min("_full").alias("_full"), F.count(F.lit(1)).alias("_n"))
        .where("_n = 1")
        .groupBy("_text")
        .agg(F.min_by("_full", "_cut").alias("_full"))
    )
    gender = F.lower(_trimmed("gender"))
    return (
        customers.withColumn("_text", _trimmed("prefecture"))
        .join(known, "_text", "left")
        .withColumn("customer_name", F.regexp_replace(_trimmed("customer_name"), f"[{_SPACES}]+", " "))
        .withColumn(
            "gender",
            F.when(gender.isin("female", "f"), "female").when(gender.isin("male", "m"), "male").otherwise(F.col("gender")),
        )
        .withColumn("prefecture", F.coalesce("_full", "prefecture"))
        .select(*CUSTOMER_COLUMNS)
    )


_MEASURES = {"recency_score": "last_sale_date", "frequency_score": "order_count", "revenue_score": "total_revenue"}


def _fifths(rows: DataFrame) -> dict[str, list[int]]:
    """Per measure, the values that end the first to fourth fifth of the rows.

    Equal values are counted first. The distinct values are then sorted over
    all tasks and numbered from the counts of each partition, so no task sees
    more than its own range of them.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_{c}").alias("value")) for m, c in _MEASURES.items()])
    numbers = rows.select(
        F.unix_date("last_sale_date").cast("bigint").alias("_last_sale_date"),
        F.col("order_count").alias("_order_count"),
        F.col("total_revenue").alias("_total_revenue"),
    )
    counts = numbers.select(F.inline(values)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("measure", "part")
        .agg(F.sum("n").alias("n"))
        .select("measure", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("measure", "part").orderBy("value")
    reached = placed.join(parts, ["measure", "part"]).select(
        "measure", "value", (F.col("earlier") + F.sum("n").over(within)).alias("reached")
    )
    total = rows.count()
    ends = reached.groupBy("measure").agg(
        *[F.min(F.when(F.col("reached") * 5 >= fifth * total, F.col("value"))) for fifth in range(1, 5)]
    )
    return {name: list(cuts) for name, *cuts in ends.collect()}  # one row per measure


def rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, order count and revenue of every buying customer, each scored
    from 1 to 5 by the share of customers with a strictly smaller value.

    ``facts`` hold one row per order. Orders without a revenue or of a customer
    missing from ``customers`` do not count.
    """
    totals = (
        facts.where("revenue IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(utc_date("date_time")).alias("last_sale_date"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .checkpoint()
    )
    fifths = _fifths(totals)
    scores = []
    for score, column in _MEASURES.items():
        value = F.unix_date(column) if column == "last_sale_date" else F.col(column)
        above = F.lit(1)
        for end in fifths.get(score, []):
            above = above + (value > F.lit(end)).cast("int")
        scores.append(above.cast("int").alias(score))
    return totals.select("*", *scores)


def customer_history(snapshots: DataFrame, customers: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """When each version of a customer held: the customer columns, valid_from
    and valid_to (NULL while it still holds).

    ``customers`` count as the last snapshot, taken at ``taken_at``; later ones
    are ignored. A row that vanishes and returns has two periods. Repeats within
    a snapshot count once, and NULLs equal each other.
    """
    now = customers.select(F.lit(taken_at).cast("timestamp").alias("snapshot_at"), *CUSTOMER_COLUMNS)
    held = snapshots.where(F.col("snapshot_at") < F.lit(taken_at)).select("snapshot_at", *CUSTOMER_COLUMNS).unionByName(now)
    in_time = Window.orderBy("snapshot_at")  # over one row per snapshot
    times = (
        held.select("snapshot_at").distinct()
        .unionByName(now.sparkSession.range(1).select(F.lit(taken_at).cast("timestamp").alias("snapshot_at")))
        .distinct()
        .select("snapshot_at", F.row_number().over(in_time).alias("_n"), F.lead("snapshot_at").over(in_time).alias("_next"))
    )
    of_row = Window.partitionBy(*CUSTOMER_COLUMNS).orderBy("_n")
    return (
        held.distinct()
        .join(times, "snapshot_at")
        .withColumn("_run", F.col("_n") - F.row_number().over(of_row))  # equal for successive snapshots
        .groupBy(*CUSTOMER_COLUMNS, "_run")
        .agg(F.min("snapshot_at").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
        .drop("_run")
    )


def customer_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the customers who first bought in a week (Monday to Sunday, UTC), how
    many bought again in each later one: cohort_week, weeks_after, customers and
    retention, their share of the cohort. Sales are reduced to one row per
    customer and week within each task, so no customer's sales gather."""
    active = (
        facts.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(utc_date("date_time"), "week").alias("week"))
        .distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    first = F.min("week").over(Window.partitionBy("customer_id"))
    counts = (
        active.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.first("customers").over(Window.partitionBy("cohort_week").orderBy("weeks_after"))  # week 0 is never absent
    return counts.withColumn("retention", F.col("customers") / size)
