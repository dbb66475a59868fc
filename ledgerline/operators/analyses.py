"""Revenue analyses over the joined sales table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import minus_days, utc_date
from ledgerline.schemas import KANSAI_REGION, KANTO_PREFECTURES, KANTO_REGION


def category_sales_by_date(joined: DataFrame) -> DataFrame:
    """Total revenue per UTC sale day and product category, ordered by day
    then category. Rows with NULL revenue or category are skipped; days
    without sales are absent. Aggregated partially before the shuffle, so a
    hot day or category costs no more than any other."""
    return (
        joined.where(F.col("revenue").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(utc_date("date_time").alias("sales_date"), F.col("product_category"))
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
        .orderBy("sales_date", "product_category")
    )


def latest_timestamp(joined: DataFrame) -> DataFrame:
    """One row: last_ts, the newest date_time (NULL when there are no rows)."""
    return joined.agg(F.max("date_time").alias("last_ts"))


def window_counts(sales: DataFrame, days: int = 7) -> DataFrame:
    """One row: last_ts, window_start = last_ts - days and the number of rows
    in [window_start, last_ts]. The newest time is computed once."""
    last = sales.agg(F.max("date_time")).scalar()
    start = minus_days(last, days)
    return sales.agg(
        F.count_if(F.col("date_time").between(start, last)).alias("rows_in_window")
    ).select(last.alias("last_ts"), start.alias("window_start"), "rows_in_window")


def top_products_by_segment(
    joined: DataFrame,
    prefectures: Sequence[str] = KANTO_PREFECTURES,
    gender: str = "female",
) -> DataFrame:
    """Products ranked by revenue from customers of one gender in a set of
    prefectures (exact text). No row limit; largest total first."""
    return (
        joined.where(
            F.col("prefecture").isin(list(prefectures))
            & (F.col("gender") == gender)
            & F.col("revenue").isNotNull()
        )
        .groupBy("product_id", "product_name")
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "product_id", "product_name")
    )


def sales_detail(joined: DataFrame) -> DataFrame:
    """Sales with both names, actual revenue and list-price revenue
    (cost x quantity), largest list-price revenue first.

    Equal list-price revenues are ordered by order_id and date_time. Besides
    making the order repeatable, the extra keys let the range partitioning of
    the sort split a value that many sales share across tasks."""
    return (
        joined.where(
            F.col("customer_name").isNotNull()
            & F.col("product_name").isNotNull()
            & F.col("cost").isNotNull()
            & F.col("quantity").isNotNull()
        )
        .select(
            "order_id",
            "date_time",
            "customer_name",
            "product_name",
            "revenue",
            (F.col("cost") * F.col("quantity")).cast("double").alias("naive_revenue"),
        )
        .orderBy(F.desc("naive_revenue"), "order_id", "date_time")
    )


def list_price_revenue(joined: DataFrame) -> DataFrame:
    """order_id, cost, quantity and naive_revenue = cost x quantity."""
    return joined.select(
        "order_id",
        "cost",
        "quantity",
        (F.col("cost") * F.col("quantity")).cast("double").alias("naive_revenue"),
    )


def regional_gap(
    joined: DataFrame,
    regions: DataFrame,
    region_a: str = KANTO_REGION,
    region_b: str = KANSAI_REGION,
    k: int = 20,
) -> DataFrame:
    """The ``k`` products whose revenue in region A most exceeds region B.

    Customers belong to a region by the exact prefecture text of the lookup.
    Both sums come from one aggregation; a product without sales in a region
    counts 0 there. Ties go to the smaller product_id, then product_name.
    The lookup is one row per prefecture, so Spark broadcasts it.
    """
    in_regions = regions.where(F.col("region_name").isin(region_a, region_b))
    rows = joined.where(F.col("revenue").isNotNull()).join(in_regions, "prefecture")
    sums = rows.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum(F.when(F.col("region_name") == region_a, F.col("revenue"))), F.lit(0))
        .cast("bigint")
        .alias("kanto_revenue"),
        F.coalesce(F.sum(F.when(F.col("region_name") == region_b, F.col("revenue"))), F.lit(0))
        .cast("bigint")
        .alias("kansai_revenue"),
    )
    return (
        sums.withColumn("revenue_gap", F.col("kanto_revenue") - F.col("kansai_revenue"))
        .orderBy(F.desc("revenue_gap"), "product_id", "product_name")
        .limit(k)
    )


def top_products(joined: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product ids with the largest revenue, ties by smaller id.
    Planned as a partial aggregate and a top-k, never a full sort."""
    return (
        joined.where(F.col("revenue").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(k)
    )


def revenue_by_customer_product(facts: DataFrame) -> DataFrame:
    """Revenue per (customer_id, product_id) over typed sale facts; NULL ids
    form their own groups. No join, so ids need not exist in a master."""
    return (
        facts.where(F.col("revenue").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
    )


def revenue_by_day_channel(facts: DataFrame) -> DataFrame:
    """Revenue per UTC sale day and envelope sales channel (NULL is a channel)."""
    return (
        facts.where(F.col("revenue").isNotNull())
        .groupBy(utc_date("date_time").alias("sales_date"), F.col("log_source").alias("channel"))
        .agg(F.sum("revenue").cast("bigint").alias("total_revenue"))
    )


def late_arrival_profile(sales: DataFrame) -> DataFrame:
    """Per UTC sale day: total_rows, late_rows (rows that arrived in a feed
    file dated after the sale day) and max_delay_days. The feed date is the
    eight-digit date in the file name; rows of files without one are not
    counted late. Tells how many past days a daily refresh must restate."""
    feed_day = F.to_date(F.regexp_extract("source_file", r"(\d{8})", 1), "yyyyMMdd")
    rows = sales.select(
        utc_date("date_time").alias("sales_date"),
        F.when(F.regexp_extract("source_file", r"(\d{8})", 1) != "", feed_day).alias("feed_day"),
    )
    delay = F.datediff("feed_day", "sales_date")
    return (
        rows.groupBy("sales_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(delay > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).alias("max_delay_days"),
        )
        .orderBy("sales_date")
    )


def customer_revenue(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sale count and revenue per customer over the sales that match both
    masters, largest revenue first (ties by customer_id, then name).

    Products enter as ids only, so Spark can broadcast them up to tens of
    millions of products. Sales are then summed per customer within each task,
    and customers are joined last: one who owns a third of all sales sends a
    row per task. Joining totals repeats them once per matching master row,
    exactly as joining the sales would.
    """
    sold = facts.select("customer_id", "product_id", "revenue").join(products.select("product_id"), "product_id")
    totals = (
        sold.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("revenue").alias("revenue"))
    )
    matched = totals.join(customers.select("customer_id", "customer_name"), "customer_id")
    return (
        matched.groupBy("customer_id", "customer_name")
        .agg(
            F.sum("sale_count").cast("bigint").alias("sale_count"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "customer_id", "customer_name")
    )


def premium_segment_sales(totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Sale count and revenue per UTC sale month, region and premium flag,
    ordered by month, region and flag. ``totals`` are joined revenue totals of
    each day with their ``sale_count``; sales with NULL revenue do not count;
    a prefecture missing from the lookup has a NULL region. The lookup holds
    one row per prefecture, so joining it never repeats a sale and Spark
    broadcasts it."""
    month = F.trunc(utc_date("date_time"), "month")
    rows = totals.join(regions.select("prefecture", "region_name"), "prefecture", "left")
    return (
        rows.groupBy(month.alias("sales_month"), F.col("region_name"), F.col("is_premium"))
        .agg(
            F.sum("sale_count").cast("bigint").alias("sale_count"),
            F.sum("revenue").cast("bigint").alias("total_revenue"),
        )
        .orderBy("sales_month", "region_name", "is_premium")
    )
