"""Explaining and comparing revenue over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.time import utc_date


def revenue_reconciliation(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC sale day, the revenue received and what turns it into the
    dashboard's: sales without a customer or product, ids that a master lists
    several times, and products without a category.

    The masters enter as counts per id, so no join repeats a row, and rows this
    narrow are broadcast up to millions of ids. Sales are then summed per day
    within each task.
    """
    sold = facts.where(F.col("revenue").isNotNull()).select(
        utc_date("date_time").alias("sales_date"), "customer_id", "product_id", "revenue"
    )
    buyers = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    goods = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p"), F.count_if(F.col("product_category").isNull()).alias("p_bare")
    )
    rows = (
        sold.join(buyers, "customer_id", "left")
        .join(goods, "product_id", "left")
        .fillna(0, subset=["c", "p", "p_bare"])
    )
    revenue, c, p = F.col("revenue"), F.col("c"), F.col("p")

    def total(amount, name):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias(name)

    return rows.groupBy("sales_date").agg(
        total(revenue, "received_revenue"),
        total(F.when(c == 0, revenue), "no_customer_revenue"),
        total(F.when((c > 0) & (p == 0), revenue), "no_product_revenue"),
        total(F.when((c > 0) & (p > 0), revenue * (c * p - 1)), "repeated_revenue"),
        total(revenue * c * F.col("p_bare"), "no_category_revenue"),
        total(revenue * c * (p - F.col("p_bare")), "dashboard_revenue"),
    )


def weekly_category_growth(totals: DataFrame, monday: dt.date) -> DataFrame:
    """Each category's revenue in the week from ``monday`` and in the week
    before, and its relative growth (NULL after a week without revenue).
    ``totals`` are joined revenue totals of each day, of these two weeks."""
    this_week = utc_date("date_time") >= F.lit(monday)
    sums = (
        totals.where("revenue IS NOT NULL AND product_category IS NOT NULL")
        .groupBy("product_category")
        .agg(
            F.sum(F.when(this_week, F.col("revenue")).otherwise(0)).cast("bigint").alias("this_week_revenue"),
            F.sum(F.when(this_week, 0).otherwise(F.col("revenue"))).cast("bigint").alias("last_week_revenue"),
        )
    )
    last = F.col("last_week_revenue")
    change = (F.col("this_week_revenue") - last).cast("double")
    return sums.withColumn("growth", F.when(last != 0, change / last))


_NOW = 2**62  # the current master is later than every sale


def revenue_by_region_at_sale(
    facts: DataFrame, customers: DataFrame, snapshots: DataFrame, regions: DataFrame
) -> DataFrame:
    """Revenue per UTC month and region, by where customers lived at the sale.

    A sale takes its customer's newest snapshot taken at or before it, else the
    oldest version known; the current master is the newest version. A version
    of several rows counts the sale once per row.
    """
    listed = snapshots.select("customer_id", F.unix_micros("snapshot_at").alias("since"), "prefecture").unionByName(
        customers.select("customer_id", F.lit(_NOW).alias("since"), "prefecture")
    )
    placed = (
        listed.where(F.col("customer_id").isNotNull())
        .join(regions.select("prefecture", "region_name"), "prefecture", "left")
        .groupBy("customer_id", "since", "region_name")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("customer_id", "since")
        .agg(F.collect_list(F.struct("region_name", "copies")).alias("places"))
    )
    # A version holds until the next one; the oldest also covers what came before it.
    by_time = Window.partitionBy("customer_id").orderBy("since")
    versions = placed.select(
        "customer_id",
        "places",
        F.when(F.row_number().over(by_time) > 1, F.col("since")).otherwise(F.lit(-_NOW)).alias("since"),
        F.lead("since", 1, 2 * _NOW - 1).over(by_time).alias("until"),
    )
    time = F.unix_micros("date_time")
    sold = facts.where("revenue IS NOT NULL AND customer_id IS NOT NULL").select("customer_id", "date_time", "revenue")
    return (
        sold.join(versions, "customer_id")
        .where((time >= F.col("since")) & (time < F.col("until")))
        .select(F.trunc(utc_date("date_time"), "month").alias("sales_month"), "revenue", F.inline("places"))
        .groupBy("sales_month", "region_name")
        .agg(F.sum(F.col("revenue") * F.col("copies")).cast("bigint").alias("total_revenue"))
    )
