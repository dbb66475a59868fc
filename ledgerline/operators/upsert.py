"""Keeping one current row per key: upserts of sales and customers.

Each keeps, per key, the greatest version under a total order, so the
result never depends on row order or partitioning and rerunning an upsert
on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS


def latest_sale_per_order(sales: DataFrame) -> DataFrame:
    """One row per envelope order_id: the version from the latest feed file.

    Versions are ordered by source_file (file names carry the feed date),
    then payload text, then date_time, then log_source with NULL lowest, so
    exact repeats collapse and the choice never depends on row order.

    Planned as one shuffle on order_id and one sort within each partition,
    keeping the first row of each order. Spark runs the same top-1 limit in
    each task before the shuffle too, so an order re-sent millions of times
    ships one row per task, and no large group is ever buffered. (A ``max``
    over a struct holding text cannot use a hash map and would sort every
    row twice.)
    """
    newest_first = Window.partitionBy("order_id").orderBy(
        F.desc("source_file"), F.desc("payload"), F.desc("date_time"), F.desc_nulls_last("log_source")
    )
    return (
        sales.select(*SALE_COLUMNS)
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def upsert_customers(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge parsed CSV rows into the customer master.

    ``incoming`` has the customer columns plus csv_file and line_no. Each
    incoming id keeps one row, the line greatest by (csv_file, line_no), and
    replaces every master row with that id; master rows of other ids stay
    as they are, repeats included. NULL ids match each other.

    The incoming rows are few next to the master; their per-id maximum is
    aggregated partially before the shuffle, and the master is matched to
    the incoming ids with an anti-join.
    """
    newest = incoming.groupBy("customer_id").agg(
        F.max(F.struct("csv_file", "line_no", *[c for c in CUSTOMER_COLUMNS if c != "customer_id"])).alias("_v")
    )
    replacements = newest.select(
        "customer_id", *[F.col(f"_v.{c}").alias(c) for c in CUSTOMER_COLUMNS if c != "customer_id"]
    )
    ids = newest.select(F.col("customer_id").alias("_id"))
    kept = master.join(ids, master["customer_id"].eqNullSafe(ids["_id"]), "left_anti")
    return kept.select(*CUSTOMER_COLUMNS).unionByName(replacements.select(*CUSTOMER_COLUMNS))
