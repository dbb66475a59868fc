"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.
Readers return lazy DataFrames, so filters and column choices made later
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALE_COLUMNS
from ledgerline.session import input_bytes

# Compressed feed lines that one task checks, about 30,000 lines.
FEED_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_master").select(*CUSTOMER_COLUMNS)


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_master").select(*PRODUCT_COLUMNS)


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records").select(*SALE_COLUMNS)


def sale_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines. They are small but slow to check, and a file may hold them
    in one piece that one task reads, so they are dealt to more tasks."""
    lines = read_table(spark, folder, "sale_feed_lines").select("feed_file", "line_no", "line")
    tasks = input_bytes(spark, f"{folder.rstrip('/')}/sale_feed_lines.parquet") // FEED_TASK_BYTES + 1
    return lines.repartition(tasks) if tasks > 1 else lines


def customer_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_csv_lines").select("csv_file", "line_no", "line")


def customer_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_snapshots").select("snapshot_at", *CUSTOMER_COLUMNS)


def prefecture_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prefecture_regions").select("prefecture", "region_name")
