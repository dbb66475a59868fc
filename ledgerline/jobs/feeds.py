"""Jobs over the raw sale feed: contract checks and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analyses as A
from ledgerline.operators import contract as C
from ledgerline.plans import build
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.feed import load_feed, required_column_gate
from ledgerline.plans.refresh import refresh_result
from ledgerline.sources import tables as T


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every raw sale line against the payload contract."""
    return C.validate_payloads(T.sale_feed_lines(spark, folder))


def strict_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sale lines whose payload time is not an RFC 3339 date-time."""
    return C.badly_timed_lines(T.sale_feed_lines(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the contract check and one pass/fail verdict."""
    return C.validation_summary(C.classify_lines(T.sale_feed_lines(spark, folder)))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file, lines by validation outcome."""
    return C.feed_file_summary(C.classify_lines(T.sale_feed_lines(spark, folder)))


def validated_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load contract-valid feed records into sales, quarantine the rest.
    The load runs twice; the second run finds its files logged and adds
    nothing. Returns the accepted rows of the first run."""
    ds = Dataset.fresh(spark)
    lines = T.sale_feed_lines(spark, folder)
    accepted, _ = load_feed(ds, lines)
    load_feed(ds, lines)
    return accepted.select("order_id", "date_time", "log_source", "payload")


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed records missing a required envelope column; load only if
    none is missing."""
    ds = Dataset.fresh(spark)
    return required_column_gate(ds, T.sale_feed_lines(spark, folder))


def feed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cycle: sales start as sale_records, the validated feed is
    appended, joined_sales is rebuilt and category sales by date refreshed."""
    ds = Dataset.fresh(spark)
    build.bootstrap(
        ds, T.customer_master(spark, folder), T.product_master(spark, folder), T.sale_records(spark, folder)
    )
    load_feed(ds, T.sale_feed_lines(spark, folder))
    build.rebuild_joined_sales(ds)
    return refresh_result(ds, "category_sales_by_date", A.category_sales_by_date(ds.read("joined_sales")))
