"""Scheduled refresh: bring result tables up to date with the sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import analyses as A
from ledgerline.operators.sales import joined_revenue
from ledgerline.plans.dataset import Dataset, Layout
from ledgerline.plans.feed import LOADED, TOUCHED
from ledgerline.schemas import HIDDEN_COLUMNS, LOAD_ID, SALE_DAY

# Which feed loads each result table has taken up.
REFRESHED = "results_refreshed_loads"


def result_table(name: str) -> str:
    """Name of the table that holds an analysis' latest result."""
    return f"_result_{name}"


def refresh_result(ds: Dataset, name: str, result: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Replace ``_result_<name>`` (by default unpartitioned) with ``result``;
    rerunning replaces again and never appends. Returns the table read back."""
    ds.replace(result_table(name), result, layout)
    return ds.read(result_table(name))


def latest_rows(ds: Dataset, table: str, days: int) -> DataFrame:
    """Rows within ``days`` x 24 hours before the newest row, both ends
    included, of a table partitioned by sale day. Only the newest day is read to
    find that row, and only the days of the window to answer."""
    last = ds.newest_time(table)
    if last is None:
        return ds.read(table)
    return ds.between(table, last - dt.timedelta(days=days), last).drop(*HIDDEN_COLUMNS)


def category_sales(ds: Dataset) -> Callable[[DataFrame], DataFrame]:
    """Category sales by date as a function of rows of the dataset's sales."""

    def analysis(sales: DataFrame) -> DataFrame:
        return A.category_sales_by_date(joined_revenue(sales, ds.read("customers"), ds.read("products"), by_day=True))

    return analysis


def refresh_in_full(ds: Dataset, name: str, analysis: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compute a result that has one part for each ``sales_date`` from all sales
    and keep it so that single days can be replaced later."""
    return refresh_result(ds, name, analysis(ds.raw("sales")), Layout(partition_by="sales_date", gathered=True))


def refresh_touched_days(ds: Dataset, name: str, analysis: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Recompute a result only for the sale days that feed loads have touched
    since its last refresh.

    ``analysis`` turns rows of the sales table into rows with a ``sales_date``
    that depend on the sales of that day alone. The days come from the feed's
    log and are read as whole partitions; all others are skipped. A refresh that
    stopped midway is repeated by the next one.

    Returns the touched days' rows, with each number before and after.
    """
    table = result_table(name)
    loads = ds.raw(LOADED).where("feed_file IS NULL").select(LOAD_ID)
    if ds.has(REFRESHED):
        loads = loads.join(ds.raw(REFRESHED).where(F.col("result") == name), LOAD_ID, "left_anti")
    loads = loads.checkpoint()
    days = [r[0] for r in ds.raw(TOUCHED).join(loads, LOAD_ID, "left_semi").select("touched_day").distinct().collect()]
    touched = ds.raw(table).where(F.col("sales_date").isin(days))
    before = touched.checkpoint()
    ds.replace_parts(table, "sales_date", days, analysis(ds.raw("sales").where(F.col(SALE_DAY).isin(days))))
    ds.append(REFRESHED, loads.select(F.lit(name).alias("result"), LOAD_ID))
    after = ds.raw(table).where(F.col("sales_date").isin(days))
    keys = ["sales_date", *[f.name for f in after.schema.fields if f.dataType.typeName() == "string"]]
    numbers = [c for c in after.columns if c not in keys]
    old = before.select(*keys, *[F.col(c).alias(f"{c}_before") for c in numbers])
    new = after.select(*keys, *[F.col(c).alias(f"{c}_after") for c in numbers])
    return old.join(new, keys, "full")


def dashboard_analyses(regions: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The analyses the dashboard reads, each a function of joined sales."""
    return {
        "category_sales_by_date": A.category_sales_by_date,
        "top_products_by_segment": A.top_products_by_segment,
        "sales_detail": A.sales_detail,
        "regional_gap": lambda joined: A.regional_gap(joined, regions),
    }


def refresh_all(ds: Dataset, analyses: Mapping[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Recompute every analysis from the joined_sales table and replace its
    result table. Returns (result_name, row_count) per analysis."""
    joined = ds.read("joined_sales")
    for name, fn in analyses.items():
        ds.replace(result_table(name), fn(joined))
    counts = ds.row_counts([result_table(n) for n in analyses], label="result_name")
    return counts.select(F.regexp_replace("result_name", "^_result_", "").alias("result_name"), "row_count")
