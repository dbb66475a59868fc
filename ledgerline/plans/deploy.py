"""Changing the dataset behind a backup, with checks before the change stays."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import checks, compare
from ledgerline.plans import build
from ledgerline.plans.dataset import Dataset, Layout
from ledgerline.schemas import SALE_DAY

_log = logging.getLogger(__name__)

# Queries whose rows a change must leave as they are. Braces name the tables.
UNCHANGED_QUERIES = {
    "customer_1": "SELECT customer_id, customer_name FROM {customers} WHERE customer_id = 1",
    "product_1001": "SELECT product_id, product_name FROM {products} WHERE product_id = 1001",
    "orders_1_and_6": (
        "SELECT order_id, product_name, customer_name, revenue FROM {joined_sales} WHERE order_id IN (1, 6)"
    ),
}


@dataclass
class Deployment:
    """The end of a guarded change: row counts per table and what failed."""

    rows_before: dict[str, int]
    rows_after: dict[str, int] = field(default_factory=dict)
    failures: list[str] = field(default_factory=list)

    @property
    def outcome(self) -> str:
        return "rolled_back" if self.failures else "kept"


def _row_counts(ds: Dataset) -> dict[str, int]:
    return {r.table_name: r.row_count for r in ds.row_counts(build.MAINTAINED_TABLES).collect()}


def _query(ds: Dataset, sql: str, suffix: str = "") -> DataFrame:
    tables = {t: ds.read(t + suffix) for t in build.MAINTAINED_TABLES if f"{{{t}}}" in sql}
    return ds.spark.sql(sql, **tables)


def _failed_checks(ds: Dataset, litmus: Sequence[checks.Check], unchanged: Mapping[str, str]) -> list[str]:
    report = checks.run_suite(ds.spark, ds.read("joined_sales"), litmus).report
    failed = [r.check_name for r in report.where("NOT passed").collect()]  # one row per check
    for name, sql in unchanged.items():
        try:
            totals = compare.diff_totals(_query(ds, sql, "_bak"), _query(ds, sql)).first()
            same = totals.removed_rows == 0 and totals.added_rows == 0
        except PySparkException as error:
            _log.error("query %s failed: %s", name, error)
            same = False
        if not same:
            failed.append(name)
    return failed


def deploy(
    ds: Dataset,
    change: Callable[[Dataset], None],
    litmus: Sequence[checks.Check] = checks.JOINED_SALES_LITMUS,
    unchanged: Mapping[str, str] = UNCHANGED_QUERIES,
) -> Deployment:
    """Back up the maintained tables, apply ``change`` and verify it: every
    litmus check must pass and the ``unchanged`` queries must give the rows
    they gave before. Then the backups are dropped. If the change or a check
    fails, all tables are restored and the backups stay."""
    done = Deployment(_row_counts(ds))
    build.backup(ds)
    try:
        change(ds)
        done.failures += _failed_checks(ds, litmus, unchanged)
    except Exception as error:  # whatever stopped the change, its tables go back
        done.failures.append(f"{type(error).__name__}: {error}")
    if done.failures:
        _log.error("change rolled back: %s", done.failures)
        build.restore(ds)
    else:
        build.drop_backups(ds)
    done.rows_after = _row_counts(ds)
    return done


def _differing(production: Dataset, tested: Dataset) -> dict[str, list]:
    """Per table its parts that differ: sale days of ``sales``, else the whole
    table. Compared are the columns that users see."""
    found = {}
    for table in build.MAINTAINED_TABLES:
        part = F.col(SALE_DAY) if table == "sales" else F.lit(None).cast("date")
        old, new = production.raw(table), tested.raw(table)
        rows = compare.differing_parts(old, new, part, production.read(table).columns).collect()  # one per part
        if rows:
            found[table] = rows
    return found


def deploy_differences(production: Dataset, tested: Dataset) -> DataFrame:
    """Bring ``production`` level with ``tested`` by replacing only the parts
    that differ: single days of the sales, and whole other tables.

    What will be replaced is backed up first (tables ending in _bak). If a step
    fails, it is put back and the failure raised. Running again replaces nothing.
    Returns table_name, sales_date (NULL for a whole table), rows_before and
    rows_after for each part replaced.
    """
    found = _differing(production, tested)
    whole = [t for t in found if t != "sales"]
    days = [r.part for r in found.get("sales", [])]

    def sales_of(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(SALE_DAY).isin(days))

    def copied(tables: Mapping[str, DataFrame]) -> None:
        # Rows come in the order of their files, so they are not sorted again.
        by_day = {t: Layout(partition_by=SALE_DAY if SALE_DAY in df.columns else None) for t, df in tables.items()}
        production.replace_many(tables, by_day)

    if found:
        backups = {f"{t}_bak": production.raw(t) for t in whole}
        copied(backups | ({"sales_bak": sales_of(production.raw("sales"))} if days else {}))
        try:
            if days:
                production.replace_parts("sales", SALE_DAY, days, sales_of(tested.raw("sales")))
            copied({t: tested.raw(t) for t in whole})
        except Exception:
            _log.error("deployment failed; putting back %s", sorted(found))
            if days:
                production.replace_parts("sales", SALE_DAY, days, production.raw("sales_bak"))
            copied({t: production.raw(f"{t}_bak") for t in whole})
            raise
    rows = [(t, r.part, r.expected_rows, r.actual_rows) for t, parts in found.items() for r in parts]
    return production.spark.createDataFrame(rows, "table_name string, sales_date date, rows_before bigint, rows_after bigint")
