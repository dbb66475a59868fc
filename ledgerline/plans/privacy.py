"""Erasing customers from a dataset, and copying one with customers masked."""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.privacy import mask_customers, mask_sales, without_customers
from ledgerline.plans import build
from ledgerline.plans.dataset import Dataset
from ledgerline.schemas import STORED_FACTS

SNAPSHOTS = "customer_snapshots"
_SALES = ("sales", "sales_bak")
_JOINED = ("joined_sales", "joined_sales_bak")
_MASTERS = ("customers", "customers_bak", SNAPSHOTS)


def _named(ds: Dataset, table: str, ids: Collection[int]) -> DataFrame:
    """Rows of a table that name one of the customers."""
    column = STORED_FACTS["customer_id"] if table in _SALES else "customer_id"
    return ds.raw(table).where(F.col(column).isin(*ids))


def _count_named(ds: Dataset, tables: Collection[str], ids: Collection[int]) -> dict[str, int]:
    return {t: _named(ds, t, ids).count() for t in tables}


def erase_customers(ds: Dataset, ids: Collection[int]) -> DataFrame:
    """Erase customers from the tables, their backups and saved snapshots that
    the dataset has, so that no restore brings them back.

    Master, snapshot and joined rows go. Sales stay, without the customer. Only
    tables and sale days that hold erased customers are rewritten. A stopped run
    is finished by running again, and a finished one changes nothing. Fails if
    an erased customer is left. Returns table_name, changed_rows and row_count.
    """
    ids = sorted(set(ids))
    tables = [t for t in (*_MASTERS, *_SALES, *_JOINED) if ds.has(t)]
    changed = _count_named(ds, tables, ids)
    for table in (t for t in tables if changed[t]):
        if table in _SALES:
            named = F.col(STORED_FACTS["customer_id"]).isin(*ids)
            ds.change_rows(table, named, lambda rows: without_customers(rows, ids))
        elif table in _JOINED:
            ds.delete_rows(table, F.col("customer_id").isin(*ids))
        else:
            ds.replace(table, ds.raw(table).where(~F.coalesce(F.col("customer_id").isin(*ids), F.lit(False))))
    left = {t: n for t, n in _count_named(ds, tables, ids).items() if n}
    if left:
        raise RuntimeError(f"rows that still name erased customers: {left}")
    report = ds.spark.createDataFrame(list(changed.items()), "table_name string, changed_rows bigint")
    return report.join(ds.row_counts(tables), "table_name")


def masked_copy(ds: Dataset, customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Fill ``ds`` with the given tables, customers made unrecognisable, and
    join them. The secret behind the masks is drawn here and kept nowhere.
    Returns table_name and row_count."""
    label = "Customer"
    while not customers.where(F.col("customer_name").startswith(label)).isEmpty():
        label = f"Customer {secrets.token_hex(4)}"
    secret = secrets.token_hex(32)
    return build.bootstrap(ds, mask_customers(customers, secret, label), products, mask_sales(sales, secret))
