"""Building, snapshotting, backing up and restoring the sales dataset."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_date
from ledgerline.operators import compare
from ledgerline.operators.sales import joined_sales
from ledgerline.plans.dataset import Dataset, Layout, layout_of
from ledgerline.schemas import (
    CUSTOMER_SCHEMA,
    PRODUCT_SCHEMA,
    REQUIRED_SALE_COLUMNS,
    SALE_COLUMNS,
    SALE_SCHEMA,
)
from ledgerline.session import fresh_path
from ledgerline.sources import text

_log = logging.getLogger(__name__)

MAINTAINED_TABLES = ("customers", "products", "sales", "joined_sales")

# Declared schemas of the loaded tables.
TABLE_SCHEMAS = {"customers": CUSTOMER_SCHEMA, "products": PRODUCT_SCHEMA, "sales": SALE_SCHEMA}


def create_tables(ds: Dataset, tables: Sequence[str] = ("customers", "products", "sales")) -> None:
    """Replace each table with an empty one of its declared schema and layout."""
    ds.replace_many({t: ds.spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in tables})


def load_csv(ds: Dataset, path: str, table: str) -> DataFrame:
    """Append CSV files with one header line to an existing table, fields
    taken by position under the table's own schema. An empty field is NULL;
    a line that does not fit the schema fails the load before anything is
    appended. Returns the rows read from the files."""
    if not ds.has(table):
        raise RuntimeError(f"table {table} does not exist; create it before loading")
    rows = text.read_csv(ds.spark, path, ds.read(table).schema)
    ds.append(table, rows)
    return rows


def load_ndjson(ds: Dataset, path: str, table: str = "sales") -> DataFrame:
    """Append sale NDJSON files (one envelope object per line, the payload
    kept as JSON text) to an existing sales table. A missing order_id,
    date_time or payload, or a malformed line, fails the load. Returns the
    rows read from the files."""
    if not ds.has(table):
        raise RuntimeError(f"table {table} does not exist; create it before loading")
    rows = require_columns(text.read_sales_ndjson(ds.spark, path).select(*SALE_COLUMNS))
    ds.append(table, rows)
    return rows


def require_columns(sales: DataFrame, required: Sequence[str] = REQUIRED_SALE_COLUMNS) -> DataFrame:
    """Fail the write of any row whose required column is NULL. A payload
    that is the JSON literal null counts as missing too. The check runs in
    the write's own projection, so no extra pass over the data is needed."""
    guarded = []
    for c in sales.columns:
        col = F.col(c)
        if c in required:
            missing = col.isNull()
            if c == "payload":
                missing = missing | (F.trim(col) == "null")
            col = F.when(missing, F.raise_error(F.lit(f"sales row without {c}"))).otherwise(col)
        guarded.append(col.alias(c))
    return sales.select(*guarded)


def rebuild_joined_sales(ds: Dataset) -> None:
    """Replace joined_sales with the join of the dataset's present tables. The
    sales table keeps payload values typed, so no payload is read."""
    ds.replace("joined_sales", joined_sales(ds.raw("sales"), ds.read("customers"), ds.read("products")))


def bootstrap(
    ds: Dataset, customers: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Replace customers, products and sales with the given rows, then build
    joined_sales from the written tables. Every input row is kept; a sale
    without order_id, date_time or payload fails the build before any old
    table is touched. Returns (table_name, row_count) per table."""
    ds.replace_many(
        {
            "customers": customers,
            "products": products,
            "sales": require_columns(sales.select(*SALE_COLUMNS)),
        }
    )
    rebuild_joined_sales(ds)
    return ds.row_counts(MAINTAINED_TABLES)


def snapshot(
    ds: Dataset, tables: Sequence[str], location: str, taken_at: dt.datetime
) -> DataFrame:
    """Save every row of each table under ``location/<table>`` as Parquet
    (visible columns, exact values). Returns table_name, taken_at and the
    number of saved rows, counted from the saved files."""
    parts = []
    for t in tables:
        path = f"{location.rstrip('/')}/{t}"
        ds.read(t).write.mode("errorifexists").parquet(path, compression="zstd")
        parts.append(
            ds.spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), F.lit(taken_at).cast("timestamp").alias("taken_at"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _day(df: DataFrame) -> Column:
    """The part by which a table is compared: its days, if it has times."""
    return utc_date("date_time") if "date_time" in df.columns else F.lit("all")


def _same_rows(expected: DataFrame, actual: DataFrame) -> bool:
    """Whether two tables are equal as multisets. Digests are compared first, so
    rows are only shuffled for days that differ."""
    return compare.changed_rows(expected, actual, _day(actual)) == (0, 0)


_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def snapshot_folder(root: str, taken_at: dt.datetime) -> str:
    """Where the snapshot of one instant lies below ``root``."""
    return f"{root.rstrip('/')}/taken_at={taken_at.astimezone(dt.timezone.utc):{_TIME_FORMAT}}"


def saved_snapshots(
    spark: SparkSession, root: str, tables: Sequence[str] = MAINTAINED_TABLES
) -> dict[dt.datetime, str]:
    """Folder by time of each snapshot below ``root`` that holds every table in
    full, from the file system's listing."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, "taken_at=*")) or []:
        path = status.getPath()
        done = [fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{t}/_SUCCESS")) for t in tables]
        if all(done):
            time = dt.datetime.strptime(path.getName().removeprefix("taken_at="), _TIME_FORMAT)
            found[time.replace(tzinfo=dt.timezone.utc)] = path.toString()
    return found


def restore_dataset_as_of(
    ds: Dataset, root: str, ts: dt.datetime, tables: Sequence[str] = MAINTAINED_TABLES
) -> DataFrame:
    """Replace each table with its rows in the newest snapshot taken at or
    before ``ts``; fails, changing nothing, when there is none. Returns
    table_name, taken_at, row_count and matches_snapshot per table."""
    usable = {time: path for time, path in saved_snapshots(ds.spark, root, tables).items() if time <= ts}
    if not usable:
        raise RuntimeError(f"no snapshot below {root} taken at or before {ts}")
    taken_at = max(usable)
    saved = {t: ds.spark.read.parquet(f"{usable[taken_at]}/{t}") for t in tables}
    ds.replace_many(saved)
    rows = []
    for t, df in saved.items():
        rows.append((t, taken_at, ds.raw(t).count(), _same_rows(df, ds.read(t))))
    return ds.spark.createDataFrame(
        rows, "table_name string, taken_at timestamp, row_count bigint, matches_snapshot boolean"
    )


def regression_report(
    current: Mapping[str, DataFrame], baselines: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Per table: status 'OK' when it equals its baseline as a multiset,
    else 'ERROR', with removed_rows and added_rows. A missing baseline, a
    different column list or a comparison that fails is an ERROR with NULL
    counts. Each table is compared in a query of its own, so one failure
    never ends the others. Tables with a date_time are compared day by day, and
    rows only on days whose digests differ."""
    spark = next(iter(current.values())).sparkSession
    rows = []
    for name, df in current.items():
        base = baselines.get(name)
        removed = added = None
        if base is not None and base.columns == df.columns:
            try:
                removed, added = compare.changed_rows(base, df, _day(df))
            except PySparkException as error:
                _log.error("comparing table %s with its baseline failed: %s", name, error)
        rows.append((name, "OK" if removed == 0 and added == 0 else "ERROR", removed, added))
    return spark.createDataFrame(
        rows, "table_name string, status string, removed_rows bigint, added_rows bigint"
    )


def _copy(ds: Dataset, names: Mapping[str, str]) -> None:
    """Replace each key's table with a copy of its value's, file by file: rows
    are already clustered, so they are neither shuffled nor sorted again."""
    layouts = {new: Layout(partition_by=layout_of(old).partition_by) for new, old in names.items()}
    ds.replace_many({new: ds.raw(old) for new, old in names.items()}, layouts)


def backup(ds: Dataset, tables: Sequence[str] = MAINTAINED_TABLES) -> DataFrame:
    """Copy each table t to t_bak with t's layout, replacing older backups.
    Returns (table_name, row_count) per backup."""
    _copy(ds, {f"{t}_bak": t for t in tables})
    return ds.row_counts([f"{t}_bak" for t in tables])


def restore(ds: Dataset, tables: Sequence[str] = MAINTAINED_TABLES) -> DataFrame:
    """Replace each table t with a copy of t_bak, keeping the backups. All
    backups must exist before any table changes. Returns table_name,
    row_count and matches_backup per table."""
    missing = [t for t in tables if not ds.has(f"{t}_bak")]
    if missing:
        raise RuntimeError(f"no backup for: {missing}; nothing restored")
    _copy(ds, {t: f"{t}_bak" for t in tables})
    rows = [(t, ds.raw(t).count(), _same_rows(ds.raw(f"{t}_bak"), ds.raw(t))) for t in tables]
    return ds.spark.createDataFrame(rows, "table_name string, row_count bigint, matches_backup boolean")


def drop_backups(ds: Dataset, tables: Sequence[str] = MAINTAINED_TABLES) -> list[tuple[str, bool, bool]]:
    """Drop each t_bak if present: (table_name, existed, exists_after)."""
    return [(f"{t}_bak", ds.drop_table(f"{t}_bak"), ds.has(f"{t}_bak")) for t in tables]


def restore_as_of(
    ds: Dataset, table: str, snapshots: DataFrame, ts: dt.datetime, at: str = "snapshot_at"
) -> None:
    """Replace ``table`` with the newest snapshot taken at or before ``ts``.
    Fails, changing nothing, when no snapshot qualifies."""
    bound = F.lit(ts).cast("timestamp")
    chosen = snapshots.where(F.col(at) <= bound).agg(F.max(at).alias("chosen")).first()["chosen"]
    if chosen is None:
        raise RuntimeError(f"no snapshot of {table} taken at or before {ts}")
    rows = snapshots.where(F.col(at) == F.lit(chosen)).drop(at)
    ds.replace(table, rows)


def bootstrap_from_files(
    ds: Dataset, customers_csv: str, products_csv: str, sales_ndjson: str
) -> DataFrame:
    """Build the dataset from files: customer and product CSV with a header,
    sale envelopes as NDJSON. Schemas are explicit; a malformed line fails
    the load before any table is replaced. Sales are stored as they are read,
    since arranging them by day would parse every line twice."""
    spark = ds.spark
    parsed = fresh_path(spark, "parsed-sales")
    text.read_sales_ndjson(spark, sales_ndjson).write.parquet(parsed, compression="zstd")
    return bootstrap(
        ds,
        text.read_customer_csv(spark, customers_csv),
        text.read_product_csv(spark, products_csv),
        spark.read.parquet(parsed),
    )


def normalized_payload(sales: DataFrame) -> DataFrame:
    """Sales envelopes with the payload as canonical JSON text (keys sorted,
    numbers normalised), for comparing payloads as JSON rather than bytes."""
    return sales.select(
        "order_id", "date_time", "log_source", F.to_json(F.try_parse_json("payload")).alias("payload")
    )
