"""A dataset: a catalog namespace whose tables live under a shared folder.

A table's name is a view of the stored table that holds its rows at present.
A replacement is written to a stored table of its own first, and only once
that has succeeded does the name move to it, in one step of the catalog. A
failed or stopped job therefore leaves a complete table under every name, and a
query may read the very table it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.time import in_days, utc_date
from ledgerline.operators.sales import with_stored_facts
from ledgerline.operators.space_curve import with_curve_position
from ledgerline.schemas import HIDDEN_COLUMNS, JOINED_COLUMNS, LOAD_ID, SALE_COLUMNS, SALE_DAY, STORED_FACTS
from ledgerline.session import fresh_path


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table: optional partition column and the keys
    that neighbouring rows share within a file (written range-partitioned
    and sorted on them, so Parquet min/max statistics skip whole files).

    With one key after another only filters on the first skip many files. If
    ``interleaved``, rows follow a curve through all keys at once, and a filter
    on any of them does. If ``gathered``, the rows of a partition are brought
    together, in as many files as their size asks for, without sorting them."""

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    interleaved: bool = False
    gathered: bool = False


# Layouts of the maintained tables. Sales are partitioned by UTC sale day and
# clustered by order id within a day; masters are clustered by their key.
LAYOUTS: dict[str, Layout] = {
    "customers": Layout(cluster_by=("customer_id",)),
    "products": Layout(cluster_by=("product_id",)),
    "sales": Layout(partition_by=SALE_DAY, cluster_by=("order_id",)),
    "joined_sales": Layout(partition_by=SALE_DAY, gathered=True),
    "sales_quarantine": Layout(partition_by="feed_file"),
}
_VERSION = "__v"
Watch = Callable[[DataFrame], DataFrame]


def _base(table: str) -> str:
    return table[:-4] if table.endswith("_bak") else table


def layout_of(table: str) -> Layout:
    return LAYOUTS.get(_base(table), Layout())


def _dated_sales(sales: DataFrame) -> DataFrame:
    """Sales rows plus the feed load they came from (NULL for none) and the UTC
    day of date_time."""
    load = F.col(LOAD_ID) if LOAD_ID in sales.columns else F.lit(None).cast("string").alias(LOAD_ID)
    return sales.select(*SALE_COLUMNS, load, utc_date("date_time").alias(SALE_DAY))


def stored_sales(sales: DataFrame) -> DataFrame:
    """Sales rows plus their hidden columns: the UTC day of date_time, the feed
    load they came from (NULL for none) and the typed payload values."""
    return with_stored_facts(_dated_sales(sales))


def _stored_form(table: str, df: DataFrame) -> DataFrame:
    """``df`` with the hidden columns that ``table`` keeps. Those that it has
    already, since it comes from a stored table, are taken as they are."""
    if _base(table) == "sales" and not {SALE_DAY, LOAD_ID, *STORED_FACTS.values()} <= set(df.columns):
        return stored_sales(df)
    if _base(table) == "joined_sales" and not {SALE_DAY, LOAD_ID} <= set(df.columns):
        load = F.col(LOAD_ID) if LOAD_ID in df.columns else F.lit(None).cast("string")
        return df.select(*JOINED_COLUMNS, load.alias(LOAD_ID), utc_date("date_time").alias(SALE_DAY))
    return df


class Dataset:
    """A namespace of tables. ``location`` must be on shared storage."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")

    # -- namespace -------------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> "Dataset":
        """Create the namespace if it does not exist (never replaces one)."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        return cls(spark, name, location)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "sales") -> "Dataset":
        """A new namespace with a unique name below the shared folder."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls.open(spark, name, fresh_path(spark, name))

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def drop(self) -> None:
        """Drop the namespace and every table in it."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")

    def tables(self) -> list[str]:
        if not self.exists():
            return []
        names = {t.name for t in self.spark.catalog.listTables(self.name) if not t.isTemporary}
        return sorted(n for n in names if _VERSION not in n)

    # -- tables ----------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def stored_name(self, table: str) -> str:
        """The stored table behind a name, for statements that views refuse."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()  # from the catalog
        texts = [row.data_type for row in described if row.col_name == "View Text"]
        return texts[-1].split("`")[-2] if texts else table

    def raw(self, table: str) -> DataFrame:
        """The stored table, hidden columns included."""
        return self.spark.table(self.qualified(self.stored_name(table)))

    def read(self, table: str) -> DataFrame:
        """The table as users see it, without hidden columns."""
        return self.raw(table).drop(*HIDDEN_COLUMNS)

    def between(self, table: str, first: Column | dt.datetime, last: Column | dt.datetime) -> DataFrame:
        """Rows of a table partitioned by sale day whose ``date_time`` lies
        between two instants, both included, read from those days alone. Hidden
        columns are included."""
        return self.raw(table).where(in_days(first, last, "date_time", SALE_DAY))

    def newest_time(self, table: str) -> dt.datetime | None:
        """The largest ``date_time`` of a table partitioned by sale day: the
        catalog's list names the newest day, and only that day is read."""
        days = sorted((p.partition("=")[2] for p in self.partitions(table)), reverse=True)
        for day in days:
            if day[:1].isdigit():  # not the partition of rows without a day
                rows = self.raw(table).where(F.col(SALE_DAY) == F.lit(day).cast("date"))
                newest = rows.agg(F.unix_micros(F.max("date_time"))).first()[0]
                if newest is not None:
                    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest)
        return None

    def _arranged(self, df: DataFrame, layout: Layout) -> DataFrame:
        keys = [layout.partition_by] if layout.partition_by else []
        if layout.interleaved:
            df, position = with_curve_position(df, layout.cluster_by)
            keys = [*keys, position]
            return df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(position)
        if layout.cluster_by:
            keys += layout.cluster_by
            return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        return df.hint("rebalance", *keys) if layout.gathered else df

    def _stage(self, df: DataFrame, table: str, layout: Layout, watch: Watch | None = None) -> str:
        """Write ``df`` to a stored table that no name points to yet."""
        stage = f"{table}{_VERSION}{uuid.uuid4().hex[:12]}"
        if _base(table) == "sales" and not layout.interleaved and not set(STORED_FACTS.values()) <= set(df.columns):
            # Arranging reads the rows twice and moves them, so payloads are parsed after it.
            rows = with_stored_facts(self._arranged(_dated_sales(df), layout))
        else:
            rows = self._arranged(_stored_form(table, df), layout)
        writer = (watch(rows) if watch else rows).write.format("parquet").option("compression", "zstd")
        if layout.partition_by:
            writer = writer.partitionBy(layout.partition_by)
        writer.saveAsTable(self.qualified(stage))
        return stage

    def _switch(self, table: str, stage: str) -> None:
        """Point a name to a stored table and drop the one it named before."""
        old = self.stored_name(table) if self.has(table) else None
        if old == table:  # a plain table that was created elsewhere
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        verb = "ALTER" if old and old != table else "CREATE"
        self.spark.sql(f"{verb} VIEW {self.qualified(table)} AS SELECT * FROM {self.qualified(stage)}")
        if old and old != table:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(old)}")

    def replace(self, table: str, df: DataFrame, layout: Layout | None = None) -> None:
        """Replace ``table`` with ``df`` (which may read ``table`` itself)."""
        self.replace_many({table: df}, {table: layout} if layout else None)

    def replace_many(
        self, frames: Mapping[str, DataFrame], layouts: Mapping[str, Layout] | None = None
    ) -> None:
        """Replace several tables together: every new table is staged before
        any name moves, so one failed query changes none of them."""
        layouts = dict(layouts or {})
        staged: dict[str, str] = {}
        try:
            for table, df in frames.items():
                staged[table] = self._stage(df, table, layouts.get(table) or layout_of(table))
        except Exception:
            for stage in staged.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(stage)}")
            raise
        for table, stage in staged.items():
            self._switch(table, stage)

    def replace_if(self, table: str, df: DataFrame, watch: Watch, accept: Callable[[], bool]) -> bool:
        """Write ``df`` and let it replace ``table`` only if ``accept`` agrees
        after the write. ``watch`` gets the rows on their way to the files, to
        observe them. Until then, and on refusal, the old table stays."""
        layout = layout_of(table)
        if layout.cluster_by:
            raise ValueError(f"rows of {table} are sorted as they are written and cannot be watched")
        stage = self._stage(df, table, layout, watch)
        if accept():
            self._switch(table, stage)
            return True
        self.spark.sql(f"DROP TABLE {self.qualified(stage)}")
        return False

    def create_empty(self, table: str, schema: StructType, layout: Layout | None = None) -> None:
        """Create (or replace) ``table`` as an empty table of ``schema``."""
        self.replace(table, self.spark.createDataFrame([], schema), layout)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows; creates the table with its layout on first use."""
        if self.has(table):
            stored = self.qualified(self.stored_name(table))
            _stored_form(table, df).select(*self.spark.table(stored).columns).write.insertInto(stored)
        else:
            self.replace(table, df)

    def replace_parts(self, table: str, column: str, values: Iterable, df: DataFrame) -> None:
        """Replace the partitions of ``table`` whose ``column`` is one of
        ``values`` with the rows of ``df``, all of which belong to them. Other
        partitions stay as they are. Running again gives the same table.

        ``df`` may read the partitions it replaces: its rows are first
        checkpointed to the shared checkpoint folder, which also frees the write
        from the lineage. The new files are complete before any is swapped in."""
        rows = _stored_form(table, df).select(*self.raw(table).columns).checkpoint(eager=True)
        filled = {r[0] for r in rows.select(column).distinct().collect()}  # one per partition
        stored = self.qualified(self.stored_name(table))
        # insertInto takes the overwrite mode from the session, not from
        # writer options; dynamic mode limits the overwrite to df's partitions.
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(mode_key, None)
        self.spark.conf.set(mode_key, "dynamic")
        try:
            self._arranged(rows, layout_of(table)).write.insertInto(stored, overwrite=True)
        finally:
            if previous is None:
                self.spark.conf.unset(mode_key)
            else:
                self.spark.conf.set(mode_key, previous)
        for value in set(values) - filled:
            quoted = "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
            self.spark.sql(f"ALTER TABLE {stored} DROP IF EXISTS PARTITION (`{column}` = {quoted})")

    def delete_rows(self, table: str, condition: Column) -> None:
        """Delete the rows of a partitioned table that meet ``condition``,
        rewriting only the partitions that hold some."""
        met = F.coalesce(condition, F.lit(False))
        self.change_rows(table, met, lambda rows: rows.where(~met))

    def change_rows(self, table: str, condition: Column, change: Callable[[DataFrame], DataFrame]) -> None:
        """Let ``change`` turn the rows of a partitioned table into new ones, in
        the partitions that hold rows which meet ``condition``. It must leave
        other rows as they are, and every row in its partition.

        If that is every partition, the table is written anew in one pass: rows
        come in the order of their files, so they are not sorted again."""
        column = layout_of(table).partition_by
        parts = [r[0] for r in self.raw(table).where(condition).select(column).distinct().collect()]  # one per partition
        if parts and len(parts) == len(self.partitions(table)):
            self.replace(table, change(self.raw(table)), Layout(partition_by=column))
        elif parts:
            held = F.col(column).isin(parts) | (F.col(column).isNull() if None in parts else F.lit(False))
            self.replace_parts(table, column, parts, change(self.raw(table).where(held)))

    def notice_changes(self, *tables: str) -> None:
        """Look at the files of tables anew, after another session, such as that
        of a stream's batches, has written to them."""
        for table in tables:
            if self.has(table):
                self.spark.catalog.refreshTable(self.qualified(self.stored_name(table)))

    def drop_table(self, table: str) -> bool:
        """Drop a table if present; returns whether it existed."""
        if not self.has(table):
            return False
        stored = self.stored_name(table)
        if stored != table:
            self.spark.sql(f"DROP VIEW {self.qualified(table)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(stored)}")
        return True

    def partitions(self, table: str) -> list[str]:
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(self.stored_name(table))}").collect()]

    def row_counts(self, tables: Sequence[str], label: str = "table_name") -> DataFrame:
        """One row per table: its name and row count, computed lazily."""
        parts = [
            self.raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias(label), F.col("row_count")
            )
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
