"""Loading the incoming sale feed into the sales table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_date
from ledgerline.operators import contract as C
from ledgerline.plans.dataset import Dataset
from ledgerline.schemas import LOAD_ID, REQUIRED_SALE_COLUMNS

QUARANTINE = "sales_quarantine"
# Loads that began; the sale days that each touched; the last line of every file
# that a finished load read, with a row of its own without a file.
STARTED = "sales_feed_started"
TOUCHED = "sales_feed_touched_days"
LOADED = "sales_feed_loaded"


def _new_lines(ds: Dataset, lines: DataFrame) -> DataFrame:
    """Lines beyond the last one loaded of their file, so a file that is sent
    again with more lines adds just those."""
    if not ds.has(LOADED):
        return lines
    done = ds.raw(LOADED).groupBy("feed_file").agg(F.max("last_line").alias("_done"))
    fresh = F.col("_done").isNull() | (F.col("line_no") > F.col("_done"))
    return lines.join(done, "feed_file", "left").where(fresh).drop("_done")


def _undo_unfinished_loads(ds: Dataset) -> None:
    """Delete the rows of loads that began and did not end. Every row carries
    the id of its load, so equal rows of other loads stay."""
    if not ds.has(STARTED):
        return
    begun = ds.raw(STARTED)
    if ds.has(LOADED):
        begun = begun.join(ds.raw(LOADED), LOAD_ID, "left_anti")
    stopped = [r[0] for r in begun.select(LOAD_ID).collect()]  # loads stopped since the last one that ended
    if stopped:
        for table in {"sales", QUARANTINE} & set(ds.tables()):
            ds.delete_rows(table, F.col(LOAD_ID).isin(stopped))
        ds.replace(STARTED, ds.raw(STARTED).where(~F.col(LOAD_ID).isin(stopped)))


def load_feed(ds: Dataset, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw feed lines, append accepted records to ``sales`` and
    rejected lines, with their outcome, to the quarantine table.

    Each load has an id, which is recorded before and after the tables are
    written and kept with every row. Lines of finished loads are passed over, so
    running again on the same files adds nothing twice. What a stopped load left
    behind is deleted before the next one begins; one load runs at a time.
    Returns (accepted rows, quarantined lines) of this run.
    """
    _undo_unfinished_loads(ds)
    load = F.lit(uuid.uuid4().hex).alias(LOAD_ID)
    ds.append(STARTED, ds.spark.range(1).select(load))
    envelopes = C.envelope_records(C.classify_lines(_new_lines(ds, lines))).drop("_record").checkpoint()
    accepted, rejected = C.accepted_sales(envelopes), C.quarantined_lines(envelopes)
    ds.append("sales", accepted.select("*", load))
    ds.append(QUARANTINE, rejected.select("*", load))
    ds.append(TOUCHED, accepted.select(utc_date("date_time").alias("touched_day"), load).distinct())
    files = envelopes.groupBy("feed_file").agg(F.max("line_no").alias("last_line"))
    end = ds.spark.range(1).select(F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("long").alias("last_line"))
    ds.append(LOADED, files.unionByName(end).select("*", load))
    return accepted, rejected


def required_column_gate(ds: Dataset, lines: DataFrame) -> DataFrame:
    """Count JSON-object records lacking order_id, date_time or payload.
    Loads the feed only when every count is 0; otherwise refuses and leaves
    the sales table unchanged. Returns (column_name, missing_rows)."""
    counts = C.missing_required(lines, REQUIRED_SALE_COLUMNS)
    rows = counts.collect()  # one row per required column
    if all(r.missing_rows == 0 for r in rows):
        load_feed(ds, lines)
    return ds.spark.createDataFrame(rows, "column_name string, missing_rows bigint")
