"""Streaming jobs over landing folders of sale records and feed lines."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators import analyses as A
from ledgerline.operators import contract as C
from ledgerline.operators.sales import joined_revenue, joined_sales, with_stored_facts
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.feed import QUARANTINE
from ledgerline.schemas import LOAD_ID, SALE_SCHEMA

FEED_LINE_SCHEMA = StructType(
    [
        StructField("feed_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

SALE_RECORD_SCHEMA = StructType([StructField(f.name, f.dataType, True) for f in SALE_SCHEMA.fields])


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads and where it keeps its progress. Both must
    be on shared storage so that a restarted driver finds them."""

    landing: str
    checkpoint: str


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``landing``, oldest first. Files that arrive
    late are read however old they are; by default Spark passes over any that
    is a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query: StreamingQuery, wait: bool, ds: Dataset, *tables: str) -> StreamingQuery:
    """Without ``wait``, readers call ``ds.notice_changes`` themselves."""
    if wait:
        query.awaitTermination()
        ds.notice_changes(*tables)
    return query


def _appended_once(ds: Dataset, paths: StreamPaths, write: Callable[[DataFrame, Column], None], tables: Sequence[str]):
    """A handler that appends every micro-batch to tables exactly once.

    Rows carry the id of their batch. A batch that was cut short comes again
    under the same id when the stream restarts; so the first batch of a run
    deletes what an earlier attempt left before it is written."""
    stream = uuid.uuid5(uuid.NAMESPACE_URL, paths.checkpoint).hex
    begun = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        load = f"{stream}-{batch_id}"
        if not begun:
            begun.append(batch_id)
            ds.notice_changes(*tables)
            for table in tables:
                if ds.has(table):
                    ds.delete_rows(table, F.col(LOAD_ID) == load)
        write(batch, F.lit(load).alias(LOAD_ID))

    return publish


def stream_joined_sales(
    spark: SparkSession,
    paths: StreamPaths,
    customers: DataFrame,
    products: DataFrame,
    ds: Dataset,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Join each arriving sale to the (static) masters and append the joined
    rows to table joined_sales of ``ds``, exactly once across restarts. Runs
    until the files present at start are processed (``availableNow``)."""
    sales = with_stored_facts(read_landing(spark, paths.landing, SALE_RECORD_SCHEMA, files_per_batch))

    def write(batch: DataFrame, load: Column) -> None:
        ds.append("joined_sales", joined_sales(batch, customers, products).select("*", load))

    query = (
        sales.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_appended_once(ds, paths, write, ["joined_sales"]))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait, ds, "joined_sales")


def stream_category_sales(
    spark: SparkSession,
    paths: StreamPaths,
    customers: DataFrame,
    products: DataFrame,
    result: tuple[Dataset, str],
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep revenue per (UTC sale day, category) current as sale files
    arrive. Late sales add to their own sale day; no watermark drops them.

    Each micro-batch is joined and summed like a batch job, so adaptive execution
    deals with large masters and hot customers. Its sums are kept in a table
    beside the result, apart from those of all batches before it: a batch that
    comes again after a stop replaces its own. That table has two rows per (day,
    category) at most, so it grows with the calendar, not with the data. After
    each micro-batch the result table is replaced (staged swap) with the complete
    current sums."""
    ds, table = result
    kept = f"{table}_sums"
    stream = uuid.uuid5(uuid.NAMESPACE_URL, paths.checkpoint).hex
    sales = read_landing(spark, paths.landing, SALE_RECORD_SCHEMA, files_per_batch)

    def totals(sums: DataFrame) -> DataFrame:
        return sums.groupBy("sales_date", "product_category").agg(F.sum("total_revenue").alias("total_revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = A.category_sales_by_date(joined_revenue(batch, customers, products, by_day=True))
        sums = sums.withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id:
            if not ds.has(kept):
                raise RuntimeError(f"the sums of earlier batches are missing: {kept}")
            ds.notice_changes(kept)
            earlier = ds.raw(kept).where((F.col("stream") == stream) & (F.col("batch") < batch_id))
            sums = sums.unionByName(totals(earlier).withColumn("batch", F.lit(batch_id - 1).cast("long")))
        ds.replace(kept, sums.withColumn("stream", F.lit(stream)))
        ds.replace(table, totals(ds.raw(kept)))

    query = (
        sales.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait, ds, table)


def stream_feed_validation(
    spark: SparkSession,
    paths: StreamPaths,
    ds: Dataset,
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Validate feed lines as they land. Accepted records are appended to table
    sales of ``ds``, partitioned by sale day, rejected lines to its quarantine
    with their outcome. A line's outcome depends on that line alone, and each
    line lands once across restarts.

    Lines are classified in the stream's own plan: the rules are many, and
    putting them together for every micro-batch would take longer than the check."""
    lines = read_landing(spark, paths.landing, FEED_LINE_SCHEMA, files_per_batch)
    checked = C.envelope_records(C.classify_lines(lines)).drop("_record")

    def write(batch: DataFrame, load: Column) -> None:
        envelopes = batch.persist()
        ds.append("sales", C.accepted_sales(envelopes).select("*", load))
        ds.append(QUARANTINE, C.quarantined_lines(envelopes).select("*", load))
        envelopes.unpersist()

    query = (
        checked.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_appended_once(ds, paths, write, ["sales", QUARANTINE]))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait, ds, "sales", QUARANTINE)
