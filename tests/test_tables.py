"""Table maintenance: staged replace, build guards, backups, restores, feed loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import compare
from ledgerline.plans import build
from ledgerline.plans.dataset import Dataset, stored_sales
from ledgerline.plans.feed import LOADED, QUARANTINE, load_feed, required_column_gate
from ledgerline.schemas import SALE_SCHEMA, STORED_FACTS
from ledgerline.sources import tables as T

UTC = dt.timezone.utc


@pytest.fixture()
def built(spark, folder_small):
    ds = Dataset.fresh(spark)
    build.bootstrap(
        ds,
        T.customer_master(spark, folder_small),
        T.product_master(spark, folder_small),
        T.sale_records(spark, folder_small),
    )
    return ds


def test_failed_replace_keeps_old_table(spark, built):
    before = built.read("sales").count()
    broken = built.raw("sales").withColumn("order_id", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(Exception, match="boom"):
        built.replace("sales", broken)
    assert built.read("sales").count() == before
    stored = [t for t in spark.catalog.listTables(built.name) if not t.isTemporary]
    assert len(stored) == 2 * len(built.tables())  # each name and the table behind it


def test_sales_partitioned_by_hidden_day(spark, built, folder_small):
    parts = built.partitions("sales")
    assert parts and all(p.startswith("sale_day=") for p in parts)
    assert "sale_day" not in built.read("sales").columns
    # A filter on the day column prunes partitions.
    plan = built.raw("sales").where("sale_day = DATE'2024-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_day" in plan


def test_bootstrap_refuses_missing_required_values(spark, built, folder_small):
    before = {t: built.read(t).count() for t in build.MAINTAINED_TABLES}
    bad = T.sale_records(spark, folder_small).limit(5).withColumn("payload", F.lit("null"))
    with pytest.raises(Exception, match="without payload"):
        build.bootstrap(built, T.customer_master(spark, folder_small), T.product_master(spark, folder_small), bad)
    assert {t: built.read(t).count() for t in build.MAINTAINED_TABLES} == before


def test_rerun_replaces_instead_of_appending(spark, built, folder_small):
    counts = dict(build.bootstrap(
        built, T.customer_master(spark, folder_small), T.product_master(spark, folder_small), T.sale_records(spark, folder_small)
    ).collect())
    assert counts["sales"] == T.sale_records(spark, folder_small).count()


def test_backup_damage_restore(spark, built):
    build.backup(built)
    assert "sale_day=" in built.partitions("sales_bak")[0]
    built.replace("customers", built.raw("customers").limit(3))
    rows = {r.table_name: r for r in build.restore(built).collect()}
    assert all(r.matches_backup for r in rows.values())
    assert built.has("customers_bak")
    dropped = build.drop_backups(built)
    assert all(existed and not after for _, existed, after in dropped)
    assert build.drop_backups(built)[0][1] is False


def test_restore_needs_every_backup(spark, built):
    build.backup(built)
    built.drop_table("products_bak")
    before = built.read("customers").count()
    built.replace("customers", built.raw("customers").limit(1))
    with pytest.raises(RuntimeError):
        build.restore(built)
    assert built.read("customers").count() == 1 != before


def test_restore_as_of_picks_newest_snapshot_and_fails_when_none(spark, built, folder_small):
    snaps = T.customer_snapshots(spark, folder_small)
    build.restore_as_of(built, "customers", snaps, dt.datetime(2024, 2, 15, tzinfo=UTC))
    feb = snaps.where(F.col("snapshot_at") == F.lit(dt.datetime(2024, 2, 1, 5, tzinfo=UTC))).count()
    assert built.read("customers").count() == feb
    with pytest.raises(RuntimeError):
        build.restore_as_of(built, "customers", snaps, dt.datetime(2023, 1, 1, tzinfo=UTC))
    assert built.read("customers").count() == feb


def test_feed_load_is_idempotent_and_complete(spark, built, folder_small):
    lines = T.sale_feed_lines(spark, folder_small)
    before = built.read("sales").count()
    accepted, quarantined = load_feed(built, lines)
    n_acc, n_q = accepted.count(), quarantined.count()
    assert n_acc + n_q == lines.count()
    load_feed(built, lines)
    assert built.read("sales").count() == before + n_acc
    assert built.read(QUARANTINE).count() == n_q


def test_required_gate_refuses_and_keeps_sales(spark, built, folder_small):
    before = built.read("sales").count()
    counts = dict(required_column_gate(built, T.sale_feed_lines(spark, folder_small)).collect())
    assert set(counts) == {"order_id", "date_time", "payload"}
    if any(counts.values()):
        assert built.read("sales").count() == before


def test_snapshot_and_regression(spark, built):
    location = f"{built.location}/snap"
    saved = {r.table_name: r.row_count for r in build.snapshot(built, ["customers"], location, dt.datetime.now(UTC)).collect()}
    assert saved["customers"] == built.read("customers").count()
    baseline = spark.read.parquet(f"{location}/customers")
    report = build.regression_report({"customers": built.read("customers"), "products": built.read("products")}, {"customers": baseline})
    got = {r.table_name: r.status for r in report.collect()}
    assert got == {"customers": "OK", "products": "ERROR"}
    damaged = built.read("customers").limit(1)
    assert build.regression_report({"customers": damaged}, {"customers": baseline}).first().status == "ERROR"


def test_sale_day_is_that_of_utc(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 23, 59, tzinfo=UTC), None, "{}", "f")],
        "order_id bigint, date_time timestamp, log_source string, payload string, source_file string",
    )
    assert stored_sales(df).first().sale_day == dt.date(2024, 1, 1)


def test_create_empty_table_with_layout(spark):
    from ledgerline.plans.dataset import Layout
    from ledgerline.schemas import SALE_SCHEMA
    from pyspark.sql.types import DateType, StructField, StructType

    ds = Dataset.fresh(spark)
    schema = StructType(SALE_SCHEMA.fields + [StructField("sale_day", DateType())])
    ds.create_empty("sales", schema, Layout(partition_by="sale_day"))
    assert ds.read("sales").count() == 0 and ds.read("sales").columns == SALE_SCHEMA.fieldNames()
    ds.create_empty("sales", schema, Layout(partition_by="sale_day"))
    assert ds.tables() == ["sales"]


def test_feed_load_after_an_interrupted_run_adds_each_record_once(spark, built, folder_small):
    lines = T.sale_feed_lines(spark, folder_small)
    base_sales = built.read("sales").count()
    # An earlier run wrote its sales and quarantine rows, then stopped
    # before recording its files as loaded.
    load_feed(built, lines)
    built.drop_table(LOADED)
    accepted, quarantined = load_feed(built, lines)
    n_acc, n_q = accepted.count(), quarantined.count()
    assert n_acc + n_q == lines.count()
    assert built.read("sales").count() == base_sales + n_acc
    assert built.read(QUARANTINE).count() == n_q
    # Every sale from other files is still there, on touched days too.
    feed_files = lines.select(F.col("feed_file").alias("source_file")).distinct()
    assert built.read("sales").join(feed_files, "source_file", "left_anti").count() == base_sales


def test_feed_files_sent_again_add_their_new_lines_and_keep_old_sales(spark):
    """Feed lines made up for the test."""

    def feed(*rows):
        good = '{"order_id":%d,"date_time":"2024-01-02T03:04:05Z","log_source":"online","payload":{"order_id":%d}}'
        return spark.createDataFrame(
            [(f, n, good % (o, o) if o else "broken") for f, n, o in rows], "feed_file string, line_no bigint, line string"
        )

    ds = Dataset.fresh(spark)
    build.create_tables(ds, ("sales",))
    # A sale of the same day that came from a file of the same name.
    earlier = [(1, dt.datetime(2024, 1, 2, tzinfo=UTC), None, "{}", "a")]
    ds.append("sales", spark.createDataFrame(earlier, ds.read("sales").schema))
    loads = [feed(("a", 1, 2), ("a", 2, None)), feed(("a", 1, 2), ("a", 2, None), ("a", 3, 3), ("a", 4, None)), feed(("b", 1, 4))]
    got = [[frame.count() for frame in load_feed(ds, lines)] for lines in loads]
    assert got == [[1, 1], [1, 1], [1, 0]]
    assert sorted(r.order_id for r in ds.read("sales").collect()) == [1, 2, 3, 4]
    assert ds.read(QUARANTINE).count() == 2


def test_restore_compares_rows_only_where_digests_differ(spark, monkeypatch):
    """Customers made up for the test."""
    ds = Dataset.fresh(spark)
    ds.replace("customers", spark.createDataFrame([(1, "A"), (1, "A"), (None, "B")], "customer_id long, customer_name string"))
    build.backup(ds, ["customers"])
    ds.replace("customers", ds.raw("customers").limit(1))

    def compared(*_):
        raise AssertionError("equal tables were compared row by row")

    monkeypatch.setattr(compare, "diff_totals", compared)
    assert [tuple(r) for r in build.restore(ds, ["customers"]).collect()] == [("customers", 3, True)]


def test_sales_are_arranged_before_their_payloads_are_typed(spark, monkeypatch):
    """A sale made up for the test. Typed values are not moved with the rows."""
    arranged, moved = Dataset._arranged, []

    def watched(self, df, layout):
        moved.extend(df.columns)
        return arranged(self, df, layout)

    monkeypatch.setattr(Dataset, "_arranged", watched)
    ds = Dataset.fresh(spark)
    sale = (1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), None, '{"revenue":5}', "f")
    ds.replace("sales", spark.createDataFrame([sale], SALE_SCHEMA))
    assert "payload" in moved and not set(moved) & set(STORED_FACTS.values())
    assert ds.raw("sales").first()[STORED_FACTS["revenue"]] == 5


def test_feed_lines_in_one_piece_are_dealt_to_more_tasks(spark, folder_small, monkeypatch):
    monkeypatch.setattr(T, "FEED_TASK_BYTES", 2000)
    lines = T.sale_feed_lines(spark, folder_small)
    assert lines.rdd.getNumPartitions() > 1 and lines.count() == 150
