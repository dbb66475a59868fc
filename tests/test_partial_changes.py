"""Changes that touch only what differs, and tables that stay whole meanwhile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import try_instant
from ledgerline.jobs import changes, tables
from ledgerline.operators import compare
from ledgerline.operators.checks import Check
from ledgerline.operators.sales import sale_facts
from ledgerline.plans import build, feed, litmus, refresh
from ledgerline.plans.dataset import Dataset, Layout
from ledgerline.plans.deploy import deploy_differences
from ledgerline.schemas import SALE_DAY
from ledgerline.sources import tables as T
from tests.reference import assert_same, duck

UTC = dt.timezone.utc
CUSTOMER = "customer_id bigint, customer_name string, birthday date, gender string, prefecture string, is_premium boolean"
PRODUCT = "product_id bigint, product_name string, product_category string, cost double"
LINES = "feed_file string, line_no bigint, line string"


def sale_line(order: int, day: int, revenue: int = 10) -> str:
    """A feed line made up for the test."""
    return (
        f'{{"order_id":{order},"date_time":"2024-01-{day:02}T05:00:00Z","log_source":"online",'
        f'"payload":{{"order_id":{order},"customer_id":1,"product_id":7,"quantity":1,"revenue":{revenue}}}}}'
    )


@pytest.fixture()
def shop(spark):
    """A made-up dataset: one customer, one product, a sale on each of six days."""
    ds = Dataset.fresh(spark)
    build.create_tables(ds)
    ds.replace("customers", spark.createDataFrame([(1, "Ann", None, None, "x", True)], CUSTOMER))
    ds.replace("products", spark.createDataFrame([(7, "Tea", "food", 2.0)], PRODUCT))
    feed.load_feed(ds, spark.createDataFrame([("a", i, sale_line(i, i)) for i in range(1, 7)], LINES))
    return ds


def files_by_day(rows, day):
    return {r[0]: r[1] for r in rows.groupBy(day).agg(F.sort_array(F.collect_set("_metadata.file_path"))).collect()}


def test_refresh_rewrites_only_the_days_a_load_touched(spark, shop):
    analysis = refresh.category_sales(shop)
    refresh.refresh_in_full(shop, "revenue", analysis)
    refresh.refresh_touched_days(shop, "revenue", analysis)
    before = files_by_day(shop.raw("_result_revenue"), "sales_date")
    feed.load_feed(shop, spark.createDataFrame([("b", 1, sale_line(20, 2)), ("b", 2, sale_line(21, 9)), ("b", 3, "broken")], LINES))
    report = refresh.refresh_touched_days(shop, "revenue", analysis)
    assert sorted(map(tuple, report.collect())) == [(dt.date(2024, 1, 2), "food", 10, 20), (dt.date(2024, 1, 9), "food", None, 10)]
    after = files_by_day(shop.raw("_result_revenue"), "sales_date")
    assert {day for day in after if after[day] != before.get(day)} == {dt.date(2024, 1, 2), dt.date(2024, 1, 9)}
    assert compare.diff_tables(analysis(shop.raw("sales")), shop.read("_result_revenue").select("sales_date", "product_category", "total_revenue")).isEmpty()
    assert refresh.refresh_touched_days(shop, "revenue", analysis).isEmpty()


def test_incremental_refresh_equals_a_full_recompute(spark, folder_small):
    got = {(r[0], r[1]): (r[2], r[3]) for r in changes.incremental_refresh(spark, folder_small).collect()}
    ds = Dataset.fresh(spark)
    ds.replace_many({"customers": T.customer_master(spark, folder_small), "products": T.product_master(spark, folder_small)})
    analysis = refresh.category_sales(ds)
    old = {(r[0], r[1]): r[2] for r in analysis(T.sale_records(spark, folder_small)).collect()}
    loaded, _ = feed.load_feed(ds, T.sale_feed_lines(spark, folder_small))
    columns = T.sale_records(spark, folder_small).columns
    everything = T.sale_records(spark, folder_small).unionByName(loaded.select(*columns))
    new = {(r[0], r[1]): r[2] for r in analysis(everything).collect()}
    days = {r[0].date() for r in loaded.select("date_time").collect()}
    assert got == {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if k[0] in days}


@pytest.mark.parametrize("stopped_after", ["sales", feed.QUARANTINE, feed.TOUCHED])
def test_a_stopped_load_leaves_nothing_twice(spark, shop, monkeypatch, stopped_after):
    """The file has grown when the load runs again, and one of its sales equals
    an earlier one."""
    lines = [("a", 7, sale_line(1, 1)), ("a", 8, sale_line(8, 8)), ("a", 9, "broken")]
    append = Dataset.append

    def stops(self, table, df):
        append(self, table, df)
        if table == stopped_after:
            raise KeyboardInterrupt

    monkeypatch.setattr(Dataset, "append", stops)
    with pytest.raises(KeyboardInterrupt):
        feed.load_feed(shop, spark.createDataFrame(lines, LINES))
    monkeypatch.undo()
    grown = spark.createDataFrame([*lines, ("a", 10, sale_line(9, 8))], LINES)
    for _ in range(2):
        feed.load_feed(shop, grown)
    assert sorted(r.order_id for r in shop.read("sales").collect()) == [1, 1, 2, 3, 4, 5, 6, 8, 9]
    assert shop.read(feed.QUARANTINE).count() == 1


def test_a_stop_at_any_point_leaves_a_whole_table(spark, shop, monkeypatch):
    seen, sql = [], type(spark).sql

    def watched(self, query, *args, **kwargs):
        out = sql(self, query, *args, **kwargs)
        if query.startswith(("ALTER", "CREATE", "DROP")):
            seen.append(shop.raw("sales").count())
        return out

    monkeypatch.setattr(type(spark), "sql", watched)
    shop.replace("sales", shop.raw("sales").where("order_id < 3"))
    monkeypatch.undo()
    assert seen == [2, 2] and shop.read("sales").count() == 2


def test_time_filters_skip_days(spark, shop):
    two = shop.between("sales", dt.datetime(2024, 1, 2, 5, tzinfo=UTC), dt.datetime(2024, 1, 4, 4, 59, tzinfo=UTC))
    assert sorted(r.order_id for r in two.collect()) == [2, 3]
    assert len({f for f in two.inputFiles()}) >= 2
    plan = two._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_day" in plan and "sale_day=2024-01-05" not in plan
    assert shop.newest_time("sales") == dt.datetime(2024, 1, 6, 5, tzinfo=UTC)
    latest = refresh.latest_rows(shop, "sales", 2)
    assert sorted(r.order_id for r in latest.collect()) == [4, 5, 6] and SALE_DAY not in latest.columns


def test_stored_sales_need_no_payload(spark, shop):
    build.rebuild_joined_sales(shop)
    plan = refresh.category_sales(shop)(shop.raw("sales"))._jdf.queryExecution().executedPlan().toString()
    assert "json_tuple" not in plan and "payload" not in plan.replace("ReadSchema", "").split("PartitionFilters")[0]
    stored, parsed = sale_facts(shop.raw("sales")), sale_facts(shop.read("sales"))
    assert compare.diff_tables(parsed, stored).isEmpty()


def test_watched_table_is_published_only_if_sound(spark, shop):
    build.rebuild_joined_sales(shop)
    rows = shop.read("joined_sales")
    sound = [Check("ann", "customer_name = 'Ann'"), Check("no_order", "order_id IS NULL", False)]
    report = litmus.rebuild_if_sound(shop, "joined_sales", rows.where("order_id > 1"), sound)
    assert sorted(tuple(r) for r in report.collect()) == [("ann", "positive", 5, True), ("no_order", "negative", 0, True)]
    assert shop.read("joined_sales").count() == 5
    with pytest.raises(AssertionError, match="1 of 2 litmus checks failed"):
        late = shop.read("joined_sales").where("order_id > 3")
        litmus.rebuild_if_sound(shop, "joined_sales", late, [*sound[:1], Check("bob", "customer_name = 'Bob'")])
    assert shop.read("joined_sales").count() == 5
    assert tuple(shop.read(litmus.TOTALS).first()) == (1, 1)
    assert {r.check_name: r.row_count for r in shop.read(litmus.REPORT).collect()} == {"ann": 3, "bob": 0}


def test_only_differing_parts_are_deployed(spark, shop, monkeypatch):
    production = Dataset.fresh(spark)
    build.rebuild_joined_sales(shop)
    older = shop.read("sales").where("order_id <> 3").unionByName(shop.read("sales").where("order_id = 5"))
    build.bootstrap(production, shop.read("customers"), shop.read("products"), older)
    kept = files_by_day(production.raw("sales"), SALE_DAY)
    monkeypatch.setattr(Dataset, "replace_many", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deploy_differences(production, shop)
    monkeypatch.undo()
    assert files_by_day(production.raw("sales"), SALE_DAY) == kept
    done = sorted(map(tuple, deploy_differences(production, shop).collect()), key=str)
    assert done == [("joined_sales", None, 6, 6), ("sales", dt.date(2024, 1, 3), 0, 1), ("sales", dt.date(2024, 1, 5), 2, 1)]
    now = files_by_day(production.raw("sales"), SALE_DAY)
    assert {day for day in now if now[day] != kept.get(day)} == {dt.date(2024, 1, 3), dt.date(2024, 1, 5)}
    assert deploy_differences(production, shop).isEmpty()
    for table in build.MAINTAINED_TABLES:
        assert compare.diff_tables(shop.read(table), production.read(table)).isEmpty()


def test_a_failed_deployment_is_put_back(spark, shop, monkeypatch):
    production = Dataset.fresh(spark)
    build.rebuild_joined_sales(shop)
    build.bootstrap(production, shop.read("customers").limit(0), shop.read("products"), shop.read("sales").where("order_id < 5"))
    before = {t: production.read(t).collect() for t in build.MAINTAINED_TABLES}
    replace_many, calls = Dataset.replace_many, []

    def fails_second(self, *args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("full disk")
        return replace_many(self, *args)

    monkeypatch.setattr(Dataset, "replace_many", fails_second)
    with pytest.raises(RuntimeError, match="full disk"):
        deploy_differences(production, shop)
    monkeypatch.undo()
    assert {t: sorted(production.read(t).collect()) for t in before} == {t: sorted(rows) for t, rows in before.items()}


def test_digests_tell_moved_nulls_and_repeats_apart(spark):
    schema = "part int, a string, b string"
    one = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, "z", "z"), (None, "n", "n"), (5, "s", "s")], schema)
    other = spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (2, "x", "y"), (3, "z", "z"), (None, "n", "m"), (6, "t", "t")], schema)
    found = compare.differing_parts(one, other, F.col("part")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1), (2, 1, 2), (None, 1, 1), (5, 1, 0), (6, 0, 1)}
    assert compare.changed_rows(one, other, F.col("part")) == (3, 4)
    assert compare.changed_rows(one, one.repartition(3), F.col("part")) == (0, 0)


def test_both_keys_of_a_curve_skip_files(spark):
    ds = Dataset.fresh(spark)
    rows = spark.range(20_000).select("id", (F.hash("id") % 5000).alias("other"), F.lit("x").alias("text"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ds.replace("curved", rows, Layout(cluster_by=("id", "other"), interleaved=True))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = ds.raw("curved")
    assert compare.diff_tables(rows, stored).isEmpty()
    files = stored.groupBy("_metadata.file_path").agg(*[f(c) for c in ("id", "other") for f in (F.min, F.max)]).collect()
    assert len(files) >= 50
    for value, low in ((7000, 1), (0, 3)):
        assert sum(f[low] <= value <= f[low + 1] for f in files) <= len(files) / 4


def test_sales_clustered_by_two_keys_are_complete(spark, folder_small):
    found = tables.cluster_by_keys(spark, folder_small).collect()
    assert sum(r.row_count for r in found) == T.sale_records(spark, folder_small).count()
    assert all(r.first_order_id <= r.last_order_id for r in found)


def test_times_finer_than_a_microsecond_are_cut(spark):
    texts = ["2024-01-01T00:00:00.123456789Z", "2024-01-01T09:00:00.1234567+09:00", "2024-01-01T00:00:00.5Z", "2024-01-01T00:00:00Z", "2024-01-01"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    micros = [r[0] for r in rows.orderBy("i").select(F.unix_micros(try_instant(F.col("t"))) % 1_000_000).collect()]
    assert micros == [123456, 123456, 500000, 0, None]


@pytest.mark.parametrize("folder", ["folder_small", "folder_odd"])
def test_partial_deployment_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(changes.partial_deployment(spark, path).collect(), duck(path).sql(changes.PARTIAL_DEPLOYMENT_SQL).fetchall())
