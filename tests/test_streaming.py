"""Streams that stop in the middle of a batch write each row once."""

import datetime as dt
import json
import os

import pytest
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.feed import QUARANTINE
from ledgerline.session import fresh_path
from ledgerline.streaming.sales import SALE_RECORD_SCHEMA, StreamPaths, stream_category_sales, stream_feed_validation


def test_a_batch_cut_short_is_not_written_twice(spark, monkeypatch):
    """Feed lines made up for the test."""

    def lines(*orders):
        rows = [
            ("f", n, json.dumps({"order_id": n, "date_time": "2024-01-02T00:00:00Z", "payload": {"order_id": n}}) if n % 3 else "broken")
            for n in orders
        ]
        return spark.createDataFrame(rows, "feed_file string, line_no bigint, line string").coalesce(1)

    paths, ds = StreamPaths(fresh_path(spark, "landing"), fresh_path(spark, "progress")), Dataset.fresh(spark)
    lines(1, 2, 3).write.parquet(paths.landing)
    append = Dataset.append

    def stops(self, table, df):
        append(self, table, df)
        if table == "sales":
            raise RuntimeError("stopped")

    monkeypatch.setattr(Dataset, "append", stops)
    with pytest.raises(Exception, match="stopped"):
        stream_feed_validation(spark, paths, ds)
    monkeypatch.undo()
    stream_feed_validation(spark, paths, ds)
    lines(4, 5, 6).write.mode("append").parquet(paths.landing)
    for _ in range(2):
        stream_feed_validation(spark, paths, ds)
    assert sorted(r.order_id for r in ds.read("sales").collect()) == [1, 2, 4, 5]
    assert sorted(r.line_no for r in ds.read(QUARANTINE).collect()) == [3, 6]


def test_a_repeated_batch_replaces_its_own_sums(spark, monkeypatch):
    """Sales made up for the test. No state is kept apart from the tables."""
    when = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

    def sales(*orders):
        rows = [(n, when, "online", json.dumps({"customer_id": 1, "product_id": 7, "revenue": n}), "f") for n in orders]
        return spark.createDataFrame(rows, SALE_RECORD_SCHEMA).coalesce(1)

    customers = spark.createDataFrame([(1, "A")], "customer_id long, customer_name string")
    products = spark.createDataFrame([(7, "toys")], "product_id long, product_category string")
    paths, ds = StreamPaths(fresh_path(spark, "landing"), fresh_path(spark, "progress")), Dataset.fresh(spark)
    sales(1, 2).write.parquet(paths.landing)
    stream_category_sales(spark, paths, customers, products, (ds, "totals"))
    sales(10).write.mode("append").parquet(paths.landing)
    replace = Dataset.replace

    def stops(self, table, df, layout=None):
        if table == "totals":
            raise RuntimeError("stopped")
        replace(self, table, df, layout)

    monkeypatch.setattr(Dataset, "replace", stops)
    with pytest.raises(Exception, match="stopped"):
        stream_category_sales(spark, paths, customers, products, (ds, "totals"))
    monkeypatch.undo()
    stream_category_sales(spark, paths, customers, products, (ds, "totals"))
    assert [r.total_revenue for r in ds.read("totals").collect()] == [13]
    assert not os.path.exists(f"{paths.checkpoint.removeprefix('file:')}/state")
