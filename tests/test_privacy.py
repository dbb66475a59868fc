"""Erasing and masking customers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import analyses, privacy
from ledgerline.operators.privacy import masked_id
from ledgerline.plans import build
from ledgerline.plans import privacy as P
from ledgerline.plans.dataset import Dataset
from ledgerline.schemas import SALE_SCHEMA
from ledgerline.sources import tables as T
from tests.reference import assert_same


def test_masked_ids_are_others_and_different(spark):
    edges = [0, 1, -1, (1 << 31) - 1, 1 << 31, 1 << 62, (1 << 63) - 1, -(1 << 63), None, *range(2, 3000)]
    ids = spark.createDataFrame([(i,) for i in edges], "id long")
    rows = ids.select("id", masked_id(F.col("id"), "made-up secret").alias("masked")).collect()
    assert all(r.id != r.masked for r in rows if r.id is not None)
    assert len({r.masked for r in rows}) == len(edges)
    assert [r.masked for r in rows if r.id is None] == [None]


@pytest.mark.parametrize("folder", ["folder_small", "folder_odd"])
def test_masked_dataset_gives_the_same_figures(spark, folder, request):
    folder = request.getfixturevalue(folder)
    masked = privacy.masked_test_dataset(spark, folder)
    real = analyses.joined_sales(spark, folder).withColumn("birthday", F.trunc("birthday", "year"))
    hidden = ("customer_id", "customer_name")
    assert_same(masked.drop(*hidden).collect(), real.drop(*hidden).collect())
    assert masked.join(real.select("customer_name").distinct(), "customer_name", "left_semi").isEmpty()
    assert masked.select("customer_id").distinct().count() == real.select("customer_id").distinct().count()


def test_erased_customers_stay_erased(spark, folder_small):
    ds = Dataset.fresh(spark)
    sales = T.sale_records(spark, folder_small)
    build.bootstrap(ds, T.customer_master(spark, folder_small), T.product_master(spark, folder_small), sales)
    build.backup(ds)
    revenue = F.sum(F.get_json_object("payload", "$.revenue").cast("long"))
    before = ds.read("sales").agg(revenue, F.count(F.lit(1))).first()
    assert sum(r.changed_rows for r in P.erase_customers(ds, [1, 2, 3]).collect()) > 0
    assert ds.read("sales").agg(revenue, F.count(F.lit(1))).first() == before
    assert sum(r.changed_rows for r in P.erase_customers(ds, [3, 2, 1]).collect()) == 0
    build.restore(ds)
    named = F.get_json_object("payload", "$.customer_id").isin("1", "2", "3")
    assert ds.read("sales").where(named).isEmpty() and ds.read("customers").where("customer_id IN (1, 2, 3)").isEmpty()


def test_a_change_on_every_day_writes_the_table_once(spark, monkeypatch):
    """Sales made up for the test."""
    days = [dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc) for n in (1, 2)]
    rows = [(n, day, None, '{"customer_id":%d,"note":"x"}' % n, "f") for n in (1, 2) for day in days]
    ds = Dataset.fresh(spark)
    ds.replace("sales", spark.createDataFrame(rows, SALE_SCHEMA))

    def parts(*_):
        raise AssertionError("rows were stored apart before they were written")

    monkeypatch.setattr(Dataset, "replace_parts", parts)
    P.erase_customers(ds, [1])
    assert sorted(r.payload for r in ds.read("sales").collect()) == ['{"customer_id":2,"note":"x"}'] * 2 + ['{"customer_id":null}'] * 2
    assert len(ds.partitions("sales")) == 2
