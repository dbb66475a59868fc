"""Customer, revenue and payload reports and guarded changes on small made-up rows."""

import datetime as dt
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import tables
from ledgerline.operators import customers as C
from ledgerline.operators.payload_profile import payload_key_profile
from ledgerline.plans import build
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.deploy import deploy
from ledgerline.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALE_SCHEMA
from ledgerline.session import fresh_path

UTC = dt.timezone.utc


def test_clean_customers_standardises_known_spellings_only(spark):
    regions = spark.createDataFrame(
        [("東京都", "関東"), ("京都府", "近畿"), ("北海道", "北海道")], "prefecture string, region_name string"
    )
    rows = [
        (1, " 森川　 葵 ", None, " F", "東京", True),
        (1, "a b", None, "Male　", "　京都", None),
        (None, None, None, None, None, None),
        (2, "", None, " other ", " 大阪 ", False),
    ]
    once = C.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), regions)
    got = sorted(((r[1], r[3], r[4]) for r in once.collect()), key=str)
    expected = [("森川 葵", "female", "東京都"), ("a b", "male", "京都府"), (None, None, None), ("", " other ", " 大阪 ")]
    assert got == sorted(expected, key=str)
    assert C.clean_customers(once, regions).exceptAll(once).isEmpty()


def test_rfm_scores_rank_by_strictly_smaller_values(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    revenues = {1: 10, 2: 10, 3: 10, 4: 20, 5: 30, 6: 40, 7: 50}
    rows = [(c, day, r) for c, r in revenues.items()] + [(None, day, 5), (99, day, 5), (1, day, None)]
    facts = spark.createDataFrame(rows, "customer_id bigint, date_time timestamp, revenue bigint")
    known = spark.createDataFrame([(c,) for c in [*revenues, 1]], "customer_id bigint")
    got = {r.customer_id: r for r in C.rfm_scores(facts, known).collect()}
    smaller = {c: sum(v < r for v in revenues.values()) for c, r in revenues.items()}
    assert {c: r.revenue_score for c, r in got.items()} == {c: 1 + 5 * n // 7 for c, n in smaller.items()}
    assert {(r.recency_score, r.frequency_score) for r in got.values()} == {(1, 1)}
    assert C.rfm_scores(facts.limit(0), known).isEmpty()


def test_payload_profile_keeps_other_keys_beside_a_repeated_one(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    payloads = ['{"a":1,"a":2,"b":"x"}', '{"b":5.0,"c":{"a":1},"d.e":1.5}', '{"b":"17","c":[1],"revenue":null}', "{}"]
    sales = spark.createDataFrame([(day, p) for p in payloads], "date_time timestamp, payload string")
    got = {(r.payload_key, r.json_type): r.sale_rows for r in payload_key_profile(sales).collect()}
    assert got.pop(("a", "integer")) == 2
    assert got == {
        ("b", "string"): 2,
        ("b", "integer"): 1,
        ("c", "object"): 1,
        ("c", "array"): 1,
        ("d.e", "number"): 1,
        ("revenue", "null"): 1,
    }


@pytest.fixture
def dataset(spark):
    ds = Dataset.fresh(spark)
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    customers = [(1, "a", None, "male", "北海道", True), (2, "b", None, "female", "青森県", True)]
    payload = '{"order_id":%d,"customer_id":%d,"product_id":1001,"revenue":5}'
    build.bootstrap(
        ds,
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame([(1001, "p", "c", 1.0)], PRODUCT_SCHEMA),
        spark.createDataFrame([(i, day, None, payload % (i, i), "f") for i in (1, 2)], SALE_SCHEMA),
    )
    yield ds
    ds.drop()


def _rename(customer_id):
    def change(ds):
        renamed = F.when(F.col("customer_id") == customer_id, "new").otherwise(F.col("customer_name"))
        ds.replace("customers", ds.read("customers").withColumn("customer_name", renamed))

    return change


def test_guarded_change_stays_when_checks_pass(dataset):
    done = deploy(dataset, _rename(2))
    assert (done.outcome, done.failures, done.rows_before) == ("kept", [], done.rows_after)
    assert dataset.read("customers").where("customer_name = 'new'").count() == 1
    assert not dataset.has("customers_bak")


def _break_joined(ds):
    ds.replace("joined_sales", ds.read("joined_sales").where("gender = 'male'"))


def _fail_midway(ds):
    _rename(2)(ds)
    ds.replace("joined_sales", ds.read("no_such_table"))


@pytest.mark.parametrize(
    "change, reasons",
    [
        (_rename(1), ["customer_1"]),
        (_break_joined, ["prefecture_aomori", "gender_female"]),
        (_fail_midway, ["AnalysisException"]),
    ],
)
def test_failed_change_restores_every_table(dataset, change, reasons):
    done = deploy(dataset, change)
    assert done.outcome == "rolled_back"
    assert [f.split(":")[0] for f in done.failures] == reasons
    assert done.rows_after == done.rows_before
    assert dataset.read("customers").where("customer_name = 'new'").isEmpty()
    assert dataset.has("joined_sales_bak")


def test_restore_without_an_early_enough_snapshot_changes_nothing(dataset):
    root = fresh_path(dataset.spark, "snapshots")
    taken = dt.datetime(2024, 3, 1, 5, tzinfo=UTC)
    build.snapshot(dataset, build.MAINTAINED_TABLES, build.snapshot_folder(root, taken), taken)
    _rename(2)(dataset)
    with pytest.raises(RuntimeError, match="no snapshot"):
        build.restore_dataset_as_of(dataset, root, taken - dt.timedelta(microseconds=1))
    assert dataset.read("customers").where("customer_name = 'new'").count() == 1
    report = build.restore_dataset_as_of(dataset, root, taken).collect()
    assert all(r.matches_snapshot and r.taken_at.astimezone(UTC) == taken for r in report)
    assert dataset.read("customers").where("customer_name = 'new'").isEmpty()
    assert dataset.partitions("sales") == ["sale_day=2024-01-01"]


def test_guarded_customer_merge_reports_every_table(spark, folder_small):
    rows = tables.guarded_deployment(spark, folder_small).collect()
    assert [r.table_name for r in rows] == list(build.MAINTAINED_TABLES)
    assert len({r.outcome for r in rows}) == 1
    if rows[0].outcome == "rolled_back":
        assert all(r.rows_before == r.rows_after for r in rows)
