"""Multiset comparison and per-key upserts on small hand-made tables."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import compare, upsert

SCHEMA = "id bigint, name string"


def test_diff_reports_changes_duplicates_and_nulls(spark):
    expected = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, None), (3, "")], SCHEMA)
    actual = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, None), (3, None)], SCHEMA)
    got = sorted(tuple(r) for r in compare.diff_tables(expected, actual).collect())
    assert got == sorted([
        ("removed", 2, "b", 1), ("added", 2, "c", 1), ("removed", 3, "", 1), ("added", 3, None, 1)
    ])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), max_size=12),
    st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["x", "y", None])), max_size=12),
)
def test_diff_equals_except_all_both_ways(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA).repartition(3)
    b = spark.createDataFrame(right, SCHEMA).repartition(2)
    diff = compare.diff_tables(a, b)
    removed = sum(r.copies for r in diff.where("side = 'removed'").collect())
    added = sum(r.copies for r in diff.where("side = 'added'").collect())
    assert removed == a.exceptAll(b).count()
    assert added == b.exceptAll(a).count()


def test_changes_by_key(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], SCHEMA)
    cur = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (None, "n")], SCHEMA)
    got = {r.id: (r.change, r.baseline_rows, r.current_rows) for r in compare.changes_by_key(base, cur, "id").collect()}
    assert got == {2: ("changed", 1, 1), 3: ("removed", 1, 0), 4: ("added", 0, 1)}


def test_golden_compare_counts_with_multiplicity(spark):
    exp = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], SCHEMA)
    act = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    row = compare.golden_compare(exp, act).first()
    assert (row.expected_rows, row.actual_rows, row.missing_rows, row.extra_rows, row.passed) == (3, 3, 1, 1, False)


SALES = "order_id bigint, date_time timestamp, log_source string, payload string, source_file string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_latest_sale_per_order_laws(spark):
    rows = [
        (1, T0, "online", '{"revenue":1}', "sales_20240101_p000.ndjson"),
        (1, T0, "online", '{"revenue":1}', "sales_20240101_p000.ndjson"),  # exact repeat
        (1, T0, None, '{"revenue":2}', "sales_20240105_p000.ndjson"),  # re-sent later
        (2, T0, None, '{"revenue":3}', "sales_20240101_p000.ndjson"),
        (2, T0, "in_store", '{"revenue":3}', "sales_20240101_p000.ndjson"),  # NULL source is lowest
    ]
    once = upsert.latest_sale_per_order(_sales(spark, rows))
    got = {r.order_id: (r.payload, r.log_source) for r in once.collect()}
    assert got == {1: ('{"revenue":2}', None), 2: ('{"revenue":3}', "in_store")}
    twice = upsert.latest_sale_per_order(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    older = rows + [(1, T0, "online", '{"revenue":9}', "sales_20231231_p000.ndjson")]
    assert sorted(map(tuple, upsert.latest_sale_per_order(_sales(spark, older)).collect())) == sorted(
        map(tuple, once.collect())
    )


CUSTOMERS = "customer_id bigint, customer_name string, birthday date, gender string, prefecture string, is_premium boolean"


def test_customer_upsert(spark):
    master = spark.createDataFrame(
        [(1, "a", None, "female", "東京都", True), (1, "a2", None, None, None, None), (2, "b", None, None, None, None),
         (2, "b", None, None, None, None), (3, "c", None, None, None, None)],
        CUSTOMERS,
    )
    incoming = spark.createDataFrame(
        [("x.csv", 2, 1, "new1", None, "male", None, False), ("y.csv", 2, 1, "newer1", None, "male ", None, False),
         ("x.csv", 3, 4, "d", None, None, None, None)],
        "csv_file string, line_no bigint, " + CUSTOMERS,
    )
    merged = upsert.upsert_customers(master, incoming)
    got = sorted((r.customer_id, r.customer_name, r.gender) for r in merged.collect())
    assert got == [(1, "newer1", "male "), (2, "b", None), (2, "b", None), (3, "c", None), (4, "d", None)]
    again = upsert.upsert_customers(merged, incoming)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert merged.where(F.col("customer_id") == 1).count() == 1


def test_with_position_numbers_rows_in_their_sorted_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v")).orderBy("v")
    got = compare.with_position(df).collect()
    assert [r["_pos"] for r in got] == list(range(1, 5001))
    assert all(r["v"] == r["_pos"] - 1 for r in got)


def test_ordered_golden_case_checks_order(spark):
    from ledgerline.plans.golden import GoldenCase, run_cases

    views = {"t": spark.createDataFrame([(2, "b"), (1, "a"), (3, None)], "k bigint, s string")}
    cases = [
        GoldenCase("in_order", "SELECT k, s FROM t ORDER BY k", "k,s\n1,a\n2,b\n3,\n", ordered=True),
        GoldenCase("out_of_order", "SELECT k, s FROM t ORDER BY k DESC", "k,s\n1,a\n2,b\n3,\n", ordered=True),
        GoldenCase("any_order", "SELECT k, s FROM t ORDER BY k DESC", "k,s\n1,a\n2,b\n3,\n"),
    ]
    got = {r["case_name"]: r["status"] for r in run_cases(spark, cases, views).collect()}
    assert got == {"in_order": "match", "out_of_order": "mismatch", "any_order": "match"}
