"""Payload text extraction and typing on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import as_boolean, as_instant, as_long, payload_text
from ledgerline.functions.time import minus_days, utc_date
from ledgerline.operators.sales import joined_sales, sale_facts

PAYLOADS = [
    ('{"k": 17}', "17"),
    ('{"k": "17"}', "17"),
    ('{"k": null}', None),
    ("{}", None),
    ('{"k": {"x": 1}}', None),
    ('{"k": [1, 2]}', None),
    ('{"k": "{not json"}', "{not json"),
    ('{"k": "[1]"}', "[1]"),
    ('{"k": true}', "true"),
    ('{"k": "null"}', "null"),
    ('{"K": 5}', None),
    ('{"a": 1, "k": -1}', "-1"),
]


def test_payload_text(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "payload string")
    got = [r[0] for r in df.select(payload_text("payload", "k")).collect()]
    assert got == [e for _, e in PAYLOADS]


def test_as_long_accepts_integer_text(spark):
    df = spark.createDataFrame([("3",), ("-1",), (None,), ("12345678901",)], "t string")
    assert [r[0] for r in df.select(as_long(F.col("t"))).collect()] == [3, -1, None, 12345678901]


@pytest.mark.parametrize("bad", ["5.7", "true", "x", "1e2"])
def test_as_long_fails_on_other_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(Exception, match="not an integer"):
        df.select(as_long(F.col("t"))).collect()


def test_as_boolean(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("False",), (None,)], "t string")
    assert [r[0] for r in df.select(as_boolean(F.col("t"))).collect()] == [True, True, False, None]
    for bad in ("yes", "1"):
        with pytest.raises(Exception, match="not true or false"):
            spark.createDataFrame([(bad,)], "t string").select(as_boolean(F.col("t"))).collect()


def test_as_instant_applies_offsets(spark):
    df = spark.createDataFrame(
        [("2024-01-01T12:10:21+09:00",), ("2024-01-01T03:10:21.123456Z",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(F.unix_micros(as_instant(F.col("t")))).collect()]
    base = int(dt.datetime(2024, 1, 1, 3, 10, 21, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base + 123456, None]
    with pytest.raises(Exception, match="ISO 8601"):
        spark.createDataFrame([("2024-01-01 03:10:21",)], "t string").select(as_instant(F.col("t"))).collect()


def test_utc_date_and_minus_days_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                utc_date("ts").alias("d"), F.unix_micros(minus_days("ts", 7)).alias("m"), F.unix_micros("ts").alias("u")
            ).first()
            assert row.d == dt.date(2024, 3, 31)
            assert row.u - row.m == 7 * 86_400_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_join_keeps_repeats_and_drops_unmatched(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sales = spark.createDataFrame(
        [
            (1, ts, None, '{"customer_id": 7, "product_id": 1001, "revenue": 5}', "f"),
            (1, ts, None, '{"customer_id": 7, "product_id": 1001, "revenue": 5}', "f"),  # repeated row
            (2, ts, None, '{"customer_id": "7", "product_id": 1001}', "f"),  # id as text
            (3, ts, None, '{"customer_id": -1, "product_id": 1001}', "f"),  # unknown id
            (4, ts, None, '{"customer_id": null, "product_id": 1001}', "f"),
            (5, ts, None, '{"customer_id": 8, "product_id": 1001}', "f"),  # id listed twice
        ],
        "order_id bigint, date_time timestamp, log_source string, payload string, source_file string",
    )
    customers = spark.createDataFrame(
        [(7, "a", None, "female", "東京都", True), (8, "b", None, None, None, None), (8, "b2", None, None, None, None)],
        "customer_id bigint, customer_name string, birthday date, gender string, prefecture string, is_premium boolean",
    )
    products = spark.createDataFrame([(1001, "p", "c", 1.0)], "product_id bigint, product_name string, product_category string, cost double")
    orders = sorted(r.order_id for r in joined_sales(sales, customers, products).collect())
    assert orders == [1, 1, 2, 5, 5]
    facts = sale_facts(sales).where("order_id = 2").first()
    assert facts.customer_id == 7 and facts.revenue is None


def test_single_object_parse_rejects_trailing_text(spark):
    from ledgerline.functions.payload import with_single_object

    # Made-up lines: one JSON object each, or text that only starts like one.
    cases = {
        '{"a":1}': True,
        ' \t{"a":{"b":[1,2]}}\r': True,
        '{"a":"}"}': True,
        '{"a":1}}': False,
        '{"a":1} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1}]': False,
        '{"a":1}],[0': False,
        '{"a":1,"a":2}': False,
        '[{"a":1}]': False,
        '"{}"': False,
        "null": False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    parsed = with_single_object(df, "line", "record")
    assert parsed.columns == ["line", "record"]
    got = {r["line"]: r["ok"] for r in parsed.select("line", F.col("record").isNotNull().alias("ok")).collect()}
    assert got == cases
