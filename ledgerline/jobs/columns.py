"""Jobs that read, filter, type, sort and serialise single input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import (
    as_boolean,
    as_instant,
    as_long,
    field_kind,
    parse_payload,
    payload_field,
)
from ledgerline.functions.rows import row_json, row_md5
from ledgerline.functions.time import minus_days, utc_date
from ledgerline.jobs.sql_parts import payload_bool_sql, payload_long_sql, payload_text_sql, utc_date_sql
from ledgerline.operators import analyses as A
from ledgerline.operators import sales as S
from ledgerline.schemas import CUSTOMER_COLUMNS
from ledgerline.sources import tables as T


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales table by name, five columns unchanged."""
    return T.sale_records(spark, folder)


TABLE_SCAN_SQL = "SELECT order_id, date_time, log_source, payload, source_file FROM sale_records"


def json_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar text of payload customer_id, date_time and coupon."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["customer_id", "date_time", "coupon"])
    return texts.select("order_id", "customer_id_text", "date_time_text", "coupon_text")


JSON_SCALAR_SQL = f"""SELECT order_id,
       {payload_text_sql('customer_id')} AS customer_id_text,
       {payload_text_sql('date_time')} AS date_time_text,
       {payload_text_sql('coupon')} AS coupon_text
FROM sale_records"""


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Payload quantity and revenue typed as 64-bit integers."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["quantity", "revenue"])
    return texts.select(
        "order_id",
        as_long(F.col("quantity_text"), "quantity").alias("quantity"),
        as_long(F.col("revenue_text"), "revenue").alias("revenue"),
    )


CAST_INTEGER_SQL = f"""SELECT order_id, {payload_long_sql('quantity')} AS quantity,
       {payload_long_sql('revenue')} AS revenue FROM sale_records"""


def cast_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Payload is_proper typed as a boolean (true/false in any case)."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["is_proper"])
    return texts.select("order_id", as_boolean(F.col("is_proper_text"), "is_proper").alias("is_proper"))


CAST_BOOLEAN_SQL = f"SELECT order_id, {payload_bool_sql('is_proper')} AS is_proper FROM sale_records"


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Payload ISO 8601 sale time text as an instant."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["date_time"])
    return texts.select("order_id", as_instant(F.col("date_time_text"), "payload date_time").alias("payload_time"))


PARSE_TIMESTAMP_SQL = f"""SELECT order_id,
       CAST({payload_text_sql('date_time')} AS TIMESTAMPTZ) AS payload_time FROM sale_records"""


def typed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload parsed once into typed columns for its eight fields."""
    return S.typed_payloads(T.sale_records(spark, folder))


TYPED_PAYLOADS_SQL = f"""SELECT order_id,
       {payload_long_sql('order_id')} AS payload_order_id,
       {payload_long_sql('customer_id')} AS customer_id,
       {payload_long_sql('product_id')} AS product_id,
       CAST({payload_text_sql('date_time')} AS TIMESTAMPTZ) AS payload_time,
       {payload_long_sql('quantity')} AS quantity,
       {payload_long_sql('revenue')} AS revenue,
       {payload_bool_sql('is_proper')} AS is_proper,
       {payload_text_sql('log_source')} AS payload_log_source
FROM sale_records"""


def date_of_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar day of each sale."""
    return T.sale_records(spark, folder).select(
        "order_id", "date_time", utc_date("date_time").alias("sales_date")
    )


DATE_OF_TIMESTAMP_SQL = f"SELECT order_id, date_time, {utc_date_sql('date_time')} AS sales_date FROM sale_records"


def timestamp_minus_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale time moved back by seven days of exactly 24 hours."""
    return T.sale_records(spark, folder).select(
        "order_id", "date_time", minus_days("date_time", 7).alias("week_before")
    )


TIMESTAMP_MINUS_DAYS_SQL = (
    "SELECT order_id, date_time, date_time - INTERVAL 604800 SECOND AS week_before FROM sale_records"
)


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer row as one JSON object text, NULLs written as null."""
    return T.customer_master(spark, folder).select("customer_id", row_json(*CUSTOMER_COLUMNS).alias("row_json"))


def md5_digest(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 of each product name's UTF-8 bytes."""
    return T.product_master(spark, folder).select("product_id", F.md5("product_name").alias("name_md5"))


MD5_DIGEST_SQL = "SELECT product_id, md5(product_name) AS name_md5 FROM product_master"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Products: id, name and cost with 10% tax."""
    return T.product_master(spark, folder).select(
        "product_id",
        F.col("product_name").alias("name"),
        (F.col("cost") * F.lit(1.1)).cast("double").alias("cost_with_tax"),
    )


PROJECT_COLUMNS_SQL = "SELECT product_id, product_name AS name, cost * 1.1 AS cost_with_tax FROM product_master"


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Golden lookup: id and name of customer 1."""
    return T.customer_master(spark, folder).where(F.col("customer_id") == 1).select("customer_id", "customer_name")


FILTER_EQUALS_SQL = "SELECT customer_id, customer_name FROM customer_master WHERE customer_id = 1"


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose payload has no customer id (absent or JSON null)."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["customer_id"])
    # An object or array is not a missing id, so rows without scalar text
    # are checked against the JSON type; others never pay for that check.
    missing = F.when(F.col("customer_id_text").isNull(), ~_nested("customer_id")).otherwise(F.lit(False))
    return texts.where(missing).select("order_id", "date_time", "source_file")


def _nested(key: str):
    kind = field_kind(payload_field(parse_payload("payload"), key))
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


FILTER_IS_NULL_SQL = """SELECT order_id, date_time, source_file FROM sale_records
WHERE coalesce(json_type(payload, '$."customer_id"'), 'NULL') = 'NULL'"""


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose payload has both a product id and a revenue."""
    facts = S.sale_facts(T.sale_records(spark, folder))
    return facts.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull()).select(
        "order_id", "product_id", "revenue"
    )


FILTER_NOT_NULL_SQL = f"""SELECT order_id, {payload_long_sql('product_id')} AS product_id,
       {payload_long_sql('revenue')} AS revenue FROM sale_records
WHERE {payload_text_sql('product_id')} IS NOT NULL AND {payload_text_sql('revenue')} IS NOT NULL"""


# The range of the time filter: the last week of the sales span, both ends included.
RANGE_START = "2024-03-24 00:00:00"
RANGE_END = "2024-03-31 00:00:00"


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of one time range, both ends included (UTC bounds)."""
    lo = F.to_timestamp(F.lit(RANGE_START + "Z"), "yyyy-MM-dd HH:mm:ssX")
    hi = F.to_timestamp(F.lit(RANGE_END + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return T.sale_records(spark, folder).where(F.col("date_time").between(lo, hi)).select("order_id", "date_time")


FILTER_BETWEEN_SQL = f"""SELECT order_id, date_time FROM sale_records
WHERE date_time BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'"""


def cte_scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Newest sale time, seven days before it, and the rows in between."""
    return A.window_counts(T.sale_records(spark, folder).select("date_time"), 7)


CTE_SCALAR_SUBQUERY_SQL = """WITH last AS (SELECT MAX(date_time) AS last_ts FROM sale_records)
SELECT last.last_ts, last.last_ts - INTERVAL 7 DAY AS window_start,
       (SELECT COUNT(*) FROM sale_records s
        WHERE s.date_time BETWEEN last.last_ts - INTERVAL 7 DAY AND last.last_ts) AS rows_in_window
FROM last"""


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All sales, and those flagged not proper."""
    texts = S.payload_text_columns(T.sale_records(spark, folder), ["is_proper"])
    improper = F.lower(F.col("is_proper_text")) == "false"
    return texts.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(improper).alias("improper_rows"))


COUNT_ROWS_SQL = f"""SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE lower({payload_text_sql('is_proper')}) = 'false') AS improper_rows
FROM sale_records"""


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ordered by prefecture (NULL first), then id."""
    return T.customer_master(spark, folder).orderBy(F.asc_nulls_first("prefecture"), F.asc_nulls_first("customer_id"))


SORT_ASCENDING_SQL = "SELECT * FROM customer_master ORDER BY prefecture NULLS FIRST, customer_id NULLS FIRST"


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Products from most to least costly (NULL cost last), ties by id."""
    return T.product_master(spark, folder).orderBy(F.desc_nulls_last("cost"), F.asc("product_id"))


SORT_DESCENDING_SQL = "SELECT * FROM product_master ORDER BY cost DESC NULLS LAST, product_id"


def sort_by_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in a repeatable order: by MD5 of each whole row's JSON."""
    return (
        T.customer_master(spark, folder)
        .withColumn("row_hash", row_md5(*CUSTOMER_COLUMNS))
        .orderBy("row_hash")
    )


def order_id_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Payload order_id present and equal to the envelope order_id."""
    return S.order_id_consistency(T.sale_records(spark, folder))


ORDER_ID_CONSISTENCY_SQL = f"""SELECT COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE {payload_long_sql('order_id')} IS NULL
                           OR {payload_long_sql('order_id')} <> order_id) AS mismatched_rows,
       COUNT(*) FILTER (WHERE {payload_long_sql('order_id')} IS NULL
                           OR {payload_long_sql('order_id')} <> order_id) = 0 AS passed
FROM sale_records"""

