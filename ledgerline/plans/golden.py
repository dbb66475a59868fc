"""Golden tests: queries whose output must equal expected CSV text.

A case is a Spark SQL query over registered views and the CSV (header
first) it must produce. The query's columns must carry the header's names;
its rows, rendered as text, must equal the expected rows as a multiset
(or in order when the case says so). A case whose query fails is reported
as an error, and the remaining cases still run.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.operators import compare
from ledgerline.plans.dataset import Dataset, Layout


@dataclass(frozen=True)
class GoldenCase:
    name: str
    sql: str
    expected_csv: str
    ordered: bool = False


# Golden cases of the sales dataset. Customer 1 is the long-standing clean
# customer record; a joined sale can never lack its product master row.
SALES_GOLDEN_CASES = (
    GoldenCase(
        "customer_1_name",
        "SELECT customer_id, customer_name FROM customers WHERE customer_id = 1",
        "customer_id,customer_name\n1,森川 葵\n",
    ),
    GoldenCase(
        "customer_1_profile",
        "SELECT customer_id, birthday, prefecture, is_premium FROM customers WHERE customer_id = 1",
        "customer_id,birthday,prefecture,is_premium\n1,1980-05-05,東京都,true\n",
    ),
    GoldenCase(
        "joined_sales_without_product",
        "SELECT j.order_id FROM joined_sales j LEFT ANTI JOIN products p ON j.product_id = p.product_id",
        "order_id\n",
    ),
)

REPORT_SCHEMA = "case_name string, status string, expected_rows bigint, actual_rows bigint, missing_rows bigint, extra_rows bigint, message string"


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _with_position(df: DataFrame, ordered: bool) -> DataFrame:
    if not ordered:
        return df
    return compare.with_position(df)


def run_case(spark: SparkSession, case: GoldenCase) -> tuple:
    reader = csv.reader(io.StringIO(case.expected_csv))
    header, *rows = list(reader)
    rows = [[None if v == "" else v for v in r] for r in rows]
    try:
        actual = spark.sql(case.sql)
        if actual.columns != header:
            return (case.name, "mismatch", len(rows), None, None, None, f"columns {actual.columns} != {header}")
        schema = StructType([StructField(c, StringType()) for c in header])
        expected = spark.createDataFrame(rows, schema)
        totals = compare.diff_totals(
            _with_position(expected, case.ordered), _with_position(_as_text(actual), case.ordered)
        ).first()
        ok = totals.removed_rows == 0 and totals.added_rows == 0
        return (
            case.name,
            "match" if ok else "mismatch",
            totals.expected_rows,
            totals.actual_rows,
            totals.removed_rows,
            totals.added_rows,
            None,
        )
    except Exception as exc:  # a failing query fails its case only
        return (case.name, "error", len(rows), None, None, None, str(exc))


def run_cases(
    spark: SparkSession, cases: Sequence[GoldenCase], views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``views``, run every case, and report one row per case."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.createDataFrame([run_case(spark, c) for c in cases], REPORT_SCHEMA)


# Queries whose results are kept as expected CSV.
BASELINE_QUERIES = {
    "customers-name": "SELECT customer_id, customer_name FROM {customers} WHERE customer_id = 1",
    "products-name": "SELECT product_id, product_name FROM {products} WHERE product_id = 1001",
    "joined_sales-basics": (
        "SELECT order_id, product_name, customer_name, revenue FROM {joined_sales} WHERE order_id IN (1, 6)"
    ),
}
EXPECTED = "golden_expected"


def _csv_record(df: DataFrame) -> Column:
    """A row as a CSV record: NULL is an empty field; a field with a comma,
    quote or line break is quoted."""
    fields = []
    for name in df.columns:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit("")))
    return F.concat_ws(",", *fields)


def save_baseline(ds: Dataset, queries: Mapping[str, str], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every query and keep its result as the case's expected CSV: the
    column names, then one record per row in text order.

    All cases are kept in one table, a partition each, which is replaced in one
    step: if any query fails, every older result stays. Returns case_name,
    line_no and line; :func:`expected_csv` gives a case's text.
    """
    parts = []
    for case, sql in queries.items():
        rows = ds.spark.sql(sql, **{name: df for name, df in tables.items() if f"{{{name}}}" in sql})
        head = ds.spark.range(1).select(F.lit(0).alias("_order"), F.lit(",".join(rows.columns)).alias("line"))
        records = head.unionByName(rows.select(F.lit(1).alias("_order"), _csv_record(rows).alias("line")))
        parts.append(records.select(F.lit(case).alias("case_name"), "_order", "line"))
    in_order = Window.partitionBy("case_name").orderBy("_order", "line")  # an expected result is read by people
    lines = reduce(DataFrame.unionByName, parts).withColumn("line_no", F.row_number().over(in_order).cast("bigint"))
    ds.replace(EXPECTED, lines.select("case_name", "line_no", "line"), Layout(partition_by="case_name"))
    return ds.read(EXPECTED).select("case_name", "line_no", "line")


def expected_csv(ds: Dataset, case: str) -> str:
    """The expected CSV text of a case, as :class:`GoldenCase` takes it."""
    lines = ds.read(EXPECTED).where(F.col("case_name") == case).orderBy("line_no").collect()
    return "".join(f"{r.line}\n" for r in lines)


def expect_empty(df: DataFrame) -> DataFrame:
    """One row: row_count of ``df`` and passed, true exactly when it is 0."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") == 0)
