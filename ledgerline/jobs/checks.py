"""Verification jobs: litmus suites, golden cases, and SQL step runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.analyses import CATEGORY_SALES_BY_DATE_SQL
from ledgerline.jobs.sql_parts import joined_cte
from ledgerline.operators import checks as K
from ledgerline.operators import sales as S
from ledgerline.plans import golden as G
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.litmus import rebuild_if_sound, verify
from ledgerline.plans.sql_steps import STEP_FOLDER, read_steps, run_steps
from ledgerline.sources import tables as T


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return S.joined_sales(
        T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder)
    )


def litmus_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole litmus suite over the joined sales in one pass. Every check and
    the totals are saved before a failed check fails the run."""
    return verify(Dataset.fresh(spark), _joined(spark, folder), K.JOINED_SALES_LITMUS)


_LITMUS_ROWS = "\nUNION ALL ".join(
    f"SELECT '{c.name}' AS check_name, '{c.kind}' AS kind, "
    f"CAST(COUNT(*) FILTER (WHERE {c.condition}) AS BIGINT) AS row_count, "
    f"COUNT(*) FILTER (WHERE {c.condition}) {'>' if c.positive else '='} 0 AS passed FROM joined"
    for c in K.JOINED_SALES_LITMUS
)
LITMUS_TEST_RUN_SQL = f"WITH {joined_cte()}\n{_LITMUS_ROWS}"

def checked_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build joined_sales and publish it only if the litmus checks, counted
    while it is written, all pass. Returns the report."""
    return rebuild_if_sound(Dataset.fresh(spark), "joined_sales", _joined(spark, folder), K.JOINED_SALES_LITMUS)


CHECKED_REBUILD_SQL = LITMUS_TEST_RUN_SQL

POSITIVE_CHECKS = {c.name: c.condition for c in K.JOINED_SALES_LITMUS if c.positive}
NEGATIVE_CHECKS = {c.name: c.condition for c in K.JOINED_SALES_LITMUS if not c.positive}


def expect_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positive litmus checks: each condition matches at least one row."""
    return K.expect_counts(_joined(spark, folder), POSITIVE_CHECKS, positive=True)


EXPECT_ROWS_SQL = f"WITH {joined_cte()}\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS check_name, CAST(COUNT(*) FILTER (WHERE {c}) AS BIGINT) AS row_count, "
    f"COUNT(*) FILTER (WHERE {c}) > 0 AS passed FROM joined"
    for n, c in POSITIVE_CHECKS.items()
)


def expect_no_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Negative litmus checks: no joined row lacks an order, customer or product id."""
    return K.expect_counts(_joined(spark, folder), NEGATIVE_CHECKS, positive=False)


EXPECT_NO_ROWS_SQL = f"WITH {joined_cte()}\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS check_name, CAST(COUNT(*) FILTER (WHERE {c}) AS BIGINT) AS row_count, "
    f"COUNT(*) FILTER (WHERE {c}) = 0 AS passed FROM joined"
    for n, c in NEGATIVE_CHECKS.items()
)


def golden_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Joined sales without a product master row must not exist."""
    joined = _joined(spark, folder)
    orphans = joined.join(T.product_master(spark, folder).select("product_id"), "product_id", "left_anti")
    return G.expect_empty(orphans)


GOLDEN_EMPTY_SQL = f"""WITH {joined_cte()}
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) = 0 AS passed FROM joined j
WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id = j.product_id)"""


def golden_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every golden case (query plus expected CSV) and report matches."""
    views = {
        "customers": T.customer_master(spark, folder),
        "products": T.product_master(spark, folder),
        "joined_sales": _joined(spark, folder),
    }
    return G.run_cases(spark, G.SALES_GOLDEN_CASES, views)


def golden_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Save the present results of the golden queries as expected CSV."""
    tables = {
        "customers": T.customer_master(spark, folder),
        "products": T.product_master(spark, folder),
        "joined_sales": _joined(spark, folder),
    }
    return G.save_baseline(Dataset.fresh(spark), G.BASELINE_QUERIES, tables)


def _csv_sql(*columns: str) -> str:
    fields = [
        f"""COALESCE(CASE WHEN regexp_matches(CAST({c} AS VARCHAR), '[,"\\r\\n]')
            THEN '"' || replace(CAST({c} AS VARCHAR), '"', '""') || '"' ELSE CAST({c} AS VARCHAR) END, '')"""
        for c in columns
    ]
    return " || ',' || ".join(fields)


GOLDEN_BASELINE_SQL = f"""WITH {joined_cte()},
lines AS (
    SELECT 'customers-name' AS case_name, 0 AS o, 'customer_id,customer_name' AS line
    UNION ALL SELECT 'products-name', 0, 'product_id,product_name'
    UNION ALL SELECT 'joined_sales-basics', 0, 'order_id,product_name,customer_name,revenue'
    UNION ALL SELECT 'customers-name', 1, {_csv_sql("customer_id", "customer_name")} FROM customer_master WHERE customer_id = 1
    UNION ALL SELECT 'products-name', 1, {_csv_sql("product_id", "product_name")} FROM product_master WHERE product_id = 1001
    UNION ALL SELECT 'joined_sales-basics', 1, {_csv_sql("order_id", "product_name", "customer_name", "revenue")}
    FROM joined WHERE order_id IN (1, 6)
)
SELECT case_name, row_number() OVER (PARTITION BY case_name ORDER BY o, line) AS line_no, line FROM lines"""


def multi_step_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily category-sales SQL files in order in one session."""
    views = {
        "sale_records": T.sale_records(spark, folder),
        "customer_master": T.customer_master(spark, folder),
        "product_master": T.product_master(spark, folder),
    }
    return run_steps(spark, read_steps(STEP_FOLDER / "daily_category_sales"), views)


MULTI_STEP_ANALYSIS_SQL = CATEGORY_SALES_BY_DATE_SQL

