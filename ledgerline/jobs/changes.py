"""Jobs that bring tables up to date by changing only what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.sql_parts import joined_cte
from ledgerline.operators.compare import latest_snapshot
from ledgerline.plans import build, refresh
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.deploy import deploy_differences
from ledgerline.plans.feed import load_feed
from ledgerline.schemas import CUSTOMER_COLUMNS
from ledgerline.sources import tables as T


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into sales that the dashboard's result covers, then
    recompute only the sale days it touched; their revenue before and after."""
    ds = Dataset.fresh(spark)
    ds.replace_many(
        {
            "customers": T.customer_master(spark, folder),
            "products": T.product_master(spark, folder),
            "sales": T.sale_records(spark, folder),
        }
    )
    analysis = refresh.category_sales(ds)
    refresh.refresh_in_full(ds, "category_sales_by_date", analysis)
    load_feed(ds, T.sale_feed_lines(spark, folder))
    report = refresh.refresh_touched_days(ds, "category_sales_by_date", analysis)
    return report.select(
        "sales_date",
        "product_category",
        F.col("total_revenue_before").alias("revenue_before"),
        F.col("total_revenue_after").alias("revenue_after"),
    )


# Production was last built from the feed files before this one.
DEPLOYED_BEFORE = "sales_20240325"


def partial_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a production dataset built from older input level with the tested
    one, replacing only the tables and sale days that differ."""
    customers, products = T.customer_master(spark, folder), T.product_master(spark, folder)
    sales = T.sale_records(spark, folder)
    tested, production = Dataset.fresh(spark, "tested"), Dataset.fresh(spark, "production")
    build.bootstrap(tested, customers, products, sales)
    older = latest_snapshot(T.customer_snapshots(spark, folder), CUSTOMER_COLUMNS)
    build.bootstrap(production, older, products, sales.where(F.col("source_file") < DEPLOYED_BEFORE))
    return deploy_differences(production, tested)


PARTIAL_DEPLOYMENT_SQL = f"""WITH old_customers AS (
    SELECT {", ".join(CUSTOMER_COLUMNS)} FROM customer_snapshots
    WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM customer_snapshots)
),
old_sales AS (SELECT * FROM sale_records WHERE source_file < '{DEPLOYED_BEFORE}'),
new_joined AS (WITH {joined_cte()} SELECT * FROM joined),
old_joined AS (WITH {joined_cte("old_sales", "old_customers")} SELECT * FROM joined),
days AS (
    SELECT CAST(timezone('UTC', date_time) AS DATE) AS sales_date,
           COUNT(*) FILTER (WHERE source_file < '{DEPLOYED_BEFORE}') AS rows_before, COUNT(*) AS rows_after
    FROM sale_records GROUP BY 1
)
SELECT 'sales' AS table_name, sales_date, rows_before, rows_after FROM days WHERE rows_before <> rows_after
UNION ALL
SELECT 'customers', NULL, (SELECT COUNT(*) FROM old_customers), (SELECT COUNT(*) FROM customer_master)
WHERE EXISTS ((SELECT * FROM old_customers EXCEPT ALL SELECT * FROM customer_master)
              UNION ALL (SELECT * FROM customer_master EXCEPT ALL SELECT * FROM old_customers))
UNION ALL
SELECT 'joined_sales', NULL, (SELECT COUNT(*) FROM old_joined), (SELECT COUNT(*) FROM new_joined)
WHERE EXISTS ((SELECT * FROM old_joined EXCEPT ALL SELECT * FROM new_joined)
              UNION ALL (SELECT * FROM new_joined EXCEPT ALL SELECT * FROM old_joined))"""
