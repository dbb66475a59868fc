"""Jobs that protect customers: erasure on request, and test data without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.sql_parts import JOINED_CTE
from ledgerline.plans import build
from ledgerline.plans import privacy as P
from ledgerline.plans.dataset import Dataset
from ledgerline.sources import tables as T

# Customers who asked to be erased.
ERASED_IDS = (1, 2, 3)


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase three customers from the dataset, its backups and the saved
    snapshots; changed and remaining rows per table."""
    ds = Dataset.fresh(spark)
    build.bootstrap(ds, T.customer_master(spark, folder), T.product_master(spark, folder), T.sale_records(spark, folder))
    build.backup(ds)
    ds.replace(P.SNAPSHOTS, T.customer_snapshots(spark, folder))
    return P.erase_customers(ds, ERASED_IDS)


_ERASED = f"COALESCE(customer_id IN {ERASED_IDS}, FALSE)"
ERASE_CUSTOMERS_SQL = f"""WITH {JOINED_CTE},
counts AS (
    SELECT 'customers' AS t, COUNT(*) FILTER ({_ERASED}) AS changed, COUNT(*) FILTER (NOT {_ERASED}) AS n FROM customer_master
    UNION ALL SELECT 'joined_sales', COUNT(*) FILTER ({_ERASED}), COUNT(*) FILTER (NOT {_ERASED}) FROM joined
    UNION ALL SELECT 'sales', COUNT(*) FILTER ({_ERASED}), COUNT(*) FROM facts
)
SELECT t AS table_name, changed AS changed_rows, n AS row_count FROM counts
UNION ALL SELECT t || '_bak', changed, n FROM counts
UNION ALL SELECT 'customer_snapshots', COUNT(*) FILTER ({_ERASED}), COUNT(*) FILTER (NOT {_ERASED}) FROM customer_snapshots"""


def masked_test_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the dataset for tests with its customers masked; the joined sales,
    which give the same revenue figures as the real ones."""
    ds = Dataset.fresh(spark, prefix="masked")
    P.masked_copy(ds, T.customer_master(spark, folder), T.product_master(spark, folder), T.sale_records(spark, folder))
    return ds.read("joined_sales")
