"""Jobs that build, lay out, replace, back up, restore and refresh tables.

Each run works in a fresh dataset namespace below the session's shared
folder (``spark.checkpoint.dir``), so runs never disturb one another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.analyses import TOP_PRODUCTS_BY_SEGMENT_SQL
from ledgerline.jobs.sql_parts import joined_cte, utc_date_sql
from ledgerline.operators import analyses as A
from ledgerline.operators import compare
from ledgerline.operators import sales as S
from ledgerline.operators import upsert as U
from ledgerline.plans import build
from ledgerline.plans import refresh as R
from ledgerline.plans.dataset import Dataset, Layout
from ledgerline.plans.deploy import deploy
from ledgerline.schemas import CUSTOMER_COLUMNS, SALE_DAY, STORED_FACTS
from ledgerline.session import fresh_path
from ledgerline.sources import tables as T
from ledgerline.sources import text as X

UTC = dt.timezone.utc


def _bootstrapped(spark: SparkSession, folder: str) -> tuple[Dataset, DataFrame]:
    ds = Dataset.fresh(spark)
    counts = build.bootstrap(
        ds, T.customer_master(spark, folder), T.product_master(spark, folder), T.sale_records(spark, folder)
    )
    return ds, counts


def bootstrap_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build customers, products, sales and joined_sales; rows per table."""
    return _bootstrapped(spark, folder)[1]


BOOTSTRAP_DATASET_SQL = f"""WITH {joined_cte()}
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customer_master) AS row_count
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM product_master)
UNION ALL SELECT 'sales', (SELECT COUNT(*) FROM sale_records)
UNION ALL SELECT 'joined_sales', (SELECT COUNT(*) FROM joined)"""


def bootstrap_rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build twice, saving baselines in between; OK per unchanged table."""
    ds, _ = _bootstrapped(spark, folder)
    location = fresh_path(spark, "baseline")
    build.snapshot(ds, build.MAINTAINED_TABLES, location, dt.datetime.now(UTC))
    build.bootstrap(
        ds, T.customer_master(spark, folder), T.product_master(spark, folder), T.sale_records(spark, folder)
    )
    baselines = {t: spark.read.parquet(f"{location}/{t}") for t in build.MAINTAINED_TABLES}
    report = build.regression_report({t: ds.read(t) for t in build.MAINTAINED_TABLES}, baselines)
    counts = ds.row_counts(build.MAINTAINED_TABLES)
    return report.join(counts, "table_name").select("table_name", "status", "row_count")


BOOTSTRAP_RERUN_CHECK_SQL = f"""WITH {joined_cte()}
SELECT 'customers' AS table_name, 'OK' AS status, (SELECT COUNT(*) FROM customer_master) AS row_count
UNION ALL SELECT 'products', 'OK', (SELECT COUNT(*) FROM product_master)
UNION ALL SELECT 'sales', 'OK', (SELECT COUNT(*) FROM sale_records)
UNION ALL SELECT 'joined_sales', 'OK', (SELECT COUNT(*) FROM joined)"""


_CREATED_TABLES = ("customers", "products", "sales")


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dataset, then replace customers, products and sales with
    empty typed tables. Per table: rows before and after, and the columns
    the new table declares (the sales day partition stays hidden)."""
    ds, _ = _bootstrapped(spark, folder)
    # Three counts, taken before the old tables are dropped.
    before = {r["table_name"]: r["row_count"] for r in ds.row_counts(_CREATED_TABLES).collect()}
    build.create_tables(ds, _CREATED_TABLES)
    report = spark.createDataFrame(
        [(t, before[t], ",".join(ds.read(t).columns)) for t in _CREATED_TABLES],
        "table_name string, rows_before bigint, column_names string",
    )
    after = ds.row_counts(_CREATED_TABLES).withColumnRenamed("row_count", "rows_after")
    return report.join(after, "table_name").select("table_name", "rows_before", "rows_after", "column_names")


CREATE_TABLE_SQL = """SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customer_master) AS rows_before,
       0 AS rows_after, 'customer_id,customer_name,birthday,gender,prefecture,is_premium' AS column_names
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM product_master), 0,
       'product_id,product_name,product_category,cost'
UNION ALL SELECT 'sales', (SELECT COUNT(*) FROM sale_records), 0,
       'order_id,date_time,log_source,payload,source_file'"""


def dataset_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create a namespace, load both masters into it, drop it with them."""
    steps = []
    ds = Dataset.fresh(spark, prefix="lifecycle")
    Dataset.open(spark, ds.name, ds.location)  # opening again changes nothing
    steps.append(("created", ds.exists(), len(ds.tables())))
    ds.replace("customers", T.customer_master(spark, folder))
    ds.replace("products", T.product_master(spark, folder))
    steps.append(("loaded", ds.exists(), len(ds.tables())))
    ds.drop()
    steps.append(("dropped", ds.exists(), len(ds.tables())))
    return spark.createDataFrame(steps, "step string, namespace_exists boolean, table_count bigint")


def partition_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales partitioned by UTC sale day; rows per day partition."""
    ds = Dataset.fresh(spark)
    ds.replace("sales", T.sale_records(spark, folder))
    return (
        ds.raw("sales")
        .groupBy(F.col(SALE_DAY).alias("sales_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


PARTITION_BY_DAY_SQL = f"""SELECT {utc_date_sql('date_time')} AS sales_date, COUNT(*) AS row_count
FROM sale_records GROUP BY 1"""


def cluster_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales by day, ordered by order_id within a day; read back."""
    ds = Dataset.fresh(spark)
    ds.replace("sales", T.sale_records(spark, folder))
    return ds.read("sales")


CLUSTER_BY_KEY_SQL = "SELECT order_id, date_time, log_source, payload, source_file FROM sale_records"


def cluster_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales by day and, within a day, along a curve through order and
    customer ids, so that looking up either skips most files. Returns each
    file's rows and the range of both ids in it."""
    ds = Dataset.fresh(spark)
    keys = ("order_id", STORED_FACTS["customer_id"])
    ds.replace("sales", T.sale_records(spark, folder), Layout(SALE_DAY, cluster_by=keys, interleaved=True))
    ranges = [f(k).alias(f"{end}_{n}") for k, n in zip(keys, ("order_id", "customer_id")) for f, end in ((F.min, "first"), (F.max, "last"))]
    files = ds.raw("sales").groupBy(SALE_DAY, F.col("_metadata.file_name").alias("file_name"))
    return files.agg(F.count(F.lit(1)).alias("row_count"), *ranges)


def create_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the sales table from a query over itself; read back."""
    ds = Dataset.fresh(spark)
    ds.replace("sales", T.sale_records(spark, folder))
    ds.replace("sales", ds.raw("sales").select("*"))
    return ds.read("sales")


CREATE_TABLE_AS_SQL = CLUSTER_BY_KEY_SQL


def backup_save(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the four maintained tables to t_bak; rows per backup."""
    ds, _ = _bootstrapped(spark, folder)
    return build.backup(ds)


BACKUP_SAVE_SQL = BOOTSTRAP_DATASET_SQL.replace("'customers'", "'customers_bak'").replace(
    "'products'", "'products_bak'").replace("'sales'", "'sales_bak'").replace("'joined_sales'", "'joined_sales_bak'")


def backup_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Back up, damage each table, restore from the backups."""
    ds, _ = _bootstrapped(spark, folder)
    build.backup(ds)
    # Damage: drop some rows and change others in every table.
    ds.replace("customers", ds.raw("customers").where(F.hash("customer_id") % 3 != 0))
    ds.replace("products", ds.raw("products").withColumn("cost", F.col("cost") + 1))
    ds.replace("sales", ds.raw("sales").where(F.hash("order_id") % 5 != 0), Layout(partition_by=SALE_DAY))
    ds.replace("joined_sales", ds.raw("joined_sales").limit(0))
    return build.restore(ds)


BACKUP_RESTORE_SQL = f"""WITH {joined_cte()}
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customer_master) AS row_count, TRUE AS matches_backup
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM product_master), TRUE
UNION ALL SELECT 'sales', (SELECT COUNT(*) FROM sale_records), TRUE
UNION ALL SELECT 'joined_sales', (SELECT COUNT(*) FROM joined), TRUE"""


def backup_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Back up, then drop the four backup tables."""
    ds, _ = _bootstrapped(spark, folder)
    build.backup(ds)
    rows = build.drop_backups(ds)
    return spark.createDataFrame(rows, "table_name string, existed boolean, exists_after boolean")


# Time for the point-in-time restore of the customer table.
RESTORE_AS_OF = dt.datetime(2024, 2, 15, tzinfo=UTC)


def restore_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Restore customers from the newest snapshot at or before 2024-02-15."""
    ds = Dataset.fresh(spark)
    ds.replace("customers", T.customer_master(spark, folder))
    build.restore_as_of(ds, "customers", T.customer_snapshots(spark, folder), RESTORE_AS_OF)
    return ds.read("customers")


RESTORE_AS_OF_SQL = f"""SELECT {', '.join(CUSTOMER_COLUMNS)} FROM customer_snapshots
WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM customer_snapshots
                     WHERE snapshot_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00')"""

def dataset_restore_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Save the dataset as it stood at every customer snapshot, build today's,
    and restore all tables as of 2024-02-15 from what was saved."""
    root = fresh_path(spark, "snapshots")
    snapshots, sales = T.customer_snapshots(spark, folder), T.sale_records(spark, folder)
    for (taken_at,) in snapshots.select("snapshot_at").distinct().collect():  # one row per snapshot
        past = Dataset.fresh(spark)
        build.bootstrap(
            past,
            snapshots.where(F.col("snapshot_at") == F.lit(taken_at)).select(*CUSTOMER_COLUMNS),
            T.product_master(spark, folder),
            sales.where(F.col("date_time") < F.lit(taken_at)),
        )
        build.snapshot(past, build.MAINTAINED_TABLES, build.snapshot_folder(root, taken_at), taken_at)
        past.drop()
    ds, _ = _bootstrapped(spark, folder)
    return build.restore_dataset_as_of(ds, root, RESTORE_AS_OF)


DATASET_RESTORE_AS_OF_SQL = f"""WITH chosen AS (
    SELECT MAX(snapshot_at) AS taken_at FROM customer_snapshots
    WHERE snapshot_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
),
old_customers AS (SELECT * FROM customer_snapshots WHERE snapshot_at = (SELECT taken_at FROM chosen)),
old_sales AS (SELECT * FROM sale_records WHERE date_time < (SELECT taken_at FROM chosen)),
{joined_cte('old_sales', 'old_customers')}
SELECT t.table_name, chosen.taken_at, t.row_count, TRUE AS matches_snapshot
FROM chosen, (
    SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM old_customers) AS row_count
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM product_master)
    UNION ALL SELECT 'sales', (SELECT COUNT(*) FROM old_sales)
    UNION ALL SELECT 'joined_sales', (SELECT COUNT(*) FROM joined)) t"""


def guarded_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new-customer files into the dataset behind a backup; keep the
    change only if every check passes. Rows before and after per table."""
    ds, _ = _bootstrapped(spark, folder)
    incoming = X.parse_customer_lines(T.customer_csv_lines(spark, folder))

    def merge_customers(ds: Dataset) -> None:
        ds.replace("customers", U.upsert_customers(ds.read("customers"), incoming))
        build.rebuild_joined_sales(ds)

    done = deploy(ds, merge_customers)
    return spark.createDataFrame(
        [(t, n, done.rows_after[t], done.outcome) for t, n in done.rows_before.items()],
        "table_name string, rows_before bigint, rows_after bigint, outcome string",
    )


# Time stamped on the regression baseline.
SNAPSHOT_TAKEN_AT = dt.datetime(2024, 4, 1, 5, 0, tzinfo=UTC)


def snapshot_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Save the four maintained tables as a baseline stamped with its time."""
    ds, _ = _bootstrapped(spark, folder)
    location = build.snapshot_folder(fresh_path(spark, "snapshots"), SNAPSHOT_TAKEN_AT)
    return build.snapshot(ds, build.MAINTAINED_TABLES, location, SNAPSHOT_TAKEN_AT)


SNAPSHOT_DUMP_SQL = f"""WITH {joined_cte()}
SELECT 'customers' AS table_name, TIMESTAMPTZ '2024-04-01 05:00:00+00' AS taken_at,
       (SELECT COUNT(*) FROM customer_master) AS row_count
UNION ALL SELECT 'products', TIMESTAMPTZ '2024-04-01 05:00:00+00', (SELECT COUNT(*) FROM product_master)
UNION ALL SELECT 'sales', TIMESTAMPTZ '2024-04-01 05:00:00+00', (SELECT COUNT(*) FROM sale_records)
UNION ALL SELECT 'joined_sales', TIMESTAMPTZ '2024-04-01 05:00:00+00', (SELECT COUNT(*) FROM joined)"""


def _latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return compare.latest_snapshot(T.customer_snapshots(spark, folder), CUSTOMER_COLUMNS)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows removed and added since the latest snapshot."""
    return compare.diff_tables(_latest_customers(spark, folder), T.customer_master(spark, folder))


_CUSTOMER_COLS = ", ".join(CUSTOMER_COLUMNS)
_LATEST_SNAPSHOT_CTE = f"""base AS (
    SELECT {_CUSTOMER_COLS} FROM customer_snapshots
    WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM customer_snapshots)
),
counts AS (
    SELECT {_CUSTOMER_COLS}, SUM(e) AS e, SUM(a) AS a FROM (
        SELECT *, 1 AS e, 0 AS a FROM base
        UNION ALL SELECT {_CUSTOMER_COLS}, 0, 1 FROM customer_master
    ) GROUP BY ALL
)"""

SNAPSHOT_DIFF_SQL = f"""WITH {_LATEST_SNAPSHOT_CTE}
SELECT CASE WHEN a < e THEN 'removed' ELSE 'added' END AS side, {_CUSTOMER_COLS},
       CAST(abs(a - e) AS BIGINT) AS copies
FROM counts WHERE a <> e"""


def golden_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids and names now against the latest snapshot."""
    expected = _latest_customers(spark, folder).select("customer_id", "customer_name")
    actual = T.customer_master(spark, folder).select("customer_id", "customer_name")
    return compare.golden_compare(expected, actual)


GOLDEN_COMPARE_SQL = """WITH base AS (
    SELECT customer_id, customer_name FROM customer_snapshots
    WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM customer_snapshots)
),
counts AS (
    SELECT customer_id, customer_name, SUM(e) AS e, SUM(a) AS a FROM (
        SELECT *, 1 AS e, 0 AS a FROM base
        UNION ALL SELECT customer_id, customer_name, 0, 1 FROM customer_master
    ) GROUP BY ALL
)
SELECT CAST(SUM(e) AS BIGINT) AS expected_rows, CAST(SUM(a) AS BIGINT) AS actual_rows,
       CAST(COALESCE(SUM(CASE WHEN e > a THEN e - a END), 0) AS BIGINT) AS missing_rows,
       CAST(COALESCE(SUM(CASE WHEN a > e THEN a - e END), 0) AS BIGINT) AS extra_rows,
       COALESCE(SUM(CASE WHEN e <> a THEN 1 END), 0) = 0 AS passed
FROM counts"""


def customer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers added, removed or changed since the latest snapshot."""
    return compare.changes_by_key(_latest_customers(spark, folder), T.customer_master(spark, folder), "customer_id")


CUSTOMER_SNAPSHOT_CHANGES_SQL = f"""WITH {_LATEST_SNAPSHOT_CTE},
per_id AS (
    SELECT customer_id, CAST(SUM(e) AS BIGINT) AS baseline_rows, CAST(SUM(a) AS BIGINT) AS current_rows,
           MAX(CASE WHEN a <> e THEN 1 ELSE 0 END) AS differs
    FROM counts GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN baseline_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       baseline_rows, current_rows
FROM per_id WHERE differs = 1"""


def regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each maintained table against its baseline: OK or ERROR."""
    current = {
        "customers": T.customer_master(spark, folder),
        "products": T.product_master(spark, folder),
        "sales": T.sale_records(spark, folder),
        "joined_sales": S.joined_sales(
            T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder)
        ),
    }
    baselines = {"customers": _latest_customers(spark, folder)}
    return build.regression_report(current, baselines)


REGRESSION_REPORT_SQL = f"""WITH {_LATEST_SNAPSHOT_CTE},
t AS (SELECT CAST(COALESCE(SUM(CASE WHEN e > a THEN e - a END), 0) AS BIGINT) AS removed_rows,
             CAST(COALESCE(SUM(CASE WHEN a > e THEN a - e END), 0) AS BIGINT) AS added_rows FROM counts)
SELECT 'customers' AS table_name,
       CASE WHEN removed_rows = 0 AND added_rows = 0 THEN 'OK' ELSE 'ERROR' END AS status,
       removed_rows, added_rows FROM t
UNION ALL SELECT 'products', 'ERROR', NULL, NULL
UNION ALL SELECT 'sales', 'ERROR', NULL, NULL
UNION ALL SELECT 'joined_sales', 'ERROR', NULL, NULL"""


def refresh_category_result(spark: SparkSession, folder: str) -> DataFrame:
    """Replace _result_category_sales_by_date with a full recompute, twice
    (the second run shows a rerun replaces rather than appends)."""
    ds, _ = _bootstrapped(spark, folder)
    for _ in range(2):
        out = R.refresh_result(ds, "category_sales_by_date", A.category_sales_by_date(ds.read("joined_sales")))
    return out


def refresh_all_results(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every dashboard analysis and replace its result table."""
    ds, _ = _bootstrapped(spark, folder)
    return R.refresh_all(ds, R.dashboard_analyses(T.prefecture_regions(spark, folder)))


def refresh_result(spark: SparkSession, folder: str) -> DataFrame:
    """Replace _result_top_products_by_segment with a full recompute from the
    joined_sales table, twice (a rerun replaces, never appends)."""
    ds, _ = _bootstrapped(spark, folder)
    for _ in range(2):
        out = R.refresh_result(ds, "top_products_by_segment", A.top_products_by_segment(ds.read("joined_sales")))
    return out


REFRESH_RESULT_SQL = TOP_PRODUCTS_BY_SEGMENT_SQL


def latest_sale_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sales by order_id, the latest feed file's version winning."""
    ds = Dataset.fresh(spark)
    ds.replace("sales", T.sale_records(spark, folder))
    ds.replace("sales", U.latest_sale_per_order(ds.read("sales")))
    return ds.read("sales")


LATEST_SALE_PER_ORDER_SQL = """SELECT order_id, date_time, log_source, payload, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY source_file DESC, payload DESC, date_time DESC, log_source DESC NULLS LAST) AS rn
    FROM sale_records) WHERE rn = 1"""


def deduplicated_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Category sales by date after upserting sales by order."""
    ds = Dataset.fresh(spark)
    ds.replace("sales", U.latest_sale_per_order(T.sale_records(spark, folder)))
    totals = S.joined_revenue(
        ds.raw("sales"), T.customer_master(spark, folder), T.product_master(spark, folder), by_day=True
    )
    result = R.refresh_result(ds, "category_sales_by_date", A.category_sales_by_date(totals))
    return result.orderBy("sales_date", "product_category")


DEDUPLICATED_CATEGORY_SALES_SQL = f"""WITH deduped AS ({LATEST_SALE_PER_ORDER_SQL}),
{joined_cte('deduped')}
SELECT {utc_date_sql('date_time')} AS sales_date, product_category,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM joined WHERE revenue IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def load_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse new-customer CSV lines and append them to customers."""
    ds = Dataset.fresh(spark)
    ds.replace("customers", T.customer_master(spark, folder))
    parsed = X.parse_customer_lines(T.customer_csv_lines(spark, folder)).select(*CUSTOMER_COLUMNS)
    ds.append("customers", parsed)
    return parsed


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new-customer CSV files into the customer table by id."""
    ds = Dataset.fresh(spark)
    ds.replace("customers", T.customer_master(spark, folder))
    incoming = X.parse_customer_lines(T.customer_csv_lines(spark, folder))
    ds.replace("customers", U.upsert_customers(ds.read("customers"), incoming))
    return ds.read("customers")


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export category sales by date as CSV with a header; read back."""
    path = fresh_path(spark, "export-csv")
    result = A.category_sales_by_date(
        S.joined_sales(T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder))
    )
    X.export_csv(result, path)
    return X.read_exported_csv(spark, path, result.schema)


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sales detail as JSON Lines; read back."""
    path = fresh_path(spark, "export-json")
    result = A.sales_detail(
        S.joined_sales(T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder))
    )
    X.export_json(result, path)
    return X.read_exported_json(spark, path, result.schema)




def file_load_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the masters as CSV and the sales as NDJSON, rebuild the dataset
    from those files, and compare every table with its source: status 'OK'
    when equal as multisets (payloads compared as JSON), else 'ERROR'."""
    customers, products = T.customer_master(spark, folder), T.product_master(spark, folder)
    sales = T.sale_records(spark, folder)
    base = fresh_path(spark, "files")
    X.export_csv(customers, f"{base}/customers")
    X.export_csv(products, f"{base}/products")
    X.export_sales_ndjson(sales, f"{base}/sales")
    ds = Dataset.fresh(spark)
    build.bootstrap_from_files(ds, f"{base}/customers", f"{base}/products", f"{base}/sales")
    current = {
        "customers": ds.read("customers"),
        "products": ds.read("products"),
        "sales": build.normalized_payload(ds.read("sales")),
        "joined_sales": ds.read("joined_sales"),
    }
    sources = {
        "customers": customers,
        "products": products,
        "sales": build.normalized_payload(sales),
        "joined_sales": S.joined_sales(sales, customers, products),
    }
    report = build.regression_report(current, sources)
    return report.join(ds.row_counts(build.MAINTAINED_TABLES), "table_name").select("table_name", "status", "row_count")


FILE_LOAD_ROUND_TRIP_SQL = BOOTSTRAP_RERUN_CHECK_SQL
