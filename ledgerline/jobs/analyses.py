"""Jobs for the joined sales table and the revenue analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.sql_parts import FACTS_CTE, JOINED_CTE, utc_date_sql
from ledgerline.operators import analyses as A
from ledgerline.operators import sales as S
from ledgerline.plans.dataset import Dataset
from ledgerline.plans.refresh import latest_rows
from ledgerline.schemas import KANTO_PREFECTURES
from ledgerline.sources import tables as T


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return S.joined_sales(
        T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder)
    )


def _revenue(spark: SparkSession, folder: str, *segment: str, by_day: bool = False) -> DataFrame:
    sales, customers, products = T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder)
    return S.joined_revenue(sales, customers, products, segment, by_day)


def joined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build table joined_sales (replacing any previous one) and read it back."""
    ds = Dataset.fresh(spark)
    ds.replace("joined_sales", _joined(spark, folder))
    return ds.read("joined_sales")


JOINED_SALES_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"


def category_sales_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per UTC day and product category, for the daily dashboard."""
    return A.category_sales_by_date(_revenue(spark, folder, by_day=True))


CATEGORY_SALES_BY_DATE_SQL = f"""WITH {JOINED_CTE}
SELECT {utc_date_sql('date_time')} AS sales_date, product_category,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM joined
WHERE revenue IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2"""


def latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Build joined_sales, then table latest_week_joined_sales from the seven
    days before its newest row, reading those days alone; read the latter back."""
    ds = Dataset.fresh(spark)
    ds.replace("joined_sales", _joined(spark, folder))
    ds.replace("latest_week_joined_sales", latest_rows(ds, "joined_sales", 7))
    return ds.read("latest_week_joined_sales")


LATEST_WEEK_SQL = f"""WITH {JOINED_CTE}
SELECT * FROM joined
WHERE date_time BETWEEN (SELECT MAX(date_time) FROM joined) - INTERVAL 7 DAY
                    AND (SELECT MAX(date_time) FROM joined)"""


def max_global(spark: SparkSession, folder: str) -> DataFrame:
    """Time of the newest joined sale."""
    return A.latest_timestamp(_joined(spark, folder))


MAX_GLOBAL_SQL = f"WITH {JOINED_CTE} SELECT MAX(date_time) AS last_ts FROM joined"


_KANTO_LIST = ", ".join(f"'{p}'" for p in KANTO_PREFECTURES)


def top_products_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by revenue from female customers in Kanto."""
    return A.top_products_by_segment(_revenue(spark, folder, "prefecture", "gender"))


TOP_PRODUCTS_BY_SEGMENT_SQL = f"""WITH {JOINED_CTE}
SELECT product_id, product_name, CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM joined
WHERE prefecture IN ({_KANTO_LIST}) AND gender = 'female' AND revenue IS NOT NULL
GROUP BY 1, 2
ORDER BY total_revenue DESC, product_id, product_name"""


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Joined sales with names, revenue and list-price revenue."""
    return A.sales_detail(_joined(spark, folder))


SALES_DETAIL_SQL = f"""WITH {JOINED_CTE}
SELECT order_id, date_time, customer_name, product_name, revenue,
       CAST(cost * quantity AS DOUBLE) AS naive_revenue
FROM joined
WHERE customer_name IS NOT NULL AND product_name IS NOT NULL
  AND cost IS NOT NULL AND quantity IS NOT NULL
ORDER BY naive_revenue DESC"""


def regional_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products whose Kanto revenue most exceeds their Kansai revenue."""
    return A.regional_gap(_revenue(spark, folder, "prefecture"), T.prefecture_regions(spark, folder))


REGIONAL_GAP_SQL = f"""WITH {JOINED_CTE},
sums AS (
    SELECT j.product_id, j.product_name,
           CAST(COALESCE(SUM(CASE WHEN r.region_name = '関東' THEN j.revenue END), 0) AS BIGINT) AS kanto_revenue,
           CAST(COALESCE(SUM(CASE WHEN r.region_name = '近畿' THEN j.revenue END), 0) AS BIGINT) AS kansai_revenue
    FROM joined j JOIN prefecture_regions r ON j.prefecture = r.prefecture
    WHERE j.revenue IS NOT NULL AND r.region_name IN ('関東', '近畿')
    GROUP BY 1, 2
)
SELECT product_id, product_name, kanto_revenue, kansai_revenue,
       kanto_revenue - kansai_revenue AS revenue_gap
FROM sums
ORDER BY revenue_gap DESC, product_id, product_name
LIMIT 20"""


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products with the largest joined revenue."""
    return A.top_products(_revenue(spark, folder), 20)


TOP_K_SQL = f"""WITH {JOINED_CTE}
SELECT product_id, CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM joined WHERE revenue IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, product_id LIMIT 20"""


def multiply(spark: SparkSession, folder: str) -> DataFrame:
    """List-price revenue of each joined sale: cost x quantity."""
    return A.list_price_revenue(_joined(spark, folder))


MULTIPLY_SQL = f"""WITH {JOINED_CTE}
SELECT order_id, cost, quantity, CAST(cost * quantity AS DOUBLE) AS naive_revenue FROM joined"""


# Orders of the golden lookup: two from the first day and two re-sent ids.
GOLDEN_ORDER_IDS = (1, 6, 10000000001, 10000000006)


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Golden lookup of chosen orders in the joined sales."""
    return (
        _joined(spark, folder)
        .where(F.col("order_id").isin(list(GOLDEN_ORDER_IDS)))
        .select("order_id", "product_name", "customer_name", "revenue")
    )


FILTER_IN_SQL = f"""WITH {JOINED_CTE}
SELECT order_id, product_name, customer_name, revenue FROM joined
WHERE order_id IN ({', '.join(str(i) for i in GOLDEN_ORDER_IDS)})"""


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Sales matching both a customer and a product, with the slicing attributes."""
    return S.star_join(
        T.sale_records(spark, folder), T.customer_master(spark, folder), T.product_master(spark, folder)
    )


STAR_JOIN_SQL = f"""WITH {JOINED_CTE}
SELECT order_id, customer_id, product_id, prefecture, product_category FROM joined"""


def join_on_json_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sales inner-joined to customers on the payload customer_id."""
    return S.customer_sales(T.sale_records(spark, folder), T.customer_master(spark, folder))


JOIN_ON_JSON_KEY_SQL = f"""WITH {FACTS_CTE}
SELECT f.order_id, c.customer_id, c.customer_name
FROM facts f JOIN customer_master c ON f.customer_id = c.customer_id"""


def sum_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Payload revenue per (customer_id, product_id) over all sales."""
    return A.revenue_by_customer_product(S.sale_facts(T.sale_records(spark, folder)))


SUM_BY_KEYS_SQL = f"""WITH {FACTS_CTE}
SELECT customer_id, product_id, CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM facts WHERE revenue IS NOT NULL GROUP BY 1, 2"""


def sum_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Payload revenue per UTC sale day and sales channel."""
    return A.revenue_by_day_channel(S.sale_facts(T.sale_records(spark, folder)))


SUM_BY_EXPRESSION_SQL = f"""WITH {FACTS_CTE}
SELECT {utc_date_sql('date_time')} AS sales_date, log_source AS channel,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM facts WHERE revenue IS NOT NULL GROUP BY 1, 2"""


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day, how many sales arrived in a later feed file and how late."""
    return A.late_arrival_profile(T.sale_records(spark, folder))


LATE_ARRIVAL_PROFILE_SQL = f"""WITH r AS (
    SELECT {utc_date_sql('date_time')} AS sales_date,
           CAST(try_strptime(NULLIF(regexp_extract(source_file, '(\\d{{8}})', 1), ''), '%Y%m%d') AS DATE) AS feed_day
    FROM sale_records
)
SELECT sales_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE feed_day > sales_date) AS late_rows,
       CAST(COALESCE(MAX(CASE WHEN feed_day > sales_date THEN feed_day - sales_date END), 0) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1 ORDER BY 1"""


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sale count and revenue per customer, stable under one hot customer."""
    return A.customer_revenue(
        S.sale_facts(T.sale_records(spark, folder)), T.customer_master(spark, folder), T.product_master(spark, folder)
    )


CUSTOMER_REVENUE_SQL = f"""WITH {JOINED_CTE}
SELECT customer_id, customer_name, COUNT(*) AS sale_count, CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM joined GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, customer_id, customer_name"""


def premium_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month, region and premium flag, the dashboard's segment view."""
    return A.premium_segment_sales(
        _revenue(spark, folder, "prefecture", "is_premium", by_day=True), T.prefecture_regions(spark, folder)
    )


PREMIUM_SEGMENT_SALES_SQL = f"""WITH {JOINED_CTE}
SELECT CAST(date_trunc('month', {utc_date_sql('j.date_time')}) AS DATE) AS sales_month,
       r.region_name, j.is_premium, COUNT(*) AS sale_count, CAST(SUM(j.revenue) AS BIGINT) AS total_revenue
FROM joined j LEFT JOIN prefecture_regions r ON j.prefecture = r.prefecture
WHERE j.revenue IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""
