"""Physical plans: pushdown, pruning, join strategy, no Python in the hot path."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerline.jobs import analyses, columns
from ledgerline.operators import analyses as A
from ledgerline.operators import sales as S
from ledgerline.sources import tables as T


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_category_sales_reads_two_payload_columns_and_no_python(spark, folder_small):
    plan = _plan(analyses.category_sales_by_date(spark, folder_small))
    assert "ReadSchema: struct<date_time:timestamp,payload:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan


def test_masters_are_broadcast_when_small(spark, folder_small):
    joined = S.joined_sales(
        T.sale_records(spark, folder_small), T.customer_master(spark, folder_small), T.product_master(spark, folder_small)
    )
    assert _plan(joined).count("BroadcastHashJoin Inner") == 2


def test_segment_filter_reaches_customer_scan(spark, folder_small):
    joined = S.joined_sales(
        T.sale_records(spark, folder_small), T.customer_master(spark, folder_small), T.product_master(spark, folder_small)
    )
    plan = _plan(A.top_products_by_segment(joined))
    assert "EqualTo(gender,female)" in plan and "In(prefecture" in plan


def test_time_range_filter_is_pushed(spark, folder_small):
    plan = _plan(columns.filter_between(spark, folder_small))
    assert "GreaterThanOrEqual(date_time" in plan and "LessThanOrEqual(date_time" in plan


def test_top_k_avoids_a_full_sort(spark, folder_small):
    assert "TakeOrderedAndProject" in _plan(analyses.top_k(spark, folder_small))


def test_payload_parsed_once_per_row(spark, folder_small):
    facts = S.sale_facts(T.sale_records(spark, folder_small))
    plan = _plan(facts.where("revenue IS NOT NULL"))
    assert plan.count("Generate (") == 1 and "json_tuple(payload" in plan
    assert plan.index("Filter (") < plan.index("Generate (")
    # The filter on a typed value stays above the parse instead of repeating it.
    assert "DataFilters" not in plan


def test_hot_customer_is_split_when_masters_are_not_broadcast(spark):
    # Made-up sales: customer 1 owns a third of all rows.
    n = 30000
    sales = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id")).alias("date_time"),
        F.lit(None).cast("string").alias("log_source"),
        F.format_string(
            '{"customer_id":%d,"product_id":%d,"revenue":%d}',
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2),
            F.col("id") % 50 + 1001,
            F.col("id") % 97,
        ).alias("payload"),
        F.lit("f").alias("source_file"),
    )
    customers = spark.range(1, 2002).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_name"),
        F.lit(None).cast("date").alias("birthday"),
        F.lit("female").alias("gender"),
        F.lit("東京都").alias("prefecture"),
        F.lit(True).alias("is_premium"),
    )
    products = spark.range(1001, 1051).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"), F.lit("c").alias("product_category"), F.lit(1.0).alias("cost")
    )
    expected = S.joined_sales(sales, customers, products).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = S.joined_sales(sales, customers, products)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == expected == n
    assert "SortMergeJoin(skew=true)" in plan


def _shuffled_before_summing(plan: str) -> bool:
    """Whether rows are shuffled below the first aggregation over the sales."""
    tree = plan.split("\n\n")[0]
    below = tree[tree.rindex("HashAggregate") :]
    return "SortMergeJoin" in tree or "+- Exchange" in below


def test_sales_are_summed_where_they_are_read(spark, folder_small):
    """Small masters are broadcast, and only sums are shuffled."""
    jobs = (
        analyses.category_sales_by_date, analyses.top_products_by_segment, analyses.regional_gap, analyses.top_k,
        analyses.premium_segment_sales, analyses.customer_revenue,
    )
    for job in jobs:
        assert not _shuffled_before_summing(_plan(job(spark, folder_small))), job.__name__


def test_customer_revenue_with_a_hot_customer_equals_brute_force(spark):
    # Made-up rows: customer 1 owns a third of all sales, some revenues are
    # NULL, customer 7 is listed twice and product 1003 is missing.
    n = 3000
    sales = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id")).alias("date_time"),
        F.lit(None).cast("string").alias("log_source"),
        F.when(
            F.col("id") % 11 == 0,
            F.format_string(
                '{"customer_id":%d,"product_id":%d,"revenue":null}',
                F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 20 + 2),
                F.col("id") % 5 + 1001,
            ),
        )
        .otherwise(
            F.format_string(
                '{"customer_id":%d,"product_id":%d,"revenue":%d}',
                F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 20 + 2),
                F.col("id") % 5 + 1001,
                F.col("id") % 97,
            )
        )
        .alias("payload"),
        F.lit("f").alias("source_file"),
    )
    customers = spark.range(1, 22).unionByName(spark.range(7, 8)).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_name"),
        F.lit(None).cast("date").alias("birthday"),
        F.lit("female").alias("gender"),
        F.lit("東京都").alias("prefecture"),
        F.lit(False).alias("is_premium"),
    )
    products = spark.createDataFrame(
        [(1001, "a", "x", 1.0), (1002, "b", "x", 2.0), (1004, "d", "y", 1.5), (1005, "e", None, 3.0)],
        "product_id bigint, product_name string, product_category string, cost double",
    )
    got = A.customer_revenue(S.sale_facts(sales), customers, products).collect()
    joined = S.joined_sales(sales, customers, products)
    brute = (
        joined.groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("revenue").alias("total_revenue"))
        .collect()
    )
    assert sorted(map(tuple, got)) == sorted(map(tuple, brute))
    top = got[0]
    assert top["customer_id"] == 1 and top["sale_count"] == sum(
        1 for i in range(n) if i % 3 == 0 and i % 5 + 1001 != 1003
    )
    assert [r for r in got if r["customer_id"] == 7][0]["sale_count"] == 2 * sum(
        1 for i in range(n) if i % 3 != 0 and i % 20 + 2 == 7 and i % 5 + 1001 != 1003
    )


def test_order_dedup_limits_each_task_before_the_shuffle(spark, folder_small):
    from ledgerline.operators import upsert as U

    tree = _plan(U.latest_sale_per_order(T.sale_records(spark, folder_small))).split("\n\n")[0]
    # Top-down: the top-1 limit appears both above and below the shuffle.
    assert tree.count("WindowGroupLimit") == 2
    assert tree.rindex("WindowGroupLimit") > tree.index("Exchange")


def test_key_changes_aggregate_rows_before_shuffling_on_the_key(spark, folder_small):
    from ledgerline.jobs import tables

    tree = _plan(tables.customer_snapshot_changes(spark, folder_small)).split("\n\n")[0]
    assert "RepartitionByExpression" not in tree and tree.count("HashAggregate") >= 4


def test_shuffles_are_sized_from_the_input(spark, folder_small):
    from ledgerline.session import input_bytes, size_shuffles

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    keys = (key, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert input_bytes(spark, folder_small) > 0
        floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert size_shuffles(spark, 1000) == floor
        assert size_shuffles(spark, 100 * 2**40) == 819_200
        assert size_shuffles(spark, 64 * 2**30) == max(floor, 512)
        assert spark.conf.get(key) == str(max(floor, 512))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
