"""Typing sale payloads and joining sales to the customer and product masters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payload import (
    as_boolean,
    as_instant,
    as_long,
    parse_payload,
    scalar_text,
)
from ledgerline.functions.time import utc_date
from ledgerline.schemas import FACT_KEYS, JOINED_COLUMNS, PAYLOAD_FIELDS, STORED_FACTS


def with_parsed_payload(sales: DataFrame) -> DataFrame:
    """Add the payload parsed once into a VARIANT column ``_payload``."""
    return sales.withColumn("_payload", parse_payload("payload"))


def _with_fields(sales: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Add one text column ``_f_<key>`` per payload key, parsed in one pass.

    ``json_tuple`` is a generator: filters on the typed values stay above
    it instead of being pushed below and re-parsing the payload per row.
    """
    return sales.select("*", F.json_tuple("payload", *keys).alias(*[f"_f_{k}" for k in keys]))


def _text(key: str):
    return scalar_text(F.col(f"_f_{key}"), "payload", key)


def payload_text_columns(sales: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Envelope columns plus ``<key>_text``, the scalar text of each key."""
    return _with_fields(sales, keys).select(
        *sales.columns, *[_text(k).alias(f"{k}_text") for k in keys]
    )


def typed_payloads(sales: DataFrame) -> DataFrame:
    """All eight declared payload fields, typed; untypable text fails the job."""
    return _with_fields(sales, PAYLOAD_FIELDS).select(
        "order_id",
        as_long(_text("order_id"), "payload order_id").alias("payload_order_id"),
        as_long(_text("customer_id"), "customer_id").alias("customer_id"),
        as_long(_text("product_id"), "product_id").alias("product_id"),
        as_instant(_text("date_time"), "payload date_time").alias("payload_time"),
        as_long(_text("quantity"), "quantity").alias("quantity"),
        as_long(_text("revenue"), "revenue").alias("revenue"),
        as_boolean(_text("is_proper"), "is_proper").alias("is_proper"),
        _text("log_source").alias("payload_log_source"),
    )


def with_stored_facts(sales: DataFrame) -> DataFrame:
    """Sales rows plus the hidden columns that keep payload values typed."""
    return _with_fields(sales, FACT_KEYS).select(
        *sales.columns,
        as_long(_text("customer_id"), "customer_id").alias(STORED_FACTS["customer_id"]),
        as_long(_text("product_id"), "product_id").alias(STORED_FACTS["product_id"]),
        as_long(_text("quantity"), "quantity").alias(STORED_FACTS["quantity"]),
        as_long(_text("revenue"), "revenue").alias(STORED_FACTS["revenue"]),
        as_boolean(_text("is_proper"), "is_proper").alias(STORED_FACTS["is_proper"]),
    )


def sale_facts(sales: DataFrame) -> DataFrame:
    """The envelope key, time and channel plus the five payload values the
    joins and analyses use: customer_id, product_id, quantity, revenue,
    is_proper.

    Rows of the stored sales table bring these values along. For other sales
    the payload is parsed once, reading only these keys, in a projection
    below the joins so the joins see narrow rows.
    """
    typed = sales if set(STORED_FACTS.values()) <= set(sales.columns) else with_stored_facts(sales)
    return typed.select("order_id", "date_time", "log_source", *[F.col(c).alias(key) for key, c in STORED_FACTS.items()])


def joined_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale joined to its customer and product rows (15 columns).

    Inner equi-joins on the payload ids: NULL or unknown ids drop the sale,
    an id listed twice in a master repeats it. Spark picks the strategy: a
    master under the broadcast size limit is broadcast, a larger one is
    joined by sort-merge, where adaptive execution splits the partition of
    a customer that owns a large share of the sales.
    """
    facts = sale_facts(sales)
    return (
        facts.join(customers, on="customer_id", how="inner")
        .join(products, on="product_id", how="inner")
        .select(*JOINED_COLUMNS)
    )


def joined_revenue(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    segment: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Revenue totals joined to both masters, for analyses that only sum.

    Sales first meet the customers' ids and the ``segment`` columns: rows this
    narrow are broadcast long after whole customers no longer are, and the sales
    stay where they are read. They are then summed per product and segment, and
    per UTC day with ``by_day``, so few rows are shuffled and joined to the
    products. Where even narrow customers are too large, Spark joins by sorting
    and splits the partition of a hot customer.

    A total repeats for every matching master row, as its sales would in
    :func:`joined_sales`. Rows have the segment and product columns, revenue,
    sale_count (sales with a revenue) and date_time, the group's first sale.
    """
    facts = sale_facts(sales).where(
        F.col("revenue").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    day = [utc_date("date_time").alias("_day")] if by_day else []
    bought = facts.select("customer_id", "product_id", "date_time", "revenue").join(
        customers.select("customer_id", *segment), "customer_id"
    )
    totals = bought.groupBy("product_id", *segment, *day).agg(
        F.min("date_time").alias("date_time"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("sale_count"),
    )
    return totals.drop("_day").join(products, "product_id")


def customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales joined to customers only, on the payload customer_id."""
    facts = sale_facts(sales).select("order_id", "customer_id")
    return facts.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "order_id", "customer_id", "customer_name"
    )


def star_join(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales that match both masters, with the ids and the attributes used to
    slice them (prefecture, product_category)."""
    facts = sale_facts(sales).select("order_id", "customer_id", "product_id")
    return (
        facts.join(customers.select("customer_id", "prefecture"), "customer_id")
        .join(products.select("product_id", "product_category"), "product_id")
        .select("order_id", "customer_id", "product_id", "prefecture", "product_category")
    )


def order_id_consistency(sales: DataFrame) -> DataFrame:
    """One row: checked_rows, mismatched_rows (payload order_id absent, null
    or different from the envelope's) and passed."""
    fields = _with_fields(sales, ("order_id",))
    payload_id = as_long(_text("order_id"), "payload order_id")
    mismatch = payload_id.isNull() | (payload_id != F.col("order_id"))
    return fields.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
    ).withColumn("passed", F.col("mismatched_rows") == 0)
