"""Hiding customers: masked ids and names, and payloads without personal keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sales import with_stored_facts
from ledgerline.schemas import PAYLOAD_FIELDS, STORED_FACTS

_CUSTOMER = STORED_FACTS["customer_id"]
_HALF = (1 << 31) - 1
_ROUNDS = 4


def masked_id(value: Column, secret: str) -> Column:
    """Another 64-bit integer for each id, different for different ids, which
    only the secret leads back to. NULL stays NULL.

    The low 62 bits are shuffled by a keyed Feistel permutation. The sign is
    turned round, so no id is ever its own mask.
    """
    halves = F.struct(
        F.shiftright(value, 31).bitwiseAND(_HALF).alias("left"), value.bitwiseAND(F.lit(_HALF).cast("long")).alias("right")
    )

    def exchange(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), number.cast("string"), state["right"].cast("string")), 256)
        noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(_HALF)
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(noise).alias("right"))

    top = value.bitwiseAND(F.lit(-(1 << 62))).bitwiseXOR(F.lit(-(1 << 63)))
    rounds = F.array(*[F.lit(i) for i in range(_ROUNDS)])
    return F.aggregate(rounds, halves, exchange, lambda s: F.shiftleft(s["left"], 31).bitwiseOR(s["right"]).bitwiseOR(top))


def declared_payload(payload: Column, customer_id: Column) -> Column:
    """The payload with its declared keys only. If it names a customer, that is
    replaced by ``customer_id``, or by JSON null if that is NULL."""
    values = F.from_json(payload, "map<string,variant>")
    replaced = F.parse_json(F.coalesce(customer_id.cast("string"), F.lit("null")))
    kept = F.map_filter(values, lambda key, _: key.isin(*PAYLOAD_FIELDS))
    named = F.transform_values(kept, lambda key, value: F.when(key == "customer_id", replaced).otherwise(value))
    return F.coalesce(F.to_json(named), F.lit("{}"))


def mask_customers(customers: DataFrame, secret: str, label: str) -> DataFrame:
    """Customers with masked ids, names made of ``label`` and the masked id, and
    only the year of their birthdays."""
    number = masked_id(F.col("customer_id"), secret)
    name = F.concat_ws(" ", F.lit(label), number.cast("string"))
    return customers.withColumns(
        {
            "customer_id": number,
            "customer_name": F.when(F.col("customer_name").isNotNull(), name),
            "birthday": F.trunc("birthday", "year"),
        }
    )


def mask_sales(sales: DataFrame, secret: str) -> DataFrame:
    """Sales whose payloads name masked customers and hold declared keys only."""
    payload = declared_payload(F.col("payload"), masked_id(F.col(_CUSTOMER), secret))
    return with_stored_facts(sales).withColumn("payload", payload).select(*sales.columns)


def without_customers(stored_sales: DataFrame, ids: Collection[int]) -> DataFrame:
    """Rows of the stored sales table in which the given customers are erased:
    their sales stay, but name no customer and hold declared keys only."""
    erased = F.coalesce(F.col(_CUSTOMER).isin(*ids), F.lit(False))
    nobody = F.lit(None).cast("long")
    return stored_sales.withColumns(
        {
            "payload": F.when(erased, declared_payload(F.col("payload"), nobody)).otherwise(F.col("payload")),
            _CUSTOMER: F.when(~erased, F.col(_CUSTOMER)),
        }
    )
