"""What the payloads of sales hold, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payload import field_kind
from ledgerline.operators.contract import is_integer
from ledgerline.schemas import PAYLOAD_FIELDS

_KIND_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def payload_key_profile(sales: DataFrame) -> DataFrame:
    """Every top-level payload key with each JSON type it has: the number of
    sales, the first and last of them, and whether the key is declared. Of a
    key repeated within one payload every value counts."""
    # Read as a map, a payload with a repeated key stays readable.
    values = sales.select(
        "date_time", F.explode(F.from_json("payload", "map<string,variant>")).alias("payload_key", "_value")
    )
    typed = values.withColumn("_kind", field_kind(F.col("_value")))
    kind = F.col("_kind")
    json_type = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    for name, plain in _KIND_NAMES.items():
        json_type = json_type.when(kind == name, plain)
    json_type = json_type.when(is_integer(F.col("_value"), kind), "integer").otherwise("number")
    return (
        typed.groupBy("payload_key", json_type.alias("json_type"))
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.min("date_time").alias("first_sale"),
            F.max("date_time").alias("last_sale"),
        )
        .withColumn("declared", F.col("payload_key").isin(*PAYLOAD_FIELDS))
    )
