"""Table schemas, column lists and fixed lookups."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("birthday", DateType()),
        StructField("gender", StringType()),
        StructField("prefecture", StringType()),
        StructField("is_premium", BooleanType()),
    ]
)
CUSTOMER_COLUMNS = CUSTOMER_SCHEMA.fieldNames()

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("cost", DoubleType()),
    ]
)
PRODUCT_COLUMNS = PRODUCT_SCHEMA.fieldNames()

# The sale envelope. order_id, date_time and payload are required.
SALE_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), nullable=False),
        StructField("date_time", TimestampType(), nullable=False),
        StructField("log_source", StringType()),
        StructField("payload", StringType(), nullable=False),
        StructField("source_file", StringType()),
    ]
)
SALE_COLUMNS = SALE_SCHEMA.fieldNames()
REQUIRED_SALE_COLUMNS = ("order_id", "date_time", "payload")

# Hidden partition column of the sales tables: the UTC day of date_time.
SALE_DAY = "sale_day"

# Payload values that joins and analyses use. The sales table also keeps them
# typed, in hidden columns of these names, so that queries parse no payload.
FACT_KEYS = ("customer_id", "product_id", "quantity", "revenue", "is_proper")
STORED_FACTS = {key: f"typed_{key}" for key in FACT_KEYS}

# Hidden column that tells which feed load a row came from; NULL for others.
LOAD_ID = "load_id"
HIDDEN_COLUMNS = (SALE_DAY, LOAD_ID, *STORED_FACTS.values())

JOINED_COLUMNS = [
    "order_id",
    "date_time",
    "quantity",
    "revenue",
    "is_proper",
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
]

# The eight declared payload properties.
PAYLOAD_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "date_time",
    "quantity",
    "revenue",
    "is_proper",
    "log_source",
)

# The seven prefectures of the Kanto region, as stored in customer rows.
KANTO_PREFECTURES = ("東京都", "神奈川県", "埼玉県", "千葉県", "栃木県", "群馬県", "茨城県")

# Region names in the prefecture lookup used by the regional comparison.
KANTO_REGION = "関東"
KANSAI_REGION = "近畿"

# Accepted values of the payload's sales channel.
LOG_SOURCES = ("online", "in_store")
