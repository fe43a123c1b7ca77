"""Declared schemas of the landed datasets.

Message payloads and collections are parsed against these, so a field whose
value does not fit its type reads as NULL while the rest of the record survives.
Ids are 64-bit: landed ids exceed 32 bits.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Order messages on the orders topic, keyed by order_id.
ORDER_SCHEMA = _schema(
    ("order_id", StringType()), ("transaction_date", StringType()), ("stock_date", StringType()),
    ("product_id", LongType()), ("customer_id", LongType()), ("store_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", DoubleType()), ("event_timestamp", StringType()),
)

# Stock events on the inventory topic, keyed by product id text.
INVENTORY_SCHEMA = _schema(
    ("event_id", StringType()), ("store_id", LongType()), ("product_id", LongType()),
    ("stock_level", IntegerType()), ("reorder_threshold", IntegerType()),
    ("restock_flag", BooleanType()), ("event_timestamp", StringType()),
)

# Customer documents of the customer collection.
CUSTOMER_SCHEMA = _schema(
    ("_id", StringType()), ("customer_id", LongType()), ("customer_acct_num", LongType()),
    ("first_name", StringType()), ("last_name", StringType()), ("customer_address", StringType()),
    ("customer_city", StringType()), ("customer_state_province", StringType()),
    ("customer_postal_code", IntegerType()), ("customer_country", StringType()),
    ("birthdate", StringType()), ("marital_status", StringType()), ("yearly_income", StringType()),
    ("gender", StringType()), ("total_children", IntegerType()),
    ("num_children_at_home", IntegerType()), ("education", StringType()),
    ("acct_open_date", StringType()), ("member_card", StringType()), ("occupation", StringType()),
    ("homeowner", StringType()), ("email", StringType()), ("phone", StringType()),
)

# Product documents of the product collection.
PRODUCT_SCHEMA = _schema(
    ("_id", StringType()), ("product_id", LongType()), ("product_brand", StringType()),
    ("product_name", StringType()), ("product_sku", LongType()),
    ("product_retail_price", DoubleType()), ("product_cost", DoubleType()),
    ("product_weight", DoubleType()), ("recyclable", IntegerType()), ("low_fat", IntegerType()),
)

# Point-of-sale CSV files: every column as landed, dates still text.
POS_SCHEMA = _schema(
    ("transaction_id", StringType()), ("line_no", IntegerType()),
    ("transaction_date", StringType()), ("stock_date", StringType()),
    ("customer_id", LongType()), ("store_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("product_price", DoubleType()),
)

STORE_SCHEMA = _schema(
    ("store_id", LongType()), ("store_name", StringType()), ("store_region", StringType()),
    ("country", StringType()), ("store_city", StringType()), ("store_type", StringType()),
    ("total_sqft", IntegerType()), ("first_opened_date", StringType()),
)

CALENDAR_SCHEMA = _schema(("date", StringType()))

RETURN_SCHEMA = _schema(
    ("return_date", StringType()), ("store_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()),
)

# Raw topic records as a message broker hands them out.
TOPIC_RECORD_SCHEMA = _schema(
    ("msg_key", StringType()), ("payload", StringType()), ("topic", StringType()),
    ("msg_partition", IntegerType()), ("msg_offset", LongType()), ("msg_time", TimestampType()),
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]

# What identifies a person; place, household and member card stay for statistics.
CUSTOMER_PERSONAL = ["customer_acct_num", "first_name", "last_name", "customer_address", "birthdate",
                     "email", "phone"]
