"""Silver and gold layers of the retail pipeline, as batch plans over landed tables.

Silver tables type and clean the landed rows without dropping any; gold tables
publish the dimensions and the unified daily sales fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.schemas import CUSTOMER_COLUMNS, INVENTORY_SCHEMA, ORDER_SCHEMA
from martflow.operators.cleanse import (cleanse_calendar, cleanse_inventory, cleanse_orders,
                                        cleanse_transactions, latest_snapshot)
from martflow.operators.history import current_versions, scd2_history
from martflow.operators.keyed import deal_by_key, pick_per_key
from martflow.operators.lineage import strip_lineage
from martflow.operators.messages import decode_json, topic_records
from martflow.operators.sales import aggregate_fact, order_channel, pos_channel, union_channels
from martflow.sources.tables import INVENTORY_TOPIC, ORDERS_TOPIC, read_table

RECORD_KEEP = ["msg_partition", "msg_offset"]

# Customer history: key, sequence and the columns whose change opens a version.
CUSTOMER_KEY = ["customer_id"]
CUSTOMER_SEQUENCE = "_ingested_at"
CUSTOMER_TRACKED = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]


# ---- silver -----------------------------------------------------------------

def order_records(spark: SparkSession, base: str, keep=RECORD_KEEP) -> DataFrame:
    """Decoded order records, one per distinct (topic, partition, offset)."""
    feed = read_table(spark, base, "feed_messages")
    records = topic_records(feed, ORDERS_TOPIC, ["payload", *keep])
    return decode_json(records, ORDER_SCHEMA, keep=list(keep))


def inventory_records(spark: SparkSession, base: str, keep=RECORD_KEEP) -> DataFrame:
    """Decoded inventory records, one per distinct (topic, partition, offset)."""
    feed = read_table(spark, base, "feed_messages")
    records = topic_records(feed, INVENTORY_TOPIC, ["payload", *keep])
    return decode_json(records, INVENTORY_SCHEMA, keep=list(keep))


def silver_orders(spark: SparkSession, base: str, keep=RECORD_KEEP) -> DataFrame:
    """Cleansed orders: ISO dates, UTC event time; failing rows kept."""
    return cleanse_orders(order_records(spark, base, keep))


def silver_inventory(spark: SparkSession, base: str, keep=RECORD_KEEP) -> DataFrame:
    """Cleansed inventory events: UTC event time; negative and NULL stock kept."""
    return cleanse_inventory(inventory_records(spark, base, keep))


def silver_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed POS lines: typed dates, lineage removed, every row kept."""
    return cleanse_transactions(read_table(spark, base, "pos_lines"))


def silver_products(spark: SparkSession, base: str) -> DataFrame:
    """The latest product snapshot without lineage; duplicate product documents stay."""
    return strip_lineage(latest_snapshot(read_table(spark, base, "product_docs")))


def silver_stores(spark: SparkSession, base: str) -> DataFrame:
    """Landed stores without lineage; values untouched ('NA' is North America)."""
    return strip_lineage(read_table(spark, base, "store_master"))


def silver_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Landed calendar days as text and typed date."""
    return cleanse_calendar(read_table(spark, base, "calendar_days"))


# ---- history and dimensions ---------------------------------------------------

def customers_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 customer history over every appended snapshot load."""
    loads = read_table(spark, base, "customer_loads")
    return scd2_history(loads, CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED, tie_break="_id")


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current version of each customer, with its validity columns."""
    return current_versions(customers_scd2(spark, base))


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension: silver products unchanged."""
    return silver_products(spark, base)


def dim_stores(spark: SparkSession, base: str) -> DataFrame:
    """Store dimension: silver stores unchanged."""
    return silver_stores(spark, base)


# ---- sales ----------------------------------------------------------------------

def sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Both sales channels as one bag of lines.

    POS: every landed line (repeats kept); orders: every distinct topic record.
    Columns: channel, sales_date, store_id, product_id, customer_id, quantity,
    unit_price, revenue, transaction_id (POS) and msg_partition/msg_offset (orders).
    """
    return union_channels(pos_channel(silver_transactions(spark, base)),
                          order_channel(silver_orders(spark, base)))


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Unified daily sales fact per (transaction_date, store_id, product_id)."""
    return aggregate_fact(sales_lines(spark, base))


def dedup_pos_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per POS line (transaction_id, line_no): the first landed copy.

    The earliest ``_ingested_at`` wins, ties to the smallest ``_source_file``.
    Rows missing either id are kept as they are.
    """
    pos = read_table(spark, base, "pos_lines")
    cols = pos.columns
    keys = ["transaction_id", "line_no"]
    identified = pos.filter(F.col("transaction_id").isNotNull() & F.col("line_no").isNotNull())
    order = ["_ingested_at", "_source_file"]
    payload = [c for c in cols if c not in keys and c not in order]
    first = pick_per_key(deal_by_key(identified, keys, pos.count()), keys, order + payload, [], latest=False)
    unidentified = pos.filter(F.col("transaction_id").isNull() | F.col("line_no").isNull())
    return first.select(*cols).unionByName(unidentified)


def dedup_orders(spark: SparkSession, base: str) -> DataFrame:
    """One cleansed order per order_id: the copy that reached the feed first."""
    orders = silver_orders(spark, base, keep=["msg_time", "msg_partition", "msg_offset"])
    cols = [c for c in orders.columns if c != "msg_time"]
    order = ["msg_time", "msg_partition", "msg_offset"]
    payload = [c for c in cols if c not in order and c != "order_id"]
    first = pick_per_key(orders.filter(F.col("order_id").isNotNull()), ["order_id"],
                         order + payload, [], latest=False)
    return first.select(*cols)
