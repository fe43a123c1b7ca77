"""Batch access to landed tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS_TOPIC = "retail.orders"
INVENTORY_TOPIC = "retail.inventory"

# The landed (bronze) tables the pipelines start from.
LANDED_TABLES = ["pos_lines", "feed_messages", "customer_loads", "product_docs",
                 "store_master", "calendar_days", "return_lines"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; projections and filters prune the scan."""
    return spark.read.parquet(table_path(base, name))
