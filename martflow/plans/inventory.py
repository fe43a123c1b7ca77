"""Inventory state and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import utc_date
from martflow.operators.keyed import pick_per_key
from martflow.operators.sales import money_sum, revenue, revenue_sum
from martflow.plans.layers import sales_lines, silver_inventory, silver_orders

LATEST_ORDER = ["event_timestamp", "msg_time", "msg_partition", "msg_offset"]


def latest_stock(events: DataFrame) -> DataFrame:
    """Latest stock per (store, product): greatest event time, then broker time, then position.

    ``events`` are cleansed inventory records with ``msg_time``. Late events
    with older timestamps never replace newer ones, in any arrival order.
    """
    valid = events.filter(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() &
                          F.col("event_timestamp").isNotNull())
    latest = pick_per_key(valid, ["store_id", "product_id"], LATEST_ORDER,
                          ["stock_level", "reorder_threshold"], latest=True, counts="events")
    return latest.select("store_id", "product_id", "stock_level", "reorder_threshold",
                         "event_timestamp", "events")


def inventory_latest_stock(spark: SparkSession, base: str) -> DataFrame:
    """Latest known stock level per store and product."""
    events = silver_inventory(spark, base, keep=["msg_time", "msg_partition", "msg_offset"])
    return latest_stock(events)


def low_stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose latest stock is below the reorder threshold, with the shortfall."""
    latest = inventory_latest_stock(spark, base).filter(
        F.col("stock_level").isNotNull() & F.col("reorder_threshold").isNotNull() &
        (F.col("stock_level") < F.col("reorder_threshold")))
    return latest.select("store_id", "product_id", "stock_level", "reorder_threshold",
                         (F.col("reorder_threshold") - F.col("stock_level")).alias("shortfall"))


def restock_flag_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per store: events whose restock flag disagrees with stock below threshold."""
    events = silver_inventory(spark, base).dropna(
        subset=["store_id", "stock_level", "reorder_threshold", "restock_flag"])
    needs = F.col("stock_level") < F.col("reorder_threshold")
    return events.groupBy("store_id").agg(F.count(F.lit(1)).alias("events"),
                                          F.count_if(F.col("restock_flag") != needs).alias("mismatched"))


def order_event_lag(spark: SparkSession, base: str, late_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of arrival: records, late records and the lag from event to feed."""
    orders = silver_orders(spark, base, keep=["msg_time", "msg_partition", "msg_offset"]) \
        .filter(F.col("event_timestamp").isNotNull())
    lag = (F.unix_micros("msg_time") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    return (orders.groupBy(utc_date("msg_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(lag > late_seconds).alias("late_records"),
                 F.max(lag).alias("max_lag_seconds"), F.avg(lag).alias("avg_lag_seconds")))


def late_order_impact(spark: SparkSession, base: str, late_seconds: int = 86_400) -> DataFrame:
    """Per sales day: how much of the orders' revenue reached the feed late.

    An order record is late when its broker time is more than ``late_seconds``
    after its event time; such records change a day's fact after it was first
    published. Revenue sums are exact; ``late_share`` is NULL when the day's
    revenue is zero or unknown.
    """
    orders = silver_orders(spark, base, keep=["msg_time", "msg_partition", "msg_offset"]) \
        .filter(F.col("transaction_date").isNotNull())
    lag = (F.unix_micros("msg_time") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    late = F.coalesce(lag > late_seconds, F.lit(False))
    out = orders.groupBy(F.col("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
        revenue_sum().alias("revenue"),
        money_sum(F.when(late, revenue())).alias("late_revenue"))
    share = F.when(F.col("revenue") != 0, F.coalesce("late_revenue", F.lit(0.0)) / F.col("revenue"))
    return out.withColumn("late_share", share)


def stock_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Per store, product and month: units sold over the average stock level seen
    in that month's inventory events (pairs with both sales and stock readings).

    Both sides are aggregated to the month before they are joined.
    """
    lines = sales_lines(spark, base).filter(
        F.col("sales_date").isNotNull() & F.col("store_id").isNotNull() &
        F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    sold = lines.groupBy("store_id", "product_id", F.trunc("sales_date", "month").alias("month")) \
        .agg(F.sum("quantity").cast("long").alias("units_sold"))
    events = silver_inventory(spark, base).filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull() &
        F.col("stock_level").isNotNull() & F.col("event_timestamp").isNotNull())
    stock = events.groupBy("store_id", "product_id",
                           F.trunc(utc_date("event_timestamp"), "month").alias("month")) \
        .agg(F.avg("stock_level").alias("avg_stock"), F.count(F.lit(1)).alias("stock_readings"))
    out = sold.join(stock, ["store_id", "product_id", "month"])
    return out.withColumn("turnover", F.when(F.col("avg_stock") > 0,
                                             F.col("units_sold") / F.col("avg_stock")))
