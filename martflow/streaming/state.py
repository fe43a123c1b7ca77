"""Stateful topic jobs on Structured Streaming's own aggregation.

Spark keeps the running value of every key and hands the changed ones to each micro-batch,
which writes them into a partition of its own: a batch that runs again after a failure
replaces itself. The current state is the latest row of each key. A record that the feed
delivers again within ``REDELIVERY`` counts once, whichever batch it comes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.parsing import utc_hour_start
from martflow.functions.schemas import INVENTORY_SCHEMA, ORDER_SCHEMA
from martflow.operators.cleanse import cleanse_inventory, cleanse_orders
from martflow.operators.keyed import pick_per_key
from martflow.operators.messages import RECORD_ID, decode_json
from martflow.operators.sales import revenue_sum
from martflow.sinks.tables import overwrite, read_if_exists

# Ids of records are remembered so long. A record whose broker time lies further behind the
# newest one is taken for a copy, so this must exceed the lag between a topic's partitions.
REDELIVERY = "30 days"

STOCK_KEYS = ["store_id", "product_id"]
STOCK_ORDER = ["event_timestamp", "msg_time", "msg_partition", "msg_offset"]


def each_record_once(stream: DataFrame, redelivery: str = REDELIVERY) -> DataFrame:
    return stream.withWatermark("msg_time", redelivery).dropDuplicatesWithinWatermark(RECORD_ID)


def _keep_state(totals: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Drain what is available into the state table under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite(batch.withColumn("_batch", F.lit(batch_id).cast("long")), f"{root}/state", ["_batch"],
                  dynamic=True)

    return (totals.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_state(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The current row of every key, or None before the first batch."""
    found = read_if_exists(spark, f"{root}/state")
    if found is None:
        return None
    values = [c for c in found.columns if c not in (*keys, "_batch")]
    return pick_per_key(found, keys, ["_batch"], values).drop("_batch")


def stock_totals(records: DataFrame) -> DataFrame:
    """Latest stock and number of events per store and product, whatever order they came in."""
    events = cleanse_inventory(decode_json(records, INVENTORY_SCHEMA,
                                           keep=["msg_time", "msg_partition", "msg_offset"]))
    latest = F.struct(*STOCK_ORDER, "stock_level", "reorder_threshold")
    return (events.dropna(subset=[*STOCK_KEYS, "event_timestamp"]).groupBy(*STOCK_KEYS)
            .agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("events"))
            .select(*STOCK_KEYS, "latest.stock_level", "latest.reorder_threshold",
                    "latest.event_timestamp", "events"))


def run_inventory_state(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest stock per store and product from a stream of inventory records."""
    return _keep_state(stock_totals(each_record_once(stream)), root, checkpoint)


def hourly_totals(records: DataFrame) -> DataFrame:
    """Orders, units and revenue per hour of event time; late records change their own hour."""
    orders = cleanse_orders(decode_json(records, ORDER_SCHEMA)).dropna(subset=["event_timestamp"])
    return orders.groupBy(utc_hour_start("event_timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("quantity"),
        revenue_sum().alias("revenue"))


def run_hourly_orders(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep hourly order totals from a stream of order records."""
    return _keep_state(hourly_totals(each_record_once(stream)), root, checkpoint)
