"""Episodes of low stock, kept up to date while inventory records arrive.

Late events may start, lengthen, split, join or remove episodes. So the events are kept, split
by store and product into partitions, and each micro-batch works out anew the runs of the
partitions that it brings events for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.schemas import INVENTORY_SCHEMA
from martflow.operators.cleanse import cleanse_inventory
from martflow.operators.keyed import pick_per_key
from martflow.operators.messages import decode_json
from martflow.sinks.tables import (PART, follow, parts_of, read_if_exists, replace_partitions, with_part)

KEYS = ["store_id", "product_id"]
RECORD = ["msg_time", "msg_partition", "msg_offset"]
EPISODES = ("store_id bigint, product_id bigint, started_at timestamp, ended_at timestamp, "
            "events bigint, lowest_stock int")


def stock_events(records: DataFrame) -> DataFrame:
    """Inventory records with a store, product, time, stock level and threshold."""
    events = cleanse_inventory(decode_json(records, INVENTORY_SCHEMA, keep=RECORD))
    values = [*KEYS, "event_timestamp", "stock_level", "reorder_threshold"]
    return events.select(*values, *RECORD).dropna(subset=values)


def _merge_runs(runs: DataFrame, by: list[str]) -> DataFrame:
    """Neighbouring runs of the same kind as one, within groups of ``by``."""
    ordered = Window.partitionBy(*by).orderBy("started_at")
    new = F.coalesce((F.col("short") != F.lag("short").over(ordered)).cast("int"), F.lit(0))
    return (runs.withColumn("_new", new).withColumn("_run", F.sum("_new").over(ordered))
            .groupBy(*by, "short", "_run")
            .agg(F.min("started_at").alias("started_at"), F.sum("events").alias("events"),
                 F.min("lowest_stock").alias("lowest_stock"))
            .drop("_run"))


def stock_runs(events: DataFrame) -> DataFrame:
    """Unbroken runs of events below (``short``) or not below the threshold, in event order.

    Of events at the same time the record that reached the feed last counts. Runs are found
    within days first, so a store and product with very many events is never sorted whole.
    """
    latest = pick_per_key(events, [*KEYS, "event_timestamp"], RECORD, ["stock_level", "reorder_threshold"])
    single = latest.select(
        *KEYS, F.col("event_timestamp").alias("started_at"),
        (F.col("stock_level") < F.col("reorder_threshold")).alias("short"),
        F.lit(1).cast("long").alias("events"), F.col("stock_level").alias("lowest_stock"),
        F.floor(F.unix_seconds("event_timestamp") / 86_400).alias("_day"))
    runs = _merge_runs(_merge_runs(single, [*KEYS, "_day"]), KEYS)
    following = F.lead("started_at").over(Window.partitionBy(*KEYS).orderBy("started_at"))
    return runs.withColumn("ended_at", following)


class ShortageJob:
    """The episode table under ``root``; call :meth:`run` for as long as records should be followed."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.parts = spark, parts
        self.events, self.runs = f"{root}/events", f"{root}/runs"
        self.checkpoint = f"{root}/checkpoint"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        events = with_part(stock_events(batch), KEYS, self.parts).withColumn(
            "_batch", F.lit(batch_id).cast("long"))
        replace_partitions(events, self.events, [PART, "_batch"])
        stored = read_if_exists(self.spark, self.events)
        if stored is None:
            return
        touched = parts_of(stored.filter(F.col("_batch") == batch_id))
        if touched:
            runs = stock_runs(stored.filter(F.col(PART).isin(touched)))
            replace_partitions(with_part(runs, KEYS, self.parts), self.runs, [PART])

    def run(self, records: DataFrame, wait_seconds: float, until_idle: bool = False) -> bool:
        """Follow a stream of inventory records; False if the wait ended before their end."""
        return follow(records, self._batch, self.checkpoint, wait_seconds, until_idle)

    def read(self) -> DataFrame:
        """One row per episode: when it began and ended, its events and its lowest stock."""
        runs = read_if_exists(self.spark, self.runs)
        if runs is None:
            return self.spark.createDataFrame([], EPISODES)
        return runs.filter("short").select(*KEYS, "started_at", "ended_at", "events", "lowest_stock")
