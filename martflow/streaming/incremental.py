"""Incremental maintenance of the sales fact and of the customer history.

Both jobs keep their state in tables between runs and recompute only what new
input touches, with writes that a retry or a replayed input repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.schemas import ORDER_SCHEMA
from martflow.operators.cleanse import cleanse_orders, cleanse_transactions
from martflow.operators.history import scd2_history
from martflow.operators.messages import decode_json, distinct_records, unseen_records
from martflow.operators.sales import aggregate_fact, order_channel, pos_channel, union_channels
from martflow.session import shared_dir
from martflow.sinks.tables import (PART, drain_batches, parts_of, read_if_exists, replace_partitions,
                                   with_part)
from martflow.sources.streams import file_stream, topic_stream
from martflow.functions.schemas import POS_SCHEMA
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

FACT_COLUMNS = ["transaction_date", "store_id", "product_id", "total_quantity_sold",
                "total_revenue", "transaction_count"]

LANDED_POS_SCHEMA = StructType(POS_SCHEMA.fields + [
    StructField("_source_file", StringType()), StructField("_ingested_at", TimestampType())])


class SalesFactJob:
    """The daily sales fact, kept equal to a full rebuild by recomputing touched dates.

    Sales lines are stored partitioned by sale month and by the micro-batch
    that brought them (which makes every write idempotent). After each batch
    the fact partitions of the dates it touched (NULL date included) are
    rebuilt from the stored lines of those dates only, reading only the months
    that hold them; other dates of the fact are never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        shared_dir(spark)  # DataFrame.checkpoint needs the shared folder
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.fact = f"{self.root}/fact"

    def _store(self, lines: DataFrame, tag: str) -> DataFrame:
        # Checkpointing cuts the batch loose from the stored lines it was
        # compared with, so it can be written back into the same table.
        tagged = (lines.withColumns({"_month": F.trunc("sales_date", "month"), "_batch": F.lit(tag)})
                  .checkpoint(eager=True))
        replace_partitions(tagged, self.lines, ["_month", "_batch"])
        return tagged

    def _rebuild(self, touched: DataFrame) -> None:
        dates = touched.select(F.col("sales_date").alias("_d"), "_month").distinct().cache()
        # The months touched are bounded by the calendar, not by the data.
        months = [r[0] for r in dates.select("_month").distinct().collect()]
        stored = self.spark.read.parquet(self.lines)
        in_months = F.col("_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("_month").isNull()
        stored = stored.filter(in_months)
        hit = stored.join(F.broadcast(dates.select("_d")), stored.sales_date.eqNullSafe(dates._d),
                          "left_semi")
        replace_partitions(aggregate_fact(hit), self.fact, ["transaction_date"])
        dates.unpersist()

    def _pos_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = union_channels(pos_channel(cleanse_transactions(batch)))
        tagged = self._store(lines, f"pos-{batch_id}")
        if not tagged.isEmpty():
            self._rebuild(tagged)

    def _order_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"order-{batch_id}"
        stored = read_if_exists(self.spark, self.lines)
        if stored is not None:
            stored = stored.filter(F.col("channel") == "order")
        fresh = unseen_records(distinct_records(batch), stored, exclude=F.col("_batch") == tag)
        orders = cleanse_orders(decode_json(fresh, ORDER_SCHEMA, keep=["msg_partition", "msg_offset"]))
        tagged = self._store(union_channels(order_channel(orders)), tag)
        if not tagged.isEmpty():
            self._rebuild(tagged)

    def run(self, pos_source: str, feed_source: str, checkpoint: str,
            topic: str = "retail.orders", max_files_per_trigger: int | None = None) -> None:
        """Consume new POS files and new order records, one source after the other."""
        pos = file_stream(self.spark, pos_source, LANDED_POS_SCHEMA,
                          max_files_per_trigger=max_files_per_trigger)
        q = drain_batches(pos, self._pos_batch, f"{checkpoint}/pos")
        q.awaitTermination()
        orders = topic_stream(self.spark, topic, feed_source,
                              max_files_per_trigger=max_files_per_trigger)
        q = drain_batches(orders, self._order_batch, f"{checkpoint}/orders")
        q.awaitTermination()

    def read(self) -> DataFrame:
        fact = read_if_exists(self.spark, self.fact)
        if fact is None:
            schema = ("transaction_date date, store_id bigint, product_id bigint, "
                      "total_quantity_sold bigint, total_revenue double, transaction_count bigint")
            return self.spark.createDataFrame([], schema)
        return fact.select(*FACT_COLUMNS)


class HistoryJob:
    """Type-2 history maintained one snapshot at a time, in any order, replays included.

    Change log and history are split by key into ``parts`` partitions. A snapshot is added to
    the change log under its sequence value, so a replay replaces itself, and the history of
    the partitions it has keys in is rebuilt from their changes. Others stay as they are. The
    outcome equals a full rebuild over all snapshots applied so far.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], sequence: str,
                 tracked: list[str], tie_break: str | None = None, parts: int = 16):
        self.spark = spark
        self.log, self.history = f"{root.rstrip('/')}/changes", f"{root.rstrip('/')}/history"
        self.keys, self.sequence, self.tracked, self.tie_break = keys, sequence, tracked, tie_break
        self.parts = parts

    def apply(self, snapshot: DataFrame) -> None:
        logged = with_part(snapshot, self.keys, self.parts).withColumn(
            "_load", F.unix_micros(F.col(self.sequence)))
        replace_partitions(logged, self.log, [PART, "_load"])
        self.rebuild(parts_of(logged))

    def rebuild(self, parts: list[int]) -> None:
        """Rebuild the history of some partitions from their changes."""
        if parts:
            changes = self.changes().filter(F.col(PART).isin(parts)).drop(PART, "_load")
            history = scd2_history(changes, self.keys, self.sequence, self.tracked, self.tie_break)
            replace_partitions(with_part(history, self.keys, self.parts), self.history, [PART])

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(self.log)

    def read(self) -> DataFrame | None:
        history = read_if_exists(self.spark, self.history)
        return None if history is None else history.drop(PART)
