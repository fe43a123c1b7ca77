"""The medallion refresh: silver tables incrementally from bronze, then gold.

Silver tables are appended micro-batch by micro-batch from the bronze tables
(each micro-batch written into its own partition, so a retried batch replaces
itself), with the quality rules counted in the same pass and stored per batch.
Gold tables are rebuilt whole and overwritten on every refresh. Ten published
tables carry a comment in the session catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martflow.functions.schemas import (CALENDAR_SCHEMA, CUSTOMER_SCHEMA, INVENTORY_SCHEMA,
                                        ORDER_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA,
                                        TOPIC_RECORD_SCHEMA)
from martflow.operators.cleanse import (cleanse_calendar, cleanse_inventory, cleanse_orders,
                                        cleanse_transactions, latest_snapshot)
from martflow.operators.history import current_versions, scd2_history
from martflow.operators.lineage import strip_lineage
from martflow.operators.messages import decode_json, distinct_records, unseen_records
from martflow.operators.quality import RETAIL_RULES, rule_counts
from martflow.operators.sales import aggregate_fact, order_channel, pos_channel, union_channels
from martflow.plans.layers import CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED
from martflow.sinks.audit import RunAudit
from martflow.session import shared_dir
from martflow.sinks.tables import await_all, drain_batches, overwrite, read_if_exists, register
from martflow.sources.streams import file_stream, topic_stream
from martflow.streaming.incremental import LANDED_POS_SCHEMA
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

COMMENTS = {
    "silver_orders": "One row per order message, those that break a rule or cannot be read included.",
    "silver_inventory": "One row per stock event, those with a negative or missing level included.",
    "silver_transactions": "Receipt lines from the tills with parsed dates, refunds and voids included.",
    "silver_products": "Catalog entries as in the last snapshot of the product collection.",
    "silver_stores": "Store list with region, type and floor space, as delivered.",
    "silver_calendar": "Days of the trading calendar as real dates.",
    "dim_customers": "The version of each customer that is valid now.",
    "dim_products": "Catalog attributes to join to sales by product id.",
    "dim_stores": "Store attributes to join to sales by store id.",
    "fact_sales": "Units, revenue and line count per day, store and product over both channels.",
}

PUBLISHED = ["silver_orders", "silver_inventory", "silver_transactions", "silver_products",
             "silver_stores", "silver_calendar", "customers_scd2", "dim_customers",
             "dim_products", "dim_stores", "fact_sales"]


def _lineage_fields(*names_types) -> list[StructField]:
    return [StructField(n, t) for n, t in names_types]


FILE_LINEAGE = _lineage_fields(("_source_file", StringType()), ("_ingested_at", TimestampType()))
SOURCE_LINEAGE = _lineage_fields(("_ingested_at", TimestampType()), ("_source", StringType()))
STORE_LANDED = StructType(STORE_SCHEMA.fields + FILE_LINEAGE)
CALENDAR_LANDED = StructType(CALENDAR_SCHEMA.fields + FILE_LINEAGE)
PRODUCT_LANDED = StructType(PRODUCT_SCHEMA.fields + SOURCE_LINEAGE)
CUSTOMER_LANDED = StructType(CUSTOMER_SCHEMA.fields + SOURCE_LINEAGE)
TOPIC_RECORDS = TOPIC_RECORD_SCHEMA


@dataclass
class Bronze:
    """Where the bronze tables are: files or folders the refresh follows."""
    pos_lines: str
    feed_messages: str
    customer_loads: str
    product_docs: str
    store_master: str
    calendar_days: str

    @classmethod
    def under(cls, base: str) -> "Bronze":
        return cls(*[f"{base.rstrip('/')}/{n}.parquet" for n in
                     ("pos_lines", "feed_messages", "customer_loads", "product_docs",
                      "store_master", "calendar_days")])


class MedallionRefresh:
    """Silver and gold tables under ``root``; call :meth:`refresh` after new bronze input."""

    def __init__(self, spark: SparkSession, bronze: Bronze, root: str):
        self.spark = spark
        shared_dir(spark)  # DataFrame.checkpoint needs the shared folder
        self.bronze = bronze
        self.root = root.rstrip("/")
        self._written: dict[str, StructType] = {}

    def _put(self, name: str, df: DataFrame) -> None:
        """Overwrite a whole table, remembering its schema in case it is empty."""
        self._written[name] = df.schema
        overwrite(df, self.path(name))

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _empty(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _schemas(self) -> dict[str, StructType]:
        """Schemas of the silver tables, from the transforms applied to empty input
        (planning only, no job), for tables that no batch has written yet."""
        records = self._empty(TOPIC_RECORDS)
        keep = ["msg_partition", "msg_offset"]
        return {
            "silver_orders": cleanse_orders(decode_json(records, ORDER_SCHEMA, keep=keep)).schema,
            "silver_inventory": cleanse_inventory(
                decode_json(records, INVENTORY_SCHEMA, keep=keep)).schema,
            "silver_transactions": cleanse_transactions(self._empty(LANDED_POS_SCHEMA)).schema,
            "silver_stores": strip_lineage(self._empty(STORE_LANDED)).schema,
            "silver_calendar": cleanse_calendar(self._empty(CALENDAR_LANDED)).schema,
        }

    def _checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/{table}"

    # -- silver ------------------------------------------------------------------------

    def _write_batch(self, df: DataFrame, table: str, batch_id: int, dataset: str | None) -> None:
        """Write one micro-batch into its own partition, with rule counts from the same pass."""
        rules = RETAIL_RULES.get(dataset or "", {})
        seen = Observation()
        if rules:
            df = df.observe(seen, *rule_counts(rules))
        out = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        overwrite(out, self.path(table), partition_by=["_batch"], dynamic=True)
        if rules:
            metrics = seen.get
            rows = [(dataset, name, batch_id, int(metrics.get(f"{name}__passed", 0)),
                     int(metrics.get(f"{name}__failed", 0))) for name in rules]
            report = self.spark.createDataFrame(
                rows, "dataset string, rule string, _batch long, passed long, failed long")
            overwrite(report, f"{self.root}/rule_counts/{table}", partition_by=["_batch"],
                      dynamic=True)

    def _records_batch(self, table: str, schema, cleanse, dataset: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            done = read_if_exists(self.spark, self.path(table))
            fresh = unseen_records(distinct_records(batch), done,
                                   exclude=F.col("_batch") == batch_id)
            rows = cleanse(decode_json(fresh, schema, keep=["msg_partition", "msg_offset"]))
            self._write_batch(rows, table, batch_id, dataset)
        return handle

    def _rows_batch(self, table: str, transform, dataset: str | None):
        def handle(batch: DataFrame, batch_id: int) -> None:
            self._write_batch(transform(batch), table, batch_id, dataset)
        return handle

    def _start(self, stream: DataFrame, handler, table: str):
        return drain_batches(stream, handler, self._checkpoint(table))

    def refresh_silver(self) -> None:
        """Drain the incremental silver tables, then rebuild the snapshot-based ones."""
        self.refresh_streams()
        self.refresh_snapshots()

    def refresh_streams(self, only: list[str] | None = None) -> None:
        """Drain the five incremental silver tables (or those in ``only``)
        concurrently, counting the quality rules of each micro-batch in the same
        pass as its write."""
        b, s = self.bronze, self.spark
        wanted = set(only or ["silver_orders", "silver_inventory", "silver_transactions",
                              "silver_stores", "silver_calendar"])
        starts = [
            ("silver_orders", lambda: (
                topic_stream(s, "retail.orders", b.feed_messages),
                self._records_batch("silver_orders", ORDER_SCHEMA, cleanse_orders, "orders"))),
            ("silver_inventory", lambda: (
                topic_stream(s, "retail.inventory", b.feed_messages),
                self._records_batch("silver_inventory", INVENTORY_SCHEMA, cleanse_inventory,
                                    "inventory"))),
            ("silver_transactions", lambda: (
                file_stream(s, b.pos_lines, LANDED_POS_SCHEMA),
                self._rows_batch("silver_transactions", cleanse_transactions, "transactions"))),
            ("silver_stores", lambda: (
                file_stream(s, b.store_master, STORE_LANDED),
                self._rows_batch("silver_stores", strip_lineage, None))),
            ("silver_calendar", lambda: (
                file_stream(s, b.calendar_days, CALENDAR_LANDED),
                self._rows_batch("silver_calendar", cleanse_calendar, None))),
        ]
        queries = [self._start(*make(), name) for name, make in starts if name in wanted]
        await_all(queries)

    def refresh_snapshots(self) -> None:
        """Rebuild silver products and the customer history from their snapshots."""
        b, s = self.bronze, self.spark
        # Products arrive as whole snapshots that replace each other: read in batch.
        products = s.read.schema(PRODUCT_LANDED).parquet(b.product_docs)
        self._put("silver_products", strip_lineage(latest_snapshot(products)))
        loads = s.read.schema(CUSTOMER_LANDED).parquet(b.customer_loads)
        history = scd2_history(loads, CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED, "_id")
        self._put("customers_scd2", history)

    # -- gold --------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        found = read_if_exists(self.spark, self.path(name))
        if found is None:
            known = {**self._schemas(), **self._written}
            return self._empty(known[name])
        return found.drop("_batch")

    def refresh_gold(self) -> None:
        self._put("dim_customers", current_versions(self.table("customers_scd2")))
        self._put("dim_products", self.table("silver_products"))
        self._put("dim_stores", self.table("silver_stores"))
        lines = union_channels(pos_channel(self.table("silver_transactions")),
                               order_channel(self.table("silver_orders")))
        self._put("fact_sales", aggregate_fact(lines))

    def publish(self, only: list[str] | None = None) -> None:
        """Register the published tables (or those in ``only``) with their comments."""
        for name, comment in COMMENTS.items():
            if only is not None and name not in only:
                continue
            layer = "silver" if name.startswith("silver") else "gold"
            register(self.spark, layer, name, self.path(name), comment, self.table(name).schema)
        if only is None or "customers_scd2" in only:
            register(self.spark, "silver", "customers_scd2", self.path("customers_scd2"),
                     schema=self.table("customers_scd2").schema)

    def refresh(self, audit: RunAudit | None = None) -> DataFrame:
        """Silver, then gold, then catalog entries; returns each published table's row count."""
        def work():
            self.refresh_silver()
            self.refresh_gold()
            self.publish()
            return self.row_counts()
        if audit is None:
            return work()
        with audit.run() as result:
            counts = work()
            result["rows"] = sum(r["row_count"] for r in counts.collect())
            return counts

    def row_counts(self) -> DataFrame:
        rows = [(name, self.table(name).count()) for name in PUBLISHED]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def batch_rule_counts(self) -> DataFrame:
        """Rows that passed and failed each rule, per silver table and stored micro-batch."""
        columns = "dataset string, batch_id long, rule string, passed long, failed long"
        report = self._empty(columns)
        for table in ("silver_transactions", "silver_orders", "silver_inventory"):
            counts = read_if_exists(self.spark, f"{self.root}/rule_counts/{table}")
            if counts is not None:
                report = report.unionByName(counts.select(
                    "dataset", F.col("_batch").cast("long").alias("batch_id"), "rule", "passed", "failed"))
        return report

    def rule_report(self) -> DataFrame:
        """Rule pass/fail totals over all stored batches of the three checked silver
        tables; a rule with no batch yet reports zeros."""
        rules = [(d, r) for d in ("transactions", "orders", "inventory") for r in RETAIL_RULES[d]]
        report = self.spark.createDataFrame(rules, "dataset string, rule string")
        totals = self.batch_rule_counts().groupBy("dataset", "rule").agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
        report = report.join(totals, ["dataset", "rule"], "left")
        return report.select("dataset", "rule",
                             F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
                             F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))
