"""Landing and refresh jobs run over the landed tables, returning what they produced.

Each job writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), runs to completion and returns the
resulting table read back, so its output can be inspected like any query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.schemas import INVENTORY_COLUMNS, INVENTORY_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from martflow.operators.cleanse import latest_snapshot
from martflow.operators.messages import topic_records
from martflow.operators.quality import RETAIL_RULES, expect_filter, expect_metrics, quarantine
from martflow.session import run_dir
from martflow.sinks.audit import RunAudit
from martflow.sources.tables import INVENTORY_TOPIC, ORDERS_TOPIC, table_path
from martflow.streaming.landing import (TopicLanding, land_raw_records, land_topics,
                                        snapshot_products as load_products)
from martflow.plans import layers
from martflow.sinks.tables import overwrite, register
from martflow.streaming.medallion import COMMENTS, Bronze, MedallionRefresh
from martflow.streaming.star import StarSchema
from martflow.plans.sales import republish_orders_json as encode_orders
from martflow.sinks.topics import publish

RECORD_COLUMNS = ["_source", "msg_partition", "msg_offset"]


def _landings(root: str) -> dict[str, TopicLanding]:
    return {
        ORDERS_TOPIC: TopicLanding(ORDERS_TOPIC, ORDER_SCHEMA, f"{root}/bronze/orders",
                                   f"{root}/checkpoints/orders"),
        INVENTORY_TOPIC: TopicLanding(INVENTORY_TOPIC, INVENTORY_SCHEMA, f"{root}/bronze/inventory",
                                      f"{root}/checkpoints/inventory"),
    }


def _land_one(spark: SparkSession, base: str, topic: str, columns: list[str]) -> DataFrame:
    root = run_dir(spark, f"land_{topic}")
    landing = _landings(root)[topic]
    land_topics(spark, [landing], table_path(base, "feed_messages"))
    return spark.read.parquet(landing.target).select(*columns, *RECORD_COLUMNS)


def land_order_messages(spark: SparkSession, base: str) -> DataFrame:
    """Typed bronze orders from the orders topic, each record once, source-labelled."""
    return _land_one(spark, base, ORDERS_TOPIC, ORDER_COLUMNS)


def land_inventory_messages(spark: SparkSession, base: str) -> DataFrame:
    """Typed bronze inventory events from the inventory topic, each record once.

    The inventory landing runs concurrently with the orders landing, each with
    its own checkpoint, as the feed job runs them.
    """
    root = run_dir(spark, "land_inventory_messages")
    landings = _landings(root)
    land_topics(spark, list(landings.values()), table_path(base, "feed_messages"))
    target = landings[INVENTORY_TOPIC].target
    return spark.read.parquet(target).select(*INVENTORY_COLUMNS, *RECORD_COLUMNS)


def land_topic_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Both topic landings run concurrently as one audited job; rows landed per topic with records."""
    root = run_dir(spark, "land_topic_feeds")
    landings = _landings(root)
    audit = RunAudit(spark, "land_topic_feeds", f"{root}/audit")
    land_topics(spark, list(landings.values()), table_path(base, "feed_messages"), audit=audit)
    counts = [(topic, spark.read.parquet(l.target).count()) for topic, l in landings.items()]
    return spark.createDataFrame([c for c in counts if c[1]], "topic string, rows_landed bigint")


def land_raw_messages(spark: SparkSession, base: str, wait_seconds: float | None = None) -> DataFrame:
    """Unparsed topic records (both topics) in their own raw table, each record once."""
    root = run_dir(spark, "land_raw_messages")
    target = f"{root}/bronze/raw_messages"
    land_raw_records(spark, [ORDERS_TOPIC, INVENTORY_TOPIC], target, f"{root}/checkpoints/raw",
                     table_path(base, "feed_messages"), wait_seconds=wait_seconds)
    return spark.read.parquet(target)


def snapshot_products(spark: SparkSession, base: str) -> DataFrame:
    """The product collection loaded over the bronze products table (declared schema)."""
    root = run_dir(spark, "snapshot_products")
    target = f"{root}/bronze/products"
    audit = RunAudit(spark, "snapshot_products", f"{root}/audit")
    load_products(spark, table_path(base, "product_docs"), target, audit)
    return spark.read.parquet(target).drop("_ingested_at")


def infer_collection_schema(spark: SparkSession, base: str, sample_size: int = 10_000) -> DataFrame:
    """Fields of the feed's JSON documents inferred from a sample, per topic.

    The payloads are treated as a JSON collection with no declared schema:
    about ``sample_size`` documents are sampled and written as JSON lines to a
    scratch folder, the JSON reader infers their fields, and every document is
    then parsed with that schema. Each field reports its inferred type and how
    many documents carry it.
    """
    root = run_dir(spark, "infer_collection_schema")
    feed = spark.read.parquet(table_path(base, "feed_messages"))
    out = []
    for topic in (ORDERS_TOPIC, INVENTORY_TOPIC):
        docs = topic_records(feed, topic, ["payload"]).filter(
            F.col("payload").isNotNull() & (F.col("payload") != "")).select("payload")
        total = docs.count()
        if total == 0:
            continue
        fraction = min(1.0, sample_size / total)
        sample_dir = f"{root}/{topic}"
        docs.sample(fraction=fraction, seed=17).write.mode("overwrite").text(sample_dir)
        schema = spark.read.option("mode", "DROPMALFORMED").json(sample_dir).schema
        fields = [f for f in schema.fields if f.name != "_corrupt_record"]
        if not fields:
            continue
        parsed = docs.select(F.from_json("payload", schema).alias("d"))
        counts = parsed.agg(*[F.count(F.col(f"d.{f.name}")).alias(f.name) for f in fields]).first()
        out += [(topic, f.name, f.dataType.simpleString(), int(counts[f.name]), int(total))
                for f in fields]
    return spark.createDataFrame(
        out, "topic string, field string, inferred_type string, documents bigint, "
             "collection_size bigint")


def republish_orders_json(spark: SparkSession, base: str,
                          topic: str = "retail.orders.cleansed") -> DataFrame:
    """Cleansed orders encoded as keyed JSON and appended to a downstream topic folder;
    returns the messages as published."""
    root = run_dir(spark, "republish_orders_json")
    target = f"{root}/topics/{topic}"
    publish(encode_orders(spark, base), topic, target)
    return spark.read.parquet(target).select("key", "value")


def expect_metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """Pass and fail counts of the five shipped rules, no row removed.

    Transactions, orders and inventory are counted while their silver tables
    are written, micro-batch by micro-batch, and the counts are stored per batch
    (a retried batch replaces its own); the report sums them. Customers are a
    snapshot: the rule is counted over the latest load in one pass.
    """
    root = run_dir(spark, "expect_metrics_report")
    job = MedallionRefresh(spark, Bronze.under(base), root)
    job.refresh_streams()
    loads = spark.read.parquet(table_path(base, "customer_loads"))
    customers = expect_metrics(latest_snapshot(loads), "customers", RETAIL_RULES["customers"])
    return job.rule_report().select("dataset", "rule", "passed", "failed").unionByName(customers)


def rule_counts_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of each micro-batch of the silver tables passed and failed each rule."""
    job = MedallionRefresh(spark, Bronze.under(base), run_dir(spark, "rule_counts_by_batch"))
    job.refresh_streams(only=["silver_transactions", "silver_orders", "silver_inventory"])
    return job.batch_rule_counts()


def _silver_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    root = run_dir(spark, name)
    job = MedallionRefresh(spark, Bronze.under(base), root)
    job.refresh_streams(only=[name])
    job.publish(only=[name])
    return job.table(name)


def silver_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed orders appended incrementally from the bronze feed, rule counts
    recorded per micro-batch, published with a table comment."""
    return _silver_table(spark, base, "silver_orders")


def silver_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed inventory events appended incrementally, stock rule counted per batch."""
    return _silver_table(spark, base, "silver_inventory")


def silver_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed POS lines appended incrementally, quantity rule counted per batch."""
    return _silver_table(spark, base, "silver_transactions")


def quarantine_orders(spark: SparkSession, base: str) -> DataFrame:
    """Split cleansed orders: rows passing every order rule go to the clean table,
    the others to a quarantine table written beside it with the failed rule
    names. Returns the quarantine table."""
    root = run_dir(spark, "quarantine_orders")
    orders = layers.silver_orders(spark, base)
    rules = RETAIL_RULES["orders"]
    overwrite(expect_filter(orders, rules), f"{root}/orders_clean")
    overwrite(quarantine(orders, rules).select("msg_partition", "msg_offset", "order_id",
                                               "quantity", "failed_rules"),
              f"{root}/orders_quarantine")
    return spark.read.parquet(f"{root}/orders_quarantine")


def _gold(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a gold table with ``df``, register it with its comment, read it back."""
    path = f"{run_dir(spark, name)}/{name}"
    overwrite(df, path)
    register(spark, "gold", name, path, COMMENTS[name], df.schema)
    return spark.read.parquet(path)


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """The unified daily sales fact, overwritten as a commented gold table."""
    return _gold(spark, "fact_sales", layers.fact_sales(spark, base))


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension, overwritten as a commented gold table."""
    return _gold(spark, "dim_products", layers.dim_products(spark, base))


def dim_stores(spark: SparkSession, base: str) -> DataFrame:
    """The store dimension, overwritten as a commented gold table."""
    return _gold(spark, "dim_stores", layers.dim_stores(spark, base))


def medallion_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh every silver and gold table from the bronze tables; row count per table."""
    root = run_dir(spark, "medallion_refresh")
    job = MedallionRefresh(spark, Bronze.under(base), root)
    return job.refresh(RunAudit(spark, "medallion_refresh", f"{root}/audit"))


def star_schema_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines with the keys of product, store and customer version, from a star schema that
    is read and written by table name. The landed files are entered in the catalog first."""
    root = run_dir(spark, "star_schema_refresh")
    run = root.rsplit("/", 1)[1]
    landed, star = f"landed_{run}", f"star_{run}"
    for database in (landed, star):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}'")
    for name in ("pos_lines", "feed_messages", "customer_loads", "product_docs", "store_master"):
        register(spark, landed, name, table_path(base, name))
    schema = StarSchema(spark, landed, star)
    schema.refresh(RunAudit(spark, "star_schema_refresh", f"{root}/audit"))
    return schema.table("fact_sales_lines")
