"""Data-quality and landing reports over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import flexible_date, json_object_or_null, utc_date
from martflow.functions.schemas import INVENTORY_SCHEMA, ORDER_SCHEMA
from martflow.operators.cleanse import latest_snapshot
from martflow.operators.keyed import deal_by_key, pick_per_key
from martflow.operators.messages import distinct_records
from martflow.operators.quality import RETAIL_RULES, expect_filter, expect_metrics, quarantine
from martflow.plans.layers import silver_inventory, silver_orders, silver_transactions
from martflow.sources.tables import INVENTORY_TOPIC, LANDED_TABLES, ORDERS_TOPIC, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def expect_metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """Pass and fail counts of the five shipped rules; no row is removed anywhere."""
    customers = latest_snapshot(read_table(spark, base, "customer_loads"))
    datasets = {
        "transactions": silver_transactions(spark, base),
        "orders": silver_orders(spark, base),
        "inventory": silver_inventory(spark, base),
        "customers": customers,
    }
    return _union([expect_metrics(df, name, RETAIL_RULES[name]) for name, df in datasets.items()])


def expect_filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed orders satisfying every order rule (resent orders stay)."""
    return expect_filter(silver_orders(spark, base), RETAIL_RULES["orders"])


def quarantine_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed orders failing any order rule, with the failed rule names."""
    bad = quarantine(silver_orders(spark, base), RETAIL_RULES["orders"])
    return bad.select("msg_partition", "msg_offset", "order_id", "quantity", "failed_rules")


def _profile(df: DataFrame, table: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.countDistinct(F.col(c)).alias(f"{c}__distinct")]
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col("__rows").alias("rows"), F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__distinct").alias("distinct_values")) for c in df.columns]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count, NULLs and distinct non-NULL values of every column of every landed table.

    Catalyst rewrites the many distinct counts into one expand-and-aggregate
    pass per table, with partial aggregation before the shuffle.
    """
    return _union([_profile(read_table(spark, base, t), t) for t in LANDED_TABLES])


def record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per landed table plus a 'total' row, computed in one rollup."""
    counts = _union([read_table(spark, base, t).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count") for t in LANDED_TABLES])
    rolled = counts.rollup("table_name").agg(F.sum("row_count").cast("long").alias("row_count"))
    return rolled.select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "row_count")


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """POS lines landed more than once: copies and distinct files per line."""
    pos = read_table(spark, base, "pos_lines")
    keys = ["transaction_id", "line_no"]
    identified = pos.filter(F.col("transaction_id").isNotNull() & F.col("line_no").isNotNull())
    return (deal_by_key(identified, keys, pos.count()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("_source_file").alias("files"))
            .filter(F.col("copies") > 1))


def late_file_report(spark: SparkSession, base: str, late_days: int = 3) -> DataFrame:
    """Files holding lines dated more than ``late_days`` before the file landed (UTC)."""
    pos = read_table(spark, base, "pos_lines")
    sale = flexible_date("transaction_date")
    late = F.date_diff(utc_date("_ingested_at"), sale) > late_days
    return (pos.groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
                 F.min(sale).alias("oldest_date"))
            .filter(F.col("late_lines") > 0))


def message_parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and UTC day: records, empty, malformed and decoded-without-key counts."""
    records = distinct_records(read_table(spark, base, "feed_messages"), ["payload", "msg_time"])
    is_object = json_object_or_null("payload")
    key_field = F.when(F.col("topic") == ORDERS_TOPIC, F.get_json_object("payload", "$.order_id")) \
                 .otherwise(F.get_json_object("payload", "$.event_id"))
    return (records.groupBy("topic", utc_date("msg_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(is_object.isNull()).alias("empty"),
                 F.count_if(~is_object).alias("malformed"),
                 F.count_if(is_object & key_field.isNull()).alias("missing_key")))


def _orphans(source: DataFrame, label: str, products: DataFrame, stores: DataFrame) -> DataFrame:
    out = []
    for kind, col, dim in (("product", "product_id", products), ("store", "store_id", stores)):
        ids = (source.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("id"))
               .agg(F.count(F.lit(1)).alias("rows")))
        out.append(ids.join(dim, "id", "left_anti")
                   .select(F.lit(label).alias("source"), F.lit(kind).alias("kind"), "id", "rows"))
    return _union(out)


def orphan_keys_report(spark: SparkSession, base: str) -> DataFrame:
    """Product and store ids in sales and inventory missing from the dimensions.

    Each source is first reduced to its distinct ids with their row counts, so
    the anti-joins see one row per id, not one per sales line.
    """
    products = read_table(spark, base, "product_docs").select(F.col("product_id").alias("id")).distinct()
    stores = read_table(spark, base, "store_master").select(F.col("store_id").alias("id")).distinct()
    sources = {"pos": read_table(spark, base, "pos_lines"), "order": silver_orders(spark, base),
               "inventory": silver_inventory(spark, base)}
    return _union([_orphans(df, name, products, stores) for name, df in sources.items()])


def catalog_prices(spark: SparkSession, base: str) -> DataFrame:
    """Per product, retail price and cost of its document with the smallest ``_id``."""
    docs = read_table(spark, base, "product_docs")
    return pick_per_key(docs, ["product_id"], ["_id"], ["product_retail_price", "product_cost"],
                        latest=False)


def price_mismatch_report(spark: SparkSession, base: str, tolerance: float = 0.005) -> DataFrame:
    """Products whose POS prices differ from the catalog retail price.

    Lines are first reduced to (product, price) counts, so the join with the
    catalog and the final aggregate run on distinct prices rather than lines.
    """
    pos = read_table(spark, base, "pos_lines").filter(
        F.col("product_price").isNotNull() & F.col("product_id").isNotNull())
    prices = pos.groupBy("product_id", "product_price").agg(F.count(F.lit(1)).alias("n"))
    catalog = (catalog_prices(spark, base).filter(F.col("product_retail_price").isNotNull())
               .select("product_id", F.col("product_retail_price").alias("catalog_price")))
    joined = prices.join(catalog, "product_id")
    differs = F.abs(F.col("product_price") - F.col("catalog_price")) > tolerance
    return (joined.groupBy("product_id", "catalog_price")
            .agg(F.sum("n").alias("lines"),
                 F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).alias("mismatched"),
                 F.min("product_price").alias("min_price"),
                 F.max("product_price").alias("max_price"))
            .filter(F.col("mismatched") > 0))


def _json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .otherwise("number"))


def _declared_types(spark: SparkSession) -> DataFrame:
    kinds = {"string": "string", "boolean": "boolean"}
    rows = [(topic, field.name, kinds.get(field.dataType.typeName(), "number"))
            for topic, schema in ((ORDERS_TOPIC, ORDER_SCHEMA), (INVENTORY_TOPIC, INVENTORY_SCHEMA))
            for field in schema.fields]
    return spark.createDataFrame(rows, "topic string, field string, declared_type string")


def feed_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Fields that the feed's messages really carry, per JSON type, beside their declared type.

    Only payloads that are one whole JSON object count. Each is parsed once, without a schema,
    as the first element of an array that text after the object would break.
    """
    records = distinct_records(read_table(spark, base, "feed_messages"), ["payload", "msg_time"])
    parsed = F.from_json(F.concat(F.lit("["), "payload", F.lit(",{}]")), "array<map<string, variant>>")
    # A field that an object repeats counts once per type.
    fields = F.array_distinct(F.transform(F.map_entries(F.element_at("_parsed", 1)), lambda entry: F.struct(
        entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type"))))
    held = (records.select("topic", "msg_time", parsed.alias("_parsed")).filter(F.size("_parsed") == 2)
            .select("topic", "msg_time", F.inline(fields)))
    return (held.groupBy("topic", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("msg_time").alias("first_seen"),
                 F.max("msg_time").alias("last_seen"))
            .join(F.broadcast(_declared_types(spark)), ["topic", "field"], "left")
            .select("topic", "field", "json_type", "declared_type", "records", "first_seen", "last_seen"))
