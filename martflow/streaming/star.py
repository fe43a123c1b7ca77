"""The gold star schema: a line-level sales fact tied to products, stores and customer versions.

Landed tables are read, and the star is written, by catalog name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import utc_midnight
from martflow.functions.schemas import ORDER_SCHEMA
from martflow.operators.cleanse import cleanse_orders, cleanse_transactions
from martflow.operators.history import END, START, scd2_history
from martflow.operators.keyed import pick_per_key
from martflow.operators.lineage import strip_lineage
from martflow.operators.messages import decode_json, topic_records
from martflow.operators.sales import order_channel, pos_channel, union_channels
from martflow.plans.layers import CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED
from martflow.sinks.audit import RunAudit
from martflow.sinks.tables import save_table
from martflow.sources.tables import ORDERS_TOPIC

UNKNOWN = -1

COMMENTS = {
    "dim_product": "One row per product of the catalog, and -1 for products it does not know.",
    "dim_store": "One row per store, and -1 for unknown stores.",
    "dim_customer": "One row per version of a customer, and -1 for sales without a known customer.",
    "fact_sales_lines": "One row per sales line of both channels with the keys of its dimensions.",
}
# The dimension of each key of the fact.
KEYS = {("product_key",): "dim_product", ("store_key",): "dim_store",
        ("customer_key", "customer_from"): "dim_customer"}


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """A dimension with one more row, all NULL but for its key."""
    row = dimension.sparkSession.range(1).select(F.lit(UNKNOWN).cast(dimension.schema[key].dataType).alias(key))
    return dimension.unionByName(row, allowMissingColumns=True)


def one_per_key(rows: DataFrame, key: str, first_by: list[str]) -> DataFrame:
    """The row of each key that is smallest by ``first_by`` and then by its other values."""
    rest = [c for c in rows.columns if c != key and c not in first_by]
    return pick_per_key(rows.filter(F.col(key).isNotNull()), [key], first_by + rest, [], latest=False)


def sales_fact(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Each line once with the keys of its product, its store and the customer version of that day.

    Dimensions have one row per key, and a customer's versions do not overlap, so no join
    multiplies lines. A key without a match is -1.
    """
    at = utc_midnight("sales_date")
    versions = customers.select(F.col("customer_key"), F.col("customer_from"), F.col(END).alias("_until"))
    return (lines.join(products.select("product_key"), F.col("product_id") == F.col("product_key"), "left")
            .join(stores.select("store_key"), F.col("store_id") == F.col("store_key"), "left")
            .join(versions, (F.col("customer_id") == F.col("customer_key")) & (F.col("customer_from") <= at)
                  & (F.col("_until").isNull() | (F.col("_until") > at)), "left")
            .select("channel", F.col("sales_date").alias("sale_date"),
                    *[F.coalesce(key, F.lit(UNKNOWN)).cast("bigint").alias(key)
                      for key in ("product_key", "store_key", "customer_key")],
                    "customer_from", "quantity", "revenue"))


class StarSchema:
    """The star in database ``target``, built from the landed tables in database ``source``."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark, self.source, self.target = spark, source, target

    def landed(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.source}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.target}.{name}")

    def _save(self, name: str, rows: DataFrame) -> DataFrame:
        save_table(rows, self.target, name, COMMENTS[name])
        return self.table(name)

    def _lines(self) -> DataFrame:
        records = topic_records(self.landed("feed_messages"), ORDERS_TOPIC, ["payload"])
        orders = decode_json(records, ORDER_SCHEMA, keep=["msg_partition", "msg_offset"])
        return union_channels(pos_channel(cleanse_transactions(self.landed("pos_lines"))),
                              order_channel(cleanse_orders(orders)))

    def _dimensions(self) -> list[DataFrame]:
        products = one_per_key(strip_lineage(self.landed("product_docs")), "product_id", ["_id"])
        stores = one_per_key(strip_lineage(self.landed("store_master")), "store_id", [])
        versions = scd2_history(self.landed("customer_loads"), CUSTOMER_KEY, CUSTOMER_SEQUENCE,
                                CUSTOMER_TRACKED, "_id")
        named = {"dim_product": products.withColumnRenamed("product_id", "product_key"),
                 "dim_store": stores.withColumnRenamed("store_id", "store_key"),
                 "dim_customer": versions.withColumnsRenamed({"customer_id": "customer_key",
                                                              START: "customer_from"})}
        return [self._save(name, with_unknown(rows, keys[0]))
                for (keys, name), rows in zip(KEYS.items(), named.values())]

    def missing_keys(self) -> dict[str, int]:
        """Per dimension, how many keys of the fact it lacks."""
        same = lambda left, right, keys: reduce(
            Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])
        fact, lacking = self.table("fact_sales_lines"), {}
        for keys, name in KEYS.items():
            used, known = fact.select(*keys).distinct(), self.table(name).select(*keys)
            lacking[name] = used.join(known, same(used, known, keys), "left_anti").count()
        return lacking

    def refresh(self, audit: RunAudit | None = None) -> int:
        """Rebuild dimensions and fact; an error if a key of the fact is in no dimension.

        Returns the number of sales lines, which ``audit`` records.
        """
        def work() -> int:
            fact = self._save("fact_sales_lines", sales_fact(self._lines(), *self._dimensions()))
            lacking = {name: count for name, count in self.missing_keys().items() if count}
            if lacking:
                raise ValueError(f"sales lines have keys that are in no dimension: {lacking}")
            return fact.count()

        if audit is None:
            return work()
        with audit.run() as result:
            result["rows"] = work()
            return result["rows"]
