"""Basket analytics over de-duplicated POS lines.

A basket is a (store_id, transaction_id) receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.baskets import itemsets, pair_affinity
from martflow.operators.keyed import deal_by_key
from martflow.operators.sales import revenue_sum
from martflow.plans.layers import dedup_pos_lines
from martflow.sources.tables import read_table

BASKET = ["store_id", "transaction_id"]


def basket_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of all baskets, each basket in one partition."""
    lines = dedup_pos_lines(spark, base).filter(
        F.col("store_id").isNotNull() & F.col("transaction_id").isNotNull())
    return deal_by_key(lines, BASKET, read_table(spark, base, "pos_lines").count())


def basket_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per basket: line count and value (sum of quantity * price, 0 if none)."""
    return basket_lines(spark, base).groupBy(*BASKET).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(revenue_sum("quantity", "product_price"), F.lit(0.0)).alias("value"))


def basket_stats_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Per store: baskets, mean lines per basket, mean and max basket value."""
    return basket_values(spark, base).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("baskets"), F.avg("lines").alias("avg_lines"),
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"))


def approx_basket_value_quantiles(spark: SparkSession, base: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per store: exact basket count and approximate p50, p90, p99 basket values.

    ``percentile_approx`` keeps a bounded summary per store; its rank error is
    at most ``n / accuracy``.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = basket_values(spark, base).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("baskets"), q.alias("q"))
    return out.select("store_id", "baskets", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def basket_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per basket with its distinct non-NULL products (bounded by the catalog)."""
    return basket_lines(spark, base).groupBy(*BASKET).agg(
        F.collect_set("product_id").alias("items"))


def frequent_itemsets(spark: SparkSession, base: str, min_support: float = 0.002) -> DataFrame:
    """Every product set in at least ``min_support`` of all baskets, with its basket count."""
    return itemsets(basket_items(spark, base), min_support)


def product_pair_affinity(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` baskets, with support,
    confidence and lift."""
    return pair_affinity(basket_items(spark, base), min_count)
