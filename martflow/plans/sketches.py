"""Approximate sales statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.parsing import month_start
from martflow.operators.sketches import heavy_hitters
from martflow.plans.layers import sales_lines


def approx_distinct_customers(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Distinct customers per store and month from HyperLogLog sketches.

    ``hll_sketch_agg`` keeps exact coupon lists for small groups and a 2^lg_k
    register sketch beyond that (relative standard error about 0.8% at
    lg_k=14). The sketches merge map-side, so no group is ever collected.
    """
    lines = sales_lines(spark, base).filter(
        F.col("store_id").isNotNull() & F.col("sales_date").isNotNull() &
        F.col("customer_id").isNotNull())
    out = lines.groupBy("store_id", month_start("sales_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("lines"))
    return out.select("store_id", "month",
                      F.hll_sketch_estimate("sketch").cast("long").alias("customers"), "lines")


def approx_heavy_products(spark: SparkSession, base: str, share: float = 0.01,
                          counters: int = 400) -> DataFrame:
    """Products in more than ``share`` of all sales lines, by Misra-Gries counting.

    With 400 counters the estimate exceeds the true count by at most N/401,
    below half a percent of the lines, and never falls short of it.
    """
    lines = sales_lines(spark, base).select("product_id")
    found = heavy_hitters(lines, "product_id", share, counters)
    return found.select(F.col("value").alias("product_id"), F.col("est").cast("long").alias("est_lines"))
