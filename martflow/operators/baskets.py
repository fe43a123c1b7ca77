"""Frequent product sets over baskets, with Spark MLlib's parallel FP-growth.

FP-growth (Han et al., 2000; parallel form by Li et al., 2008) counts exact
supports without enumerating every pair inside a basket, so a huge basket
does not turn into a quadratic number of rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import shared_dir


def _materialize(items: DataFrame) -> DataFrame:
    """Compute the baskets once: the count and every FP-growth pass reuse them."""
    shared_dir(items.sparkSession)
    return items.select("items").checkpoint(eager=True)


def _mine(items: DataFrame, min_count: float, total: int) -> DataFrame:
    # FP-growth keeps sets with freq >= ceil(support * total); half a basket
    # below the integer threshold makes that exactly ``freq >= min_count``.
    support = max(min_count - 0.5, 0.0) / max(total, 1)
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(items)
    return model.freqItemsets.filter(F.col("freq") >= F.lit(min_count))


def itemsets(items: DataFrame, min_support: float) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the rows of ``items``
    (one array of distinct items per basket): ``items`` ascending, ``freq``."""
    items = _materialize(items)
    total = items.count()
    found = _mine(items, min_support * total, total)
    return found.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def pair_affinity(items: DataFrame, min_count: int) -> DataFrame:
    """Pairs a < b together in at least ``min_count`` baskets, with support,
    confidence of a -> b and lift."""
    items = _materialize(items)
    total = items.count()
    found = _mine(items, float(min_count), total)
    singles = found.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), F.col("freq").alias("n"))
    pairs = found.filter(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"),
        F.col("freq").cast("long").alias("together"))
    a = singles.select(F.col("item").alias("product_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("item").alias("product_b"), F.col("n").alias("n_b"))
    n = F.lit(float(total))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "together",
                    (F.col("together") / n).alias("support"),
                    (F.col("together") / F.col("n_a")).alias("confidence_ab"),
                    (F.col("together") * n / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift")))
