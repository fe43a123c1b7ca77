"""Running totals inside groups of any size, without a task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def with_total_before(rows: DataFrame, group: str, key: str, amount: Column,
                      ties: list[str], name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come first.

    Rows are ordered by ``key``, a 64-bit hash, then by ``ties``. The top bits of
    the key cut every group into 4096 ranges of about equal size. Range totals are
    summed before they are shuffled, a window over at most 4096 of them per group
    gives each range its start, and rows are only sorted inside their range. A null
    group is a group of its own.
    """
    part = F.shiftright(F.col(key), 64 - RANGE_BITS)
    rows = rows.withColumn("_range", part).withColumn("_amount", amount.cast("long"))
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(
        F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_part",
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.join(starts, F.col(group).eqNullSafe(F.col("_group"))
                       & (F.col("_range") == F.col("_part")))
    total = F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    return placed.withColumn(name, total).drop("_range", "_amount", "_group", "_part", "_start")
