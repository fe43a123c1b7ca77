"""Per-key selection with partial aggregation.

"The latest row per key" is written as ``max(struct(order..., payload...))``
grouped by key instead of ``row_number()`` over a window: the aggregate is
combined map-side before the shuffle, so a hot key (even a third of all rows)
never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About so many rows are sorted or grouped by one task.
ROWS_PER_TASK = 500_000


def deal_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` with equal keys in one partition, in as many partitions as ``rows`` rows need.

    Grouping by these keys then needs no other shuffle, and a task's memory does not
    grow with the table. Meant for keys of a few rows each, as a key is never split.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, in no more partitions than they need.

    A shuffle leaves as many partitions as its setting says, however small the table is, and
    each one costs a task, its log entries and small files in the next shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(cores) if rows <= cores * ROWS_PER_TASK else df


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                 latest: bool = True, counts: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` columns compare lexicographically, NULLs lowest. ``payload``
    columns come from the chosen row. ``counts`` names an optional column with
    the number of rows per key.
    """
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    chosen = (F.max if latest else F.min)(F.struct(*fields)).alias("_chosen")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(counts)] if counts else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_chosen.o{i}").alias(c) for i, c in enumerate(order) if c not in keys]
    cols += [F.col(f"_chosen.p{i}").alias(c) for i, c in enumerate(payload)
             if c not in keys and c not in order]
    if counts:
        cols.append(F.col(counts))
    return out.select(*cols)


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank",
                    buckets: int = 64, bucket_by: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a strict total order),
    numbered 1..k in ``rank_col``.

    Rows are first spread over ``buckets`` hash buckets of ``bucket_by`` within
    their group and cut to their bucket's top ``k``; the final ranking then sees
    at most ``k * buckets`` rows per group, so a huge group never sorts in one task.
    """
    if bucket_by is not None and buckets > 1:
        salt = F.pmod(F.hash(F.col(bucket_by)), F.lit(buckets))
        pre = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(pre)).filter(F.col("_pre") <= k).drop("_pre")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
