"""Bounded-memory frequency summaries.

``heavy_hitters`` finds frequent values with Misra-Gries summaries (Misra and
Gries, 1982; mergeable form from Agarwal et al., 2012). Each Spark task folds
its Arrow batches into at most ``k`` counters; the per-task summaries are then
combined with an ordinary aggregate.

For a task that saw ``n`` rows, a value's counter ``c`` satisfies
``f - d <= c <= f`` where ``d`` (the total amount decremented, at most
``n / (k + 1)``) is reported with the summary. Summing counters and ``d`` over
tasks gives an estimate that never underestimates and overestimates by at most
``N / (k + 1)`` over all ``N`` rows.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import shared_dir

# Ship this module's task code by value, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "value long, counter long, slack long, rows long"


def _fold(counters: dict, slack: int, counts: pd.Series, k: int) -> int:
    for value, n in counts.items():
        counters[value] = counters.get(value, 0) + int(n)
    if len(counters) > k:
        # Decrement every counter by the (k+1)-th largest value and drop the
        # non-positive ones: at most k counters survive.
        cut = sorted(counters.values(), reverse=True)[k]
        for value in list(counters):
            counters[value] -= cut
            if counters[value] <= 0:
                del counters[value]
        slack += cut
    return slack


def _summarise(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        slack = 0
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(values)
            slack = _fold(counters, slack, values.astype("int64").value_counts(), k)
        out = pd.DataFrame({"value": pd.Series(list(counters.keys()), dtype="int64"),
                            "counter": pd.Series(list(counters.values()), dtype="int64")})
        # One marker row per task carries its slack and row count.
        marker = pd.DataFrame({"value": pd.Series([None], dtype="Int64"),
                               "counter": [0], "slack": [slack], "rows": [rows]})
        out["slack"] = 0
        out["rows"] = 0
        yield pd.concat([out, marker], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, column: str, share: float, k: int) -> DataFrame:
    """Values of an integer ``column`` in more than ``share`` of the non-NULL rows.

    Returns ``value, est`` where ``est`` >= the true count and exceeds it by at
    most N / (k + 1). Every value above the share is returned; a value is only
    returned if its estimate is above the share.
    """
    shared_dir(df.sparkSession)
    # At most k + 1 rows per task: checkpointed so the summaries are computed once.
    summaries = df.select(F.col(column).cast("long").alias(column)) \
        .mapInPandas(_summarise(column, k), SUMMARY_SCHEMA).checkpoint(eager=True)
    slack, rows = summaries.agg(F.sum("slack"), F.sum("rows")).first()
    slack, rows = int(slack or 0), int(rows or 0)
    counts = (summaries.filter(F.col("value").isNotNull()).groupBy("value")
              .agg(F.sum("counter").alias("counter")))
    est = counts.select("value", (F.col("counter") + F.lit(slack)).alias("est"))
    return est.filter(F.col("est") > F.lit(share * rows))
