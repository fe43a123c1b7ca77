"""Activity sessions per key, split by idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.sales import revenue_sum


def sessions(events: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """One row per session of ``key``: start, end, event count and revenue.

    A session closes when the next event comes more than ``gap_minutes``
    after the previous one; a gap of exactly ``gap_minutes`` stays in.
    Spark's session windows merge sessions with a sort, so one very active key
    is never held in memory at once. ``events`` need ``quantity`` and
    ``unit_price`` for the revenue.
    """
    gap = f"{gap_minutes} minutes"
    grouped = events.groupBy(key, F.session_window(ts, gap))
    return grouped.agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                       F.count(F.lit(1)).alias("orders"),
                       revenue_sum().alias("revenue")) \
        .drop("session_window")
