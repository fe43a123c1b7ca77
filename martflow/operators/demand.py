"""Demand statistics and forecasts from daily unit sales, without a dense day grid.

Days with no sale count as zero demand. Instead of materialising every
(key, day) pair, the statistics are computed from sums over the days that did
sell, divided by the number of days in the window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_stats(daily: DataFrame, keys: list[str], date_col: str, units_col: str,
                 end: datetime.date, days: int) -> DataFrame:
    """Mean and population standard deviation of daily units over ``days`` days
    ending at ``end``, zero-sale days included. Every key has a row, also one
    that sold nothing in those days."""
    start = end - datetime.timedelta(days=days - 1)
    units = F.when(F.col(date_col).between(F.lit(start), F.lit(end)), F.col(units_col)).otherwise(0.0)
    sums = daily.groupBy(*keys).agg(F.sum(units).alias("s"), F.sum(units * units).alias("ss"))
    mean = F.col("s") / F.lit(float(days))
    var = F.greatest(F.col("ss") / F.lit(float(days)) - mean * mean, F.lit(0.0))
    return sums.select(*keys, mean.alias("avg_daily_units"), F.sqrt(var).alias("std_daily_units"))


def seasonal_forecast(daily: DataFrame, keys: list[str], date_col: str, units_col: str,
                      last_day: datetime.date, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast ``horizon`` days after ``last_day`` for every key: each day gets the
    mean units of the same weekday over the last ``weeks`` weeks (seasonal average)."""
    start = last_day - datetime.timedelta(days=7 * weeks - 1)
    inside = F.col(date_col).between(F.lit(start), F.lit(last_day))
    by_weekday = daily.groupBy(*keys).agg(F.array(*(
        F.sum(F.when(inside & (F.dayofweek(date_col) == day), F.col(units_col)).otherwise(0.0))
        / F.lit(float(weeks)) for day in range(1, 8))).alias("weekdays"))
    first = last_day + datetime.timedelta(days=1)
    future = by_weekday.select(*keys, "weekdays", F.explode(F.sequence(
        F.lit(first), F.lit(first + datetime.timedelta(days=horizon - 1)))).alias("forecast_date"))
    return future.select(*keys, "forecast_date", F.get(
        "weekdays", F.dayofweek("forecast_date") - 1).alias("forecast_units"))
