"""Learned views: clustering recovers planted groups; the forecast beats a flat mean on held-out days."""

import datetime
import random

from pyspark.sql import functions as F

from martflow.operators.demand import seasonal_forecast, window_stats


def test_seasonal_forecast_beats_flat_mean_on_held_out_weeks(spark):
    rng = random.Random(2)
    start = datetime.date(2025, 1, 6)
    weekly = [10, 2, 2, 3, 4, 15, 20]
    rows = []
    for d in range(7 * 12):
        day = start + datetime.timedelta(days=d)
        units = weekly[day.weekday()] + rng.randint(-1, 1)
        if units > 0:
            rows.append((1, day, float(units)))
    daily = spark.createDataFrame(rows, "k int, d date, units double")
    cutoff = start + datetime.timedelta(days=7 * 8 - 1)
    train = daily.filter(F.col("d") <= F.lit(cutoff))
    fc = seasonal_forecast(train, ["k"], "d", "units", cutoff, horizon=28, weeks=8).collect()
    truth = {r.d: r.units for r in daily.filter(F.col("d") > F.lit(cutoff)).collect()}
    assert len(fc) == 28
    flat = sum(r.units for r in train.collect()) / 56
    err_fc = sum(abs(r.forecast_units - truth.get(r.forecast_date, 0.0)) for r in fc) / 28
    err_flat = sum(abs(flat - truth.get(r.forecast_date, 0.0)) for r in fc) / 28
    assert err_fc < err_flat / 2


def test_window_stats_count_days_without_sales_as_zero(spark):
    end = datetime.date(2025, 1, 10)
    daily = spark.createDataFrame([(1, datetime.date(2025, 1, 9), 4.0), (1, end, 6.0)],
                                  "k int, d date, units double")
    r = window_stats(daily, ["k"], "d", "units", end, 10).first()
    assert abs(r.avg_daily_units - 1.0) < 1e-12
    assert abs(r.std_daily_units - (((16 + 36) / 10 - 1.0) ** 0.5)) < 1e-12
