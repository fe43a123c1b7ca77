"""Type-2 history: golden cases and agreement between full and incremental builds."""

import datetime
import random

from martflow.operators.history import current_versions, scd2_history
from martflow.streaming.incremental import HistoryJob


def _ts(day: int) -> datetime.datetime:
    return datetime.datetime(2025, 1, day, tzinfo=datetime.timezone.utc)


def _versions(df):
    rows = [(r.k, r.v, r["__START_AT"].day, r["__END_AT"].day if r["__END_AT"] else None)
            for r in df.collect()]
    return sorted(rows, key=lambda t: tuple(str(x) for x in t))


def test_late_row_splits_intervals(spark):
    rows = [(1, "A", _ts(1), "x"), (1, "A", _ts(3), "x"), (1, "B", _ts(2), "x")]
    df = spark.createDataFrame(rows, "k int, v string, seq timestamp, tie string")
    hist = scd2_history(df, ["k"], "seq", ["v"], tie_break="tie")
    assert _versions(hist) == [(1, "A", 1, 2), (1, "A", 3, None), (1, "B", 2, 3)]


def test_nulls_compare_equal(spark):
    rows = [(1, None, _ts(1)), (1, None, _ts(2)), (1, "X", _ts(3))]
    df = spark.createDataFrame(rows, "k int, v string, seq timestamp")
    assert _versions(scd2_history(df, ["k"], "seq", ["v"])) == [(1, None, 1, 3), (1, "X", 3, None)]


def test_ties_collapse_to_least_tie_break(spark):
    rows = [(1, "B", _ts(1), "id2"), (1, "A", _ts(1), "id1"), (1, "A", _ts(1), "id1")]
    df = spark.createDataFrame(rows, "k int, v string, seq timestamp, tie string")
    for _ in range(2):
        hist = scd2_history(df, ["k"], "seq", ["tie", "v"], tie_break="tie").collect()
        assert [(r.v, r.tie) for r in hist] == [("A", "id1")]


def test_one_open_version_per_key(spark, odd_dir):
    loads = spark.read.parquet(f"{odd_dir}/customer_loads.parquet")
    tracked = [c for c in loads.columns if c not in ("customer_id", "_ingested_at", "_source")]
    hist = scd2_history(loads, ["customer_id"], "_ingested_at", tracked, "_id")
    assert current_versions(hist).count() == loads.select("customer_id").distinct().count()


def test_incremental_equals_full_under_shuffled_replays(spark, tmp_path):
    rows = []
    rng = random.Random(3)
    for day in range(1, 7):
        for k in range(1, 6):
            if rng.random() < 0.8:
                rows.append((k, rng.choice(["a", "b", None]), _ts(day), f"id{k}"))
    df = spark.createDataFrame(rows, "k int, v string, seq timestamp, tie string")
    full = _versions(scd2_history(df, ["k"], "seq", ["tie", "v"], "tie"))
    days = sorted({r[2] for r in rows})
    order = days[:]
    rng.shuffle(order)
    order += order[:2]
    job = HistoryJob(spark, str(tmp_path / "history"), ["k"], "seq", ["tie", "v"], "tie")
    for day in order:
        job.apply(df.filter(df.seq == day))
    assert _versions(job.read()) == full
