"""Approximate and mining operators against brute-force answers on rows built here."""

import collections
import datetime
import itertools
import random

from pyspark.sql import functions as F

from martflow.operators.baskets import itemsets, pair_affinity
from martflow.operators.sessions import sessions
from martflow.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    # One value holds a third of the rows; the rest are spread thin.
    values = [7] * 3000 + [rng.randint(100, 5000) for _ in range(5500)] + [8] * 150 + [9] * 60
    values += [None] * 40
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    n = sum(v is not None for v in values)
    k = 400
    got = {r.value: r.est for r in heavy_hitters(df, "v", 0.01, k).collect()}
    exact = collections.Counter(v for v in values if v is not None)
    for value, count in exact.items():
        if count > 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] <= est <= exact[value] + n / (k + 1)
        assert exact[value] >= 0.005 * n


def test_hll_distinct_counts(spark):
    rows = [(g, c) for g in range(3) for c in range([50, 2000, 30000][g])]
    df = spark.createDataFrame(rows, "g int, c long")
    out = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("c", 14)).alias("e")).collect()
    got = {r.g: r.e for r in out}
    assert got[0] == 50
    assert abs(got[1] - 2000) <= 0.05 * 2000
    assert abs(got[2] - 30000) <= 0.05 * 30000


def _brute_itemsets(baskets, min_count):
    counts = collections.Counter()
    for b in baskets:
        items = sorted(set(b))
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_itemsets_and_pairs_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(1, 12), rng.randint(1, 5)) for _ in range(400)]
    baskets += [[1, 2, 3]] * 30
    df = spark.createDataFrame([(b,) for b in baskets], "items array<long>")
    want = _brute_itemsets(baskets, 0.02 * len(baskets))
    got = {tuple(r["items"]): r["freq"] for r in itemsets(df, 0.02).collect()}
    assert got == want
    pairs = {(r.product_a, r.product_b): r for r in pair_affinity(df, 25).collect()}
    brute = {c: n for c, n in _brute_itemsets(baskets, 25).items() if len(c) == 2}
    assert set(pairs) == set(brute)
    singles = _brute_itemsets(baskets, 1)
    for (a, b), r in pairs.items():
        assert r.together == brute[(a, b)]
        assert abs(r.confidence_ab - brute[(a, b)] / singles[(a,)]) < 1e-12
        assert abs(r.lift - brute[(a, b)] * len(baskets) / (singles[(a,)] * singles[(b,)])) < 1e-9


def test_session_gap_of_exactly_thirty_minutes_stays(spark):
    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    m = datetime.timedelta(minutes=1)
    rows = [(1, t0, 1, 1.0), (1, t0 + 30 * m, 1, 1.0), (1, t0 + 61 * m, 2, 2.0),
            (2, t0, None, None)]
    df = spark.createDataFrame(rows, "c int, t timestamp, quantity int, unit_price double")
    got = sorted((r.c, r.orders, r.revenue) for r in sessions(df, "c", "t", 30).collect())
    assert got == [(1, 1, 4.0), (1, 2, 2.0), (2, 1, None)]
