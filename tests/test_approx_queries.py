"""Approximate queries against exact answers computed by DuckDB on the odd tables."""

import bisect
import collections
import itertools

from martflow.plans import baskets, sketches
from martflow.plans.baskets_sql import BASKET_ITEMS, BASKETS
from martflow.plans.layers_sql import SALES_LINES_SQL


def test_distinct_customers_within_bounds(spark, odd_dir, odd_duck):
    got = {(r.store_id, r.month): (r.customers, r.lines)
           for r in sketches.approx_distinct_customers(spark, odd_dir).collect()}
    exact = odd_duck.execute(f"""
        SELECT store_id, date_trunc('month', sales_date)::DATE, count(DISTINCT customer_id), count(*)
        FROM ({SALES_LINES_SQL}) WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
          AND customer_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for store, month, customers, lines in exact:
        est, n = got[(store, month)]
        assert n == lines
        if customers < 100:
            assert est == customers
        else:
            assert abs(est - customers) <= 0.05 * customers


def test_basket_quantiles_rank_error(spark, odd_dir, odd_duck):
    values = {}
    for store, value in odd_duck.execute(f"SELECT store_id, value FROM {BASKETS}").fetchall():
        values.setdefault(store, []).append(value)
    rows = baskets.approx_basket_value_quantiles(spark, odd_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[r.store_id])
        n = len(vals)
        assert r.baskets == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(vals, est - 1e-9)
            hi = bisect.bisect_right(vals, est + 1e-9)
            assert hi > lo
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_products_bounds(spark, odd_dir, odd_duck):
    counts = dict(odd_duck.execute(
        f"SELECT product_id, count(*) FROM ({SALES_LINES_SQL}) WHERE product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r.product_id: r.est_lines for r in sketches.approx_heavy_products(spark, odd_dir).collect()}
    for product, c in counts.items():
        if c > 0.01 * n:
            assert product in got
    for product, est in got.items():
        assert counts[product] <= est <= counts[product] + 0.005 * n
        assert counts[product] >= 0.005 * n


def test_frequent_itemsets_query_matches_enumeration(spark, small_dir, small_duck):
    con = small_duck
    groups = collections.defaultdict(set)
    for store, tid, product in con.execute(f"SELECT * FROM {BASKET_ITEMS}").fetchall():
        groups[(store, tid)].add(product)
    total = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT store_id, transaction_id FROM pos_lines "
        "WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL)").fetchone()[0]
    counts = collections.Counter()
    for items in groups.values():
        items = sorted(items)
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    want = {c: n for c, n in counts.items() if n >= 0.002 * total}
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(spark, small_dir).collect()}
    assert got == want
