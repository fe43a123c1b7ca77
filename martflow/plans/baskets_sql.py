"""Reference SQL (DuckDB dialect) for the basket analytics."""

from martflow.plans.layers_sql import DEDUP_POS_LINES_SQL

BASKETS = f"""
(SELECT store_id, transaction_id, count(*) AS lines,
        coalesce(sum(quantity * product_price), 0.0) AS value
 FROM ({DEDUP_POS_LINES_SQL}) WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL
 GROUP BY ALL)
"""

BASKET_STATS_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS baskets, avg(lines) AS avg_lines, avg(value) AS avg_value,
       max(value) AS max_value
FROM {BASKETS} GROUP BY ALL
"""

BASKET_ITEMS = f"""
(SELECT DISTINCT store_id, transaction_id, product_id
 FROM ({DEDUP_POS_LINES_SQL})
 WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL AND product_id IS NOT NULL)
"""

PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH b AS {BASKET_ITEMS},
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_id, transaction_id FROM ({DEDUP_POS_LINES_SQL})
      WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL)),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.store_id = y.store_id AND x.transaction_id = y.transaction_id
       AND x.product_id < y.product_id
      GROUP BY ALL HAVING count(*) >= 50)
SELECT product_a, product_b, together, together / n.n AS support,
       together / sa.c AS confidence_ab, together * n.n / (sa.c * sb.c) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = product_a AND sb.product_id = product_b
"""
