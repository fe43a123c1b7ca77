"""Reference SQL (DuckDB dialect) for the sales analytics."""

from martflow.plans.layers_sql import SALES_LINES_SQL, flexible_date, us_date
from martflow.plans.reports_sql import CATALOG_SQL

LINES = f"({SALES_LINES_SQL})"

# Exact revenue total (decimal to the micro-unit), so equal revenues tie exactly.
REVENUE_TOTAL = "coalesce(CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6))) AS DOUBLE), 0.0)"

DAILY_SALES_BY_CHANNEL_SQL = f"""
SELECT sales_date, channel, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       count(*) AS line_count
FROM {LINES} GROUP BY ALL
"""

SALES_METRICS_SQL = f"""
SELECT transaction_id, line_no, store_id, p.product_id, quantity, product_price AS price,
       c.product_cost AS unit_cost, quantity * product_price AS total_revenue,
       quantity * c.product_cost AS total_cost,
       quantity * product_price - quantity * c.product_cost AS profit,
       CASE WHEN quantity * product_price > 0
            THEN (quantity * product_price - quantity * c.product_cost) / (quantity * product_price) * 100
            ELSE 0.0 END AS profit_margin_pct
FROM pos_lines p LEFT JOIN ({CATALOG_SQL}) c USING (product_id)
WHERE quantity > 0
"""

FLAT_RATE_PROFIT_SQL = """
SELECT transaction_id, line_no, store_id, quantity, product_price AS price,
       quantity * product_price AS revenue, 0.40 * (quantity * product_price) AS profit
FROM pos_lines WHERE quantity > 0
"""

SALES_BY_STORE_SQL = f"""
SELECT store_id, sum(total_revenue) AS gross_revenue, sum(profit) AS total_profit
FROM ({SALES_METRICS_SQL}) GROUP BY ALL
"""

RETURNS = f"(SELECT *, {flexible_date('return_date')} AS rdate FROM return_lines)"

NET_SALES_AFTER_RETURNS_SQL = f"""
WITH s AS (
  SELECT date_trunc('month', sales_date)::DATE AS month, store_id, product_id,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units
  FROM {LINES} WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT date_trunc('month', rdate)::DATE AS month, store_id, product_id,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS returned_units
  FROM {RETURNS} WHERE rdate IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(s.month, r.month) AS month, coalesce(s.store_id, r.store_id) AS store_id,
       coalesce(s.product_id, r.product_id) AS product_id,
       coalesce(sold_units, 0) AS sold_units, coalesce(returned_units, 0) AS returned_units,
       coalesce(sold_units, 0) - coalesce(returned_units, 0) AS net_units
FROM s FULL OUTER JOIN r ON s.month = r.month AND s.store_id = r.store_id AND s.product_id = r.product_id
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
WITH s AS (
  SELECT product_id, CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units
  FROM {LINES} WHERE product_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS returned_units
  FROM return_lines WHERE product_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
SELECT s.product_id, sold_units, coalesce(returned_units, 0) AS returned_units,
       coalesce(returned_units, 0) / sold_units AS return_rate
FROM s LEFT JOIN r USING (product_id) WHERE sold_units > 0
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT month, rank, product_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT date_trunc('month', sales_date)::DATE AS month, product_id,
               {REVENUE_TOTAL} AS revenue
        FROM {LINES} WHERE sales_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

STORE_REGIONS_SQL = """
SELECT store_id, min(reg) AS region,
       arg_min(coalesce(country, 'UNKNOWN'), (reg, coalesce(country, ''))) AS country
FROM (SELECT store_id, country, coalesce(upper(trim(store_region)), 'UNKNOWN') AS reg FROM store_master)
GROUP BY ALL
"""

STORE_RANK_IN_REGION_SQL = f"""
WITH y AS (
  SELECT year(sales_date) AS year, store_id, {REVENUE_TOTAL} AS revenue
  FROM {LINES} WHERE sales_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
SELECT year, coalesce(region, 'UNKNOWN') AS region, y.store_id, revenue,
       CAST(rank() OVER (PARTITION BY year, coalesce(region, 'UNKNOWN') ORDER BY revenue DESC) AS INTEGER) AS rank
FROM y LEFT JOIN ({STORE_REGIONS_SQL}) g USING (store_id)
"""

REVENUE_ROLLUP_REGION_SQL = f"""
WITH l AS (
  SELECT coalesce(g.region, 'UNKNOWN') AS region, coalesce(g.country, 'UNKNOWN') AS country,
         l.store_id, quantity, unit_price
  FROM {LINES} l LEFT JOIN ({STORE_REGIONS_SQL}) g USING (store_id))
SELECT 3 AS level, region, country, store_id, {REVENUE_TOTAL} AS revenue, count(*) AS lines
FROM l WHERE store_id IS NOT NULL GROUP BY region, country, store_id
UNION ALL
SELECT 2, region, country, NULL, {REVENUE_TOTAL}, count(*)
FROM l WHERE store_id IS NOT NULL GROUP BY region, country
UNION ALL
SELECT 1, region, NULL, NULL, {REVENUE_TOTAL}, count(*)
FROM l WHERE store_id IS NOT NULL GROUP BY region
UNION ALL
SELECT 0, NULL, NULL, NULL, {REVENUE_TOTAL}, count(*) FROM l
"""

STORE_MONTH = f"""
(SELECT store_id, date_trunc('month', sales_date)::DATE AS month, {REVENUE_TOTAL} AS revenue
 FROM {LINES} WHERE sales_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
"""

STORE_MONTH_GROWTH_SQL = f"""
SELECT a.store_id, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue * 100 END AS growth_pct
FROM {STORE_MONTH} a LEFT JOIN {STORE_MONTH} b
  ON a.store_id = b.store_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

STORE_DAY = f"""
(SELECT store_id, sales_date, {REVENUE_TOTAL} AS day_revenue
 FROM {LINES} WHERE sales_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
"""

STORE_RUNNING_REVENUE_SQL = f"""
SELECT store_id, sales_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY store_id, year(sales_date) ORDER BY sales_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM {STORE_DAY}
"""

REVENUE_ANOMALY_DAYS_SQL = f"""
SELECT store_id, sales_date, day_revenue, mean_revenue, (day_revenue - mean_revenue) / sd AS z
FROM (SELECT *, avg(day_revenue) OVER (PARTITION BY store_id) AS mean_revenue,
             stddev_pop(day_revenue) OVER (PARTITION BY store_id) AS sd FROM {STORE_DAY})
WHERE sd > 0 AND abs(day_revenue - mean_revenue) > 3 * sd
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH p AS (
  SELECT store_id, product_id, {REVENUE_TOTAL} AS revenue
  FROM {LINES} WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            / sum(revenue) OVER (PARTITION BY store_id) AS cum_share
  FROM p WHERE revenue > 0)
SELECT store_id, product_id, revenue, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""

STORE_DARK_DAYS_SQL = f"""
WITH cal AS (SELECT DISTINCT {us_date('date')} AS d FROM calendar_days),
cal2 AS (SELECT d FROM cal WHERE d IS NOT NULL),
st AS (SELECT DISTINCT store_id FROM store_master),
sold AS (SELECT DISTINCT store_id, sales_date AS d FROM {LINES}
         WHERE store_id IS NOT NULL AND sales_date IS NOT NULL),
dark AS (SELECT st.store_id, cal2.d FROM st, cal2
         WHERE NOT EXISTS (SELECT 1 FROM sold WHERE sold.store_id = st.store_id AND sold.d = cal2.d))
SELECT st.store_id, (SELECT count(*) FROM cal2) AS calendar_days,
       (SELECT count(*) FROM dark WHERE dark.store_id = st.store_id) AS dark_days,
       (SELECT min(d) FROM dark WHERE dark.store_id = st.store_id) AS first_dark
FROM st
"""
