"""Reference SQL (DuckDB dialect) for the customer views."""

from martflow.functions.schemas import CUSTOMER_PERSONAL
from martflow.plans.layers_sql import (CUSTOMER_VALUE_COLUMNS, CUSTOMERS_SCD2_SQL, DEDUP_ORDERS_SQL,
                                       DIM_CUSTOMERS_SQL, SALES_LINES_SQL)

LINES = f"({SALES_LINES_SQL})"

CLEANSE_CONTACTS_SQL = f"""
SELECT customer_id, email, phone,
       CASE WHEN email LIKE '%@%' THEN email ELSE 'INVALID' END AS email_clean,
       coalesce(phone, 'UNKNOWN') AS phone_clean
FROM ({DIM_CUSTOMERS_SQL})
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT * FROM ({CUSTOMERS_SCD2_SQL})
WHERE __START_AT <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""

_TRACKED = [c.strip() for c in CUSTOMER_VALUE_COLUMNS.split(",") if c.strip() != "customer_id"]

CUSTOMER_CHANGE_COUNTS_SQL = f"""
WITH v AS (
  SELECT *, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _TRACKED)},
         lag(__START_AT) OVER w AS prev_start
  FROM ({CUSTOMERS_SCD2_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT)),
d AS (SELECT customer_id, {", ".join(
    f"CAST(prev_start IS NOT NULL AND {c} IS DISTINCT FROM prev_{c} AS INTEGER) AS {c}" for c in _TRACKED)}
      FROM v)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(coalesce(sum({c}), 0) AS BIGINT) AS changes, "
    f"count(DISTINCT customer_id) FILTER (WHERE {c} > 0) AS customers FROM d" for c in _TRACKED)

REVENUE_BY_CARD_AS_OF_SALE_SQL = f"""
SELECT date_trunc('month', l.sales_date)::DATE AS month,
       coalesce(CASE WHEN l.customer_id IS NOT NULL THEN v.member_card END, 'NONE') AS member_card,
       coalesce(sum(l.revenue), 0.0) AS revenue, count(DISTINCT l.customer_id) AS customers
FROM {LINES} l LEFT JOIN ({CUSTOMERS_SCD2_SQL}) v
  ON l.customer_id = v.customer_id
 AND v.__START_AT <= CAST(l.sales_date AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND (v.__END_AT IS NULL OR v.__END_AT > CAST(l.sales_date AS TIMESTAMP) AT TIME ZONE 'UTC')
WHERE l.sales_date IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_id, max(sales_date) AS last_purchase,
       CAST(date_diff('day', max(sales_date), DATE '2027-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT transaction_id) + count(*) FILTER (WHERE channel = 'order') AS frequency,
       coalesce(sum(revenue), 0.0) AS monetary
FROM {LINES} WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', sales_date)::DATE AS month
           FROM {LINES} WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

ORDER_SESSIONS_SQL = f"""
WITH o AS (SELECT * FROM ({DEDUP_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp)),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_timestamp
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS orders, sum(quantity * unit_price) AS revenue
FROM g GROUP BY customer_id, sid
"""

# History after the customers without a phone were erased from every snapshot.
ERASED_CUSTOMERS_SQL = f"""
WITH customer_loads AS (
  SELECT l.* REPLACE ({", ".join(f"CASE WHEN e.customer_id IS NULL THEN l.{c} END AS {c}" for c in CUSTOMER_PERSONAL)})
  FROM main.customer_loads l
  LEFT JOIN (SELECT customer_id FROM ({DIM_CUSTOMERS_SQL.replace("customer_loads", "main.customer_loads")})
             WHERE phone IS NULL) e ON e.customer_id = l.customer_id)
SELECT * FROM ({CUSTOMERS_SCD2_SQL})
"""
