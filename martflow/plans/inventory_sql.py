"""Reference SQL (DuckDB dialect) for inventory state and feed health."""

from martflow.plans.layers_sql import (INVENTORY_RECORDS_WITH_TIME_SQL, SALES_LINES_SQL,
                                       SILVER_INVENTORY_SQL, SILVER_ORDERS_WITH_TIME_SQL,
                                       event_time)

INVENTORY_LATEST_STOCK_SQL = f"""
SELECT store_id, product_id, stock_level, reorder_threshold, event_timestamp, events FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id
             ORDER BY event_timestamp DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) AS rn,
         count(*) OVER (PARTITION BY store_id, product_id) AS events
  FROM (SELECT store_id, product_id, stock_level, reorder_threshold,
               {event_time('event_timestamp')} AS event_timestamp, msg_time, msg_partition, msg_offset
        FROM ({INVENTORY_RECORDS_WITH_TIME_SQL}))
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL)
WHERE rn = 1
"""

LOW_STOCK_ALERTS_SQL = f"""
SELECT store_id, product_id, stock_level, reorder_threshold,
       reorder_threshold - stock_level AS shortfall
FROM ({INVENTORY_LATEST_STOCK_SQL})
WHERE stock_level IS NOT NULL AND reorder_threshold IS NOT NULL AND stock_level < reorder_threshold
"""

RESTOCK_FLAG_MISMATCH_SQL = f"""
SELECT store_id, count(*) AS events,
       count(*) FILTER (WHERE restock_flag <> (stock_level < reorder_threshold)) AS mismatched
FROM ({SILVER_INVENTORY_SQL})
WHERE store_id IS NOT NULL AND stock_level IS NOT NULL AND reorder_threshold IS NOT NULL
  AND restock_flag IS NOT NULL
GROUP BY ALL
"""

ORDER_EVENT_LAG_SQL = f"""
SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE lag > 86400) AS late_records, max(lag) AS max_lag_seconds,
       avg(lag) AS avg_lag_seconds
FROM (SELECT *, (epoch_us(msg_time) - epoch_us(event_timestamp AT TIME ZONE 'UTC')) / 1e6 AS lag
      FROM ({SILVER_ORDERS_WITH_TIME_SQL}) WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
"""

LATE_ORDER_IMPACT_SQL = f"""
SELECT transaction_date AS sales_date, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(lag > 86400, false)) AS late_orders,
       CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6)))
            FILTER (WHERE coalesce(lag > 86400, false)) AS DOUBLE) AS late_revenue,
       CASE WHEN sum(quantity * CAST(unit_price AS DECIMAL(20,6))) <> 0
            THEN coalesce(CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6)))
                               FILTER (WHERE coalesce(lag > 86400, false)) AS DOUBLE), 0.0)
                 / CAST(sum(quantity * CAST(unit_price AS DECIMAL(20,6))) AS DOUBLE) END AS late_share
FROM (SELECT *, (epoch_us(msg_time) - epoch_us(event_timestamp AT TIME ZONE 'UTC')) / 1e6 AS lag
      FROM ({SILVER_ORDERS_WITH_TIME_SQL}) WHERE transaction_date IS NOT NULL)
GROUP BY ALL
"""

STOCK_TURNOVER_SQL = f"""
WITH s AS (
  SELECT store_id, product_id, date_trunc('month', sales_date)::DATE AS month,
         CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM ({SALES_LINES_SQL})
  WHERE sales_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
  GROUP BY ALL),
i AS (
  SELECT store_id, product_id, date_trunc('month', event_timestamp)::DATE AS month,
         avg(stock_level) AS avg_stock, count(*) AS stock_readings
  FROM ({SILVER_INVENTORY_SQL})
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND stock_level IS NOT NULL
    AND event_timestamp IS NOT NULL
  GROUP BY ALL)
SELECT store_id, product_id, month, units_sold, avg_stock, stock_readings,
       CASE WHEN avg_stock > 0 THEN units_sold / avg_stock END AS turnover
FROM s JOIN i USING (store_id, product_id, month)
"""

LOW_STOCK_EPISODES_SQL = f"""
WITH latest AS (
  SELECT store_id, product_id, event_timestamp, stock_level, stock_level < reorder_threshold AS short
  FROM (SELECT store_id, product_id, stock_level, reorder_threshold,
               {event_time('event_timestamp')} AS event_timestamp, msg_time, msg_partition, msg_offset
        FROM ({INVENTORY_RECORDS_WITH_TIME_SQL}))
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND stock_level IS NOT NULL AND reorder_threshold IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, event_timestamp
                             ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1),
numbered AS (
  SELECT *, lead(event_timestamp) OVER pair AS next_at,
         count(*) FILTER (WHERE NOT short) OVER (pair ROWS UNBOUNDED PRECEDING) AS run
  FROM latest WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY event_timestamp))
SELECT store_id, product_id, min(event_timestamp) AS started_at,
       CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS ended_at,
       count(*) AS events, min(stock_level) AS lowest_stock
FROM numbered WHERE short GROUP BY store_id, product_id, run
"""
