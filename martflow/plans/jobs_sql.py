"""Reference SQL (DuckDB dialect) for the landing and refresh jobs: what each job's
resulting table holds once it has consumed the landed tables."""

from martflow.plans.layers_sql import (CUSTOMERS_SCD2_SQL, DIM_CUSTOMERS_SQL, FACT_SALES_SQL,
                                       INVENTORY_RECORDS_WITH_TIME_SQL, ORDER_RECORDS_WITH_TIME_SQL,
                                       SILVER_CALENDAR_SQL, SILVER_INVENTORY_SQL, SILVER_ORDERS_SQL,
                                       SALES_LINES_SQL, SILVER_PRODUCTS_SQL, SILVER_STORES_SQL,
                                       SILVER_TRANSACTIONS_SQL)
from martflow.plans.reports_sql import EXPECT_METRICS_REPORT_SQL as REPORT_SQL
from martflow.plans.reports_sql import QUARANTINE_ORDERS_SQL

EXPECT_METRICS_REPORT_SQL = REPORT_SQL

# The silver tables and the fact hold what their batch statements return
# (SILVER_ORDERS_SQL, SILVER_INVENTORY_SQL, SILVER_TRANSACTIONS_SQL, FACT_SALES_SQL
# imported above); the dimensions are the silver tables unchanged.
DIM_PRODUCTS_SQL = SILVER_PRODUCTS_SQL
DIM_STORES_SQL = SILVER_STORES_SQL

LAND_ORDER_MESSAGES_SQL = f"""
SELECT order_id, transaction_date, stock_date, product_id, customer_id, store_id, quantity,
       unit_price, event_timestamp, 'kafka_retail.orders' AS _source, msg_partition, msg_offset
FROM ({ORDER_RECORDS_WITH_TIME_SQL})
"""

LAND_INVENTORY_MESSAGES_SQL = f"""
SELECT event_id, store_id, product_id, stock_level, reorder_threshold, restock_flag,
       event_timestamp, 'kafka_retail.inventory' AS _source, msg_partition, msg_offset
FROM ({INVENTORY_RECORDS_WITH_TIME_SQL})
"""

LAND_RAW_MESSAGES_SQL = """
SELECT msg_key AS order_key, payload, topic, msg_partition, msg_offset, 'kafka_' || topic AS _source
FROM (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM feed_messages)
"""

LAND_TOPIC_FEEDS_SQL = """
SELECT topic, count(*) AS rows_landed
FROM (SELECT DISTINCT topic, msg_partition, msg_offset FROM feed_messages) GROUP BY topic
"""

SNAPSHOT_PRODUCTS_SQL = """
SELECT _id, product_id, product_brand, product_name, product_sku, product_retail_price,
       product_cost, product_weight, recyclable, low_fat, 'mongodb_products' AS _source
FROM product_docs
"""

_PUBLISHED = [("silver_orders", SILVER_ORDERS_SQL), ("silver_inventory", SILVER_INVENTORY_SQL),
              ("silver_transactions", SILVER_TRANSACTIONS_SQL),
              ("silver_products", SILVER_PRODUCTS_SQL), ("silver_stores", SILVER_STORES_SQL),
              ("silver_calendar", SILVER_CALENDAR_SQL), ("customers_scd2", CUSTOMERS_SCD2_SQL),
              ("dim_customers", DIM_CUSTOMERS_SQL), ("dim_products", SILVER_PRODUCTS_SQL),
              ("dim_stores", SILVER_STORES_SQL), ("fact_sales", FACT_SALES_SQL)]

MEDALLION_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _PUBLISHED)

STAR_SCHEMA_REFRESH_SQL = f"""
SELECT channel, sales_date AS sale_date,
       CASE WHEN product_id IN (SELECT product_id FROM product_docs) THEN product_id ELSE -1 END AS product_key,
       CASE WHEN l.store_id IN (SELECT store_id FROM store_master) THEN l.store_id ELSE -1 END AS store_key,
       coalesce(v.customer_id, -1) AS customer_key, v.__START_AT AS customer_from, quantity, revenue
FROM ({SALES_LINES_SQL}) l
LEFT JOIN ({CUSTOMERS_SCD2_SQL}) v ON v.customer_id = l.customer_id
  AND v.__START_AT <= CAST(l.sales_date AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND (v.__END_AT IS NULL OR v.__END_AT > CAST(l.sales_date AS TIMESTAMP) AT TIME ZONE 'UTC')
"""
