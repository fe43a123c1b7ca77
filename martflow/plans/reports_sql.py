"""Reference SQL (DuckDB dialect) for the data-quality and landing reports."""

from martflow.plans.layers_sql import (SILVER_INVENTORY_SQL, SILVER_ORDERS_SQL,
                                       SILVER_TRANSACTIONS_SQL, flexible_date)

EXPECT_METRICS_REPORT_SQL = f"""
SELECT 'transactions' AS dataset, 'valid_quantity' AS rule,
       count(*) FILTER (WHERE coalesce(quantity > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS failed
FROM ({SILVER_TRANSACTIONS_SQL})
UNION ALL
SELECT 'orders', 'valid_order_id', count(*) FILTER (WHERE order_id IS NOT NULL),
       count(*) FILTER (WHERE order_id IS NULL)
FROM ({SILVER_ORDERS_SQL})
UNION ALL
SELECT 'orders', 'valid_quantity', count(*) FILTER (WHERE coalesce(quantity > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))
FROM ({SILVER_ORDERS_SQL})
UNION ALL
SELECT 'inventory', 'valid_stock', count(*) FILTER (WHERE coalesce(stock_level >= 0, false)),
       count(*) FILTER (WHERE NOT coalesce(stock_level >= 0, false))
FROM ({SILVER_INVENTORY_SQL})
UNION ALL
SELECT 'customers', 'valid_email', count(*) FILTER (WHERE coalesce(email LIKE '%@%', false)),
       count(*) FILTER (WHERE NOT coalesce(email LIKE '%@%', false))
FROM customer_loads WHERE _ingested_at = (SELECT max(_ingested_at) FROM customer_loads)
"""

EXPECT_FILTER_ORDERS_SQL = f"""
SELECT * FROM ({SILVER_ORDERS_SQL}) WHERE order_id IS NOT NULL AND quantity > 0
"""

QUARANTINE_ORDERS_SQL = f"""
SELECT msg_partition, msg_offset, order_id, quantity,
       list_filter([CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'valid_quantity' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM ({SILVER_ORDERS_SQL})
WHERE order_id IS NULL OR NOT coalesce(quantity > 0, false)
"""

# Columns of the landed tables, in table order.
LANDED_COLUMNS = {
    "pos_lines": ["transaction_id", "line_no", "transaction_date", "stock_date", "customer_id",
                  "store_id", "product_id", "quantity", "product_price", "_source_file",
                  "_ingested_at"],
    "feed_messages": ["msg_key", "payload", "topic", "msg_partition", "msg_offset", "msg_time"],
    "customer_loads": ["_id", "customer_id", "customer_acct_num", "first_name", "last_name",
                       "customer_address", "customer_city", "customer_state_province",
                       "customer_postal_code", "customer_country", "birthdate", "marital_status",
                       "yearly_income", "gender", "total_children", "num_children_at_home",
                       "education", "acct_open_date", "member_card", "occupation", "homeowner",
                       "email", "phone", "_ingested_at", "_source"],
    "product_docs": ["_id", "product_id", "product_brand", "product_name", "product_sku",
                     "product_retail_price", "product_cost", "product_weight", "recyclable",
                     "low_fat", "_ingested_at", "_source"],
    "store_master": ["store_id", "store_name", "store_region", "country", "store_city",
                     "store_type", "total_sqft", "first_opened_date", "_source_file",
                     "_ingested_at"],
    "calendar_days": ["date", "_source_file", "_ingested_at"],
    "return_lines": ["return_date", "store_id", "product_id", "quantity", "_source_file",
                     "_ingested_at"],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in LANDED_COLUMNS.items() for c in cols)

RECORD_COUNTS_SQL = """
WITH c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LANDED_COLUMNS) + """)
SELECT table_name, row_count FROM c
UNION ALL SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM c
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT transaction_id, line_no, count(*) AS copies, count(DISTINCT _source_file) AS files
FROM pos_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

LATE_FILE_REPORT_SQL = f"""
SELECT _source_file, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', sale, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE)) > 3)
         AS late_lines,
       min(sale) AS oldest_date
FROM (SELECT *, {flexible_date('transaction_date')} AS sale FROM pos_lines)
GROUP BY ALL HAVING late_lines > 0
"""

MESSAGE_PARSE_ERRORS_SQL = """
WITH r AS (
  SELECT topic, CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day, payload,
         CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
              WHEN NOT json_valid(payload) THEN 'malformed'
              WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
              ELSE 'decoded' END AS cls
  FROM (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM feed_messages))
SELECT topic, day, count(*) AS records,
       count(*) FILTER (WHERE cls = 'empty') AS empty,
       count(*) FILTER (WHERE cls = 'malformed') AS malformed,
       count(*) FILTER (WHERE cls = 'decoded' AND
         coalesce(json_type(CASE WHEN cls = 'decoded' THEN payload END,
                  CASE WHEN topic = 'retail.orders' THEN '$.order_id' ELSE '$.event_id' END), 'NULL')
         = 'NULL') AS missing_key
FROM r GROUP BY ALL
"""

ORPHAN_KEYS_REPORT_SQL = f"""
WITH src AS (
  SELECT 'pos' AS source, product_id, store_id FROM pos_lines
  UNION ALL SELECT 'order', product_id, store_id FROM ({SILVER_ORDERS_SQL})
  UNION ALL SELECT 'inventory', product_id, store_id FROM ({SILVER_INVENTORY_SQL}))
SELECT source, 'product' AS kind, product_id AS id, count(*) AS rows FROM src
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_docs WHERE product_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT source, 'store', store_id, count(*) FROM src
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)
GROUP BY ALL
"""

CATALOG_SQL = """
SELECT product_id, product_retail_price, product_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _id) AS rn FROM product_docs)
WHERE rn = 1
"""

PRICE_MISMATCH_REPORT_SQL = f"""
SELECT p.product_id, c.product_retail_price AS catalog_price, count(*) AS lines,
       count(*) FILTER (WHERE abs(p.product_price - c.product_retail_price) > 0.005) AS mismatched,
       min(p.product_price) AS min_price, max(p.product_price) AS max_price
FROM pos_lines p JOIN ({CATALOG_SQL}) c USING (product_id)
WHERE p.product_price IS NOT NULL AND c.product_retail_price IS NOT NULL
GROUP BY ALL HAVING mismatched > 0
"""

FEED_SCHEMA_DRIFT_SQL = """
WITH records AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, payload, msg_time FROM feed_messages
  WHERE payload <> '' AND json_valid(payload)),
fields AS (
  SELECT topic, msg_time, payload, unnest(json_keys(payload)) AS field
  FROM records WHERE json_type(payload) = 'OBJECT'),
typed AS (
  SELECT topic, msg_time, field,
         json_type(json_extract(payload, '/' || replace(replace(field, '~', '~0'), '/', '~1'))) AS kind
  FROM fields),
declared(topic, declared_type, names) AS (VALUES
  ('retail.orders', 'string', ['order_id', 'transaction_date', 'stock_date', 'event_timestamp']),
  ('retail.orders', 'number', ['product_id', 'customer_id', 'store_id', 'quantity', 'unit_price']),
  ('retail.inventory', 'string', ['event_id', 'event_timestamp']),
  ('retail.inventory', 'number', ['store_id', 'product_id', 'stock_level', 'reorder_threshold']),
  ('retail.inventory', 'boolean', ['restock_flag']))
SELECT t.topic, t.field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       any_value(d.declared_type) AS declared_type, count(*) AS records,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM typed t LEFT JOIN declared d ON d.topic = t.topic AND list_contains(d.names, t.field)
GROUP BY 1, 2, 3
"""
