"""Reference SQL (DuckDB dialect) for the silver and gold layers.

Each constant states, over the landed tables registered as views under their
own names, what the plan of the same name returns. Tests run both and compare.
Shared fragments are composed into the full statements below.
"""

# Text -> value rules, as DuckDB expressions over a column placeholder {c}.
ISO_DATE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
US_DATE = ("CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
           "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")
EVENT_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
              "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
              "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
              "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') END")


def iso_date(c: str) -> str:
    return ISO_DATE.format(c=c)


def us_date(c: str) -> str:
    return US_DATE.format(c=c)


def flexible_date(c: str) -> str:
    return f"coalesce({iso_date(c)}, {us_date(c)})"


def event_time(c: str) -> str:
    return EVENT_TIME.format(c=c)


def _text(f: str) -> str:
    return f"CASE WHEN json_type(jp, '$.{f}') <> 'NULL' THEN jp->>'$.{f}' END AS {f}"


def _integer(f: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(jp, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(jp->>'$.{f}' AS {sql_type}) END AS {f}")


def _double(f: str) -> str:
    return (f"CASE WHEN json_type(jp, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(jp->>'$.{f}' AS DOUBLE) END AS {f}")


def _boolean(f: str) -> str:
    return f"CASE WHEN json_type(jp, '$.{f}') = 'BOOLEAN' THEN CAST(jp->>'$.{f}' AS BOOLEAN) END AS {f}"


# Distinct records of one topic, with the payload kept only when it is a JSON object.
TOPIC_RECORDS = """
SELECT *, CASE WHEN payload <> '' AND json_valid(payload) THEN
          CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS jp
FROM (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM feed_messages
      WHERE topic = '{topic}')
"""

ORDER_RECORDS_WITH_TIME_SQL = f"""
SELECT {_text('order_id')}, {_text('transaction_date')}, {_text('stock_date')},
       {_integer('product_id', 'BIGINT')}, {_integer('customer_id', 'BIGINT')},
       {_integer('store_id', 'BIGINT')}, {_integer('quantity', 'INTEGER')},
       {_double('unit_price')}, {_text('event_timestamp')}, msg_partition, msg_offset, msg_time
FROM ({TOPIC_RECORDS.format(topic='retail.orders')})
"""

INVENTORY_RECORDS_WITH_TIME_SQL = f"""
SELECT {_text('event_id')}, {_integer('store_id', 'BIGINT')}, {_integer('product_id', 'BIGINT')},
       {_integer('stock_level', 'INTEGER')}, {_integer('reorder_threshold', 'INTEGER')},
       {_boolean('restock_flag')}, {_text('event_timestamp')}, msg_partition, msg_offset, msg_time
FROM ({TOPIC_RECORDS.format(topic='retail.inventory')})
"""

SILVER_ORDERS_SQL = f"""
SELECT order_id, {iso_date('transaction_date')} AS transaction_date,
       {iso_date('stock_date')} AS stock_date, product_id, customer_id, store_id, quantity,
       unit_price, {event_time('event_timestamp')} AS event_timestamp, msg_partition, msg_offset
FROM ({ORDER_RECORDS_WITH_TIME_SQL})
"""

SILVER_ORDERS_WITH_TIME_SQL = f"""
SELECT order_id, {iso_date('transaction_date')} AS transaction_date,
       {iso_date('stock_date')} AS stock_date, product_id, customer_id, store_id, quantity,
       unit_price, {event_time('event_timestamp')} AS event_timestamp, msg_partition, msg_offset,
       msg_time
FROM ({ORDER_RECORDS_WITH_TIME_SQL})
"""

SILVER_INVENTORY_SQL = f"""
SELECT event_id, store_id, product_id, stock_level, reorder_threshold, restock_flag,
       {event_time('event_timestamp')} AS event_timestamp, msg_partition, msg_offset
FROM ({INVENTORY_RECORDS_WITH_TIME_SQL})
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT transaction_id, line_no, {flexible_date('transaction_date')} AS transaction_date,
       {flexible_date('stock_date')} AS stock_date, customer_id, store_id, product_id,
       quantity, product_price
FROM pos_lines
"""

SILVER_PRODUCTS_SQL = """
SELECT _id, product_id, product_brand, product_name, product_sku, product_retail_price,
       product_cost, product_weight, recyclable, low_fat
FROM product_docs WHERE _ingested_at = (SELECT max(_ingested_at) FROM product_docs)
"""

SILVER_STORES_SQL = """
SELECT store_id, store_name, store_region, country, store_city, store_type, total_sqft,
       first_opened_date
FROM store_master
"""

SILVER_CALENDAR_SQL = f"SELECT date AS date_text, {us_date('date')} AS date FROM calendar_days"

CUSTOMER_VALUE_COLUMNS = (
    "_id, customer_id, customer_acct_num, first_name, last_name, customer_address, customer_city, "
    "customer_state_province, customer_postal_code, customer_country, birthdate, marital_status, "
    "yearly_income, gender, total_children, num_children_at_home, education, acct_open_date, "
    "member_card, occupation, homeowner, email, phone")

_TRACKED = [c.strip() for c in CUSTOMER_VALUE_COLUMNS.split(",") if c.strip() != "customer_id"]
_CHANGED = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)

CUSTOMERS_SCD2_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, _ingested_at
                               ORDER BY {CUSTOMER_VALUE_COLUMNS.replace('customer_id, ', '')}) AS rn
  FROM customer_loads),
tied AS (SELECT * FROM ranked WHERE rn = 1),
flagged AS (
  SELECT *, (row_number() OVER w = 1) OR {_CHANGED} AS opens
  FROM tied WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at))
SELECT {CUSTOMER_VALUE_COLUMNS}, _ingested_at AS __START_AT,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS __END_AT
FROM flagged WHERE opens
"""

DIM_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMERS_SCD2_SQL}) WHERE __END_AT IS NULL"

SALES_LINES_SQL = f"""
SELECT 'pos' AS channel, transaction_date AS sales_date, store_id, product_id, customer_id,
       quantity, product_price AS unit_price, quantity * product_price AS revenue,
       transaction_id, CAST(NULL AS INTEGER) AS msg_partition, CAST(NULL AS BIGINT) AS msg_offset
FROM ({SILVER_TRANSACTIONS_SQL})
UNION ALL
SELECT 'order', transaction_date, store_id, product_id, customer_id, quantity, unit_price,
       quantity * unit_price, NULL, msg_partition, msg_offset
FROM ({SILVER_ORDERS_SQL})
"""

FACT_SALES_SQL = f"""
SELECT sales_date AS transaction_date, store_id, product_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       sum(quantity * unit_price) AS total_revenue, count(*) AS transaction_count
FROM ({SALES_LINES_SQL})
GROUP BY ALL
"""

DEDUP_POS_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no
                               ORDER BY _ingested_at, _source_file) AS rn
  FROM pos_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM pos_lines WHERE transaction_id IS NULL OR line_no IS NULL
"""

DEDUP_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn, msg_time) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY msg_time, msg_partition, msg_offset) AS rn
  FROM ({SILVER_ORDERS_WITH_TIME_SQL}) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""
