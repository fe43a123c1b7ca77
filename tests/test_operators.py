"""Golden cases for the row-level operators, on small rows built here."""

import datetime

from pyspark.sql import functions as F

from martflow.functions.parsing import event_time, flexible_date, iso_date, us_date
from martflow.functions.schemas import ORDER_SCHEMA, TOPIC_RECORD_SCHEMA
from martflow.operators.cleanse import cleanse_contacts
from martflow.operators.messages import decode_json, encode_json
from martflow.operators.quality import expect_filter, expect_metrics, quarantine
from martflow.operators.sales import (aggregate_fact, flat_rate_profit, line_metrics, partial_sum, pos_channel,
                                      revenue, revenue_sum, sales_by_store, total_sum, union_channels)
from martflow.plans.reports import feed_schema_drift


def test_cleanse_contacts(spark):
    # Rows made up for the test, one for each case of the rule.
    df = spark.createDataFrame([(11, "@", ""), (12, "", " 0 "), (13, None, None), (14, " Q@r\t", "+1"),
                                (15, "q.r", "x")], "customer_id int, email string, phone string")
    got = {r.customer_id: (r.email_clean, r.phone_clean) for r in cleanse_contacts(df).collect()}
    assert got == {11: ("@", ""), 12: ("INVALID", " 0 "), 13: ("INVALID", "UNKNOWN"),
                   14: (" Q@r\t", "+1"), 15: ("INVALID", "x")}


def test_line_metrics_golden_values(spark):
    df = spark.createDataFrame([(4, 2.5, 2.0), (3, 8.0, 2.0), (1, 0.0, 4.0), (0, 9.0, 1.0),
                                (-1, 9.0, 1.0), (None, 1.0, 1.0), (1, 7.0, None)],
                               "quantity int, price double, unit_cost double")
    rows = sorted((r.quantity, r.total_revenue, r.total_cost, r.profit, r.profit_margin_pct)
                  for r in line_metrics(df).collect())
    assert rows == [(1, 0.0, 4.0, -4.0, 0.0), (1, 7.0, None, None, None),
                    (3, 24.0, 6.0, 18.0, 75.0), (4, 10.0, 8.0, 2.0, 20.0)]


def test_flat_rate_profit_and_store_totals(spark):
    df = spark.createDataFrame([("r1", 7, 4, 2.25), ("r2", 7, 2, 8.0), ("r3", 8, 0, 2.25),
                                ("r4", 8, -1, 8.0)],
                               "receipt string, store_id int, quantity int, price double")
    out = flat_rate_profit(df, "price", 0.40)
    got = sorted((r.revenue, round(r.profit, 9)) for r in out.collect())
    assert got == [(9.0, 3.6), (16.0, 6.4)]
    totals = sales_by_store(out.withColumnsRenamed({"revenue": "total_revenue"})).collect()
    assert [(r.store_id, r.gross_revenue, round(r.total_profit, 9)) for r in totals] == [(7, 25.0, 10.0)]


def test_rule_filter_and_metrics(spark):
    # A row passes only a rule that is true: NULL and false both fail.
    visits = spark.createDataFrame(
        [("till", None, "no address"), ("web", 0, None), ("web", 12, "@"), ("phone", 7, "kim at mail")],
        "channel string, quantity int, email string")
    kept = lambda **rules: sorted(r.quantity for r in expect_filter(visits, rules).collect())
    assert kept(sold="quantity > 0") == [7, 12]
    assert kept(reachable="email LIKE '%@%'") == [12]
    assert kept(sold="quantity > 0", known="email IS NOT NULL") == [7, 12]
    q = spark.createDataFrame([(3,), (0,), (None,)], "quantity int")
    report = expect_metrics(q, "transactions", {"valid_quantity": "quantity > 0"}).collect()
    assert [(r.dataset, r.rule, r.passed, r.failed) for r in report] == [
        ("transactions", "valid_quantity", 1, 2)]
    assert q.count() == 3


def test_quarantine_names_failed_rules(spark):
    df = spark.createDataFrame([("A", 1), (None, 0), ("B", None), ("C", 2)],
                               "order_id string, quantity int")
    rules = {"valid_quantity": "quantity > 0", "valid_order_id": "order_id IS NOT NULL"}
    got = {r.order_id: r.failed_rules for r in quarantine(df, rules).collect()}
    assert got == {None: ["valid_order_id", "valid_quantity"], "B": ["valid_quantity"]}


def test_decode_json_is_permissive(spark):
    # Made-up payloads: broken, mistyped and with an unknown field.
    payloads = ['{"order_id": "O1", "quantity": 2, "unit_price": 1.5}',
                '{"order_id": "O2", "quantity": 2',
                '{"order_id": "O3", "quantity": "2", "unit_price": 3}',
                '{"order_id": "O4", "extra": [1, 2]}', '', None, '[1,2]']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    rows = decode_json(df, ORDER_SCHEMA).collect()
    assert (rows[0].order_id, rows[0].quantity, rows[0].unit_price) == ("O1", 2, 1.5)
    assert all(v is None for v in rows[1])
    assert (rows[2].order_id, rows[2].quantity, rows[2].unit_price) == ("O3", None, 3.0)
    assert rows[3].order_id == "O4"
    for payload in ('{"order_id": "O5"} {"order_id": "O6"}', '{"order_id": "O5"}, {}', '{"order_id": "O5"}] x'):
        text_after = spark.createDataFrame([(payload,)], "payload string")
        assert decode_json(text_after, ORDER_SCHEMA).first().order_id is None
    assert all(all(v is None for v in r) for r in rows[4:])


def test_encode_then_decode_round_trip(spark):
    df = spark.createDataFrame([("O1", "2025-01-01", None, 1, 2, 3, 4, 1.25, "2025-01-01 00:00:01"),
                                (None, None, None, None, None, None, None, None, None)], ORDER_SCHEMA)
    enc = encode_json(df, "order_id", ORDER_SCHEMA.fieldNames())
    values = [r.value for r in enc.collect()]
    assert values[1] == "{}"
    back = decode_json(enc, ORDER_SCHEMA, value_col="value")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_date_and_time_parsing(spark):
    texts = ["2024-02-30", "2024-1-2", "junk", "", None, "2024-01-02", "1/2/2024", "12/31/2025",
             "2/30/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.a, r.b, r.c) for r in df.select(iso_date("s").alias("a"), us_date("s").alias("b"),
                                              flexible_date("s").alias("c")).collect()]
    d = datetime.date
    assert got == [(None, None, None)] * 5 + [(d(2024, 1, 2), None, d(2024, 1, 2)),
                                             (None, d(2024, 1, 2), d(2024, 1, 2)),
                                             (None, d(2025, 12, 31), d(2025, 12, 31)),
                                             (None, None, None)]
    ts = spark.createDataFrame([("2025-01-01 02:12:24",), ("2025-01-01T02:12:24.123Z",),
                                ("2025-01-01T02:12:24Z",)], "s string")
    micros = [r[0] for r in ts.select(F.unix_micros(event_time("s"))).collect()]
    assert micros == [1735697544000000, 1735697544123000, None]


def test_missing_price_column_is_zero(spark, recwarn):
    df = spark.createDataFrame([(datetime.date(2025, 1, 1), 1, 2, 3, 4, "T")],
                               "transaction_date date, store_id int, product_id int, "
                               "customer_id int, quantity int, transaction_id string")
    lines = union_channels(pos_channel(df))
    assert [r.unit_price for r in lines.collect()] == [0.0]
    with_null = df.withColumn("product_price", F.lit(None).cast("double"))
    fact = aggregate_fact(union_channels(pos_channel(with_null))).collect()
    assert (fact[0].total_quantity_sold, fact[0].total_revenue, fact[0].transaction_count) == (4, None, 1)


def test_top_k_with_buckets_matches_plain_ranking(spark):
    import random

    from martflow.operators.keyed import pick_per_key, top_k_per_group

    rng = random.Random(9)
    rows = [(g, p, float(rng.randint(0, 50))) for g in range(3) for p in range(300)]
    df = spark.createDataFrame(rows, "g int, p int, revenue double")
    order = [F.desc("revenue"), F.asc("p")]
    plain = {(r.g, r["rank"], r.p) for r in top_k_per_group(df, ["g"], order, 10).collect()}
    bucketed = {(r.g, r["rank"], r.p)
                for r in top_k_per_group(df, ["g"], order, 10, bucket_by="p", buckets=7).collect()}
    want = set()
    for g in range(3):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want |= {(g, i + 1, r[1]) for i, r in enumerate(best)}
    assert plain == bucketed == want
    latest = {r.g: (r.revenue, r.p) for r in pick_per_key(df, ["g"], ["revenue", "p"], []).collect()}
    assert latest == {g: max((r[2], r[1]) for r in rows if r[0] == g) for g in range(3)}


def test_payload_is_parsed_once(spark):
    records = spark.createDataFrame([('{"quantity": 3}',)], "payload string")
    used = decode_json(records, ORDER_SCHEMA).where("quantity > 1 AND store_id IS NULL").select(
        "quantity", "unit_price", "order_id")
    plan = used._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_revenue_sums_hold_every_amount(spark):
    lines = spark.createDataFrame(
        [("big", 1, 1e29), ("big", 1, 5.0), ("tiny", 1, 1e-11), ("tiny", 2, 1e-11), ("none", None, 2.0),
         ("cents", 3, 0.1), ("cents", 1, 0.2), ("cents", 1, None)], "name string, quantity int, unit_price double")
    one_step = {r.name: r.total for r in lines.groupBy("name").agg(revenue_sum().alias("total")).collect()}
    assert one_step == {"big": 1e29, "tiny": 3e-11, "none": None, "cents": 0.5}
    parts = lines.groupBy("name", "quantity").agg(partial_sum(revenue()).alias("part"))
    assert one_step == {r.name: r.total for r in parts.groupBy("name").agg(
        total_sum(F.col("part")).alias("total")).collect()}


def test_fields_of_messages_by_json_type(spark, tmp_path):
    # Made-up messages with a repeated, an escaped and an undeclared field, and text after an object.
    payloads = ['{"quantity": 1, "quantity": 2, "a\\u0062": null}', '{"quantity": "1", "x": {"y": 1}, "z": [1]}',
                '{"quantity": 1} {}', '{"quantity": 1', None, "", "[1]", ' {"quantity": 2.5, "ok": true} ']
    rows = [("k", p, "retail.orders", 0, i, datetime.datetime(2025, 1, 1 + i)) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows + rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/feed_messages.parquet")
    found = {(r.field, r.json_type): (r.declared_type, r.records, r.first_seen.day, r.last_seen.day)
             for r in feed_schema_drift(spark, str(tmp_path)).collect()}
    assert found == {("quantity", "number"): ("number", 2, 1, 8), ("quantity", "string"): ("number", 1, 2, 2),
                     ("ab", "null"): (None, 1, 1, 1), ("x", "object"): (None, 1, 2, 2),
                     ("z", "array"): (None, 1, 2, 2), ("ok", "boolean"): (None, 1, 8, 8)}
