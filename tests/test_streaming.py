"""Incremental jobs: reruns add nothing, new input lands once, state equals a batch rebuild."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from martflow.functions.schemas import ORDER_SCHEMA, POS_SCHEMA, TOPIC_RECORD_SCHEMA
from martflow.plans.inventory import latest_stock
from martflow.plans.layers import silver_inventory
from martflow.sinks.audit import RunAudit
from martflow.streaming.landing import TopicLanding, land_csv_folder, land_topics
from martflow.streaming.medallion import Bronze, MedallionRefresh
from martflow.streaming.state import STOCK_KEYS, read_state, run_inventory_state
from martflow.sources.streams import topic_stream
from martflow.testing import compare, spark_rows

HEADER = ",".join(POS_SCHEMA.fieldNames())


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


def test_csv_landing_is_incremental(spark, tmp_path):
    land, target, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up POS lines for the test, with an empty string, NULLs and a US date.
    rows = ['"T1",1,"2025-01-01","",1,1,1,2,1.5', '"T1",2,,"x",,1,2,,', '"T2",1,"1/2/2025","",3,1,3,1,2.0']
    _write(f"{land}/2025-01/a.csv", HEADER + "\n" + "\n".join(rows) + "\n", 1735700000)
    audit_path = str(tmp_path / "audit")
    assert land_csv_folder(spark, land, target, ck, POS_SCHEMA, audit=RunAudit(spark, "j", audit_path)) == 3
    assert land_csv_folder(spark, land, target, ck, POS_SCHEMA, audit=RunAudit(spark, "j", audit_path)) == 0
    _write(f"{land}/2025-02/b.csv", HEADER + '\n"T3",1,"2025-02-01","2025-02-01",4,2,5,1,1.0\n',
           1735800000)
    assert land_csv_folder(spark, land, target, ck, POS_SCHEMA) == 1
    out = spark.read.parquet(target)
    assert out.count() == 4
    row = out.filter("transaction_id = 'T1' AND line_no = 2").first()
    assert (row.transaction_date, row.stock_date, row.customer_id, row.quantity) == (None, "x", None, None)
    first = out.filter("transaction_id = 'T1' AND line_no = 1").first()
    assert first.stock_date == ""
    assert first._source_file == "2025-01/a.csv"
    assert first._ingested_at == datetime.datetime.fromtimestamp(1735700000)
    statuses = sorted((r.status, r.records_processed) for r in spark.read.parquet(audit_path).collect())
    assert statuses == [("STARTED", 0), ("STARTED", 0), ("SUCCESS", 0), ("SUCCESS", 3)]


def test_quoted_line_breaks_stay_in_their_row(spark, tmp_path):
    # A made-up line whose receipt number holds a line break, a comma and quotes.
    _write(f"{tmp_path}/in/a.csv", HEADER + '\n"T\n1, ""x""",1,"2025-01-01","",1,1,1,2,1.5\n')
    assert land_csv_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", POS_SCHEMA) == 1
    row = spark.read.parquet(f"{tmp_path}/out").first()
    assert (row.transaction_id, row.line_no, row.product_price) == ('T\n1, "x"', 1, 1.5)


def test_csv_landing_rejects_reordered_header(spark, tmp_path):
    land = str(tmp_path / "in")
    names = POS_SCHEMA.fieldNames()
    _write(f"{land}/a.csv", ",".join([names[1], names[0]] + names[2:]) + "\n1,T1,,,,,,,\n")
    audit_path = str(tmp_path / "audit")
    with pytest.raises(Exception):
        land_csv_folder(spark, land, str(tmp_path / "out"), str(tmp_path / "ck"), POS_SCHEMA,
                        audit=RunAudit(spark, "j", audit_path))
    rows = spark.read.parquet(audit_path).collect()
    assert sorted(r.status for r in rows) == ["FAILED", "STARTED"]
    assert [r.error_message for r in rows if r.status == "FAILED"][0]


def _records(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_topic_landing_lands_each_record_once(spark, tmp_path):
    t = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up feed records: a redelivered copy, a broken payload, another topic.
    rows = [("O1", '{"order_id":"O1","quantity":1}', "retail.orders", 0, 0, t),
            ("O1", '{"order_id":"O1","quantity":1}', "retail.orders", 0, 0, t),
            (None, '{"order_id":', "retail.orders", 0, 1, t),
            ("5", '{"event_id":"E"}', "retail.inventory", 0, 0, t)]
    feed = str(tmp_path / "feed")
    _records(spark, rows).coalesce(1).write.parquet(feed)
    landing = TopicLanding("retail.orders", ORDER_SCHEMA, str(tmp_path / "orders"), str(tmp_path / "ck"))
    assert land_topics(spark, [landing], feed) == {"retail.orders": 2}
    assert land_topics(spark, [landing], feed) == {"retail.orders": 0}
    more = [("O2", '{"order_id":"O2","quantity":"2"}', "retail.orders", 0, 2, t),
            ("O1", '{"order_id":"O1","quantity":1}', "retail.orders", 0, 0, t)]
    _records(spark, more).coalesce(1).write.mode("append").parquet(feed)
    assert land_topics(spark, [landing], feed) == {"retail.orders": 1}
    out = {(r.msg_offset, r.order_id, r.quantity, r._source)
           for r in spark.read.parquet(landing.target).collect()}
    assert out == {(0, "O1", 1, "kafka_retail.orders"), (1, None, None, "kafka_retail.orders"),
                   (2, "O2", None, "kafka_retail.orders")}


def test_inventory_state_equals_batch_over_many_batches(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/feed_messages.parquet")
    folder = str(tmp_path / "feed")
    lo, hi = feed.agg(F.min("msg_time"), F.max("msg_time")).first()
    step = (hi - lo) / 4
    for i in range(4):
        part = feed.filter(F.col("msg_time") >= lo + step * i)
        if i < 3:
            part = part.filter(F.col("msg_time") < lo + step * (i + 1))
        part.coalesce(1).write.mode("append").parquet(folder)
        if i in (1, 3):
            stream = topic_stream(spark, "retail.inventory", folder, max_files_per_trigger=1)
            run_inventory_state(stream, str(tmp_path / "state"), str(tmp_path / "ck")).awaitTermination()
    got = spark_rows(read_state(spark, str(tmp_path / "state"), STOCK_KEYS))
    want = spark_rows(latest_stock(silver_inventory(spark, small_dir,
                                                    keep=["msg_time", "msg_partition", "msg_offset"])))
    assert compare(got, want) is None


def test_two_refreshes_equal_one(spark, small_dir, tmp_path):
    names = ["pos_lines", "feed_messages", "customer_loads", "product_docs", "store_master",
             "calendar_days"]
    time_col = {"feed_messages": "msg_time"}
    split = tmp_path / "split"
    for n in names:
        df = spark.read.parquet(f"{small_dir}/{n}.parquet")
        col = time_col.get(n, "_ingested_at")
        cut = df.agg(F.percentile_approx(col, 0.5)).first()[0]
        df.filter(F.col(col) < cut).coalesce(1).write.parquet(str(split / n))
    bronze = Bronze(*[str(split / n) for n in names])
    job = MedallionRefresh(spark, bronze, str(tmp_path / "twice"))
    job.refresh()
    for n in names:
        df = spark.read.parquet(f"{small_dir}/{n}.parquet")
        col = time_col.get(n, "_ingested_at")
        cut = df.agg(F.percentile_approx(col, 0.5)).first()[0]
        df.filter(F.col(col) >= cut).coalesce(1).write.mode("append").parquet(str(split / n))
    twice = {r.table_name: r.row_count for r in job.refresh().collect()}
    once_job = MedallionRefresh(spark, bronze, str(tmp_path / "once"))
    once = {r.table_name: r.row_count for r in once_job.refresh().collect()}
    assert twice == once
    for table in ("fact_sales", "customers_scd2", "silver_orders"):
        assert compare(spark_rows(job.table(table)), spark_rows(once_job.table(table))) is None
    direct = spark.read.parquet(f"{small_dir}/pos_lines.parquet").count()
    assert once["silver_transactions"] == direct


def test_refresh_rule_counts_equal_batch_report(spark, small_dir, tmp_path):
    from martflow.plans.reports import expect_metrics_report

    job = MedallionRefresh(spark, Bronze.under(small_dir), str(tmp_path / "refresh"))
    counts = {r.table_name: r.row_count for r in job.refresh().collect()}
    assert counts["fact_sales"] == job.table("fact_sales").count()
    got = {(r.dataset, r.rule): (r.passed, r.failed) for r in job.rule_report().collect()}
    want = {(r.dataset, r.rule): (r.passed, r.failed)
            for r in expect_metrics_report(spark, small_dir).collect() if r.dataset != "customers"}
    assert got == want
    by_batch = job.batch_rule_counts()
    sizes = by_batch.groupBy("dataset", "batch_id").agg(F.count_distinct(F.expr("passed + failed")).alias("n"))
    assert sizes.where("n > 1").isEmpty()
    before = sorted(map(tuple, by_batch.collect()))
    job.refresh_streams()
    assert sorted(map(tuple, job.batch_rule_counts().collect())) == before
    comments = {t.name: t.description for t in spark.catalog.listTables("gold")}
    assert comments["fact_sales"]
