"""Customer history by key partitions, and erasure that lasts."""

import os

import pytest
from pyspark.sql import functions as F

from martflow.functions.schemas import CUSTOMER_PERSONAL
from martflow.plans.customers_sql import ERASED_CUSTOMERS_SQL
from martflow.sinks.audit import RunAudit
from martflow.streaming.customers import CustomerTables
from martflow.testing import compare, duckdb_rows, spark_rows


def files(folder):
    """Data files below a folder with the time they were written."""
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture
def loads(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/customer_loads.parquet")


def test_a_snapshot_of_one_customer_rewrites_one_partition(spark, loads, tmp_path):
    tables = CustomerTables(spark, str(tmp_path), parts=8)
    tables.load(loads)
    before = files(f"{tmp_path}/history")
    last = loads.agg(F.max("_ingested_at")).first()[0]
    one = loads.where(F.col("_ingested_at") == F.lit(last)).limit(1).withColumns(
        {"_ingested_at": F.lit(last) + F.expr("INTERVAL 1 DAY"), "occupation": F.lit("baker")})
    tables.load(one)
    after = files(f"{tmp_path}/history")
    kept = {os.path.dirname(f) for f in before if before[f] == after.get(f)}
    assert len(kept) == len({os.path.dirname(f) for f in before}) - 1
    customer = one.first().customer_id
    assert tables.table("dimension").where(F.col("customer_id") == customer).first().occupation == "baker"


def test_erased_data_is_gone_and_stays_away(spark, odd_duck, loads, tmp_path):
    root = f"{tmp_path}/customers"
    tables = CustomerTables(spark, root, parts=4)
    tables.load(loads)
    asked = tables.table("dimension").where("phone IS NULL")
    ids = [r.customer_id for r in asked.collect()]
    known = {v for r in loads.where(F.col("customer_id").isin(ids)).select("email", "customer_address").collect()
             for v in r if v}
    rows = tables.erase(asked, RunAudit(spark, "erasure", f"{tmp_path}/audit"))
    assert ids and rows == loads.where(F.col("customer_id").isin(ids)).count()
    want = duckdb_rows(odd_duck, ERASED_CUSTOMERS_SQL)
    assert compare(spark_rows(tables.table("history")), want) is None

    tables.erase(spark.createDataFrame([(i,) for i in ids], "customer_id bigint"))
    first = loads.agg(F.min("_ingested_at")).first()[0]
    tables.load(loads.where(F.col("_ingested_at") == F.lit(first)))
    assert compare(spark_rows(tables.table("history")), want) is None
    for name in ("snapshot", "changes", "history", "dimension"):
        stored = tables.table(name).where(F.col("customer_id").isin(ids))
        assert stored.where(" OR ".join(f"{c} IS NOT NULL" for c in CUSTOMER_PERSONAL)).count() == 0
    others = {r.email for r in loads.where(~F.col("customer_id").isin(ids)).collect()}
    text = b"".join(open(f, "rb").read() for f in files(str(tmp_path)))
    assert not [v for v in known - others if len(v) > 12 and v.encode() in text]


def test_nothing_asked_changes_nothing(spark, loads, tmp_path):
    tables = CustomerTables(spark, str(tmp_path), parts=4)
    tables.load(loads)
    before = files(f"{tmp_path}/changes")
    assert tables.erase(spark.createDataFrame([], "customer_id bigint")) == 0
    assert files(f"{tmp_path}/changes") == before
