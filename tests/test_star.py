"""The star schema and tables by catalog name."""

import pytest
from pyspark.sql import functions as F

from martflow.plans.layers import fact_sales
from martflow.session import run_dir
from martflow.sinks.audit import RunAudit
from martflow.sinks.tables import drain, register, save_table
from martflow.sources.streams import table_stream
from martflow.streaming.star import StarSchema


@pytest.fixture
def landed(spark, odd_dir):
    """The odd landed tables in a database of their own."""
    database = f"odd_{run_dir(spark, 'test').rsplit('/', 1)[1]}"
    for name in ("pos_lines", "feed_messages", "customer_loads", "product_docs", "store_master"):
        register(spark, database, name, f"{odd_dir}/{name}.parquet")
    return database


def test_star_keeps_every_line_and_knows_every_key(spark, odd_dir, landed, tmp_path):
    star = StarSchema(spark, landed, f"{landed}_star")
    for _ in range(2):
        lines = star.refresh(RunAudit(spark, "star", f"{tmp_path}/audit"))
    assert star.missing_keys() == {"dim_product": 0, "dim_store": 0, "dim_customer": 0}
    got = star.table("fact_sales_lines").agg(F.count("*"), F.sum("quantity"), F.sum("revenue")).first()
    want = fact_sales(spark, odd_dir).agg(F.sum("transaction_count"), F.sum("total_quantity_sold"),
                                          F.sum("total_revenue")).first()
    assert lines == got[0] and tuple(got)[:2] == tuple(want)[:2] and got[2] == pytest.approx(want[2])
    for name, key in (("dim_product", "product_key"), ("dim_store", "store_key")):
        dimension = star.table(name)
        assert dimension.count() == dimension.select(key).distinct().count()
        assert dimension.where(F.col(key) == -1).count() == 1
    assert [r.records_processed for r in spark.read.parquet(f"{tmp_path}/audit").where(
        "status = 'SUCCESS'").collect()] == [lines] * 2


def test_tables_of_others_stay(spark, landed):
    other = spark.range(3)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {landed}_star")
    other.write.saveAsTable(f"{landed}_star.dim_product")
    with pytest.raises(ValueError):
        StarSchema(spark, landed, f"{landed}_star").refresh()
    assert spark.table(f"{landed}_star.dim_product").count() == 3


def test_rows_appended_to_a_table_are_streamed_once(spark, landed, tmp_path):
    name = save_table(spark.range(5), landed, "numbers")
    target, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for total in (5, 5, 9):
        if total == 9:
            spark.range(4).write.mode("append").format("parquet").saveAsTable(name)
        drain(table_stream(spark, name), target, checkpoint).awaitTermination()
        assert spark.read.parquet(target).count() == total
