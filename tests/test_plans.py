"""Physical plan shape: scans are pruned and filtered, no Python evaluation in the hot path."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from martflow.operators import keyed
from martflow.plans import baskets, layers, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_sales_plan(spark, small_dir):
    plan = _plan(layers.fact_sales(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,retail.orders)]" in plan
    # Only the columns the fact needs are read from the POS table.
    assert "ReadSchema: struct<transaction_date:string,store_id:bigint,product_id:bigint," \
           "quantity:int,product_price:double>" in plan
    # Partial aggregation before the shuffle on the fact grain.
    assert plan.count("HashAggregate") >= 2


def test_report_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.late_file_report(spark, small_dir))
    assert "ReadSchema: struct<transaction_date:string,_source_file:string,_ingested_at:timestamp>" in plan


def test_record_dedup_is_a_hash_aggregate(spark, small_dir):
    plan = _plan(layers.silver_orders(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan


@pytest.fixture
def many_lines(spark, tmp_path, monkeypatch):
    """2000 receipts of two lines, each landed in two files, with 100 rows for a task."""
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    spark.range(8000).selectExpr(
        "concat('T', id div 4) as transaction_id", "cast(id % 2 as int) as line_no", "id div 4 % 7 as store_id",
        "id % 2 as product_id", "1 as quantity", "2.0D as product_price",
        "concat('file', id div 2 % 2) as _source_file", "timestamp_seconds(id) as _ingested_at",
    ).write.parquet(str(tmp_path / "pos_lines.parquet"))
    return str(tmp_path)


def _most_rows_in_a_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_repeated_lines_are_counted_in_small_partitions(spark, many_lines):
    found = reports.duplicate_line_report(spark, many_lines)
    assert found.where("copies = 2 and files = 2").count() == found.count() == 4000
    assert _most_rows_in_a_partition(found) < 150


def test_lines_and_baskets_are_grouped_in_small_partitions(spark, many_lines):
    lines = layers.dedup_pos_lines(spark, many_lines)
    assert lines.where("_source_file = 'file0'").count() == lines.count() == 4000
    assert _most_rows_in_a_partition(lines) < 150
    items = baskets.basket_items(spark, many_lines)
    assert items.where("size(items) = 2").count() == items.count() == 2000
    assert _most_rows_in_a_partition(items) < 75
