"""Episodes of low stock do not depend on how and in which order records arrive."""

import datetime
import json

import pytest

from martflow.functions.schemas import TOPIC_RECORD_SCHEMA
from martflow.plans.inventory_sql import LOW_STOCK_EPISODES_SQL
from martflow.sources.streams import topic_stream
from martflow.streaming.shortages import ShortageJob
from martflow.testing import compare, duckdb_rows, spark_rows

START = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)


def record(offset, minute, stock, threshold=10, product=1, **other):
    """A feed record, made up for the test, of an event ``minute`` minutes after the start."""
    event = {"event_id": str(offset), "store_id": 7, "product_id": product, "stock_level": stock,
             "reorder_threshold": threshold,
             "event_timestamp": (START + datetime.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S"),
             **other}
    return (str(product), json.dumps(event), "retail.inventory", 0, offset,
            START + datetime.timedelta(days=100, seconds=offset))


# Low at minutes 10 to 30; a late event splits the run, another joins two, a third ends one.
RECORDS = [record(1, 0, 50), record(2, 10, 5), record(3, 30, -2), record(4, 40, 20), record(5, 2000, 3),
           record(6, 20, 11), record(7, 40, 9), record(8, 3000, 10), record(9, 10, 4, product=2),
           record(10, 10, 40, product=2), record(11, 5, None), record(12, 6, 1, store_id=None)]
EPISODES = [(1, 10, 20, 1, 5), (1, 30, 3000, 3, -2)]


@pytest.mark.parametrize("batches", [[RECORDS], [RECORDS[i:i + 1] for i in (4, 0, 8, 6, 2, 9, 3, 1, 5, 7, 10, 11)],
                                     [RECORDS[:7], RECORDS[5:], RECORDS[:3]]])
def test_any_split_gives_the_same_episodes(spark, tmp_path, batches):
    job = ShortageJob(spark, f"{tmp_path}/job", parts=3)
    assert job.read().count() == 0
    for rows in batches if len(batches) < 6 else [sum(batches[:6], []), *batches[6:8], sum(batches[8:], [])]:
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        assert job.run(topic_stream(spark, "retail.inventory", f"{tmp_path}/feed"), 120, until_idle=True)
    minute = lambda time: time and int((time.timestamp() - START.timestamp()) / 60)
    assert sorted((r.product_id, minute(r.started_at), minute(r.ended_at), r.events, r.lowest_stock)
                  for r in job.read().collect()) == EPISODES


def test_a_wait_that_ends_early_is_reported(spark, tmp_path):
    spark.createDataFrame(RECORDS, TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/feed")
    job = ShortageJob(spark, f"{tmp_path}/job", parts=3)
    records = topic_stream(spark, "retail.inventory", f"{tmp_path}/feed")
    assert not job.run(records, wait_seconds=0)
    assert job.run(records, wait_seconds=120, until_idle=True)
    assert job.read().count() == len(EPISODES)


def test_episodes_match_sql(spark, odd_dir, odd_duck, tmp_path):
    job = ShortageJob(spark, f"{tmp_path}/job")
    assert job.run(topic_stream(spark, "retail.inventory", f"{odd_dir}/feed_messages.parquet"), 300, True)
    assert compare(spark_rows(job.read()), duckdb_rows(odd_duck, LOW_STOCK_EPISODES_SQL)) is None
