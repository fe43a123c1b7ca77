"""Table writes that stay correct across retries, restarts and lost executors."""

from __future__ import annotations

import re
import time
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def drain(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
          partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start an append of everything available now into a file table; the query
    stops by itself once the backlog is written. The sink's own log makes the
    append exactly-once across restarts, and the checkpoint remembers the input
    already consumed, so a rerun with nothing new adds nothing."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def drain_batches(stream: DataFrame, handler, checkpoint: str,
                  query_name: str | None = None) -> StreamingQuery:
    """Start an available-now query that hands every micro-batch to ``handler``.

    ``handler(batch_df, batch_id)`` must be idempotent per ``batch_id``: a
    batch re-run after a failure gets the same id and the same rows.
    """
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def follow(stream: DataFrame, handler, checkpoint: str, wait_seconds: float,
           until_idle: bool = False, poll_seconds: float = 0.2) -> bool:
    """Hand micro-batches to ``handler`` as input keeps arriving, until the wait ends.

    The query is then stopped; a later call resumes it, and a batch that was cut off comes
    again under its id, so ``handler`` must be idempotent per ``batch_id``. Returns whether
    all input that had arrived was handled: a wait that ended early gives False. With
    ``until_idle`` the wait also ends once there is no more input.
    """
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    deadline = time.monotonic() + wait_seconds
    idle = False
    try:
        while time.monotonic() < deadline and not (idle and until_idle):
            query.awaitTermination(poll_seconds)
            if not query.isActive:
                raise query.exception() or RuntimeError("the stream ended by itself")
            status = query.status
            idle = (status["message"].startswith("Waiting for data") and not status["isDataAvailable"]
                    and not status["isTriggerActive"])
        return idle
    finally:
        query.stop()


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5,
              timeout_seconds: float | None = None) -> None:
    """Wait for every query; on the first failure stop the rest and raise it.

    Queries still running when ``timeout_seconds`` ends are stopped, and a
    ``TimeoutError`` says so: what they wrote so far is not all there is.
    """
    waited = 0.0
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            if not any(q.isActive for q in queries):
                return
            if timeout_seconds is not None and waited >= timeout_seconds:
                raise TimeoutError(f"queries still had input after {timeout_seconds} s")
            for q in queries:
                if q.isActive:
                    q.awaitTermination(poll_seconds)
                    waited += poll_seconds
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
              dynamic: bool = False) -> None:
    """Replace a table's rows and schema (or, with ``dynamic``, only the written partitions)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


# Table property that marks the tables registered here.
REGISTERED = "martflow.registered"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _is_ours(spark: SparkSession, database: str, table: str) -> bool | None:
    """Whether this library made the table; None if there is none of that name."""
    if not (_NAME.match(database) and _NAME.match(table)):
        raise ValueError(f"bad table name {database}.{table}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {database}.{table}").collect()
    return REGISTERED in {row["key"] for row in properties}


def _mark(spark: SparkSession, name: str, comment: str | None) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{REGISTERED}' = 'true')")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")


def register(spark: SparkSession, database: str, table: str, path: str,
             comment: str | None = None, schema=None) -> str:
    """Register a file table in the session catalog under ``database.table``,
    pointing at ``path``, with an optional table comment. Returns the name.

    Only a table registered here before is replaced, which leaves its files alone. Any
    other table of that name stays as it is, and a warning says so.
    """
    name, ours = f"{database}.{table}", _is_ours(spark, database, table)
    if ours is False:
        warnings.warn(f"{name} exists and is not a table of this library; it stays as it is")
        return name
    if ours:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", description=comment,
                              schema=schema)
    _mark(spark, name, comment)
    return name


def save_table(df: DataFrame, database: str, table: str, comment: str | None = None) -> str:
    """Replace rows and schema of the catalog table ``database.table``. Returns the name.

    A table of that name which this library did not make is an error and stays as it is.
    """
    name = f"{database}.{table}"
    if _is_ours(df.sparkSession, database, table) is False:
        raise ValueError(f"{name} exists and is not a table of this library")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    _mark(df.sparkSession, name, comment)
    return name


# Partition column of tables that are split by their keys.
PART = "_part"


def with_part(df: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Add the partition that the keys of a row belong to, one of ``parts``."""
    return df.withColumn(PART, F.pmod(F.hash(*keys), F.lit(parts)))


def parts_of(df: DataFrame) -> list[int]:
    """The partitions that hold rows of ``df``: at most as many as the table has."""
    return [row[0] for row in df.select(PART).distinct().collect()]


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for and leave the files of others alone.

    Rows are dealt by the first partition column; adaptive execution gives a large partition
    to several tasks and several small ones to one.
    """
    overwrite(df.hint("rebalance", F.col(partition_by[0])), path, partition_by, dynamic=True)
