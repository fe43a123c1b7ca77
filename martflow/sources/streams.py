"""Incremental sources: file folders, single files followed as tables, and topics.

Offline, a topic is a folder (or file) of records with the broker's columns
(``msg_key, payload, topic, msg_partition, msg_offset, msg_time``); with
``fmt="kafka"`` the same columns come from a live subscription read from the
earliest offset. Either way the checkpoint of the consuming query remembers
what was read, so each run only sees new input.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.functions.schemas import TOPIC_RECORD_SCHEMA
from martflow.sinks.tables import read_if_exists


# Longer than the time since the first dates that files can have.
ANY_AGE = "100000d"


def _follow(path: str) -> tuple[str, str | None]:
    """A load path and base path that make the file source follow ``path``.

    A folder is followed as is. A single file is followed through a one-file
    glob pattern, with its folder as base path.
    """
    if path.endswith(".parquet") and not os.path.isdir(path.replace("file:", "")):
        folder, name = path.rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]", folder
    return path, None


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                options: dict[str, str] | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """Stream the rows of files under ``path`` (or of the single file ``path``).

    Files are taken oldest first; see :func:`csv_stream` for ``max_file_age``.
    """
    load, base = _follow(path) if fmt == "parquet" else (path, None)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", max_file_age)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(load)


def table_stream(spark: SparkSession, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows that are appended to the catalog table ``name``, those it has included."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(name)


def topic_stream(spark: SparkSession, topic: str, path: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic, from the earliest available position."""
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", topic)
               .option("startingOffsets", "earliest").options(**(options or {})).load())
        return raw.select(F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("payload"), "topic",
                          F.col("partition").alias("msg_partition"),
                          F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"))
    records = file_stream(spark, path, TOPIC_RECORD_SCHEMA, fmt, max_files_per_trigger, options)
    return records.filter(F.col("topic") == topic)


def relative_file(root: str) -> Column:
    """The landed file's path below ``root`` (the whole path when it is not below it)."""
    marker = root.rstrip("/").replace("file:", "") + "/"
    path = F.col("_metadata.file_path")
    pos = F.instr(path, F.lit(marker))
    return F.when(pos > 0, F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, "
                                  f"'{marker}') + {len(marker)})")).otherwise(path)


def remembered_schema(spark: SparkSession, store: str, folder: str,
                      declared: StructType | None = None) -> StructType:
    """The schema of a landing folder, fixed at its first run and reused after.

    The first run takes ``declared`` or, without one, the header of the files
    already there (all columns as text). The schema is kept as JSON in
    ``store`` beside the checkpoint, so later files are read the same way.
    """
    kept = read_if_exists(spark, store, "text")
    if kept is not None:
        text = kept.first()
        if text is not None:
            return StructType.fromJson(json.loads(text[0]))
    schema = declared or spark.read.option("header", True).option("recursiveFileLookup", True) \
        .csv(folder).schema
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(store)
    return schema


def csv_stream(spark: SparkSession, folder: str, schema: StructType, root: str | None = None,
               landed_at: str = "file_time", max_files_per_trigger: int | None = None,
               multiline: bool = False, max_file_age: str = ANY_AGE) -> DataFrame:
    """Stream headed CSV files of a folder tree with file lineage.

    Headers must name the schema's columns in order: a file whose header
    differs fails the query instead of binding values to the wrong columns.
    An unquoted empty field is NULL while a quoted empty field (``""``) stays
    an empty string: the reader's NULL marker is set to a character that never
    occurs in text, so only truly empty fields become NULL.
    ``_source_file`` is the file path below ``root``; ``_ingested_at`` is the
    file's modification time (its arrival) or, with ``landed_at="now"``, the
    time of the micro-batch.

    The file source skips files older than the newest file it has seen minus
    ``max_file_age``; the default is longer than any file's age, so none is
    skipped, at the cost of remembering all file names.
    """
    reader = (spark.readStream.schema(schema).option("header", True)
              .option("enforceSchema", False).option("recursiveFileLookup", True)
              .option("escape", '"').option("nullValue", "\u0000")
              .option("multiLine", multiline).option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(folder)
    arrived = (F.col("_metadata.file_modification_time") if landed_at == "file_time"
               else F.current_timestamp())
    return rows.select(*schema.fieldNames(),
                       relative_file(root or folder).alias("_source_file"),
                       arrived.alias("_ingested_at"))
