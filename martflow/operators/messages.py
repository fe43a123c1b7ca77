"""Topic records: de-duplication, raw envelopes and JSON decoding/encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

RECORD_ID = ["topic", "msg_partition", "msg_offset"]


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered record counts once.

    A record at one position is the same record whenever it is delivered, so
    copies are equal in every column; the distinct runs over the position and
    the ``columns`` the caller needs (default: all). It is a hash aggregate on
    those columns, so copies collapse map-side before the shuffle even if one
    record was delivered many times, and unneeded columns are never read.
    """
    if columns is not None:
        df = df.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return df.distinct()


def topic_records(df: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct records of one topic (the filter reaches the Parquet scan)."""
    return distinct_records(df.filter(F.col("topic") == topic), columns)


def raw_envelope(df: DataFrame) -> DataFrame:
    """Keep records unparsed: key, payload text, topic, partition, offset and a source label."""
    return df.select(
        F.col("msg_key").cast("string").alias("order_key"),
        F.col("payload").cast("string").alias("payload"),
        "topic", "msg_partition", "msg_offset",
        F.concat(F.lit("kafka_"), F.col("topic")).alias("_source"),
    )


def decode_json(df: DataFrame, schema: StructType, value_col: str = "payload",
                keep: list[str] | None = None) -> DataFrame:
    """Parse a JSON payload with a declared schema and flatten it.

    A payload that is not one whole JSON object (empty, NULL, truncated, with text after the
    object) gives a row whose fields are all NULL; a mistyped field is NULL while the others
    survive; unknown fields are ignored. ``keep`` columns (e.g. partition and offset) are
    carried along.

    The payload is parsed as the first of two elements of an array, so text after it breaks
    the array. A generator reads the fields: filters and projections on them stay above it,
    and every payload is parsed once however many fields are used.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col(value_col), F.lit(",{}]")), ArrayType(schema))
    kept = [F.col(c) for c in keep or []]
    return df.select(parsed.alias("_parsed"), *kept).select(
        F.inline_outer(F.when(F.size("_parsed") == 2, F.slice("_parsed", 1, 1))), *kept)


def encode_json(df: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Turn rows into keyed JSON messages; NULL fields are omitted, all-NULL gives ``{}``."""
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct(*value_cols)).alias("value"),
    )


def unseen_records(fresh: DataFrame, landed: DataFrame | None, exclude=None) -> DataFrame:
    """Records of ``fresh`` whose (partition, offset) is not in ``landed`` yet.

    Only landed rows at or above the smallest offset in ``fresh`` are compared:
    offsets grow over time, so the Parquet min/max statistics let the scan skip
    everything landed long ago. ``exclude`` is an extra filter on ``landed``
    (for example the rows of the batch being retried).
    """
    if landed is None:
        return fresh
    low = fresh.agg(F.min("msg_offset")).first()[0]
    if low is None:
        return fresh.limit(0)
    seen = landed.filter(F.col("msg_offset") >= low)
    if exclude is not None:
        seen = seen.filter(~exclude)
    keys = ["msg_partition", "msg_offset"] + (["topic"] if "topic" in landed.columns and
                                              "topic" in fresh.columns else [])
    return fresh.join(seen.select(*keys).distinct(), keys, "left_anti")
