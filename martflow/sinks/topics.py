"""Publishing keyed messages to a topic, or to a folder standing in for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, topic: str, path: str | None = None, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append ``key, value`` messages to ``topic``.

    With ``fmt="kafka"`` the rows go to the broker named in ``options``;
    otherwise they are appended, with the topic name, to the folder ``path``.
    """
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        rows.write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    rows.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt) \
        .options(**(options or {})).save(path)
