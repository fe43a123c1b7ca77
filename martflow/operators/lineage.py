"""Lineage columns stamped at landing and removed on the way to silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_ingested_at", "_source", "_source_file")


def stamp_source_lineage(df: DataFrame, source: str | Column,
                         ingested_at: Column | None = None) -> DataFrame:
    """Add ``_ingested_at`` and a ``_source`` label such as ``mongodb_products``."""
    label = F.lit(source) if isinstance(source, str) else source
    return df.withColumns({
        "_ingested_at": ingested_at if ingested_at is not None else F.current_timestamp(),
        "_source": label,
    })


def strip_lineage(df: DataFrame, columns=LINEAGE_COLUMNS) -> DataFrame:
    """Drop lineage columns; absent names are ignored."""
    return df.drop(*columns)
