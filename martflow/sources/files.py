"""Batch loading of single data files by their suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sinks.tables import overwrite


class UnsupportedFile(ValueError):
    """A file whose suffix says that it is neither JSON nor CSV."""


def load_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a JSON array (``.json``) or a headed CSV file (``.csv``), in upper or lower case.

    JSON is read whole (multi-line) with inferred types. CSV columns are all text, so values
    such as ``NA`` stay text and are never taken for NULL; quoted values may hold commas,
    quotes and line breaks. Any other suffix is rejected.
    """
    lower = path.lower()
    if lower.endswith(".json"):
        return spark.read.option("multiLine", True).json(path)
    if lower.endswith(".csv"):
        return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
                .option("escape", '"').option("nullValue", "\u0000").csv(path))
    raise UnsupportedFile(f"unsupported file type: {path}")


def load_files(spark: SparkSession, paths: list[str], target: str) -> DataFrame:
    """Load each file into a table of its own below ``target``, named like the file.

    Returns a row per file: its name, whether it was loaded or rejected for its suffix, and
    the rows of its table. A rejected file does not stop the others; a file that cannot be
    read as what its suffix says is an error. An empty JSON array has no columns and no table.
    """
    report = []
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        try:
            rows = load_file(spark, path)
        except UnsupportedFile:
            report.append((name, "rejected", None))
            continue
        if rows.columns:
            overwrite(rows, f"{target}/{name}")
        report.append((name, "loaded", spark.read.parquet(f"{target}/{name}").count() if rows.columns else 0))
    return spark.createDataFrame(report, "file_name string, status string, row_count bigint")
