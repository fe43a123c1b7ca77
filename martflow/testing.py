"""Helpers for comparing a Spark result with a reference result (used by the tests)."""

from __future__ import annotations

import datetime
import math

import numpy as np

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect a (small) result as pandas with timestamps as naive UTC.

    Timestamps travel as microseconds since the epoch, so the session time
    zone (and its daylight-saving gaps) plays no part.
    """
    stamps = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    cols = [F.unix_micros(F.col(f"`{c}`")).alias(c) if c in stamps else F.col(f"`{c}`")
            for c in df.columns]
    pdf = df.select(*cols).toPandas()
    for name in stamps:
        pdf[name] = pd.to_datetime(pdf[name].astype("Int64"), unit="us")
    return pdf


def duckdb_rows(con, sql: str) -> pd.DataFrame:
    pdf = con.execute(sql).fetchdf()
    for name in pdf.columns:
        if isinstance(pdf[name].dtype, pd.DatetimeTZDtype):
            pdf[name] = pdf[name].dt.tz_convert("UTC").dt.tz_localize(None)
    return pdf


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, int) and not isinstance(v, bool):
        v = float(v)
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9,
            columns: list[str] | None = None) -> str | None:
    """None when both frames hold the same bag of rows, else a short description."""
    columns = columns or list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    if missing:
        return f"columns missing on the right: {missing}"
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(_rows(left, columns), key=_key)
    b = sorted(_rows(right, columns), key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"row {i} differs: {ra} vs {rb}"
    return None
