"""Silver cleansing: type the landed text and remove lineage, rows never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.parsing import event_time, flexible_date, iso_date, us_date
from martflow.operators.lineage import strip_lineage


def cleanse_orders(decoded: DataFrame) -> DataFrame:
    """Orders: ISO dates (exact ``yyyy-MM-dd``), event time as a UTC instant."""
    return strip_lineage(decoded.withColumns({
        "transaction_date": iso_date("transaction_date"),
        "stock_date": iso_date("stock_date"),
        "event_timestamp": event_time("event_timestamp"),
    }))


def cleanse_inventory(decoded: DataFrame) -> DataFrame:
    """Inventory events: event time as a UTC instant, other fields unchanged."""
    return strip_lineage(decoded.withColumn("event_timestamp", event_time("event_timestamp")))


def cleanse_transactions(landed: DataFrame) -> DataFrame:
    """POS lines: both dates typed (ISO or ``M/d/yyyy``), other columns unchanged."""
    return strip_lineage(landed.withColumns({
        "transaction_date": flexible_date("transaction_date"),
        "stock_date": flexible_date("stock_date"),
    }))


def cleanse_calendar(landed: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar rows: the landed text and its ``M/d/yyyy`` value."""
    return landed.select(F.col(date_col).alias("date_text"), us_date(date_col).alias("date"))


def cleanse_contacts(df: DataFrame, email_col: str = "email", phone_col: str = "phone") -> DataFrame:
    """``email_clean`` keeps emails containing ``@`` (else ``INVALID``, NULL too);
    ``phone_clean`` defaults a missing phone to ``UNKNOWN``. Nothing is trimmed."""
    email = F.col(email_col)
    return df.withColumns({
        "email_clean": F.when(email.contains("@"), email).otherwise(F.lit("INVALID")),
        "phone_clean": F.coalesce(F.col(phone_col), F.lit("UNKNOWN")),
    })


def latest_snapshot(df: DataFrame, ts_col: str = "_ingested_at") -> DataFrame:
    """The rows of the most recent load (greatest ``ts_col``).

    The maximum is a one-row aggregate, so broadcasting it is bounded by
    construction; the join is on equality, not a cross product.
    """
    newest = df.agg(F.max(ts_col).alias(ts_col))
    return df.join(F.broadcast(newest), ts_col, "left_semi")
