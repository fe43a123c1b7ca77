"""Strict text parsing for landed values.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation and never raise on bad input
(ANSI mode on or off): text that does not match the accepted form is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE_RE = r"^\d{1,2}/\d{1,2}/\d{4}$"
SPACE_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_TS_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` (exactly four, two and two digits) naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def us_date(c: Column | str) -> Column:
    """``M/d/yyyy`` (one or two digit month and day) naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_RE), F.try_to_date(c, "M/d/yyyy"))


def flexible_date(c: Column | str) -> Column:
    """A date written either as ``yyyy-MM-dd`` or ``M/d/yyyy``; anything else is NULL."""
    return F.coalesce(iso_date(c), us_date(c))


def event_time(c: Column | str) -> Column:
    """An instant written ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss.SSSZ``, read as UTC.

    The zone is made explicit before parsing, so the result does not depend on
    the session time zone.
    """
    c = _col(c)
    return (F.when(c.rlike(SPACE_TS_RE),
                   F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
             .when(c.rlike(ISO_TS_RE),
                   F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86_400))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def json_object_or_null(c: Column | str) -> Column:
    """TRUE when the whole text is one JSON object, FALSE for other text, NULL when empty."""
    c = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(",{}]"))) == 2
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("boolean")).otherwise(
        F.json_object_keys(c).isNotNull() & F.coalesce(alone, F.lit(False)))
