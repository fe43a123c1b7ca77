"""Type-2 history (SCD2) of keyed snapshot rows.

Semantics, for every key:

* rows tied on (key, sequence) are one: the row with the least tie-break value
  (exact repeats are identical, so which copy wins does not matter);
* in sequence order a row opens a version when it is the key's first or when
  any tracked column differs from the previous row, NULL equal to NULL;
* a version spans ``[__START_AT, __END_AT)``: its own sequence to the next
  version's; the last one is open (``__END_AT`` NULL). Nothing is deleted, so a
  key missing from later snapshots stays current.

Sequence decides order, not arrival, so a late snapshot re-splits intervals
when the history is rebuilt for its keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "__START_AT", "__END_AT"


def collapse_ties(df: DataFrame, keys: list[str], sequence: str, tracked: list[str],
                  tie_break: str | None) -> DataFrame:
    """One row per (key, sequence): the least ``tie_break`` row (then least values).

    A partial aggregate, so piles of repeated rows shrink before the shuffle.
    """
    order = ([tie_break] if tie_break else []) + [c for c in tracked if c != tie_break]
    chosen = F.min(F.struct(*[F.col(c) for c in order])).alias("_row")
    return (df.groupBy(*keys, sequence).agg(chosen)
              .select(*keys, sequence, *[F.col(f"_row.{c}").alias(c) for c in order]))


def _changed(tracked: list[str], window) -> Column:
    diffs = [~F.col(c).eqNullSafe(F.lag(c).over(window)) for c in tracked]
    first = F.row_number().over(window) == 1
    return reduce(lambda a, b: a | b, diffs, first)


def scd2_history(df: DataFrame, keys: list[str], sequence: str, tracked: list[str],
                 tie_break: str | None = None) -> DataFrame:
    """Versions per key from snapshot rows, with ``__START_AT`` and ``__END_AT``.

    Both windows share one partitioning and ordering, so the plan holds a
    single exchange on the key. After tie collapsing a key has at most one row
    per snapshot, which bounds the size of every window partition.
    """
    rows = collapse_ties(df, keys, sequence, tracked, tie_break)
    by_key = Window.partitionBy(*keys).orderBy(sequence)
    opened = rows.withColumn("_opens", _changed(tracked, by_key)).filter("_opens")
    out = opened.withColumn(END, F.lead(sequence).over(by_key))
    out = out.withColumn(START, F.col(sequence))
    value_cols = [c for c in df.columns if c in tracked or c in keys]
    return out.select(*value_cols, START, END)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.filter(F.col(END).isNull())


def versions_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant`` (at most one per key)."""
    return history.filter((F.col(START) <= instant) &
                          (F.col(END).isNull() | (F.col(END) > instant)))


def change_counts(history: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Per tracked column: changes between consecutive versions and customers changed.

    Each pair of consecutive versions of a key contributes one change per column
    that differs (NULL equal to NULL). Columns with no change report 0.
    """
    by_key = Window.partitionBy(*keys).orderBy(START)
    flagged = history.select(*keys, *[
        (~F.col(c).eqNullSafe(F.lag(c).over(by_key)) & F.lag(START).over(by_key).isNotNull())
        .cast("int").alias(c) for c in tracked])
    per_key = flagged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in tracked])
    totals = per_key.agg(*[x for c in tracked for x in (
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{c}__changes"),
        F.count_if(F.col(c) > 0).alias(f"{c}__customers"))])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"{c}__changes").alias("changes"),
                        F.col(f"{c}__customers").alias("customers")) for c in tracked]
    return totals.select(F.inline(F.array(*entries)))
