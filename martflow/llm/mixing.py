"""Mixes the documents of several sources to target weights, to the exact word.

Each source gets a budget of words. Its documents stand in the order of a random
hash key; whole passes over the source are taken as long as the budget covers
them, and the last pass stops where the running total of words reaches what is
left. The one document at that place is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.running import with_total_before
from martflow.llm.text import WORD, word_count
from martflow.session import shared_dir

# With more sources, their plan is joined to the documents by a shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights go to the sources by code point, null last, and repeat. All targets
    together are the size of all sources. No target exceeds ``most`` times its
    source; what is above goes to the others by weight. So every target is the
    smaller of that limit and weight times one common rate. With the sources
    ordered by limit per weight, the rate that uses everything up is the highest of
    those found by assuming that just the first sources are at their limit. This
    sorts one row per source in one task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    choice = F.array(*(F.lit(float(w)) for w in weights))
    rate = ((F.sum("source_size").over(everything)
             - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
            / (F.sum("_weight").over(everything)
               - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))))
    return (sizes
            .withColumn("_weight", F.get(choice, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_rate", rate)
            .withColumn("_rate", F.max("_rate").over(everything))
            .withColumn("target", F.least("_limit", F.col("_rate") * F.col("_weight")))
            .drop("_weight", "_limit", "_rate"))


def sent_if_few(plan: DataFrame) -> DataFrame:
    """A plan of few sources goes to the tasks, so that no join gathers the rows of a large source."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def mix_plan(docs: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: its size and target, whole passes, and where the last pass stops.

    ``docs`` has ``source``, ``size`` and ``key``. Documents below ``stop_key`` belong
    to the last pass; ``stop_words`` of the ``stop_size`` words at that key do too.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("long")).withColumn(
        "_left", budget - F.col("passes") * F.col("source_size")).checkpoint()
    plan = sent_if_few(plan)
    words = docs.where("size > 0").groupBy("source", "key").agg(F.sum("size").alias("stop_size"))
    placed = with_total_before(words, "source", "key", F.col("stop_size"), [])
    stops = placed.join(plan.select(F.col("source").alias("_source"), "_left"),
                        F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("before") <= F.col("_left")) & (F.col("_left") < F.col("before") + F.col("stop_size"))
    ).select("_source", F.col("key").alias("stop_key"), "stop_size",
             (F.col("_left") - F.col("before")).alias("stop_words"))
    return plan.drop("_left").join(
        stops, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3,
        seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    Reads ``doc_id``, ``text`` and ``source``. Returns the struct ``doc`` with all
    columns of the document, its ``size`` in words, ``source_size``, ``target`` and
    ``taken``, which is ``passes`` times the size plus ``last_words``. A null or empty
    text has size 0. Rows without a source form one source. Equal rows share what
    falls on their key evenly, rounded down. No rows give no rows. The same input and
    seed give the same mix.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.struct("*").alias("doc"), F.col("source").alias("_source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    slim = sized.select(F.col("_source").alias("source"), "size", F.col("_key").alias("key"))
    plan = sent_if_few(mix_plan(slim.checkpoint(), weights, most).checkpoint())
    last = (F.when(F.col("_key") < F.col("stop_key"), F.col("size"))
            .when(F.col("_key") == F.col("stop_key"),
                  F.floor(F.col("size") * F.col("stop_words") / F.col("stop_size")))
            .otherwise(0)).cast("long")
    return sized.join(plan, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", "passes", last.alias("last_words")).withColumn(
        "taken", F.col("passes") * F.col("size") + F.col("last_words"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                    most: float = 3) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    A document that is taken in part keeps its first words. One without words is not
    part of a mix.
    """
    taken = mix(docs, weights, most).where("taken > 0")
    whole = F.col("passes") + F.when(F.col("last_words") == F.col("size"), 1).otherwise(0)
    part = F.when(F.col("last_words").between(1, F.col("size") - 1), 1).otherwise(0)
    copies = taken.withColumn("_whole", whole).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_whole") + part)))
    text = F.when(F.col("_copy") > F.col("_whole"),
                  first_words(F.col("doc.text"), F.col("last_words"))).otherwise(F.col("doc.text"))
    return copies.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
