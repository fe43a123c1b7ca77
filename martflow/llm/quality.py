"""Judges documents by rules and by how much they resemble trusted ones.

Three character n-grams stand for each word: its beginning, its end, and the end of the word
before it with its own beginning, which depends on the order of words. They are hashed into
buckets. Two
multinomials over the buckets, one from trusted documents and one from all, give every
n-gram a log-likelihood ratio. A document's score is the mean over its n-grams, so its
length does not matter, and one threshold decides on every document. Everything runs as
DataFrame expressions; only the table of buckets, of a fixed size, reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.text import WORD

BUCKETS = 1 << 13
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# A list of trusted ids up to this size goes to the tasks; a longer one is shuffled.
BROADCAST_IDS = 1_000_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ngram_buckets(word_list: str) -> Column:
    """The buckets of each word's beginning, its end, and its border with the word before it."""
    bucket = lambda kind, *parts: F.pmod(F.hash(F.lit(kind), *parts), F.lit(BUCKETS))
    begin, end = lambda word, size: F.left(word, F.lit(size)), lambda word, size: F.right(word, F.lit(size))
    return F.transform(word_list, lambda word, i: F.struct(
        bucket(0, begin(word, 3)).alias("begin"), bucket(1, end(word, 3)).alias("end"),
        bucket(2, end(F.get(word_list, i - 1), 2), begin(word, 2)).alias("border")))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in trusted documents and in all, with one added to each."""
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)

    def counts(rows: DataFrame) -> np.ndarray:
        found = rows.select(words(F.col("text")).alias("words")).select(
            F.explode(ngram_buckets("words")).alias("word")).select(F.explode(F.array(
                "word.begin", "word.end", "word.border")).alias("bucket")).groupBy("bucket").count().collect()
        total = np.ones(BUCKETS)
        for row in found:
            total[row["bucket"]] += row["count"]
        return np.log(total / total.sum())

    return counts(docs.join(trusted, "doc_id", "left_semi")) - counts(docs)


def repeated_words(word_list: str) -> Column:
    """Words in windows of three that are found twice or more, for a column of words."""
    return F.aggregate(F.transform(word_list, lambda place, i: F.least(F.lit(3), F.coalesce(
        F.get(word_list, i + 1) - place, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b)


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -1.0) -> DataFrame:
    """Counts, rule and verdict for every document.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the different ids of trusted
    documents. Words are runs of characters other than white space. ``base_failed``: fewer
    than 50 words, or more than half of them in repeated windows of three. ``kept``: not
    failed, and a mean log-likelihood ratio ``ratio`` of ``threshold`` or more. A null or
    empty text has no words and fails. Repeated rows are judged alike.
    """
    ratios = F.lit(likelihood_ratios(docs, trusted))
    text = F.coalesce("text", F.lit(""))
    removed = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(
        F.translate(line, SPACES, "")) > 0)
    split = docs.select("doc_id", words(F.col("text")).alias("words"),
                        removed(SPACES).cast("long").alias("word_chars"),
                        (F.length(text) - removed(SYMBOLS)).cast("long").alias("n_symbols"),
                        lines.alias("lines"))
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                          lambda word, i: F.struct(F.xxhash64(
                              word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
                              i.alias("at")))
    score = F.aggregate(ngram_buckets("words"), F.lit(0.0), lambda total, word: total + (
        F.get(ratios, word["begin"]) + F.get(ratios, word["end"]) + F.get(ratios, word["border"])) / 3)
    sorted_windows = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        score.alias("score"), F.sort_array(windows).alias("windows"))
    again = F.filter("windows", lambda window, i: F.coalesce(
        window["hash"] == F.get("windows", i - 1)["hash"], F.lit(False)) | F.coalesce(
        window["hash"] == F.get("windows", i + 1)["hash"], F.lit(False)))
    placed = sorted_windows.withColumn("places", F.sort_array(F.transform(again, lambda w: w["at"])))
    counted = placed.withColumn("n_repeat_words", repeated_words("places"))
    judged = counted.withColumn("base_failed", (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn(
        "ratio", F.try_divide("score", "n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("ratio") >= threshold)).alias("kept"), "ratio")
