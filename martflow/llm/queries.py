"""Named jobs over the landed text and vector tables, each ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (collocations, language_model, main_text, mixing, near_duplicates, nearest,
                          packing, quality, repeated_lines, secrets, toxicity, urls)
from martflow.llm.text import id_fold
from martflow.llm.urls import HostRule
from martflow.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, base, "documents"), rank_file(), capacity=2048)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """A verdict for the url of every page, by host rules and then by its words."""
    return urls.judge_urls(read_table(spark, base, "pages"), HOST_RULES).withColumn(
        "terms", F.array_join("terms", ","))


def lines_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs).select(
        "doc.doc_id", F.col("kept_text").alias("text"), F.size("removed").alias("removed_chunks"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts per common kind, a digest of those, and all spans."""
    common = ["assign", "access", "hex"]
    found = secrets.secret_spans(read_table(spark, base, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base_spans = F.filter("spans", lambda s: s["kind"].isin(common))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in common),
                        F.sha2(secrets.spans_text(base_spans), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def toxicity_model(spark: SparkSession, base: str, docs: DataFrame) -> toxicity.Model:
    """Learned from the labelled documents outside the held-out fifth, at most 2000 per label."""
    labels = read_table(spark, base, "labels").where(id_fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit(*toxicity.labelled_texts(
        docs.select("doc_id", "text"), labels, "toxic", most=2000))


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, with a fifth of the labels held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, toxicity_model(spark, base, docs))
    return scored.select("doc.doc_id", (id_fold(F.col("doc.doc_id"), 5) == 0).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents to keep; those labelled as good are the trusted ones."""
    trusted = read_table(spark, base, "labels").where("quality = 1").select("doc_id").distinct()
    return quality.judge_quality(
        read_table(spark, base, "documents").select("doc_id", "text"), trusted)


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Language model scores of all documents, learned from six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, id_fold(F.col("doc_id"), 7) == 2)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases per language whose words are found together most often."""
    return collocations.collocations(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(read_table(spark, base, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
