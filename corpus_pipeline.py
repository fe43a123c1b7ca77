"""Prepares a document corpus for training: five stages from raw documents to sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. ``run`` does so for the table
``documents`` in a folder, below the shared folder of ``spark.checkpoint.dir``. All stages
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import mixing, near_duplicates, packing, queries, repeated_lines, toxicity
from martflow.session import run_dir
from martflow.sources.tables import read_table


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The struct ``doc`` as columns, with another text and its length in ``n_chars``."""
    fields = docs.schema["doc"].dataType
    changed = docs.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    if "n_chars" not in fields.names:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(fields["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; the model learns from the labelled ones in ``sf_dir``."""
    model = queries.toxicity_model(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    return toxicity.toxicity_scores(docs, model).where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return with_text(repeated_lines.remove_repeated_lines(docs), F.col("kept_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by id and text; repeated rows count once."""
    later = near_duplicates.documents_in_groups(docs).where("not first").select(
        F.col("doc_id").alias("id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    kept = rows.join(later, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("id"))
                     & (F.col("hash") == F.col("text_hash")), "left_anti")
    return kept.select("doc.*").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    mixed = mixing.mixed_documents(docs)
    return with_text(mixed.select(F.struct("*").alias("doc")), F.col("doc.text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, queries.rank_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
