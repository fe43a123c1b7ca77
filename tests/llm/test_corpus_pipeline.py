"""The stages of the corpus pipeline on small documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(count, seed):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(count))


def documents(spark, rows):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in rows]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, every fifth with an insult."""
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(40, i) + (" you zorkwad" if i % 5 == 0 else "")) for i in range(300)]
    documents(spark, rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_toxic_documents_go(spark, folder):
    rows = [(1, prose(60, 1000)), (2, prose(30, 1001) + " you zorkwad"), (3, None), (None, "")]
    assert kept(corpus_pipeline.drop_toxic, spark, documents(spark, rows), folder) == sorted(
        [rows[0], rows[2], rows[3]], key=str)


def test_repeated_passages_go_and_lengths_follow(spark, folder):
    passage = prose(80, 7)
    rows = [(i, f"{prose(60, 10 + i)} {passage} {prose(60, 20 + i)}") for i in (1, 2)] + [(3, None)]
    out = corpus_pipeline.drop_repeated_lines(spark, documents(spark, rows), folder)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert passage in texts[1] and passage not in texts[2] and texts[3] is None
    assert out.where("n_chars != length(text)").isEmpty()


def test_near_copies_are_told_apart_by_id_and_text(spark, folder):
    text, other = prose(200, 30), prose(200, 31)
    rows = [(1, text), (2, text + " end"), (2, other), (2, other), (3, None), (None, other + " end"), (None, "own")]
    found = kept(corpus_pipeline.drop_near_duplicates, spark, documents(spark, rows), folder)
    assert found == sorted([(1, text), (2, other), (3, None), (None, "own")], key=str)


def test_mixing_keeps_texts_whole(spark, folder):
    rows = [(i, prose(20, i)) for i in range(40)]
    assert set(kept(corpus_pipeline.mix_sources, spark, documents(spark, rows), folder)) <= set(rows)


def test_all_stages_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and not [i for i in ids if i % 5 == 0]
