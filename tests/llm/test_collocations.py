"""Phrases found by suffix trees against a count of every run of words."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from martflow.llm.collocations import collocations


def expected(rows, most):
    """Counts every run of up to three words in plain Python."""
    counts, size = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        kept = {p for p, a in found.items() if len(p) > 1 and a >= 10}
        for phrase in [p for p in kept if len(p) == 3]:
            kept -= {q for q in (phrase[:2], phrase[1:]) if 100 * found[phrase] >= 50 * found[q]}
        ranked = []
        for p in kept:
            a = found[p]
            score, _, left, right = min(
                (1000000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, size[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(3)
    vocabulary = ["the", "of", "New", "york", "é", "漢字", "\x85", "a", "b", "c"] + [f"w{i}" for i in range(40)]
    weights = [30, 20, 9, 9, 5, 5, 2, 9, 9, 9] + [1] * 40
    texts = []
    for i in range(300):
        words = chosen.choices(vocabulary, weights, k=chosen.choice([0, 1, 2, 30, 60]))
        text = "".join(w + chosen.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words)
        texts.append((chosen.choice(["en", "en", "en", None, "und", "x\ny"]), text + "New York City " * (i % 3)))
    return texts + [("en", None), (None, ""), ("en", " \t\n"), ("en", "of the " * 9000)] + texts[:40]


# One group for all; then many, with frequent words as longer prefixes and short spans.
@pytest.mark.parametrize("group_size, span", [(1 << 22, 1 << 20), (400, 900)])
def test_counts_and_ranks_match_plain_python(spark, rows, group_size, span):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns(
        {"phrase": F.lit("x"), "times": F.lit("y"), "score": F.lit(None).cast("string")}).repartition(3)
    found = collocations(docs, most=50, group_size=group_size, span=span).collect()
    assert sorted(map(tuple, found)) == expected(rows, 50)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
