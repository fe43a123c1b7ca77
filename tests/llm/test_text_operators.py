"""Text operators against brute-force versions, over small rows made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martflow.llm import (components, hashing, language_model, mixing, near_duplicates, nearest, packing, quality,
                          repeated_lines, secrets, toxicity, urls)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(count, seed):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(VOCABULARY) + chosen.choice(["", "", "", ",", ".\n"])
                    for _ in range(count))


# Null, empty, blank, one word, repeated rows, a null id, and a very long text.
ODD = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "One", "b"), (5, prose(90, 1), "a"),
       (5, prose(90, 1), "a"), (None, prose(70, 2), None), (7, prose(9000, 3), "b"),
       (8, "é ß 漢字 \x85 x", "c")]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows with more columns, whose names operators use themselves."""
    return spark.createDataFrame(ODD, "doc_id long, text string, source string").withColumns(
        {"size": F.lit("x"), "key": F.lit(1), "score": F.lit(None).cast("string")}).repartition(3)


def jaccard_groups(rows, percent=80):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    return sorted((doc_id, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]))
                  for i, (doc_id, _) in enumerate(rows))


def test_near_duplicates_match_all_pairs(spark):
    rows, start = [(i, text) for i, text in enumerate([None, "", "a b", "A b", "a b c d e", prose(400, 9)])], 10
    for family in range(6):
        words = prose(120, family).split()
        for copy in range(25 if family == 0 else 5):
            changed = list(words)
            for _ in range(copy % 5):
                changed[RANDOM.randrange(len(changed))] = f"new{RANDOM.random()}"
            rows.append((start := start + 1, " ".join(changed)))
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert sorted(map(tuple, found)) == jaccard_groups(rows)


def test_pairs_of_loose_documents_match_all_pairs(spark, monkeypatch):
    # Small tiles make families of a few documents loose, so that they are compared in pairs.
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 2)
    shared, rows = prose(60, 70).split(), []
    for i in range(60):
        own = prose(100, 700 + i // 4).split()
        own[i % 90] = f"new{i}"
        rows.append((i, " ".join(own[:50] + shared[:i % 60] + own[50:])))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == jaccard_groups(rows)


def test_large_families_match_all_pairs(spark, monkeypatch):
    # One large group of near copies, and others that only share a passage with it.
    chosen, copied, passage = random.Random(8), prose(60, 50).split(), prose(30, 51)
    rows = []
    for i in range(150):
        words = list(copied)
        for _ in range(i % 4):
            words[chosen.randrange(60)] = f"new{i}"
        rows.append((i, f"{' '.join(words)} {passage}"))
    rows += [(i, f"{passage} {prose(5 + i % 30, i // 3)}") for i in range(150, 260)]
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "HUBS", 3)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == jaccard_groups(rows)


def test_chance_meetings_are_ruled_out_before_sets_are_sent(spark):
    # Documents of equal size that share a third of their words, and two near copies.
    shared = prose(100, 60)
    rows = [(i, f"{prose(200, 600 + i)} {shared}") for i in range(10)] + [(10, f"{prose(200, 600)} {shared} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = near_duplicates.document_keys(docs, np.zeros(0, dtype=np.uint64), 80).checkpoint()
    pairs = near_duplicates.possible_links(near_duplicates.meeting_pairs(keys, 80), keys, 80).collect()
    node = {r.doc_id: r.node for r in keys.collect()}
    assert [{*pair} for pair in pairs] == [{node[0], node[10]}]


def test_sketches_never_exceed_the_difference():
    chosen = np.random.default_rng(4)
    sets = [np.unique(chosen.integers(0, 3000, size).astype(np.uint64)) for size in (1, 60, 70, 500, 900, 5000)]
    pairs = list(itertools.product(sets, repeat=2))
    sketches = [[near_duplicates.sketch(pair[side]).tobytes() for pair in pairs] for side in (0, 1)]
    for (a, b), least in zip(pairs, near_duplicates.least_difference(*sketches)):
        assert least <= len(np.setxor1d(a, b)) and (least > 0 or a is b or len(a) == len(b))


def test_near_duplicates_of_odd_rows(odd):
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(odd).collect()}
    assert found == {(i, i) for i in (1, 2, 3, 4, 5, 7, 8)} | {(None, None)}


def test_mix_reaches_targets(spark, odd):
    rows = [(i, prose(1 + i % 40, i), f"s{min(i % 11, 4)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).select("doc.source", "size", "source_size", "target", "taken").collect()
    size = collections.Counter()
    for row in found:
        size[row.source] += row.size
        assert row.taken <= 3 * row.size
    weight = dict(zip(sorted(size), itertools.cycle((5, 2, 1))))
    target, free = {s: 0.0 for s in size}, set(size)
    while free:
        rate = (sum(size.values()) - sum(target[s] for s in size if s not in free)) / sum(
            weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > 3 * size[s]}
        target.update({s: 3.0 * size[s] if s in full else rate * weight[s] for s in free})
        free = free - full if full else set()
    for source in size:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == size[source]
        assert own[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=1)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixing.mix(odd).count() == len(ODD)


def test_repeated_passages_go_and_copies_stay(spark, odd):
    passage = prose(90, 77)
    texts = {i: f"{prose(150, 100 + i)} {passage} {prose(150, 200 + i)}" for i in range(1, 5)}
    texts |= {9: prose(300, 300), 10: prose(300, 300), 11: None, 12: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {i: kept[i] for i in (1, 9, 10, 11, 12)} == {i: texts[i] for i in (1, 9, 10, 11, 12)}
    middle = " ".join(passage.split()[30:60])
    for i in (2, 3, 4):
        assert middle not in " ".join(kept[i].split())
        assert kept[i].startswith(prose(140, 100 + i)[:400]) and kept[i].endswith(texts[i][-400:])
    same = repeated_lines.remove_repeated_lines(odd)
    assert sorted(str(r.kept_text) for r in same.collect()) == sorted(str(text) for _, text, _ in ODD)


def test_passages_go_from_large_shares_of_a_text_too(spark):
    passage = prose(90, 400)
    texts = {1: f"{prose(15, 401)} {passage} {prose(15, 402)}", 2: f"{prose(15, 403)} {passage} {prose(15, 404)}",
             3: prose(400, 405)}
    # A near copy with a passage of its own, which a later document has too.
    texts[4] = f"{texts[3]} {prose(60, 406)}"
    texts[5] = f"{prose(80, 407)} {prose(60, 406)} {prose(80, 408)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert kept[2].split() == (prose(15, 403) + " " + prose(15, 404)).split()
    assert {i: kept[i] for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}


def test_every_passage_of_fifty_words_goes_whole(spark):
    # Half of the passages have no punctuation at all.
    passages = [" ".join(RANDOM.choices(VOCABULARY, k=50 + i % 40)) if i % 2 else prose(50 + i % 40, 500 + i)
                for i in range(120)]
    around = [[prose(70, 1000 + 4 * i + k) for k in range(4)] for i in range(120)]
    rows = [(1000 * k + i, f" {around[i][2 * k]}\n {passage}  {around[i][2 * k + 1]} ")
            for i, passage in enumerate(passages) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = {r.doc.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    for i, text in rows:
        assert kept[i].split() == (text.split() if i < 1000 else (
            around[i - 1000][2] + " " + around[i - 1000][3]).split())


def test_passages_of_one_repeated_word_go(spark):
    texts = {i: f"{prose(60, 600 + i)} {'la ' * 55}{prose(60, 610 + i)}" for i in (1, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert kept == {1: texts[1], 2: f"{prose(60, 602)} {prose(60, 612)}"}


def test_texts_are_split_once_for_their_marks(spark, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(repeated_lines, "stored", lambda table: plans.append(table) or table)
    repeated_lines.texts_with_shared_marks(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    plans[0].explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_few_links_take_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = components.components(spark.createDataFrame([(3, 2), (2, 1), (9, 8)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_secrets_match_regular_expressions():
    rules = [(secrets.ASSIGNMENT, 2), (secrets.ACCESS_KEY, 0), (secrets.HEX_DIGITS, 0)]
    scanner = secrets.Scanner([rule for rule, _ in rules])
    # Pieces of invented credentials.
    pieces = ["token", "Secret", "passwd", "api_key", "AKIA", "=", ":", " ", "'", "a", "0" * 12,
              "abcdef", "AKIAAB12", "/", "é", "\n", "Z9"]
    for _ in range(3000):
        text = "".join(RANDOM.choices(pieces, k=RANDOM.randint(0, 20))).encode()
        want = sorted((m.start(), number, m.end()) for number, (rule, group) in enumerate(rules)
                      for m in re.finditer(
                          (rule.pattern if number < 2 else "[0-9a-f]+").encode(), text,
                          re.IGNORECASE if rule.ignore_case else 0)
                      if len(m.group(group)) >= rule.least)
        assert scanner.find(text) == want


def test_secret_spans_count_code_points(spark, odd):
    # An invented credential after letters of several bytes.
    docs = spark.createDataFrame([(1, "éé token=abc123"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert found == {1: [("assign", 3, 15)], 2: []}
    assert secrets.secret_spans(odd).count() == len(ODD)


def test_url_rules_and_terms(spark):
    rules = [urls.HostRule("org", "/", "allow"), urls.HostRule("a.org", "/x/", "block")]
    cases = {"http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
             "http://b.a.org/y#z": ("b.a.org", "/y", "org/", "allow"),
             "http://borg.com": ("borg.com", "", None, "allow"), None: ("", "", None, "allow"),
             "x": ("", "", None, "allow"), "http://c.com/xxx": ("c.com", "/xxx", None, "block"),
             "http://c.com/poker/bet?casino": ("c.com", "/poker/bet", None, "block"),
             "http://sussex.com/bet-alphabet": ("sussex.com", "/bet-alphabet", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = urls.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_url_vocabulary_alone_tells_sites_apart(spark):
    # Invented addresses.
    blocked = ["http://royal-casinos.example/de", "http://www.kamagra-24.example/", "http://x.example/buy+pills",
               "http://best-bets.example/en/3", "http://apuestas.example/hoy", "http://m.example/gl%C3%BCcksspiel",
               "http://nude-teens.example/", "http://onlinepoker.example/", "http://a.example/naked/escorts"]
    allowed = ["http://essex.example/alphabet", "http://adult-education.example/courses", "http://b.example/sex-ratio",
               "http://city-pharmacy.example/hours", "http://c.example/anti-spam-policy", "http://d.example/hot-soup",
               "http://e.example/free-online-bonus-chapter", "http://f.example/alpha-beta-tests",
               "http://g.example/buy-cheap-tickets-online", "http://h.example/poker-face-lyrics"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    found = urls.judge_urls(pages, []).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_packing_is_a_round_trip(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.byte_pair_encoder(ranks)
    for _, text, _ in ODD:
        assert packing.token_ids(encoder, text).tolist() == exact.encode(
            text or "", add_special_tokens=False).ids + [0]
    found = packing.pack(odd, ranks, capacity=256).toPandas()
    for _, rows in found.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 256
    long = found[found.doc_id == 7].sort_values("piece")
    assert long.start.tolist() == [0, *np.cumsum(long.length)[:-1]] and set(long.length[1:]) == {256}
    assert packing.pack(odd.limit(0), ranks).count() == 0


def test_quality_counts_and_verdicts(spark):
    good = [(i, prose(200, i)) for i in range(40)]
    junk = [(100 + i, " ".join(w + "%%%" for w in prose(200, i).split())) for i in range(10)]
    odd = [(200, None), (201, ""), (202, "a b c a b c a b c x"), (203, "x\n\nx\n x \n")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    found = {r.doc_id: r for r in quality.judge_quality(docs, trusted).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(40))
    assert (found[202].n_repeat_words, found[203].n_dup_lines, found[203].word_chars) == (9, 1, 3)
    assert found[100].n_symbols == junk[0][1].count("%") and found[200].n_words == 0


@pytest.mark.parametrize("spoil", [lambda words: ["%%%" + w for w in words], lambda words: [w + "%%%" for w in words]])
def test_quality_sees_both_ends_of_words(spark, spoil):
    good = [(i, prose(200, i)) for i in range(60)]
    junk = [(100 + i, " ".join(spoil(prose(200, i).split()))) for i in range(15)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    assert {r.doc_id for r in quality.judge_quality(docs, trusted).collect() if r.kept} == set(range(60))


def test_quality_sees_the_order_of_words(spark):
    # Sentences of one fixed order of words; in junk the same words stand in reverse.
    sentence = [chr(97 + i) * 2 + "x" + chr(97 + i) * 2 for i in range(20)]
    rows = [(i, " ".join((sentence if i < 60 else sentence[::-1]) * 4 + [f"n{i}"])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    ratio = {r.doc_id: r.ratio for r in quality.judge_quality(docs, trusted).collect()}
    assert min(ratio[i] for i in range(60)) > -1 > max(ratio[i] for i in range(60, 90))


def test_language_model_base_is_exact_and_passages_are_likelier(spark):
    rows = [(i, prose(60, i) + " " + prose(40, 999)) for i in range(40)] + [(50, None), (51, "unseen1 unseen2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 3).collect()}
    tokens = {i: WORD.findall(text or "") + [None] for i, text in rows}
    counts = collections.Counter(t for i, own in tokens.items() if i % 4 != 3 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        want = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert found[i].base_score == pytest.approx(want)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(t in counts for t in own))
    held = [r for r in found.values() if r.held_out and r.n_tokens > 50]
    assert all(r.score > r.base_score for r in held)


def test_token_blocks_hold_whole_texts(monkeypatch):
    texts = pa.array([prose(60, 1), None, "", prose(300, 2), "one two", None])
    whole = list(language_model.token_blocks(texts))
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 100)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 70)
    parts = list(language_model.token_blocks(texts))
    assert (len(whole), len(parts)) == (1, 2)
    split = lambda blocks: [part.tolist() for words, starts in blocks for part in np.split(words, starts[1:-1])]
    assert split(parts) == split(whole)


def test_language_model_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert language_model.score_texts(spark.createDataFrame([(1, "a")], none.schema), F.lit(True)).count() == 1


def test_language_model_keeps_all_pairs_in_any_number_of_files(spark, monkeypatch):
    rows = [(i, prose(60, i)) for i in range(40)] + [(50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 300)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 100)
    scores = []
    for shards in (16, 1):
        monkeypatch.setattr(language_model, "FILE_SHARDS", shards)
        scores.append({r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(False)).collect()})
    assert scores[0] == pytest.approx(scores[1])
    own = {i: [None, *WORD.findall(text or ""), None] for i, text in rows}
    single = collections.Counter(t for words in own.values() for t in words[1:])
    pair = collections.Counter(p for words in own.values() for p in itertools.pairwise(words))
    # The filter may count too much but never misses a pair, not even one found once.
    least = lambda count: 2 ** int(math.log2(count))
    for i, words in own.items():
        assert scores[0][i] >= sum(math.log10(
            0.1 * min(1, least(pair[a, b]) / (2 * single[a])) + 0.9 * (least(single[b]) + 1) / (
                sum(single.values()) + len(single) + 1)) for a, b in itertools.pairwise(words))


def test_nearest_vectors_recall_and_order(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(own.vec_id))
        assert own.sort_values("rank").score.is_monotonic_decreasing and len(own) == 20
        assert np.allclose(own.score, score[own.vec_id])
    assert set(found.query_id) == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * 75


def test_toxicity_on_held_out_texts(spark, odd):
    # Invented insults among invented words.
    def text(i):
        words = prose(80, i).split()
        if i % 2:
            words[i % 80] = ["zwuxtroll", "quyzhead"][i % 4 // 2]
        return " ".join(words).encode()

    model = toxicity.fit([text(i) for i in range(300)], np.arange(300) % 2 == 1)
    right = (model.scores([text(i) for i in range(300, 400)]) >= 0.5) == (np.arange(300, 400) % 2 == 1)
    assert right.mean() > 0.95
    assert (model.scores([b"abc de z w u x t r o l l fg", b"ab zwuxxtrolls cd", b""]) >= 0.5).tolist() == [
        True, True, False]
    scored = toxicity.toxicity_scores(odd, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
