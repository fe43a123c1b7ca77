"""Phrases whose words belong together, counted in suffix trees that fit into memory.

A first pass counts words. They are the prefixes by which the second pass deals the
suffixes of all texts, cut after three words, to groups of about equal size. A word that
would fill much of a group is a prefix only together with the next word, or the next two.
Each group then builds its subtrees on its own: equal suffixes are leaves with a total, and
the count of a phrase is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.hashing import scramble, text_blocks
from martflow.operators.keyed import top_k_per_group
from martflow.session import run_dir

# Suffixes that one group may hold, by the number of words of all texts.
GROUP_SUFFIXES = 1 << 20
# Frequent words go to all tasks, so there are never more than this.
MOST_FREQUENT = 1_000_000
# Words that are counted together; their numbers take 21 bits each in a suffix.
SPAN = (1 << 21) - 4
_BITS = np.uint64(21)
_LOW = np.uint64((1 << 21) - 1)

_kind = np.ones(256, dtype=np.uint8)
_kind[[32, 9]] = 0
_kind[[*b".,;:!?", 10, 11, 12, 13]] = 2
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def words_of(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of blocks of texts, and whether the next word follows in the same piece.

    Pieces end at ``.,;:!?``, line ends and the end of a text; A-Z are lower-cased.
    """
    for _, data, offsets in text_blocks(texts):
        kind = _kind[data]
        word = kind == 1
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        first[starts] = word[starts]
        ends = offsets[1:][offsets[1:] > 0] - 1
        last[ends] = word[ends]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(begin):
            continue
        piece = np.cumsum(kind == 2, dtype=np.int64)[begin]
        text = np.searchsorted(offsets, begin, "right")
        follows = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)
        places = np.append(0, np.cumsum(end - begin))
        yield pa.Array.from_buffers(pa.large_string(), len(begin), [
            None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(_lower[data[word]])]), follows


def _spans(batch: pa.RecordBatch, span: int) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Languages with the numbers of their words, the words they stand for, and what follows.

    The last two words of a span are only there to complete the suffixes before them.
    """
    langs = batch["lang"].fill_null("und").dictionary_encode()
    for number, lang in enumerate(langs.dictionary.to_pylist()):
        texts = batch["text"].filter(pc.equal(langs.indices, number))
        blocks = list(words_of(texts))
        if not blocks:
            continue
        words = pa.chunked_array([b[0] for b in blocks])
        follows = np.concatenate([b[1] for b in blocks])
        for at in range(0, len(words), span):
            coded = words.slice(at, span + 2).combine_chunks().dictionary_encode()
            yield lang, np.asarray(coded.indices), coded.dictionary, follows[at:at + span + 2]


def _word_counts(span: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, numbers, words, _ in _spans(batch, span):
                times = np.bincount(numbers[:span], minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words)), words.cast(pa.string()), pa.array(times)],
                    ["lang", "phrase", "times"])
    return count


def _joined(left: pa.Array | pa.Scalar, right: pa.Array, by: str = " ") -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(by, pa.large_string()))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _suffixes(frequent: dict[str, list[str]], groups: int, span: int) -> Callable:
    """Deals the suffixes of at least two words to groups; equal ones of a span are one.

    Groups from ``groups`` on hold suffixes that start with two frequent words, so a pair's
    suffixes may lie in several of them.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, numbers, words, follows in _spans(batch, span):
                numbers = np.append(numbers.astype(np.uint64), np.zeros(2, dtype=np.uint64))
                follows = np.append(follows, [False, False])
                at = np.flatnonzero(follows[:min(span, len(follows) - 2)])
                third = np.where(follows[at + 1], numbers[at + 2] + np.uint64(1), np.uint64(0))
                suffix, times = np.unique(
                    numbers[at] << (_BITS * np.uint64(2)) | numbers[at + 1] << _BITS | third,
                    return_counts=True)
                one, two = suffix >> (_BITS * np.uint64(2)), suffix >> _BITS & _LOW
                three = (suffix & _LOW).astype(np.int64) - 1
                often = np.asarray(pc.is_in(words, pa.array(frequent.get(lang, []), pa.large_string())))
                hashed = pd.util.hash_array(np.append(words.to_numpy(zero_copy_only=False), ""))
                prefix = hashed[one] + np.uint64(pd.util.hash_array(np.array([lang], dtype=object))[0])
                longer = often[one]
                prefix[longer] = scramble(prefix[longer]) + hashed[two[longer]]
                longest = longer & often[two]
                prefix[longest] = scramble(prefix[longest]) + hashed[three[longest]]
                group = (scramble(prefix) % np.uint64(groups)).astype(np.int64) + groups * longest
                order = np.argsort(group, kind="stable")
                bounds = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(order))
                blocks = []
                for low, high in zip(bounds[:-1], bounds[1:]):
                    some = order[low:high]
                    pairs = _joined(words.take(pa.array(one[some])), words.take(pa.array(two[some])))
                    blocks.append(_packed(pa.RecordBatch.from_arrays(
                        [_joined(pa.scalar(lang, pa.large_string()), pairs, by="\n"), words.take(pa.array(three[some], mask=three[some] < 0)),
                         pa.array(times[some])], ["pair", "third", "times"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[order][bounds[:-1]]), pa.array(blocks, pa.binary())], ["group", "block"])
    return deal


def _subtrees(groups: int, least: int) -> Callable:
    """Counts of the phrases of a group that occur ``least`` times, from its leaf totals."""
    def build(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        leaves = pa.concat_tables(pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks["block"])
        pairs = leaves["pair"].combine_chunks().dictionary_encode()
        thirds = leaves["third"].combine_chunks().dictionary_encode()
        third = np.asarray(thirds.indices.fill_null(-1)).astype(np.int64) + 1
        suffix = np.asarray(pairs.indices).astype(np.int64) << 32 | third
        order = np.argsort(suffix)
        suffix, times = suffix[order], leaves["times"].to_numpy()[order]
        del leaves
        leaf = np.flatnonzero(np.diff(suffix, prepend=-1))
        total = np.add.reduceat(times, leaf)
        pair, third = suffix[leaf] >> 32, (suffix[leaf] & 0xFFFFFFFF) - 1
        node = np.flatnonzero(np.diff(pair, prepend=-1))
        below = np.add.reduceat(total, node)
        # A pair of two frequent words has leaves in other groups as well.
        kept = below >= (1 if key[0].as_py() >= groups else least)
        long = (total >= least) & (third >= 0)
        phrases = [pairs.dictionary.take(pa.array(pair[node][kept])),
                   _joined(pairs.dictionary.take(pa.array(pair[long])),
                           thirds.dictionary.take(pa.array(third[long])))]
        return pa.table({"key": pa.chunked_array(phrases).cast(pa.string()),
                         "times": np.append(below[kept], total[long])})
    return build


def phrase_counts(docs: DataFrame, folder: str, least: int, group_size: int, span: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases of two or three words found ``least`` times."""
    spark = docs.sparkSession
    texts = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    texts.mapInArrow(_word_counts(span), "lang string, phrase string, times long").groupBy(
        "lang", "phrase").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    total = words.agg(F.sum("times")).first()[0] or 0
    groups = -(-total // group_size) or 1
    often = max(group_size // 8, total // MOST_FREQUENT)
    frequent: dict[str, list[str]] = {}
    for row in words.where(F.col("times") > often).collect():
        frequent.setdefault(row.lang, []).append(row.phrase)

    counted = texts.mapInArrow(_suffixes(frequent, groups, span), "group long, block binary").groupBy(
        "group").applyInArrow(_subtrees(groups, least), "key string, times long")
    phrase = F.substring_index("key", "\n", -1)
    counted.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least).select(
        F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"),
        phrase.alias("phrase"), "times").write.parquet(f"{folder}/phrases")
    return words, spark.read.parquet(f"{folder}/phrases")


def _score(times: str, left: str, right: str) -> Column:
    """A million times the squared count over the counts of both parts, without its fraction."""
    exact = "cast({} as decimal(19, 0))".format
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact(times)} * {exact(times)}) "
                  f"div ({exact(left)} * {exact(right)})")


def collocations(docs: DataFrame, most: int = 2000, least: int = 10, inside: int = 50,
                 group_size: int = GROUP_SUFFIXES, span: int = SPAN) -> DataFrame:
    """The ``most`` phrases per ``lang`` of ``docs`` whose words are found together most often.

    Phrases have two or three words of one piece of a text (see :func:`words_of`) and occur
    ``least`` times or more, ``a`` times in all. Cut in two parts that occur ``l`` and ``r``
    times, a phrase scores ``a * a / (l * r)`` in millionths; its worst cut counts. Left out
    are pairs that in ``inside`` percent of all cases or more belong to the same longer phrase.
    ``n`` is the number of words of the language. A group holds about ``group_size`` suffixes,
    and ``span`` words are counted together, at most 2**21 - 4.

    A null language is ``und``, a null or empty text has no words, repeated rows count each
    time, and other columns are ignored. An empty table gives no phrases.
    """
    words, phrases = phrase_counts(docs, run_dir(docs.sparkSession, "collocations"), least,
                                   group_size, span)
    part = F.split("phrase", " ")
    two, three = F.size(part) == 2, F.size(part) == 3
    join = lambda *numbers: F.concat_ws(" ", *(part[i] for i in numbers))
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), F.inline(
        F.when(two, F.array(cut(1, part[0], part[1]))).otherwise(
            F.array(cut(1, part[0], join(1, 2)), cut(2, join(0, 1), part[2])))))
    parts = words.where(F.col("times") >= least).unionByName(phrases.where(two))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    worst = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy(
        "lang", "phrase", "a").agg(
        F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(three).select("lang", "times", F.explode(F.array(join(0, 1), join(1, 2))).alias(
        "phrase")).groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    free = worst.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    best = top_k_per_group(free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], most, bucket_by="phrase")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
