"""Scores texts with word pairs whose counts lie in a log-frequency Bloom filter.

The filter holds, for each word and each pair of words with a count c, one entry per
power of two up to c. A count is read by probing for one power after the other until one
is missing. The probability of a word after another is a mix of the pair's share among
the counts of the first word and the share of the word itself.

Pairs are counted in shards of their hashes, over all training documents, and each shard
has its own stretch of the filter. The filter holds every word and pair, so it grows with
the texts. It lies in files of a few shards each in the shared folder, which Arrow must be
able to open. A task looks all n-grams of a block of texts up in one file after the other,
so the texts are read once and no task or driver holds the whole filter. Words among the
most common ones are read from an exact table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.hashing import scramble, text_blocks, word_hashes
from martflow.session import run_dir, shared_dir

END = np.uint64(0x0E4D)
COMMON_WORDS = 1 << 18
# A file of the filter, which a task holds at once, has so many shards of about 2 MB.
FILE_SHARDS = 16
# Each block of about so many tokens visits the whole filter.
BLOCK_TOKENS = 1 << 22
BITS_PER_ENTRY = 10
PROBES = 4
PAIR_SHARE = 0.1
SHARD_TOKENS = 1 << 20


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of blocks of texts, an end after each text, and where texts start."""
    for _, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        yield np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; the first of a text follows an end."""
    before = np.append(END, words[:-1])
    return scramble(before * np.uint64(3) + scramble(words))


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` and ``times`` of every word of the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in tokens(batch.column(0)):
                word, times = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(times)], ["word", "times"])

    return training.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("times"))


def ngram_filter(training: DataFrame, shard_bits: int) -> DataFrame:
    """Per shard the ``bits`` of the filter, with all words and pairs of the training texts."""
    shift = np.uint64(64 - shard_bits)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams for words, _ in tokens(batch.column(0)) for ngrams in (words, pairs(words))]
            pair, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]),
                                    return_counts=True)
            shard = (pair >> shift).astype(np.int64)
            edge = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))[:len(shard)]
            keys = (pair >> (shift - np.uint64(32))).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[edge], pa.int64())] + [
                    pa.array([part.tobytes() for part in np.split(values, edge[1:])][:len(edge)],
                             pa.binary()) for values in (keys, times.astype(np.uint32))],
                ["shard", "keys", "times"])

    def merge(table: pa.Table) -> pa.Table:
        keys, times = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=np.uint32)
                       for c in ("keys", "times"))
        key, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, weights=times).astype(np.int64)
        shard = table.column("shard")[0].as_py()
        hashes = entries(key.astype(np.uint64) + np.uint64(shard << 32), total)
        size = 8 * -(-len(hashes) * BITS_PER_ENTRY // 8)
        bits = np.zeros(size, dtype=bool)
        for probe in range(PROBES):
            bits[bit_places(hashes, probe, np.uint64(size))] = True
        return pa.table({"shard": [shard], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return training.select("text").mapInArrow(
        split, "shard long, keys binary, times binary").groupBy("shard").applyInArrow(
        merge, "shard long, bits binary")


def entries(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """One hash per key and power of two up to its count."""
    levels = np.floor(np.log2(times)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    return scramble(np.repeat(keys, levels) + level.astype(np.uint64))


def bit_places(hashes: np.ndarray, probe: int, size: np.uint64) -> np.ndarray:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes + np.uint64(probe) * step) % size


def stored_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many powers of two up to its count a shard of the filter has for each key."""
    level, left = np.zeros(len(keys), dtype=np.uint8), np.arange(len(keys))
    while len(left):
        hashes = scramble(keys[left] + level[left].astype(np.uint64))
        for probe in range(PROBES):
            place = bit_places(hashes, probe, np.uint64(8 * len(bits)))
            there = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
            left, hashes = left[there == 1], hashes[there == 1]
        level[left] += 1
    return level


@dataclass(frozen=True)
class Model:
    """The files of the filter, the exact counts of common words, and the totals of the training texts."""

    files: list[str]
    words: np.ndarray
    times: np.ndarray
    total: int
    distinct: int
    shard_bits: int

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """How many powers of two up to its count the filter has for each n-gram."""
        ngrams, place = np.unique(ngrams, return_inverse=True)
        shard = ngrams >> np.uint64(64 - self.shard_bits)
        keys = ngrams >> np.uint64(32 - self.shard_bits)
        level = np.zeros(len(ngrams), dtype=np.uint8)
        for file in self.files:
            system, path = FileSystem.from_uri(file)
            table = pq.read_table(path, filesystem=system)
            for number, bits in zip(table["shard"], table["bits"]):
                first, end = np.searchsorted(shard, np.array([0, 1], np.uint64) + np.uint64(number.as_py()))
                level[first:end] = stored_levels(
                    np.frombuffer(bits.as_buffer(), dtype=np.uint8), keys[first:end])
        return level[place]

    def word_levels(self, words: np.ndarray) -> np.ndarray:
        """Levels of each word, 0 for common ones, and of its pair with the one before it."""
        rare = np.flatnonzero(self.common(words) == 0)
        level = self.levels(np.concatenate([words[rare], pairs(words)]))
        found = np.zeros((len(words), 2), dtype=np.uint8)
        found[rare, 0], found[:, 1] = level[:len(rare)], level[len(rare):]
        return found

    def common(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of common words, 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.times[at], 0)

    def log_probabilities(self, exact: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Base-10 logarithm for each word after the one before it, from the levels of both."""
        single = np.where(exact > 0, exact, middle_count(levels[:, 0]))
        before = np.append(self.common(np.array([END])), single[:-1])
        share = np.minimum(middle_count(levels[:, 1]) / np.maximum(before, 1), 1)
        return np.log10(PAIR_SHARE * share
                        + (1 - PAIR_SHARE) * (single + 1) / (self.total + self.distinct + 1))


def middle_count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts with so many powers of two up to them: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, 1.5 * 2.0 ** (levels.astype(np.float64) - 1) - 0.5, 0)


def common_words(words: DataFrame) -> DataFrame:
    """The most frequent words, at most ``COMMON_WORDS``; words of about the same count go together.

    Only the sizes of these groups, eight for each power of two, go to the driver for the choice.
    """
    group = F.floor(8 * F.log2("times"))
    sizes = words.groupBy(group.alias("group")).count().orderBy(F.desc("group")).collect()
    totals = itertools.accumulate(row["count"] for row in sizes)
    chosen = [row["group"] for row, total in zip(sizes, totals) if total <= COMMON_WORDS]
    return words.where(group >= chosen[-1] if chosen else F.lit(False))


def fit(training: DataFrame, words: DataFrame) -> Model:
    """Learns from all training texts; ``words`` has the word counts of the texts."""
    spark = training.sparkSession
    totals = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("total"),
                       F.count("*").alias("distinct")).first()
    top = common_words(words).toPandas()
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    shard_bits = max(1, min(24, int(totals["total"] // SHARD_TOKENS).bit_length()))
    folder = run_dir(spark, "language_model")
    ngram_filter(training, shard_bits).write.option("maxRecordsPerFile", FILE_SHARDS).parquet(folder)
    files = spark.read.schema("shard long").parquet(folder).select("_metadata.file_path").distinct()
    return Model(sorted(row["file_path"] for row in files.collect()), word[order],
                 top["times"].to_numpy(np.int64)[order], totals["total"], totals["distinct"], shard_bits)


def token_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of about ``BLOCK_TOKENS`` at a time and where texts start; a text is never split."""
    held, size = [], 0
    for words, starts in tokens(texts):
        held.append((words, starts[:-1] + size))
        size += len(words)
        if size >= BLOCK_TOKENS:
            yield joined(held, size)
            held, size = [], 0
    if held:
        yield joined(held, size)


def joined(blocks: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    words, starts = zip(*blocks)
    return np.concatenate(words), np.append(np.concatenate(starts), size)


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Scores of all texts by a model of those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    with a count), ``train_tokens``, ``base_score`` (from exact counts of single words, one
    added to each) and ``score``, the model's log10 probability of the text. A null text is
    empty: it has its end alone. Repeated rows score alike and count as often as they are
    there. Without training texts every score comes from the words' smoothing alone.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where("not held_out")
    words = word_counts(training).checkpoint()
    model = fit(training, words)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for found, starts in token_blocks(batch.column(1)):
                exact = shared.value.common(found)
                logs = shared.value.log_probabilities(exact, shared.value.word_levels(found))
                first = starts[:-1]
                rows += zip(np.diff(starts).tolist(),
                            np.add.reduceat((exact > 0).astype(np.int64), first).tolist(),
                            np.add.reduceat(np.log10(exact + 1.0), first).tolist(),
                            np.add.reduceat(logs, first).tolist(),
                            (part[~known].view(np.int64) for part, known in zip(
                                np.split(found, first[1:]), np.split(exact > 0, first[1:]))))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "held_out", "n_tokens", "common", "logs", "score", "rare"])

    scored = docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, common long, "
                             "logs double, score double, rare array<long>").checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("times") + 1)).alias("rare_logs"))
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("found", none)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", none) - F.col("n_tokens") * float(
            np.log10(model.total + model.distinct + 1))).alias("base_score"), "score")
