"""Packs tokenized documents into fixed-length training sequences.

Every document becomes its token ids and one end id. A document longer than a
sequence is cut into full pieces, with the remainder as its first piece; full
pieces are sequences of their own. The other pieces are packed by minimum bin
slack: for one sequence at a time, a bitset subset-sum over the lengths still
available finds the fullest combination that contains the longest of them.

The search needs only how many pieces there are of each length, a table with at
most one row per length. A combination is taken as often as the counts allow, so
the plan has at most as many combinations as there are lengths, whatever the
number of documents. Pieces then find their place by their rank among the pieces
of the same length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.running import with_total_before
from martflow.session import shared_dir

# How text is split before byte pairs are merged, as published with the vocabulary.
SPLIT_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
                 r"""|\s++$|\s+(?!\S)|\s""")
END_OF_TEXT = "<|endoftext|>"
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict[str, object] = {}


def byte_pair_encoder(rank_file: str):
    """The byte-level tokenizer of a rank file, loaded once per Python process."""
    if rank_file not in _encoders:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in (line.split() for line in lines if line.strip())}
        _encoders[rank_file] = tiktoken.Encoding(
            os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)})
    return _encoders[rank_file]


def token_ids(encoder, text: str | None) -> np.ndarray:
    """Token ids of a text and the end id; the end-of-text marker is one token."""
    ids = encoder.encode(text or "", allowed_special="all")
    ids.append(END_ID)
    return np.array(ids, dtype="<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces: full ones, after a first one with the remainder."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(docs: DataFrame, rank_file: str, capacity: int) -> DataFrame:
    """One row per piece of every document, from a column ``doc_id`` and a column ``text``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(rank_file)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(encoder, text.as_py())
                rows += [(doc_id.as_py(), i, start, length,
                          zlib.crc32(ids[start:start + length].tobytes()))
                         for i, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field
                 in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths of one sequence: the longest available one and the best filling of the rest.

    Bit ``n`` of ``reach`` says that some of the lengths seen so far add up to ``n``.
    A length that is there ``c`` times is added in steps of 1, 2, 4, ... and the
    remainder, which makes every multiple up to ``c``.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & full
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = [longest]
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def slack_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, last rank + 1, first sequence, uses, offset).

    ``uses`` pieces of the length stand side by side from ``offset`` in each sequence.
    """
    counts = {length: count for length, count in counts.items() if count}
    taken: Counter = Counter()
    places, sequence = [], 0
    while counts:
        chosen = Counter(fullest(counts, capacity))
        repeats = min(counts[length] // uses for length, uses in chosen.items())
        offset = 0
        for length, uses in chosen.items():
            first = taken[length]
            taken[length] += uses * repeats
            places.append((length, first, taken[length], sequence, uses, offset))
            offset += length * uses
            counts[length] -= uses * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return places


def pack(docs: DataFrame, rank_file: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the search finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence. A null
    or empty text is the end id alone. Repeated rows and rows with a null id are
    packed like any other; other columns are not read. No rows give no rows.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, rank_file, capacity).checkpoint()
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in short.groupBy("length").count().collect()}
    plan = np.array(slack_plan(counts, capacity), dtype=np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # One sorted key for (length, first rank); ranks stay far below 2**50.
    starts = (plan[:, 0] << 50) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(starts, (length << 50) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield (columns.append_column("sequence_id", pa.array(row[:, 3] + nth // row[:, 4]))
                   .append_column("offset", pa.array(row[:, 5] + nth % row[:, 4] * length)))

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    ranked = with_total_before(short.withColumn("key", key), "length", "key", F.lit(1),
                               ["doc_id", "piece", "ids_crc32"], "rank")
    placed = ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")
    return placed.unionByName(whole)
