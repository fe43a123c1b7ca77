"""The tree of shared beginnings of conversations, built as a burst trie.

A node stands for a distinct sequence of first turns. Conversations are suffix containers
below the heads of the trie. A container with too many sequences bursts: it becomes a head
and the next turn deals its sequences to new containers. Those that are left are sorted,
each in one task, and swept into nodes; what they add up to completes the heads.

Every turn is a record of fixed width, so the turns of a conversation are one string and
conversations with the same first turns lie next to each other when sorted.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.text import word_count
from martflow.session import run_dir

# Base64 characters of a turn: 16 bytes of its hash and 5 with its number of words.
RECORD = 28
# Equal conversations travel as lists of ids; a list covers 2**12 neighbouring ids.
LIST_BITS = 12
# Heads go to the driver and to all tasks, so there are never more than this.
MOST_HEADS = 50_000
NO_ENDS = hashlib.sha256().hexdigest()
SEQUENCE = "path string, part long, ids string, members long, least long"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its roles and texts by ``turn``, from one row per turn.

    A null turn comes first, equal ones follow by role and text, and a repeated row is a
    turn of its own. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns")
    ).withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _record(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.base64(F.unhex(F.concat(digest, F.lpad(F.hex(word_count(text)), 10, "0"))))


def _words(record: str) -> int:
    return int.from_bytes(base64.b64decode(record)[16:], "big")


def _longer(key: bytes, record: str) -> bytes:
    """The key of a sequence with one more turn."""
    return hashlib.md5(key + record.encode()).digest()


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sequences and conversations of a batch start with each sequence of turns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        found = {b"": [b"", "", 0, 0, 0, None]}
        for path, members, least in zip(*(batch[c].to_pylist() for c in ("path", "members", "least"))):
            key = b""
            for at in range(0, len(path) + 1, RECORD):
                if at:
                    record = path[at - RECORD:at]
                    parent, key = key, _longer(key, record)
                    entry = found.setdefault(key, [parent, record, at // RECORD, 0, 0, None])
                else:
                    entry = found[key]
                entry[3] += 1
                entry[4] += members
                entry[5] = least if entry[5] is None else min(least, entry[5])
        columns = [list(found), *map(list, zip(*found.values()))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.binary(), pa.binary(), pa.string(), *[pa.int64()] * 4])],
            ["key", "parent", "record", "depth", "sequences", "members", "least"])


class Head(NamedTuple):
    """A sequence of first turns whose container has burst."""

    key: bytes
    parent: bytes
    record: str
    depth: int
    members: int
    least: int


@dataclass(slots=True)
class Node:
    """A sequence of first turns while the sequences that start with it are swept."""

    depth: int
    words: int
    above: Node | None
    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None

    def add(self, members: int, least: int) -> None:
        self.members += members
        self.least = least if self.least is None else min(self.least, least)

    def close(self) -> None:
        """Complete the node and add it to the one above."""
        self.saved += (self.members - 1) * self.words
        self.leaves = self.leaves or 1
        self.above.add(self.members, self.least)
        self.above.children += 1
        self.above.leaves += self.leaves
        self.above.saved += self.saved

    def row(self, parent: int | None) -> tuple:
        return (self.least, self.depth, parent, self.members, self.children, self.leaves,
                self.saved, self.ends.hexdigest() if self.ends else NO_ENDS)


def _sweep(rows: Iterator[tuple], heads: dict[bytes, int]) -> Iterator[tuple]:
    """Nodes of sorted containers, and for each container a row with what it adds to its head."""
    current, head, path, opened, nodes = None, None, "", [], []

    def finish() -> Iterator[tuple]:
        while len(opened) > 1:
            opened.pop().close()
        top = opened[0]
        for node in nodes:
            yield (None, *node.row(heads[head] if node.above is top else node.above.least))
        yield (head, *top.row(None))

    for container, above, depth, turns, ids, members, least in rows:
        if container != current:
            if opened:
                yield from finish()
            current, head, path, nodes = container, above, turns[:depth * RECORD], []
            opened = [Node(depth, 0, None)]
        first = opened[0].depth
        same = first
        most = min(len(opened) - 1 + first, len(turns) // RECORD)
        while same < most and turns.startswith(path[same * RECORD:(same + 1) * RECORD], same * RECORD):
            same += 1
        while len(opened) > same - first + 1:
            opened.pop().close()
        for at in range(same * RECORD, len(turns), RECORD):
            node = Node(at // RECORD + 1, _words(turns[at:at + RECORD]), opened[-1])
            opened.append(node)
            nodes.append(node)
        path, last = turns, opened[-1]
        last.add(members, least)
        if last.ends is None:
            last.ends = hashlib.sha256(ids.encode())
        else:
            last.ends.update(f",{ids}".encode())
    if opened:
        yield from finish()


def _node_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.binary(), *[pa.int64()] * 7, pa.string()]
    names = ["head", *(field.split()[0] for field in NODE.split(", "))]
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*some), types)], names)


def _complete(heads: list[Head], added: dict[bytes, tuple]) -> list[tuple]:
    """Rows of the heads, from the deepest up, with what containers and lower heads add."""
    nodes = {h.key: Node(h.depth, _words(h.record) if h.record else 0, None, h.members, h.least)
             for h in heads}
    digests = {}
    for head in sorted(heads, key=lambda h: -h.depth):
        node, more = nodes[head.key], added.get(head.key)
        if more:
            node.children += more.children
            node.leaves += more.leaves
            node.saved += more.saved
            digests[head.key] = more.ends
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.words
        if head.depth:
            above = nodes[head.parent]
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
    return [(*nodes[h.key].row(nodes[h.parent].least if h.depth else None)[:-1],
             digests.get(h.key, NO_ENDS)) for h in heads]


def _burst(sequences: DataFrame, container_size: int) -> list[Head]:
    """The root and all sequences of first turns that too many longer ones start with."""
    turns = sequences.agg(F.sum(F.length("path") / RECORD + 1)).first()[0] or 0
    most = max(container_size, turns / MOST_HEADS)
    counted = sequences.select("path", "members", "least").mapInArrow(
        _prefixes, "key binary, parent binary, record string, depth long, sequences long, "
                   "members long, least long")
    found = counted.groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("parent", "record", "depth")),
        F.sum("members").alias("members"), F.min("least").alias("least"),
        F.sum("sequences").alias("sequences"))
    heads = found.where((F.col("sequences") > most) | (F.col("depth") == 0)).drop("sequences")
    return [Head(bytes(h.key), bytes(h.parent), *h[2:]) for h in heads.collect()]


def conversation_trie(conversations: DataFrame, container_size: int = 4096) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations``.

    These have a ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``
    (null: empty). A conversation without turns is a member of the root only. Rows without a
    ``conv_id`` are left out, other columns are ignored, and an empty table has no nodes.

    ``n_convs`` conversations start with the sequence; ``conv_id`` is the smallest of them.
    ``saved_tokens`` adds up, over the node and all below it, the words of the last turn times
    the conversations that need not repeat it. ``ends_sha256`` is the digest of the
    comma-joined ids of the conversations that end there.

    A container holds at most ``container_size`` sequences, or more where there would be too
    many heads for the driver. The turns of one conversation must fit into a row.
    """
    spark = conversations.sparkSession
    folder = run_dir(spark, "conversation_trie")
    ids = F.sort_array(F.collect_list("conv_id"))
    conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.array_join(F.transform("turns", _record), ""), F.lit("")).alias("path")
    ).groupBy("path", F.shiftright(F.col("conv_id").cast("long"), LIST_BITS).alias("part")).agg(
        ids.alias("ids"), F.count("*").alias("members"), F.min("conv_id").alias("least")
    ).select("path", "part", F.array_join("ids", ",").alias("ids"), "members", "least").write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")

    heads = _burst(sequences, container_size)
    least = {h.key: h.least for h in heads}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = []
            for path in batch["path"].to_pylist():
                head, key, at = b"", b"", 0
                while key in least:
                    head, depth = key, at // RECORD
                    if at == len(path):
                        break
                    key = _longer(key, path[at:at + RECORD])
                    at += RECORD
                placed.append((key, head, depth))
            columns = list(zip(*placed)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()),
                 pa.array(columns[2], pa.int64()), *batch.columns],
                ["container", "head", "depth", *batch.schema.names])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["container", "head", "depth", "path", "ids", "members", "least"]
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))
        return _node_batches(_sweep(rows, least))

    placed = sequences.mapInArrow(deal, f"container binary, head binary, depth long, {SEQUENCE}")
    placed.repartition("container").sortWithinPartitions("container", "path", "part").mapInArrow(
        sweep, f"head binary, {NODE}").write.parquet(f"{folder}/swept")
    swept = spark.read.parquet(f"{folder}/swept")
    added = {bytes(r.head): r for r in swept.where("head is not null").groupBy("head").agg(
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))),
                   F.lit(NO_ENDS)).alias("ends")).collect()}
    return swept.where("head is null").drop("head").unionByName(
        spark.createDataFrame(_complete(heads, added), NODE))
