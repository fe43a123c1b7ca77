"""The tree of shared beginnings against one built from all sequences in plain Python.

The turns are made up for the test.
"""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from martflow.llm.conversation_trie import conversation_trie, ordered_turns

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Rows of all nodes; -1 stands for the parent of the root."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not children[node]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node],
                   leaves[node], saved[node], digest(ends.get(node, []))) for node, ids in members.items())


def found(nodes):
    return sorted(tuple(-1 if value is None else value for value in row) for row in nodes.collect())


@pytest.fixture(scope="module")
def conversations():
    chosen = random.Random(11)
    say = lambda: (chosen.choice(["user", "assistant", None]), chosen.choice(["yes", "a b", "", None, "é 漢字"]))
    shared = [say() for _ in range(30)]
    rows = [(i, shared[:chosen.randint(0, 30)] + [say() for _ in range(chosen.randint(0, 3))])
            for i in range(250)]
    return rows + [(i, [("user", "same words here")]) for i in range(250, 9000)] + [
        (9001, []), (9002, [say() for _ in range(700)])]


@pytest.mark.parametrize("container_size", [1, 7, 4096])
def test_nodes_match_plain_python(spark, conversations, container_size):
    table = spark.createDataFrame(
        conversations, "conv_id long, turns array<struct<role: string, text: string>>").withColumns(
        {"path": F.lit(1), "members": F.lit("x"), "key": F.lit(None).cast("string")}).repartition(5)
    assert found(conversation_trie(table, container_size)) == expected(conversations)


def test_turns_are_ordered_and_kept(spark):
    rows = [(1, 2, "user", "last"), (1, None, None, "first"), (1, 1, "b", "x"), (1, 1, "a", "z"),
            (1, 1, "a", "z"), (None, 1, "user", "of no conversation")]
    got = ordered_turns(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [
        (1, [("", "first"), ("a", "z"), ("a", "z"), ("b", "x"), ("user", "last")])]


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(ordered_turns(spark.createDataFrame([], TURNS))).count() == 0
