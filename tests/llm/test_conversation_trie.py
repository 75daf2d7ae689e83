"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from farebox.llm.conversation_trie import conversation_trie
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, path string, sizes int"


def expected(conversations):
    """Nodes of conversations given as lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    nodes, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids, below = members[node], children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(node) and (len(ids) - 1) * len(node[-1][1].encode()))
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        nodes[min(ids), len(node)] = (parent, len(ids), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


#: Made-up chats: equal ones, one that opens another, one far longer than all others, and texts that only differ in where the role ends.
CHATS = {
    0: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    1: [("system", "be kind"), ("user", "hi")],
    2: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    3: [("user", "ç" * 5000)],
    4: [("", "")],
    5: [("user", "a"), ("user", "a"), ("user", "a")],
    6: [("usera", ""), ("user", "a")],
    7: [("user", f"again {i}") for i in range(300)],
    8: [("user", f"again {i}") for i in range(299)],
    -12: [("system", "be kind"), ("user", "bye")],
    9: [],
    10: [],
} | {i: [("system", "be kind"), ("user", f"question {i % 40}")] for i in range(100, 180)}


def rows(chats):
    return [(c, i, role or None, text or None, "x", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("most", [1000, 2])
def test_nodes_agree_with_a_plain_trie(spark, most):
    chats = {c: turns for c, turns in CHATS.items() if most == 1000 or len(turns) < 200}
    turns = spark.createDataFrame(rows(chats), SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = conversation_trie(turns, ids, most=most).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected(chats)
    assert len(found) == len(expected(chats))


def test_order_and_rows_without_number_or_conversation(spark):
    # Made-up turns: a null number comes first, a repeated row is told twice.
    told = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (None, 1, "user", "c")]
    turns = spark.createDataFrame([(*r, None, None) for r in told], SCHEMA)
    found = conversation_trie(turns).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected({1: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    lone = conversation_trie(none, none.select("conv_id").unionByName(spark.range(1).select(F.col("id").alias("conv_id")))).first()
    assert (lone.conv_id, lone.depth, lone.n_convs, lone.n_leaves) == (0, 0, 1, 1)
