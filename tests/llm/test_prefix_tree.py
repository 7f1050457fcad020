"""The tree of conversations, against plain dictionaries of their beginnings."""

import hashlib
import random

import pytest

from blotter.llm import prefix_tree as pt
from blotter.llm.radix_tree import Node, common_length, insert


def nodes_of(conversations):
    """All nodes of ``{conv_id: turns}``, counted for every beginning by itself."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    out = []
    for start, ids in members.items():
        below = {s: m for s, m in members.items() if s[: len(start)] == start}
        children = sum(len(s) == len(start) + 1 for s in below)
        leaves = sum(not any(len(t) == len(s) + 1 and t[: len(s)] == s for t in below) for s in below)
        saved = sum((len(m) - 1) * len(s[-1][1].encode()) for s, m in below.items() if s)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(start))))
        parent = min(members[start[:-1]]) if start else None
        out.append((min(ids), len(start), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def invented_conversations(seed, n=150):
    """Made-up chats that often begin alike, are copies of others or stop where others go on."""
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice(["", "é", "yes", "no", "tell me more", f"number {rnd.randrange(300)}"]))
    chats = {}
    for i in rnd.sample(range(-20, 5000), n):
        start = rnd.choice(list(chats.values())) if chats and rnd.random() < 0.7 else []
        chats[i] = start[: rnd.randint(0, len(start))] + [turn() for _ in range(rnd.choice([0, 0, 1, 3]))]
    return chats


@pytest.mark.parametrize("tree_turns", [pt.TREE_TURNS, 9])
def test_nodes_equal_a_count_of_every_beginning(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(pt, "TREE_TURNS", tree_turns)
    chats = invented_conversations(tree_turns)
    rows = [(i, k, role or None, text or None, "x") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = pt.turn_ids(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string").repartition(3))
    all_ids = spark.createDataFrame([(i,) for i in chats], "conv_id long").join(ids, "conv_id", "left")
    assert sorted(tuple(r) for r in pt.prefix_tree(all_ids).collect()) == nodes_of(chats)


def test_copies_split_over_many_trees_are_one_node(spark, monkeypatch):
    monkeypatch.setattr(pt, "TREE_TURNS", 5)
    chats = {i: [("user", "hello"), ("assistant", "hi")] + [("user", "bye")] * (i % 50 == 0) for i in range(400)}
    rows = [(i, k, *turn) for i, turns in chats.items() for k, turn in enumerate(turns)]
    found = pt.prefix_tree(pt.turn_ids(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert sorted(tuple(r) for r in found.collect()) == nodes_of(chats)


def test_order_of_turns_and_odd_rows(spark):
    # a null place comes first; rows without a conversation are left out; repeated rows stay repeated
    rows = [(1, None, "user", "a"), (1, 2, "user", "c"), (1, 1, None, None), (None, 1, "user", "z"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    found = pt.prefix_tree(pt.turn_ids(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert sorted(tuple(r) for r in found.collect()) == nodes_of({1: [("user", "a"), ("", ""), ("user", "c")], 2: [("user", "a")] * 2})
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert pt.prefix_tree(pt.turn_ids(none)).collect() == []


def test_tree_grows_through_all_layouts():
    rnd = random.Random(2)
    keys = [bytes([a, b]) + rnd.randbytes(rnd.randint(0, 3)) for a in (0, 255, 7) for b in range(0, 256, {0: 1, 255: 6, 7: 20}[a])] * 2 + [b""]
    root = Node(b"")
    for i, key in enumerate(keys):
        insert(root, key, i)
    found, todo = {}, [(b"", root)]
    while todo:
        start, node = todo.pop()
        for value in node.values:
            found[value] = start
        for byte, below in node.following():
            assert node.next(byte) is below
            todo.append((start + bytes([byte]) + below.shared, below))
    assert found == dict(enumerate(keys))
    assert common_length(b"abc", b"abd") == 2 and common_length(b"", b"x") == 0 and common_length(b"ab", b"abc") == 2
