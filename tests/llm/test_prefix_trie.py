"""The prefix trie against a plain one."""

import hashlib
import random

import pytest

from custodia.llm import prefix_trie as ops


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations: dict) -> set:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        n_children = sum(len(other) == len(node) + 1 for other in below)
        rows.add((min(ids), len(node), parent, len(ids), n_children, sum(other not in parents for other in below), saved, sha(ends)))
    return rows


def frame(spark, conversations):
    return spark.createDataFrame(list(conversations.items()), f"conv_id bigint, turns {ops.TURNS}")


# The smallest sketch has so many collisions that it proves few singletons.
@pytest.mark.parametrize("cells", [2**28, 8])
def test_trie_equals_a_plain_one(spark, monkeypatch, cells):
    monkeypatch.setattr(ops, "MOST_CELLS", cells)
    rng = random.Random(cells)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "é b", "long text"]))
    conversations = {i: tuple(turn() for _ in range(rng.randrange(7))) for i in range(-5, 140)}
    conversations |= {i: (("user", "hello"), ("assistant", f"{i}")) for i in range(200, 260)}
    conversations |= {i: (("user", "hello"), ("assistant", "same")) for i in range(300, 330)}
    conversations[400] = tuple(("user", str(i)) for i in range(300))
    found = [tuple(row) for row in ops.prefix_trie(frame(spark, conversations)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, "first"), (1, 0, "a", None), (2, 0, "a", "x"), (2, 0, "a", "x")]
    gathered = ops.gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    turns = {row.conv_id: [tuple(turn) for turn in row.turns] for row in gathered.collect()}
    assert turns == {1: [("", "first"), ("a", ""), ("b", "two")], 2: [("a", "x"), ("a", "x")]}


def test_odd_conversations(spark):
    schema = f"conv_id bigint, turns {ops.TURNS}, digests string"
    rows = [(None, [("a", "b")], "x"), (1, None, None), (1, None, "y"), (2, [(None, None)], None), (3, [("", "")], None)]
    found = {tuple(row)[:6] for row in ops.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0, None, 3, 1, 1), (2, 1, 1, 2, 0, 1)}
    assert ops.prefix_trie(spark.createDataFrame([], schema)).collect() == []
