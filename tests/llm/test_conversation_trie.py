"""The tree of conversation beginnings, against one built turn by turn in memory."""

import hashlib
import random

import pytest

from almacen.llm.conversation_trie import DoubleArray, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string, depth int"


def expected(turns, ids=()):
    said = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in said.items()}
    members = {}
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], set()).add(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns():
    """Made-up chats over few sentences: shared beginnings, copies, a long one, and odd rows."""
    draw = random.Random(4)
    turns = []
    for conv in range(90):
        talk = [(draw.choice(["user", "bot", None]), draw.choice(["hi", "yes", "", None, "tell me more"])) for _ in range(draw.randint(1, 6))]
        turns += [(conv * 1000, i, role, text) for i, (role, text) in enumerate(talk)]
    for conv in range(1, 40):
        turns += [(conv, i, "user", "the same") for i in range(3)]
    turns += [(77, i, "user", f"line {i % 3}") for i in range(60)]
    turns += [(5, None, "user", "no number"), (5, None, "user", "no number"), (6, 1, "b", "tie"), (6, 1, "a", "tie 2"), (None, 1, "user", "no id"), (-9, 0, "é", "ñandú")]
    return [(*t, "clash", 7) for t in turns]


@pytest.mark.parametrize("shard_turns", [1, 25, 200_000])
def test_equals_a_tree_built_turn_by_turn(spark, shard_turns):
    turns, silent = made_up_turns(), [(123456,), (None,), (5,)]
    found = prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(silent, "conv_id long"), shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == expected(turns, [123456, 5])


def test_only_silent_conversations_and_an_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    assert [tuple(r) for r in prefix_trie(empty, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()] == expected([], [2, 3])
    assert prefix_trie(empty).count() == 0


def test_double_array_knows_its_sequences_only():
    draw = random.Random(2)
    sequences = sorted({tuple(draw.randint(1, 40) for _ in range(draw.randint(0, 5))) for _ in range(500)})
    trie = DoubleArray([list(s) for s in sequences])
    beginnings = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(trie.slots) == len(set(trie.slots)) == len(beginnings)
    for _ in range(2000):
        probe = [draw.randint(1, 41) for _ in range(4)]
        known = max(d for d in range(5) if tuple(probe[:d]) in beginnings)
        assert len(list(trie.walk(probe))) == known + 1
