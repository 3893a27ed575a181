"""The prefix trie against one built by walking every conversation."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tavola.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def walked(rows, more=()):
    """The same nodes, found by going through every conversation turn by turn."""
    turns = defaultdict(list)
    for conv in more:
        turns[conv]
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, found in turns.items():
        path = tuple(turn[2:] for turn in sorted(found))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(path))
        yield (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
            leaves[path], saved[path], sha256(ends.encode()).hexdigest(),
        )


def by_node(rows):
    return sorted(map(tuple, rows), key=lambda row: row[:2])


@pytest.mark.parametrize("longest", [1, 3, 4, 21])
def test_trie_agrees_with_a_walk(spark, monkeypatch, longest):
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 7)
    draw = random.Random(longest)
    # Made-up turns from few texts, so that many conversations begin alike.
    rows = [
        (conv, turn, draw.choice(["user", "user", None]), draw.choice(["", "one", "one", "one two", None]))
        for conv in draw.sample(range(1000), 120) for turn in range(draw.randint(1, longest))
    ]
    found = prefix_trie.build(spark.createDataFrame(rows, SCHEMA)).collect()
    assert by_node(found) == by_node(walked(rows))


def test_odd_conversations(spark):
    rows = [
        (5, None, None, None), (5, None, "user", "b"), (5, 1, "user", "a"), (5, 1, "user", "a"), (None, 1, "user", "a"),
        (7, 3, "", ""), (8, 1, "user", "x" * 200_000), (9, 1, "1:", "a"), (10, 1, "1", ":a"), (-3, 1, "", None),
    ]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA + ", node int, depth int")
    more = spark.createDataFrame([(1,), (7,), (None,)], "conv_id long")
    assert by_node(prefix_trie.build(frame, more).collect()) == by_node(walked(rows, [1, 7]))
    assert by_node(prefix_trie.build(frame.limit(0), more).collect()) == by_node(walked([], [1, 7]))
    assert prefix_trie.build(frame.limit(0)).collect() == []


def test_a_group_spread_over_tasks_is_numbered_through(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 1, id) as conv", "5000 - id as turn")
    found = prefix_trie.numbered(rows.repartition(7), "conv", "turn").where("conv = 1").orderBy("turn").collect()
    assert [row["at"] for row in found] == list(range(1, len(found) + 1))
