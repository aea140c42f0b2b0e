"""Shared beginnings of conversations against a tree built in memory. All turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

from cardwatch.llm.conversation_trie import shared_beginnings

TURN = "conv_id long, turn int, role string, text string, depth int, key string"


def tree(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    rows, below = [], {}
    for start in sorted(members, key=len, reverse=True):
        saved = (len(members[start]) - 1) * len(start[-1][1]) if start else 0
        below[start] = (sum(below[c][0] for c in children[start]) or 1, saved + sum(below[c][1] for c in children[start]))
        ends = ",".join(str(c) for c in sorted(conversations) if conversations[c] == start)
        parent = min(members[start[:-1]]) if start else None
        rows.append((min(members[start]), len(start), parent, len(members[start]), len(children[start]), *below[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations: dict[int, tuple]) -> list[tuple]:
    rows = [(c, n, role, text, 0, "k") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 0, "k") for c in conversations]
    return sorted(map(tuple, shared_beginnings(spark.createDataFrame(rows, TURN).repartition(5)).collect()), key=str)


def test_tree_equals_one_built_in_memory(spark):
    rng = random.Random(5)
    made_up = {c: tuple((rng.choice(["user", "bot"]), rng.choice(["hi", "", "été 文"])) for _ in range(rng.randrange(6))) for c in range(-20, 60)}
    copies = {c: (("user", "same"), ("bot", "same")) for c in range(5000, 14000, 97)}
    long_ones = {90: tuple(("user", str(n)) for n in range(150)), 91: tuple(("user", str(n)) for n in range(9)) + (("bot", "x"),)}
    conversations = made_up | copies | long_ones
    assert found(spark, conversations) == tree(conversations)


def test_nulls_and_repeats(spark):
    rows = [(1, 1, None, "a", 0, ""), (2, 1, "", "a", 0, ""), (3, 1, "", None, 0, ""), (None, 1, "", "a", 0, ""), (4, 1, "", "a", 0, ""), (4, 1, "", "a", 0, "")]
    got = shared_beginnings(spark.createDataFrame(rows, TURN)).collect()
    want = tree({1: (("", "a"),), 2: (("", "a"),), 3: (("", ""),), 4: (("", "a"), ("", "a"))})
    assert sorted(map(tuple, got), key=str) == want


def test_only_turnless_conversations_and_none_at_all(spark):
    assert found(spark, {3: (), 2: ()}) == tree({3: (), 2: ()})
    assert shared_beginnings(spark.createDataFrame([], TURN)).collect() == []
