"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from qalam.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """{(smallest member, depth): the other columns}; ``conversations`` maps ids to lists of (role, text)."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = {}
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if all(len(conversations[c]) == len(p) for c in members[p])]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out[min(ids), len(path)] = (parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def _found(spark, conversations, capacity, extra=()):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *extra]], "conv_id long")
    got = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, capacity).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in got}
    assert len(found) == len(got)
    return found


@pytest.mark.parametrize("capacity", [1, 4, 1000])
def test_trie_equals_one_built_by_turn(spark, capacity):
    rng = random.Random(capacity)
    # Made-up turns from a small choice, so that many beginnings coincide; some conversations have none.
    choice = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", "")]
    conversations = {c: [rng.choice(choice[: 1 + c % 4]) for _ in range(rng.randrange(6))] for c in range(-3, 60)}
    conversations[70] = conversations[71] = conversations[72] = [("user", "long")] * 9
    assert _found(spark, conversations, capacity) == plain_trie(conversations)


def test_more_bursts_than_allowed_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(pt, "MOST_BURSTS", 2)
    conversations = {c: [("user", "same")] * 5 + [("user", str(c % 3))] for c in range(9)}
    assert _found(spark, conversations, 2) == plain_trie(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 3, "u", "x"), (1, 3, "u", "x"),
            (2, 5, "", ""), (2, 4, "u", "first"), (2, 6, "u", "x"), (2, 7, "u", "x")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", node string")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in pt.prefix_trie(df).collect()}
    same = [("u", "first"), ("", ""), ("u", "x"), ("u", "x")]
    assert got == plain_trie({1: same, 2: same})


def test_no_conversations(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
