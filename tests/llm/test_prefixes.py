"""The trie of conversations against a plain one, over made-up turns, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import prefixes

TURN = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(turns, ids):
    said = defaultdict(list, {c: [] for c in ids if c is not None})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: [turn[2:] for turn in sorted(own)] for conv, own in said.items()}
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, own in said.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, saved + sum(x for _, x in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        yield (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("nodes", [3, 40, 20_000])
def test_trie_matches_a_plain_one(spark, monkeypatch, nodes):
    monkeypatch.setattr(prefixes, "NODES", nodes)
    rng = random.Random(3)
    turns = []
    for conv in range(60):  # many begin alike, some are the same throughout
        turns += [(conv, k, "user", rng.choice(["yes", "no", "É"]) if k else "hello", None) for k in range(rng.randint(1, 6))]
    turns += [(60, k, "user", "hello", None) for k in range(80)]  # one long conversation
    turns += [(61, None, None, None, None), (61, None, "user", "x", None), (None, 1, "user", "lost", None), turns[0], turns[0]]
    ids = [70, 71, None, 3]
    table = spark.createDataFrame(turns, TURN).repartition(4)
    got = prefixes.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id bigint")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(turns, ids), key=str)


def test_rolled_up_sums_match_sums_from_below():
    rng = np.random.default_rng(2)
    parents = [-1 if k % 50 == 0 else int(rng.integers(k // 50 * 50, k)) for k in range(400)] + list(range(399, 599))
    values = rng.integers(0, 9, (600, 2))
    expected = values.copy()
    for node in range(599, -1, -1):
        if parents[node] >= 0:
            expected[parents[node]] += expected[node]
    assert (prefixes.rolled_up(parents, values) == expected).all()


def test_no_conversations_give_no_nodes(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURN)).collect() == []
