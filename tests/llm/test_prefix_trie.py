"""The conversation trie against one built in memory; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wardline.llm import prefix_trie
from wardline.llm.prefix_trie import build_prefix_trie


def built(conversations: dict[int, list[tuple[str, str]]]):
    """The same nodes from plain dictionaries."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    found = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("queue_limit", [500_000, 2])
def test_equals_trie_in_memory(spark, monkeypatch, queue_limit):
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", 7)
    monkeypatch.setattr(prefix_trie.subtree_totals, "__defaults__", (queue_limit,))
    random = np.random.default_rng(5)
    conversations = {c: [("user" if k % 2 == 0 else "bot", " ".join(["hm"] * int(random.integers(0, 3)))) for k in range(random.integers(1, 6))] for c in range(-3, 300)}
    conversations |= {c: [("user", "hello there")] * 3 for c in range(5000, 5200)}  # a large group of copies
    conversations[7000] = [("user", f"point {k % 5}") for k in range(60)]  # a long one, and others that leave it on the way
    conversations |= {7000 + k: conversations[7000][: 9 * k] + [("user", "bye")] for k in range(1, 7)}
    rows = [(c, k if k else None, r, t or None, 0) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    silent = spark.createDataFrame([(9000,), (9001,), (None,)], "conv_id long")
    conversations |= {9000: [], 9001: []}
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(6)
    found = build_prefix_trie(turns, silent).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == built(conversations)


def test_ties_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, None, "b"), (1, 0, "", "b"), (1, 0, "x", "a"), (2, 5, "", "b")], "conv_id long, turn long, role string, text string")
    found = build_prefix_trie(turns)
    assert found.count() == build_prefix_trie(turns.repartition(3)).intersect(found).count()
    assert build_prefix_trie(turns.limit(0)).count() == 0
