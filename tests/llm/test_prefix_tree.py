"""The tree of shared beginnings against plain dictionaries; every conversation here is made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clickflow.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Rows of the tree of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def smallest(node):
        return min(members[node], key=lambda i: (i is None, i or 0))

    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if i is not None and len(conversations[i]) == len(node)))
        above = smallest(node[:-1]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((smallest(node), len(node), above, len(ids), len(children[node]), *totals[node], digest))
    return sorted(rows, key=repr)


def tree(spark, conversations, extra=None):
    rows = [(i, k, r or None, t or None, "x", "y") for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = prefix_tree.prefix_tree(turns, extra)
    assert found.columns == COLUMNS
    return sorted((tuple(r) for r in found.collect()), key=repr)


def branching(seed, n):
    """Conversations with shared beginnings, copies, long ones, and odd turns."""
    draw = random.Random(seed)
    turns = [("user", "Hi"), ("assistant", "Hello é"), ("", ""), ("user", ""), ("user", "What?"), ("u", "serHi")]
    out = {i: [draw.choice(turns[: draw.randint(1, 6)]) for _ in range(draw.randint(1, 6))] for i in range(n)}
    out |= {n + i: [("system", "Be kind."), *out[i]] for i in range(0, n, 3)}
    out |= {3 * n + i: out[5] for i in range(20)}
    out |= {5 * n: [("user", "again")] * 300, 5 * n + 1: [("user", "again")] * 299 + [("user", "end")], None: [("user", "Hi")]}
    return out


@pytest.mark.parametrize("shard_bytes", [300, 4 << 20])
def test_nodes(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(prefix_tree, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(prefix_tree, "IDS", 8)
    conversations = branching(1, 60)
    assert tree(spark, conversations) == expected(conversations)


def test_conversations_without_turns(spark):
    conversations = {1: [("user", "Hi")], 2: [], 3: []}
    extra = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert tree(spark, conversations, extra) == expected(conversations)
    assert tree(spark, {}) == []


def test_double_array_keeps_children_apart():
    draw, trie, children, nodes = np.random.default_rng(3), prefix_tree.DoubleArray(4), {}, [0]
    for _ in range(300):
        node = nodes.pop(0)
        codes = np.unique(draw.integers(1, 500, draw.integers(1, 30)))
        trie.add(node, codes)
        children[node] = codes
        nodes += trie.step(np.full(len(codes), node), codes).tolist()
    cells = [c for node, codes in children.items() for c in trie.step(np.full(len(codes), node), codes)]
    assert len(set(cells)) == len(cells)
    with pytest.raises(KeyError):
        trie.step(np.array([0]), np.setdiff1d(np.arange(1, 400), children[0])[:1])
