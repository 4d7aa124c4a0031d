"""The tree of conversation beginnings, and sums over subtrees, against plain recursion."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from fleetcost.llm import prefix_trie, tree_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_version(conversations):
    """``conversations``: the turns of each id, in order, as pairs of role and text."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    leaves, saved, out = {}, {}, []
    for b in sorted(members, key=len, reverse=True):
        leaves[b] = sum(leaves[c] for c in children[b]) or 1
        saved[b] = sum(saved[c] for c in children[b]) + (len(members[b]) - 1) * (len(b[-1][1]) if b else 0)
        ends = ",".join(str(c) for c in sorted(members[b]) if len(conversations[c]) == len(b))
        out.append((min(members[b]), len(b), min(members[b[:-1]]) if b else None, len(members[b]), len(children[b]), leaves[b], saved[b],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def test_trie_equals_plain_recursion(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    rng = random.Random(8)
    # Made-up turns; few different ones, so that beginnings are shared.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hello", "ü𝄞"]))
    long = [turn() for _ in range(150)]
    conversations = {i: [turn() for _ in range(rng.randrange(6))] for i in range(60)}
    conversations |= {100 + i: long[:rng.choice([20, 149, 150])] for i in range(30)} | {200 + i: long for i in range(40)} | {-5: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (3,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()), key=lambda r: r[:2])
    assert got == plain_version(conversations)


def test_no_conversations_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi", "")] * 2, SCHEMA)
    assert sorted(r["depth"] for r in prefix_trie.prefix_trie(twice).collect()) == [0, 1, 2]


def test_subtree_sums_of_odd_shapes(spark):
    rng = random.Random(9)
    parent = {0: None} | {i: i - 1 for i in range(1, 70)}  # a chain
    parent |= {i: rng.choice([0, 35, 69, *range(70, i)]) for i in range(70, 200)}  # bushes on it
    parent |= {i: 200 for i in range(201, 240)} | {200: None, 240: None}  # a star and a single node
    depth, below = {}, defaultdict(int)
    for i in sorted(parent):
        depth[i] = 0 if parent[i] is None else depth[parent[i]] + 1
        at = i
        while at is not None:
            below[at] += i
            at = parent[at]
    nodes = spark.createDataFrame([(i, p, depth[i], i) for i, p in parent.items()], "id long, parent long, depth int, v long")
    assert {r["id"]: r["v"] for r in tree_sums.subtree_sums(nodes, ["v"]).collect()} == below
