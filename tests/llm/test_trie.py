"""The tree of shared beginnings against plain loops."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from pricewake.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, length string"


def rebuilt(rows):
    """Each conversation's turns after it took its block's first conversation's opening."""
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    kids, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not kids[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            kids[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else -1, len(m), kids[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def found(tree):
    return sorted(tuple(r) for r in tree.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(-1))).collect())


def test_tree_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(trie, "SLICE", 4)
    monkeypatch.setattr(trie, "ID_BITS", 3)
    rng = random.Random(12)
    # Made-up turns: few texts, so that many conversations start alike.
    rows = [(c, t if t else None, rng.choice(("user", None)), rng.choice(("yes", "é🙂", None)), "x")
            for c in [*range(0, 130), *range(205, 260), 1001] for t in range(rng.randint(1, 12))]
    rows += [(2, 5, "user", "twice", "x")] * 2 + [(None, 1, "user", "lost", "x")]
    conversations = spark.createDataFrame(rows, SCHEMA)
    marks = trie.turn_marks(conversations)
    got = trie.prefix_tree(trie.with_shared_openings(marks))
    assert got.dtypes == [*((c, "bigint") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                    "saved_tokens")), ("ends_sha256", "string")]
    plain = rebuilt([r for r in rows if r[0] != 2])
    assert found(trie.prefix_tree(trie.with_shared_openings(trie.turn_marks(conversations.filter("conv_id <> 2"))))) == expected(plain)
    assert got.filter("depth = 0").first()["n_convs"] == len(plain) + 1
    assert trie.prefix_tree(trie.turn_marks(conversations.limit(0))).count() == 0


def test_contraction_sums_chains_and_stars(spark):
    rng = random.Random(5)
    up = {0: None} | {i: i - 1 if i < 60 else rng.choice((0, 30, i - 1)) for i in range(1, 200)} | {500: None}
    nodes = spark.createDataFrame([(str(i), None if p is None else str(p), i, 1) for i, p in up.items()],
                                  "node string, up string, x long, n long")
    x, n = dict(zip(up, up)), dict.fromkeys(up, 1)
    for i in sorted(up, reverse=True):
        if up[i] is not None:
            x[up[i]] += x[i]
            n[up[i]] += n[i]
    got = {int(r["node"]): (r["x"], r["n"]) for r in trie.subtree_totals(nodes, ["x", "n"]).collect()}
    assert got == {i: (x[i], n[i]) for i in up}
