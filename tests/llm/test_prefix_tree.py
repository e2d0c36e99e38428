"""The tree of shared beginnings against a brute-force one, and digests of long lists."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import digests, prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def _tree(conversations: dict[int, list]) -> dict[tuple, tuple]:
    members: dict[tuple, list] = defaultdict(list)
    for c, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(c)
    found = {}
    for path, held in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        found[min(held), len(path)] = (min(members[path[:-1]]) if path else None, len(held), len(children), len(leaves), saved)
    return found


def test_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SLICE_BLOCKS", 2)
    draw = random.Random(5)
    # Made-up turns of few kinds, so that many conversations share their beginnings; one is very long.
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["yes", "é", ""])) for _ in range(draw.choice([1, 2, 8, 9, 20]))] for c in range(60)}
    conversations |= {c: conversations[7] for c in range(60, 75)} | {80: [("user", "yes")] * 70, 81: [("user", "yes")] * 45 + [("user", "no")], 90: []}
    rows = [(c, n if n else None, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], TURNS).withColumn("depth", F.lit("clash"))
    blocks = prefix_tree.conversation_blocks(turns, spark.createDataFrame([(90,), (80,)], "conv_id long"))
    found = {(r["first"], r["depth"]): (r["parent_first"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"])
             for r in prefix_tree.prefix_tree(blocks).collect()}
    assert found == _tree(conversations)
    ends = defaultdict(set)
    for r in prefix_tree.last_nodes(blocks).collect():
        ends[r["node"]].add(r["conv"])
    same = defaultdict(set)
    for c, said in conversations.items():
        same[tuple(said)].add(c)
    assert sorted(map(sorted, ends.values())) == sorted(map(sorted, same.values()))


def test_no_conversations_no_tree(spark):
    assert prefix_tree.prefix_tree(prefix_tree.conversation_blocks(spark.createDataFrame([], TURNS))).count() == 0


def test_digests_of_lists_in_parts(spark, monkeypatch):
    monkeypatch.setattr(digests, "RANGE", 10)
    rows = spark.range(-50, 1000).select((F.col("id") % 7).alias("g"), "id")
    found = {r["g"]: r["digest"] for r in digests.list_digests(rows.union(rows), "g", "id").collect()}
    lists: dict = defaultdict(list)
    for i in range(-50, 1000):
        lists[i % 7 if i >= 0 else -(-i % 7)].append(str(i))
    assert found == {g: hashlib.sha256(",".join(ids).encode()).hexdigest() for g, ids in lists.items()}
