"""Line dedup, SimHash near-duplicates and fingerprints against brute force over small tables."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import line_dedup, merkle, simhash
from tessera.llm.components import connected_components
from tessera.session import checkpoint_root


def _set(line: str) -> frozenset:
    words = line.lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _repeated(rows) -> dict:
    """Lines with an earlier line of Jaccard similarity 0.8 or more, by comparing all pairs."""
    lines = sorted({(i is not None, i or 0, n, line) for i, text, *_ in rows for n, line in enumerate((text or "").split("\n"))})
    found: dict = {}
    seen: list[frozenset] = []
    for known, doc, number, line in lines:
        own = _set(line)
        if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in seen if own):
            found.setdefault(doc if known else None, set()).add(number)
        seen += [own] if own else []
    return found


def test_repeated_lines_match_brute_force(spark, texts):
    draw = random.Random(3)
    words = "the quick brown fox jumps over one lazy dog while seven small birds watch from their old tree and sing all day".split()
    rows = [r for r in texts if r[0] != 46]
    for i in range(60, 100):
        changed = [w if draw.random() > 0.04 else "other" for w in words[:draw.randint(14, 22)]]
        rows.append((i, " ".join(changed) + "\n" + " ".join(words[:3]), "s0", 1))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    cleaned = line_dedup.remove_repeated_lines(
        documents.withColumns({"removed_lines": F.lit("old"), "removed": F.lit("clash"), "line": F.lit(1)})).collect()
    expected = _repeated(rows)
    assert len(cleaned) == len(rows)
    assert {r["doc_id"]: set(r["removed_lines"]) for r in cleaned if r["removed_lines"]} == expected
    given = {r[0]: r[1] for r in rows}
    for r in cleaned:
        text = given[r["doc_id"]]
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected.get(r["doc_id"], ()))
        assert r["text"] == kept


def test_sketches_drop_unlike_pairs_and_keep_all_matches(spark):
    """Pairs that share few shingles are dropped by their sketches alone, whatever the length of the lines."""
    draw = random.Random(5)
    rows, like = [], set()
    for i in range(60):
        words = [f"w{draw.randrange(10_000)}" for _ in range(draw.randint(10, 60))]
        other = words[:draw.randint(5, len(words))] + [f"w{draw.randrange(10_000)}" for _ in range(draw.choice([0, 1, 2, 40]))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
        x, y = _set(rows[-2][1]), _set(rows[-1][1])
        if len(x & y) >= 0.8 * len(x | y) - 1e-9:
            like.add(2 * i)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    at = [F.struct((F.col("id") * 2 + k).alias("doc"), F.lit(0).alias("line")).alias(name) for k, name in enumerate("ab")]
    pairs = spark.range(60).select(*at)
    checkpoint_root(spark)
    sets = line_dedup._sets(documents, line_dedup._lines_of(pairs), "doc_id", "text", copies=False)
    kept = {r["a"]["doc"] for r in line_dedup._plausible(pairs, sets).collect()}
    assert like and like <= kept
    assert len(kept - like) <= 10 < 60 - len(like)


def test_texts_under_one_key_are_refused(spark):
    rows = spark.createDataFrame([(1, "one text"), (1, "another text")], "doc_id long, text string")
    with pytest.raises(ValueError, match="several texts"):
        line_dedup.remove_repeated_lines(rows)


def test_no_lines(nothing):
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(documents, texts):
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(texts)
    prints = {r[0]: _fingerprint(r[1]) for r in texts}
    assert all(r["fp"] % (1 << 64) == prints[r["doc_id"]] for r in found)
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a, b in combinations(group, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert all(r["component_id"] == group[r["doc_id"]] for r in found if r["doc_id"] is not None)
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(documents).collect()]
    assert set(kept) - {None} == set(group.values())


def test_pairs_within_each_distance_are_all_found(spark):
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), k)) for p in prints for k in (1, 2, 3, 4)]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(rows, "node long, fp long")
    for most in (0, 1, 2, 4):
        found = {frozenset((r["a"], r["b"])) for r in simhash.near_pairs(frame, most).collect()}
        assert found == {frozenset((a, b)) for a, b in combinations(range(len(prints)), 2) if 0 < (prints[a] ^ prints[b]).bit_count() <= most}


def test_no_documents_no_groups(nothing):
    assert simhash.near_duplicates(nothing).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (300, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_merkle_roots_and_edits(spark):
    old = "Title\n\nFirst line\nSecond line\n\nLast part"
    pairs = [(old, old), (old, old.replace("Second", "Third")), ("a\n\nb", "a\nb"), (None, ""), ("", "x"), ("\n", "\n\n"), (old, old + "\n\nNew")]
    frame = spark.createDataFrame(pairs, "l string, r string").select(
        "l", "r", merkle.section_tree(F.col("l")).alias("x"), merkle.section_tree(F.col("r")).alias("y"))
    rows = frame.select("l", "r", (merkle.root(F.col("x")) == merkle.root(F.col("y"))).alias("same"),
                        merkle.edited_branches(F.col("x"), F.col("y")).alias("edits"), merkle.likeness(merkle.leaves(F.col("x")), merkle.leaves(F.col("y"))).alias("near")).collect()
    assert [r["same"] for r in rows] == [(left or "") == (right or "") for left, right in pairs]
    assert [[tuple(e) for e in r["edits"]] for r in rows[:2]] == [[], [(1, 1)]]
    assert [tuple(e) for e in rows[6]["edits"]] == [(3, 0)]
    assert rows[0]["near"] == rows[3]["near"] == 1.0 and rows[4]["near"] == 0.0


def test_likeness_follows_the_shared_part_of_one_long_paragraph(spark):
    draw = random.Random(4)
    old, new = ("".join(draw.choices("abcdefgh ", k=40_000)) for _ in range(2))
    frame = spark.createDataFrame([(old, old[:30_000] + new[30_000:], new)], "a string, b string, c string")
    near, far = frame.select(merkle.likeness(*(merkle.leaves(merkle.section_tree(F.col(c))) for c in "ab")),
                             merkle.likeness(*(merkle.leaves(merkle.section_tree(F.col(c))) for c in "ac"))).first()
    assert abs(near - 0.75) < 0.01 and far == 0


def test_merkle_trees_equal_those_made_in_plain_python(spark, texts):
    def over(hashes):
        return sha256(",".join(hashes).encode()).hexdigest()

    def root(text):
        return over(over(over(sha256(p[i:i + 32].encode()).hexdigest() for i in range(0, len(p), 32)) for p in section.split("\n"))
                    for section in text.split("\n\n"))

    made = [(t or "",) for _, t, *_ in texts] + [("\n\n\n a\r\n" + "x" * 64 + "\n\n",), ("\u2028" * 40,)]
    rows = spark.createDataFrame(made, "text string").select("text", merkle.root(merkle.section_tree(F.col("text"))).alias("root")).collect()
    assert [r["root"] for r in rows] == [root(r["text"]) for r in rows]


def test_line_sets_are_shuffled_only_if_documents_repeat(spark):
    documents = spark.createDataFrame([(1, "one two\nthree four"), (1, "one two\nthree four")], "doc_id long, text string")
    wanted = spark.createDataFrame([((1, 1),)], "at struct<doc:bigint,line:int>")
    for copies, rows in ((False, 2), (True, 1)):
        sets = line_dedup._sets(documents, wanted, "doc_id", "text", copies)
        assert sets.count() == rows
        assert ("Exchange hashpartitioning" in sets._jdf.queryExecution().executedPlan().toString()) == copies
