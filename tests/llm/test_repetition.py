"""Grammars and periodic runs against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm.grammar import Grammar
from tessera.llm.repetition import find_repetition


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_agreement_of_all_positions(letters):
    draw = random.Random(letters)
    sequence = [draw.randrange(letters) for _ in range(60)] + [0] * 20 + [1, 2] * 15
    pairs = [(a, b) for a in range(len(sequence) + 1) for b in range(len(sequence) + 1) if a != b]
    found = Grammar(np.array(sequence)).agreement(*map(np.array, zip(*pairs)))
    for (a, b), length in zip(pairs, found):
        rest = list(zip(sequence[a:], sequence[b:]))
        assert length == next((n for n, (x, y) in enumerate(rest) if x != y), len(rest))


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by walking every period from its smallest on."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts(spark, texts, nothing):
    draw = random.Random(2)
    rows = [(i, text) for i, (_, text, *_) in enumerate(texts) if i != 36]
    for i in range(100, 500):
        words = [draw.choice("abcdefghi"[:draw.choice([1, 2, 3, 9])]) for _ in range(draw.randint(0, 50))]
        a, p = draw.randint(0, len(words)), draw.randint(1, 8)
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(words[:a] + words[a:a + p] * draw.randint(1, 9) + words[a + p:])))
    rows += [(600, "la " * 50_000), (601, " ".join(str(i % 701) for i in range(20_000)))]
    found = find_repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    given = dict(rows)
    for r in found:
        words = (given[r["doc_id"]] or "").split()
        runs = [tuple(x) for x in r["runs"]]
        expected = {600: [(0, 50_000, 1)], 601: [(0, 20_000, 701)]}.get(r["doc_id"]) or _runs(words)
        assert runs == expected
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_repetition(nothing).count() == 0
