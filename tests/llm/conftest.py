"""Small document tables for the corpus tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ner", "tu", "sel", "ra", "von", "di", "pe"]


def prose(seed: int, words: int) -> str:
    """Invented words from a seed, in lines of twelve."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Copies, near copies, empty, null, blank, one-word and very long texts; a null id, source and count; a repeated row."""
    rows = [(i, prose(i, 5 + 7 * i), f"s{i % 3}", 1) for i in range(30)]
    rows += [(40, rows[20][1], "s0", 1), (41, rows[20][1] + " more", "s1", None), (42, None, "s0", 0), (43, "", None, 0),
             (44, " \n\t\n ", "s1", 4), (45, "Word", "s2", 4), (46, prose(99, 30_000), "s2", 1), (47, "é" * 50_000, None, 1)]
    return rows + [rows[3], (None, prose(7, 40), "s1", 1)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
