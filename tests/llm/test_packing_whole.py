"""Word tokens and packing into fewest sequences: equal ids, whole documents, and a certified bound."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import best_fit
from tessera.llm.queries import WORD_VOCABULARY
from tessera.llm.word_tokens import word_tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_those_of_the_library(vocabulary):
    draw = random.Random(1)
    texts = ["", None, " ", "don't 'LL x's 's'S", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "ΑΣ é é İ ½ \xa0x　y", "x" * 30_000,
             " " * 1_100_000 + "b", "y" * 1_000_000]
    texts += [f"{chr(a)}b{chr(a)}{chr(a).upper()} {chr(a)}" for a in range(1, 0x2100)]
    texts += ["".join(chr(draw.randint(0, 127)) for _ in range(60)) for _ in range(500)]
    library = Tokenizer.from_str(vocabulary)
    for column in (pa.array(texts), pa.array(texts)[3:9], pa.array([], pa.string())):
        ids, bounds = word_tokens(vocabulary).encode(column, best_fit.END)
        for text, a, b in zip(column.to_pylist(), bounds, bounds[1:]):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids + [best_fit.END]


def test_every_document_is_packed_and_only_long_ones_are_cut(spark, texts, nothing, vocabulary):
    rows = [r for r in texts if r[0] is not None][:-1]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    pieces = best_fit.cut_long_documents(documents, vocabulary, window=256)
    packed = best_fit.pack_best_fit(pieces, ["doc_id", "piece"], window=256).toPandas()
    library = Tokenizer.from_str(vocabulary)
    for doc, text, *_ in rows:
        own = packed[packed["doc_id"] == doc].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [best_fit.END]
        assert (own["length"][:-1] == 256).all() and own["piece"].tolist() == list(range(len(own)))
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *np.cumsum(held["length"])[:-1]] and held["length"].sum() <= 256
    assert best_fit.pack_best_fit(best_fit.cut_long_documents(nothing, vocabulary), ["doc_id", "piece"]).count() == 0


def test_plans_come_near_the_bound_of_any_packing():
    draw = np.random.default_rng(2)
    # Of the last three lengths, 333 sequences hold one long piece, 167 two short ones and a middle one, 84 two middle ones.
    cases = [(draw.integers(1, 1025, 3000), 0), (draw.integers(1, 400, 5000), 0), (np.ones(2500, int), 0), ([1024], 0),
             (np.repeat([300, 400, 725], 333), 584)]
    for lengths, known in cases:
        histogram = np.bincount(lengths, minlength=1025)
        plan = best_fit.plan_best_fit(histogram, 1024)
        used = np.zeros(1025, int)
        for pattern, repeats in plan:
            assert sum(pattern) <= 1024 and repeats > 0
            np.add.at(used, pattern, repeats)
        assert (used == histogram).all()
        # No packing takes fewer sequences than its tokens fill.
        least = max(-(-(histogram * np.arange(1025)).sum() // 1024), known)
        assert sum(n for _, n in plan) <= 1.03 * least + 1


def test_knapsack_finds_the_richest_filling():
    prices = np.full(13, -1.0)
    prices[[3, 5, 7]] = 3.0, 5.5, 7.2
    value, _ = best_fit._knapsack(prices, 12)
    best = [max(3 * a + 5.5 * b + 7.2 * c for a in range(5) for b in range(3) for c in range(2) if 3 * a + 5 * b + 7 * c <= room) for room in range(13)]
    assert np.allclose(value, best)
