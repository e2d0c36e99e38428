"""Quality, URL and toxicity models on held-out rows, and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import grams, neighbours, quality, toxicity, url_filter
from tessera.llm.queries import graded_documents, toxic_documents


def test_window_scores_equal_feature_sums(monkeypatch):
    monkeypatch.setattr(grams, "WINDOW", 16)
    texts = pa.array(["", "a", "abc", None, "some longer text é ü " * 5, "xy", "", "end of it"])
    weights = np.random.default_rng(0).normal(size=1 << grams.BITS).astype(np.float32)
    expected = [float(weights[slots] @ values) for slots, values in grams.feature_vectors(texts)]
    assert np.allclose(grams.linear_scores(texts, weights), expected, rtol=1e-4, atol=1e-4)
    assert np.allclose(grams.linear_scores(texts[2:6], weights), expected[2:6], rtol=1e-4, atol=1e-4)


def test_grades_are_ordered_on_held_out_documents(spark):
    draw = random.Random(5)

    def text(grade: int) -> str:
        return " ".join("###" if draw.random() > (grade + 1) / 5 else draw.choice(["stone", "river", "house", "light"]) for _ in range(80))

    rows = [(i, text(i % 4), i % 4) for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_grades(documents, documents.filter("doc_id < 400").select("doc_id", "grade"), "grade")
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    held = quality.grade_documents(documents.filter("doc_id >= 400").withColumn("selected", F.lit("old")), model, least=2).toPandas()
    assert (held["expected_grade"] - held["grade"]).abs().mean() < 0.4
    assert (held["selected"] == (held["grade"] >= 2)).mean() > 0.9


def test_grades_of_odd_rows(spark, documents, texts, nothing):
    ratings = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = quality.fit_grades(documents, ratings, "grade")
    judged = quality.grade_documents(documents, model, least=1)
    assert judged.count() == len(texts) and judged.filter("tail_probability is null or isnan(tail_probability)").count() == 0
    assert quality.grade_documents(nothing, model, least=1).count() == 0
    unrated = quality.grade_documents(documents, quality.fit_grades(documents, ratings.filter("false"), "grade"), least=1)
    assert unrated.filter("selected").count() == len(texts)
    alike = quality.fit_grades(documents, ratings.filter("grade = 1"), "grade")
    assert quality.grade_documents(documents, alike, least=1).filter("selected and expected_grade = 1").count() == len(texts)


def test_quality_on_delivered_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    told = graded_documents(spark, folder).join(labels, "doc_id")
    assert told.filter("selected != (quality = 1)").count() <= 0.02 * told.count()


def test_urls_by_rule_then_by_model(spark):
    # URLs made up for the test.
    labelled = spark.createDataFrame([(f"https://{h}{i}.example.com/a", b) for i in range(20) for h, b in (("casino", 1), ("garden", 0))]
                                     + [(None, 1), ("https://x", None)], "url string, blocked int")
    model = url_filter.fit_urls(labelled)
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = {"HTTP://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
            "http://casino.example.org/fr/2": ("casino.example.org", "/fr/2", "org/fr/", "allow"), "http://notnet/": ("notnet", "/", None, None),
            "http://my-casino.example.com/": ("my-casino.example.com", "/", None, "block"), "https://garden.example.com?u=http://b.net/": ("garden.example.com", "", None, "allow"),
            "net/x": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    judged = url_filter.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, host string"), model, rules).collect()
    assert len(judged) == len(urls)
    for row in judged:
        host, path, rule, verdict = urls[row["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_toxic_words_and_their_forms_are_found(spark):
    # Insults invented for the test; each takes one of several endings.
    draw = random.Random(8)
    clean = ["".join(draw.choices("abcdeimnorstu", k=draw.randint(3, 9))) for _ in range(3000)]

    def text(toxic: bool) -> str:
        words = draw.choices(clean, k=60)
        for _ in range(3 if toxic else 0):
            words[draw.randrange(60)] = "Grumpf" + "".join(draw.choices("abcdefgh", k=3))
        return " ".join(words) + "."

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents, documents.filter("doc_id < 600"))
    held = documents.filter("doc_id >= 600").select("toxic", "text", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert all((r["t"]["score"] >= 0.7) == (r["toxic"] == 1) for r in held)
    for r in held:
        found = [w for s in r["t"]["spans"] for w in r["text"][s["start"]:s["end"]].split()]
        assert all(w.startswith("Grumpf") for w in found) and bool(found) == (r["toxic"] == 1)


def test_toxicity_of_odd_rows(documents, texts, nothing):
    labels = documents.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.fit_toxicity(documents, labels) is None and toxicity.fit_toxicity(nothing, labels.filter("false")) is None
    model = toxicity.ToxicityModel(np.sort(np.arange(1, 5, dtype=np.uint64)), np.ones(4), -5.0, np.zeros((2, 2)), np.ones(2), 0.0)
    for fitted in (None, model):
        scores = [r[0] for r in documents.select(toxicity.toxicity(fitted, F.col("text"))["score"]).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_toxicity_on_delivered_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    told = toxic_documents(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert told[told["toxic"] == 1]["predicted"].mean() > 0.9 and told[told["toxic"] == 0]["predicted"].mean() < 0.01


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 300)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 20)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 24)) + 2 * draw.normal(size=(10, 24))[draw.integers(0, 10, 1500)]
    vectors[1000:1400] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] + [1.0] * 23), (2003, [float("nan")] * 24), (2004, [float("inf")] + [0.0] * 23), (2005, []), (2020, [1.0, 2.0]), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(neighbours.index_vectors(frame), F.col("id") % 20 == 0, 5).toPandas()
    lengths = np.linalg.norm(vectors, axis=1)
    hits = 0
    for query in range(0, 1500, 20):
        score = np.round(vectors @ vectors[query] / lengths / lengths[query], 12)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(own["vec_id"]) & set(order))
    assert hits >= 0.98 * 75 * 5 and set(found["query_id"]) == set(range(0, 1500, 20))
    assert neighbours.nearest_vectors(neighbours.index_vectors(frame.filter("false")), F.col("id") % 20 == 0, 5).count() == 0
