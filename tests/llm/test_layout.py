"""Sharding, mixing and packing: whole results, balance and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import mixing, packing, sharding
from tessera.llm.queries import vocabulary_path


def test_shards_are_even_gapless_and_keep_equal_records_together(spark):
    # A third of the records are equal, and one record is large.
    rows = spark.range(6000).select(F.col("id").alias("key"), F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 2500).alias("group"),
                                    F.when(F.col("id") == 1, 3000).otherwise(F.col("id") % 50 + 1).cast("long").alias("size"), F.lit("x").alias("shard"))
    placed = sharding.assign_shards(rows, 8, "size", "group", "key").toPandas()
    assert sorted(placed["key"]) == list(range(6000))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed[placed["group"] >= 0].groupby("group")["shard"].nunique().max() == 1


def test_shards_of_odd_records(spark, nothing):
    assert sharding.assign_shards(nothing, 4, "n_chars", "text", "doc_id").count() == 0
    rows = spark.createDataFrame([(None, None, 1)] * 3 + [(1, "a", 1)], "key long, group string, size long")
    assert sharding.assign_shards(rows, 4, "size", "group", "key").count() == 4


def test_written_shards_hold_every_record(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("key"), F.lit(1).cast("long").alias("size"))
    sharding.write_shards(sharding.assign_shards(rows, 4, "size", "key", "key"), f"{tmp_path}/shards")
    assert sorted(p for p in os.listdir(f"{tmp_path}/shards") if p.startswith("shard")) == [f"shard={i}" for i in range(4)]
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 100


def test_sources_reach_their_weights(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 9).alias("text"),
                                           F.when(F.col("id") < 16_000, "big").when(F.col("id") < 19_990, None).otherwise("tiny").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 2.0), ("tiny", 1.0), ("absent", 5.0)], "source string, weight double")
    rates = mixing.repetition_rates(mixing.source_bytes(documents), weights)
    mixed = mixing.mix_sources(documents, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 5000, 10000 and 5000 are expected; the tiny source is repeated 500 times on average.
    assert abs(counts["big"] - 5000) < 300 and abs(counts[None] - 10_000) < 500 and abs(counts["tiny"] - 5000) < 300
    repeats = mixed.filter("source is null").groupBy("doc_id").count().toPandas()["count"].reindex(range(3990), fill_value=0)
    assert abs(repeats.var() - repeats.mean()) < 0.3
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == sorted(map(tuple, mixing.mix_sources(documents, rates).select("doc_id", "copy").collect()))


def test_mixing_odd_tables(documents, nothing):
    for frame in (documents, nothing):
        sizes = mixing.source_bytes(frame)
        mixed = mixing.mix_sources(frame, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes)))
        assert set(r["doc_id"] for r in mixed.collect()) <= set(r["doc_id"] for r in frame.collect())


def test_packed_tokens_give_back_every_text(spark, texts, nothing):
    rows = [r for r in texts if r[0] is not None][:-1] + [(48, "with <|endoftext|> inside\t \n  and    spaces", "s", 1)]
    rows += [(49, " " * 1_200_000 + "x" + "\n" * 1_100_000, "s", 1), (50, "a" * 1_000_000, "s", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    packed = packing.pack_pieces(packing.cut_documents(documents, vocabulary_path()), order=["doc_id", "start"])
    found = packing.sequences(packed).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed.orderBy("doc_id", "start").collect()
    for doc, text, *_ in rows:
        ids = b"".join(bytes(p["ids"]) for p in pieces if p["doc_id"] == doc)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    tokens = [r["tokens"] for r in found]
    assert max(tokens) <= 1024 and all(len(r["ids"]) == 4 * r["tokens"] == 4 * sum(r["lengths"]) for r in found)
    assert len(found) <= sum(tokens) / 1024 * 1.05 + 1
    empty = packing.pack_pieces(packing.cut_documents(nothing, vocabulary_path()), order=["doc_id", "start"])
    assert empty.count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_plans_use_every_length_and_pad_little(seed):
    draw = np.random.default_rng(seed)
    histogram = np.bincount(np.clip(draw.lognormal(5, 1, 200_000).astype(int), 1, 1024), minlength=1025)
    patterns = packing.plan_sequences(histogram)
    used = np.zeros(1025, int)
    for pattern, repeats in patterns:
        assert sum(pattern) <= 1024 and repeats > 0
        np.add.at(used, pattern, repeats)
    assert (used == histogram).all()
    assert sum(n for _, n in patterns) * 1024 < 1.01 * (histogram * np.arange(1025)).sum()
