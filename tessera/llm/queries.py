"""Corpus jobs as functions of (session, data folder), over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import best_fit, digests, line_dedup, mixing, neighbours, packing, prefix_tree, quality, repetition, sharding, simhash, toxicity
from tessera.sources.tables import read_table

SHARDS = 24
NEIGHBOURS = 5
TOXIC_SCORE = 0.7
VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """The file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is selected as at least fair (grade 1)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_grades(documents, read_table(spark, data_dir, "labels"), grade="quality")
    return quality.grade_documents(documents, model, least=1).drop("text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in shards of near-equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = sharding.assign_shards(records, SHARDS, size="size", group="text_hash", key="doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and the numbers of those lines."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled mixture of all sources, in which small sources weigh more than their size."""
    documents = read_table(spark, data_dir, "documents")
    sizes = mixing.source_bytes(documents)
    return mixing.mix_sources(documents, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document, with its place in a sequence of at most 1024 tokens."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests, order=digests.columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector, among all others."""
    index = neighbours.index_vectors(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_vectors(index, F.col("id") % 50 == 0, NEIGHBOURS)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and offending spans. One third of the ids is held out of the fit."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "found.spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_in_fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, whole if it fits, with its place in as few sequences of at most 4096 tokens as possible."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        pieces = best_fit.cut_long_documents(read_table(spark, data_dir, "documents"), f.read())
    digests_of = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return best_fit.pack_best_fit(digests_of, order=digests_of.columns).select(*digests_of.columns, "sequence_id", "offset")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, and a digest of the ids of those that end there."""
    blocks = prefix_tree.conversation_blocks(turns, conversations)
    ends = digests.list_digests(prefix_tree.last_nodes(blocks), "node", "conv")
    return prefix_tree.prefix_tree(blocks).join(ends, "node", "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent_first").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def repetitive_documents(documents: DataFrame) -> DataFrame:
    """How often every document repeats itself, its longest run, and digests of all runs and of the text without them."""
    found = repetition.find_repetition(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("longest", longest)
    length = -F.col("longest.n")
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
                       F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
