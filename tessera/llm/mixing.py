"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its bytes to its share of the mixture. A
document's count is drawn from the Poisson distribution with that mean, by inverting the
distribution at a number hashed from a seed and the document's id. The document is repeated
that often, and all copies are shuffled globally. The draw needs no state, so a lost task
repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SEED = 17
# Sources whose rates are sent to every task; with more of them, rates are joined by a shuffle.
BROADCAST_SOURCES = 10_000
# A larger mean is drawn as the sum of equal parts up to this size.
PART_MEAN = 16.0
# The distribution function of a part is 1 in double precision beyond this count.
PART_COUNTS = 90


def source_bytes(documents: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``source`` and its ``bytes``: of its texts in UTF-8, and one more for each document."""
    return documents.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1).cast("long")).alias("bytes"))


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: its size to a power below 1, which lifts small sources."""
    return sizes.select("source", F.pow("bytes", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, total_bytes: float | None = None) -> DataFrame:
    """``source`` and ``rate``: how often its documents are repeated on average.

    The mixture has ``total_bytes``, or as many as the input. A source without a positive weight has rate 0."""
    weighted = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "bytes", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    there, weight = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    factor = (total_bytes or there or 0) / weight if weight else 0.0
    return weighted.select("source", (F.col("weight") * factor / F.col("bytes")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PART_COUNTS)), start, add, lambda state: state["sums"])


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = SEED, key: str = "doc_id",
                source: str = "source") -> DataFrame:
    """The documents' columns with ``copy`` (from 0), repeated by their source's rate and shuffled.

    A null source is a source of its own; one without a rate is left out. Rows that repeat a key
    are drawn alike. A column already named ``copy`` is replaced."""
    checkpoint_root(documents.sparkSession)
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    tables = (rates.select(F.col("source").alias("_source"), "rate", parts.alias("_parts"))
              .select("_source", "_parts", _distribution(F.col("rate") / F.col("_parts")).alias("_sums")).checkpoint())
    if tables.count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)

    def drawn(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), part), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("_sums", lambda below: below <= uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + drawn(part))
    counted = documents.drop("copy").join(tables, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_count", count)
    copies = counted.filter("_count > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col(key), F.col("copy"))
    return (copies.drop("_source", "_parts", "_sums", "_count").withColumn("_place", place)
            .repartition("_place").sortWithinPartitions("_place").drop("_place"))
