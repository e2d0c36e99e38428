"""Repeated lines, removed by an exact set-similarity join.

A line is the set of its five-word shingles (or of its whole, if shorter). Two lines match when
the Jaccard similarity of their sets is at least ``SIMILARITY``. Lines with equal sets form a
class, found by grouping, so copies are never paired with each other. Between classes:

* shingles are ordered by rarity, from counts over all lines in ``COUNTERS`` counters;
* matching sets share one of their rarest shingles (prefix filter), have similar sizes (length
  filter), and enough shingles left after the shared one (positional filter);
* of the pairs that remain, those whose 128-bit sketches differ too much are dropped;
* the others are verified on their full sets.

Of matching lines the first in (document, line) order stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, scratch_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COUNTERS = 1 << 16
# Lines to verify whose places are sent to every task; with more of them, they are joined by a shuffle.
BROADCAST_LINES = 1_000_000
# A shingle's lower bits, below its rarity class.
SHINGLE_BITS = 56


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _words(line: Column) -> Column:
    """The hashes of a line's words, without regard to case."""
    return F.transform(F.array_remove(F.split(F.lower(line), r"\s+"), ""), lambda word: F.xxhash64(word))


def _starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))


def _shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(SHINGLE_WORDS)])


def shingles(line: Column) -> Column:
    """The distinct hashes of a line's shingles. Case and spacing don't count."""
    # As the only element of an array, the words are split and hashed once for all shingles.
    found = F.transform(F.array(_words(line)), lambda words: F.transform(_starts(words), lambda i: _shingle(words, i)))
    return F.array_distinct(F.flatten(found))


def _exploded(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``line`` and ``body`` of every line that isn't blank."""
    lines = documents.select(F.col(key).alias("doc"), F.posexplode(_lines(F.col(text))).alias("line", "body"))
    return lines.filter(F.col("body").rlike(r"\S"))


def _rarity(lines: DataFrame) -> Column:
    """An array from a shingle's counter to its rarity class: the bit length of the count."""
    words = lines.select(_words(F.col("body")).alias("words"))
    places = words.select("words", F.explode(_starts(F.col("words"))).alias("start"))
    counter = F.pmod(_shingle(F.col("words"), F.col("start")), F.lit(COUNTERS))
    counts = places.groupBy(counter.alias("counter")).count()
    classes = [0] * COUNTERS
    for counter, count in counts.collect():
        classes[counter] = count.bit_length()
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def _least_overlap(left: Column, right: Column) -> Column:
    """Shingles that sets of these sizes share if they match."""
    return F.ceil((left + right) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _candidates(placed: DataFrame) -> DataFrame:
    """Pairs of lines, ``a`` before ``b``, that pass the prefix, length and positional filters.

    A class of equal sets is named by its first line's document and number."""
    classes = placed.groupBy("class").agg(F.min(F.struct("doc", "line")).alias("first"), F.first("size").alias("size"),
                                          F.first("prefix").alias("prefix"))
    index = classes.select("first.doc", "first.line", "size", F.posexplode("prefix").alias("place", "shingle"))
    x, y = index.alias("x"), index.alias("y")
    a, b = (F.struct(F.col(f"{side}.doc").alias("doc"), F.col(f"{side}.line").alias("line")) for side in "xy")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    met = x.join(y, "shingle").filter(
        (a < b)
        & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * SIMILARITY - 1e-9)
        & (left >= _least_overlap(F.col("x.size"), F.col("y.size"))))
    return met.select(a.alias("a"), b.alias("b")).distinct()


def _lines_of(pairs: DataFrame) -> DataFrame:
    """Each line (``at``) of some pair once."""
    return pairs.select(F.col("a").alias("at")).union(pairs.select("b")).distinct().checkpoint()


def _sent(lines: DataFrame) -> DataFrame:
    """A side of a join that is sent to every task if it has few lines."""
    return F.broadcast(lines) if lines.count() <= BROADCAST_LINES else lines


def _bits(half: int) -> Column:
    """Half of a set's sketch: 64 bits, of which each shingle of this half sets one."""
    def add(seen: Column, shingle: Column) -> Column:
        place = F.shiftright(shingle, 1).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        return F.when(shingle.bitwiseAND(F.lit(1)) == half, seen.bitwiseOR(bit)).otherwise(seen)

    return F.aggregate("set", F.lit(0).cast("long"), add)


def _sets(documents: DataFrame, wanted: DataFrame, key: str, text: str, copies: bool) -> DataFrame:
    """The full shingle ``set`` of each wanted line (``at``), with its ``size`` and sketch. Sets are large,
    so they are only shuffled to drop repeated ones if there are ``copies`` of documents."""
    bodies = documents.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(_sent(wanted), F.col("doc").eqNullSafe(F.col("at.doc")))
    sets = bodies.select("at", shingles(F.get(_lines(F.col("text")), F.col("at.line"))).alias("set"))
    sets = sets.dropDuplicates(["at"]) if copies else sets
    return sets.select("at", "set", F.size("set").alias("size"), _bits(0).alias("low"), _bits(1).alias("high"))


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs without those whose sketches show that they don't match.

    A bit in which two sketches differ stands for at least one shingle that only one of the lines has."""
    a, b = (sets.select(F.col("at").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "low", "high")]) for side in "ab")
    unshared = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    sizes = F.col("size_a"), F.col("size_b")
    return pairs.join(a, "a").join(b, "b").filter(unshared <= sizes[0] + sizes[1] - 2 * _least_overlap(*sizes)).select("a", "b")


def _matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The lines ``b`` of pairs whose full sets are similar enough."""
    sets = sets.join(_sent(_lines_of(pairs)), "at", "left_semi")
    a = sets.select(F.col("at").alias("a"), F.col("set").alias("set_a"))
    b = sets.select(F.col("at").alias("b"), F.col("set").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b").filter(shared >= _least_overlap(F.size("set_a"), F.size("set_b")))
            .select("b").distinct())


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and the numbers of its ``removed`` lines (from 0), for documents that lose any.

    Blank lines never match. Rows that agree in key and text count as one document; different texts
    under one key are refused."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    hashed = documents.groupBy(key).agg(F.min(F.xxhash64(text)).alias("least"), F.max(F.xxhash64(text)).alias("most"),
                                        F.count("*").alias("rows"))
    clash, rows = hashed.agg(F.count_if(F.col("least") != F.col("most")), F.max("rows")).first()
    if clash:
        raise ValueError(f"{clash} keys stand for several texts each, so their lines can't be told apart")
    lines = _exploded(documents, key, text)
    rarity = _rarity(lines)
    ordered = F.sort_array(F.transform("shingles", lambda s: F.shiftleft(F.get(rarity, F.pmod(s, F.lit(COUNTERS)).cast("int")), SHINGLE_BITS)
                                       + s.bitwiseAND(F.lit((1 << SHINGLE_BITS) - 1))))
    size = F.size("ordered")
    placed = (lines.select("doc", "line", shingles(F.col("body")).alias("shingles"))
              .select("doc", "line", ordered.alias("ordered"))
              .select("doc", "line", F.xxhash64("ordered").alias("class"), size.alias("size"),
                      F.slice("ordered", F.lit(1), size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1).alias("prefix"))
              .checkpoint())
    pairs = _candidates(placed).checkpoint()
    sets = _sets(documents, _lines_of(pairs), key, text, copies=(rows or 0) > 1).checkpoint()
    pairs = _plausible(pairs, sets).checkpoint()
    # One earlier match is enough to remove a line, and in a group of near copies the earliest line
    # matches most others. So each line is first compared with that one, and only the rest with all.
    soon = _matching(pairs.groupBy("b").agg(F.min("a").alias("a")), sets).checkpoint()
    later = soon.union(_matching(pairs.join(soon, "b", "left_anti").checkpoint(), sets))
    # A class is named by its first line, so only that one is among the matches. All others are copies.
    copied = placed.groupBy("class").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copies = placed.select("doc", "line", "class").join(copied, "class").filter(F.struct("doc", "line") != F.col("first"))
    gone = copies.select("doc", "line").union(later.select("b.doc", "b.line"))
    # Once stored, line numbers are sent to the texts as long as they are few, so the texts aren't shuffled.
    path = scratch_folder(spark, "removed-lines")
    gone.groupBy("doc").agg(F.collect_set("line").alias("removed")).write.parquet(path)
    return spark.read.parquet(path)


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines, with the numbers of ``removed_lines`` (empty if none).

    All documents stay, though a text may become empty. A null text stays null. A column already
    named ``removed_lines`` is replaced."""
    removed = repeated_lines(documents, key, text).select(F.col("doc").alias("_doc"), F.array_sort("removed").alias("_removed"))
    kept = F.array_join(F.filter(_lines(F.col(text)), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    joined = documents.drop("removed_lines").join(removed, F.col(key).eqNullSafe(F.col("_doc")), "left")
    return (joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept))
            .withColumn("removed_lines", F.coalesce("_removed", F.array().cast("array<int>")))
            .drop("_doc", "_removed"))
