"""Preparing sale feeds from a raw daily sales extract and person profiles.

Every step is a DataFrame operator: cleaning, derived cost and profit, id parsing,
equal-width binning, a vocabulary of words from any text table, positional labels,
seeded random keys, profile attachment and the split into the two feed shapes.
Rankings use distributed range numbering; observed ranges reach the driver as two
numbers per binned column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.bins import equal_width_bin
from tessera.operators.keys import number_in_order

# Columns of the raw extract that the feeds do not use.
UNUSED_RAW = ["stock", "promo_type_1", "promo_bin_1", "promo_type_2", "promo_bin_2", "promo_discount_2",
              "promo_discount_type_2"]

# Equal rows written out from one array.
ROWS_AT_ONCE = 10_000


def clean_raw_sales(raw: DataFrame, before: str = "2019-01-03") -> DataFrame:
    """Drops zero sales, then unused columns, then incomplete rows; keeps dates before the cutoff; renames."""
    kept = raw.filter(~(F.col("sales") == 0) | F.col("sales").isNull()).drop(*UNUSED_RAW)
    complete = kept.na.drop(how="any")
    return (complete.filter(F.col("date") < F.lit(before))
            .withColumnsRenamed({"sales": "quantity", "price": "regular_price"})
            .select("product_id", "store_id", "date", "quantity", "revenue", "regular_price"))


def identify_rows(df: DataFrame, name: str = "id") -> DataFrame:
    """Adds a line id made of a row's content and its number among equal rows.

    The same rows get the same ids in whatever files, order or company they come. Equal rows are
    counted and written out again, so they are never sorted or gathered."""
    columns = df.columns
    last = F.col("_rows") - 1
    counted = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(ROWS_AT_ONCE).cast("long"))))
    rows = blocks.withColumn("_n", F.explode(F.sequence(F.col("_first"), F.least(F.col("_first") + ROWS_AT_ONCE - 1, last))))
    content = F.md5(F.to_json(F.struct(*columns)).cast("binary"))
    return rows.select(F.concat_ws("-", content, F.col("_n").cast("string")).alias(name), *columns)


def derive_cost_profit(df: DataFrame, seed: int = 42) -> DataFrame:
    """Unit cost k% of the price (k in 55..64, drawn per row from the seed), and profit, in decimal.

    cost = round_half_up(regular_price * k / 100, 2); profit = revenue - cost * quantity.
    The draw hashes the seed with the row, so the same seed and rows give the same k.
    """
    k = (F.lit(55) + F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(10))).cast("int")
    price = F.col("regular_price").cast("decimal(20,6)")
    cost = F.round(price * k / F.lit(100), 2).cast("decimal(18,2)")
    profit = (F.col("revenue").cast("decimal(20,6)") - cost * F.col("quantity").cast("decimal(20,6)"))
    return df.withColumn("cost", cost).withColumn("profit", F.round(profit, 2).cast("decimal(18,2)"))


def strip_prefix(c: str, as_type: str) -> Column:
    """The code without its first character as a number; null when the rest is not a whole number."""
    rest = F.substring(F.col(c), 2, 1 << 20)
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast(as_type))


def strip_id_prefix(df: DataFrame) -> DataFrame:
    """Adds product_num (bigint) and store_num (int) from prefixed codes ('P0001234' gives 1234)."""
    return df.withColumn("product_num", strip_prefix("product_id", "bigint")).withColumn(
        "store_num", strip_prefix("store_id", "int"))


def observed_range(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Minimum and maximum of a column, computed by one distributed aggregate."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def with_bin(df: DataFrame, column: str, n: int, name: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Adds an equal-width bin 1..n of ``column`` over its observed range (closed on the right)."""
    if lo is None or hi is None:
        lo, hi = observed_range(df, column)
    if lo is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    return df.withColumn(name, equal_width_bin(F.col(column), F.lit(lo), F.lit(hi), n))


# Bins of the feed preparation: kind, source column, number of bins.
BIN_KINDS = [("category", "product_num", 32), ("city", "store_num", 20), ("employee", "store_num", 200)]


def equal_width_bins(nums: DataFrame) -> DataFrame:
    """(kind, distinct value, bin) for categories, cities and employees over the observed ranges."""
    out = None
    for kind, column, n in BIN_KINDS:
        values = nums.select(F.col(column).cast("long").alias("value")).filter(F.col("value").isNotNull()).distinct()
        binned = with_bin(values, "value", n, "bin").select(F.lit(kind).alias("kind"), "value", "bin")
        out = binned if out is None else out.unionByName(binned)
    return out


def build_vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct lower-cased words (runs of Unicode letters) longer than two code points."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(r"\p{L}+"), 0)).alias("w"))
    return words.select(F.lower("w").alias("word")).filter(F.char_length("word") > 2).distinct()


def assign_labels(keys: DataFrame, key: str, vocabulary: DataFrame, label: str) -> DataFrame:
    """Pairs ascending distinct keys with ascending words by position; keys beyond the words get null."""
    ranked_keys = number_in_order(keys.select(key).filter(F.col(key).isNotNull()).distinct(), [F.col(key)], 0, "_rank")
    ranked_words = number_in_order(vocabulary.select("word").distinct(), [F.col("word")], 0, "_rank")
    return ranked_keys.join(ranked_words, "_rank", "left").select(key, F.col("word").alias(label))


def assign_random_keys(df: DataFrame, seed: int = 42,
                       ranges: tuple[tuple[str, int], ...] = (("promotion_id", 1500), ("customer_id", 5000),
                                                              ("payment_method_id", 4))) -> DataFrame:
    """Uniform integers per row (1..n each), hashed from the seed, the column and the row.

    The same seed and rows give the same draws however the rows are stored; equal rows draw alike."""
    row = [F.col(c) for c in df.columns]
    return df.withColumns({name: (F.pmod(F.xxhash64(F.lit(seed), F.lit(name), *row), F.lit(n)) + 1).cast("int")
                           for name, n in ranges})


def split_profile_fields(profiles: DataFrame) -> DataFrame:
    """First name (all but the last name token), surname (the last token) and the street line."""
    tokens = F.split(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""), r"\s+")
    n = F.size(tokens)
    first = F.when(n > 1, F.array_join(F.slice(tokens, 1, n - 1), " ")).otherwise(F.lit(""))
    return profiles.select(
        F.col("profile_id").cast("long").alias("profile_id"), first.alias("first_name"),
        F.element_at(tokens, -1).alias("surname"), F.col("sex").alias("gender"),
        F.col("birthdate").cast("date").alias("birth"), F.col("mail").alias("email"),
        F.substring_index(F.col("address"), "\n", 1).alias("street"))


def ranked_profiles(profiles: DataFrame) -> DataFrame:
    """Split profiles numbered 1.. by ascending profile_id."""
    return number_in_order(split_profile_fields(profiles), [F.col("profile_id")], 0, "profile_rank")


def attach_profiles(df: DataFrame, key: str, profiles: DataFrame, prefix: str, max_rank: int) -> DataFrame:
    """Adds the profile whose rank equals ``key`` as ``<prefix>_*`` columns (null when there is none).

    Keys run from 1 to ``max_rank`` (a bin count or an id range), so at most that many profiles
    can match: they are cut to that bound and broadcast, and a hot key (a store holding a large
    share of the rows) never meets a shuffle.
    """
    p = ranked_profiles(profiles).filter(F.col("profile_rank") <= max_rank).select(
        F.col("profile_rank").alias("_rank"), F.col("first_name").alias(f"{prefix}_firstname"),
        F.col("surname").alias(f"{prefix}_surname"), F.col("gender").alias(f"{prefix}_gender"),
        F.col("birth").alias(f"{prefix}_birth"), F.col("email").alias(f"{prefix}_email"),
        F.col("street").alias(f"{prefix}_address"))
    return df.join(F.broadcast(p), F.col(key).cast("long") == F.col("_rank"), "left").drop("_rank")


def dense_rank_encode(df: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value with its rank 1..n in ascending order, without gaps."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return number_in_order(values, [F.col(column)], 0, name).withColumn(name, F.col(name).cast("int"))


def compose_key(parts: list[Column], separator: str) -> Column:
    """Parts joined by the separator; null when any part is null."""
    return F.when(F.greatest(*[p.isNull().cast("int") for p in parts]) == 0, F.concat_ws(separator, *parts))
