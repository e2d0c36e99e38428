"""Key lookups between tables: resolving references to surrogates, flattening parents,
and keeping or dropping rows by the keys another table holds.

Every lookup side is unique on its key, so a left join never multiplies rows. Large sides are
sort-merge joined, with adaptive execution splitting skewed partitions. Several small ones can
be broadcast as one table (``resolve_parent_keys``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schema import UNKNOWN_KEY, UNKNOWN_TEXT

# Members of small parents that are sent to all tasks together, some 100 bytes each.
SENT_MEMBERS = 100_000


def exclude_unknown_member(dim: DataFrame, key: str) -> DataFrame:
    """The dimension without its unknown member (key -1)."""
    return dim.filter(F.col(key) != UNKNOWN_KEY)


def resolve_parent_key(df: DataFrame, parent: DataFrame, on: dict[str, str], parent_key: str,
                       out: str) -> DataFrame:
    """Adds ``out``: the parent's surrogate for the row's natural reference, or -1.

    ``on`` maps the row's columns to the parent's natural-key columns.
    """
    side = exclude_unknown_member(parent, parent_key).select(
        *[F.col(p).alias(f"_pk_{c}") for c, p in on.items()], F.col(parent_key).alias("_pk_id"))
    cond = [F.col(c) == F.col(f"_pk_{c}") for c in on]
    joined = df.join(side, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_pk_id"), F.lit(UNKNOWN_KEY).cast("long"))).drop(
        *[f"_pk_{c}" for c in on], "_pk_id")


def resolve_parent_keys(df: DataFrame, lookups: dict[str, tuple[DataFrame, dict[str, str], str]]) -> DataFrame:
    """``resolve_parent_key`` for several parents: ``lookups`` maps each ``out`` to (parent, on, parent_key).

    The smallest parents, up to ``SENT_MEMBERS`` members in all, form one table that is broadcast once
    and read by each of their joins. So the rows are only shuffled for large parents."""
    sizes = reduce(DataFrame.unionByName, [parent.agg(F.lit(out).alias("out"), F.count("*").alias("members"))
                                           for out, (parent, _, _) in lookups.items()]).collect()
    small, held = [], 0
    for out, members in sorted(sizes, key=lambda size: size[1]):
        held += members
        if held <= SENT_MEMBERS:
            small.append(out)

    def name(out: str, columns) -> Column:
        # Null if any column is, so that it matches nothing.
        return F.concat(F.lit(out), *[part for c in columns for part in (F.lit("\x1f"), F.col(c))])

    if small:
        sent = F.broadcast(reduce(DataFrame.unionByName, [
            exclude_unknown_member(parent, key).select(name(out, on.values()).alias("_member"), F.col(key).alias("_id"))
            for out, (parent, on, key) in lookups.items() if out in small]))
    for out, (parent, on, key) in lookups.items():
        if out in small:
            df = resolve_parent_key(df.withColumn("_name", name(out, on)), sent, {"_name": "_member"}, "_id", out).drop("_name")
        else:
            df = resolve_parent_key(df, parent, on, key, out)
    return df


def flatten_hierarchy(df: DataFrame, parent: DataFrame, key: str, parent_key: str,
                      columns: dict[str, tuple[str, object]]) -> DataFrame:
    """Adds parent attributes by surrogate: ``columns`` maps an output name to
    (parent column, default when the parent is missing)."""
    side = exclude_unknown_member(parent, parent_key).select(
        F.col(parent_key).alias("_fh_key"), *[F.col(src).alias(f"_fh_{name}") for name, (src, _) in columns.items()])
    joined = df.join(side, F.col(key) == F.col("_fh_key"), "left")
    for name, (_, default) in columns.items():
        joined = joined.withColumn(name, F.coalesce(F.col(f"_fh_{name}"), F.lit(default)))
    return joined.drop("_fh_key", *[f"_fh_{name}" for name in columns])


def anti_join_new_keys(incoming: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is absent from ``target`` (NOT EXISTS)."""
    return incoming.join(target.select(*keys), keys, "left_anti")


def semi_join_known_keys(incoming: DataFrame, target: DataFrame, keys: list[str],
                         case_insensitive: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``incoming`` whose key is present in ``target`` (EXISTS); the named key columns
    compare without regard to case."""
    def norm(df: DataFrame, prefix: str) -> list[Column]:
        return [(F.lower(F.col(k)) if k in case_insensitive else F.col(k)).alias(f"{prefix}{k}") for k in keys]
    left = incoming.select("*", *norm(incoming, "_sj_l_"))
    right = target.select(*norm(target, "_sj_r_"))
    cond = [F.col(f"_sj_l_{k}") == F.col(f"_sj_r_{k}") for k in keys]
    return left.join(right, cond, "left_semi").drop(*[f"_sj_l_{k}" for k in keys])


def address_struct(street: str, city: str) -> Column:
    """The composite address (street_address, city_name), each field falling back to 'n. a.' on its own."""
    return F.struct(F.coalesce(F.col(street), F.lit(UNKNOWN_TEXT)).alias("street_address"),
                    F.coalesce(F.col(city), F.lit(UNKNOWN_TEXT)).alias("city_name"))
