"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share a path from the root. Their turns are cut
into blocks of ``WIDTH`` columns, and one ROLLUP over these columns aggregates every beginning
at once. Longer conversations go on in further blocks, whose rows are keyed by the node where
the block before ended. A node is named by a hash of its turns that each turn, salted with its
place, adds to. So all blocks are rolled up together, however long a conversation is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.numbering import place_in_order
from tessera.session import checkpoint_root

WIDTH = 8
# Blocks of one conversation that a task carries forward before the next task takes over.
SLICE_BLOCKS = 1 << 16
TURNS = [f"t{i}" for i in range(WIDTH)]


def _folded() -> list[Column]:
    """The sum of turns: hashes by exclusive or, sizes by addition."""
    return [F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("size").alias("size")]


def _earlier(group: list[str], order: str) -> list[Column]:
    """What the rows before this one fold to, within a group."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(fold(name).over(before), F.lit(0).cast("long")).alias(f"before_{name}")
            for name, fold in (("x", F.bit_xor), ("y", F.bit_xor), ("size", F.sum))]


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """Conversations as rows of ``WIDTH`` turns, for ``prefix_tree`` and ``last_nodes``.

    Turns follow ``order``, nulls first; those of equal order are put in one that depends on their
    contents alone. A null role or text counts as empty. Turns without a conversation are left out.
    ``conversations`` may name further ones that have no turns."""
    checkpoint_root(turns.sparkSession)
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    hashed = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("conv"), F.col(order).alias("turn"), F.xxhash64(*said).alias("x"), F.xxhash64(*reversed(said)).alias("y"),
        F.octet_length(said[1]).cast("long").alias("size"))
    placed = place_in_order(hashed, "conv", ["turn", "x", "y"], "place")
    salted = placed.select("conv", "place", F.xxhash64("place", "x", "y").alias("x"), F.xxhash64("y", "x", "place").alias("y"), "size")
    blocks = (salted.groupBy("conv", F.floor(F.col("place") / WIDTH).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", F.struct("x", "y", "size").alias("turn")))).alias("turns"), *_folded())
              .withColumn("slice", F.floor(F.col("block") / SLICE_BLOCKS)))
    slices = blocks.groupBy("conv", "slice").agg(*_folded()).select("conv", "slice", *_earlier(["conv"], "slice")).filter("slice > 0")
    slices = slices.select("conv", "slice", F.struct("before_x", "before_y", "before_size").alias("carried"))
    start = {name: F.coalesce(F.col(f"carried.before_{name}"), F.lit(0).cast("long")) for name in ("x", "y", "size")}
    rows = (blocks.select("*", *_earlier(["conv", "slice"], "block")).join(slices, ["conv", "slice"], "left")
            .select("conv", "block", "x", "y",
                    F.struct(F.col("before_x").bitwiseXOR(start["x"]).alias("x"), F.col("before_y").bitwiseXOR(start["y"]).alias("y"),
                             (F.col("before_size") + start["size"]).alias("size")).alias("prior"),
                    *[F.get("turns", F.lit(i))["turn"].alias(t) for i, t in enumerate(TURNS)]))
    if conversations is not None:
        silent = conversations.select(F.col(key).alias("conv")).filter("conv is not null").distinct().join(rows.select("conv"), "conv", "left_anti")
        nothing = F.lit(0).cast("long")
        rows = rows.unionByName(silent.select("conv", *[nothing.alias(c) for c in ("block", "x", "y")],
                                              F.struct(nothing.alias("x"), nothing.alias("y"), nothing.alias("size")).alias("prior")),
                                allowMissingColumns=True)
    return rows.checkpoint()


def last_nodes(blocks: DataFrame) -> DataFrame:
    """Each conversation (``conv``) with the ``node`` that its last turn leads to."""
    return blocks.groupBy("conv").agg(F.struct(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).alias("node"))


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node: ``node``, ``parent`` (root: null), ``depth``, ``before`` (bytes of the turns above its own) and aggregates."""
    turns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"SELECT block, prior, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, prior, ROLLUP({turns})", blocks=blocks)
    # Conversations that end within a block have no turns for its further levels, and a block's level 0 is the node before it.
    real = groups.filter((F.col("level") == F.size(F.array_compact(F.array(*TURNS)))) & ((F.col("level") > 0) | (F.col("block") == 0)))
    last = F.get(F.array(*TURNS), F.col("level").cast("int") - 1)

    def path(field: str) -> list[Column]:
        return [F.col("prior")[field], *[F.coalesce(F.col(t)[field], F.lit(0).cast("long")) for t in TURNS]]

    node = {field: reduce(Column.bitwiseXOR, path(field)) for field in ("x", "y")}
    return (real.withColumns({
        "node": F.struct(*[c.alias(field) for field, c in node.items()]),
        "parent": F.when(F.col("level") + F.col("block") > 0, F.struct(*[c.bitwiseXOR(last[field]).alias(field) for field, c in node.items()])),
        "depth": F.col("block") * WIDTH + F.col("level"),
        "before": reduce(Column.__add__, path("size")) - F.coalesce(last["size"], F.lit(0).cast("long"))})
        .drop("block", "prior", "level", *TURNS))


def prefix_tree(blocks: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on; none if there are no conversations.

    ``node`` names it and ``parent`` the one a turn shorter. ``depth`` counts its turns, and ``first``
    is the smallest conversation that begins with it, so the turns themselves can be looked up there;
    ``parent_first`` is the parent's. ``n_convs`` counts all such conversations, ``n_children`` the
    turns that follow it and ``n_leaves`` the nodes below (or at) it that nothing follows.
    ``saved_bytes`` is the text at and below it that storing each node once saves."""
    nodes = _rolled_up(blocks, "min(conv) AS first").checkpoint()
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"]).checkpoint()
    # A conversation's turns are new from the first node on that it is the smallest member of. All before that are shared.
    news = nodes.groupBy(F.col("first").alias("conv")).agg(
        F.min("before").alias("shared"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    size = blocks.groupBy("conv").agg(F.max(F.col("prior.size") + reduce(Column.__add__, [
        F.coalesce(F.col(t)["size"], F.lit(0).cast("long")) for t in TURNS])).alias("size"))
    told = size.join(news, "conv", "left").select("conv", F.coalesce("shared", "size").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _rolled_up(blocks.join(told, "conv"), "count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared, min(struct(conv, shared)) AS least")
    sums = sums.select("node", "n_convs", "n_leaves",
                       (F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_bytes"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    return (nodes.join(sums, "node").join(parents, "parent", "left")
            .select("node", "parent", "depth", "first", "parent_first", "n_convs", "n_children", "n_leaves", "saved_bytes"))
