"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their group (such as their text), then of their key. A sample
weighted by size gives splitters at equal distances, which cut that order into many more ranges
than shards. The ranges are measured over all records, and overfull ones are sampled and cut
again. Whole ranges are then dealt to shards, largest first to the emptiest. A splitter stands
at the start of a group, so equal records share a shard, unless their group alone is larger than
a shard's fair share: its ranges may then go to several shards.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
LOWEST = -(1 << 63)


def _splitters(sample: list[tuple[int, int]], step: int) -> set[tuple[int, int]]:
    """Every ``step``-th key of a sorted sample: the start of its group, or a cut inside a group already begun."""
    found: set[tuple[int, int]] = set()
    for group, row in sample[step::step]:
        found.add((group, row) if (group, LOWEST) in found else (group, LOWEST))
    return found


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    @F.arrow_udf("int")
    def place(groups: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, k) for k in zip(groups.to_pylist(), rows.to_pylist())], pa.int32())

    return place(F.col("_group"), F.col("_row"))


def _deal(ranges: list, splitters: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(range, shard, first slot) for measured ranges (number, rows, size)."""
    share = sum(r["size"] for r in ranges) / shards
    units: list[list] = []
    for r in sorted(ranges, key=lambda r: r["range"]):
        inside = r["range"] > 0 and splitters[r["range"] - 1][1] != LOWEST
        if inside and units and sum(x["size"] for x in units[-1]) + r["size"] <= share:
            units[-1].append(r)
        else:
            units.append([r])
    emptiest = [(0, shard) for shard in range(shards)]
    slots, dealt = [0] * shards, []
    for unit in sorted(units, key=lambda u: -sum(r["size"] for r in u)):
        size, shard = heapq.heappop(emptiest)
        for r in unit:
            dealt.append((r["range"], shard, slots[shard]))
            slots[shard] += r["rows"]
            size += r["size"]
        heapq.heappush(emptiest, (size, shard))
    return dealt


def assign_shards(records: DataFrame, shards: int, size: str, group: str, key: str) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a column of positive whole numbers. Nulls in ``group`` and ``key`` are values like
    any other. Records are stored once, so pass only the columns that are wanted. Columns named
    ``shard`` and ``slot`` are replaced."""
    spark = records.sparkSession
    checkpoint_root(spark)
    keyed = (records.drop("shard", "slot").withColumns({"_group": F.xxhash64(group), "_row": F.xxhash64(key, group)})
             .checkpoint())
    rows, total = keyed.agg(F.count("*"), F.sum(size)).first()
    if not rows:
        return keyed.drop("_group", "_row").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # Small records count as well as large ones, so that no range holds too many of them.
    keyed = keyed.withColumn("_load", F.col(size) * (rows / total) + 1)
    fair = 2 * rows / (shards * RANGES_PER_SHARD)
    draw = -F.log((F.shiftrightunsigned(F.xxhash64("_row", F.lit("draw")), 11) + 1) * F.lit(2.0 ** -53)) / F.col("_load")
    splitters: list[tuple[int, int]] = []
    overfull, load = None, 2.0 * rows
    while True:
        pool = keyed if overfull is None else ranged.filter(F.col("_range").isin(overfull))
        wanted = int(SAMPLES_PER_RANGE * load / fair) + 1
        # Only draws this low can be among the wanted ones, so tasks send few others, however many tasks there are.
        low = pool.select(draw.alias("draw"), "_group", "_row").filter(F.col("draw") <= 4 * wanted / load).distinct()
        sample = sorted((r["_group"], r["_row"]) for r in low.orderBy("draw", "_row").limit(wanted).collect())
        step = max(1, round(len(sample) * fair / load))
        cut = sorted(_splitters(sample, step) | set(splitters))
        ranged = keyed.withColumn("_range", _range_of(cut))
        measured = ranged.groupBy(F.col("_range").alias("range")).agg(
            F.count("*").alias("rows"), F.sum(size).alias("size"), F.sum("_load").alias("load")).collect()
        full = [r for r in measured if r["load"] > 3 * fair and r["rows"] > 1]
        if not full or cut == splitters:
            break
        splitters, overfull, load = cut, [r["range"] for r in full], sum(r["load"] for r in full)
    dealt = spark.createDataFrame(_deal(measured, cut, shards), "_range int, shard int, _first long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_group", "_row")) - 1
    return (ranged.withColumn("_place", place).join(F.broadcast(dealt), "_range")
            .withColumn("slot", F.col("_first") + F.col("_place"))
            .drop("_group", "_row", "_load", "_range", "_place", "_first"))


def write_shards(records: DataFrame, path: str) -> None:
    """Writes sharded records as one folder ``shard=<n>`` each, under ``path``, which must not exist yet."""
    records.repartition("shard", F.col("slot") % 16).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
