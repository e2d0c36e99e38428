"""Connected components of a link table, by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour they know, with one aggregate and one join.
Links stay in the cluster; each round is checkpointed and only a count and a checksum are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) of long ids: every linked ``node`` with its ``component``, the smallest id it reaches."""
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node > low").distinct()
    stars = stars.checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select("node", F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        before = state
        both = stars.union(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.join(least, "node").filter("low > node")
                 .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .union(least.select("node", F.col("least").alias("low"))).distinct())
        stars = small.checkpoint()
