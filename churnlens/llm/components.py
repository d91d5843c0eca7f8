"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import stored
from churnlens.session import work_path


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of a link.

    Links are rewired towards ever smaller nodes until only stars are left:
    first every node hands its larger neighbours to its smallest one, then its
    smaller ones. Each round is a few shuffles over the links, is stored in the
    shared folder, and roughly halves the longest chain. No node's links are
    ever gathered in one place, and nothing but counts reaches the driver.
    """
    folder = work_path(links.sparkSession, "components", fresh=True)
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u != v").distinct(), f"{folder}/0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u != v").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

