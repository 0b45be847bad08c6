"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a, b``),
    where ``component`` is the smallest node that can be reached.

    Links are rewired in turns until nothing changes: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Each
    turn shortens long chains, so few turns are needed, and the links never
    leave the executors. No links give an empty result."""
    down = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    down = materialise(down.distinct(), "links")
    state = None
    while True:
        around = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (
            around.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(
            F.explode(
                F.when(F.col("v") == F.col("m"), F.array(F.struct("u", F.col("m").alias("v")))).otherwise(
                    F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
                )
            ).alias("e")
        )
        down = materialise(smaller.select("e.u", "e.v").distinct(), "links")
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
