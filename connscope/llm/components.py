"""Connected components of an edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.sources.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "cc") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint), component being its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node in reach.  The edges stay as many as at the start at most,
    and a few rounds suffice: their number grows with the logarithm of the input.
    Neighbourhoods are only reduced to their minimum, never collected, so a hub
    may have any number of neighbours.  Loops and repeated edges do no harm;
    edges with a null end are ignored.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return (df.where("a <> b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = scratch.write(tidy(edges), f"{name}-0")
    seen, turn = signature(current), 0
    while seen[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = tidy(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(lowest.select("a", F.col("low").alias("b"))))
        large = scratch.write(large, f"{name}-{turn}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = tidy(large.join(lowest, "a").select("b", F.col("low").alias("l")).toDF("a", "b")
                     .union(lowest.toDF("a", "b")))
        turn += 1
        following = scratch.write(small, f"{name}-{turn}")
        now = signature(following)
        scratch.drop(f"{name}-{turn - 1}-large")
        scratch.drop(f"{name}-{turn - 1}")
        current = following
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
