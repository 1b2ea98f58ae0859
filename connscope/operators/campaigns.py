"""Attack campaigns: runs of one source's attacks of one kind without a long pause.

Attacks are first gathered per slice of time as long as the allowed pause.
Attacks within a slice always belong together, so only whole slices have to be
chained.  A source that floods for a day is then a few hundred slices, not
millions of rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attack_campaigns(conns: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """(src_host, label, started_at, ended_at, connections, targets) per campaign.

    An attack is a connection with a label other than ``normal``.  It continues
    a campaign when it starts at most ``gap_seconds`` after the attack before it.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    per_target = (
        conns.where("label != 'normal'")
        .groupBy("src_host", "label", F.floor(at / gap).alias("slice"), "dst_host")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("attacks"))
    )
    source = Window.partitionBy("src_host", "label").orderBy("slice")
    pause = F.col("first") - F.lag("last").over(source)
    slices = (
        per_target.groupBy("src_host", "label", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(pause <= gap, None).otherwise(F.col("first")))
        .select("src_host", "label", "slice", F.last("opens", ignorenulls=True).over(source).alias("campaign"))
    )
    keys = ["src_host", "label", "campaign"]
    return (
        per_target.join(slices, ["src_host", "label", "slice"])
        .groupBy(*keys, "dst_host")
        .agg(F.max("last").alias("last"), F.sum("attacks").alias("attacks"))
        .groupBy(*keys)
        .agg(F.max("last").alias("last"), F.sum("attacks").alias("connections"), F.count("*").alias("targets"))
        .select("src_host", "label", F.timestamp_micros("campaign").alias("started_at"),
                F.timestamp_micros("last").alias("ended_at"), "connections", "targets")
    )
