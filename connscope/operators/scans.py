"""How many different things a source tried within any hour: hosts, to find
network sweeps, and ports of one host, to find port scans.  No labels are needed.

A host counts from the moment a source contacts it until a window's length after the last
contact, so it is present for a few stretches of time.  Adding one where a stretch
begins and taking one off where it ends gives the number of different hosts at every
moment.  Nothing is compared with the rest of its window.

Contacts within one minute belong to one stretch and are folded before any shuffle, and
running sums are taken within slices of time, so a source with a third of all
connections is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def distinct_peaks(rows: DataFrame, keys: Sequence[str], value: str, window_us: int = HOUR_US, time: str = "ts_us") -> DataFrame:
    """(keys, peak, at_us): the most different ``value`` within ``window_us`` up to any moment, and the first such moment.

    Both ends of the window belong to it.  Null values do not count; keys with no other have no row.
    """
    grain = min(MINUTE_US, window_us)
    contacts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value, F.floor(F.col(time) / grain).alias("_grain")).agg(
        F.min(time).alias("_from"), F.max(time).alias("_to"))
    order = Window.partitionBy(*keys, value).orderBy("_grain")
    # A pause longer than the window ends a stretch, one microsecond after the window of its last contact.
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(order) > window_us, F.lit(True))
    ends = F.coalesce(F.lead("_from").over(order) - F.col("_to") > window_us, F.lit(True))
    steps = contacts.select(*keys, F.array_compact(F.array(
        F.when(begins, F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_step"))),
        F.when(ends, F.struct((F.col("_to") + window_us + 1).alias("_at"), F.lit(-1).alias("_step"))))).alias("_steps"))
    steps = steps.select(*keys, F.inline("_steps")).groupBy(*keys, "_at").agg(F.sum("_step").alias("_step"))
    steps = steps.withColumn("_slice", F.floor(F.col("_at") / grain))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.groupBy(*keys, "_slice").agg(F.sum("_step").alias("_sum")).select(
        *keys, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum("_step").over(Window.partitionBy(*keys, "_slice").orderBy("_at"))
    present = steps.withColumn("_within", within).join(before, [*keys, "_slice"]).withColumn("_n", F.col("_within") + F.col("_before"))
    top = F.max(F.struct("_n", (-F.col("_at")).alias("_not_at")))
    return present.groupBy(*keys).agg(top.alias("_top")).select(
        *keys, F.col("_top._n").alias("peak"), (-F.col("_top._not_at")).alias("at_us"))


def source_scan_peaks(conns: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Per src_host, the most hosts and the most ports of one host that it tried within the window.

    ``conns`` has one row per connection (ts, src_host, dst_host, dst_port).  Returns
    peak_hosts and hosts_at, peak_ports, ports_at and ports_host.  Of several hosts
    with as many ports, the first to reach them counts, then the smallest name.
    """
    rows = conns.select("src_host", "dst_host", "dst_port", F.unix_micros("ts").alias("ts_us"))
    hosts = distinct_peaks(rows, ["src_host"], "dst_host", window_us)
    ports = distinct_peaks(rows, ["src_host", "dst_host"], "dst_port", window_us).groupBy("src_host").agg(
        F.min(F.struct((-F.col("peak")).alias("less"), "at_us", "dst_host")).alias("top"))
    return hosts.join(ports, "src_host", "left").select(
        "src_host", F.col("peak").alias("peak_hosts"), F.timestamp_micros("at_us").alias("hosts_at"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("peak_ports"), F.timestamp_micros("top.at_us").alias("ports_at"),
        F.col("top.dst_host").alias("ports_host"))
