"""History features: what the latest connections to the same host, or of the
same service, looked like, however long ago they were.

A slow probe leaves no trace in a two-second window but shows among a host's
latest few hundred connections.  The windows are the traffic windows of
``connscope.operators.traffic`` with a connection's position in its host's or
service's sequence in place of its time.  So a busy host is cut into stretches
of positions, and every count is a difference of running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.layout import REJ_ERROR_FLAGS, SYN_ERROR_FLAGS
from connscope.operators.traffic import dealt, host_side, service_side

# Connections are numbered per slice of this length, so one task numbers only a slice of a busy host.
SLICE_US = 10_000_000
# Positions of one host or service that one task looks at together.
STRETCH = 20_000


def with_position(rows: DataFrame, key: str, time: str = "_ts", tie: str = "_id", out: str = "_t",
                  tasks: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Number the rows of each ``key`` from 1 by time, ties by ``tie``.

    Rows are numbered within short slices of time; the small table of slice
    sizes gives what comes before each slice.  A row without a key belongs to no
    sequence; its time takes the place of what came before.  ``counted`` holds the same
    keys and times, for slice sizes that need not wait for costly ``rows``.
    """
    def sliced(table: DataFrame) -> DataFrame:
        return dealt(table.withColumn("_slice", F.floor(F.col(time) / SLICE_US)), [key, "_slice"], tasks)

    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced(rows if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key, "_slice").agg(F.count("*").alias("_n"))
        .select(key, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(time, tie))
    return (
        sliced(rows).withColumn("_within", within).join(before, [key, "_slice"], "left")
        .withColumn(out, F.coalesce("_before", time) + F.col("_within"))
        .drop("_slice", "_within", "_before")
    )


def history_features(conns: DataFrame, latest: int = 255, tasks: int | None = None) -> DataFrame:
    """The ten ``dst_host_`` features of each connection (unique ``conn_id``).

    They cover the ``latest`` connections to its host, and of its service, up to
    and including itself.  A null service or port matches nothing and leaves its
    own features null.  ``tasks``, as from ``window_tasks``, bounds a task's share.
    """
    rows = conns.select(
        F.col("conn_id").alias("_id"), F.unix_micros("ts").alias("_ts"), F.col("dst_host").alias("_host"),
        F.col("service").alias("_srv"), F.col("src_port").alias("_port"),
        F.coalesce(F.col("flag").isin(list(SYN_ERROR_FLAGS)), F.lit(False)).cast("long").alias("_syn"),
        F.coalesce(F.col("flag").isin(list(REJ_ERROR_FLAGS)), F.lit(False)).cast("long").alias("_rej"),
    )
    by_host = host_side(with_position(rows, "_host", tasks=tasks).withColumn("_payload", F.struct("_ts")).drop("_ts"),
                        latest - 1, STRETCH, ("_port",), tasks)
    of_host = F.struct("count", "same_srv_rate", "_port_rate", "serror_rate", "rerror_rate")
    found = by_host.select("_id", "_host", "_srv", "_syn", "_rej", "_payload._ts", of_host.alias("_payload"))
    both = service_side(with_position(found, "_srv", tasks=tasks, counted=rows).drop("_ts"), latest - 1, STRETCH, tasks)
    return both.select(
        F.col("_id").alias("conn_id"),
        F.col("_payload.count").alias("dst_host_count"),
        F.col("srv_count").alias("dst_host_srv_count"),
        F.col("_payload.same_srv_rate").alias("dst_host_same_srv_rate"),
        (1 - F.col("_payload.same_srv_rate")).alias("dst_host_diff_srv_rate"),
        F.col("_payload._port_rate").alias("dst_host_same_src_port_rate"),
        F.col("srv_diff_host_rate").alias("dst_host_srv_diff_host_rate"),
        F.col("_payload.serror_rate").alias("dst_host_serror_rate"),
        F.col("srv_serror_rate").alias("dst_host_srv_serror_rate"),
        F.col("_payload.rerror_rate").alias("dst_host_rerror_rate"),
        F.col("srv_rerror_rate").alias("dst_host_srv_rerror_rate"),
    )
