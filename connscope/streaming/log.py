"""Streaming jobs over the connection log as deliveries arrive.

Deliveries arrive in ``received_at`` order.  Only a connection's first delivery
counts, however much later a repeat comes: each batch keeps the earliest copy it
holds and drops connections that earlier batches have seen.  Copies share their
start time, so only the hours that a batch touches are looked up.  A connection whose
first delivery came more than ``lateness`` after it started is late: it goes
to a side table and into no window or count.

Each micro-batch writes through ``write_batch``, so a replay after a stop
replaces its own earlier attempt and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from connscope.operators.taxonomy import attack_category
from connscope.operators.traffic import HOST_FEATURES, SERVICE_FEATURES, traffic_features
from connscope.streaming.lines import run_stream
from connscope.streaming.sinks import read_batches, write_batch


HOUR_US = 3_600_000_000


def log_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """New Parquet files of connection-log rows in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@contextmanager
def first_deliveries(batch: DataFrame, batch_id: int, out_dir: str) -> Iterator[DataFrame]:
    """The connections of a batch that no earlier one held, each as first delivered.

    Used as a context manager.  It keeps them meanwhile, so that a batch is read only once.
    """
    others = [c for c in batch.columns if c not in ("conn_id", "received_at")]
    first = batch.groupBy("conn_id").agg(F.min(F.struct("received_at", *others)).alias("row")).select(
        "conn_id", "row.*").withColumn("hour", F.floor(F.unix_micros("ts") / HOUR_US))
    with _kept(first, StorageLevel.DISK_ONLY):
        span = first.agg(F.min("hour"), F.max("hour")).first()
        seen = read_batches(batch.sparkSession, f"{out_dir}/seen", "conn_id bigint, hour bigint", keep_batch=True)
        seen = seen.where((F.col("batch_id") < batch_id) & F.col("hour").between(span[0], span[1]))
        with _kept(first.join(seen.select("conn_id"), "conn_id", "left_anti"), StorageLevel.MEMORY_AND_DISK) as fresh:
            yield fresh


@contextmanager
def _kept(rows: DataFrame, level: StorageLevel) -> Iterator[DataFrame]:
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def remember(fresh: DataFrame, batch_id: int, out_dir: str) -> None:
    """Note a batch's new connections.  A replay of the batch replaces its note."""
    write_batch(by_hour(fresh.select("conn_id", "hour")), f"{out_dir}/seen", batch_id, partition_by=["hour"])


def by_hour(conns: DataFrame) -> DataFrame:
    """Deal connections out in stretches of time, so that writing them by hour takes about one file a task.

    Otherwise every task holds some connections of every hour and writes a file for each.
    A busy hour is cut up by ``conn_id``.
    """
    return conns.repartitionByRange("hour", "conn_id")


def _lag_us() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("ts")


def _utc_hour_start(ts: str) -> F.Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US) * HOUR_US)


# ---- hourly counts per attack category -----------------------------------

def hourly_batch(batch: DataFrame, batch_id: int, out_dir: str, lateness_us: int) -> None:
    """Partial counts of one batch's on-time connections per (hour, category)."""
    with first_deliveries(batch, batch_id, out_dir) as fresh:
        remember(fresh, batch_id, out_dir)
        partial = fresh.where(_lag_us() <= lateness_us).groupBy(
            _utc_hour_start("ts").alias("window_start"),
            attack_category(F.col("label")).alias("category"),
        ).agg(F.count(F.lit(1)).alias("connections"))
        write_batch(partial, f"{out_dir}/partial_counts", batch_id)


def start_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                        lateness_seconds: float = 3600.0,
                        available_now: bool = True) -> StreamingQuery:
    lateness_us = int(lateness_seconds * 1_000_000)
    return run_stream(stream.select("conn_id", "ts", "received_at", "label"),
                      lambda df, bid: hourly_batch(df, bid, out_dir, lateness_us),
                      out_dir, checkpoint, available_now, every="30 seconds")


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, category, connections): the batch partial counts summed."""
    partials = read_batches(spark, f"{out_dir}/partial_counts",
                            "window_start timestamp, category string, connections bigint")
    return partials.groupBy("window_start", "category").agg(
        F.sum("connections").cast("bigint").alias("connections"))


# ---- two-second traffic features ------------------------------------------

_CONN_COLS = ("conn_id", "ts", "received_at", "dst_host", "service", "flag")
_PROGRESS = "seen_until_us bigint, final_until_us bigint"
_FLUSHED = "last_batch int"


def traffic_batch(batch: DataFrame, batch_id: int, out_dir: str, lateness_us: int,
                  window_seconds: float) -> None:
    """Store one batch's connections, then finalise every connection whose window is complete.

    An on-time connection reaches the collector at most ``lateness`` after
    it starts, so once deliveries up to time M have been seen, every window
    ending before M - lateness is complete.  Each batch finalises the
    connections that started in [previous frontier, new frontier), reading
    only the stored hours that can hold their windows.  A delivery that was
    overtaken by later ones may start before the frontier; it is finalised with
    its own batch.
    """
    spark = batch.sparkSession
    with first_deliveries(batch.select(*_CONN_COLS), batch_id, out_dir) as conns:
        remember(conns, batch_id, out_dir)
        late = conns.where(_lag_us() > lateness_us)
        on_time = conns.where(_lag_us() <= lateness_us)
        write_batch(late.drop("hour").withColumn("lag_seconds", _lag_us() / 1_000_000), f"{out_dir}/late", batch_id)
        write_batch(by_hour(on_time), f"{out_dir}/connections", batch_id, partition_by=["hour"])
        batch_max, oldest = conns.agg(F.max(F.unix_micros("received_at")), F.min(
            F.when(_lag_us() <= lateness_us, F.unix_micros("ts")))).first()
    progress = read_batches(spark, f"{out_dir}/progress", _PROGRESS, keep_batch=True)
    before = progress.where(F.col("batch_id") < batch_id).agg(
        F.max("seen_until_us"), F.max("final_until_us")).first()
    seen_until = max([t for t in (before[0], batch_max) if t is not None], default=None)
    if seen_until is None:
        return
    final_from = before[1]
    final_until = max(seen_until - lateness_us, final_from or 0)
    overtaken = oldest if None not in (oldest, final_from) and oldest < final_from else None
    if final_from is None or final_until > final_from or overtaken is not None:
        _finalise(spark, out_dir, batch_id, final_from, final_until, window_seconds, overtaken)
    write_batch(spark.createDataFrame([(seen_until, final_until)], _PROGRESS), f"{out_dir}/progress", batch_id)


def _finalise(spark: SparkSession, out_dir: str, batch_id: int, final_from: int | None,
              final_until: int | None, window_seconds: float, overtaken: int | None = None,
              tag: str = "features") -> None:
    """Features of stored connections with final_from <= ts < final_until (micros).

    With ``overtaken``, the earliest start among this batch's connections from
    before ``final_from``, those are included.
    """
    conns = read_batches(spark, f"{out_dir}/connections", keep_batch=True)
    t = F.unix_micros("ts")
    target = F.lit(True)
    if final_from is not None:
        lo = (final_from if overtaken is None else overtaken) - int(window_seconds * 1_000_000)
        conns = conns.where((F.col("hour") >= lo // HOUR_US) & (t >= lo))
        target = t >= final_from
        if overtaken is not None:
            target = target | (F.col("batch_id") == batch_id)
    if final_until is not None:
        conns = conns.where((F.col("hour") <= final_until // HOUR_US) & (t < final_until))
    feats = traffic_features(conns.withColumn("_target", target), "conn_id", "ts", "dst_host",
                             "service", "flag", window_seconds, carry=("_target",))
    write_batch(feats.where("_target").drop("_target"), f"{out_dir}/{tag}", batch_id)


def start_traffic_features(stream: DataFrame, out_dir: str, checkpoint: str,
                           lateness_seconds: float = 3600.0, window_seconds: float = 2.0,
                           available_now: bool = True) -> StreamingQuery:
    lateness_us = int(lateness_seconds * 1_000_000)
    return run_stream(stream.select(*_CONN_COLS),
                      lambda df, bid: traffic_batch(df, bid, out_dir, lateness_us, window_seconds),
                      out_dir, checkpoint, available_now, every="30 seconds")


def flush_traffic_features(spark: SparkSession, out_dir: str, window_seconds: float = 2.0) -> None:
    """Finalise the connections after the last frontier once the input is complete."""
    progress = read_batches(spark, f"{out_dir}/progress", _PROGRESS, keep_batch=True)
    final_from, last_batch = progress.agg(F.max("final_until_us"), F.max("batch_id")).first()
    _finalise(spark, out_dir, 0, final_from, None, window_seconds, tag="features_flushed")
    write_batch(spark.createDataFrame([(last_batch,)], _FLUSHED), f"{out_dir}/flushed", 0)


def stream_features(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["conn_id", *HOST_FEATURES, *SERVICE_FEATURES]
    schema = ("conn_id bigint, count bigint, serror_rate double, rerror_rate double, "
              "same_srv_rate double, diff_srv_rate double, srv_count bigint, srv_serror_rate double, "
              "srv_rerror_rate double, srv_diff_host_rate double")
    main = read_batches(spark, f"{out_dir}/features", schema, keep_batch=True)
    flushed = read_batches(spark, f"{out_dir}/features_flushed", schema).select(*cols)
    # a stream that went on after a flush has worked out those connections again, with their whole windows
    last_batch = read_batches(spark, f"{out_dir}/flushed", _FLUSHED).agg(F.max("last_batch")).first()[0]
    again = main if last_batch is None else main.where(F.col("batch_id") > last_batch)
    return main.select(*cols).unionByName(flushed.join(again.select("conn_id"), "conn_id", "left_anti"))


def late_side_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/late")
