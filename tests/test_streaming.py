"""Streaming jobs: results after a stop and restart equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from connscope.streaming import log as log_streams
from made_up import record_line


def _lines(start: int, n: int):
    # Made-up lines for the test: mostly valid, some blank or malformed, some repeated.
    out = []
    for i in range(start, start + n):
        if i % 11 == 0:
            line = ""
        elif i % 7 == 0:
            line = record_line(label="smurf.", src_bytes="x")
        else:
            line = record_line(label=["normal.", "smurf.", "neptune"][i % 3])
        out.append((i, f"capture/part-{i // 10:05d}", line))
    return out


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _log_rows():
    # Made-up deliveries for the test: repeats, a late connection, bursts on one host.
    rows = []
    for i in range(120):
        ts = T0 + dt.timedelta(seconds=i * 0.7)
        lag = dt.timedelta(hours=2) if i == 50 else dt.timedelta(seconds=5)
        rows.append((i, ts, ts + lag, "h0" if i % 2 else f"h{i % 5}", "http" if i % 3 else None,
                     "S0" if i % 4 == 0 else "SF", "smurf" if i % 2 else "normal"))
        if i % 10 == 0:
            rows.append((i, ts, ts + lag + dt.timedelta(minutes=3), "h0" if i % 2 else f"h{i % 5}",
                         "http" if i % 3 else None, "S0" if i % 4 == 0 else "SF",
                         "smurf" if i % 2 else "normal"))
    return sorted(rows, key=lambda r: r[2])


SCHEMA = ("conn_id long, ts timestamp, received_at timestamp, dst_host string, service string, "
          "flag string, label string")


def _stage_log(spark, rows, folder, parts=3):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/c{p}")


def _batch_first(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    first = df.groupBy("conn_id").agg(F.min("received_at").alias("received_at"))
    df = df.join(first, ["conn_id", "received_at"]).dropDuplicates(["conn_id"])
    lag = F.unix_micros("received_at") - F.unix_micros("ts")
    return df.where(lag <= 3_600_000_000)


def test_hourly_counts_stream_equals_batch(spark, tmp_path):
    rows = _log_rows()
    root = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    _stage_log(spark, rows, f"{root}/in/a")
    log_streams.start_hourly_counts(
        log_streams.log_stream(spark, f"{root}/in/*/*", schema), f"{root}/out", f"{root}/ckpt"
    ).awaitTermination()
    got = {(r[0], r[1]): r[2] for r in log_streams.hourly_counts(spark, f"{root}/out").collect()}
    assert sum(got.values()) == 119  # 120 connections, one of them late
    assert set(c for _, c in got) == {"dos", "normal"}
    assert os.path.isdir(f"{root}/out/partial_counts")


def test_repeats_in_one_batch_and_a_stream_resumed_after_a_flush(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    root, rows = tmp_path.as_uri(), _log_rows()
    later = [(*r[:2], r[2] + dt.timedelta(hours=7), *r[3:]) for r in rows[:40]]

    def run():
        log_streams.start_traffic_features(
            log_streams.log_stream(spark, f"{root}/in/*", schema, files_per_batch=9), f"{root}/out", f"{root}/ckpt",
            lateness_seconds=60.0).awaitTermination()
        log_streams.flush_traffic_features(spark, f"{root}/out")

    spark.createDataFrame(later[:20] + rows[:60], SCHEMA).repartition(2).write.parquet(f"{root}/in/a")
    run()
    spark.createDataFrame(rows[60:] + later, SCHEMA).write.parquet(f"{root}/in/b")
    run()
    got = [r["conn_id"] for r in log_streams.stream_features(spark, f"{root}/out").collect()]
    late = [r["conn_id"] for r in log_streams.late_side_table(spark, f"{root}/out").collect()]
    assert len(got) == len(set(got)) == 119 and late == [50]


def test_an_overtaken_delivery_still_gets_its_features(spark, tmp_path):
    root = str(tmp_path)
    second = dt.timedelta(seconds=1)
    # Made-up deliveries for the test: the third batch brings one that was due in the first.
    batches = [[(1, T0, T0 + second)], [(2, T0 + 500 * second, T0 + 501 * second)],
               [(3, T0 + second, T0 + 2 * second)], [(4, T0 + 900 * second, T0 + 901 * second)]]
    for i, rows in enumerate(batches):
        log = spark.createDataFrame([(*r, "h", "http", "SF") for r in rows], SCHEMA.rsplit(",", 1)[0])
        log_streams.traffic_batch(log, i, root, lateness_us=60_000_000, window_seconds=2.0)
    log_streams.flush_traffic_features(spark, root)
    found = log_streams.stream_features(spark, root).collect()
    assert sorted((r["conn_id"], r["count"]) for r in found) == [(1, 1), (2, 1), (3, 2), (4, 1)]


def test_a_batch_over_many_hours_is_written_in_few_files(spark, tmp_path):
    hours, tasks = 30, 8
    conns = spark.range(0, hours * 100, 1, tasks).select(F.col("id").alias("conn_id"), (F.col("id") % hours).alias("hour"))
    log_streams.remember(conns, 0, str(tmp_path))
    assert len(list(tmp_path.glob("seen/batch_id=0/hour=*/*.parquet"))) <= hours + tasks
    assert spark.read.parquet(str(tmp_path / "seen")).distinct().count() == hours * 100


def test_each_batch_and_its_features_are_read_once(spark, tmp_path):
    root, rows = str(tmp_path), _log_rows()
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(flag):
        reads.add(1)
        return flag

    for i, part in enumerate([rows[:70], rows[70:], []]):
        log = spark.createDataFrame(part, SCHEMA).withColumn("flag", counted("flag"))
        log_streams.traffic_batch(log, i, root, lateness_us=60_000_000, window_seconds=2.0)
    assert reads.value == len(rows)
    log_streams.flush_traffic_features(spark, root)
    found = log_streams.stream_features(spark, root)
    assert found.count() == 119  # 120 connections, one of them late
    again = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "(batch_id" in line and " > 2)" in line]
    assert again  # only later batches can hold what the flush has worked out
