"""Reading the stored tables a detection team keeps in one folder.

``conn_lines`` holds raw record lines, ``conn_log`` the sensor log,
``code_book`` a stored value-to-code dictionary and ``centre_sets`` stored
k-means centres.  Each is one Parquet dataset named ``<table>.parquet``.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.sources.storage import spread_stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conn_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines: (line_id, source, line)."""
    return spread_stored(read_table(spark, folder, "conn_lines").select("line_id", "source", "line"))


def conn_log(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor log."""
    return spread_stored(read_table(spark, folder, "conn_log"))


def log_rows(spark: SparkSession, folder: str) -> int:
    """How many deliveries the log holds, as its files' footers say."""
    return read_table(spark, folder, "conn_log").count()


def code_book(spark: SparkSession, folder: str) -> DataFrame:
    """The stored dictionary: (column_name, value, code)."""
    return read_table(spark, folder, "code_book").select("column_name", "value", "code")


class StoredModel(NamedTuple):
    created_us: int  # when it was stored, in microseconds since 1970
    centres: list[list[float]]


def stored_models(spark: SparkSession, folder: str) -> dict[int, StoredModel]:
    """All stored models by ``set_id``, read in one job.

    Each has k rows of 41 doubles, so even hundreds of them are small enough
    to hold on the driver.
    """
    rows = read_table(spark, folder, "centre_sets").dropDuplicates(["set_id", "cluster"]).select(
        "set_id", "cluster", "center", F.unix_micros("created_at").alias("created_us")).orderBy("set_id", "cluster").collect()
    return {set_id: StoredModel(max(r["created_us"] for r in own), [list(r["center"]) for r in own])
            for set_id, own in ((i, list(g)) for i, g in groupby(rows, lambda r: r["set_id"]))}


def centre_set(spark: SparkSession, folder: str, set_id: int) -> list[list[float]]:
    """The centres of one stored model, in cluster order.

    A model has k rows of 41 doubles, so it is small enough to hold on the
    driver; copies of a (set_id, cluster) row are the same centre.
    """
    rows = (
        read_table(spark, folder, "centre_sets")
        .where(F.col("set_id") == set_id)
        .select("cluster", "center")
        .dropDuplicates(["cluster"])
        .orderBy("cluster")
        .collect()
    )
    if not rows:
        raise ValueError(f"no centres stored under set_id {set_id}")
    clusters = [r["cluster"] for r in rows]
    if clusters != list(range(len(rows))):
        raise ValueError(f"set_id {set_id} clusters are not 0..k-1: {clusters}")
    return [list(r["center"]) for r in rows]
