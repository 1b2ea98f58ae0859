"""Stored tables reach all tasks, however their files are cut."""

from __future__ import annotations

from pyspark.sql import functions as F

from connscope.sources import storage


def test_a_file_with_one_row_group_is_dealt_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_PART", 1000)
    path = str(tmp_path / "numbers")
    spark.range(40_000).select("id", F.md5(F.col("id").cast("string")).alias("text")).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() > storage.FEW_PARTITIONS
        spread = storage.spread_stored(stored)
        shares = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert len(shares) == 40 and max(shares) <= 1100
        assert sorted(r["id"] for r in spread.collect()) == list(range(40_000))
        assert storage.spread_stored(stored.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_an_evenly_cut_table_is_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "even")
    spark.range(40_000).repartition(40).write.option("compression", "none").parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        stored = spark.read.parquet(path)
        assert storage.spread_stored(stored) is stored
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_large_table_is_not_cut_into_tiny_parts(spark, tmp_path):
    """Repeated passes start a task for each part, which costs more than comparing a few points."""
    path = str(tmp_path / "large")
    spark.range(3_200_000).coalesce(1).write.parquet(path)
    assert storage.spread_stored(spark.read.parquet(path)).rdd.getNumPartitions() == 16


def test_even_but_large_splits_are_dealt_out(spark, tmp_path, monkeypatch):
    """However evenly a table is cut, one task must not hold more rows the larger it is."""
    monkeypatch.setattr(storage, "ROWS_PER_PART", 100)
    path = str(tmp_path / "large-splits")
    spark.range(40_000).repartition(40).write.option("compression", "none").parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        spread = storage.spread_stored(spark.read.parquet(path))
        assert spread.rdd.getNumPartitions() == 400
        assert spread.distinct().count() == 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
