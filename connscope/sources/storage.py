"""Where jobs keep what they write, and how they cut lineage.

Jobs write outputs and checkpoints under the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only a local session with no such folder gets
a private temporary one, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when it holds at most this many bytes.
MAX_BROADCAST_BYTES = 32 << 20

# An input in fewer splits than this is a few gigabytes at most, so dealing it out anew is cheap.
FEW_PARTITIONS = 16

# Parts that such an input is dealt into for each of its splits, so that a task's share does not grow with it.
PARTS_PER_SPLIT = 4

# Rows in each part that a stored table is dealt into, if need be.
ROWS_PER_PART = 200_000

# A stored table is dealt out anew if a split holds the rows of more parts than this, however even its splits are.
MOST_PARTS_IN_SPLIT = 5


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for a local session if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="connscope-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, cutting lineage.

    A lost executor then re-reads the written files instead of recomputing
    the whole plan behind them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_bytes``, measured value by value."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` only after measuring that it is small.

    Beyond the bound the join falls back to Spark's own choice (a shuffle
    join), so a side that grows with the data never floods executor memory.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def spread(df: DataFrame) -> DataFrame:
    """Deal out anew an input that came in a few splits, as one small file does.

    The bound does not depend on the cluster, so larger inputs are never
    shuffled here, however many cores there are.
    """
    splits = df.rdd.getNumPartitions()
    if splits < FEW_PARTITIONS:
        return df.repartition(max(FEW_PARTITIONS, PARTS_PER_SPLIT * splits))
    return df


def spread_stored(table: DataFrame) -> DataFrame:
    """Deal out anew a stored table whose rows would reach only a few tasks.

    One task reads a whole row group, so of a large file that holds a single group all
    splits but one are empty.  How many rows each split has is counted without reading
    any column.  Tables that their files spread evenly over many small splits stay as they are.
    """
    splits = table.groupBy(F.spark_partition_id()).count()
    filled, rows, most = splits.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    uneven = most > max(ROWS_PER_PART, 2 * rows / max(table.rdd.getNumPartitions(), 1))
    if filled < FEW_PARTITIONS or uneven or most > MOST_PARTS_IN_SPLIT * ROWS_PER_PART:
        return table.repartition(max(FEW_PARTITIONS, -(-rows // ROWS_PER_PART)))
    return table


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on whatever file system it names, is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def holds_anything(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with at least one entry."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return is_folder(spark, path) and len(files.listStatus(target)) > 0


class Scratch:
    """Intermediate tables of one job, deleted as soon as its result is written.

    Use as a context manager: ``write`` stores an intermediate table and reads
    it back, ``result`` stores the table that outlives the job.  All of them lie
    under the session's shared work folder, so a lost executor costs only a
    re-read.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.job = spark, job
        self.path = fresh_dir(spark, f"{job}-tmp")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        delete_folder(self.spark, self.path)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete one intermediate table that is no longer needed."""
        delete_folder(self.spark, f"{self.path}/{name}")

    def result(self, df: DataFrame) -> DataFrame:
        path = fresh_dir(self.spark, self.job)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made, on whatever file system holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path that does not exist yet, and read it back."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
