"""Reading raw connection lines from text files.

``read_lines`` takes one path, a glob or a list of paths; ``read_line_folder``
takes a folder and reads only the files named ``part-*`` in it and its
subfolders, as Hadoop-style jobs leave them.  Compressed files (gzip and the
other Hadoop codecs) are decompressed by extension.  Lines split on line
feeds only, so every other character, carriage returns included, stays in
the line; empty lines are rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy)$"


def path_as_written(uri: Column) -> Column:
    """A file's path from its URI, in which a space is ``%20``."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _source(root: str | None) -> Column:
    """The file's path as written, relative to ``root`` if given, minus a compression suffix."""
    path = path_as_written(F.col("_metadata.file_path"))
    if root is not None:
        marker = F.lit(re.sub("^[a-z0-9]+:/*(?=/)", "", root.rstrip("/")) + "/")
        at = F.instr(path, marker)
        path = F.when(at > 0, F.substr(path, at + F.length(marker))).otherwise(path)
    return F.regexp_replace(path, COMPRESSION_SUFFIX, "")


def read_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """(source, line) for every line of the given files or globs."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("no input paths")
    df = spark.read.option("lineSep", "\n").text(path_list)
    return df.select(_source(root).alias("source"), F.col("value").alias("line"))


def read_line_folder(spark: SparkSession, folder: str, pattern: str = "part-*") -> DataFrame:
    """(source, line) for every ``part-*`` file under ``folder``; source is
    the file's path relative to the folder."""
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(folder)
    )
    return df.select(_source(folder).alias("source"), F.col("value").alias("line"))
