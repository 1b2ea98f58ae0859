"""Category profiles and value-to-code dictionaries.

The dictionaries turn text columns into numbers for clustering.  A code is
the 0-based rank of a value among its column's distinct values, ascending by
code point (Spark compares strings as UTF-8 bytes, which orders code points),
so codes depend only on the set of values, never on partitioning.

All columns are profiled in one scan: the columns are unpivoted into
(column_name, value) pairs and made distinct with a map-side partial
aggregate, so each task ships at most one row per distinct pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.layout import DICTIONARY_COLUMNS
from connscope.operators.numbering import number_rows
from connscope.sources.storage import fits_broadcast


def category_pairs(records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """(column_name, value) for every record and column, nulls left out."""
    return (
        records.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
    )


def distinct_categories(records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """Distinct (column_name, value) pairs over all records."""
    return category_pairs(records, columns).distinct()


def category_value_counts(records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """(column_name, value, lines): how many records hold each value."""
    return category_pairs(records, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("lines"))


def _all_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = records.sparkSession
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def category_cardinality(records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """Exact number of distinct values per column; every column gets a row."""
    counts = distinct_categories(records, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("cardinality"))
    return (
        _all_columns(records, columns)
        .join(counts, "column_name", "left")
        .select("column_name", F.coalesce("cardinality", F.lit(0)).cast("bigint").alias("cardinality"))
    )


def approx_category_cardinality(
    records: DataFrame,
    columns: Sequence[str] = DICTIONARY_COLUMNS,
    rsd: float = 0.01,
) -> DataFrame:
    """HyperLogLog++ distinct counts per column, at least 1.

    One global aggregate of fixed-size sketches: no shuffle of the values and
    no per-value state, whatever the input size.
    """
    sketch = records.agg(*[
        F.approx_count_distinct(F.col(c), rsd=rsd).alias(c) for c in columns
    ])
    return (
        sketch.unpivot([], list(columns), "column_name", "cardinality")
        .select("column_name", F.greatest(F.col("cardinality"), F.lit(1)).cast("bigint").alias("cardinality"))
    )


def build_dictionary(records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """(column_name, value, code): codes 0..n-1 per column, ascending by value.

    The distinct values are sorted and numbered by all tasks together, so a column
    may hold millions of them.  They are stored once, so later uses of the
    dictionary read the same codes without going back to the records.
    """
    return number_rows(distinct_categories(records, columns), ["column_name", "value"], ["column_name"], "code")


def dictionary_listing(dictionary: DataFrame) -> DataFrame:
    """Each dictionary in code order under its cardinality."""
    sizes = dictionary.groupBy("column_name").agg(F.count("*").alias("cardinality"))  # a row per column
    return dictionary.join(F.broadcast(sizes), "column_name").select(
        "column_name", "cardinality", "code", "value").orderBy("column_name", "code")


def extend_code_book(code_book: DataFrame, records: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """``code_book`` with the values of ``records`` that it lacks: (column_name, value, code, added).

    Stored codes stay as they are; of several for one value the lowest counts.  New
    values of a column follow its highest stored code, in ascending order.
    """
    stored = code_book.groupBy("column_name", "value").agg(F.min("code").alias("code"))
    new = distinct_categories(records, columns).join(stored, ["column_name", "value"], "left_anti")
    last = code_book.groupBy("column_name").agg(F.max("code").alias("_last"))  # a row per column
    new = number_rows(new, ["column_name", "value"], ["column_name"], "code").join(F.broadcast(last), "column_name", "left")
    code = F.col("code") + F.coalesce(F.col("_last") + 1, F.lit(0))
    return stored.withColumn("added", F.lit(False)).unionByName(
        new.select("column_name", "value", code.alias("code"), F.lit(True).alias("added")))


def encode_columns(
    records: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    suffix: str = "_code",
) -> DataFrame:
    """Add ``<column><suffix>``: the code of each value, null when it has none.

    One left equi-join per column.  When the dictionary is small (it is
    measured first) each join is a map-side broadcast hash join, so the
    records are never shuffled; otherwise Spark picks a shuffle join.
    """
    small = fits_broadcast(dictionary)
    out = records
    for c in columns:
        lookup = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"{c}{suffix}"))
        if small:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, F.col(c) == F.col(f"_{c}_value"), "left").drop(f"_{c}_value")
    return out


def all_coded(columns: Sequence[str], suffix: str = "_code") -> Column:
    """Whether every one of ``columns`` got a code from ``encode_columns``."""
    return reduce(and_, [F.col(f"{c}{suffix}").isNotNull() for c in columns])


def missing_codes(coded: DataFrame, columns: Sequence[str], id_col: str = "line_id",
                  suffix: str = "_code") -> DataFrame:
    """Each value without a code after ``encode_columns``: (id, column_name, value).  No shuffle."""
    misses = F.array(*[
        F.when(F.col(f"{c}{suffix}").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in columns])
    return (
        coded.where(~all_coded(columns, suffix))
        .select(id_col, F.explode(misses).alias("miss")).where(F.col("miss").isNotNull())
        .select(id_col, "miss.column_name", "miss.value")
    )


def code_book_drift(records: DataFrame, code_book: DataFrame,
                    columns: Sequence[str] = DICTIONARY_COLUMNS) -> DataFrame:
    """Values the book lacks ('unseen', with their line counts) and book values
    the data no longer uses ('unused', with their codes)."""
    seen = category_value_counts(records, columns)
    book = code_book.where(F.col("column_name").isin(list(columns))).select(
        "column_name", "value", "code")
    both = seen.join(book, ["column_name", "value"], "full_outer")
    return both.where(F.col("lines").isNull() | F.col("code").isNull()).select(
        "column_name",
        "value",
        F.when(F.col("code").isNull(), F.lit("unseen")).otherwise(F.lit("unused")).alias("status"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(F.col("lines").isNull(), F.col("code")).cast("bigint").alias("code"),
    )
