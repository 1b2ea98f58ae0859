"""The clustering tools on other mixed tables.

Nothing in the dictionaries, points or sweep is tied to the connection
layout: any table with numeric and text columns can be coded, assembled and
swept.  The line-item jobs here show that on an order-lines table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.operators.encoding import build_dictionary
from connscope.operators.features import PointSet, connection_points
from connscope.plans.fits import sweep_points
from connscope.sources import storage, tables

LINEITEM_NUMERIC = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
LINEITEM_FLAGS = ("l_returnflag", "l_linestatus")


def table_points(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 keep: Sequence[str] = ()) -> PointSet:
    """Rows with no null among the chosen columns, as points: the numeric
    columns then the coded text columns, in the given order, unscaled."""
    cols = list(numeric) + list(categorical)
    complete = None
    for c in cols:
        test = F.col(c).isNotNull()
        complete = test if complete is None else complete & test
    rows = df.where(complete).select(*keep, *[F.col(c).cast("double") if c in numeric else F.col(c)
                                              for c in cols])
    return connection_points(rows, keep=keep, dictionary_columns=categorical,
                             coded=categorical, feature_cols=cols)


def lineitem_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries for the return flag and line status (nulls get no code)."""
    items = tables.read_table(spark, folder, "lineitem")
    return build_dictionary(items, LINEITEM_FLAGS)


LINEITEM_CATEGORY_CODES_SQL = """
WITH pairs AS (
  SELECT 'l_returnflag' AS column_name, l_returnflag AS value FROM lineitem
  UNION ALL SELECT 'l_linestatus', l_linestatus FROM lineitem)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT column_name, value FROM pairs WHERE value IS NOT NULL)"""


def lineitem_kmeans_sweep(spark: SparkSession, folder: str, k_start: int = 10,
                          k_max: int = 12, threshold: float = 0.01) -> DataFrame:
    """The k sweep over line items: quantity, price, discount, tax and two coded flags."""
    items = storage.spread_stored(tables.read_table(spark, folder, "lineitem"))
    points = table_points(items, LINEITEM_NUMERIC, LINEITEM_FLAGS).points
    return sweep_points(points, k_start, threshold, k_max).report(spark)
