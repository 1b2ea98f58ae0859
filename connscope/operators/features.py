"""Feature vectors from typed connection records.

A point is the 41 features in file order, unscaled, with the three text
features replaced by their dictionary codes.  The label never enters a
point, so clustering stays unsupervised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.layout import CATEGORICAL_FIELDS, DICTIONARY_COLUMNS, FEATURE_FIELDS
from connscope.operators.encoding import build_dictionary, encode_columns
from connscope.sources.storage import spread


def assemble_features(records: DataFrame, feature_cols: Sequence[str],
                      coded: Sequence[str] = (), suffix: str = "_code",
                      out_col: str = "features") -> DataFrame:
    """Pack ``feature_cols`` into one array of doubles, in the given order.

    Columns listed in ``coded`` are taken from their ``<name><suffix>`` code
    column, which ``encode_columns`` adds.
    """
    parts = [
        F.col(f"{c}{suffix}" if c in coded else c).cast("double") for c in feature_cols
    ]
    return records.withColumn(out_col, F.array(*parts))


@dataclass
class PointSet:
    """Encoded points plus the dictionary that made them.

    ``points`` holds the pass-through columns (such as ``line_id``), the code
    columns and ``features``.  ``dictionary`` is stored, so every later join
    and every retried task reads the same codes without rescanning the input.
    """

    points: DataFrame
    dictionary: DataFrame

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "PointSet":
        """Cache the points for repeated passes (memory, spilling to disk, by default).

        Where Spark ML fits on them, pass ``StorageLevel.DISK_ONLY``: Spark ML
        keeps its own vector copy in memory during a fit, and this copy is
        then read only once per fit and once per cost pass.

        Iterative passes run one task per cached partition, so a small input
        in a few partitions is dealt out anew first.
        """
        return PointSet(spread(self.points).persist(level), self.dictionary)

    def unpersist(self) -> None:
        self.points.unpersist()


def connection_points(records: DataFrame, keep: Sequence[str] = ("line_id",),
                      dictionary_columns: Sequence[str] = DICTIONARY_COLUMNS,
                      coded: Sequence[str] = CATEGORICAL_FIELDS,
                      feature_cols: Sequence[str] = FEATURE_FIELDS) -> PointSet:
    """Typed records to points: build the dictionaries, encode, assemble.

    Two scans of the records: one builds every dictionary at once, the other
    encodes with map-side joins and assembles the vectors.
    """
    dictionary = build_dictionary(records, dictionary_columns)
    encoded = encode_columns(records, dictionary, list(coded))
    points = assemble_features(encoded, feature_cols, coded).select(
        *keep, *[f"{c}_code" for c in coded], "features")
    return PointSet(points, dictionary)
