"""Storing and loading k-means models.

A model is its centres, in cluster order, and the names of the features
they span.  It is stored as a Parquet table of (cluster, center) plus a
one-row metadata table, so any engine can read it and doubles survive bit
for bit.  Saving replaces whatever the path held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class CentreModel:
    centres: list[list[float]]
    feature_names: list[str] | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(j, [float(x) for x in c]) for j, c in enumerate(self.centres)],
            "cluster int, center array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder; one that holds a model already is left alone, with an error."""
        base = path.rstrip("/")
        self.to_frame(spark).coalesce(1).write.parquet(f"{base}/centres")
        dims = len(self.centres[0]) if self.centres else 0
        spark.createDataFrame(
            [(self.k, dims, self.feature_names)],
            "k int, dims int, feature_names array<string>",
        ).coalesce(1).write.parquet(f"{base}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentreModel":
        base = path.rstrip("/")
        meta = spark.read.parquet(f"{base}/metadata").first()
        rows = spark.read.parquet(f"{base}/centres").orderBy("cluster").collect()
        centres = [list(r["center"]) for r in rows]
        if len(centres) != meta["k"] or [r["cluster"] for r in rows] != list(range(meta["k"])):
            raise ValueError(f"model at {path} is incomplete")
        names = list(meta["feature_names"]) if meta["feature_names"] is not None else None
        return cls(centres, names)
