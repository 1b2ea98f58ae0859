"""What tells stored models apart: how well their clusters separate points, and
which attacks they catch at which price in false alarms.

Cost alone nearly always favours the model with more centres.  A point's silhouette
compares its mean squared distance to its own cluster with that to the next best one.
Those means follow from each cluster's mean and spread, so a few passes over the points give
the exact value that comparing all pairs of points would.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.functions.distance import distances_to_models, nearest, point_table, squared_distances
from connscope.operators.clustering import Centres
from connscope.operators.numbering import number_rows
from connscope.sources.storage import Scratch

# For one model, given its number, points and their clusters: some values of each point.
PointValues = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _cluster_totals(points: DataFrame, models: Sequence[Centres], values: PointValues) -> list[np.ndarray]:
    """Per model, the sum of ``values`` over each cluster's points, as one row per cluster."""
    tables = [np.asarray(centres, np.float64) for centres in models]

    def run(batches):
        totals = [np.zeros(1)] * len(tables)
        for batch in batches:
            own = point_table(batch.column(0), tables[0].shape[1])
            for i, table in enumerate(tables):
                cluster = nearest(own, table)[0]
                member = np.zeros((len(table), len(own)))
                member[cluster, np.arange(len(own))] = 1.0
                totals[i] = totals[i] + member @ values(i, own, cluster)
        for i, total in enumerate(totals):
            if total.ndim == 2:
                cluster, position = np.indices(total.shape, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(total.size, i, np.int32)), pa.array(cluster.ravel()), pa.array(position.ravel()),
                     pa.array(total.ravel())], names=["model", "cluster", "position", "value"])

    rows = points.select("features").mapInArrow(run, "model int, cluster int, position int, value double").groupBy(
        "model", "cluster", "position").agg(F.sum("value")).collect()
    width = 1 + max((r["position"] for r in rows), default=0)
    totals = [np.zeros((len(table), width)) for table in tables]
    for model, cluster, position, value in rows:
        totals[model][cluster, position] = value
    return totals


def silhouettes(points: DataFrame, models: Mapping[int, Centres]) -> dict[int, tuple[int, float | None]]:
    """For each model, how many of its clusters have points, and the mean silhouette of all points.

    Distances are squared.  A cluster's only point counts 0, and a model with fewer
    than two clusters has no mean.  Reads the points three times.
    """
    stored = list(models.values())
    sums = _cluster_totals(points, stored, lambda i, own, cluster: np.hstack([np.ones((len(own), 1)), own]))
    counts = [total[:, 0] for total in sums]
    means = [total[:, 1:] / np.maximum(total[:, :1], 1) for total in sums]
    if not any(count.any() for count in counts):
        return dict.fromkeys(models, (0, None))

    def from_mean(i: int, own: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((own - means[i][cluster]) ** 2).sum(axis=1, keepdims=True)

    spreads = [total[:, 0] / np.maximum(count, 1) for total, count in zip(_cluster_totals(points, stored, from_mean), counts)]

    def silhouette(i: int, own: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        away = squared_distances(own, means[i]) + spreads[i]  # the mean over each cluster's points
        away[:, counts[i] == 0] = np.inf
        row, size = np.arange(len(own)), counts[i][cluster]
        inner = away[row, cluster] * size / np.maximum(size - 1, 1)  # the point itself is not among the others
        away[row, cluster] = np.inf
        outer = away.min(axis=1)
        larger = np.maximum(inner, outer)
        usable = (size > 1) & (larger > 0) & np.isfinite(outer)
        return np.where(usable, (outer - inner) / np.where(usable, larger, 1), 0.0)[:, None]

    scores = _cluster_totals(points, stored, silhouette)
    filled = [int((count > 0).sum()) for count in counts]
    return {key: (filled[i], float(scores[i].sum() / counts[i].sum()) if filled[i] > 1 else None)
            for i, key in enumerate(models)}


def detection_trade_off(points: DataFrame, models: Mapping[int, Centres], allowed_percents: Sequence[int],
                        normal: str = "normal") -> DataFrame:
    """Alert thresholds and what they flag: (set_id, allowed_percent, label, threshold, lines, flagged, rate).

    ``points`` have a label and features.  A model's threshold is the smallest distance of
    normal traffic that at most the allowed percentage of it exceeds.  All models' normal
    distances are sorted and numbered together, which gives every threshold exactly.
    """
    with Scratch(points.sparkSession, "trade-off") as scratch:
        distances = scratch.write(points.select(
            "label", F.explode(distances_to_models(F.col("features"), models)).alias("set_id", "sq_distance")), "distances")
        calm = distances.where(F.col("label") == normal).select("set_id", "sq_distance")
        sizes = calm.groupBy("set_id").agg(F.count("*").alias("calm"))
        ranks = sizes.withColumn("allowed_percent", F.explode(F.array(*map(F.lit, allowed_percents)))).withColumn(
            "number", F.col("calm") - 1 - F.floor(F.col("calm") * F.col("allowed_percent") / 100))
        ranked = number_rows(calm, ["set_id", "sq_distance"], ["set_id"], store=lambda df: scratch.write(df, "ranked"))
        thresholds = scratch.write(ranked.join(F.broadcast(ranks), ["set_id", "number"]).select(
            "set_id", "allowed_percent", F.col("sq_distance").alias("threshold")), "thresholds")
        found = distances.join(F.broadcast(thresholds), "set_id").groupBy("set_id", "allowed_percent", "label", "threshold").agg(
            F.count("*").alias("lines"), F.count_if(F.col("sq_distance") > F.col("threshold")).alias("flagged"))
        return scratch.result(found.select("set_id", F.col("allowed_percent").cast("int").alias("allowed_percent"), "label",
                                           "threshold", "lines", "flagged", (F.col("flagged") / F.col("lines")).alias("rate")))
