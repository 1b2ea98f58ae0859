"""k-means on a DataFrame of feature arrays.

Points are rows with a ``features`` column of doubles.  Centres are small (k
rows of d doubles) and live on the driver as Python lists; everything that
touches points is a Spark job:

* ``assign_clusters`` scores each task's rows against the centres with an
  Arrow-batched numpy kernel (see ``connscope.functions.distance``); no
  shuffle.  Ties go to the lowest cluster.
* ``cluster_stats`` is one pass: each task assigns its points and sums them
  per cluster in numpy, so at most k rows per task cross the network,
  however skewed the clusters are.
* ``lloyd`` repeats that pass from given centres.
* ``fit_together`` fits models of several sizes side by side, seeded by parallel
  k-means++ or by random points.  The fits share every pass, and the points are
  packed in blocks for these, since reading them costs more than comparing them.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.functions import blocks
from connscope.functions.distance import CLUSTER_SUMS_SCHEMA, cluster_sums, nearest, nearest_centre, squared_distances

Centres = list[list[float]]


def assign_clusters(points: DataFrame, centres: Centres, features_col: str = "features",
                    cluster_col: str = "cluster", distance_col: str = "sq_distance") -> DataFrame:
    """Add the nearest centre (int, ties to the lowest) and the squared distance to it.

    A narrow transformation: every task scores its own rows against the
    centres, which travel with the task; nothing is shuffled.
    """
    if not centres:
        raise ValueError("no centres")
    dims = {len(c) for c in centres}
    if len(dims) != 1:
        raise ValueError(f"centres of different lengths: {sorted(dims)}")
    scored = points.withColumn("_nearest", nearest_centre(F.col(features_col), centres))
    return (
        scored.withColumn(cluster_col, F.col("_nearest.cluster"))
        .withColumn(distance_col, F.col("_nearest.sq_distance"))
        .drop("_nearest")
    )


def clustering_cost(points: DataFrame, centres: Centres, features_col: str = "features") -> float:
    """WSSSE: summed squared distance of every point to its nearest centre."""
    row = assign_clusters(points, centres, features_col).agg(F.sum("sq_distance")).first()
    return float(row[0] or 0.0)


@dataclass
class ClusterStats:
    """Per-cluster count, cost and coordinate sums from one pass over the points."""

    counts: list[int]
    costs: list[float]
    sums: Centres

    @property
    def cost(self) -> float:
        return float(sum(self.costs))

    def means(self, fallback: Centres) -> Centres:
        """Each cluster's mean; a cluster without points keeps its fallback centre."""
        return [
            [s / n for s in sums] if n else list(old)
            for n, sums, old in zip(self.counts, self.sums, fallback)
        ]


def cluster_stats(points: DataFrame, centres: Centres, features_col: str = "features") -> ClusterStats:
    """One pass: each task assigns its points and returns per-cluster partial
    sums, which one small aggregate combines."""
    k, d = len(centres), len(centres[0])
    partials = points.select(features_col).mapInArrow(cluster_sums(centres), CLUSTER_SUMS_SCHEMA)
    totals = [[0.0] * (d + 2) for _ in range(k)]
    for cluster, position, value in partials.groupBy("cluster", "position").agg(F.sum("value")).collect():
        totals[cluster][position] = value
    return ClusterStats([int(t[d]) for t in totals], [t[d + 1] for t in totals], [t[:d] for t in totals])


def _distance(a: Sequence[float], b: Sequence[float]) -> float:
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


@dataclass
class LloydResult:
    centres: Centres
    sizes: list[int]
    cost: float
    iterations: int
    # (iteration, cost of the centres after that many moves, largest move in it)
    trace: list[tuple[int, float, float | None]] = field(default_factory=list)


def lloyd(points: DataFrame, start: Centres, max_iter: int = 10, tol: float = 1e-4,
          features_col: str = "features") -> LloydResult:
    """Lloyd iterations from ``start``.

    Each iteration assigns every point to its nearest centre and moves each
    centre to its points' mean (a centre without points stays).  Stops after
    ``max_iter`` iterations or after one in which no centre moved farther
    than ``tol``.  The centres are collected after every pass, so each pass is
    a fresh, short plan over the (cached) points.
    """
    centres = [list(map(float, c)) for c in start]
    trace: list[tuple[int, float, float | None]] = []
    moved: float | None = None
    iterations = 0
    for i in range(max_iter):
        stats = cluster_stats(points, centres, features_col)
        trace.append((i, stats.cost, moved))
        new = stats.means(centres)
        moved = max(_distance(a, b) for a, b in zip(centres, new))
        centres = new
        iterations = i + 1
        if moved <= tol:
            break
    final = cluster_stats(points, centres, features_col)
    trace.append((iterations, final.cost, moved))
    return LloydResult(centres, final.counts, final.cost, iterations, trace)


def hash_start_centres(points: DataFrame, k: int, seed: int = 42, id_col: str = "line_id",
                       features_col: str = "features") -> Centres:
    """The points of the k rows with the smallest md5 of '<seed>:<id>'.

    Independent of partitioning and row order.  Spark takes the k smallest
    per task and merges them, so no full sort happens.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    rows = points.select(key.alias("_h"), F.col(features_col)).orderBy("_h").limit(k).collect()
    return [list(r[features_col]) for r in rows]


def mean_centre(points: DataFrame, features_col: str = "features") -> tuple[list[float], float, int]:
    """The k = 1 model in one pass: coordinate means and the cost n * sum(var_pop)."""
    first = points.select(F.size(features_col)).first()
    if first is None:
        raise ValueError("no points")
    d = first[0]
    feats = F.col(features_col)
    row = points.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(feats[i]).alias(f"m{i}") for i in range(d)],
        *[F.var_pop(feats[i]).alias(f"v{i}") for i in range(d)],
    ).first()
    n = int(row["n"])
    centre = [float(row[f"m{i}"]) for i in range(d)]
    cost = float(sum(row[f"v{i}"] for i in range(d)) * n)
    return centre, cost, n


class PackedPoints:
    """Points packed in blocks and kept for repeated passes; a context manager that lets go of them."""

    def __init__(self, points: DataFrame, features_col: str = "features") -> None:
        self.blocks = points.select(features_col).mapInArrow(blocks.pack, blocks.BLOCK_SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> PackedPoints:
        return self

    def __exit__(self, *error) -> None:
        self.blocks.unpersist()

    def count(self) -> int:
        return int(self.blocks.agg(F.sum("points")).first()[0] or 0)

    def draw(self, count: int, seed: Sequence[int], chosen: np.ndarray | None = None) -> np.ndarray:
        """At most ``count`` random points, the likelier the farther from ``chosen`` ones (see ``draw_points``)."""
        drawn = self.blocks.mapInArrow(blocks.draw_points(chosen, count, seed), blocks.DRAW_SCHEMA)
        return np.array([row["point"] for row in drawn.orderBy("draw").limit(count).collect()])

    def stats(self, models: Sequence[Centres | np.ndarray], costs: bool = True) -> list[ClusterStats]:
        """``cluster_stats`` of several models in one pass; without ``costs`` these are 0."""
        tables = [np.asarray(model, np.float64) for model in models]
        totals = [np.zeros((len(table), table.shape[1] + 2)) for table in tables]
        sums = self.blocks.mapInArrow(blocks.model_sums(tables, costs), blocks.SUMS_SCHEMA)
        for model, cluster, position, value in sums.groupBy("model", "cluster", "position").agg(F.sum("value")).collect():
            totals[model][cluster, position] = value
        return [ClusterStats(t[:, -2].astype(int).tolist(), t[:, -1].tolist(), t[:, :-2].tolist()) for t in totals]


@dataclass
class Fit:
    centres: Centres
    iterations: int
    stats: ClusterStats  # of the centres, over all points
    seconds: float  # from the start of the fits that ran together until this one was done


def _spread_out(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, max_iter: int = 30) -> np.ndarray:
    """k starting centres from a few weighted points: k-means++, then Lloyd iterations among them."""
    if len(points) <= k:
        return points
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    distance = squared_distances(points, points[chosen])[:, 0]
    while len(chosen) < k and (weights * distance).any():
        chance = weights * distance
        chosen.append(rng.choice(len(points), p=chance / chance.sum()))
        distance = np.minimum(distance, squared_distances(points, points[chosen[-1:]])[:, 0])
    centres = points[chosen]
    for _ in range(max_iter):
        member = (nearest(points, centres)[0] == np.arange(len(centres))[:, None]) * weights
        size = member.sum(axis=1, keepdims=True)
        moved = np.where(size > 0, member @ points / np.where(size > 0, size, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _starts(points: PackedPoints, ks: Sequence[int], init: str, init_steps: int, seed: int) -> list[np.ndarray]:
    """Starting centres for each of ``ks``; fewer than k where the points hold fewer different ones.

    Parallel k-means++ draws 2 k far-off points in each of ``init_steps`` rounds, weighs
    each by the points nearest to it and picks k of them.  Models that are fitted together
    pick from the same drawn points, as many as the largest of them needs, and with the
    same random numbers.  So their costs differ by what k does, not by the luck of a start.
    """
    seed %= 1 << 63
    if init == "random":
        return [np.unique(points.draw(k, (seed, k)), axis=0) for k in ks]
    drawn = points.draw(1, (seed, 0))
    for step in range(init_steps):
        more = points.draw(2 * max(ks), (seed, step + 1), drawn)
        if not len(more):
            break
        drawn = np.concatenate([drawn, more])
    drawn = np.unique(drawn, axis=0)
    weights = np.array(points.stats([drawn], costs=False)[0].counts, np.float64)
    return [_spread_out(drawn, weights, k, np.random.default_rng([seed, ks[0]])) for k in ks]


def fit_together(points: PackedPoints, ks: Sequence[int], init: str = "parallel", max_iter: int = 10,
                 init_steps: int = 5, tol: float = 1e-4, seed: int = 42) -> list[Fit]:
    """Fit one k-means model for each of ``ks``, all in the same passes over the points.

    Each has its own starting centres and iterations, which end after ``max_iter`` or
    once no centre moved farther than ``tol``.
    """
    if init not in ("parallel", "random"):
        raise ValueError(f"init must be 'parallel' or 'random', not {init!r}")
    began = time.perf_counter()
    centres = [start.tolist() for start in _starts(points, ks, init, init_steps, seed)]
    if not all(centres):
        raise ValueError("no points")
    iterations, seconds = [0] * len(ks), [0.0] * len(ks)
    moving = list(range(len(ks)))
    for i in range(max_iter):
        still = []
        for j, stats in zip(moving, points.stats([centres[j] for j in moving], costs=False)):
            new = stats.means(centres[j])
            if max(_distance(a, b) for a, b in zip(centres[j], new)) > tol:
                still.append(j)
            centres[j], iterations[j], seconds[j] = new, i + 1, time.perf_counter() - began
        moving = still
        if not moving:
            break
    return [Fit(*fit) for fit in zip(centres, iterations, points.stats(centres), seconds)]


def fit_kmeans(points: DataFrame, k: int, init: str = "parallel", max_iter: int = 10,
               init_steps: int = 5, tol: float = 1e-4, seed: int = 42,
               features_col: str = "features") -> Fit:
    """Fit one k-means model on the feature arrays of ``points``."""
    with PackedPoints(points, features_col) as packed:
        return fit_together(packed, [k], init, max_iter, init_steps, tol, seed)[0]


def with_vectors(points: DataFrame, features_col: str = "features", vector_col: str = "vec") -> DataFrame:
    """Add a dense Spark ML vector built from the feature array."""
    from pyspark.ml.functions import array_to_vector

    return points.withColumn(vector_col, array_to_vector(F.col(features_col)))


def exact_rank_value(df: DataFrame, col: str, rank: int, small: int = 100_000) -> float:
    """The rank-th smallest value of ``col`` (1-based, repeats counted).

    A distributed selection: approximate quantiles bracket the target, exact
    counts place it, and only once a bracket holds at most ``small`` values are
    they sorted (a per-task top-n).  Each round is two passes and shrinks the
    bracket about a thousandfold; nothing unbounded reaches the driver.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    x = F.col("x")
    lo, hi, below = None, None, 0  # the bracket [lo, hi]; ``below`` values lie under lo
    while True:
        sub = values if lo is None else values.where((x >= lo) & (x <= hi))
        stats = sub.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                        F.max("x").alias("hi")).first()
        n, target = int(stats["n"]), rank - below
        if not 1 <= target <= n:
            raise ValueError(f"rank {rank} outside the {below + n} values")
        if stats["lo"] == stats["hi"]:
            return float(stats["lo"])
        if n <= small:
            return float(sub.orderBy("x").limit(target).collect()[-1]["x"])
        frac = target / n
        a, b = sub.agg(F.percentile_approx(
            "x", [max(frac - 0.001, 0.0), min(frac + 0.001, 1.0)], 100_000)).first()[0]
        counts = sub.agg(F.count(F.when(x < a, 1)).alias("under_a"), F.count(F.when(x <= a, 1)).alias("to_a"),
                         F.count(F.when(x < b, 1)).alias("under_b"), F.count(F.when(x <= b, 1)).alias("to_b"),
                         F.max(F.when(x < a, x)).alias("before_a"), F.min(F.when(x > a, x)).alias("after_a"),
                         F.max(F.when(x < b, x)).alias("before_b"), F.min(F.when(x > b, x)).alias("after_b")).first()
        # a and b are values themselves: the target is one of them, or lies strictly beside them
        if target <= counts["under_a"]:
            lo, hi = stats["lo"], counts["before_a"]
        elif target <= counts["to_a"]:
            return float(a)
        elif target <= counts["under_b"]:
            lo, hi, below = counts["after_a"], counts["before_b"], below + int(counts["to_a"])
        elif target <= counts["to_b"]:
            return float(b)
        else:
            lo, hi, below = counts["after_b"], stats["hi"], below + int(counts["to_b"])
