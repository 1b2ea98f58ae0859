"""Nearest-centre search as an Arrow-batched vectorised kernel.

For every point the kernel needs its squared Euclidean distance to each of
k centres.  Written as Spark expressions that is k * d terms with the centres
as literals: past a few hundred terms the generated method outgrows the JVM's
64 KB limit and Spark falls back to interpreted evaluation, and every new set
of centres (each Lloyd step) recompiles.  Higher-order array functions avoid
that but are interpreted per element.  An Arrow function receives a batch of
points as one flat buffer of doubles and computes all distances with numpy.

The centres travel inside the function's closure (k * d doubles), so no
per-row Python runs and nothing but the batch crosses the boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NEAREST_SCHEMA = "struct<cluster:int,sq_distance:double>"


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(n, k) squared distances, computed from coordinate differences (no
    norm expansion, so near-equal distances keep their order)."""
    out = np.empty((points.shape[0], centres.shape[0]))
    for j in range(centres.shape[0]):
        diff = points - centres[j]
        out[:, j] = np.einsum("ij,ij->i", diff, diff)
    return out


def memberships(points: np.ndarray, models: Sequence[np.ndarray], rel: float = 1e-12) -> list[np.ndarray]:
    """For each model, a (k, n) table that is true where a centre is a point's nearest (the first one on ties).

    One matrix product gives every distance as |x|^2 + |c|^2 - 2 x.c.  Its rounding
    error is far below ``rel`` times |x|^2 + |c|^2, so a point whose best two
    candidates lie further apart than that has its winner settled.  Only closer calls
    are ranked anew by coordinate differences.  The bound is a pair's own, so one
    centre far out does not turn every point into a close call.
    """
    xx = np.einsum("ij,ij->i", points, points)
    stacked = np.concatenate(models)
    low = (-2.0 * stacked) @ points.T
    low += ((1 - rel) * np.einsum("ij,ij->i", stacked, stacked))[:, None]
    found, start = [], 0
    for centres in models:
        own = low[start:start + len(centres)]
        start += len(centres)
        best = own.min(axis=0)
        # |c|^2 of the winner is at most 2 |x|^2 and twice its distance, which is best + |x|^2
        member = own <= best + 6 * rel * (2 * xx + best)
        close_calls = np.flatnonzero(member.sum(axis=0, dtype=np.int32) != 1)
        if len(close_calls):
            member[:, close_calls] = False
            member[squared_distances(points[close_calls], centres).argmin(axis=1), close_calls] = True
        found.append(member)
    return found


def distances_to(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The exact squared distance of each point to the centre in the same row."""
    diff = points - centres
    return np.einsum("ij,ij->i", diff, diff)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (first one on ties) and the exact squared distance."""
    idx = memberships(points, [centres])[0].argmax(axis=0)
    return idx, distances_to(points, centres[idx])


def point_table(column: pa.Array, dims: int) -> np.ndarray:
    """A batch of coordinate lists as an (n, dims) table over the batch's own buffer."""
    if len(column) and (column.null_count or pc.any(pc.not_equal(pc.list_value_length(column), dims)).as_py()):
        raise ValueError(f"a point does not have the {dims} coordinates of the centres")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def _centre_table(centres: Sequence[Sequence[float]]) -> np.ndarray:
    table = np.asarray(centres, dtype=np.float64)
    if table.ndim != 2 or table.shape[0] == 0:
        raise ValueError("centres must be a non-empty k x d table")
    return table


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """A struct (cluster, sq_distance) per row: nearest centre, ties to the lowest."""
    table = _centre_table(centres)

    @F.arrow_udf(NEAREST_SCHEMA)
    def _nearest(batch: pa.Array) -> pa.Array:
        idx, dist = nearest(point_table(batch, table.shape[1]), table)
        return pa.StructArray.from_arrays(
            [pa.array(idx.astype(np.int32)), pa.array(dist)], names=["cluster", "sq_distance"])

    return _nearest(features)


def nearest_of_model(features: Column, model: Column, models: Mapping[int, Sequence[Sequence[float]]]) -> Column:
    """Like ``nearest_centre``, with the model that each row names: a key of ``models``."""
    tables = {key: _centre_table(centres) for key, centres in models.items()}

    @F.arrow_udf(NEAREST_SCHEMA)
    def _nearest(batch: pa.Array, chosen: pa.Array) -> pa.Array:
        chosen = chosen.to_numpy(zero_copy_only=False)
        idx, dist = np.empty(len(chosen), np.int32), np.empty(len(chosen))
        for key in np.unique(chosen):
            rows = np.flatnonzero(chosen == key)
            table = tables[int(key)]
            idx[rows], dist[rows] = nearest(point_table(batch.take(pa.array(rows)), table.shape[1]), table)
        return pa.StructArray.from_arrays([pa.array(idx), pa.array(dist)], names=["cluster", "sq_distance"])

    return _nearest(features, model)


def distances_to_models(features: Column, models: Mapping[int, Sequence[Sequence[float]]]) -> Column:
    """A map from each model's key to the squared distance to its nearest centre."""
    tables = [_centre_table(centres) for centres in models.values()]

    @F.arrow_udf("array<double>")
    def _distances(batch: pa.Array) -> pa.Array:
        found = np.stack([nearest(point_table(batch, table.shape[1]), table)[1] for table in tables], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(tables)), pa.array(found.ravel()))

    return F.map_from_arrays(F.array(*(F.lit(key).cast("bigint") for key in models)), _distances(features))


CLUSTER_SUMS_SCHEMA = "cluster int, position int, value double"


def cluster_sums(centres: Sequence[Sequence[float]]):
    """A ``mapInArrow`` function over a column of points: per task and cluster, the
    sum of each coordinate, and after these the number of points and their cost.

    One Lloyd step needs only these, so a task ships k rows for each coordinate
    however many points it holds.  One value a row lets a single plain sum
    combine the tasks; with a column for each coordinate that took twice as long
    as everything else in the step."""
    table = _centre_table(centres)
    k, d = table.shape

    def run(batches):
        sums = np.zeros((k, d + 2))
        for batch in batches:
            pts = point_table(batch.column(0), d)
            idx, dist = nearest(pts, table)
            # Per-cluster sums as a one-hot (k x n) product: a BLAS call, about
            # three times faster than scattered adds.
            onehot = np.zeros((k, len(idx)))
            onehot[idx, np.arange(len(idx))] = 1.0
            sums[:, :d] += onehot @ pts
            sums[:, d] += np.bincount(idx, minlength=k)
            sums[:, d + 1] += np.bincount(idx, weights=dist, minlength=k)
        cluster, position = np.indices(sums.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel()), pa.array(position.ravel()), pa.array(sums.ravel())],
            names=["cluster", "position", "value"])

    return run


MODEL_COSTS_SCHEMA = "set_id long, points long, wssse double"


def model_costs(models: Mapping[int, Sequence[Sequence[float]]]):
    """A ``mapInArrow`` function over a column of points: per task and model,
    the points seen and their cost, so many models share one pass."""
    tables = {set_id: _centre_table(centres) for set_id, centres in models.items()}

    def run(batches):
        points, costs = 0, dict.fromkeys(tables, 0.0)
        for batch in batches:
            points += batch.num_rows
            for set_id, table in tables.items():
                costs[set_id] += float(nearest(point_table(batch.column(0), table.shape[1]), table)[1].sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(costs), pa.int64()), pa.array([points] * len(costs), pa.int64()),
             pa.array(list(costs.values()), pa.float64())],
            names=["set_id", "points", "wssse"])

    return run
