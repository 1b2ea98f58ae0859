"""Assignment, cost, Lloyd iterations and model storage, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from connscope.operators import clustering
from connscope.sources.models import CentreModel

# Four offsets around each of three centres: known costs.
CENTRES = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
OFFSETS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]


@pytest.fixture()
def points(spark):
    rows = [(i * 4 + j, [cx + dx, cy + dy])
            for i, (cx, cy) in enumerate(CENTRES) for j, (dx, dy) in enumerate(OFFSETS)]
    return spark.createDataFrame(rows, "line_id long, features array<double>")


def test_known_costs(points):
    assert clustering.clustering_cost(points, [list(c) for c in CENTRES]) == pytest.approx(24.0)
    assert clustering.clustering_cost(points, [[50.0, 0.0], [0.0, 100.0]]) == pytest.approx(20024.0)
    centre, cost, n = clustering.mean_centre(points)
    assert n == 12 and cost == pytest.approx(53357.3333333, rel=1e-9)


def test_ties_go_to_the_lowest_cluster(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0])], "line_id long, features array<double>")
    row = clustering.assign_clusters(df, [[1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]]).first()
    assert row["cluster"] == 0 and row["sq_distance"] == 1.0


def _numpy_lloyd(x, start, max_iter=10, tol=1e-4):
    c = np.array(start, dtype=float)
    for _ in range(max_iter):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(len(c))])
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= tol:
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return c, d.min(1).sum()


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(m, 1.0, size=(40, 3)) for m in (0, 5, 9)])
    x = np.concatenate([x, x[:5]])  # repeated points count twice
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                               "line_id long, features array<double>").repartition(3)
    start = [x[0].tolist(), x[1].tolist(), x[50].tolist(), x[50].tolist()]  # a duplicate start stays empty
    result = clustering.lloyd(df, start)
    want_c, want_cost = _numpy_lloyd(x, start)
    assert np.allclose(np.array(result.centres), want_c)
    assert result.cost == pytest.approx(want_cost)
    assert sum(result.sizes) == len(x)
    costs = [c for _, c, _ in result.trace]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_hash_start_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, [float(i), float(i % 7)]) for i in range(200)],
                               "line_id long, features array<double>")
    one = clustering.hash_start_centres(df.coalesce(1), 5)
    many = clustering.hash_start_centres(df.repartition(9, F.rand(1)), 5)
    assert one == many and len(one) == 5


def test_exact_rank_value_small_and_bracketed(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(0, 500, size=3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for rank in (1, 17, 1500, 2970, 3000):
        assert clustering.exact_rank_value(df, "x", rank) == ordered[rank - 1]
        assert clustering.exact_rank_value(df, "x", rank, small=100) == ordered[rank - 1]


def test_model_round_trip(spark, tmp_path):
    model = CentreModel([[0.1, 1e-300, -3.0], [2.0, 5.5, 7.25]], ["a", "b", "c"])
    model.save(spark, str(tmp_path / "m"))
    with pytest.raises(AnalysisException):  # a stored model is never replaced
        CentreModel([[1.0]]).save(spark, str(tmp_path / "m"))
    loaded = CentreModel.load(spark.newSession(), str(tmp_path / "m"))
    assert loaded.centres == model.centres and loaded.feature_names == ["a", "b", "c"]


def test_spark_ml_fit_on_separated_groups(spark, points):
    vec = clustering.with_vectors(points).persist()
    fit = clustering.fit_kmeans(vec, 3, seed=1)
    assert clustering.clustering_cost(vec, fit.centres) == pytest.approx(24.0)
    vec.unpersist()


def test_nearest_kernel_matches_exact_differences():
    from connscope.functions.distance import nearest, squared_distances

    rng = np.random.default_rng(5)
    x = np.round(rng.lognormal(3, 3, size=(5000, 41)), 2) * (rng.random((5000, 41)) < 0.5)
    c = x[rng.choice(len(x), 9)].copy()
    c[4] = c[2]  # a repeated centre: exact ties go to the lower index
    x[:20] = c[2]
    idx, dist = nearest(x, c)
    exact = squared_distances(x, c)
    assert (idx == exact.argmin(axis=1)).all()
    assert np.array_equal(dist, exact[np.arange(len(x)), idx])


def test_rank_at_the_border_of_two_heavily_repeated_values(spark):
    values = spark.range(6000).selectExpr("IF(id < 3000, 1.0D, 2.0D) AS x")
    assert [clustering.exact_rank_value(values, "x", rank, small=100) for rank in (1, 3000, 3001, 6000)] == [1.0, 1.0, 2.0, 2.0]
