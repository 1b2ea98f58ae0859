"""Choosing among stored models, and scoring the log with the one in force."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same
from connscope.operators import model_choice
from connscope.plans import stored


@pytest.mark.parametrize("name", ["detection_trade_off", "score_log_connections"])
def test_query_matches_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert_same(getattr(stored, name)(spark, folder), folder, getattr(stored, name.upper() + "_SQL"))


def silhouette(points: np.ndarray, centres: np.ndarray) -> tuple[int, float | None]:
    """All pairs of points compared."""
    cluster = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    far = ((points[:, None] - points) ** 2).sum(axis=2)
    scores = []
    for i, own in enumerate(cluster):
        others = [far[i, cluster == c].mean() for c in set(cluster) - {own}]
        if not others:
            return 1, None
        size = (cluster == own).sum()
        inner = far[i, cluster == own].sum() / max(size - 1, 1)
        scores.append(0.0 if size == 1 else (min(others) - inner) / max(inner, min(others)))
    return len(set(cluster)), float(np.mean(scores))


def test_silhouettes_equal_all_pairs(spark):
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(5, 3)) * 4
    points = np.vstack([centres[i % 4] + chance.normal(size=3) for i in range(150)] + [centres[0]] * 20 + [centres[0] + 1e6])
    table = spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>").repartition(5)
    far = np.vstack([centres, centres[0] + 1e6, centres[0] - 1e7])  # one centre with a single point, one without any
    models = {7: centres, 8: far, 9: centres[:1], 10: np.vstack([centres[:2], centres[:2]])}
    found = model_choice.silhouettes(table, {key: model.tolist() for key, model in models.items()})
    for key, model in models.items():
        clusters, score = silhouette(points, model)
        assert found[key][0] == clusters
        assert found[key][1] == (None if score is None else pytest.approx(score, rel=1e-9))
    assert model_choice.silhouettes(table.limit(0), {7: centres.tolist()}) == {7: (0, None)}


def test_one_model_is_chosen(spark, small_dir):
    rows = stored.choose_model(spark, small_dir).collect()
    assert [r["silhouette"] for r in rows if r["chosen"]] == [max(r["silhouette"] for r in rows)]
    assert all(r["clusters"] <= r["k"] and -1 <= r["silhouette"] <= 1 for r in rows)
