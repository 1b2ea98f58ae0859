"""Stored-model, fit and log queries: SQL where results are fixed, laws where not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from connscope.plans import generic, models

MODEL_QUERIES = [
    "assign_clusters", "wssse", "cluster_centers", "cluster_sizes", "cluster_category_crosstab",
    "cluster_purity", "cluster_category_predictions", "category_detection_rates",
    "top_distant_connections", "distance_outlier_alerts", "kmeans_single_mean", "model_save_load",
    "score_connections", "refine_centroids", "refine_cost_trace", "kmeans_reproducible",
    "k_sweep_reproducible", "stored_model_drift",
]


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_query_matches_sql(spark, small_dir, name):
    assert_same(getattr(models, name)(spark, small_dir), small_dir, getattr(models, name.upper() + "_SQL"))


def test_lineitem_codes_match_sql(spark, small_dir):
    assert_same(generic.lineitem_category_codes(spark, small_dir), small_dir,
                generic.LINEITEM_CATEGORY_CODES_SQL)


def test_quantiles_within_rank_error(spark, small_dir):
    exact = sorted(r[0] for r in models.assign_clusters(spark, small_dir).select("sq_distance").collect())
    n = len(exact)
    for r in models.approx_distance_quantiles(spark, small_dir).collect():
        lo = exact.index(r["sq_distance"])
        hi = n - 1 - exact[::-1].index(r["sq_distance"])
        assert lo - 0.005 * n - 1 <= r["q"] * n <= hi + 0.005 * n + 1


def test_refine_laws(spark, small_dir):
    trace = models.refine_cost_trace(spark, small_dir).orderBy("iteration").collect()
    costs = [r["wssse"] for r in trace]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(costs, costs[1:]))
    assert trace[0]["moved"] is None and 1 <= len(trace) - 1 <= 10
    refined = models.refine_centroids(spark, small_dir).collect()
    n = models.line_points(spark, small_dir).points.count()
    assert sum(r["size"] for r in refined) == n and len(refined) == 12


def test_reproducible_fit_is_stable(spark, small_dir):
    a = models.kmeans_reproducible(spark, small_dir).orderBy("cluster").collect()
    b = models.kmeans_reproducible(spark, small_dir).orderBy("cluster").collect()
    assert [r["size"] for r in a] == [r["size"] for r in b]
    assert a[0]["wssse"] == pytest.approx(b[0]["wssse"], rel=1e-9)


def test_unscorable_lines_are_set_aside(spark, small_dir):
    from connscope.sources import records as rec, tables
    centres = tables.centre_set(spark, small_dir, 502)
    scores, skipped = models.score_lines(tables.conn_lines(spark, small_dir),
                                         tables.code_book(spark, small_dir), centres)
    valid = rec.typed_records(tables.conn_lines(spark, small_dir)).count()
    skipped_ids = skipped.select("line_id").distinct().count()
    assert scores.count() + skipped_ids == valid
    assert scores.join(skipped, "line_id").count() == 0
    assert skipped.where(F.col("value").isNull()).count() == 0
