"""Fits by Spark ML: sizes, costs and limits that hold whatever the seeding draws."""

from __future__ import annotations

import pytest

from connscope.operators.clustering import clustering_cost
from connscope.plans import job, models
from made_up import record_line


@pytest.fixture(scope="module")
def points(spark, small_dir):
    held = models.line_points(spark, small_dir).persist()
    yield held.points
    held.unpersist()


def _centres(rows):
    return [r["center"] for r in sorted(rows, key=lambda r: r["cluster"])]


def test_later_lines_are_scored_with_a_chosen_k(spark):
    # Made-up records for the test: three groups far apart.
    groups = [("http", 100), ("smtp", 90_000), ("ftp", 700_000)]
    lines = [record_line(service=s, src_bytes=b + i) for s, b in groups for i in range(4)]
    done = job.run_job(spark, spark.createDataFrame([(x,) for x in lines], "line string"), k_start=2, k_max=3)
    stored = done.models.collect()
    assert {r["k"] for r in stored} == {2, 3} and sum(r["points"] for r in stored if r["k"] == 3) == len(lines)
    assert {(r["k"], r["wssse"]) for r in stored} == {(k, cost) for k, cost, _ in done.sweep.fits}
    later = [record_line(service=s, src_bytes=b + 2) for s, b in groups] + [record_line(service="irc"), "oops"]
    scores, aside = job.score_with_job(
        spark.createDataFrame(list(enumerate(later)), "line_id long, line string"), done.out_dir, 3)
    clusters = {r["line_id"]: r["cluster"] for r in scores.collect()}
    assert set(clusters) == {0, 1, 2} and len(set(clusters.values())) == 3
    assert [tuple(r) for r in aside.collect()] == [(3, "service", "irc")]
    with pytest.raises(ValueError, match="k = 9"):
        job.score_with_job(done.report, done.out_dir, 9)
