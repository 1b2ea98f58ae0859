"""Fits of several k side by side: the passes they share, and what each finds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from connscope.operators import clustering


@pytest.fixture(scope="module")
def points(spark):
    # Twelve groups far apart on a line, and one point far beyond them all.
    near = spark.range(1200).select(F.array(F.col("id") % 12 * 1000.0, F.floor(F.col("id") / 12) % 3 * 1.0).alias("features"))
    return near.union(spark.range(1).select(F.array(F.lit(1e9), F.lit(0.0))))


def test_separate_groups_are_found(points):
    fit = clustering.fit_kmeans(points, 13, max_iter=20, seed=3)
    assert sorted(fit.stats.counts) == [1] + [100] * 12


def test_fewer_points_than_centres(spark):
    same = spark.range(9).select(F.array(F.lit(1.0), F.col("id") % 2 * 1.0).alias("features"))
    fit = clustering.fit_kmeans(same, 4)
    assert sorted(fit.centres) == [[1.0, 0.0], [1.0, 1.0]] and fit.stats.cost == 0
