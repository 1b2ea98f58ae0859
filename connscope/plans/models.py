"""Jobs that apply stored k-means models to connection lines.

A stored model is one ``set_id`` of the ``centre_sets`` table.  Points are
the valid lines of ``conn_lines`` encoded with dictionaries built over those
lines (or, when scoring, with the stored ``code_book``).  The ``*_SQL``
constants state the deterministic results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.functions.distance import MODEL_COSTS_SCHEMA, model_costs
from connscope.layout import CATEGORICAL_FIELDS, FEATURE_FIELDS
from connscope.operators import clustering, evaluation
from connscope.operators.encoding import all_coded, encode_columns, missing_codes
from connscope.operators.features import PointSet, assemble_features, connection_points
from connscope.operators.sweep import run_sweep, timed
from connscope.operators.taxonomy import with_category
from connscope.plans.sql_text import (
    POINTS_CTE,
    RECORDS_CTE,
    assigned_cte,
    hash_start_sql,
    lloyd_ctes,
    taxonomy_case,
)
from connscope.sources import records as rec
from connscope.sources import storage, tables
from connscope.sources.models import CentreModel

DEFAULT_SET = 502
REFINE_SET = 503


def line_points(spark: SparkSession, folder: str) -> PointSet:
    """Valid lines as points, keeping line_id and the label for reports.

    Two scans of the lines, one for the dictionaries and one for the points,
    so a report leaves no copy of the data behind.
    """
    return connection_points(rec.typed_records(tables.conn_lines(spark, folder)), keep=("line_id", "label"))


def _assigned(spark: SparkSession, folder: str, set_id: int) -> tuple[DataFrame, list]:
    centres = tables.centre_set(spark, folder, set_id)
    points = line_points(spark, folder).points
    return clustering.assign_clusters(points, centres), centres


def assign_clusters(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Each valid line's nearest stored centre and squared distance to it."""
    assigned, _ = _assigned(spark, folder, set_id)
    return assigned.select("line_id", "cluster", "sq_distance")


ASSIGN_CLUSTERS_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)}
SELECT line_id, cluster, sq_distance FROM assigned"""


def wssse(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Clustering cost of a stored model over all valid lines."""
    assigned, _ = _assigned(spark, folder, set_id)
    return assigned.agg(F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wssse"))


WSSSE_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)}
SELECT coalesce(sum(sq_distance), 0.0) AS wssse FROM assigned"""


def cluster_centers(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    """Every coordinate of a stored model under its feature name."""
    names = F.array(*[F.lit(n) for n in FEATURE_FIELDS])
    return (
        tables.read_table(spark, folder, "centre_sets")
        .where(F.col("set_id") == set_id)
        .select("cluster", "center").dropDuplicates(["cluster"])
        .select("cluster", F.posexplode("center").alias("position", "value"))
        .select("cluster", F.col("position").cast("int").alias("position"),
                F.element_at(names, F.col("position") + 1).alias("feature"), "value")
    )


CLUSTER_CENTERS_SQL = f"""
WITH c AS (SELECT DISTINCT cluster, center FROM centre_sets WHERE set_id = {DEFAULT_SET}),
names AS (SELECT [{", ".join(f"'{n}'" for n in FEATURE_FIELDS)}] AS n)
SELECT cluster, CAST(i - 1 AS INTEGER) AS position, n[i] AS feature, center[i] AS value
FROM c, names, range(1, len(center) + 1) t(i)"""


def cluster_sizes(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    assigned, centres = _assigned(spark, folder, set_id)
    return evaluation.cluster_sizes(assigned, len(centres))


CLUSTER_SIZES_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)}
SELECT c.cluster, CAST(count(a.line_id) AS BIGINT) AS points
FROM centres c LEFT JOIN assigned a ON a.cluster = c.cluster GROUP BY c.cluster"""


def _categorised(spark: SparkSession, folder: str, set_id: int) -> DataFrame:
    assigned, _ = _assigned(spark, folder, set_id)
    return with_category(assigned)


def cluster_category_crosstab(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    return evaluation.cluster_category_crosstab(_categorised(spark, folder, set_id))


CLUSTER_CATEGORY_CROSSTAB_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)}
SELECT cluster, {taxonomy_case("label")} AS category, count(*) AS lines FROM assigned GROUP BY 1, 2"""


def cluster_purity(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET) -> DataFrame:
    assigned, _ = _assigned(spark, folder, set_id)
    return evaluation.cluster_purity(assigned)


CLUSTER_PURITY_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)},
lc AS (SELECT cluster, label, count(*) AS n FROM assigned GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY cluster) AS size,
         row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS rn
  FROM lc)
SELECT cluster, CAST(size AS BIGINT) AS size, label AS top_label, n / size AS top_share
FROM ranked WHERE rn = 1"""

_MAJORITY_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)},
cat AS (SELECT line_id, cluster, {taxonomy_case("label")} AS category FROM assigned),
cc AS (SELECT cluster, category, count(*) AS n FROM cat WHERE category IS NOT NULL GROUP BY ALL),
majority AS (
  SELECT cluster, category AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, category) AS rn FROM cc)
  WHERE rn = 1),
predicted AS (
  SELECT c.line_id, c.cluster, c.category, m.predicted
  FROM cat c LEFT JOIN majority m ON m.cluster = c.cluster)"""


def cluster_category_predictions(spark: SparkSession, folder: str,
                                 set_id: int = DEFAULT_SET) -> DataFrame:
    """Each line's actual category and the majority category of its cluster."""
    predicted = evaluation.predict_categories(_categorised(spark, folder, set_id))
    return predicted.select("line_id", "cluster", "category", "predicted")


CLUSTER_CATEGORY_PREDICTIONS_SQL = _MAJORITY_SQL + """
SELECT line_id, cluster, category, predicted FROM predicted"""


def category_detection_rates(spark: SparkSession, folder: str,
                             set_id: int = DEFAULT_SET) -> DataFrame:
    predicted = evaluation.predict_categories(_categorised(spark, folder, set_id))
    return evaluation.category_detection_rates(predicted)


CATEGORY_DETECTION_RATES_SQL = _MAJORITY_SQL + """
SELECT category, count(*) AS lines, count(*) FILTER (WHERE predicted = category) AS correct,
       count(*) FILTER (WHERE predicted = category) / count(*) AS rate
FROM predicted WHERE category IS NOT NULL GROUP BY category"""


def top_distant_connections(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET,
                            n: int = 100) -> DataFrame:
    """The n lines farthest from every centre: intrusion candidates."""
    assigned, _ = _assigned(spark, folder, set_id)
    return evaluation.top_distant(assigned, n)


TOP_DISTANT_CONNECTIONS_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)}
SELECT CAST(row_number() OVER (ORDER BY sq_distance DESC, line_id) AS INTEGER) AS rank,
       line_id, cluster, sq_distance
FROM assigned ORDER BY sq_distance DESC, line_id LIMIT 100"""


def distance_outlier_alerts(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET,
                            q: float = 0.99) -> DataFrame:
    """Lines farther from their centre than the 99th-percentile normal distance."""
    assigned, _ = _assigned(spark, folder, set_id)
    return evaluation.distance_outliers(assigned, q)


DISTANCE_OUTLIER_ALERTS_SQL = f"""
WITH {assigned_cte(DEFAULT_SET)},
normal AS (
  SELECT sq_distance, row_number() OVER (ORDER BY sq_distance) AS rn, count(*) OVER () AS m
  FROM assigned WHERE label = 'normal'),
thr AS (SELECT sq_distance AS threshold FROM normal WHERE rn = (99 * m + 99) // 100)
SELECT line_id, sq_distance, threshold, label FROM assigned, thr WHERE sq_distance > threshold"""


def approx_distance_quantiles(spark: SparkSession, folder: str,
                              set_id: int = DEFAULT_SET) -> DataFrame:
    assigned, _ = _assigned(spark, folder, set_id)
    return evaluation.approx_distance_quantiles(assigned)


def _cached_points(spark: SparkSession, folder: str) -> PointSet:
    return line_points(spark, folder).persist()


def refine_centroids(spark: SparkSession, folder: str, set_id: int = REFINE_SET,
                     max_iter: int = 10, tol: float = 1e-4) -> DataFrame:
    """Lloyd iterations from a stored model's centres: final centres and sizes."""
    start = tables.centre_set(spark, folder, set_id)
    ps = _cached_points(spark, folder)
    try:
        result = clustering.lloyd(ps.points, start, max_iter, tol)
    finally:
        ps.unpersist()
    return spark.createDataFrame(
        [(j, c, n) for j, (c, n) in enumerate(zip(result.centres, result.sizes))],
        "cluster int, center array<double>, size bigint")


_REFINE_START = f"SELECT DISTINCT cluster, center FROM centre_sets WHERE set_id = {REFINE_SET}"

REFINE_CENTROIDS_SQL = f"""
WITH {POINTS_CTE},
{lloyd_ctes(_REFINE_START, "r_")}
SELECT cluster, center, CAST(size AS BIGINT) AS size FROM r_finals"""


def refine_cost_trace(spark: SparkSession, folder: str, set_id: int = REFINE_SET,
                      max_iter: int = 10, tol: float = 1e-4) -> DataFrame:
    """Cost after every Lloyd iteration from a stored model, with the largest move."""
    start = tables.centre_set(spark, folder, set_id)
    ps = _cached_points(spark, folder)
    try:
        result = clustering.lloyd(ps.points, start, max_iter, tol)
    finally:
        ps.unpersist()
    return spark.createDataFrame(
        [(i, c, m) for i, c, m in result.trace], "iteration int, wssse double, moved double")


REFINE_COST_TRACE_SQL = f"""
WITH {POINTS_CTE},
{lloyd_ctes(_REFINE_START, "r_")}
SELECT CAST(c.iteration AS INTEGER) AS iteration, c.wssse, m.moved
FROM r_costs c LEFT JOIN r_moves m ON m.it = c.iteration, r_stop s
WHERE c.iteration <= s.it"""


def kmeans_single_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The k = 1 model: the mean of all points and its cost."""
    centre, cost, _ = clustering.mean_centre(line_points(spark, folder).points)
    return spark.createDataFrame([(centre, cost)], "center array<double>, wssse double")


KMEANS_SINGLE_MEAN_SQL = f"""
WITH {POINTS_CTE},
flat AS (SELECT line_id, i, features[i] AS x FROM points, range(1, 42) t(i)),
stats AS (SELECT i, avg(x) AS m, var_pop(x) * count(*) AS v FROM flat GROUP BY i)
SELECT list(m ORDER BY i) AS center, sum(v) AS wssse FROM stats"""


def kmeans_reproducible(spark: SparkSession, folder: str, k: int = 10, seed: int = 42,
                        max_iter: int = 10, tol: float = 1e-4) -> DataFrame:
    """k-means from the k lines with the smallest md5('<seed>:<line_id>'), plain Lloyd steps.

    The start and every step are independent of partitioning, so reruns on
    any cluster layout give the same centres (up to summation order).
    """
    ps = _cached_points(spark, folder)
    try:
        start = clustering.hash_start_centres(ps.points, k, seed)
        result = clustering.lloyd(ps.points, start, max_iter, tol)
    finally:
        ps.unpersist()
    return spark.createDataFrame(
        [(j, c, n, result.cost) for j, (c, n) in enumerate(zip(result.centres, result.sizes))],
        "cluster int, center array<double>, size bigint, wssse double")


KMEANS_REPRODUCIBLE_SQL = f"""
WITH {POINTS_CTE},
{lloyd_ctes(hash_start_sql(10), "h_")}
SELECT CAST(cluster AS INTEGER) AS cluster, center, CAST(size AS BIGINT) AS size, wssse FROM h_finals"""


def k_sweep_reproducible(spark: SparkSession, folder: str, k_start: int = 10, k_max: int = 14,
                         threshold: float = 0.01, seed: int = 42) -> DataFrame:
    """The k sweep with hash-seeded Lloyd fits, so costs and the stopping k repeat."""
    ps = _cached_points(spark, folder)
    try:
        n = ps.points.count()
        order = clustering.hash_start_centres(ps.points, k_max, seed)

        def fit(k: int) -> tuple[float, float]:
            result, seconds = timed(lambda: clustering.lloyd(ps.points, order[:k]))
            return result.cost, seconds

        sweep = run_sweep(fit, n, k_start, threshold, k_max)
    finally:
        ps.unpersist()
    return sweep.report(spark).select("k", "wssse")


def _sweep_sql(k_start: int = 10, k_max: int = 14, threshold: float = 0.01) -> str:
    ks = range(k_start, k_max + 1)
    chains = ",\n".join(lloyd_ctes(hash_start_sql(k), f"k{k}_") for k in ks)
    costs = " UNION ALL ".join(f"SELECT {k} AS k, (SELECT max(wssse) FROM k{k}_finals) AS c" for k in ks)
    return f"""
WITH {POINTS_CTE},
{chains},
costs AS ({costs}),
tested AS (
  SELECT k, c,
         CASE WHEN k = {k_start} THEN 1.0 ELSE lag(c, 1) OVER (ORDER BY k) END AS cur,
         CASE WHEN k = {k_start} THEN 0.0 WHEN k = {k_start + 1} THEN 1.0
              ELSE lag(c, 2) OVER (ORDER BY k) END AS prv
  FROM costs),
passed AS (
  SELECT k, c,
         k < (SELECT count(*) FROM points) // 2
         AND CASE WHEN cur = 0 THEN prv > 0 ELSE abs(cur - prv) / cur > {threshold} END AS ok
  FROM tested)
SELECT CAST(k AS INTEGER) AS k, c AS wssse FROM (
  SELECT k, c, bool_and(ok) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM passed) WHERE run"""


K_SWEEP_REPRODUCIBLE_SQL = _sweep_sql()


def stored_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model's cost per point on the lines at hand against its cost when stored.

    A drift well above 1 says that traffic has moved away from the model's
    centres.  All models are costed in one pass over the lines.
    """
    centres = {set_id: model.centres for set_id, model in tables.stored_models(spark, folder).items()}
    stored = spark.createDataFrame([(set_id,) for set_id in centres], "set_id bigint")
    records = rec.typed_records(tables.conn_lines(spark, folder))
    points = book_points(records, tables.code_book(spark, folder)).where(all_coded(CATEGORICAL_FIELDS))
    costs = (
        points.select("features").mapInArrow(model_costs(centres), MODEL_COSTS_SCHEMA)
        .groupBy("set_id").agg(F.sum("points").alias("points"), F.sum("wssse").alias("wssse"))
    )
    then = tables.read_table(spark, folder, "model_costs").dropDuplicates(["set_id"]).select(
        "set_id", F.try_divide("wssse", "points").alias("stored_mean_cost"))
    return (
        stored.join(costs, "set_id", "left").join(then, "set_id", "left")
        .select("set_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                F.coalesce("wssse", F.lit(0.0)).alias("wssse"), "stored_mean_cost")
        .withColumn("mean_cost", F.try_divide("wssse", "points"))
        .select("set_id", "points", "wssse", "mean_cost", "stored_mean_cost",
                F.try_divide("mean_cost", "stored_mean_cost").alias("drift"))
    )


def model_save_load(spark: SparkSession, folder: str, set_id: int = REFINE_SET,
                    path: str | None = None) -> DataFrame:
    """Store a model's centres, load them in a new session, return what was loaded."""
    model = CentreModel(tables.centre_set(spark, folder, set_id), list(FEATURE_FIELDS))
    target = path or storage.fresh_dir(spark, "model")
    model.save(spark, target)
    loaded = CentreModel.load(spark.newSession(), target)
    return loaded.to_frame(spark)


MODEL_SAVE_LOAD_SQL = f"""
SELECT DISTINCT cluster, center FROM centre_sets WHERE set_id = {REFINE_SET}"""


def book_points(records: DataFrame, code_book: DataFrame) -> DataFrame:
    """Records encoded with a stored code book; a missing code stays null."""
    coded = encode_columns(records, code_book, list(CATEGORICAL_FIELDS))
    return assemble_features(coded, FEATURE_FIELDS, CATEGORICAL_FIELDS)


def score_lines(lines: DataFrame, code_book: DataFrame, centres: list) -> tuple[DataFrame, DataFrame]:
    """(scores, unscorable) for raw lines against a stored model and code book."""
    records = rec.typed_records(lines)
    points = book_points(records, code_book)
    scores = clustering.assign_clusters(points.where(all_coded(CATEGORICAL_FIELDS)), centres).select(
        "line_id", "cluster", "sq_distance")
    return scores, missing_codes(points, CATEGORICAL_FIELDS)


def score_connections(spark: SparkSession, folder: str, set_id: int = DEFAULT_SET,
                      out_path: str | None = None) -> DataFrame:
    """Score lines against a stored model and code book; write scores and set-asides."""
    centres = tables.centre_set(spark, folder, set_id)
    book = storage.broadcast_if_small(tables.code_book(spark, folder))
    scores, skipped = score_lines(tables.conn_lines(spark, folder), book, centres)
    base = out_path or storage.fresh_dir(spark, "scores")
    storage.write_table(skipped, f"{base}/unscorable")
    return storage.write_table(scores, f"{base}/scores")


BOOK_POINTS_CTE = f"""
book_points AS (
  SELECT r.line_id, [{", ".join(
      f"CAST(b_{n}.code AS DOUBLE)" if n in CATEGORICAL_FIELDS else f"r.{n}" for n in FEATURE_FIELDS)}] AS features
  FROM records r
""" + "\n".join(
    f"  JOIN code_book b_{c} ON b_{c}.column_name = '{c}' AND b_{c}.value = r.{c}"
    for c in CATEGORICAL_FIELDS) + """
)"""
SQUARED_DISTANCE = """
         list_sum(list_transform(range(1, len(p.features) + 1),
                  lambda i: (p.features[i] - c.center[i]) * (p.features[i] - c.center[i])))"""

SCORE_CONNECTIONS_SQL = f"""
WITH {RECORDS_CTE},{BOOK_POINTS_CTE},
centres AS (SELECT DISTINCT cluster, center FROM centre_sets WHERE set_id = {DEFAULT_SET}),
distances AS (SELECT p.line_id, c.cluster, {SQUARED_DISTANCE} AS sq_distance FROM book_points p, centres c)
SELECT line_id, cluster, sq_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY sq_distance, cluster) AS rn
  FROM distances) WHERE rn = 1"""

STORED_MODEL_DRIFT_SQL = f"""
WITH {RECORDS_CTE},{BOOK_POINTS_CTE},
centres AS (SELECT DISTINCT set_id, cluster, center FROM centre_sets),
nearest AS (
  SELECT c.set_id, p.line_id, min({SQUARED_DISTANCE}) AS sq_distance FROM book_points p, centres c GROUP BY ALL),
costs AS (
  SELECT s.set_id, count(n.line_id) AS points, coalesce(sum(n.sq_distance), 0.0) AS wssse
  FROM (SELECT DISTINCT set_id FROM centre_sets) s LEFT JOIN nearest n ON n.set_id = s.set_id GROUP BY s.set_id)
SELECT c.set_id, c.points, c.wssse, c.wssse / nullif(c.points, 0) AS mean_cost,
       m.wssse / nullif(m.points, 0) AS stored_mean_cost,
       c.wssse / nullif(c.points, 0) / nullif(m.wssse / nullif(m.points, 0), 0) AS drift
FROM costs c LEFT JOIN model_costs m ON m.set_id = c.set_id"""
