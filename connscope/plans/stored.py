"""Jobs that use all stored models together: choosing one, and scoring the log
with the model that was in force at each connection's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.functions.distance import nearest_of_model
from connscope.layout import CATEGORICAL_FIELDS, FEATURE_FIELDS
from connscope.operators import model_choice
from connscope.operators.encoding import all_coded, encode_columns
from connscope.operators.features import assemble_features
from connscope.operators.history import history_features
from connscope.operators.traffic import dealt, window_tasks
from connscope.plans.log import FIRST_DELIVERY_SQL, HOST_HISTORY_FEATURES_SQL, connection_records, first_deliveries, traffic_sql
from connscope.plans.models import BOOK_POINTS_CTE, SQUARED_DISTANCE, book_points
from connscope.plans.sql_text import RECORDS_CTE
from connscope.sources import records as rec
from connscope.sources import storage, tables

ALLOWED_PERCENTS = (1, 2, 5, 10)


def _points(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Valid lines that the stored code book can encode, as points."""
    points = book_points(rec.typed_records(tables.conn_lines(spark, folder)), tables.code_book(spark, folder))
    return points.where(all_coded(CATEGORICAL_FIELDS)).select(*keep, "features")


def choose_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model's mean silhouette on the lines at hand; the highest is chosen.

    Ties go to the smaller k, then to the smaller set_id.
    """
    models = tables.stored_models(spark, folder)
    with storage.Scratch(spark, "silhouettes") as scratch:
        points = scratch.write(_points(spark, folder), "points")
        found = model_choice.silhouettes(points, {set_id: model.centres for set_id, model in models.items()})
    rows = [(set_id, len(models[set_id].centres), *found[set_id]) for set_id in models]
    best = min((row for row in rows if row[3] is not None), key=lambda row: (-row[3], row[1], row[0]), default=None)
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "set_id bigint, k int, clusters bigint, silhouette double, chosen boolean")


def detection_trade_off(spark: SparkSession, folder: str) -> DataFrame:
    """Which labels each stored model flags when 1, 2, 5 or 10 percent of normal lines may be false alarms."""
    models = {set_id: model.centres for set_id, model in tables.stored_models(spark, folder).items()}
    return model_choice.detection_trade_off(_points(spark, folder, "label"), models, ALLOWED_PERCENTS)


DETECTION_TRADE_OFF_SQL = f"""
WITH {RECORDS_CTE},{BOOK_POINTS_CTE},
centres AS (SELECT DISTINCT set_id, cluster, center FROM centre_sets),
far AS (
  SELECT c.set_id, p.line_id, min({SQUARED_DISTANCE}) AS d FROM book_points p, centres c GROUP BY ALL),
labelled AS (SELECT f.set_id, f.d, r.label FROM far f JOIN records r ON r.line_id = f.line_id),
calm AS (
  SELECT set_id, d, count(*) OVER (PARTITION BY set_id) AS n,
         count(*) OVER (PARTITION BY set_id ORDER BY d DESC) - count(*) OVER (PARTITION BY set_id, d) AS beyond
  FROM labelled WHERE label = 'normal'),
thresholds AS (
  SELECT set_id, p AS allowed_percent, min(d) AS threshold
  FROM calm, (VALUES {", ".join(f"({p})" for p in ALLOWED_PERCENTS)}) t(p) WHERE 100 * beyond <= p * n GROUP BY ALL)
SELECT set_id, allowed_percent, label, threshold, count(*) AS lines, count(*) FILTER (WHERE d > threshold) AS flagged,
       count(*) FILTER (WHERE d > threshold) / count(*) AS rate
FROM labelled JOIN thresholds USING (set_id) GROUP BY ALL"""


def score_log_connections(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Each log connection's nearest centre in the model that was last stored by its time.

    All 41 features come from the log: a connection's own fields, its two-second traffic
    and its history.  The models are few, so each row finds its own among them without a join.
    Writes two tables under ``out_path``: the scores, and the connections set aside with the reason.
    """
    models = tables.stored_models(spark, folder)
    book = tables.code_book(spark, folder)
    out = out_path or storage.fresh_dir(spark, "log-scores")
    by_time = sorted((model.created_us, set_id) for set_id, model in models.items())
    stored = F.array(*(F.struct(F.lit(us).cast("bigint").alias("us"), F.lit(i).cast("bigint").alias("set_id")) for us, i in by_time))
    in_force = F.array_max(F.filter(stored, lambda m: m["us"] <= F.unix_micros("ts")))["set_id"]
    with storage.Scratch(spark, "log-scores") as scratch:
        log = tables.conn_log(spark, folder).drop("sensor", "src_host", "dst_port")  # no feature comes from these
        conns = scratch.write(first_deliveries(log), "connections")
        tasks = window_tasks(conns.count())
        # Left to itself, Spark joins ever larger shares of a growing log in one task; with fewer
        # parts than it would take, it shuffles both sides again.
        parts = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        records = dealt(connection_records(conns, tasks=tasks), ["conn_id"], parts).join(
            dealt(history_features(conns, tasks=tasks), ["conn_id"], parts), "conn_id")
        coded = encode_columns(records, book, list(CATEGORICAL_FIELDS)).withColumn("set_id", in_force)
        incomplete = F.col("duration").isNull() | F.col("src_bytes").isNull() | F.col("dst_bytes").isNull()
        reason = F.when(~all_coded(CATEGORICAL_FIELDS), "no_code").when(incomplete, "missing_value").when(
            F.col("set_id").isNull(), "no_model")
        numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_FIELDS if c not in CATEGORICAL_FIELDS}
        points = assemble_features(coded.withColumn("reason", reason).withColumns(numbers), FEATURE_FIELDS, CATEGORICAL_FIELDS)
        points = scratch.write(points.select("conn_id", "set_id", "reason", "features"), "points")
        storage.write_table(points.where("reason is not null").select("conn_id", "reason"), f"{out}/set-aside")
        near = nearest_of_model(F.col("features"), F.col("set_id"), {i: m.centres for i, m in models.items()})
        scores = points.where("reason is null").withColumn("near", near).select("conn_id", "set_id", "near.*")
        return storage.write_table(scores, f"{out}/scores")


_LOG_FIELDS = {"land": "f.land", "wrong_fragment": "f.wrong_fragment", "urgent": "f.urgent", "duration": "f.duration",
               "src_bytes": "f.src_bytes", "dst_bytes": "f.dst_bytes"}


def _log_coordinate(position: int, name: str) -> str:
    if name in CATEGORICAL_FIELDS:
        return f"b_{name}.code"
    if name in _LOG_FIELDS:
        return _LOG_FIELDS[name]
    return f"coalesce({'f.content' if position < 22 else 't' if position < 31 else 'h'}.{name}, 0)"


SCORE_LOG_CONNECTIONS_SQL = f"""
WITH t AS ({traffic_sql(FIRST_DELIVERY_SQL, "conn_id", "dst_host", "service", "flag", 2_000_000)}),
h AS ({HOST_HISTORY_FEATURES_SQL}),
{FIRST_DELIVERY_SQL},
p AS (
  SELECT f.conn_id, f.ts, [{", ".join(f"CAST({_log_coordinate(i, n)} AS DOUBLE)" for i, n in enumerate(FEATURE_FIELDS))}] AS features
  FROM first f JOIN t ON t.conn_id = f.conn_id JOIN h ON h.conn_id = f.conn_id
""" + "\n".join(f"  JOIN code_book b_{c} ON b_{c}.column_name = '{c}' AND b_{c}.value = f.{c}" for c in CATEGORICAL_FIELDS) + f"""
  WHERE f.duration IS NOT NULL AND f.src_bytes IS NOT NULL AND f.dst_bytes IS NOT NULL),
c AS (SELECT DISTINCT set_id, cluster, center, created_at FROM centre_sets)
SELECT conn_id, set_id, cluster, {SQUARED_DISTANCE} AS sq_distance FROM p JOIN c ON c.created_at <= p.ts
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY created_at DESC, set_id DESC, sq_distance, cluster) = 1"""
