"""The whole clustering job: raw lines to dictionaries, a point count and a k sweep.

1. Read the lines (a table, a list of text files, or a folder of part files).
2. Parse once: invalid lines go to a quarantine table with their reason,
   valid ones to a typed record table that every later pass reads.
3. Build the value-to-code dictionaries over the valid lines and report them.
4. Encode, assemble and count the points.
5. Sweep k from ``k_start`` until the clustering cost levels off; store every
   fitted model, the point count and the sweep report as tables.

``score_with_job`` scores later lines with any of the stored models.

Only dictionaries, counts, centres and costs reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.operators.clustering import Centres, ClusterStats
from connscope.operators.encoding import dictionary_listing
from connscope.operators.features import connection_points
from connscope.operators.sweep import SweepResult
from connscope.plans.fits import sweep_points
from connscope.plans.models import score_lines
from connscope.sources import records as rec
from connscope.sources import storage, tables
from connscope.sources.text import read_line_folder, read_lines

log = logging.getLogger(__name__)

# One row per centre of every fit; ``points`` lie nearest to it.
MODELS_SCHEMA = "k int, wssse double, cluster int, center array<double>, points bigint"


@dataclass
class JobResult:
    sweep: SweepResult
    report: DataFrame
    dictionaries: DataFrame
    quarantine: DataFrame
    models: DataFrame
    points: int
    out_dir: str


def run_job(spark: SparkSession, lines: DataFrame, k_start: int, max_iter: int = 10,
            threshold: float = 0.01, init: str = "parallel", k_max: int | None = None,
            seed: int = 42, out_dir: str | None = None) -> JobResult:
    """Run the job on a DataFrame of lines (a ``line`` column; ``source`` and
    ``line_id`` ride along when present)."""
    out = out_dir or storage.fresh_dir(spark, "cluster-job")
    storage.write_table(spark.createDataFrame([], MODELS_SCHEMA), f"{out}/models")

    def keep_model(k: int, centres: Centres, stats: ClusterStats) -> None:
        rows = [(k, stats.cost, j, centre, stats.counts[j]) for j, centre in enumerate(centres)]
        spark.createDataFrame(rows, MODELS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/models")

    with storage.Scratch(spark, "cluster-job") as scratch:
        checked = scratch.write(rec.checked_records(lines), "checked")
        quarantine = storage.write_table(rec.quarantine_of_checked(checked), f"{out}/quarantine")
        ps = connection_points(rec.records_of_checked(checked), keep=())
        listing = storage.write_table(dictionary_listing(ps.dictionary), f"{out}/dictionaries")
        sweep = sweep_points(ps.points, k_start, threshold, k_max, init, max_iter, seed, keep_model)
    n = sweep.n
    log.info("%d valid points", n)
    spark.createDataFrame([(n,)], "points bigint").write.parquet(f"{out}/point_count")
    report = storage.write_table(sweep.report(spark), f"{out}/sweep")
    models = spark.read.schema(MODELS_SCHEMA).parquet(f"{out}/models")
    return JobResult(sweep, report, listing, quarantine, models, n, out)


def score_with_job(lines: DataFrame, job_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Score later lines with one model of a finished job and that job's dictionaries.

    Returns (scores, set-asides): each line's nearest centre and squared
    distance, and the values that the dictionaries lack.
    """
    read = lines.sparkSession.read
    centres = read.parquet(f"{job_dir}/models").where(F.col("k") == k).orderBy("cluster").collect()
    if not centres:
        raise ValueError(f"the job under {job_dir} stored no model with k = {k}")
    return score_lines(lines, read.parquet(f"{job_dir}/dictionaries"), [list(r["center"]) for r in centres])


def run_job_on_files(spark: SparkSession, paths: str | Sequence[str], k_start: int,
                     folder: bool = False, **options) -> JobResult:
    """The job over text files: a list of paths or globs, or one folder of part files."""
    if folder:
        if not isinstance(paths, str):
            raise ValueError("give one folder")
        lines = read_line_folder(spark, paths)
    else:
        lines = read_lines(spark, paths)
    return run_job(spark, lines, k_start, **options)


def cluster_connections(spark: SparkSession, folder: str, k_start: int = 10) -> DataFrame:
    """The job on the stored ``conn_lines`` table: (k, wssse, fit_seconds) per fit."""
    return run_job(spark, tables.conn_lines(spark, folder), k_start).report


def sweep_models(spark: SparkSession, folder: str, k_start: int = 10) -> DataFrame:
    """The job on the stored ``conn_lines`` table, returning every fitted model, one row per centre."""
    return run_job(spark, tables.conn_lines(spark, folder), k_start).models
