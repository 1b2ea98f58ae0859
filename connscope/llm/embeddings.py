"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are normalised and projected on random Gaussian directions.  Quantised to
steps, a few projections together name a bucket; several tables of buckets make
it all but certain that close vectors meet in one.  Vectors that meet are compared
by exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.components import connected_components
from connscope.llm.words import mix
from connscope.sources.storage import Scratch

STEP = 1.2
LEAST_PROJECTIONS = 4
MET_BY_CHANCE = 1000  # unrelated vectors of its label that a vector may meet in a table
MISSED = 1e-6  # of the pairs that just reach the cosine
BLOCK_ROWS = 1024  # vectors of one bucket that are compared with as many others at once


def same_step(distance: float) -> float:
    """How probable it is that two unit vectors so far apart fall on one step of a projection."""
    steps = STEP / distance
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def plan_tables(largest: int, cosine: float) -> tuple[int, int]:
    """Projections to a bucket and number of tables, for labels of up to ``largest`` vectors.

    More projections keep unrelated vectors apart, which are at right angles on average, so
    that a vector meets about as many of them however large its label grows.  More tables
    make up for what near vectors then miss.
    """
    projections = max(LEAST_PROJECTIONS, math.ceil(math.log(max(1, largest) / MET_BY_CHANCE) / -math.log(same_step(math.sqrt(2)))))
    near = same_step(math.sqrt(2 - 2 * min(cosine, 0.9999))) ** projections
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near))


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    rows = column.values.to_numpy(zero_copy_only=False)[column.offsets[0].as_py():column.offsets[-1].as_py()]
    rows = rows.astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of tiny or huge values are lost
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of each unit vector (row) in each table (column)."""
    chance = np.random.default_rng(units.shape[1])
    directions = chance.standard_normal((units.shape[1], tables * projections))
    steps = np.floor(units @ directions / STEP + chance.random(tables * projections)).astype(np.int64)
    keys = np.full((len(units), tables), units.shape[1], np.uint64)  # other lengths have buckets of their own
    for i in range(projections):
        keys = mix(keys * np.uint64(31) + steps[:, i::projections].astype(np.uint64) + np.uint64(i + 1))
    return keys.view(np.int64)


def _hashed(batches, projections: int, tables: int):
    for batch in batches:
        lengths = np.diff(batch.column(1).offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            keys = bucket_keys(unit_vectors(part.column(1)), projections, tables)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(list(keys), pa.list_(pa.int64()))], ["print", "keys"])


def _links(key: tuple, rows: pa.Table, cosine: float) -> pa.Table:
    """Links within a pair of blocks of one bucket: per vector their number and one way to its group."""
    table, _, _, low, high = (k.as_py() for k in key)
    rows = rows.combine_chunks().sort_by("block")
    units, block = unit_vectors(rows["embedding"].chunk(0)), rows["block"].to_numpy()
    prints, copies = rows["print"].to_numpy(), rows["copies"].to_numpy()
    keys = np.array(rows["keys"].to_pylist(), np.int64).reshape(len(prints), -1)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    if low != high:
        near &= block[:, None] != block[None, :]
    left, right = np.nonzero(near)
    # a pair that met in an earlier table was counted there
    fresh = ~(keys[left, :table] == keys[right, :table]).any(axis=1)
    links = np.bincount(left[fresh], copies[right[fresh]], len(prints)).astype(np.int64)
    group = np.arange(len(prints))
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, left, group[right])
        if (lowest == group).all():
            break
        group = lowest
    used = near.any(axis=1)
    return pa.table({"print": prints[used], "links": links[used], "towards": prints[group[used]]})


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label with at least this ``cosine``; one row per row of ``vectors``.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id in reach by links) and
    kept (it is that vector).  Nothing is linked to a vector without label, or one
    that is null, empty, zero or holds null or non-finite values, or to one of
    another length.  Rows that repeat a vec_id count as vectors of their own.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").withColumn(
        "print", F.when(usable, F.xxhash64("label", "embedding")))
    with Scratch(vectors.sparkSession, "near-vectors") as scratch:
        classes = scratch.write(
            rows.where("print is not null").groupBy("print").agg(
                F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                F.first(F.xxhash64("label")).alias("label"), F.first("embedding").alias("embedding")), "classes")
        largest = classes.groupBy("label").agg(F.count("*").alias("rows")).agg(F.max("rows")).first()[0] or 0
        projections, tables = plan_tables(largest, cosine)
        keys = scratch.write(classes.select("print", "embedding").mapInArrow(
            lambda it: _hashed(it, projections, tables), "print bigint, keys array<bigint>"), "keys")
        posts = keys.join(classes.select("print", "label"), "print").select(
            "print", "label", F.posexplode("keys").alias("table", "bucket"))
        blocks = posts.groupBy("table", "label", "bucket").agg(F.count("*").alias("members")).where("members > 1")
        blocks = blocks.withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS))
        met = posts.join(blocks, ["table", "label", "bucket"]).withColumn(
            "block", F.pmod(F.xxhash64("print"), "blocks"))
        met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        met = met.select("print", "table", "label", "bucket", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
        links = scratch.write(
            met.join(keys, "print").join(classes.select("print", "copies", "embedding"), "print")
            .groupBy("table", "label", "bucket", "low", "high")
            .applyInArrow(lambda key, rows: _links(key, rows, cosine), "print bigint, links bigint, towards bigint"),
            "links")
        groups = connected_components(links.select(F.col("print").alias("a"), F.col("towards").alias("b")), scratch)
        named = (classes.select("print", "first_id", "copies").join(groups.toDF("print", "component"), "print", "left")
                 .withColumn("component", F.coalesce("component", "print")))
        lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        counts = links.groupBy("print").agg(F.sum("links").alias("links"))
        named = named.join(lowest, "component").join(counts, "print", "left").select(
            "print", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        return scratch.result(
            rows.select("vec_id", "print").join(named, "print", "left").select(
                "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
