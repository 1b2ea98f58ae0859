"""Assigning rows to storage shards by a hierarchical weighted hash tree.

Shards stand in racks, racks in regions.  A row descends the tree: at each level
every child draws a hash of the row's key, stretched by the child's weight, and
the lowest draw wins.  A draw depends on that child alone, so a change of weights
moves rows only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.sources.storage import Scratch

ROWS_NUMBERED_TOGETHER = 1_000_000


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def regular_tree(shards: int, *, racks: int = 2, rack_size: int = 5) -> list[Shard]:
    """``shards`` equal shards in racks of ``rack_size``, ``racks`` to a region.

    What is left over after full regions stands in regions of its own, one shard
    each, so that adding a shard changes no other subtree.
    """
    full = shards // (racks * rack_size) * racks * rack_size
    return [Shard(f"region {n // (racks * rack_size)}", f"rack {n // rack_size}", n) if n < full
            else Shard(f"spare {n}", f"spare {n}", n) for n in range(shards)]


def _lowest_draw(key: Column, children: dict[str, float], values: list) -> Column:
    """The value of the child with the lowest weighted draw for ``key``."""
    draws = []
    for (name, weight), value in zip(children.items(), values):
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(chance) / weight).alias("draw"), F.lit(value).alias("value")))
    return (F.array_min(F.array(*draws)) if len(draws) > 1 else draws[0])["value"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to.  Shards of weight 0 get nothing."""
    def descend(level: int, shards: list[Shard]) -> Column:
        if level == 2:
            return _lowest_draw(key, {f"shard {s.number}": s.weight for s in shards}, [s.number for s in shards])
        below: dict[str, list[Shard]] = {}
        for shard in shards:
            below.setdefault(shard[level], []).append(shard)
        if len(below) == 1:
            return descend(level + 1, shards)
        weights = {f"{level} {name}": sum(s.weight for s in own) for name, own in below.items()}
        chosen = _lowest_draw(key, weights, list(below))
        result = None
        for name, own in below.items():
            here = descend(level + 1, own)
            result = F.when(chosen == name, here) if result is None else result.when(chosen == name, here)
        return result

    return descend(0, [s for s in tree if s.weight > 0]).cast("int")


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) is stored, and where it would be under the tree ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``key``: the doc_id decides), shard, slot (the row's place in its shard, from
    0 without gaps) and grown_shard.  A null text counts as empty; rows with equal
    or null doc_id share a shard.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    with Scratch(docs.sparkSession, "shards") as scratch:
        rows = scratch.write(docs.select(
            "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
            shard_of(F.col("doc_id"), grown).alias("grown_shard")), "rows")
        # A shard is numbered in parts, each by a task of its own, that follow one another.
        parts = 1 + rows.count() // (len(tree) * ROWS_NUMBERED_TOGETHER)
        rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
        counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
        before = counts.select("shard", "part", (F.sum("rows").over(
            Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
        place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
        return scratch.result(
            rows.withColumn("place", place).join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard"))
