"""A Merkle manifest of a document table, and the check of received documents against it.

Every document is hashed to a leaf.  The leaves of one language form a tree: runs of
eight neighbours are hashed to their parent until one node is left, the subroot.  The
subroots form a last tree in the same way.  Its root vouches for every document, and a
document's proof is the digests of its siblings on each level.

Built levels are stored as rows that name their parent.  A recursive query climbs them
from the documents up: it appends the siblings that it passes and hashes them together
with what was received, so it ends at the manifest's root only if nothing was changed.
The documents of one run share all siblings above their own and climb as one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.sources.storage import Scratch, broadcast_if_small

FAN_OUT = 8
DIGEST = 32  # bytes
LEVELS = 64  # levels of the last tree count from half of it
FEW_NODES = 20_000  # a level of at most so many nodes is in the part of the tree that is broadcast
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, run, members, above, parent, position FROM {start}
  UNION ALL
  SELECT tree, run,
         transform(members, m -> named_struct('doc_id', m.doc_id, 'folded', unhex(sha2(CAST(lower(hex(
           overlay(children PLACING m.folded FROM 32 * climb.position + 1))) AS BINARY), 256)))),
         concat(above, overlay(children PLACING X'' FROM 32 * climb.position + 1 FOR 32)),
         node.parent, node.position
  FROM climb JOIN {nodes} AS node ON node.id = climb.parent)
SELECT * FROM climb WHERE parent IS NULL OR parent % 64 >= {stop}
"""


def hash_digests(digests: Column) -> Column:
    """The SHA-256 of digests that stand one after another in ``digests``, taken as lower-case hexadecimal text."""
    return F.sha2(F.lower(F.hex(digests)).cast("binary"), 256)


def hash_row(values: list[Column]) -> Column:
    """The SHA-256 of a row: each value as its number of bytes, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def number_rows(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``number``, each row's gapless place from 0 when sorted by ``order``.

    Every task numbers its own stretch of the sorted rows.  Only the sizes of the
    stretches, one row per task, are added up in one place.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = scratch.write(ordered.withColumn("row", F.monotonically_increasing_id()), name)
    ordered = ordered.withColumn("stretch", F.shiftright("row", 33))
    before = ordered.groupBy("stretch").agg(F.count("*").alias("rows")).select(
        "stretch", (F.sum("rows").over(Window.orderBy("stretch")) - F.col("rows")).alias("before"))
    return ordered.join(F.broadcast(before), "stretch").withColumn(
        "number", F.col("before") + F.col("row") % (1 << 33)).drop("row", "stretch", "before")


def _next_level(nodes: DataFrame, level: int, *members: str) -> DataFrame:
    """The parents of ``nodes`` (tree, place, nodes, digest), with the columns ``members`` of each one's run.

    ``tree`` is the number of a tree's first leaf and ``nodes`` how many nodes its level has.
    The only leaf of a tree stays as it is.
    """
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
        F.max("nodes").alias("below"), F.sort_array(F.collect_list(F.struct("place", "digest", *members))).alias("run"))
    children = reduce(F.concat, (F.coalesce(F.get("run.digest", F.lit(i)), F.lit(b"")) for i in range(FAN_OUT)))
    runs = runs.withColumn("nodes", F.ceil(F.col("below") / FAN_OUT)).withColumn("children", children)
    base = level // (LEVELS // 2) * (LEVELS // 2)  # of the tree's leaves

    def identity(place: Column, level: int) -> Column:
        return (F.col("tree") + place * FAN_OUT ** (level - base)) * LEVELS + level

    return runs.select(
        "tree", "place", "nodes", "below", "run", "children",
        F.when(F.col("below") > 1, F.unhex(hash_digests(F.col("children")))).otherwise(F.col("children")).alias("digest"),
        identity(F.col("place"), level).alias("id"),
        F.when(F.col("nodes") > 1, identity(F.floor(F.col("place") / FAN_OUT), level + 1)).alias("parent"),
        (F.col("place") % FAN_OUT).cast("int").alias("position"))


@dataclass
class Manifest:
    """``runs`` of documents, the ``levels`` of nodes above them by number, the ``subroots`` by tree, and the root."""

    runs: DataFrame
    levels: dict[int, DataFrame]
    subroots: DataFrame
    root: str | None
    leaves: int


def build_manifest(docs: DataFrame, scratch: Scratch, received: Column | None = None) -> Manifest:
    """Build the manifest of ``docs`` and store it in ``scratch``.

    ``received`` is the text of each document as it came back; its digest is kept in
    the document's run for the climb.  Without it the text itself is taken.
    """
    own = [F.col(c) for c in FIELDS]
    returned = own[:-1] + [own[-1] if received is None else received]
    leaves = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("lang"),  # null first
        F.unhex(hash_row(own)).alias("digest"), F.unhex(hash_row(returned)).alias("folded"))
    leaves = number_rows(leaves, ["lang", "doc_id", "digest"], scratch, "leaves")
    trees = scratch.write(leaves.groupBy("lang").agg(F.min("number").alias("tree"), F.count("*").alias("nodes")), "trees")
    nodes = leaves.join(broadcast_if_small(trees), "lang").withColumn("place", F.col("number") - F.col("tree"))

    def build(nodes: DataFrame, most: int, level: int, *members: str) -> dict[int, DataFrame]:
        levels = {}
        while not levels or most > 1:
            level, most = level + 1, -(-most // FAN_OUT)
            levels[level] = nodes = scratch.write(_next_level(nodes, level, *members), f"level-{level}")
            nodes, members = nodes.where("nodes > 1"), ()
        return levels

    most, count, leaves_all = trees.agg(F.max("nodes"), F.count("*"), F.sum("nodes")).first()
    levels = build(nodes, most or 0, 0, "doc_id", "folded")
    tops = reduce(DataFrame.union, (level.where("nodes = 1").select("tree", "digest") for level in levels.values()))
    subroots = scratch.write(number_rows(tops, ["tree"], scratch, "tops"), "subroots")
    if count > 1:
        half = LEVELS // 2
        last = build(subroots.select(F.lit(0).alias("tree"), F.col("number").alias("place"), F.lit(count).alias("nodes"),
                                     "digest"), count, half)
        links = broadcast_if_small(subroots.select("tree", "number"))
        for number, level in levels.items():  # a language's top node is a leaf of the last tree
            link = F.floor(F.col("number") / FAN_OUT) * FAN_OUT * LEVELS + half + 1
            levels[number] = level.join(links, "tree").withColumn(
                "position", F.when(F.col("parent").isNull(), F.col("number") % FAN_OUT).otherwise(F.col("position")).cast("int")
            ).withColumn("parent", F.coalesce("parent", link))
        levels |= last
        tops = last[max(last)]
    root = tops.select(F.lower(F.hex("digest"))).first()
    return Manifest(levels.pop(1), levels, subroots, root and root[0], leaves_all or 0)


def climb(rows: DataFrame, nodes: DataFrame, stop: int = LEVELS) -> DataFrame:
    """Take ``rows`` up through ``nodes``, to the top or to parents of level ``stop``."""
    return rows.sparkSession.sql(CLIMB, start=rows, nodes=nodes, stop=stop)


def verify_documents(docs: DataFrame, received: Column | None = None, *, few_nodes: int = FEW_NODES) -> DataFrame:
    """Build the manifest of ``docs`` (doc_id, source, lang, n_chars, text) and check what was received against it.

    ``received`` is a column of ``docs`` with each text as it came back.  Returns, per row
    of ``docs``, doc_id, leaf, subroot, root and proof_sha256 (of all siblings on the way up)
    of the manifest, folded_root (where the received document leads) and verified (that is
    the root).  Nulls are hashed as such, and documents without a language form a tree
    of their own, which comes first.  Repeated rows are leaves of their own; rows that
    share a doc_id stand in the order of their digests.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    with Scratch(spark, "manifest") as scratch:
        manifest = build_manifest(docs, scratch, received)
        folded = F.transform("run", lambda m: F.struct(m["doc_id"].alias("doc_id"), F.when(
            F.col("below") > 1, F.unhex(hash_digests(F.call_function(
                "overlay", F.col("children"), m["folded"], (m["place"] % FAN_OUT * DIGEST + 1).cast("int"), F.lit(DIGEST))))
        ).otherwise(m["folded"]).alias("folded")))
        rows = manifest.runs.select("tree", F.col("children").alias("run"), folded.alias("members"),
                                    F.lit(b"").alias("above"), "parent", "position")
        first = next(level for level in range(2, LEVELS) if manifest.leaves <= few_nodes * FAN_OUT ** level)
        try:
            spark.conf.set(limit, -1)
            for number, part in enumerate((range(2, first), range(first, LEVELS))):
                stored = [manifest.levels[i].select("id", "parent", "position", "children") for i in part if i in manifest.levels]
                if stored:
                    nodes = broadcast_if_small(reduce(DataFrame.union, stored))
                    rows = scratch.write(climb(rows, nodes, part.stop), f"climbed-{number}")
        finally:
            spark.conf.set(limit, before)
        place = (F.col("at") * DIGEST + 1).cast("int")
        siblings = F.call_function("overlay", F.col("run"), F.lit(b""), place, F.lit(DIGEST))
        found = rows.join(broadcast_if_small(manifest.subroots.select("tree", F.col("digest").alias("subroot"))), "tree").select(
            "run", "above", "subroot", F.posexplode("members").alias("at", "member"))
        return scratch.result(found.select(
            "member.doc_id", F.lower(F.hex(F.substring("run", place, F.lit(DIGEST)))).alias("leaf"),
            F.lower(F.hex("subroot")).alias("subroot"), F.lit(manifest.root).cast("string").alias("root"),
            hash_digests(F.concat(siblings, "above")).alias("proof_sha256"),
            F.lower(F.hex("member.folded")).alias("folded_root"),
            (F.lower(F.hex("member.folded")) == F.lit(manifest.root)).alias("verified")))
