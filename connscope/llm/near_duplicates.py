"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Each document's set of distinct five-word shingles is hashed; its smallest k
   values are its sketch.  Documents with equal sets form one class at once.
2. Inverted lists of the retained values propose pairs of classes.  A linked pair
   shares most of its two sketches, so each class enters only the lists of its
   rarest values: as many as leave fewer others than such a pair must share.
   Passages that many documents quote are common values and propose nothing.
3. A short list proposes all of its pairs.  In a long one, which only large
   families of near copies fill, every member is paired with the family's most
   central members: those whose values are the most common.  That connects nearly
   all of a family without its quadratic number of pairs.
4. The union of two sketches estimates their similarity and drops clear misses;
   the full sets of what is left decide.
5. The few members of long lists that are not connected to the list's centre are
   compared with the whole family, block by block, so that no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.llm.components import connected_components
from connscope.llm.words import mix, shingle_sets, text_blocks
from connscope.sources.storage import Scratch

SKETCH_SIZE = 64
SHORT_LIST = 24
CENTRES = 3
BLOCK_VALUES = 1 << 20  # shingles of a family that one task holds at a time
_DEVIATIONS = 4.5  # of the estimate; one linked pair in about 300,000 lies beyond


def set_print(values: np.ndarray) -> int:
    """A 64-bit fingerprint of a set of hashes."""
    total = int(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()) * 31 + len(values)
    return int(np.uint64(total & (2**64 - 1)).astype(np.int64))


def sketch_documents(docs: DataFrame, width: int, size: int) -> DataFrame:
    """(doc_id, n_shingles, print, sketch) of each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_blocks(batch.column(1)):
                counts, prints, ends, kept = [], [], [0], []
                for own in shingle_sets(batch.column(1).slice(start, stop - start), width):
                    counts.append(len(own))
                    prints.append(set_print(own) if len(own) else None)
                    kept.append(own[:size].view(np.int64))
                    ends.append(ends[-1] + len(kept[-1]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()),
                    pa.array(prints, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept))),
                ], ["doc_id", "n_shingles", "print", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, print bigint, sketch array<bigint>")


def propose_pairs(classes: DataFrame, scratch: Scratch, similarity: float,
                  size: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of class prints that may be linked, from the lists of rare retained values.

    Also returns (print, centre) for the members of long lists, whose pairs with
    others than the centres are not among them.
    """
    expected = size * similarity
    shared = max(1, math.floor(expected - _DEVIATIONS * math.sqrt(expected * (1 - similarity))))
    held = F.size("sketch")
    # A sketch below its full size is the whole set, whose overlap with another whole set has an exact lower bound.
    # A longer set's sketch lacks some of its values; what it has is shared, but for values foreign to the shorter
    # set, and a linked set has few of those.
    foreign = F.ceil(held * (1 - similarity) / similarity)
    needed = F.when(held < size, F.least(F.ceil(held * similarity), F.greatest(size - foreign, F.lit(shared)))
                    ).otherwise(F.lit(shared))
    posts = classes.select("print", "n_shingles", held.alias("held"), (held - needed + 1).alias("room"),
                           F.explode("sketch").alias("value"))
    common = posts.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    own = Window.partitionBy("print")
    posts = (posts.join(common, "value")
             .withColumn("rank", F.row_number().over(own.orderBy("docs", "value")))
             .withColumn("room", F.col("room") - F.col("held") + F.count("*").over(own))
             .withColumn("weight", F.sum("docs").over(own) / F.col("held"))
             .where("rank <= room").select("value", "print", "n_shingles", "weight"))
    posts = scratch.write(posts, "posts")
    lists = posts.groupBy("value").agg(F.count("*").alias("members"),
                                       F.max(F.struct("weight", "print", "n_shingles")).alias("c1"))
    lists = scratch.write(lists.where("members > 1"), "lists")
    long = lists.where(F.col("members") > SHORT_LIST).select("value", "c1")
    heads = [long.select("value", "c1.*")]
    for _ in range(CENTRES - 1):  # the next most central member of each long list
        last = heads[-1].select("value", F.struct("weight", "print", "n_shingles").alias("last"))
        found = (posts.join(last, "value").where(F.struct("weight", "print", "n_shingles") < F.col("last"))
                 .groupBy("value").agg(F.max(F.struct("weight", "print", "n_shingles")).alias("c")))
        heads.append(scratch.write(found.select("value", "c.*"), f"heads-{len(heads)}"))
    centres = heads[0]
    for head in heads[1:]:
        centres = centres.union(head)
    short = posts.join(lists.where(F.col("members") <= SHORT_LIST).select("value"), "value")
    near = (F.least("x.n_shingles", "y.n_shingles") >= similarity * F.greatest("x.n_shingles", "y.n_shingles"))
    ends = [F.least("x.print", "y.print").alias("a"), F.greatest("x.print", "y.print").alias("b")]
    within = short.alias("x").join(short.alias("y"), "value").where("x.print < y.print").where(near).select(*ends)
    starred = posts.alias("x").join(centres.alias("y"), "value").where("x.print <> y.print").where(near).select(*ends)
    families = posts.join(long.select("value", F.col("c1.print").alias("centre")), "value")
    return within.union(starred).distinct(), families.select("print", "centre").distinct()


def _family_links(key: tuple, rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Exact links between some asking members of a family and one block of it."""
    texts = rows.combine_chunks()["text"].chunk(0)
    sets = [own for a, b in text_blocks(texts) for own in shingle_sets(texts.slice(a, b - a), width)]
    prints, asks = rows["print"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False)
    # a repeated doc_id may have brought the text of another class
    sets = [own if set_print(own) == of else own[:0] for own, of in zip(sets, prints)]
    block = [i for i in range(len(sets)) if not asks[i]]
    sizes = np.array([len(sets[i]) for i in block], np.int64)
    values = np.concatenate([sets[i] for i in block] or [np.empty(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(block)), sizes)[order]
    found = ([], [])
    for i in np.flatnonzero(asks):
        first, last = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
        counts = last - first
        hits = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        shared = np.bincount(owners[hits], minlength=len(block))
        for j in np.flatnonzero(100 * shared >= percent * (len(sets[i]) + sizes - shared)):
            if prints[block[j]] != prints[i]:
                found[0].append(prints[i])
                found[1].append(prints[block[j]])
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})


def remaining_links(families: DataFrame, groups: DataFrame, classes: DataFrame, texts_of, scratch: Scratch,
                    width: int, percent: int) -> DataFrame:
    """Links (a, b) of the members of long lists that are not connected to their list's centre."""
    def home(df: DataFrame, node: str, name: str) -> DataFrame:
        return df.join(groups.toDF(node, name), node, "left").withColumn(name, F.coalesce(name, node))

    asking = home(home(families, "print", "own"), "centre", "family").where("own <> family")
    asking = scratch.write(asking.select("print", "family").distinct(), "asking")
    targets = asking.select("family").distinct()
    members = home(classes.select("print"), "print", "family").join(targets, "family").select("print", "family")
    members = members.union(asking.select("print", "family")).join(classes.select("print", "n_shingles"), "print")
    asking = asking.join(classes.select("print", "n_shingles"), "print")

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_VALUES).alias(name))

    def spread(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Put each row into one part of its own side, and repeat it for every part of the other."""
        return (df.join(sizes, "family")
                .withColumn(own, F.pmod(F.xxhash64("print"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .select("print", "family", "block", "part", F.lit(asks).alias("asks")))

    sizes = parts(members, "block").join(parts(asking, "part"), "family")
    members, asking = spread(members, "block", "part", False), spread(asking, "part", "block", True)
    rows = scratch.write(members.union(asking), "family-rows")
    return (rows.join(texts_of(rows.select("print").distinct(), "family-texts"), "print")
            .groupBy("family", "block", "part")
            .applyInArrow(lambda key, rows: _family_links(key, rows, width, percent), "a bigint, b bigint"))


def _estimates(batches: Iterator[pa.RecordBatch], size: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        left, right = (c.values.to_numpy().view(np.uint64) for c in batch.columns[2:4])
        cuts = [c.offsets.to_numpy() for c in batch.columns[2:4]]
        for i in range(batch.num_rows):
            x, y = left[cuts[0][i]:cuts[0][i + 1]], right[cuts[1][i]:cuts[1][i + 1]]
            both = np.sort(np.concatenate([x, y]))
            twice = np.flatnonzero(both[1:] == both[:-1])
            # the union's smallest values: position less the repeats before it
            within = int(np.count_nonzero(twice - np.arange(len(twice)) < size))
            union = min(size, len(both) - len(twice))
            keep.append(within >= least * union)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for i in range(batch.num_rows):
            x, = shingle_sets(batch.column(2).slice(i, 1), width)
            y, = shingle_sets(batch.column(3).slice(i, 1), width)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            # a repeated doc_id may have brought the text of another class
            right = set_print(x) == batch.column(0)[i].as_py() and set_print(y) == batch.column(1)[i].as_py()
            keep.append(right and 100 * shared >= percent * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 75,
                    sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets' intersection is at least
    ``percent`` % of their union.  ``component_id`` is the smallest doc_id in
    reach by links; ``kept`` marks the document that stays of each component.
    Null, empty and blank texts are linked with nothing, and so are rows without
    a doc_id, which are kept.  Rows that repeat a doc_id count as documents of
    their own.  Other columns are ignored.
    """
    similarity = percent / 100
    margin = _DEVIATIONS * math.sqrt(similarity * (1 - similarity) / sketch_size)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.write(sketch_documents(docs, width, sketch_size), "sketches")
        classes = scratch.write(
            sketches.where("print is not null and doc_id is not null").groupBy("print")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                 F.first("sketch").alias("sketch")), "classes")
        pairs, families = propose_pairs(classes, scratch, similarity, sketch_size)
        pairs, families = scratch.write(pairs, "pairs"), scratch.write(families, "families")
        drawn = classes.select("print", "sketch")
        pairs = (pairs.join(drawn.toDF("a", "x"), "a").join(drawn.toDF("b", "y"), "b").select("a", "b", "x", "y")
                 .mapInArrow(lambda it: _estimates(it, sketch_size, similarity - margin), "a bigint, b bigint"))
        pairs = scratch.write(pairs, "likely")

        def texts_of(prints: DataFrame, name: str) -> DataFrame:
            wanted = prints.join(classes.select("print", "first_id"), "print")
            return scratch.write(
                docs.select(F.col("doc_id").cast("bigint").alias("first_id"), F.col("text").cast("string"))
                .join(wanted, "first_id").select("print", "text"), name)

        texts = texts_of(pairs.select(F.col("a").alias("print")).union(pairs.select("b")).distinct(), "texts")
        links = scratch.write(
            pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(lambda it: _confirmed(it, width, percent), "a bigint, b bigint"), "links")
        groups = connected_components(links, scratch)
        rest = scratch.write(remaining_links(families, groups, classes, texts_of, scratch, width, percent), "rest")
        if not rest.isEmpty():
            joined = groups.toDF("a", "b").union(rest)
            groups = connected_components(joined, scratch, "cc-all")
        groups = groups.withColumnRenamed("node", "print")
        named = classes.select("print", "first_id").join(groups, "print", "left").withColumn(
            "component", F.coalesce("component", "print"))
        lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = named.join(lowest, "component").select("print", "component_id")
        out = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("print")).alias("print"))
        out = out.join(named, "print", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        return scratch.result(out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
