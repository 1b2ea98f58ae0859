"""The trie of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share nodes.  What could be stored or computed
once for all of them is added up over each node's subtree by time-forward processing: nodes
are sorted from the deepest level up, and each one passes its total to its parent through a
priority queue, which is always ahead of the scan.

The work is cut by conversation, not by node, so a first turn that a third of all
conversations share is no bottleneck.  A shard holds a stretch of the conversations' turns and
the trie of these alone.  Every node counts in one shard only, that of its smallest
conversation; the totals that a node gets in several shards are then added up.  A shard that
begins amid a long conversation lacks the upper end of a branch; what arrives there is handed to
the turns before it.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.sources.storage import Scratch

# A beginning is told from others by a polynomial over the hashes of its turns, which can be put together from parts.
PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D1234567890ABCDEF1234567 % PRIME
QUEUED = 500_000  # messages that a task's queue holds in memory
BATCH_ROWS = 20_000
ROOT = bytes(16)


class SpillingQueue:
    """A priority queue that keeps what exceeds its ``room`` in sorted temporary files."""

    def __init__(self, room: int = QUEUED) -> None:
        self.room = room
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the first item of each file, its number and the rest
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.room:
            self.heap.sort()
            keep = self.room // 2
            self._add_run(self._stored(self.heap[keep:]))
            del self.heap[keep:]

    def _stored(self, items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for i in range(0, len(items), 1000):
            pickle.dump(items[i:i + 1000], file, pickle.HIGHEST_PROTOCOL)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, len(items), 1000):
                    yield from pickle.load(file)

        return read()

    def _add_run(self, rest: Iterator[tuple]) -> None:
        first = next(rest, None)
        if first is not None:
            self.spilled += 1
            heapq.heappush(self.runs, (first, self.spilled, rest))

    def first(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, rest = heapq.heappop(self.runs)
            self._add_run(rest)
            return item
        return heapq.heappop(self.heap)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


STEPS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                   ("chars", pa.int64()), ("stretch", pa.int32())])


def _name(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the beginning that each turn completes, counting from where this stretch of turns meets its conversation."""
    def rows() -> Iterator[tuple]:
        conversation, depth, value = None, 0, 0
        for batch in batches:
            for conv, opens, one, other, chars, stretch in zip(*(c.to_pylist() for c in batch.columns)):
                if opens:
                    conversation, depth, value = conv, 0, 0
                    yield conv, 0, ROOT, None, 0, stretch
                    continue
                if conv != conversation:  # its first turns are in an earlier stretch
                    conversation, depth, value = conv, 0, 0
                before = value
                value = (value * BASE + ((one & (1 << 63) - 1) << 63 | other & (1 << 63) - 1) + 1) % PRIME
                depth += 1
                yield conv, depth, _name(value), _name(before), chars, stretch

    return _batches(rows(), STEPS)


def _joined(start: int, length: int, rest: int) -> int:
    """The polynomial of a beginning with value ``start``, followed by ``length`` turns with value ``rest``."""
    return (start * pow(BASE, length, PRIME) + rest) % PRIME


def turn_steps(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """(conv_id, depth, node, parent, chars) of each turn, and one row of depth 0 for each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.lit(False).alias("opens"), "turn", F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("other"), role, text).alias("other"), F.length(text).cast("bigint").alias("chars"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    kind = rows.schema["turn"].dataType
    opening = ids.distinct().select(
        F.col("conv_id").cast("bigint"), F.lit(True).alias("opens"), F.lit(None).cast(kind).alias("turn"),
        F.lit(0).cast("bigint").alias("one"), F.lit(0).cast("bigint").alias("other"), F.lit(0).cast("bigint").alias("chars"))
    order = [F.col("conv_id"), F.desc("opens"), F.col("turn").asc_nulls_first(), F.col("one"), F.col("other")]
    rows = rows.union(opening).where("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    steps = rows.select("conv_id", "opens", "one", "other", "chars", F.spark_partition_id().alias("stretch")).mapInArrow(
        _walk, "conv_id bigint, depth bigint, node binary, parent binary, chars bigint, stretch int")
    steps = scratch.write(steps, "steps")

    # The end of each stretch, one row per task, says where the next one goes on.
    last = F.max(F.struct("conv_id", "depth", "node"))
    ends = steps.groupBy("stretch").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("stretch").collect()
    begun, conversation, depth, value = [], None, 0, 0
    for end in ends:
        goes_on = end["first"] == conversation
        if goes_on:
            begun.append((end["stretch"], conversation, depth, _name(value)))
        own = int.from_bytes(end["last"]["node"], "big")
        if goes_on and end["last"]["conv_id"] == conversation:
            depth, value = depth + end["last"]["depth"], _joined(value, end["last"]["depth"], own)
        else:
            conversation, depth, value = end["last"]["conv_id"], end["last"]["depth"], own
    if not begun:
        return steps.drop("stretch")
    begun = F.broadcast(turns.sparkSession.createDataFrame(begun, "stretch int, conv_id bigint, before bigint, start binary"))

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for conv, depth, node, parent, chars, stretch, before, start in zip(*(c.to_pylist() for c in batch.columns)):
                    start = int.from_bytes(start, "big")
                    node, parent = (_name(_joined(start, n, int.from_bytes(of, "big")))
                                    for n, of in ((depth, node), (depth - 1, parent)))
                    yield conv, depth + before, node, parent, chars, stretch
        return _batches(rows(), STEPS)

    continued = steps.join(begun, ["stretch", "conv_id"]).select(*steps.columns, "before", "start").mapInArrow(shift, steps.schema)
    whole = steps.join(begun, ["stretch", "conv_id"], "left_anti").select(*steps.columns)
    return scratch.write(whole.union(continued).drop("stretch"), "placed-steps")


TOTALS = pa.schema([("node", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64()), ("conv_id", pa.int64()),
                    ("depth", pa.int64())])


def _pass_up(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Subtree totals of one shard's trie, whose nodes come from the deepest level up.

    What is left for a parent outside the shard comes last, with the conversation that leads there.
    """
    queue = SpillingQueue(room)
    outside: dict[tuple[int, bytes], list[int]] = {}
    lowest: list[int] = []

    def deliver(upto: tuple | None) -> list[int]:
        """The sum of the messages to ``upto``; those before it found no node here."""
        found = [0, 0]
        while (message := queue.first()) and (upto is None or message[:2] <= upto):
            level, node, leaves, saved = queue.pop()
            total = found if (level, node) == upto else outside.setdefault((-level, node), [0, 0])
            total[0] += leaves
            total[1] += saved
        return found

    def finish(key: tuple, parent: bytes | None, own: list[int]) -> Iterator[tuple]:
        leaves, saved = map(sum, zip(own, deliver(key)))
        if leaves or saved:
            yield key[1], leaves, saved, None, None
            if parent is not None:
                queue.push((key[0] + 1, parent, leaves, saved))

    def rows() -> Iterator[tuple]:
        key, parent, own = None, None, [0, 0]
        for batch in batches:
            if batch.num_rows:
                lowest[:] = [min([*lowest, *batch.column(0).to_pylist()])]
            for depth, node, above, leaves, saved in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if (-depth, node) != key:
                    if key:
                        yield from finish(key, parent, own)
                    key, parent, own = (-depth, node), above, [0, 0]
                own[0] += leaves
                own[1] += saved
        if key:
            yield from finish(key, parent, own)
        deliver(None)
        for (depth, node), (leaves, saved) in outside.items():
            yield node, leaves, saved, lowest[0], depth

    return _batches(rows(), TOTALS)


def subtree_totals(steps: DataFrame, nodes: DataFrame, scratch: Scratch, room: int) -> DataFrame:
    """(node, n_leaves, saved_tokens): ``leaves`` and ``saved`` of ``nodes``, summed over each one's subtree."""
    none = F.lit(0).cast("bigint")
    rows = steps.select("conv_id", "depth", "node", "parent", none.alias("leaves"), none.alias("saved")).union(
        nodes.select("conv_id", "depth", "node", "parent", "leaves", "saved"))
    shards = rows.repartitionByRange("conv_id", "depth").sortWithinPartitions(F.desc("depth"), "node")
    found = scratch.write(shards.mapInArrow(
        lambda it: _pass_up(it, room), "node binary, leaves bigint, saved bigint, conv_id bigint, depth bigint"), "totals")
    parts = found.where("conv_id is null").select("node", "leaves", "saved")

    # What shards that begin amid a conversation hand up, at most one row each, belongs to all its turns before them.
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    handed = found.where("conv_id is not null").groupBy("conv_id", "depth").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    handed = handed.select(
        F.col("conv_id").alias("of"), F.col("depth").alias("upto"), F.sum("leaves").over(later).alias("leaves"),
        F.sum("saved").over(later).alias("saved"),
        F.coalesce(F.lead("depth").over(later), F.lit(-1)).alias("after"))
    above = steps.select("conv_id", "depth", "node").join(
        F.broadcast(handed), (F.col("conv_id") == F.col("of")) & (F.col("depth") > F.col("after")) & (F.col("depth") <= F.col("upto")))
    return parts.union(above.select("node", "leaves", "saved")).groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's sorted conversation ids, one after another, however many there are."""
    def rows() -> Iterator[tuple]:
        node, digest = None, None
        for batch in batches:
            for own, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if own != node:
                    if digest:
                        yield node, digest.hexdigest()
                    node, digest = own, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
        if digest:
            yield node, digest.hexdigest()

    return _batches(rows(), pa.schema([("node", pa.binary()), ("ends", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, queued: int = QUEUED) -> DataFrame:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a sequence of turns (role and text) with which conversations begin; the one of depth
    0 is empty and belongs to all.  Returns, per node, conv_id (the smallest conversation that
    begins so), depth, parent_conv_id, n_convs (how many begin so), n_children, n_leaves (childless
    nodes of its subtree, itself included), saved_tokens (over its subtree, the characters of
    each node's last text, times the conversations that need not store it again) and ends_sha256
    (of the sorted, comma-joined ids of the conversations that end there).

    Turns are ordered by turn, null first; those that share it by a hash of what they say, and
    repeated rows are turns of their own.  Null role or text counts as empty, and rows without a
    conv_id are left out.  ``conversations`` (conv_id) names further ones, which may have no
    turn.  Other columns are ignored, and without any conversation there is no node.  A task
    keeps at most ``queued`` messages in memory.
    """
    with Scratch(turns.sparkSession, "prefix-trie") as scratch:
        steps = turn_steps(turns, conversations, scratch)
        nodes = scratch.write(steps.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.max("parent").alias("parent"), F.max("chars").alias("chars")), "nodes")
        children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
        nodes = scratch.write(nodes.join(children, "node", "left").withColumn(
            "n_children", F.coalesce("n_children", F.lit(0))), "families")
        totals = subtree_totals(steps, nodes.withColumn("leaves", (F.col("n_children") == 0).cast("bigint")).withColumn(
            "saved", (F.col("n_convs") - 1) * F.col("chars")), scratch, queued)
        ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("last.node", "conv_id")
        ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digest_ends, "node binary, ends string")
        parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        found = nodes.join(totals, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
        return scratch.result(found.select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
