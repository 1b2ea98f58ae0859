"""Packing documents into training sequences along a space-filling curve.

Documents become token ids, and their hashed token vectors are projected to a few
dimensions.  Sorted by the Hilbert key of that point, similar documents are
neighbours; laid end to end along the curve they are cut into full sequences.
Only the last sequence has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.llm.tokens import TokenEncoder
from connscope.llm.words import mix, text_blocks
from connscope.sources.storage import Scratch

DIMENSIONS = 3
BITS = 20  # of each coordinate


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (rows) with ``bits`` bits per coordinate."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):  # turn each cell's curve into the frame of its parent
        half = 1 << level
        low = half - 1
        for i, axis in enumerate(axes):
            upper = (axis & half) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):  # from cells to their order: a Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def _directions(vocabulary: int, dimensions: int) -> np.ndarray:
    """A fixed pseudo-random direction in [-1, 1) for each token id."""
    cells = np.arange(vocabulary * dimensions, dtype=np.uint64) + np.uint64(1)
    return (mix(cells).astype(np.float64) / 2.0**63 - 1).astype(np.float32).reshape(vocabulary, dimensions)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, dimensions: int = DIMENSIONS) -> DataFrame:
    """(doc_id, tokens, curve, ids) per document; ids are its compressed 32-bit ids with the end id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_path)
        size = max(len(encoder.widths), end_id + 1)
        directions = _directions(size, dimensions)
        kind = np.uint16 if size <= 1 << 16 else np.uint32
        for batch in batches:
            for start, stop in text_blocks(batch.column(1)):
                points, counts, packed = [], [], []
                for ids in encoder.encode(batch.column(1).slice(start, stop - start)):
                    whole = np.append(ids, np.uint32(end_id))
                    # the mean direction, stretched as it shrinks with the root of the length
                    points.append(directions[whole].mean(axis=0) * min(len(whole), 400) ** 0.5)
                    counts.append(len(whole))
                    packed.append(zlib.compress(whole.astype(kind).tobytes(), 1))
                cells = ((np.clip(np.array(points) / 8, -1, 1) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()),
                    pa.array(hilbert_keys(cells, BITS)), pa.array(packed, pa.binary()),
                    pa.array([np.dtype(kind).itemsize] * len(counts), pa.int32()),
                ], ["doc_id", "tokens", "curve", "ids", "width"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, tokens bigint, curve bigint, ids binary, width int")


def lay_out(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, place): how many tokens lie before each document along the curve.

    Each task sums its own stretch of the curve; the stretches' totals, one row
    per task, are then summed before them.  Equal keys may be split over tasks.
    """
    ordered = documents.select("curve", "doc_id", "row", "tokens").repartitionByRange("curve", "doc_id", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            tokens = batch.column(1).to_numpy()
            ends = total + np.cumsum(tokens)
            if len(ends):
                total = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - tokens), batch.column(1), batch.column(2)],
                ["row", "place", "tokens", "stretch"])

    placed = (ordered.sortWithinPartitions("curve", "doc_id", "row")
              .select("row", "tokens", F.spark_partition_id().alias("stretch"))
              .mapInArrow(run, "row bigint, place bigint, tokens bigint, stretch int"))
    placed = scratch.write(placed, "placed")
    before = placed.groupBy("stretch").agg(F.sum("tokens").alias("all")).select(
        "stretch", (F.sum("all").over(Window.orderBy("stretch")) - F.col("all")).alias("before"))
    return placed.join(before, "stretch").select("row", (F.col("place") + F.col("before")).alias("place"))


def pack_documents(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` tokens; one row per piece of a document.

    Columns: doc_id, start (its document's ids before it), length, ids_crc32 (of
    the ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset,
    and with ``with_ids`` the ids themselves.  Every document ends with
    ``end_id``; a null or empty text has that id only.  Rows with equal or null
    doc_id are packed like any others.  Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, place, packed, width in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(zlib.decompress(packed), f"<u{width}").astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(place + start, length)
                    piece = ids[start: start + length - offset]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), sequence, offset,
                                 *([piece] if with_ids else [])))
                    start += len(piece)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.list_(pa.int32()) if i == 7 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    names += ["ids"] if with_ids else []
    with Scratch(docs.sparkSession, "packing") as scratch:
        documents = encode_documents(docs, tokenizer_path, end_id)
        documents = scratch.write(documents.withColumn("row", F.monotonically_increasing_id()), "documents")
        places = lay_out(documents, scratch)
        pieces = documents.join(places, "row").select("doc_id", "place", "ids", "width").mapInArrow(
            cut, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'bigint'}" for n in names))
        return scratch.result(pieces)
