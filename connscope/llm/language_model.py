"""Scoring texts with an n-gram language model learned from the corpus itself.

The model is a weighted backoff automaton.  A state is a history of words.  Where
a word was seen after a history in training, an arc carries its smoothed
probability; else a failure arc leads to the shorter history at a price.  A text
is scored in one pass from left to right that carries the state and adds up the
log-probabilities.  Smoothing adds ``prior`` expected words from the shorter
history, so each state's probabilities sum to those of the shortest one.

The model grows with the corpus, so no task ever holds all of it.  A block of
texts asks for the counts of the n-grams that occur in it; n-grams are counted in
ranges of their hash; the answers return to the block, which then has the part of
the automaton that its own texts can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.llm.words import hash_words, mix, text_blocks
from connscope.sources.storage import Scratch

ORDER = 2
PRIOR = 20.0
BLOCK_BYTES = 4 << 20
RANGE_GRAMS = 4_000_000  # n-grams, with repeats between blocks, that one task counts
_END, _START = np.uint64(0xE7D), np.uint64(0x57A27)


def pack(values: np.ndarray) -> bytes:
    """Compress integers, byte by byte of their size so that equal high bytes lie together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def grams_of(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``, the hash of the n-gram that ends at each token.

    ``first`` marks each text's first token, which follows the start of the text.
    """
    grams = [tokens]
    for n in range(2, order + 1):
        before = np.concatenate([[_START], grams[-1][:-1]])
        before[first] = _START * np.uint64(n)
        grams.append(mix(before * np.uint64(0x9FB21C651E98DF25) + tokens + np.uint64(n)))
    return grams


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, as the numbers of their words in the block's sorted word hashes."""
    for batch in batches:
        for start, stop in text_blocks(batch.column(1), BLOCK_BYTES):
            docs, texts, held = (c.slice(start, stop - start) for c in batch.columns)
            found, bounds = hash_words(texts)
            sizes = np.diff(bounds) + 1
            ends = np.cumsum(sizes)
            tokens = np.full(ends[-1], _END, np.uint64)
            inner = np.ones(len(tokens), bool)
            inner[ends - 1] = False
            tokens[inner] = found
            words, numbers = np.unique(tokens, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([len(tokens)]), pa.array([docs.to_pylist()], pa.list_(pa.int64())),
                pa.array([held.to_pylist()]), pa.array([sizes.tolist()], pa.list_(pa.int64())),
                pa.array([pack(numbers.astype(np.uint32))]), pa.array([pack(np.diff(words, prepend=np.uint64(0)))]),
            ], ["block", "size", "docs", "held", "tokens", "numbers", "words"])


def _tokens_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's word hashes, its tokens as numbers of them, each text's size and the first tokens' marks."""
    words, numbers = np.cumsum(unpack(row["words"], np.uint64), dtype=np.uint64), unpack(row["numbers"], np.uint32)
    sizes = np.array(row["tokens"], np.int64)
    first = np.zeros(len(numbers), bool)
    first[np.cumsum(sizes) - sizes] = True
    return words, numbers, sizes, first


def _requests(batches: Iterator[pa.RecordBatch], order: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct n-grams with their training counts there, cut into ranges of their hash."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            words, numbers, sizes, first = _tokens_of(row)
            learned = np.repeat(~np.array(row["held"], bool), sizes)
            for n, grams in enumerate(grams_of(words[numbers], first, order), 1):
                distinct, number = np.unique(grams, return_inverse=True)
                counts = np.bincount(number, learned, len(distinct)).astype(np.uint32)
                cuts = np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])
                parts = [(row["block"], n, i, pack(np.diff(distinct[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))),
                          pack(counts[cuts[i]:cuts[i + 1]])) for i in np.flatnonzero(np.diff(cuts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*parts)], ["block", "order", "range", "grams", "counts"])


def _count(table: pa.Table) -> pa.Table:
    """Total training counts of one range of n-grams, for each block that asked."""
    asked = [np.cumsum(unpack(g, np.uint64), dtype=np.uint64) for g in table["grams"].to_pylist()]
    counts = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()])
    distinct, number = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(number, counts, len(distinct)).astype(np.int64)
    answers, at = [], 0
    for grams in asked:
        answers.append(pack(totals[number[at: at + len(grams)]]))
        at += len(grams)
    rows = table.num_rows
    return pa.table({
        "block": table["block"], "order": table["order"], "range": table["range"], "totals": answers,
        "all_tokens": pa.array([int(totals.sum())] * rows, pa.int64()),
        "types": pa.array([int((totals > 0).sum())] * rows, pa.int64())})


def traverse(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """The log-probability of one text.

    ``arcs[n][i]`` is the weight of token i's arc from its history of n words (0
    if there is none; the empty history has all), ``failures[n][i]`` that of this
    history's failure arc.
    """
    total, state, longest = 0.0, len(arcs) - 1 and 1, len(arcs) - 1
    for i in range(len(arcs[0])):
        while state and not arcs[state][i]:
            total += failures[state][i]
            state -= 1
        total += arcs[state][i]
        if state < longest:
            state += 1
    return total


def _score(block: pa.Table, answers: pa.Table, order: int, prior: float, tokens: int, types: int) -> pa.Table:
    """Build the part of the automaton that a block's texts can reach, and run them through it."""
    row = block.to_pylist()[0]
    answers = answers.sort_by([("order", "ascending"), ("range", "ascending")])
    words, numbers, sizes, first = _tokens_of(row)
    ends = np.cumsum(sizes)
    totals = {n: [] for n in range(1, order + 1)}
    for n, part in zip(answers["order"].to_pylist(), answers["totals"].to_pylist()):
        totals[n].append(unpack(part, np.int64))
    count = np.concatenate(totals[1])[numbers]
    base = np.log10((count + 0.1) / (tokens + 0.1 * (types + 1)))
    texts = int(np.concatenate(totals[1])[np.searchsorted(words, _END)])  # training texts: one end each
    chance, arcs, failures = 10.0 ** base, [base], [np.zeros(len(base))]
    history = count
    for n, grams in enumerate(grams_of(words[numbers], first, order)[1:], 2):
        seen = np.concatenate(totals[n])[np.unique(grams, return_inverse=True)[1]]
        before = np.concatenate([[0], history[:-1]])
        before[first] = texts
        chance = (seen + prior * chance) / (before + prior)
        arcs.append(np.where(seen > 0, np.log10(chance), 0.0))
        failures.append(np.log10(prior / (before + prior)))
        history = seen
    scores, known = [], []
    for a, b in zip(ends - sizes, ends):
        scores.append(traverse([w[a:b].tolist() for w in arcs], [w[a:b].tolist() for w in failures]))
        known.append(int((count[a:b] > 0).sum()))
    return pa.table({
        "doc_id": pa.array(row["docs"], pa.int64()), "held_out": pa.array(row["held"], pa.bool_()), "n_tokens": sizes,
        "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([tokens] * len(sizes), pa.int64()),
        "base_score": np.add.reduceat(base, ends - sizes), "score": pa.array(scores, pa.float64())})


SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def score_texts(docs: DataFrame, held_out: Column, *, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that are not ``held_out``, and score all rows.

    Words are runs of characters other than white space, A-Z in lower case; each
    text ends with an end token.  A null or empty text has that token only.
    ``base_score`` is the text's log10-probability by word frequencies alone,
    ``score`` that of the automaton.  Repeated rows count as often as they occur;
    other columns are ignored.  An empty table gives an empty result.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held")
    with Scratch(docs.sparkSession, "language-model") as scratch:
        blocks = scratch.write(
            docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out).mapInArrow(
                _blocks, "block string, size bigint, docs array<bigint>, held array<boolean>, tokens array<bigint>, "
                         "numbers binary, words binary"), "blocks")
        grams = order * (blocks.agg(F.sum("size")).first()[0] or 0)
        ranges = 1 + grams // RANGE_GRAMS
        answers = scratch.write(
            blocks.select("block", "held", "tokens", "numbers", "words")
            .mapInArrow(lambda it: _requests(it, order, ranges),
                        "block string, order bigint, range bigint, grams binary, counts binary")
            .groupBy("order", "range")
            .applyInArrow(_count, "block string, order bigint, range bigint, totals binary, all_tokens bigint, "
                                  "types bigint"), "answers")
        of = (answers.where("order = 1").groupBy("range").agg(F.first("all_tokens").alias("n"), F.first("types").alias("v"))
              .agg(F.sum("n"), F.sum("v")).first())
        tokens, types = of[0] or 0, of[1] or 0
        return scratch.result(
            blocks.groupBy("block").cogroup(answers.select("block", "order", "range", "totals").groupBy("block"))
            .applyInArrow(lambda a, b: _score(a, b, order, prior, tokens, types), SCORES))
