"""Language identification by nearest centroid.

A text is a hashed vector of its letters' byte trigrams, weighted by TF-IDF and
normalised.  Each language has several centroids, found by clustering its
training vectors; the language of the nearest one by cosine is the answer.  A
text much farther from it than any training text was is rejected, if it is also farther
than texts of its length usually are: short ones share few trigrams with any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.llm.words import text_blocks, text_bytes
from connscope.sources.storage import Scratch, broadcast_if_small

FEATURES = 1 << 12
BLOCK_ROWS = 512  # texts whose vectors a task holds at once
UNKNOWN = "und"
LEAST_SHARE = 0.7  # of the usual score of texts of its length, from which on a text is not rejected
_LETTER = regex.compile(r"\p{L}")

# Letters in lower case, bytes of other scripts as they are, and one value for all else.
_CLASS = np.zeros(256, np.uint32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Dampened counts of each text's hashed trigrams, one row per text."""
    raw, bounds = text_bytes(texts)
    letters = np.concatenate([[0], _CLASS[raw], [0, 0]]).astype(np.uint32)
    grams = letters[:-2] * np.uint32(24001) + letters[1:-1] * np.uint32(155) + letters[2:]
    cells = (grams * np.uint32(2654435761)) >> np.uint32(20)
    used = letters[1:-1] > 0  # centred on a letter
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            out[i] = np.bincount(cells[a:b][used[a:b]], minlength=FEATURES)
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit ``rows`` by spherical k-means, and each one's farthest distance.

    Starts from rows far from those already chosen, so the outcome is fixed.
    """
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.vstack([_unit(rows[nearest == i].mean(axis=0, keepdims=True)) if (nearest == i).any()
                             else centres[i:i + 1] for i in range(len(centres))])
    near = rows @ centres.T
    nearest = near.argmax(axis=1)
    reach = [1 - near[nearest == i, i].min(initial=1.0) for i in range(len(centres))]
    return centres.astype(np.float32), np.array(reach, np.float32)


def pace_of(evidence: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """How slowly scores approach 1 as texts grow: the c of 1 / sqrt(1 + c / different trigrams)."""
    return evidence * (1 / np.maximum(scores, 0.01) ** 2 - 1)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centres: np.ndarray
    reach: np.ndarray
    weights: np.ndarray
    slack: float
    pace: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its cosine to the nearest centroid, and whether it is rejected.

        A null text, or one without a letter, is ``und`` with score 0 and rejected.
        """
        counts = trigram_counts(texts)
        near = _unit(counts * self.weights) @ self.centres.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(near)), best], 0, 1).astype(np.float64)
        usual = 1 / np.sqrt(1 + self.pace / np.maximum((counts > 0).sum(axis=1), 1))
        rejected = (1 - score > self.reach[best] + self.slack) & (score < LEAST_SHARE * usual)
        languages = [self.languages[i] for i in best]
        for i, text in enumerate(texts):
            if not _LETTER.search(text.as_py() or ""):
                languages[i], score[i], rejected[i] = UNKNOWN, 0.0, True
        return languages, score, rejected


def fit_languages(labelled: DataFrame, scratch: Scratch, *, centroids: int = 4, rows_per_language: int = 1000,
                  slack: float = 0.05) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), from about ``rows_per_language`` rows of each language.

    The rows are chosen by a hash of doc_id.  Rows without text or lang are not used.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.lit(float(rows_per_language)) / F.col("rows")
    chosen = (usable.join(broadcast_if_small(counts), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text"))
    chosen = scratch.write(chosen, "language-sample")

    def spread_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for a, b in text_blocks(batch.column(0), block_rows=BLOCK_ROWS):
                counts = trigram_counts(batch.column(0).slice(a, b - a))
                rows, held = rows + len(counts), held + (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([held.tolist()])], ["rows", "held"])

    parts = chosen.select("text").coalesce(8).mapInArrow(spread_of, "rows bigint, held array<bigint>").collect()
    rows = sum(p["rows"] for p in parts)
    held = np.sum([p["held"] for p in parts], axis=0) if parts else np.zeros(FEATURES)
    weights = np.log((1 + rows) / (1 + held)).astype(np.float32) + np.float32(0.1)

    def centres_of(key: tuple, table: pa.Table) -> pa.Table:
        texts = table.combine_chunks()["text"].chunk(0)
        vectors = np.vstack([trigram_counts(texts.slice(a, b - a)) for a, b in text_blocks(texts, block_rows=BLOCK_ROWS)])
        units = _unit(vectors * weights)
        centres, reach = cluster(units, centroids)
        pace = np.median(pace_of((vectors > 0).sum(axis=1), (units @ centres.T).max(axis=1)))
        return pa.table({"lang": [key[0].as_py()] * len(centres), "centre": pa.array(list(centres)), "reach": reach,
                         "pace": pa.array([pace] * len(centres), pa.float32())})

    found = chosen.groupBy("lang").applyInArrow(
        centres_of, "lang string, centre array<float>, reach float, pace float").collect()
    found.sort(key=lambda r: (r["lang"], r["centre"]))
    centres = np.array([r["centre"] for r in found], np.float32).reshape(len(found), FEATURES)
    return LanguageModel([r["lang"] for r in found], centres, np.array([r["reach"] for r in found]), weights, slack,
                         float(np.median([r["pace"] for r in found])) if found else 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to ``docs``, read from its text alone.

    All columns of ``docs`` are kept; any that have these names are replaced.
    If the model knows no language, every text is ``und``.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    kept = docs.select(*names, F.col("text").cast("string").alias("__text"))
    added = "lang_pred string, score double, rejected boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names))
            for a, b in text_blocks(texts, block_rows=BLOCK_ROWS):
                part = batch.slice(a, b - a)
                if model.languages:
                    found = model.predict(texts.slice(a, b - a))
                else:
                    found = [UNKNOWN] * (b - a), np.zeros(b - a), np.ones(b - a, bool)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(found[0], pa.string()), pa.array(found[1]), pa.array(found[2])],
                    [*names, "lang_pred", "score", "rejected"])

    schema = docs.select(*names).schema
    for field in added.split(", "):
        schema = schema.add(*field.split(" "))
    return kept.mapInArrow(run, schema)


def in_fold(folds: int) -> Column:
    """Whether a row is held out: one of ``folds`` parts by the CRC-32 of doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def held_out_languages(docs: DataFrame, *, folds: int = 5) -> DataFrame:
    """Learn from all folds but one and identify every text: doc_id, held_out, lang_pred, score, rejected.

    ``docs`` has doc_id, text and lang.  Rows with a null text or lang are not learned from, and a
    text that is null or has no letter is ``und``.  A row without a doc_id is not held out.  Repeated
    rows are learned from and identified as often as they occur.
    """
    with Scratch(docs.sparkSession, "languages") as scratch:
        model = fit_languages(docs.where(~in_fold(folds)).select("doc_id", "text", "lang"), scratch)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold(folds).alias("held_out"), "lang_pred", "score", "rejected")
