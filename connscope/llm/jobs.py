"""Ready jobs of corpus preparation: each takes (spark, tables_folder) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from connscope.llm import (decontamination, embeddings, language, language_model, main_text, near_duplicates, packing,
                           pieces, sharding, warc)
from connscope.sources.tables import read_table

SHARDS = 40


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A stored vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to dictionary-compressed WARC archives and list the records read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an n-gram automaton learned from nine tenths of them."""
    return language_model.score_texts(read_table(spark, folder, "documents"), language.in_fold(10))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with a few edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language.held_out_languages(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), sharding.regular_tree(SHARDS),
                                  sharding.regular_tree(SHARDS + 1))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
