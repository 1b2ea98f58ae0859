"""From raw documents to training sequences, in four stages.

Each stage takes (spark, documents, tables_folder) and works on what the stage
before it kept.  Its result is stored and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm import decontamination, jobs, language, near_duplicates, packing
from connscope.sources.storage import Scratch
from connscope.sources.tables import read_table


def _apart(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with other names for its own columns that are called like those a stage adds."""
    return docs.toDF(*(f"own {c}" if c in names else c for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the documents name.

    Null texts have no letter.  Repeated rows stay or go together.
    """
    with Scratch(spark, "languages") as scratch:
        model = language.fit_languages(docs.select("doc_id", "text", "lang"), scratch)
    own = _apart(docs, "lang_pred", "score", "rejected")
    return language.identify_languages(own, model).where("not rejected").select(own.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that share a doc_id are told apart by their texts.  Of rows that repeat both,
    one stays.  Rows without a doc_id all stay, as do null and blank texts.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    if repeated.isEmpty():
        found = near_duplicates.near_duplicates(docs)
        return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    key = F.when(F.col("__rows").isNull(), F.col("doc_id").cast("bigint")).otherwise(F.xxhash64("doc_id", "text"))
    keyed = docs.where("doc_id is not null").join(repeated.withColumnRenamed("rows", "__rows"), "doc_id", "left")
    keyed = keyed.withColumn("__key", key).dropDuplicates(["__key"])
    found = near_duplicates.near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("__key"), "component_id")
    first = keyed.select("__key", "doc_id").join(found, "__key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "__key")).alias("first")).select("first.__key")
    kept = keyed.join(first, "__key", "left_semi").select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none.  Repeated rows stay or go together.
    """
    own = _apart(docs, "leaks")
    marked = decontamination.mark_leaks(own, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(own.columns).toDF(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, repeated rows and null texts (as empty ones) included."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    with Scratch(spark, "corpus") as scratch:
        for number, (_, stage) in enumerate(STAGES[:-1]):
            docs = scratch.write(stage(spark, docs, folder), f"stage-{number}")
        return scratch.result(STAGES[-1][1](spark, docs, folder))
