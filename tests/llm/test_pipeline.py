"""Stages of the corpus pipeline over small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_that_share_a_doc_id_are_told_apart(spark):
    def text(name: str, words: int = 60) -> str:
        return " ".join(f"{name}{i}" for i in range(words))

    kept = [(1, text("a")), (2, text("b")), (3, text("c")), (4, text("d")), (4, None), (None, text("a")), (None, text("a"))]
    dropped = [(2, text("a") + " end"), (4, text("d")), (5, text("c") + " end"), (5, text("b")), (6, text("a"))]
    near = [(7, text("e")), (7, text("e") + " end")]
    docs = spark.createDataFrame([(*r, "en") for r in kept + dropped + near], "doc_id long, text string, lang string")
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    got = [(r.doc_id, r.text) for r in found.collect()]
    assert sum(row in near for row in got) == 1
    assert sorted(map(str, (row for row in got if row not in near))) == sorted(map(str, kept))


def prose(seed: int, words: int = 60) -> str:
    """Made-up English of common words, different for each seed."""
    chance = random.Random(seed)
    common = "the of and that with from this have not are was but they you his her would there been when".split()
    return " ".join(chance.choice(common) + (f" {chance.choice(common)}s" if i % 3 else "") for i in range(words))


def test_all_stages_on_odd_documents(spark, tmp_path):
    item = prose(500, 20)
    rows = [(i, prose(i)) for i in range(80)] + [(200, prose(3) + " end"), (201, f"{prose(201)} {item} {prose(202)}"),
                                                (202, None), (203, "123 !"), (None, prose(204)), (5, prose(5)), (5, prose(205))]
    # columns named like those that stages add
    docs = spark.createDataFrame([(*r, "en", 1.5, "mine", [7], "x") for r in rows],
                                 "doc_id long, text string, lang string, score double, rejected string, leaks array<int>, lang_pred string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema == docs.schema
    want = [r for r in rows if r[0] not in (200, 201, 202, 203)]
    want.remove((5, prose(5)))  # one of the two stays
    assert sorted(map(str, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(str, want))
    assert left.where("score = 1.5 and rejected = 'mine' and leaks[0] = 7 and lang_pred = 'x'").count() == len(want)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(str(r.doc_id) for r in pieces.where("start = 0").collect()) == sorted(str(d) for d, _ in want)


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
