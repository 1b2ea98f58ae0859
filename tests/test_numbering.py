"""Gapless numbers over many tasks."""

from __future__ import annotations

import numpy as np

from connscope.operators.encoding import build_dictionary, extend_code_book
from connscope.operators.numbering import number_rows


def test_rows_are_numbered_over_many_tasks(spark):
    chance = np.random.default_rng(1)
    rows = [(str(chance.choice(["a", "b", "c", "only"], p=[0.7, 0.2, 0.099, 0.001])), int(chance.integers(0, 500))) for _ in range(5000)]
    table = spark.createDataFrame(rows, "kind string, value long").repartition(5)
    places: dict = {}
    want = []
    for kind, value in sorted(rows):
        places[kind] = places.get(kind, -1) + 1
        want.append((kind, value, places[kind]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_rows(table, ["kind", "value"], ["kind"])
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, found.collect())) == sorted(want)
        assert [r["number"] for r in number_rows(table, ["value"]).orderBy("value", "number").collect()] == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert number_rows(table.limit(0), ["kind", "value"], ["kind"]).count() == 0


def test_extending_a_code_book_twice_adds_nothing(spark):
    records = spark.createDataFrame([("tcp", "b"), ("udp", "a"), ("TCP", None), ("tcp ", "b")], "protocol_type string, flag string")
    columns = ("protocol_type", "flag")
    book = spark.createDataFrame([("protocol_type", "tcp", 4), ("protocol_type", "tcp", 9), ("service", "x", 0)],
                                 "column_name string, value string, code long")
    first = extend_code_book(book, records, columns)
    assert sorted(map(tuple, first.collect())) == [
        ("flag", "a", 0, True), ("flag", "b", 1, True), ("protocol_type", "TCP", 10, True), ("protocol_type", "tcp", 4, False),
        ("protocol_type", "tcp ", 11, True), ("protocol_type", "udp", 12, True), ("service", "x", 0, False)]
    again = extend_code_book(first.drop("added"), records, columns)
    assert {tuple(r)[:3] for r in again.collect()} == {tuple(r)[:3] for r in first.collect()}
    assert again.where("added").isEmpty()
    assert build_dictionary(records.limit(0), columns).isEmpty()
