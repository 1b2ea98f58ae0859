"""Line parsing, validation, dictionaries and profiles, checked against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from connscope.layout import NUMERIC_FIELDS, RECORD_FIELDS
from connscope.plans import lines
from connscope.sources import records as rec
from made_up import record_line

LINE_QUERIES = [
    "parse_records", "normalize_label", "select_features", "cast_numeric", "assemble_vectors",
    "validate_lines", "line_error_summary", "sample_count", "distinct_categories",
    "category_cardinality", "build_dictionary", "dictionary_listing", "encode_categories",
    "encode_with_code_book", "code_book_drift", "attack_category", "label_counts", "category_counts",
    "numeric_errors", "code_book_misses", "ingest_connection_lines", "extend_code_book",
]


@pytest.mark.parametrize("name", LINE_QUERIES)
def test_line_query_matches_sql(spark, small_dir, name):
    assert_same(getattr(lines, name)(spark, small_dir), small_dir, getattr(lines, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", LINE_QUERIES)
def test_line_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(lines, name)(spark, odd_dir), odd_dir, getattr(lines, name.upper() + "_SQL"))


GOOD = record_line()


def _with(field: int, value: str) -> str:
    parts = GOOD.split(",")
    parts[field] = value
    return ",".join(parts)


# Made-up lines for the test: one valid line changed one way at a time.
CASES = [
    (GOOD, None, None),
    (_with(41, "normal"), None, None),
    (_with(41, "normal.."), None, None),
    (GOOD + ",,", None, None),
    (_with(1, "TCP"), None, None),
    (_with(4, " 239 "), None, None),
    (_with(5, "1e3"), None, None),
    (_with(5, "1e300"), None, None),
    (_with(5, "1e999"), "non_finite", "dst_bytes"),
    (_with(5, "-.5E+2"), None, None),
    ("", "blank", None),
    (",".join(GOOD.split(",")[:41]), "field_count", None),
    (GOOD.replace("normal.", "x,normal."), "field_count", None),
    (_with(41, ""), "field_count", None),  # an empty last field is a trailing comma
    (_with(41, "."), "empty_label", None),
    (",".join(RECORD_FIELDS), "bad_number", "duration"),
    (_with(6, ""), "bad_number", "land"),
    (_with(7, "x"), "bad_number", "wrong_fragment"),
    (_with(0, "NaN"), "non_finite", "duration"),
    (_with(30, "-Infinity"), "non_finite", "srv_diff_host_rate"),
    (_with(8, "inf"), "non_finite", "urgent"),
    (record_line(duration="nan", srv_diff_host_rate="x"), "bad_number", "srv_diff_host_rate"),
    (_with(2, "  "), None, None),
    ("   ", "field_count", None),
]


def test_line_checks(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "line_id long, line string")
    got = {r["line_id"]: (r["reason"], r["column"]) for r in rec.classify_lines(df).collect()}
    for i, (line, reason, column) in enumerate(CASES):
        assert got[i] == (reason, column), (line[:60], got[i])


def test_typed_records_values(spark):
    df = spark.createDataFrame([(1, record_line(src_bytes=" 239 ", dst_bytes="1e3")), (2, _with(41, "smurf.."))],
                               "line_id long, line string")
    rows = {r["line_id"]: r for r in rec.typed_records(df).collect()}
    assert rows[1]["src_bytes"] == 239.0 and rows[1]["dst_bytes"] == 1000.0
    assert rows[1]["label"] == "normal" and rows[2]["label"] == "smurf."
    assert all(isinstance(rows[1][c], float) for c in NUMERIC_FIELDS)


def test_quarantine_and_records_partition_the_lines(spark, small_dir):
    all_lines = lines.tables.conn_lines(spark, small_dir)
    good = rec.typed_records(all_lines).select("line_id")
    bad = rec.quarantine(all_lines).select("line_id")
    assert good.count() + bad.count() == all_lines.count()
    assert good.join(bad, "line_id").count() == 0


def test_codes_do_not_depend_on_partitioning(spark, small_dir):
    records = rec.typed_records(lines.tables.conn_lines(spark, small_dir))
    from connscope.operators.encoding import build_dictionary
    one = sorted(build_dictionary(records.coalesce(1)).collect())
    many = sorted(build_dictionary(records.repartition(7, F.rand(3))).collect())
    assert one == many
    per_column = {}
    for r in one:
        per_column.setdefault(r["column_name"], []).append(r["code"])
    assert all(sorted(c) == list(range(len(c))) for c in per_column.values())


def test_approx_cardinality_close_to_exact(spark, small_dir):
    exact = {r[0]: r[1] for r in lines.category_cardinality(spark, small_dir).collect()}
    approx = {r[0]: r[1] for r in lines.approx_category_cardinality(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert approx[c] >= 1 and abs(approx[c] - n) <= 0.05 * n


def test_code_book_misses_name_the_missing_values(spark, small_dir):
    misses = lines.code_book_misses(spark, small_dir).collect()
    book = {(r["column_name"], r["value"]) for r in lines.tables.code_book(spark, small_dir).collect()}
    assert all((m["column_name"], m["value"]) not in book for m in misses)


def test_decoding_undoes_encoding(spark, small_dir):
    from connscope.layout import DICTIONARY_COLUMNS
    from connscope.operators.encoding import build_dictionary, encode_columns
    from connscope.sources import storage

    records = rec.typed_records(lines.tables.conn_lines(spark, small_dir))
    dictionary = storage.materialize(build_dictionary(records))
    coded = encode_columns(records, dictionary, list(DICTIONARY_COLUMNS))
    decoded = coded
    for c in DICTIONARY_COLUMNS:
        back = dictionary.where(F.col("column_name") == c).select(
            F.col("code").alias(f"{c}_code"), F.col("value").alias(f"{c}_back"))
        decoded = decoded.join(F.broadcast(back), f"{c}_code", "left")
    mismatch = None
    for c in DICTIONARY_COLUMNS:
        test = ~F.col(c).eqNullSafe(F.col(f"{c}_back"))
        mismatch = test if mismatch is None else mismatch | test
    assert decoded.where(mismatch).count() == 0
