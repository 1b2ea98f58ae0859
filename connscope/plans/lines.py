"""Jobs over raw connection lines: parsing, validation, profiles, codes.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.functions.lines import strip_one_dot
from connscope.layout import (
    DICTIONARY_COLUMNS,
    FEATURE_FIELDS,
    LABEL_POSITION,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
)
from connscope.operators import encoding, taxonomy
from connscope.operators.features import connection_points
from connscope.plans.sql_text import (
    CHECKED_LINES_CTE,
    DICTIONARY_CTE,
    POINTS_CTE,
    RECORDS_CTE,
    taxonomy_case,
)
from connscope.sources import records as rec
from connscope.sources import storage, tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.conn_lines(spark, folder)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.typed_records(_lines(spark, folder))


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of exactly 42 fields, split into named text fields."""
    return rec.parse_records(_lines(spark, folder).select("line_id", "line"))


PARSE_RECORDS_SQL = """
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM conn_lines
)
SELECT line_id, """ + ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(RECORD_FIELDS)) + """
FROM s WHERE len(f) = 42"""


def normalize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each 42-field line's label as written and with one final dot removed."""
    parsed = parse_records(spark, folder)
    return parsed.select("line_id", F.col("label").alias("raw_label"),
                         strip_one_dot(F.col("label")).alias("label"))


NORMALIZE_LABEL_SQL = f"""
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM conn_lines
)
SELECT line_id, f[{LABEL_POSITION + 1}] AS raw_label,
       regexp_replace(f[{LABEL_POSITION + 1}], '\\.$', '') AS label
FROM s WHERE len(f) = 42"""


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines' 41 feature fields as text, label left out."""
    valid = rec.valid_fields(_lines(spark, folder).select("line_id", "line"))
    return valid.select("line_id", *FEATURE_FIELDS)


SELECT_FEATURES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, """ + ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(FEATURE_FIELDS)) + """
FROM checked_lines WHERE reason IS NULL"""


def cast_numeric(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """Valid lines' 38 numeric fields as doubles.

    The same run writes the lines whose numbers fail, as ``numeric_errors``
    returns them, to ``errors_path``.
    """
    storage.write_table(numeric_errors(spark, folder), errors_path or storage.fresh_dir(spark, "numeric-errors"))
    return _records(spark, folder).select("line_id", *NUMERIC_FIELDS)


def numeric_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose numbers fail, with the first failing column."""
    return rec.quarantine(_lines(spark, folder)).where(
        F.col("reason").isin("bad_number", "non_finite")).select("line_id", "reason", "column")


NUMERIC_ERRORS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, reason, column_name AS "column"
FROM checked_lines WHERE reason IN ('bad_number', 'non_finite')"""


CAST_NUMERIC_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, {", ".join(NUMERIC_FIELDS)} FROM records"""


def validate_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The quarantine: every invalid line with its reason and failing column.

    Written as a Parquet table (replaced on a rerun) and read back.
    """
    bad = rec.quarantine(_lines(spark, folder)).select("line_id", "source", "reason", "column")
    path = out_path or storage.fresh_dir(spark, "quarantine")
    return storage.write_table(bad, path)


VALIDATE_LINES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, source, reason, column_name AS "column"
FROM checked_lines WHERE reason IS NOT NULL"""


def ingest_connection_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Validate raw lines; write valid ones as typed records and invalid ones to
    a quarantine, each a table that a rerun replaces.  Returns the records."""
    base = out_path or storage.fresh_dir(spark, "ingest")
    with storage.Scratch(spark, "ingest") as scratch:
        checked = scratch.write(rec.checked_records(_lines(spark, folder)), "checked")
        storage.write_table(rec.quarantine_of_checked(checked).drop("line"), f"{base}/quarantine")
        return storage.write_table(rec.records_of_checked(checked), f"{base}/records")


INGEST_CONNECTION_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT * FROM records"""


def line_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (source, reason); valid lines have a null reason."""
    checked = rec.classify_lines(_lines(spark, folder))
    return checked.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))


LINE_ERROR_SUMMARY_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT source, reason, count(*) AS lines FROM checked_lines GROUP BY source, reason"""


def sample_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid lines, repeats included: the points clustering will use."""
    return _records(spark, folder).agg(F.count(F.lit(1)).alias("samples"))


SAMPLE_COUNT_SQL = f"""
WITH {RECORDS_CTE}
SELECT count(*) AS samples FROM records"""


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.distinct_categories(_records(spark, folder))


DISTINCT_CATEGORIES_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT DISTINCT column_name, value FROM category_pairs"""


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.category_cardinality(_records(spark, folder))


CATEGORY_CARDINALITY_SQL = f"""
WITH {DICTIONARY_CTE},
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in DICTIONARY_COLUMNS)}) t(column_name))
SELECT n.column_name, CAST(count(d.value) AS BIGINT) AS cardinality
FROM names n LEFT JOIN dictionary d ON d.column_name = n.column_name
GROUP BY n.column_name"""


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.approx_category_cardinality(_records(spark, folder))


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.build_dictionary(_records(spark, folder))


BUILD_DICTIONARY_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT column_name, value, code FROM dictionary"""


def dictionary_listing(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.dictionary_listing(encoding.build_dictionary(_records(spark, folder)))


DICTIONARY_LISTING_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT column_name, CAST(count(*) OVER (PARTITION BY column_name) AS BIGINT) AS cardinality,
       code, value
FROM dictionary ORDER BY column_name, code"""


def extend_code_book(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The stored code book with the values that the lines add to it, written as a table.

    No stored code changes, so models stored with the book stay usable.
    """
    extended = encoding.extend_code_book(tables.code_book(spark, folder), _records(spark, folder))
    return storage.write_table(extended, out_path or storage.fresh_dir(spark, "code-book"))


EXTEND_CODE_BOOK_SQL = f"""
WITH {DICTIONARY_CTE},
stored AS (SELECT column_name, value, min(code) AS code FROM code_book GROUP BY ALL),
added AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS place
  FROM (SELECT column_name, value FROM dictionary EXCEPT SELECT column_name, value FROM code_book))
SELECT *, false AS added FROM stored
UNION ALL
SELECT a.column_name, a.value, a.place + coalesce((
  SELECT max(code) FROM code_book b WHERE b.column_name = a.column_name), -1), true FROM added a"""


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with the codes of protocol, service, flag and label."""
    records = _records(spark, folder)
    dictionary = encoding.build_dictionary(records)
    coded = encoding.encode_columns(records, dictionary, list(DICTIONARY_COLUMNS))
    return coded.select("line_id", *[f"{c}_code" for c in DICTIONARY_COLUMNS])


ENCODE_CATEGORIES_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT r.line_id, """ + ", ".join(f"d_{c}.code AS {c}_code" for c in DICTIONARY_COLUMNS) + """
FROM records r
""" + "\n".join(
    f"JOIN dictionary d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = r.{c}"
    for c in DICTIONARY_COLUMNS)


def _book_coded(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.encode_columns(_records(spark, folder), tables.code_book(spark, folder), list(DICTIONARY_COLUMNS))


def encode_with_code_book(spark: SparkSession, folder: str, misses_path: str | None = None) -> DataFrame:
    """Codes from the stored code book; a value the book lacks gets a null code.

    The same run writes the lines with such values, as ``code_book_misses``
    returns them, to ``misses_path``.
    """
    coded = _book_coded(spark, folder)
    storage.write_table(encoding.missing_codes(coded, DICTIONARY_COLUMNS),
                        misses_path or storage.fresh_dir(spark, "code-book-misses"))
    return coded.select("line_id", *[f"{c}_code" for c in DICTIONARY_COLUMNS])


def code_book_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines holding a value the code book lacks: (line_id, column_name, value)."""
    return encoding.missing_codes(_book_coded(spark, folder), DICTIONARY_COLUMNS)


CODE_BOOK_MISSES_SQL = f"""
WITH {RECORDS_CTE},
pairs AS (""" + " UNION ALL ".join(
    f"SELECT line_id, '{c}' AS column_name, {c} AS value FROM records" for c in DICTIONARY_COLUMNS) + """)
SELECT p.line_id, p.column_name, p.value FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM code_book b WHERE b.column_name = p.column_name AND b.value = p.value)"""


ENCODE_WITH_CODE_BOOK_SQL = f"""
WITH {RECORDS_CTE}
SELECT r.line_id, """ + ", ".join(f"b_{c}.code AS {c}_code" for c in DICTIONARY_COLUMNS) + """
FROM records r
""" + "\n".join(
    f"LEFT JOIN code_book b_{c} ON b_{c}.column_name = '{c}' AND b_{c}.value = r.{c}"
    for c in DICTIONARY_COLUMNS)


def code_book_drift(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.code_book_drift(_records(spark, folder), tables.code_book(spark, folder))


CODE_BOOK_DRIFT_SQL = f"""
WITH {DICTIONARY_CTE},
seen AS (SELECT column_name, value, count(*) AS lines FROM category_pairs GROUP BY ALL),
book AS (SELECT column_name, value, code FROM code_book
         WHERE column_name IN ({", ".join(f"'{c}'" for c in DICTIONARY_COLUMNS)}))
SELECT column_name, value, 'unseen' AS status, CAST(lines AS BIGINT) AS lines, CAST(NULL AS BIGINT) AS code
FROM seen s WHERE NOT EXISTS (
  SELECT 1 FROM book b WHERE b.column_name = s.column_name AND b.value = s.value)
UNION ALL
SELECT column_name, value, 'unused', CAST(0 AS BIGINT), CAST(code AS BIGINT)
FROM book b WHERE NOT EXISTS (
  SELECT 1 FROM seen s WHERE b.column_name = s.column_name AND b.value = s.value)"""


def attack_category(spark: SparkSession, folder: str) -> DataFrame:
    records = _records(spark, folder)
    return records.select("line_id", "label", taxonomy.attack_category(F.col("label")).alias("category"))


ATTACK_CATEGORY_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, label, {taxonomy_case("label")} AS category FROM records"""


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.label_counts(_records(spark, folder))


LABEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT label, {taxonomy_case("label")} AS category, count(*) AS lines FROM records GROUP BY label"""


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.category_counts(_records(spark, folder))


CATEGORY_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT {taxonomy_case("label")} AS category, count(*) AS lines, count(DISTINCT label) AS labels
FROM records GROUP BY 1"""


def assemble_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as 41-double points, text features as dictionary codes."""
    return connection_points(_records(spark, folder)).points.select("line_id", "features")


ASSEMBLE_VECTORS_SQL = f"""
WITH {POINTS_CTE}
SELECT line_id, features FROM points"""

