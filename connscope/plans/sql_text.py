"""Shared pieces of the reference SQL that states what the line queries return.

The reference SQL is plain DuckDB-dialect SQL over tables registered under
their own names.  It is an independent statement of each result, used by the
tests to check the Spark plans; it is not how the Spark jobs run.  These
pieces spell the line rules once: split, check, type, encode.
"""

from __future__ import annotations

from connscope.layout import (
    ATTACK_TAXONOMY,
    CATEGORICAL_FIELDS,
    DICTIONARY_COLUMNS,
    FEATURE_FIELDS,
    LABEL_POSITION,
    NUMERIC_POSITIONS,
    RECORD_FIELDS,
)

_NUMBER = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_NON_FINITE = r"(?i) *[+-]?(nan|inf|infinity) *"


def _field(i: int) -> str:
    return f"f[{i + 1}]"


def _first(test: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {test.format(x=_field(i))} THEN '{RECORD_FIELDS[i]}' END"
        for i in NUMERIC_POSITIONS)
    return f"COALESCE({cases})"


_BAD = _first(
    f"NOT regexp_full_match({{x}}, '{_NUMBER}') AND NOT regexp_full_match({{x}}, '{_NON_FINITE}')")
_NONFIN = _first(f"regexp_full_match({{x}}, '{_NON_FINITE}')")
_LABEL = f"regexp_replace({_field(LABEL_POSITION)}, '\\.$', '')"

# CTEs split_lines, checked_lines: every line of conn_lines with reason and column.
CHECKED_LINES_CTE = f"""
split_lines AS (
  SELECT line_id, source, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM conn_lines
),
probed_lines AS (
  SELECT *,
    CASE WHEN len(f) = 42 THEN {_BAD} END AS bad_col,
    CASE WHEN len(f) = 42 THEN {_NONFIN} END AS nonfin_col
  FROM split_lines
),
checked_lines AS (
  SELECT line_id, source, line, f,
    CASE WHEN line = '' THEN 'blank'
         WHEN len(f) <> 42 THEN 'field_count'
         WHEN {_LABEL} = '' THEN 'empty_label'
         WHEN bad_col IS NOT NULL THEN 'bad_number'
         WHEN nonfin_col IS NOT NULL THEN 'non_finite'
    END AS reason,
    CASE WHEN line <> '' AND len(f) = 42 AND {_LABEL} <> ''
         THEN COALESCE(bad_col, nonfin_col) END AS column_name
  FROM probed_lines
)"""


def _typed(i: int) -> str:
    name = RECORD_FIELDS[i]
    if i in NUMERIC_POSITIONS:
        return f"CAST(trim({_field(i)}) AS DOUBLE) AS {name}"
    if i == LABEL_POSITION:
        return f"{_LABEL} AS {name}"
    return f"{_field(i)} AS {name}"


# CTE records: valid lines as typed records (line_id, source, 42 fields).
RECORDS_CTE = CHECKED_LINES_CTE + f""",
records AS (
  SELECT line_id, source, {", ".join(_typed(i) for i in range(len(RECORD_FIELDS)))}
  FROM checked_lines WHERE reason IS NULL
)"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM records" for c in DICTIONARY_COLUMNS)

# CTE dictionary: (column_name, value, code) over the valid records.
DICTIONARY_CTE = RECORDS_CTE + f""",
category_pairs AS ({_PAIRS}),
dictionary AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT column_name, value FROM category_pairs)
)"""

_JOINS = "\n".join(
    f"  JOIN dictionary d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = r.{c}"
    for c in CATEGORICAL_FIELDS)


def _coord(name: str) -> str:
    return f"CAST(d_{name}.code AS DOUBLE)" if name in CATEGORICAL_FIELDS else f"r.{name}"


# CTE points: (line_id, label, features) with the text features as codes.
POINTS_CTE = DICTIONARY_CTE + f""",
points AS (
  SELECT r.line_id, r.label, [{", ".join(_coord(n) for n in FEATURE_FIELDS)}] AS features
  FROM records r
{_JOINS}
)"""

def taxonomy_case(label: str) -> str:
    """A CASE expression mapping a label to its attack category."""
    whens = " ".join(
        f"WHEN {label} IN ({', '.join(repr(x) for x in labels)}) THEN '{cat}'"
        for cat, labels in ATTACK_TAXONOMY.items())
    return f"CASE {whens} END"


def centres_cte(set_id: int) -> str:
    return f"""centres AS (
  SELECT DISTINCT cluster, center FROM centre_sets WHERE set_id = {set_id}
)"""


# CTE distances: every point against every centre (reference only: k is small).
def assigned_cte(set_id: int) -> str:
    return POINTS_CTE + ",\n" + centres_cte(set_id) + f""",
distances AS (
  SELECT p.line_id, p.label, c.cluster,
         list_sum(list_transform(range(1, len(p.features) + 1),
                  lambda i: (p.features[i] - c.center[i]) * (p.features[i] - c.center[i]))) AS sq_distance
  FROM points p, centres c
),
assigned AS (
  SELECT line_id, label, cluster, sq_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY sq_distance, cluster) AS rn
    FROM distances) WHERE rn = 1
)"""


def _distance_sql(a: str, b: str) -> str:
    return (f"list_sum(list_transform(range(1, len({a}) + 1), "
            f"lambda j: ({a}[j] - {b}[j]) * ({a}[j] - {b}[j])))")


def lloyd_ctes(start_sql: str, prefix: str, max_iter: int = 10, tol: float = 1e-4,
               dims: int = len(FEATURE_FIELDS)) -> str:
    """CTEs for Lloyd iterations over ``points`` from the centres ``start_sql``
    (cluster, center), unrolled ``max_iter`` times.

    ``<prefix>a<i>`` assigns points to the centres after i moves (ties to the
    lowest cluster), ``<prefix>c<i>`` holds those centres, ``<prefix>moves``
    the largest move of each iteration, ``<prefix>stop`` the iteration after
    which the loop ends (the first move within ``tol``, else ``max_iter``).
    """
    p = prefix
    parts = [f"{p}c0 AS ({start_sql})"]
    for i in range(max_iter + 1):
        dist = _distance_sql("pt.features", "c.center")
        parts.append(f"""{p}a{i} AS (
  SELECT line_id, cluster, sq FROM (
    SELECT pt.line_id, c.cluster, {dist} AS sq,
           row_number() OVER (PARTITION BY pt.line_id ORDER BY {dist}, c.cluster) AS rn
    FROM points pt, {p}c{i} c) WHERE rn = 1)""")
        if i == max_iter:
            break
        parts.append(f"""{p}s{i} AS (
  SELECT a.cluster, j, avg(pt.features[j]) AS m
  FROM {p}a{i} a JOIN points pt ON pt.line_id = a.line_id, range(1, {dims + 1}) t(j)
  GROUP BY a.cluster, j)""")
        parts.append(f"""{p}c{i + 1} AS (
  SELECT c.cluster, coalesce((SELECT list(m ORDER BY j) FROM {p}s{i} s WHERE s.cluster = c.cluster),
                             c.center) AS center
  FROM {p}c{i} c)""")
        parts.append(f"""{p}m{i + 1} AS (
  SELECT {i + 1} AS it, max(sqrt({_distance_sql("n.center", "o.center")})) AS moved
  FROM {p}c{i + 1} n JOIN {p}c{i} o ON o.cluster = n.cluster)""")
    moves = " UNION ALL ".join(f"SELECT * FROM {p}m{i}" for i in range(1, max_iter + 1))
    parts.append(f"{p}moves AS ({moves})")
    parts.append(f"{p}stop AS (SELECT coalesce(min(it) FILTER (WHERE moved <= {tol}), {max_iter}) AS it "
                 f"FROM {p}moves)")
    finals = " UNION ALL ".join(
        f"SELECT {i} AS it, c.cluster, c.center, "
        f"(SELECT count(*) FROM {p}a{i} a WHERE a.cluster = c.cluster) AS size, "
        f"(SELECT sum(sq) FROM {p}a{i}) AS wssse FROM {p}c{i} c"
        for i in range(1, max_iter + 1))
    parts.append(f"{p}finals AS (SELECT f.* FROM ({finals}) f, {p}stop s WHERE f.it = s.it)")
    costs = " UNION ALL ".join(
        f"SELECT {i} AS iteration, sum(sq) AS wssse FROM {p}a{i}" for i in range(max_iter + 1))
    parts.append(f"{p}costs AS ({costs})")
    return ",\n".join(parts)


def hash_start_sql(k: int, seed: int = 42) -> str:
    """The points of the k lines with the smallest md5('<seed>:<line_id>'), numbered in that order."""
    return (f"SELECT CAST(row_number() OVER (ORDER BY h) - 1 AS INTEGER) AS cluster, features AS center "
            f"FROM (SELECT md5('{seed}:' || CAST(line_id AS VARCHAR)) AS h, features FROM points "
            f"ORDER BY h LIMIT {k})")
