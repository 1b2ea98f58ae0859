"""Raw connection lines to typed records, and the quarantine of bad lines.

Input is any DataFrame with a text column of lines (``line`` by default); all
other columns (a line id, the source file) ride along.  Every function is a
narrow transformation: no shuffle, so it fuses with the scan into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.functions.lines import (
    failing_column,
    line_reason,
    number_status,
    number_value,
    split_fields,
    strip_one_dot,
    surely_valid,
    valid_line,
)
from connscope.layout import (
    LABEL_POSITION,
    NUMERIC_POSITIONS,
    RECORD_FIELDS,
    RECORD_WIDTH,
)

FIELDS = "_fields"
CHECK = "_check"


def _passthrough(lines: DataFrame, line_col: str) -> list[str]:
    return [c for c in lines.columns if c not in (line_col, FIELDS, CHECK)]


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason``/``column`` (null when valid).

    Valid lines are recognised by one whole-line pattern; only the others get
    a per-field number check, to name the reason and the failing column.
    """
    line = F.col(line_col)
    fields = F.col(FIELDS)
    suspect = (~surely_valid(line)) & (F.size(fields) == RECORD_WIDTH)
    return (
        lines
        .withColumn(FIELDS, split_fields(line))
        .withColumn(CHECK, F.when(suspect, number_status(fields)))
        .withColumn("reason", line_reason(line, fields, F.col(CHECK)))
        .withColumn("column", failing_column(F.col("reason"), F.col(CHECK)))
        .drop(CHECK)
    )


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines into the 42 named fields as unchanged text.

    Keeps only lines that have exactly 42 fields once trailing commas are
    dropped; blank and wrong-width lines give no row.  No value is checked.
    """
    keep = _passthrough(lines, line_col)
    split = lines.withColumn(FIELDS, split_fields(F.col(line_col)))
    return (
        split.where(F.size(F.col(FIELDS)) == RECORD_WIDTH)
        .select(*keep, *[F.get(F.col(FIELDS), i).alias(name) for i, name in enumerate(RECORD_FIELDS)])
    )


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines with the failed check (``reason``) and failing field (``column``)."""
    classified = classify_lines(lines, line_col)
    keep = [c for c in _passthrough(classified, line_col) if c not in ("reason", "column")]
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason", "column")


def valid_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines as the 42 fields in their original text (label untouched)."""
    return parse_records(lines.where(valid_line(F.col(line_col))), line_col)


def typed_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines as typed records.

    The 38 numeric fields become doubles, the three text features keep their
    exact text and ``label`` loses at most one final dot.  Invalid lines are
    dropped; ``quarantine`` returns them.
    """
    keep = _passthrough(lines, line_col)
    split = lines.where(valid_line(F.col(line_col))).withColumn(FIELDS, split_fields(F.col(line_col)))
    return split.select(*keep, *[typed_field(i).alias(name) for i, name in enumerate(RECORD_FIELDS)])


def typed_field(position: int) -> Column:
    """One field of a valid line's split text, in its type."""
    text = F.get(F.col(FIELDS), position)
    if position in NUMERIC_POSITIONS:
        return number_value(text)
    return strip_one_dot(text) if position == LABEL_POSITION else text


def checked_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line once: pass-through columns, ``reason`` and ``column`` (null
    when valid), the raw line (kept only when invalid) and the typed fields
    (null when invalid).

    Staged as one table, it yields both the records and the quarantine from a
    single parse, without caching raw text and split fields.
    """
    classified = classify_lines(lines, line_col)
    keep = [c for c in _passthrough(classified, line_col) if c not in ("reason", "column")]
    valid = F.col("reason").isNull()
    columns = [F.when(valid, typed_field(i)).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    return classified.select(*keep, "reason", "column",
                             F.when(~valid, F.col(line_col)).alias(line_col), *columns)


def records_of_checked(checked: DataFrame, line_col: str = "line") -> DataFrame:
    """The valid rows of ``checked_records`` as typed records."""
    keep = [c for c in checked.columns
            if c not in ("reason", "column", line_col) and c not in RECORD_FIELDS]
    return checked.where(F.col("reason").isNull()).select(*keep, *RECORD_FIELDS)


def quarantine_of_checked(checked: DataFrame, line_col: str = "line") -> DataFrame:
    """The invalid rows of ``checked_records``: pass-through columns, the line,
    the reason and the failing column."""
    keep = [c for c in checked.columns
            if c not in ("reason", "column", line_col) and c not in RECORD_FIELDS]
    return checked.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason", "column")
