"""Column expressions that split and check raw connection lines.

Everything here is a built-in Spark expression, so a whole line check runs
inside generated code next to the scan; no Python runs per row.

A line is valid when, after its trailing commas are dropped, it has exactly
42 comma-separated fields, every numeric field holds a finite number, and the
label minus one final dot is not empty.  Invalid lines get the first failing
check, in this order: ``blank``, ``field_count``, ``empty_label``,
``bad_number``, ``non_finite``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscope.layout import LABEL_POSITION, NUMERIC_POSITIONS, RECORD_FIELDS, RECORD_WIDTH

# A number: optional sign, decimal or exponent notation, surrounding spaces allowed.
NUMBER_TEXT = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
# Text that names a non-finite value: NaN, inf or Infinity, any case or sign.
NON_FINITE_TEXT = r"(?i) *[+-]?(nan|inf|infinity) *"

# The same number text with possessive quantifiers and no capturing groups,
# so the whole-line match never backtracks (about 30% faster on valid lines).
_NUMBER_FIELD = r" *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_ANY_FIELD = "[^,]*+"
# The label minus one final dot must be non-empty: anything but '' and '.'.
_LABEL_FIELD = "(?:[^,.]|[^,]{2,}+)"


def _whole_line_pattern() -> str:
    parts = []
    for position in range(RECORD_WIDTH):
        if position in NUMERIC_POSITIONS:
            parts.append(_NUMBER_FIELD)
        elif position == LABEL_POSITION:
            parts.append(_LABEL_FIELD)
        else:
            parts.append(_ANY_FIELD)
    return "^" + ",".join(parts) + r",*+\z"


# One regular expression that accepts exactly the valid lines.  It is the fast
# path: only lines it rejects are split field by field to find the reason.
VALID_LINE_PATTERN = _whole_line_pattern()

def may_overflow(line: Column) -> Column:
    """Whether a line has what a number too large for a double needs: over 200 digits or a three-digit exponent."""
    return (F.octet_length(line) > 200) | line.rlike(r"[eE]\+?0*[1-9][0-9]{2}")


def surely_valid(line: Column) -> Column:
    """Whether a line is valid without a look at its single fields."""
    return line.rlike(VALID_LINE_PATTERN) & ~may_overflow(line)


REASONS = ("blank", "field_count", "empty_label", "bad_number", "non_finite")


def strip_trailing_commas(line: Column) -> Column:
    return F.regexp_replace(line, r",+\z", "")


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line, trailing commas dropped, no quoting."""
    return F.split(strip_trailing_commas(line), ",", -1)


def strip_one_dot(text: Column) -> Column:
    """Remove at most one final dot: 'smurf.' -> 'smurf', 'a..' -> 'a.'."""
    return F.regexp_replace(text, r"\.\z", "")


def is_number_text(text: Column) -> Column:
    return text.rlike("^" + NUMBER_TEXT + r"\z")


def is_non_finite_text(text: Column) -> Column:
    return text.rlike("^" + NON_FINITE_TEXT + r"\z")


def number_value(text: Column) -> Column:
    """The double nearest to a checked decimal text, surrounding spaces removed."""
    return F.trim(text).cast("double")


def numeric_fields(fields: Column) -> Column:
    """The 38 numeric fields (positions 0 and 4 to 40) as one array."""
    return F.concat(F.slice(fields, 1, 1), F.slice(fields, 5, LABEL_POSITION - 4))


def is_overflow(text: Column) -> Column:
    """Whether a checked decimal text is beyond the range of a double."""
    return F.abs(F.trim(text).try_cast("double")) == float("inf")


def number_status(fields: Column) -> Column:
    """Per numeric field: 0 a number, 1 no number, 2 a non-finite or overflowing value."""
    return F.transform(
        numeric_fields(fields),
        lambda x: F.when(is_number_text(x), F.when(is_overflow(x), 2).otherwise(0)).when(is_non_finite_text(x), 2).otherwise(1))


def valid_line(line: Column) -> Column:
    """Whether a line is valid.  Fields are looked at only where a number may be beyond a double."""
    overflows = F.exists(numeric_fields(split_fields(line)), is_overflow)
    return line.rlike(VALID_LINE_PATTERN) & (~may_overflow(line) | ~overflows)


def _numeric_names() -> Column:
    return F.array(*[F.lit(RECORD_FIELDS[i]) for i in NUMERIC_POSITIONS])


def line_reason(line: Column, fields: Column, status: Column) -> Column:
    """The first failed check of a line, or null when it is valid.

    ``fields`` is ``split_fields(line)`` and ``status`` is ``number_status(fields)``
    (only read for 42-field lines that fail the whole-line pattern).
    """
    label = strip_one_dot(F.get(fields, LABEL_POSITION))
    null = F.lit(None).cast("string")
    return (
        F.when(surely_valid(line), null)
        .when(line == "", F.lit("blank"))
        .when(F.size(fields) != RECORD_WIDTH, F.lit("field_count"))
        .when(label == "", F.lit("empty_label"))
        .when(F.array_contains(status, 1), F.lit("bad_number"))
        .when(F.array_contains(status, 2), F.lit("non_finite"))
    )


def failing_column(reason: Column, status: Column) -> Column:
    """Name of the first numeric field that fails, for number failures."""
    bad = F.element_at(_numeric_names(), F.array_position(status, 1).cast("int"))
    non_finite = F.element_at(_numeric_names(), F.array_position(status, 2).cast("int"))
    return F.when(reason == "bad_number", bad).when(reason == "non_finite", non_finite)
