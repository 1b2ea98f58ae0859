"""Line validation against a plain-Python statement of the rules, on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from connscope.layout import LABEL_POSITION, NUMERIC_POSITIONS, RECORD_FIELDS
from connscope.sources import records as rec

NUMBER = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NON_FINITE = re.compile(r" *[+-]?(nan|inf|infinity) *", re.IGNORECASE)


def expected(line: str):
    if line == "":
        return ("blank", None)
    fields = re.sub(r",+$", "", line).split(",")
    if len(fields) != 42:
        return ("field_count", None)
    label = fields[LABEL_POSITION][:-1] if fields[LABEL_POSITION].endswith(".") else fields[LABEL_POSITION]
    if label == "":
        return ("empty_label", None)
    for i in NUMERIC_POSITIONS:
        if not NUMBER.fullmatch(fields[i]) and not NON_FINITE.fullmatch(fields[i]):
            return ("bad_number", RECORD_FIELDS[i])
    for i in NUMERIC_POSITIONS:
        if NON_FINITE.fullmatch(fields[i]):
            return ("non_finite", RECORD_FIELDS[i])
    return (None, None)


# Made-up field values for the test: valid numbers, near misses and text.
NUMBERS = st.sampled_from(["0", "12", " 7 ", "3e3", "-1.5", ".5", "5.", "+2E-3", "1e", "x", "",
                           "NaN", "-inf", "Infinity", "1.2.3", "0x1", "1d", " ", "--1"])
TEXTS = st.sampled_from(["tcp", "TCP", "http", "", "a.b", " SF "])
LABELS = st.sampled_from(["normal.", "normal", "normal..", ".", "..", "Smurf.", "x"])


@st.composite
def lines(draw):
    fields = []
    for i in range(42):
        if i in NUMERIC_POSITIONS:
            fields.append(draw(NUMBERS) if draw(st.integers(0, 9)) == 0 else "1")
        elif i == LABEL_POSITION:
            fields.append(draw(LABELS))
        else:
            fields.append(draw(TEXTS))
    cut = draw(st.sampled_from([0, 0, 0, 1, -1]))
    if cut == 1:
        fields = fields[:-1]
    elif cut == -1:
        fields = fields + ["extra"]
    return ",".join(fields) + draw(st.sampled_from(["", "", ",", ",,"]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=40, max_size=40))
def test_checks_follow_the_rules(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "line_id long, line string")
    got = {r["line_id"]: (r["reason"], r["column"]) for r in rec.classify_lines(df).collect()}
    for i, line in enumerate(batch):
        assert got[i] == expected(line), line
