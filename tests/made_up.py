"""Connection record lines made up for tests, from the rules of their fields."""

from __future__ import annotations

from connscope.layout import RECORD_FIELDS


def record_line(**fields: object) -> str:
    """A valid line: counts of 3, rates of a quarter, and the given values."""
    plain = {name: "0.25" if name.endswith("_rate") else "3" for name in RECORD_FIELDS}
    plain |= {"protocol_type": "udp", "service": "domain_u", "flag": "SF", "label": "normal."}
    return ",".join(str(value) for value in (plain | fields).values())
