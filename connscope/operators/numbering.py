"""Gapless numbers for sorted rows, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.sources.storage import materialize


def number_rows(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), out: str = "number",
                store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Add each row's place from 0 by ``order``, counted anew for each value of ``within``.

    ``within`` are the first columns of ``order`` and hold no nulls.  Every task sorts and
    numbers its own stretch of the rows, which ``store`` then keeps, so that the numbers never
    change.  Only where the stretches begin is worked out in one place, from a row for each
    task, and one more where a value of ``within`` begins.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = store(ordered.withColumn("_row", F.monotonically_increasing_id())).withColumn("_stretch", F.shiftright("_row", 33))
    keys = [*within, "_stretch"]
    stretches = ordered.groupBy(*keys).agg(F.min("_row").alias("first"), F.count("*").alias("rows")).collect()
    before: dict[tuple, int] = {}
    shifts = []
    for row in sorted(stretches, key=lambda r: r["first"]):
        group = tuple(row[c] for c in within)
        shifts.append((*group, row["_stretch"], before.get(group, 0) - row["first"]))
        before[group] = before.get(group, 0) + row["rows"]
    schema = ordered.select(*keys, F.col("_row").alias("_shift")).schema
    shifts = F.broadcast(rows.sparkSession.createDataFrame(shifts, schema, verifySchema=False))
    return ordered.join(shifts, keys).withColumn(out, F.col("_row") + F.col("_shift")).drop("_row", "_stretch", "_shift")
