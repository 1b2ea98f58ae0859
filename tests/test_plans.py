"""Physical plans: one scan for all dictionaries, broadcast lookups, bounded shuffles."""

from __future__ import annotations

from connscope.operators.encoding import build_dictionary, distinct_categories, encode_columns
from connscope.sources import records as rec
from connscope.sources import storage, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_scan_builds_every_dictionary(spark, small_dir):
    plan = _plan(distinct_categories(rec.typed_records(tables.conn_lines(spark, small_dir))))
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_lookups_are_broadcast_joins(spark, small_dir):
    records = rec.typed_records(tables.conn_lines(spark, small_dir))
    dictionary = storage.materialize(build_dictionary(records))
    plan = _plan(encode_columns(records, dictionary, ["protocol_type", "service", "flag"]))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
