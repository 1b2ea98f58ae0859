"""A task's share of the traffic and history windows does not grow with the log."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
from connscope.operators.history import history_features

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def test_host_history_is_worked_out_once(spark):
    # Made-up connections for the test: some without a host, service or port, several at one time.
    rows = [(i, NOON + timedelta(seconds=i // 3 * 4), f"h{i % 2}" if i % 7 else None, "http" if i % 3 else None, i % 4 or None, "REJ")
            for i in range(40)]
    schema = "conn_id long, ts timestamp, dst_host string, service string, src_port int, flag string"
    found = history_features(spark.createDataFrame(rows, schema), 5)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2  # by host, then by service
    counts = {r["conn_id"]: (r["dst_host_count"], r["dst_host_srv_count"]) for r in found.collect()}
    latest = lambda i, column: min(5, sum(row[column] == rows[i][column] for row in rows[:i + 1]))
    assert len(counts) == len(rows)
    for i, row in enumerate(rows):
        if row[2] is not None:
            assert counts[i] == (latest(i, 2), latest(i, 3) if row[3] else None)
    assert history_features(spark.createDataFrame([], schema), 5).count() == 0


def _shuffled(df) -> list[str]:
    """What each row holds that ``df`` deals out anew."""
    plans, found = [df._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "RepartitionByExpression":
            found.append(plan.schema().catalogString())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found
