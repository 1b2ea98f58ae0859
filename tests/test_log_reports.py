"""Campaigns, history features and the trend of stored clusters, on small logs made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from connscope.operators import history
from connscope.operators.campaigns import attack_campaigns

NOON = datetime(2026, 3, 2, 12)


def _attacks(spark, rows):
    return attack_campaigns(spark.createDataFrame(
        [(source, target, label, NOON + timedelta(seconds=at)) for source, target, label, at in rows],
        "src_host string, dst_host string, label string, ts timestamp"))


def test_campaign_ends_after_a_longer_pause(spark):
    found = _attacks(spark, [
        ("a", "x", "smurf", 1200.0), ("a", "x", "smurf", 0.0), ("a", "y", "smurf", 600.0),  # pauses of exactly the gap
        ("a", "x", "smurf", 1800.000001), ("a", "x", "smurf", 1800.000001),  # just beyond it, twice
        ("a", "x", "satan", 700.0), ("b", "x", "smurf", 700.0), ("a", "x", "normal", 1500.0), ("a", "x", None, 1500.0),
    ])
    rows = {(r.src_host, r.label, (r.started_at - NOON).total_seconds()):
            ((r.ended_at - NOON).total_seconds(), r.connections, r.targets) for r in found.collect()}
    assert rows == {
        ("a", "smurf", 0.0): (1200.0, 3, 2), ("a", "smurf", 1800.000001): (1800.000001, 2, 1),
        ("a", "satan", 700.0): (700.0, 1, 1), ("b", "smurf", 700.0): (700.0, 1, 1),
    }


def test_history_across_stretches_and_slices(spark, monkeypatch):
    monkeypatch.setattr(history, "STRETCH", 7)
    rows = [(i, NOON + timedelta(seconds=4 * (i // 2)), "h", "http" if i % 3 else None, i % 2 or None,
             "REJ" if i % 5 == 0 else None) for i in range(60)]
    found = history.history_features(spark.createDataFrame(
        rows, "conn_id long, ts timestamp, dst_host string, service string, src_port int, flag string"), latest=5)
    for r in found.collect():
        i = r["conn_id"]
        seen = rows[max(0, i - 4):i + 1]
        served = [row for row in rows[:i + 1] if row[3]][-5:]
        assert r["dst_host_count"] == len(seen)
        assert r["dst_host_rerror_rate"] == sum(row[5] == "REJ" for row in seen) / len(seen)
        port = rows[i][4]
        assert r["dst_host_same_src_port_rate"] == (port and sum(row[4] == port for row in seen) / len(seen))
        if rows[i][3]:
            assert r["dst_host_srv_count"] == len(served) and r["dst_host_srv_diff_host_rate"] == 0
            assert r["dst_host_same_srv_rate"] == sum(row[3] == "http" for row in seen) / len(seen)
        else:
            assert r["dst_host_srv_count"] is None and r["dst_host_same_srv_rate"] is None
