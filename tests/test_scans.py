"""Peaks of different hosts and ports against a search of every window."""

from __future__ import annotations

import datetime as dt

import numpy as np
from connscope.operators import scans

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_peaks_equal_a_search_of_every_window(spark):
    """Made-up contacts, many of them exactly a window apart or at the same time."""
    chance = np.random.default_rng(6)
    rows = [(int(chance.integers(0, 60)) * 30, f"s{i % 3}", f"h{chance.integers(0, 8)}",
             int(chance.integers(0, 6)) if i % 5 else None) for i in range(500)]
    rows += [(5, "quiet", "h", None), (9, "quiet", "g", None)]
    window = 120
    want = []
    for source in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == source]
        hosts, ports = [], []
        for t in {r[0] for r in own}:
            seen = [r for r in own if t - window <= r[0] <= t]
            hosts.append((-len({r[2] for r in seen}), t))
            ports += [(-len({r[3] for r in seen if r[2] == h and r[3] is not None}), t, h) for h in {r[2] for r in seen}]
        few, at, host = min(ports)
        want.append((source, -min(hosts)[0], min(hosts)[1], -few, at if few else None, host if few else None))
    table = spark.createDataFrame([(START + dt.timedelta(seconds=r[0]), *r[1:]) for r in rows],
                                  "ts timestamp, src_host string, dst_host string, dst_port int")
    second = lambda t: t and int(t.timestamp() - START.timestamp())
    found = scans.source_scan_peaks(table, window * 1_000_000).collect()
    assert sorted((r[0], r[1], second(r[2]), r[3], second(r[4]), r[5]) for r in found) == sorted(want)
