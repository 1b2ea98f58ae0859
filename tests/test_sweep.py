"""The k sweep's stop rule, fed fixed costs instead of fits."""

from __future__ import annotations

import pytest

from connscope.operators.sweep import keeps_going, run_sweep


def _run(costs, k_start=2, n=100, threshold=0.01, k_max=None):
    it = iter(costs)
    result = run_sweep(lambda k: (next(it), 0.0), n, k_start, threshold, k_max)
    return [k for k, _, _ in result.fits], result.stop_reason


@pytest.mark.parametrize("costs,kwargs,ks", [
    ([100, 50, 49.9, 10], {}, [2, 3, 4]),
    ([100, 120, 119.5, 10], {}, [2, 3, 4]),
    ([100, 99.005, 99, 10], {}, [2, 3, 4]),
    ([125, 100, 10], {"threshold": 0.25}, [2, 3]),
    ([1.005, 0.5], {}, [2]),
    ([8, 0, 0, 0], {}, [2, 3, 4]),
    ([100], {"threshold": 1.0}, []),
    ([100, 50, 25], {"n": 9}, [2, 3]),
    ([100], {"n": 5}, []),
])
def test_stop_rule(costs, kwargs, ks):
    assert _run(costs, **kwargs)[0] == ks


def test_stop_reasons():
    assert _run([100, 50, 49.9, 10])[1] == "threshold"
    assert _run([100, 50, 25], n=9)[1] == "bound"
    assert _run([100], threshold=1.0)[1] == "none"
    assert _run([100, 50, 25, 12], k_max=3)[0] == [2, 3]
    assert _run([100, 50, 25, 12], k_max=3)[1] == "bound"


def test_zero_cost_rules():
    assert keeps_going(0.0, 8.0, 0.01)
    assert not keeps_going(0.0, 0.0, 0.01)
