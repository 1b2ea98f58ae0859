"""The k sweep: fit k, k+1, ... until the clustering cost levels off.

The stop rule keeps two costs, ``current`` and ``previous``, that start at
1.0 and 0.0.  Before fitting k the sweep requires k < n // 2 (and k <= k_max
when given) and ``|current - previous| / current > threshold``; after a fit,
``previous`` takes the old ``current`` and ``current`` the new cost.  So the
newer cost is the denominator, a large rise also continues, the first test
compares against the placeholder 1.0, and the k whose cost triggers the stop
is still reported.  A zero ``current`` continues only after a positive
``previous``.  Fits run one after another because each test needs the
previous cost; each fit is itself a distributed job.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def keeps_going(current: float, previous: float, threshold: float) -> bool:
    """The sweep's cost test: relative change, with the newer cost dividing."""
    if current == 0:
        return previous > 0
    return abs(current - previous) / current > threshold


@dataclass
class SweepResult:
    n: int
    fits: list[tuple[int, float, float]] = field(default_factory=list)
    stop_reason: str = "none"

    def report(self, spark: SparkSession) -> DataFrame:
        """(k, wssse, fit_seconds), one row per fit."""
        return spark.createDataFrame(
            [(k, float(c), float(s)) for k, c, s in self.fits],
            "k int, wssse double, fit_seconds double")

    def summary(self, spark: SparkSession) -> DataFrame:
        """(n, fits, k_first, k_last, stop_reason)."""
        ks = [k for k, _, _ in self.fits]
        row = (self.n, len(ks), ks[0] if ks else None, ks[-1] if ks else None, self.stop_reason)
        return spark.createDataFrame(
            [row], "n bigint, fits int, k_first int, k_last int, stop_reason string")


def run_sweep(fit: Callable[[int], tuple[float, float]], n: int, k_start: int,
              threshold: float = 0.01, k_max: int | None = None) -> SweepResult:
    """Run the sweep; ``fit(k)`` returns (cost, fit_seconds).

    ``stop_reason`` is 'threshold' when a failed cost test ended the sweep,
    'bound' when k reached n // 2 or passed k_max, and 'none' when no fit ran.
    """
    current, previous = 1.0, 0.0
    result = SweepResult(n=n)
    k = k_start
    reason = "bound"
    while True:
        if k >= n // 2 or (k_max is not None and k > k_max):
            reason = "bound"
            break
        if not keeps_going(current, previous, threshold):
            reason = "threshold"
            break
        cost, seconds = fit(k)
        previous, current = current, cost
        result.fits.append((k, cost, seconds))
        k += 1
    result.stop_reason = reason if result.fits else "none"
    return result


def timed(fn: Callable[[], object]) -> tuple[object, float]:
    start = time.perf_counter()
    out = fn()
    return out, time.perf_counter() - start
