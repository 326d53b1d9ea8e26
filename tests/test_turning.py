from datetime import date
from itertools import combinations

import numpy as np
import pytest

from loanwatch.operators import turning


def exhaustive(x, y, shortest, penalty):
    """Every cut tried, by NumPy's own least squares."""
    n = len(y)
    v, same, tried = np.mean(np.diff(y, 2) ** 2) / 6, 1e-12 * np.sum(y ** 2), []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                cost = sum(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2) for a, b in zip(ends, ends[1:]))
                tried.append((cost + penalty * v * np.log(n) * (k + 1), k, ends[:-1]))
    least = min(t[0] for t in tried)
    return min((k, starts) for cost, k, starts in tried if cost <= least + same + 1e-12)[1]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(12, 27))
    x = np.sort(rng.choice(40, n, replace=False)) + 24000
    y = np.abs(x - x[n // 2]) * 0.1 + rng.normal(size=n) * (0.02, 0.3)[seed % 2] + 1
    assert turning.stretches(x, y) == exhaustive(x - x[0], y, turning.SHORTEST, turning.PENALTY)


def test_turning_points_by_hand(spark):
    months = [date(2019 + i // 12, i % 12 + 1, 1) for i in range(24)]
    value = [float(min(i, 22 - i)) for i in range(24)]
    rows = [("bend", m, v) for m, v in zip(months, value)] + [("short", months[0], 1.0), ("short", months[3], 4.0), ("short", months[5], None),
                                                             ("one", months[2], 7.0), ("none", months[2], None)]
    rows += [("level", m, 0.5) for m in months]
    got = {}
    for r in turning.turning_points(spark.createDataFrame(rows, "series string, month date, value double")).orderBy("series", "from_month").collect():
        got.setdefault(r.series, []).append((r.from_month, r.to_month, pytest.approx(r.slope, abs=1e-9)))
    assert got == {"bend": [(months[0], months[10], 1.0), (months[11], months[23], -1.0)], "short": [(months[0], months[3], 1.0)],
                   "one": [(months[2], months[2], 0.0)], "level": [(months[0], months[23], 0.0)]}
