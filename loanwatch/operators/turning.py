"""Months in which a monthly series changed course.

A series is cut into stretches, each with a least-squares line of its own, so that the squared
deviations plus a penalty for every stretch are as small as possible. Dynamic programming over
the place of the last cut finds the best of all cuts. Series are a few hundred months long and
independent, so each is one group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from loanwatch.session import ship_package_code

#: Fewest months of a stretch.
SHORTEST = 6
#: Penalty of a stretch, in noise variances times the logarithm of the series' length.
PENALTY = 3.0


def line_costs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared deviations from the line through each stretch: row its first value, column its last."""
    n = len(x)
    out = np.full((n, n), np.inf)
    for i in range(n):
        u, v = x[i:] - x[i], y[i:] - y[i]  # close to 0, so that the sums stay exact enough
        k = np.arange(1, n - i + 1)
        su, sv = np.cumsum(u), np.cumsum(v)
        suu, suv, svv = np.cumsum(u * u) - su * su / k, np.cumsum(u * v) - su * sv / k, np.cumsum(v * v) - sv * sv / k
        out[i, i:] = np.maximum(svv - np.divide(suv ** 2, suu, out=np.zeros_like(suu), where=suu > 0), 0)
    return out


def stretches(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of ``y`` over the ascending months ``x`` start.

    The noise is taken from second differences. Of cuts with practically equal costs the one with fewer
    stretches wins, then the one with earlier starts.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    noise = np.mean(np.diff(y, 2) ** 2) / 6
    each, same = penalty * noise * math.log(n), 1e-12 * float(np.sum(y ** 2))
    costs = line_costs(x.astype(float), y.astype(float))
    most = n // shortest
    best, starts = [np.where(np.arange(1, n + 1) >= shortest, costs[0], np.inf)], [[[0]] * n]
    for k in range(1, most):  # best[k][j]: k + 1 stretches up to value j
        cost, own = np.full(n, np.inf), [[0]] * n
        for j in range((k + 1) * shortest - 1, n):
            cuts = np.arange(k * shortest, j - shortest + 2)
            total = best[k - 1][cuts - 1] + costs[cuts, j]
            near = cuts[total <= total.min() + same]
            own[j] = min(starts[k - 1][c - 1] + [int(c)] for c in near)
            cost[j] = total.min()
        best.append(cost)
        starts.append(own)
    total = np.array([b[-1] + (k + 1) * each for k, b in enumerate(best)])
    return starts[int(np.flatnonzero(total <= total.min() + same)[0])][-1]


def turning_points(series: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """Stretches of every ``series`` (with ``month`` and ``value``): first and last month and slope per month.

    NULL values are left out; a series with fewer than two shortest stretches of values is one stretch.
    """
    ship_package_code()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        months, y = rows["month"].to_numpy(), rows["value"].to_numpy(float)
        x = np.array([m.year * 12 + m.month for m in months])
        found = stretches(x, y, shortest, penalty)
        out = []
        for a, b in zip(found, [*found[1:], len(y)]):
            u = x[a:b] - x[a:b].mean()
            out.append((rows["series"].iloc[0], months[a], months[b - 1], float(u @ y[a:b] / (u @ u)) if b - a > 1 else 0.0))
        return pd.DataFrame(out, columns=["series", "from_month", "to_month", "slope"])

    known = series.where("value is not null").select("series", "month", "value")
    return known.groupBy("series").applyInPandas(cut, "series string, from_month date, to_month date, slope double")
