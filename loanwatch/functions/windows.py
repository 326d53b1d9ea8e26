"""Row-frame window expressions over monthly series.

Every series is keyed by ``(*by, month)`` and ordered by month. The frames
count rows, so callers first place the series on a gap-free month spine; a
missing month then shows as NULL instead of silently shifting a lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from loanwatch.functions.numeric import ratio


def by_month(by: Sequence[str] = ()) -> WindowSpec:
    spec = Window.partitionBy(*by) if by else Window.partitionBy()
    return spec.orderBy("month")


def moving_average(col: str | Column, k: int, by: Sequence[str] = ()) -> Column:
    """Mean of the row and the ``k - 1`` rows before it, NULL unless all ``k`` exist."""
    c = F.col(col) if isinstance(col, str) else col
    frame = by_month(by).rowsBetween(1 - k, 0)
    return F.when(F.count(c).over(frame) == k, F.avg(c).over(frame))


def trend_ratio(col: str | Column, short: int, long: int, by: Sequence[str] = ()) -> Column:
    """``MA_short / MA_long``; NULL when either is NULL or the divisor is 0."""
    return ratio(moving_average(col, short, by), moving_average(col, long, by))


def forward_fill(col: str, by: Sequence[str] = ()) -> Column:
    """Latest earlier non-NULL value; leading gaps stay NULL."""
    frame = by_month(by).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(col), ignorenulls=True).over(frame)


def lag(col: str, k: int, by: Sequence[str] = ()) -> Column:
    return F.lag(F.col(col), k).over(by_month(by))
