"""Month arithmetic on first-of-month ``date`` values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_month(value) -> date:
    """Normalise ``'2020-02'``, ``'202002'``, ``date`` or ``(y, m)`` to a first-of-month date."""
    if isinstance(value, date):
        return value.replace(day=1)
    if isinstance(value, tuple):
        return date(int(value[0]), int(value[1]), 1)
    text = str(value).strip().replace("-", "")
    return date(int(text[:4]), int(text[4:6]), 1)


def add_months(value: date, n: int) -> date:
    index = value.year * 12 + value.month - 1 + n
    return date(index // 12, index % 12 + 1, 1)


def months_apart(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def month_start(col: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "MM")


def month_from_key(col: str | Column) -> Column:
    """First-of-month date from ``yyyymm`` text or integer; bad keys give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.trim(c.cast("string")), "yyyyMM")


def month_key(col: str | Column) -> Column:
    """``yyyyMM`` text of a date."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyyMM")


def whole_months(later: str | Column, earlier: str | Column) -> Column:
    """Whole months between two first-of-month dates, as int."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def month_spine(start: Column, end: Column) -> Column:
    """Array of every first-of-month from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
