"""Null-safe arithmetic and text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are reported in units of 10^8 won.
AMOUNT_UNIT = 100000000.0


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL for a zero or NULL divisor, never NaN."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def in_units(amount: Column) -> Column:
    """Integer won to double units of 10^8; the cast comes before the division."""
    return amount.cast("double") / F.lit(AMOUNT_UNIT)


def parse_number(text: Column) -> Column:
    """Decimal number from text with surrounding white space; anything else is NULL.

    Spellings that only programs use, such as ``NaN``, ``12d`` or ``0x1p3``, are also NULL.
    """
    number = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    value = number.try_cast("double")
    return F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
                  & (F.abs(value) < F.lit(float("inf"))), value)

