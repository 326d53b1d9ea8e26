"""Macro-indicator and housing-index series.

Both feeds are small and fixed in size. Values arrive as text: they are
parsed *before* duplicates are resolved, so ``"10.2"`` beats ``"9.5"``, and a
value that does not parse counts as a gap that the forward fill covers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import month_from_key, month_spine
from loanwatch.functions.numeric import parse_number
from loanwatch.functions.windows import forward_fill

# Indicator codes of the feed and the series they become.
MACRO_CODES = {"FMB": "exp_inflation", "MO3AC": "card_dq", "I16E": "leading_index"}
HOUSING_START = date(1986, 1, 1)
HOUSING_FROM = date(2005, 1, 1)


def macro_indicator_series(indicators: DataFrame, as_of: date,
                           codes: dict[str, str] | None = None) -> DataFrame:
    """One row per month from the first month any code appears to ``as_of``, gaps filled forward."""
    codes = codes or MACRO_CODES
    picked = (indicators.where(F.col("item_code1").isin(*codes))
              .select(month_from_key("time").alias("month"), "item_code1",
                      parse_number(F.col("data_value")).alias("value")))
    wide = picked.groupBy("month").pivot("item_code1", list(codes)).agg(F.max("value"))
    first = picked.agg(F.min("month").alias("lo"))
    spine = first.select(F.explode(month_spine(F.col("lo"), F.lit(as_of))).alias("month"))
    aligned = spine.join(wide, "month", "left")
    return aligned.select("month", *[forward_fill(code).alias(name) for code, name in codes.items()])


def housing_series(housing: DataFrame, start: date = HOUSING_START,
                   keep_from: date = HOUSING_FROM) -> DataFrame:
    """Date line *i* as ``start`` plus *i* - 1 months; unparseable lines give NULL."""
    dated = housing.select(F.add_months(F.lit(start), F.col("line_no") - 1).alias("month"),
                           parse_number(F.col("line")).alias("housing_index"))
    return dated.where(F.col("month") >= F.lit(keep_from))


MACRO_INDICATOR_SERIES_SQL = """
WITH v AS (
  SELECT strptime(time, '%Y%m')::DATE AS month, item_code1,
         TRY_CAST(trim(data_value) AS DOUBLE) AS value
  FROM indicators WHERE item_code1 IN ('FMB', 'MO3AC', 'I16E')),
w AS (SELECT month, max(value) FILTER (WHERE item_code1 = 'FMB') AS fmb,
             max(value) FILTER (WHERE item_code1 = 'MO3AC') AS mo3ac,
             max(value) FILTER (WHERE item_code1 = 'I16E') AS i16e
      FROM v GROUP BY month),
spine AS (SELECT unnest(generate_series((SELECT min(month) FROM v), DATE '2020-02-01',
                                        INTERVAL 1 MONTH))::DATE AS month)
SELECT s.month,
       last_value(w.fmb IGNORE NULLS) OVER (ORDER BY s.month) AS exp_inflation,
       last_value(w.mo3ac IGNORE NULLS) OVER (ORDER BY s.month) AS card_dq,
       last_value(w.i16e IGNORE NULLS) OVER (ORDER BY s.month) AS leading_index
FROM spine s LEFT JOIN w ON s.month = w.month
"""

HOUSING_SERIES_SQL = """
SELECT (DATE '1986-01-01' + (line_no - 1) * INTERVAL 1 MONTH)::DATE AS month,
       TRY_CAST(trim(line) AS DOUBLE) AS housing_index
FROM housing
WHERE DATE '1986-01-01' + (line_no - 1) * INTERVAL 1 MONTH >= DATE '2005-01-01'
"""
