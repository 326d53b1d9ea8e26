"""Rising and falling delinquency per segment, over windows of several lengths.

The slopes are fitted to monthly rates, a few hundred rows per segment. The windows
are ranges of months, so a missing month makes its windows NULL instead of stretching them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwatch.operators.vintage import DELINQUENCY_RATES_BY_SEGMENT_SQL

#: Months in a window, and the 95th percentile of Student's t with two degrees of freedom fewer.
WINDOWS = {3: 6.313752, 6: 2.131847, 12: 1.812461}


def delinquency_trends(rates: DataFrame, by: Sequence[str] = ("area_code",),
                       windows: Mapping[int, float] = WINDOWS) -> DataFrame:
    """Least-squares slope of ``dq_rate_n`` with a 90% interval and its direction, per month and window."""
    y, x = F.col("dq_rate_n"), F.col("_x")
    fits = []
    for months, t_value in windows.items():
        frame = Window.partitionBy(*by).orderBy("_x").rangeBetween(1 - months, 0)
        level = F.min(y).over(frame) == F.max(y).over(frame)
        fitted = lambda value: F.when(F.count(y).over(frame) == months, F.when(level, 0.0).otherwise(value.over(frame)))
        fits.append(F.struct(F.lit(months).alias("window"), F.lit(t_value).alias("t"), F.lit((months ** 3 - months) / 12).alias("sxx"),
                             fitted(F.regr_slope(y, x)).alias("slope"), fitted(F.regr_syy(y, x)).alias("syy")))
    numbered = rates.withColumn("_x", F.year("month") * 12 + F.month("month"))
    rows = numbered.select(*by, "month", F.array(*fits).alias("fits")).select(*by, "month", F.inline("fits"))
    slope = F.col("slope")
    left = F.when(slope.isNotNull(), F.greatest(F.col("syy") - slope * slope * F.col("sxx"), F.lit(0.0)))
    reach = F.col("t") * F.sqrt(left / (F.col("window") - 2) / F.col("sxx"))
    out = rows.select(*by, "month", "window", "slope", (slope - reach).alias("slw"), (slope + reach).alias("sup"))
    return out.withColumn("updn", F.when((F.col("sup") * F.col("slw") < 0) | (slope == 0), "flat")
                          .when(slope > 0, "up").when(slope < 0, "dn"))


AREA_DELINQUENCY_TRENDS_SQL = f"""
WITH rates AS ({DELINQUENCY_RATES_BY_SEGMENT_SQL}),
windows(w, t) AS (VALUES (3, 6.313752::DOUBLE), (6, 2.131847::DOUBLE), (12, 1.812461::DOUBLE)),
fits AS (
  SELECT r.area_code, r.month, w, t, (w * w * w - w) / 12.0::DOUBLE AS sxx,
         CASE WHEN count(p.dq_rate_n) < w THEN NULL WHEN min(p.dq_rate_n) = max(p.dq_rate_n) THEN 0
              ELSE regr_slope(p.dq_rate_n, date_diff('month', DATE '2000-01-01', p.month)) END AS slope,
         CASE WHEN min(p.dq_rate_n) = max(p.dq_rate_n) THEN 0 ELSE var_pop(p.dq_rate_n) * w END AS syy
  FROM rates r CROSS JOIN windows JOIN rates p
    ON p.area_code = r.area_code AND date_diff('month', p.month, r.month) BETWEEN 0 AND w - 1
  GROUP BY r.area_code, r.month, w, t),
bounds AS (
  SELECT *, t * sqrt(CASE WHEN syy > slope * slope * sxx THEN syy - slope * slope * sxx ELSE 0 END / (w - 2) / sxx) AS reach
  FROM fits)
SELECT area_code, month, w AS "window", slope, slope - reach AS slw, slope + reach AS sup,
       CASE WHEN (slope + reach) * (slope - reach) < 0 OR slope = 0 THEN 'flat'
            WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'dn' END AS updn
FROM bounds
"""
