"""Forecast features of the period effect.

All inputs are monthly series: a few hundred rows per segment. They are
aligned on one gap-free month spine that reaches six months past ``as_of``
(the forecast horizon), so every row-frame window below counts calendar
months. Windows over the same ``(*by, month)`` ordering share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import add_months, month_spine
from loanwatch.functions.windows import by_month, moving_average, trend_ratio

HORIZON = 6
LAGS = (6, 7, 8, 9)
MODEL_FROM = date(2008, 1, 1)
# 95th percentile of Student's t with 4 degrees of freedom: the 90% two-sided
# interval of a slope fitted to six points.
T_90_4DF = 2.131846786326649
TREND_ROWS = 6

ALIGNED_COLUMNS = ["month", "exp_inflation", "card_dq", "leading_index", "housing_index", "prr",
                   "subprime_share", "multi_debt_share", "low_credit_share", "latent_default_share",
                   "roll1", "roll2", "roll3", "roll4", "dq_rate_n", "dq_rate_bal"]
LAGGED = ["xii28", "xii31", "vi7", "vi8", "vi14", "vi19", "via4", "ma3_2", "ma3_4", "ma6_4", "ma6_5"]
SMOOTHED_COLUMNS = ["month", "prr3", *LAGGED, "ma3_3"]
# The leading-index families are computed and lagged but left out of the forest.
NOT_PREDICTORS = ("vi14", "ma3_2")
LAG_COLUMNS = [f"{f}_lag{k}" for f in LAGGED for k in LAGS]
PREDICTORS = [f"{f}_lag{k}" for f in LAGGED if f not in NOT_PREDICTORS for k in LAGS]


def aligned_monthly_series(macro: DataFrame, housing: DataFrame, period: DataFrame,
                           shares: DataFrame, rolls: DataFrame, rates: DataFrame,
                           as_of: date, horizon: int = HORIZON) -> DataFrame:
    """Every series on the spine from the first macro month to ``as_of`` + ``horizon``; no fill."""
    end = add_months(as_of, horizon)
    spine = macro.agg(F.min("month").alias("lo")).select(
        F.explode(month_spine(F.col("lo"), F.lit(end))).alias("month"))
    sources = [
        macro.select("month", "exp_inflation", "card_dq", "leading_index"),
        housing.select("month", "housing_index"),
        period.select("month", "prr"),
        shares.select("month", "subprime_share", "multi_debt_share", "low_credit_share",
                      "latent_default_share"),
        rolls.select("month", "roll1", "roll2", "roll3", "roll4"),
        rates.select("month", "dq_rate_n", "dq_rate_bal"),
    ]
    out = spine
    for src in sources:
        out = out.join(F.broadcast(src), "month", "left")
    return out.select(*ALIGNED_COLUMNS)


def smoothed_features(aligned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Moving averages and trend ratios of the aligned series."""
    first = aligned.select(
        *by, "month",
        moving_average("prr", 3, by).alias("prr3"),
        trend_ratio("housing_index", 6, 12, by).alias("xii28"),
        trend_ratio("exp_inflation", 6, 12, by).alias("xii31"),
        trend_ratio("roll1", 3, 6, by).alias("vi7"),
        trend_ratio("roll2", 3, 6, by).alias("vi8"),
        trend_ratio("leading_index", 3, 6, by).alias("vi14"),
        trend_ratio("multi_debt_share", 3, 6, by).alias("via4"),
        moving_average("leading_index", 3, by).alias("ma3_2"),
        moving_average("multi_debt_share", 3, by).alias("ma3_3"),
        moving_average("card_dq", 3, by).alias("ma3_4"),
        moving_average("card_dq", 6, by).alias("ma6_4"),
        moving_average("roll1", 6, by).alias("ma6_5"))
    second = first.withColumn("vi19", trend_ratio("ma3_4", 3, 6, by))
    return second.select(*by, *SMOOTHED_COLUMNS)


def lag_matrix(smoothed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each lagged feature at 6 to 9 spine months earlier: only values known six months before."""
    w = by_month(by)
    lags = [F.lag(f, k).over(w).alias(f"{f}_lag{k}") for f in LAGGED for k in LAGS]
    return smoothed.select(*by, "month", "prr3", *LAGGED, *lags)


def trend_slopes(smoothed: DataFrame, by: Sequence[str] = (), t_value: float = T_90_4DF,
                 rows: int = TREND_ROWS) -> DataFrame:
    """Rolling least-squares slope of ``prr3`` over its last six non-NULL rows, with a 90% interval."""
    labelled = smoothed.where(F.col("prr3").isNotNull()).select(*by, "month", "prr3")
    x = F.row_number().over(by_month(by)).cast("double")
    ranked = labelled.withColumn("_x", x)
    frame = by_month(by).rowsBetween(1 - rows, 0)
    y, xc = F.col("prr3"), F.col("_x")
    full = F.count(y).over(frame) == rows
    stats = ranked.select(
        *by, "month", "prr3",
        F.when(full, F.regr_slope(y, xc).over(frame)).alias("slope"),
        F.regr_sxx(y, xc).over(frame).alias("_sxx"),
        F.regr_syy(y, xc).over(frame).alias("_syy"))
    resid = F.greatest(F.col("_syy") - F.col("slope") ** 2 * F.col("_sxx"), F.lit(0.0))
    se = F.sqrt(F.try_divide(resid / F.lit(float(rows - 2)), F.col("_sxx")))
    return stats.select(*by, "month", "prr3", "slope",
                        (F.col("slope") - F.lit(t_value) * se).alias("slw"),
                        (F.col("slope") + F.lit(t_value) * se).alias("sup"))


def trend_labels(slopes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Direction of each month's trend from its slope interval."""
    slope, prod = F.col("slope"), F.col("sup") * F.col("slw")
    deter = (F.when(slope.isNull(), F.lit(None))
             .when((prod >= 0) & (slope > 0), 1)
             .when((prod >= 0) & (slope < 0), -1)
             .otherwise(0).cast("int"))
    out = slopes.select(*by, "month", deter.alias("deter"), slope)
    d = F.col("deter")
    return out.select(
        *by, "month", "deter",
        F.when(d == 1, "up").when(d == -1, "dn").when(d == 0, "flat").alias("updn"),
        F.when(d.isin(1, -1), d.cast("double")).when(d == 0, 0.5 * F.signum(slope)).alias("updn1"),
        F.when(d == 1, 1).when(d.isin(-1, 0), -1).cast("int").alias("target"))


def stale_features(lagged: DataFrame, as_of: date, horizon: int = HORIZON) -> DataFrame:
    """Candidate features that are NULL in the last spine month, one row each."""
    last = lagged.where(F.col("month") == F.lit(add_months(as_of, horizon)))
    candidates = LAGGED + LAG_COLUMNS
    flags = last.select(*[F.col(c).isNull().alias(c) for c in candidates])
    long = flags.unpivot([], candidates, "feature", "missing")
    return long.where("missing").select("feature").distinct()


def model_frame(lagged: DataFrame, labels: DataFrame, stale: list[str], as_of: date,
                start: date = MODEL_FROM, horizon: int = HORIZON) -> DataFrame:
    """Months from ``start`` to the horizon with target and every non-stale predictor present."""
    predictors = [c for c in PREDICTORS if c not in set(stale)]
    rows = lagged.where(F.col("month").between(F.lit(start), F.lit(add_months(as_of, horizon))))
    framed = rows.join(labels.select("month", "target"), "month", "left")
    framed = framed.select("month", "prr3", "target", *predictors)
    return framed.na.drop(how="any", subset=predictors) if predictors else framed
