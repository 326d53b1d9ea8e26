from datetime import date

import pytest
from pyspark.sql import functions as F

from loanwatch.functions.windows import moving_average, trend_ratio
from loanwatch.operators import features as fe
from loanwatch.operators import forecast as fc


def _series(spark, values, name="x"):
    rows = [(date(2019 + i // 12, i % 12 + 1, 1), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"month date, {name} double")


def test_moving_average_needs_full_window(spark):
    df = _series(spark, [1, 2, 3, None, 5])
    got = [r.m for r in df.select("month", moving_average("x", 3).alias("m")).orderBy("month").collect()]
    assert got == [None, None, 2.0, None, None]


def test_trend_ratios(spark):
    df = _series(spark, range(1, 13))
    rows = df.select("month", trend_ratio("x", 3, 6).alias("s"), trend_ratio("x", 6, 12).alias("l")
                     ).orderBy("month").collect()
    assert rows[5].s == pytest.approx(5 / 3.5) and rows[4].s is None
    assert rows[11].l == pytest.approx(9.5 / 6.5) and rows[10].l is None


@pytest.mark.parametrize("values, slope, slw, sup, updn, updn1", [
    ([1.0, 1.1, 1.3, 1.2, 1.5, 1.6], 0.117143, 0.074361, 0.159925, "up", 1.0),
    ([1.6, 1.5, 1.2, 1.3, 1.1, 1.0], -0.117143, -0.159925, -0.074361, "dn", -1.0),
    ([1.0, 1.3, 0.9, 1.2, 1.0, 1.2], 0.011429, -0.075994, 0.098851, "flat", 0.5),
    ([1.2, 1.0, 1.2, 0.9, 1.3, 1.0], -0.011429, -0.098851, 0.075994, "flat", -0.5),
    ([1.1] * 6, 0.0, 0.0, 0.0, "flat", 0.0),
])
def test_trend_golden(spark, values, slope, slw, sup, updn, updn1):
    df = _series(spark, values, "prr3")
    slopes = fe.trend_slopes(df).orderBy("month").collect()
    assert all(r.slope is None for r in slopes[:5])
    last = slopes[-1]
    assert (last.slope, last.slw, last.sup) == pytest.approx((slope, slw, sup), abs=1e-6)
    label = fe.trend_labels(fe.trend_slopes(df)).orderBy("month").collect()[-1]
    assert label.updn == updn and label.updn1 == pytest.approx(updn1)
    assert label.target == (1 if updn == "up" else -1)


def test_lags_read_only_six_months_back(spark):
    rows = [(date(2018 + i // 12, i % 12 + 1, 1), float(i)) for i in range(24)]
    df = spark.createDataFrame(rows, "month date, v double")
    smooth = df.select("month", F.col("v").alias("prr3"), *[F.col("v").alias(f) for f in fe.LAGGED])
    lagged = fe.lag_matrix(smooth).orderBy("month").collect()
    for i, r in enumerate(lagged):
        for k in fe.LAGS:
            assert r[f"vi7_lag{k}"] == (None if i < k else float(i - k))


def test_alert_levels_and_rounding(spark):
    scored = spark.createDataFrame([(date(2020, m, 1), v, 1.0) for m, v in
                                    enumerate([1.139, 1.14, 1.73, 2.25, None, 1.14251], start=1)],
                                   "month date, actual double, pred double")
    alerts = fc.forecast_alerts(fc.forecast_long_form(scored))
    got = [(r.val, r.level) for r in alerts.where("key = 'actual'").orderBy("month").collect()]
    assert got == [(113.9, 0), (114.0, 1), (173.0, 2), (225.0, 3), (None, None), (114.3, 1)]
    latest = {r.key: r.month for r in fc.latest_forecast(alerts).collect()}
    assert latest == {"pred": date(2020, 6, 1), "actual": date(2020, 6, 1)}
