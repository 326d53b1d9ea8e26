import os
import tempfile
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanwatch.operators import features as fe
from loanwatch.operators import forecast as fc
from loanwatch.operators.vintage import as_of_range
from loanwatch.plans.monthly import ForecastRun
from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import InputTables

PRED = [f"x{i}_lag6" for i in range(4)]


def _frame(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        xs = rng.normal(size=len(PRED))
        y = 1.0 + 0.3 * xs[0] + 0.05 * rng.normal()
        rows.append((date(2010 + i // 12, i % 12 + 1, 1), float(y), 1, *[float(x) for x in xs]))
    schema = "month date, prr3 double, target int, " + ", ".join(f"{c} double" for c in PRED)
    return spark.createDataFrame(rows, schema)


def test_split_folds_and_planted_signal(spark):
    frame = _frame(spark)
    split = fc.holdout_split(frame)
    holdout = [r.month for r in split.where("split = 'holdout'").collect()]
    assert len(holdout) == 12 and min(holdout) == date(2014, 1, 1)
    train = frame.join(split.where("split = 'train'"), "month", "left_semi")
    a = {r.month: r.fold for r in fc.with_folds(train).collect()}
    b = {r.month: r.fold for r in fc.with_folds(train.repartition(3)).collect()}
    assert a == b and set(a.values()) == set(range(5))
    cv, grid = fc.forest_cv(train, PRED, num_trees=20)
    assert grid == [2, 4] and all(np.isfinite(m) and m > 0 for m in cv.avgMetrics)
    table = fc.cv_table(spark, grid, list(cv.avgMetrics)).collect()
    assert sum(r.chosen for r in table) == 1
    held = frame.join(split.where("split = 'holdout'"), "month", "left_semi")
    pred = fc.score(held, cv.bestModel)
    (m,) = fc.holdout_metrics(pred, train).collect()
    assert m.n == 12 and m.rmse < m.baseline_rmse
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cv.bestModel.write().save(os.path.join(folder, "forest"))
    loaded = PipelineModel.load(os.path.join(folder, "forest"))
    again = fc.score(held, loaded).select("month", F.col("pred").alias("p2"))
    assert all(abs(r.pred - r.p2) < 1e-12 for r in pred.join(again, "month").collect())


def test_scoring_names_missing_predictors(spark):
    frame = _frame(spark, 30)
    cv, _ = fc.forest_cv(frame, PRED, num_trees=5)
    try:
        fc.score(frame.drop("x3_lag6"), cv.bestModel)
    except ValueError as err:
        assert "x3_lag6" in str(err)
    else:
        raise AssertionError("scoring a frame without a predictor must fail")


def test_too_few_training_months_fail_with_both_counts():
    fc.check_months(5, 12)
    with pytest.raises(ValueError, match="has 2 besides 12 holdout months"):
        fc.check_months(2, 12)


def test_revised_value_missing_from_the_feed(spark, monkeypatch):
    """The forest is trained on series with revised housing values, and scores series where one is still missing."""
    monkeypatch.setattr(fc, "forest_cv", partial(fc.forest_cv, num_trees=5))
    as_of, rng = date(2010, 12, 1), np.random.default_rng(5)
    months = as_of_range(date(2005, 1, 1), as_of)
    values = [(m, *map(float, rng.uniform(1, 2, len(fe.ALIGNED_COLUMNS) - 1))) for m in months]
    ahead = [(m, *[None] * (len(fe.ALIGNED_COLUMNS) - 1)) for m in as_of_range(date(2011, 1, 1), date(2011, 6, 1))]
    revised = spark.createDataFrame(values + ahead, "month date, " + ", ".join(f"{c} double" for c in fe.ALIGNED_COLUMNS[1:]))
    ws = Workspace.fresh(spark, "revised")
    ws.write(revised, "training_series")
    ws.write(revised.withColumn("housing_index", F.when(F.col("month") != date(2010, 8, 1), F.col("housing_index"))), "aligned_series")
    ws.write(spark.range(1), "vintage_cube")
    run = ForecastRun(InputTables(spark, ws.root), ws, as_of, reuse=True)
    assert {r.as_of for r in run.forecasts().collect()} == {as_of}
    scored = run.scored()
    frame_months = run.model_frame().count()
    assert frame_months > 12 and fc.forecast_long_form(scored).count() == 2 * frame_months
    assert run.alerts().where("key = 'pred' and level is null").isEmpty()
    assert run.forecast_archive().count() == 2 * frame_months
    assert {r.month for r in fc.latest_forecast(run.alerts()).collect()} == {as_of, date(2011, 6, 1)}
    resumed = ForecastRun(run.tables, ws, as_of, reuse=True)
    assert resumed.forecast_archive().count() == 2 * frame_months and "model_frame" not in resumed.built
    assert scored.where("pred is null").isEmpty() and scored.where("actual is null").count() == 6


def test_no_training_month_is_lost_for_a_predictor_left_out(spark):
    """Housing trends are unknown at the forecast date without revised values; an older gap in them costs no month."""
    as_of, rng, names = date(2010, 12, 1), np.random.default_rng(5), fe.ALIGNED_COLUMNS[1:]
    rows = [(m, *(map(float, rng.uniform(1, 2, len(names))) if m <= as_of else [None] * len(names)))
            for m in as_of_range(date(2005, 1, 1), date(2011, 6, 1))]
    known = spark.createDataFrame(rows, "month date, " + ", ".join(f"{c} double" for c in names))

    def without(month):
        return known.withColumn("housing_index", F.when(F.col("month") != month, F.col("housing_index")))

    ws = Workspace.fresh(spark, "gaps")
    ws.write(without(date(2008, 6, 1)), "training_series")
    ws.write(without(date(2010, 8, 1)), "aligned_series")
    run = ForecastRun(InputTables(spark, ws.root), ws, as_of, reuse=True)
    months = [r.month for r in run.training_frame().orderBy("month").collect()]
    assert months == as_of_range(date(2008, 1, 1), date(2011, 6, 1))
    assert fc.predictors_of(run.training_frame()) == fc.predictors_of(run.model_frame())
