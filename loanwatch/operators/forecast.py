"""Period-effect forest: split, tuning, refit, scoring and alert levels.

The model frame is small (one row per month and segment), but training
still runs through MLlib so that the same code serves pooled many-segment
frames: ``RandomForestRegressor`` inside a ``Pipeline``, tuned over the number
of predictors tried per split with ``CrossValidator``. Folds come from a
seeded hash of the month, so a rerun assigns every month to the same fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_MONTHS = 12
FOLDS = 5
SEED = 20200201
MTRY_CANDIDATES = (2, 19, 36)
NUM_TREES = 100
MAX_DEPTH = 8
MIN_LEAF = 2
# Alert thresholds on the percent scale of the period effect (2008-01 = 100).
ALERT_LEVELS = (114.0, 173.0, 225.0)
LABEL = "prr3"


def predictors_of(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c not in ("month", "prr3", "target", "fold", "split")
            and "_lag" in c]


def holdout_split(frame: DataFrame, n_holdout: int = HOLDOUT_MONTHS,
                  by: Sequence[str] = ()) -> DataFrame:
    """Labelled months marked ``holdout`` (latest ``n_holdout``) or ``train``."""
    labelled = frame.where(F.col(LABEL).isNotNull())
    recent = F.row_number().over((Window.partitionBy(*by) if by else Window.partitionBy())
                                 .orderBy(F.desc("month")))
    return labelled.select(*by, "month", F.when(recent <= n_holdout, "holdout").otherwise("train")
                           .alias("split"))


def check_months(training: int, holdout: int, folds: int = FOLDS) -> None:
    """Fail when the training months are too few to tune on; the holdout never stands in for them."""
    if training < folds:
        raise ValueError(f"the forest needs at least {folds} training months; the frame has {training} "
                         f"besides {holdout} holdout months")


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Deterministic, balanced folds: months ordered by a seeded hash, dealt round-robin; a month stays in one fold."""
    order = Window.partitionBy().orderBy(F.xxhash64(F.col("month"), F.lit(seed)), "month")
    return rows.withColumn("fold", ((F.dense_rank().over(order) - 1) % folds).cast("int"))


def forest(predictors: list[str], num_trees: int = NUM_TREES, seed: int = SEED,
           mtry: int | None = None) -> Pipeline:
    assembler = VectorAssembler(inputCols=predictors, outputCol="features")
    rf = RandomForestRegressor(labelCol=LABEL, featuresCol="features", predictionCol="pred",
                               numTrees=num_trees, maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_LEAF,
                               seed=seed, featureSubsetStrategy=str(mtry or MTRY_CANDIDATES[0]))
    return Pipeline(stages=[assembler, rf])


def mtry_grid(n_predictors: int, candidates: Sequence[int] = MTRY_CANDIDATES) -> list[int]:
    return sorted({min(m, n_predictors) for m in candidates})


def forest_cv(train: DataFrame, predictors: list[str], folds: int = FOLDS, seed: int = SEED,
              num_trees: int = NUM_TREES, parallelism: int = 3):
    """Cross-validated forest over ``mtry``; returns the fitted ``CrossValidatorModel`` and the grid."""
    pipe = forest(predictors, num_trees, seed)
    rf = pipe.getStages()[-1]
    grid_values = mtry_grid(len(predictors))
    grid = ParamGridBuilder().addGrid(rf.featureSubsetStrategy, [str(m) for m in grid_values]).build()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="pred", metricName="rmse")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=seed)
    model = cv.fit(with_folds(train, folds, seed).select("fold", LABEL, *predictors).cache())
    return model, grid_values


def cv_table(spark, grid_values: list[int], metrics: list[float]) -> DataFrame:
    best = min(range(len(grid_values)), key=lambda i: (metrics[i], grid_values[i]))
    rows = [(int(m), float(r), i == best) for i, (m, r) in enumerate(zip(grid_values, metrics))]
    return spark.createDataFrame(rows, "mtry int, cv_rmse double, chosen boolean")


def check_predictors(frame: DataFrame, model: PipelineModel) -> None:
    """Fail, naming them, when the frame lacks predictors the model was trained on."""
    needed = model.stages[0].getInputCols()
    missing = [c for c in needed if c not in frame.columns]
    if missing:
        raise ValueError(f"model frame lacks predictors the model needs: {', '.join(missing)}")


def score(frame: DataFrame, model: PipelineModel, by: Sequence[str] = ()) -> DataFrame:
    """Actual ``prr3`` and the model's prediction for every frame month."""
    check_predictors(frame, model)
    return model.transform(frame).select(*by, "month", F.col(LABEL).alias("actual"),
                                         F.col("pred").cast("double").alias("pred"))


def holdout_metrics(predicted: DataFrame, train: DataFrame) -> DataFrame:
    """Holdout RMSE and MAE of the forest and of the training mean.

    The period effect is fitted on all months, holdout included, so these
    errors look better than a true out-of-time forecast would.
    """
    mean = train.agg(F.avg(LABEL)).first()[0]
    err = predicted.select((F.col("pred") - F.col("actual")).alias("e"),
                           (F.lit(mean) - F.col("actual")).alias("b"))
    return err.agg(F.count(F.lit(1)).alias("n"),
                   F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"), F.avg(F.abs("e")).alias("mae"),
                   F.sqrt(F.avg(F.col("b") ** 2)).alias("baseline_rmse"),
                   F.avg(F.abs("b")).alias("baseline_mae"))


def forecast_long_form(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Actual and forecast as rows on the percent scale, rounded half to even."""
    long = scored.unpivot([*by, "month"], ["actual", "pred"], "key", "value")
    return long.select(*by, "month", "key", F.bround(F.col("value") * 100, 1).alias("val"))


def alert_level(val: F.Column, levels: Sequence[float] = ALERT_LEVELS) -> F.Column:
    """Number of thresholds at or below ``val``; NULL for NULL."""
    total = sum((F.when(val >= F.lit(t), 1).otherwise(0) for t in levels), F.lit(0))
    return F.when(val.isNotNull(), total).cast("int")


def forecast_alerts(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return long.select(*by, "month", "key", "val", alert_level(F.col("val")).alias("level"))


def _at_latest(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("month").alias("month"))
    return df.join(F.broadcast(last), "month", "left_semi")


def latest_forecast(alerts: DataFrame) -> DataFrame:
    """The forecast at the latest month and the latest actual value with a value."""
    pred = alerts.where(F.col("key") == "pred")
    actual = alerts.where((F.col("key") == "actual") & F.col("val").isNotNull())
    return _at_latest(pred).unionByName(_at_latest(actual)).select("key", "month", "val", "level")
