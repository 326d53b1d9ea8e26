"""Named jobs and reports, each a function of ``(spark, warehouse_dir)``.

Every function reads the input tables under ``warehouse_dir`` (one Parquet
table per input, see ``loanwatch.schemas``) and returns a DataFrame. Jobs
whose purpose includes storing a stage run through a ``MonthlyRun`` in a
fresh workspace below ``spark.checkpoint.dir`` and return the stored table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.operators import apc
from loanwatch.operators import bureau as bu
from loanwatch.operators import forecast as fc
from loanwatch.operators import history as hi
from loanwatch.operators import monitoring as mon
from loanwatch.operators import paths
from loanwatch.operators import risk
from loanwatch.operators import rollrates as rr
from loanwatch.operators import screening
from loanwatch.operators import snapshots as sn
from loanwatch.operators import trends
from loanwatch.operators import turning
from loanwatch.operators import vintage as vc
from loanwatch.plans import closes
from loanwatch.plans import segments as seg
from loanwatch.plans.monthly import DEFAULT_AS_OF, MODEL_NAME, ForecastRun, MonthlyRun
from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import InputTables, inputs_version
from loanwatch.sources.versions import RunState

SEGMENT = ("area_code",)


def _run(spark: SparkSession, warehouse_dir: str, label: str, as_of: date, keep_clean: bool = False) -> MonthlyRun:
    """A run of its own; ``keep_clean`` where the report reads the cleaned snapshots more than once."""
    return MonthlyRun(_until(spark, warehouse_dir, as_of), Workspace.fresh(spark, label), as_of, keep_clean=keep_clean)


def _tables(spark: SparkSession, warehouse_dir: str) -> InputTables:
    return InputTables(spark, warehouse_dir)


def _until(spark: SparkSession, warehouse_dir: str, as_of: date) -> InputTables:
    """The input tables without loan months after ``as_of``."""
    loans = _tables(spark, warehouse_dir).loan_snapshots.where(F.col("month") <= F.lit(as_of))
    return InputTables(spark, warehouse_dir, {"loan_snapshots": loans})


def _clean(spark, warehouse_dir) -> DataFrame:
    return sn.clean_loan_snapshots(_tables(spark, warehouse_dir).loan_snapshots)


# -- snapshots and vintage cube ----------------------------------------------------

def clean_loan_snapshots(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _clean(spark, warehouse_dir)


def quarantine_snapshot_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return MonthlyRun(_tables(spark, warehouse_dir), Workspace.fresh(spark, "quarantine")).quarantine()


def extract_vintage_cube(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "vintage", as_of).vintage_cube()


def delinquency_rates(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "rates", as_of).delinquency_rates()


def delinquency_buckets(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return rr.delinquency_buckets(_clean(spark, warehouse_dir), as_of)


def roll_rates(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "rolls", as_of).roll_rates()


def vintage_cube_by_segment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return vc.vintage_cube(vc.vintage_scope(_clean(spark, warehouse_dir)), SEGMENT)


def delinquency_rates_by_segment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return vc.delinquency_rates(vintage_cube_by_segment(spark, warehouse_dir), SEGMENT)


def area_delinquency_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.delinquency_trends(delinquency_rates_by_segment(spark, warehouse_dir), SEGMENT)


def roll_rates_by_segment(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    buckets = rr.delinquency_buckets(_clean(spark, warehouse_dir), as_of, by=SEGMENT)
    return rr.roll_rates(buckets, SEGMENT)


def loan_state_transitions(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return paths.loan_state_transitions(_tables(spark, warehouse_dir).loan_snapshots, as_of)


def vintage_delinquency_curves(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return paths.vintage_delinquency_curves(_tables(spark, warehouse_dir).loan_snapshots, as_of)


# -- bureau, exposure and history ----------------------------------------------------

def bureau_latest_state(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return bu.bureau_latest_state(_tables(spark, warehouse_dir).bureau, as_of)


def _enriched(spark, warehouse_dir, as_of) -> DataFrame:
    t = _tables(spark, warehouse_dir)
    return bu.loan_risk_enrichment(sn.clean_loan_snapshots(t.loan_snapshots),
                                   bu.bureau_latest_state(t.bureau, as_of),
                                   t.applications, t.credit_info, as_of)


def loan_risk_enrichment(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _enriched(spark, warehouse_dir, as_of)


def risk_exposure(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return bu.risk_exposure(_enriched(spark, warehouse_dir, as_of))


def new_batch_months(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return hi.new_batch_months(risk_exposure(spark, warehouse_dir, as_of),
                               _tables(spark, warehouse_dir).exposure_history)


def refresh_exposure_history(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "exposure", as_of).close_month()


def risk_shares(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "shares", as_of).risk_shares()


def risk_shares_by_segment(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return bu.risk_shares_from_loans(_enriched(spark, warehouse_dir, as_of), SEGMENT)


def duplicate_new_business_receipts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return bu.duplicate_new_business_receipts(_tables(spark, warehouse_dir).applications,
                                              _clean(spark, warehouse_dir))


def history_vs_batch_differences(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return hi.history_vs_batch_differences(risk_exposure(spark, warehouse_dir, as_of),
                                           _tables(spark, warehouse_dir).exposure_history)


def portfolio_monitoring_report(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "report", as_of, keep_clean=True).monitoring_report()


def risk_flag_outcomes(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, warehouse_dir)
    return risk.risk_flag_outcomes(t.loan_snapshots, t.bureau, t.applications, t.credit_info, as_of)


def carry_bureau_state_forward(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF, max_age: int = 2) -> DataFrame:
    return risk.carry_bureau_state_forward(_clean(spark, warehouse_dir), _tables(spark, warehouse_dir).bureau, as_of, max_age)


def distinct_borrowers_by_risk_group(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF,
                                     spans: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Store one summary per month and risk group and answer the spans, by default all that end at ``as_of``, from them."""
    summaries = Workspace.fresh(spark, "borrowers").write(risk.borrower_summaries(_enriched(spark, warehouse_dir, as_of)), "summaries")
    return risk.distinct_borrowers(summaries, spans or [(m, as_of) for m in vc.as_of_range(bu.FIRST_BUREAU_MONTH, as_of)])


# -- external series -----------------------------------------------------------------

def macro_indicator_series(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "macro", as_of).macro_series()


def housing_series(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, warehouse_dir, "housing", as_of).housing_series()


# -- approximate statistics ----------------------------------------------------------

def approx_distinct_borrowers_by_month(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return mon.approx_distinct_borrowers_by_month(_clean(spark, warehouse_dir))


def approx_balance_quantiles_by_cohort(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return mon.approx_balance_quantiles_by_cohort(_clean(spark, warehouse_dir), as_of)


# -- age-period-cohort model ---------------------------------------------------------

def _shared(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> ForecastRun:
    """The session's run for these inputs as they are now: finished stages and the trained model are reused."""
    key = hashlib.sha1(f"{warehouse_dir}|{as_of}|{inputs_version(spark, warehouse_dir)}".encode()).hexdigest()[:12]
    return ForecastRun(_until(spark, warehouse_dir, as_of), Workspace.shared(spark, key), as_of, reuse=True)


def apc_cells(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_cells()


def period_cohort_calendars(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return apc.period_cohort_calendars(_shared(spark, warehouse_dir, as_of).vintage_cube())


def apc_period_effects(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_period()


def apc_cohort_effects(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_cohort()


def apc_age_effects(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_age()


def apc_period_with_drift(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_period_with_drift()


def delinquency_turning_points(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Stretches of the portfolio's period effect (``ALL``) and of each sales area's delinquency rate."""
    rates = delinquency_rates_by_segment(spark, warehouse_dir).select(
        F.col("area_code").alias("series"), "month", F.col("dq_rate_n").alias("value"))
    try:
        effect = _shared(spark, warehouse_dir, as_of).apc_period()
    except apc.NoReferencePeriod:
        return turning.turning_points(rates)
    return turning.turning_points(rates.unionByName(effect.select(F.lit("ALL").alias("series"), "month", F.col("prr").alias("value"))))


def apc_fit_summary(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_summary()


def apc_fitted_cells(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_fitted_cells()


def fit_apc_effects(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).apc_effects()


def apc_clustered_intervals(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The effects of ``fit_apc_effects`` with intervals that allow for the same loan counting every month."""
    run = _shared(spark, warehouse_dir, as_of)
    return run.apc_fit().clustered(vc.vintage_scope(run.clean_snapshots())).effects()


def apc_by_segment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    cells = apc.apc_cells(vintage_cube_by_segment(spark, warehouse_dir), SEGMENT)
    return apc.apc_by_segment(cells, SEGMENT)


# -- features and forecast -----------------------------------------------------------

def aligned_monthly_series(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).aligned_series()


def smoothed_features(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).smoothed()


def lag_matrix(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).lagged()


def trend_slopes(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).trend()


def trend_labels(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).labels().select("month", "deter", "updn", "updn1", "target")


def stale_feature_report(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).stale()


def model_frame(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).model_frame()


def holdout_split(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).split()


def forest_cv_tuning(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).cv_results()


def refit_forecast_model(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).refit()


def holdout_metrics(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).metrics()


def score_forecast(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).scored()


def forecast_long_form(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_long_form(score_forecast(spark, warehouse_dir, as_of))


def forecast_alerts(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).alerts()


def latest_forecast(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return fc.latest_forecast(forecast_alerts(spark, warehouse_dir, as_of))


def monthly_forecast_run(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return _shared(spark, warehouse_dir, as_of).forecast_archive()


def forecast_candidate_screen(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Correlations of all series with the period effect, to choose predictors by."""
    run = _shared(spark, warehouse_dir, as_of)
    return screening.forecast_candidates(run.tables.indicators, run.training_series(), as_of)


# -- many segments, restarts and backfills ---------------------------------------------

def trend_labels_by_segment(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return seg.trend_labels_by_segment(_shared(spark, warehouse_dir, as_of))


def pooled_segment_forecast(spark: SparkSession, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return seg.pooled_segment_forecast(_shared(spark, warehouse_dir, as_of))


def resume_monthly_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """A monthly run stopped after its first stages, then restarted in the same workspace.

    The restarted run reads the finished stages back and builds only the rest;
    its archive rows equal those of an uninterrupted run.
    """
    tables, ws = InputTables(spark, warehouse_dir), Workspace.fresh(spark, "resume")
    stopped = ForecastRun(tables, ws)
    stopped.state.save_model(_shared(spark, warehouse_dir).model(), MODEL_NAME)
    stopped.delinquency_rates()
    stopped.roll_rates()
    stopped.risk_shares()
    return ForecastRun(tables, ws, reuse=True).forecast_archive()


BACKFILL_MONTHS = (date(2019, 12, 1), date(2020, 1, 1), date(2020, 2, 1))


def backfill_forecast_archive(spark: SparkSession, warehouse_dir: str, as_of_months: Sequence[date] = BACKFILL_MONTHS) -> DataFrame:
    ws = Workspace.fresh(spark, "backfill")
    return closes.backfill_forecast_archive(_tables(spark, warehouse_dir), ws, as_of_months, RunState(spark, ws.path("state")))


#: The closes whose six months ahead are all known by the default month.
BACKTEST_MONTHS = tuple(vc.as_of_range(date(2018, 9, 1), date(2019, 8, 1)))


def forecast_backtest(spark: SparkSession, warehouse_dir: str, as_of_months: Sequence[date] = BACKTEST_MONTHS) -> DataFrame:
    """Forecasts as past closes would have made them, beside what was found later."""
    return closes.forecast_backtest(_tables(spark, warehouse_dir), Workspace.fresh(spark, "backtest"), as_of_months,
                                    smoothed_features(spark, warehouse_dir))


def vintage_cube_multi_asof(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    months = vc.as_of_range(date(2019, 3, 1), DEFAULT_AS_OF)
    return vc.delinquency_rates_as_seen(_tables(spark, warehouse_dir).loan_snapshots, months)
