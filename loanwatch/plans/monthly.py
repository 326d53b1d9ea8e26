"""One monthly run: stage tables built from the inputs for one ``as_of``.

``MonthlyRun`` names every intermediate result of the monthly process and
stores it in its ``Workspace``. With ``reuse=True`` a stage that was finished
by an earlier, interrupted run of the same workspace is read back instead of
rebuilt, which is how a stopped run resumes. Runs that read the cleaned
snapshots several times store them once; single reports do not.

What the next month's run starts from (exposure history, risk shares, cube,
forecasts and the forest) is kept in a ``RunState``, whose folder the caller names.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import as_month

from loanwatch.operators import apc
from loanwatch.operators import bureau as bu
from loanwatch.operators import features as fe
from loanwatch.operators import forecast as fc
from loanwatch.operators import history as hi
from loanwatch.operators import indicators as ind
from loanwatch.operators import monitoring as mon
from loanwatch.operators import rollrates as rr
from loanwatch.operators import snapshots as sn
from loanwatch.operators import vintage as vc
from loanwatch.schemas import EXPOSURE_COLUMNS
from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import InputTables
from loanwatch.sources.versions import RunState

DEFAULT_AS_OF = date(2020, 2, 1)
MODEL_NAME = "period_forest"


class MonthlyRun:
    """Stages of the monthly process for one ``as_of`` over one set of inputs.

    Stages in ``given`` are taken as they are and not stored again.
    """

    def __init__(self, tables: InputTables, workspace: Workspace, as_of=DEFAULT_AS_OF, reuse: bool = False,
                 by: tuple[str, ...] = (), state: RunState | None = None, keep_clean: bool = True,
                 given: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.ws = workspace
        self.state = state or RunState(workspace.spark, workspace.path("state"))
        self.keep_clean = keep_clean
        self.as_of = as_month(as_of)
        self.reuse = reuse
        self.by = tuple(by)
        self.built: list[str] = []
        self._memo: dict[str, DataFrame] = dict(given or {})
        self._fits: dict = {}

    @property
    def spark(self):
        return self.tables.spark

    def stage(self, name: str, build, partition_by=None) -> DataFrame:
        """Stored stage ``name``: reused when allowed and finished, else built and written."""
        if name in self._memo:
            return self._memo[name]
        if self.reuse and self.ws.exists(name):
            df = self.ws.read(name)
        else:
            df = self.ws.write(build(), name, partition_by)
            self.built.append(name)
        self._memo[name] = df
        return df

    # -- loan snapshots ------------------------------------------------------------
    def clean_snapshots(self) -> DataFrame:
        """Deduplicated snapshots, sorted by month inside each stored file so month filters skip row groups."""
        if not self.keep_clean:
            return sn.clean_loan_snapshots(self.tables.loan_snapshots)
        return self.stage("clean_snapshots", lambda: sn.clean_loan_snapshots(
            self.tables.loan_snapshots).sortWithinPartitions("month"))

    def quarantine(self) -> DataFrame:
        return self.stage("quarantine", lambda: sn.quarantine_snapshot_rows(self.tables.loan_snapshots))

    def vintage_cube(self) -> DataFrame:
        return self.stage("vintage_cube", lambda: vc.vintage_cube(
            vc.vintage_scope(self.clean_snapshots()), self.by))

    def delinquency_rates(self) -> DataFrame:
        return self.stage("delinquency_rates", lambda: vc.delinquency_rates(self.vintage_cube(), self.by))

    def delinquency_buckets(self) -> DataFrame:
        return self.stage("delinquency_buckets", lambda: rr.delinquency_buckets(
            self.clean_snapshots(), self.as_of, by=self.by))

    def roll_rates(self) -> DataFrame:
        return self.stage("roll_rates", lambda: rr.roll_rates(self.delinquency_buckets(), self.by))

    # -- bureau and exposure -------------------------------------------------------
    def bureau_state(self) -> DataFrame:
        return self.stage("bureau_state", lambda: bu.bureau_latest_state(self.tables.bureau, self.as_of))

    def enriched_loans(self) -> DataFrame:
        return self.stage("enriched_loans", lambda: bu.loan_risk_enrichment(
            self.clean_snapshots(), self.bureau_state(), self.tables.applications, self.tables.credit_info, self.as_of))

    def exposure_batch(self) -> DataFrame:
        return self.stage("exposure_batch", lambda: bu.risk_exposure(self.enriched_loans()))

    def refreshed_history(self) -> DataFrame:
        """The stored exposure history after the months taken from this run's batch have replaced their old rows.

        The history starts as the input table. The new version is committed whole, so a run that stops
        before leaves the old one, and a resumed run does not refresh twice.
        """
        table = self.state.table("exposure_history")
        if not table.latest():
            table.write(self.tables.exposure_history.select(*EXPOSURE_COLUMNS), ["month"])
        if not (self.reuse and table.note().get("run") == self.ws.root):
            before, batch = table.latest(), self.exposure_batch()
            taken = hi.new_batch_months(batch, table.read(before)).select("month")
            added = batch.join(F.broadcast(taken), "month", "left_semi").select(*EXPOSURE_COLUMNS)
            table.write(added, ["month"], keep=True, after=before, note={"run": self.ws.root, "as_of": str(self.as_of)})
            self.built.append("refreshed_history")
        return table.read()

    def close_month(self) -> DataFrame:
        """Refresh the stored exposure history, store this run's risk shares beside it and return the history."""
        history = self.refreshed_history()
        self.state.table("risk_shares").write(
            self.risk_shares().withColumn("as_of", F.lit(self.as_of)), ["as_of"], keep=True)
        return history

    def risk_shares(self) -> DataFrame:
        return self.stage("risk_shares", lambda: bu.risk_shares(self.refreshed_history()))

    # -- external series -----------------------------------------------------------
    def macro_series(self) -> DataFrame:
        return self.stage("macro_series", lambda: ind.macro_indicator_series(
            self.tables.indicators, self.as_of))

    def housing_series(self) -> DataFrame:
        return self.stage("housing_series", lambda: ind.housing_series(self.tables.housing))

    def monitoring_report(self) -> DataFrame:
        return mon.portfolio_monitoring_report(self.delinquency_rates(), self.roll_rates(),
                                               self.risk_shares(), self.as_of)


class ForecastRun(MonthlyRun):
    """The monthly run plus the APC fit, the features and the period-effect forest."""

    # -- APC -------------------------------------------------------------------------
    def apc_cells(self) -> DataFrame:
        return self.stage("apc_cells", lambda: apc.apc_cells(self.vintage_cube()))

    def apc_fit(self) -> "apc.ApcFit":
        if "_fit" not in self._fits:
            self._fits["_fit"] = apc.ApcFit(self.apc_cells())
        return self._fits["_fit"]

    def apc_period(self) -> DataFrame:
        return self.stage("apc_period", lambda: self.apc_fit().period_effects())

    def apc_cohort(self) -> DataFrame:
        return self.stage("apc_cohort", lambda: self.apc_fit().cohort_effects())

    def apc_age(self) -> DataFrame:
        return self.stage("apc_age", lambda: self.apc_fit().age_effects())

    def apc_summary(self) -> DataFrame:
        return self.stage("apc_summary", lambda: self.apc_fit().summary())

    def apc_period_with_drift(self) -> DataFrame:
        return self.stage("apc_period_drift", lambda: self.apc_fit().period_effects("APC"))

    def apc_fitted_cells(self) -> DataFrame:
        return self.stage("apc_fitted_cells", lambda: self.apc_fit().fitted_cells())

    def apc_effects(self) -> DataFrame:
        """Store age, period and cohort tables and the fit summary; return the three as one table."""
        age, per, coh = self.apc_age(), self.apc_period(), self.apc_cohort()
        self.apc_summary()
        return apc.effects_table(age, per, coh)

    # -- features --------------------------------------------------------------------
    def aligned_series(self) -> DataFrame:
        return self.stage("aligned_series", lambda: fe.aligned_monthly_series(
            self.macro_series(), self.housing_series(), self.apc_period(), self.risk_shares(),
            self.roll_rates(), self.delinquency_rates(), self.as_of))

    def smoothed(self) -> DataFrame:
        return fe.smoothed_features(self.aligned_series())

    def lagged(self) -> DataFrame:
        return self.stage("lag_matrix", lambda: fe.lag_matrix(self.smoothed()))

    def trend(self) -> DataFrame:
        return fe.trend_slopes(self.smoothed())

    def labels(self) -> DataFrame:
        return fe.trend_labels(self.trend())

    def stale(self) -> DataFrame:
        return self.stage("stale_features", lambda: fe.stale_features(self.lagged(), self.as_of))

    def model_frame(self) -> DataFrame:
        def build():
            stale = [r.feature for r in self.stale().collect()]
            return fe.model_frame(self.lagged(), self.labels(), stale, self.as_of)
        return self.stage("model_frame", build)

    # -- forest ------------------------------------------------------------------------
    def split(self) -> DataFrame:
        return fc.holdout_split(self.model_frame())

    def training_series(self) -> DataFrame:
        """The aligned series over a longer past.

        Archived exposure of earlier years, summed over the sales areas, precedes the
        exposure history, and revised housing values replace those first published.
        """
        def build():
            archive = self.tables.exposure_archive.select(*EXPOSURE_COLUMNS)
            shares = bu.risk_shares(self.refreshed_history().unionByName(archive))
            revised = self.tables.housing_revisions.select("month", F.col("housing_index").alias("revised"))
            housing = self.housing_series().join(F.broadcast(revised), "month", "left").select(
                "month", F.coalesce("revised", "housing_index").alias("housing_index"))
            return fe.aligned_monthly_series(self.macro_series(), housing, self.apc_period(), shares,
                                             self.roll_rates(), self.delinquency_rates(), self.as_of)
        return self.stage("training_series", build)

    def training_frame(self) -> DataFrame:
        """The model frame over the longer past, which the forest is trained on.

        Its predictors are also known at the forecast date without the revised values of the longer
        past, because ``scored`` has no others. A month stays if these are complete.
        """
        def build():
            smoothed = fe.smoothed_features(self.training_series())
            lagged = fe.lag_matrix(smoothed)
            stale = [r.feature for r in fe.stale_features(lagged, self.as_of).unionByName(self.stale()).collect()]
            return fe.model_frame(lagged, fe.trend_labels(fe.trend_slopes(smoothed)), stale, self.as_of)
        return self.stage("training_frame", build)

    def refit(self) -> DataFrame:
        """Tune by cross-validation on training months, save the best forest, predict the holdout.

        Stores the tuning table, the holdout predictions and their metrics; a resumed run with all three
        and the model stored reuses them. Fails when fewer training months than folds remain beside the holdout.
        """
        done = all(self.ws.exists(n) for n in ("forest_cv", "holdout_predictions", "holdout_metrics"))
        if self.reuse and done and self.state.has_model(MODEL_NAME):
            return self.stage("holdout_predictions", None)
        frame = self.training_frame()
        split = fc.holdout_split(frame)
        train, held = (frame.join(split.where(F.col("split") == part), "month", "left_semi").cache()
                       for part in ("train", "holdout"))
        fc.check_months(train.count(), held.count())
        cv, grid = fc.forest_cv(train, fc.predictors_of(frame))
        best = cv.bestModel
        self.state.save_model(best, MODEL_NAME)
        self._fits["model"] = best
        self.ws.write(fc.cv_table(self.spark, grid, list(cv.avgMetrics)), "forest_cv")
        pred = self.ws.write(fc.score(held, best), "holdout_predictions")
        self.ws.write(fc.holdout_metrics(pred, train), "holdout_metrics")
        for name in ("forest_cv", "holdout_predictions", "holdout_metrics"):
            self._memo.pop(name, None)
        return pred

    def cv_results(self) -> DataFrame:
        self.refit()
        return self.ws.read("forest_cv")

    def metrics(self) -> DataFrame:
        self.refit()
        return self.ws.read("holdout_metrics")

    def model(self) -> PipelineModel:
        """The stored forest; trained by ``refit`` first when none is stored."""
        if "model" not in self._fits:
            if self.state.has_model(MODEL_NAME):
                self._fits["model"] = self.state.load_model(MODEL_NAME)
            else:
                self.refit()
        return self._fits["model"]

    def scored(self) -> DataFrame:
        return fc.score(self.model_frame(), self.model())

    def alerts(self) -> DataFrame:
        return fc.forecast_alerts(fc.forecast_long_form(self.scored()))

    def forecasts(self) -> DataFrame:
        """Actual and forecast period effect with alert levels, marked with this run's month."""
        return self.alerts().select(F.lit(self.as_of).alias("as_of"), "month", "key", "val", "level")

    def forecast_archive(self) -> DataFrame:
        """Store the cube and the forecasts for later runs; in the archive, only the part of ``as_of`` is replaced."""
        self.state.table("vintage_cube").write(self.vintage_cube())
        archive = self.state.table("forecast_archive")
        archive.write(self.forecasts(), ["as_of"], keep=True)
        return archive.read().where(F.col("as_of") == F.lit(self.as_of))
