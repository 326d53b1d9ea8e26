"""Poisson age-period-cohort model of the vintage cube.

The cube is reduced to cells (age ``A``, period ``P``, cohort ``C = P - A``,
events ``D``, exposure ``Y``). The model has one parameter per calendar level,
so after the cell aggregation (one partially-aggregated Spark job over the
loans) everything is sized by the calendar: a few hundred levels and at most
one cell per age and period. A full-rank coding (every age, every period but
the first, every cohort but the first and last) is fitted by iteratively
reweighted least squares with step halving, and the identification of
``loanwatch.operators.apc_math`` turns coefficients and covariance into the
three effect curves.

For one portfolio the fit runs on the driver over the collected cells; for
many segments ``apc_by_segment`` fits every segment's cells in its own task
with ``applyInPandas`` and the same code, so segments never share parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

from loanwatch.functions.dates import whole_months
from loanwatch.operators import apc_math as am
from loanwatch.operators.vintage import VINTAGE_CUBE_SQL
from loanwatch.session import ship_package_code

FIRST_PERIOD = date(2007, 1, 1)
REFERENCE_PERIOD = date(2008, 1, 1)
MIN_AGE = 3
SCALE = 100.0

EFFECT_SCHEMA = StructType([
    StructField("effect", StringType()), StructField("idx", IntegerType()),
    StructField("month", DateType()), StructField("estimate", DoubleType()),
    StructField("lo", DoubleType()), StructField("up", DoubleType()),
])


def apc_cells(cube: DataFrame, by: Sequence[str] = (), first_period: date = FIRST_PERIOD,
              min_age: int = MIN_AGE) -> DataFrame:
    """Cells with age at least ``min_age`` and some exposure; ``P`` counts months from ``first_period``."""
    kept = cube.where((F.col("mob") >= min_age) & (F.col("active_n") > 0))
    p = whole_months("month", F.lit(first_period)) + 1
    return kept.select(
        *by, "month", "cohort", F.col("mob").cast("int").alias("A"), p.alias("P"),
        (p - F.col("mob")).cast("int").alias("C"), F.col("dq2_n").alias("D"),
        F.col("active_n").alias("Y"),
        (F.col("dq2_n").cast("double") / F.col("active_n").cast("double")).alias("rate"))


def period_cohort_calendars(cube: DataFrame) -> DataFrame:
    """Dense rank and month offset of every distinct cube month and cohort."""
    kinds = (cube.select(F.lit("period").alias("kind"), "month").distinct()
             .unionByName(cube.select(F.lit("cohort").alias("kind"), F.col("cohort").alias("month"))
                          .distinct()))
    w = Window.partitionBy("kind").orderBy("month")
    first = F.min("month").over(Window.partitionBy("kind"))
    return kinds.select("kind", "month", F.dense_rank().over(w).cast("int").alias("rank"),
                        (whole_months("month", first) + 1).alias("offset"))


def reference_index(reference_period: date, first_period: date = FIRST_PERIOD) -> int:
    return (reference_period.year - first_period.year) * 12 + reference_period.month - first_period.month + 1


# -- levels ------------------------------------------------------------------------

@dataclass
class Levels:
    """Per-level event totals and cell counts of a cell table, and the levels kept."""

    totals: dict = field(default_factory=dict)

    @classmethod
    def from_rows(cls, rows) -> "Levels":
        lv = cls()
        for kind, level, d, n in rows:
            lv.totals.setdefault(kind, {})[int(level)] = (int(d), int(n))
        return lv

    def removed(self, kind: str) -> list[int]:
        return sorted(k for k, (d, _) in self.totals.get(kind, {}).items() if d == 0)

    def kept(self, kind: str) -> np.ndarray:
        return np.array(sorted(k for k, (d, _) in self.totals.get(kind, {}).items() if d > 0))

    def design(self) -> am.Design:
        ages, periods, cohorts = self.kept("A"), self.kept("P"), self.kept("C")
        return am.Design(
            ages=ages, periods=periods, cohorts=cohorts,
            n_cells_p=np.array([self.totals["P"][p][1] for p in periods]),
            n_cells_c=np.array([self.totals["C"][c][1] for c in cohorts]),
            d_by_cohort=np.array([self.totals["C"][c][0] for c in cohorts]))


class NoReferencePeriod(ValueError):
    """The month that effects are stated relative to has no events or no cells."""


# -- single-portfolio fit ------------------------------------------------------------

class ApcFit:
    """Fitted APC model of one portfolio's cells, with its effect tables.

    The cells are the aggregated cube: at most one row per age and period
    (a few tens of thousands at any data volume), so they are brought to the
    driver once and fitted there by IRLS with step halving, which also copes
    with sparse tables whose maximum is not finite in some direction. Effects
    that the cells do not determine are NULL, as in the fits by segment.
    """

    def __init__(self, cells: DataFrame, reference_period: date = REFERENCE_PERIOD,
                 first_period: date = FIRST_PERIOD, scale: float = SCALE):
        self.spark = cells.sparkSession
        self.p0 = reference_index(reference_period, first_period)
        self.scale = scale
        pdf = cells.select("month", "cohort", "A", "P", "C", "D", "Y").toPandas()
        self.levels = _pandas_levels(pdf)
        if self.p0 not in set(self.levels.kept("P").tolist()):
            raise NoReferencePeriod(f"reference period {reference_period} has no events or no cells")
        kept = pdf[pdf["A"].isin(self.levels.kept("A")) & pdf["P"].isin(self.levels.kept("P"))
                   & pdf["C"].isin(self.levels.kept("C"))].reset_index(drop=True)
        self.design = _pandas_levels(kept).design()
        self.pos = [np.searchsorted(arr, kept[k].to_numpy()) for k, arr in
                    (("A", self.design.ages), ("P", self.design.periods), ("C", self.design.cohorts))]
        cols = self.design.columns(*self.pos)
        self.d = kept["D"].to_numpy(float)
        self.y = kept["Y"].to_numpy(float)
        with am.single_blas_thread():
            self.b, self.cov, mu = am.poisson_fit(cols, self.d, self.y, self.design.n_cols, ridge=RIDGE)
            self.rank = am.design_rank(cols, self.design.n_cols)
        self.clustered_cov = None
        self.kept = kept.assign(mu=mu)
        self.fitted = self.spark.createDataFrame(
            [(r.month, r.cohort, int(r.A), int(r.P), int(r.C), int(r.D), int(r.Y), float(r.mu))
             for r in self.kept.itertuples()],
            "month date, cohort date, A int, P int, C int, D bigint, Y bigint, mu double")
        self._dates = {"P": dict(zip(pdf["P"], pdf["month"])), "C": dict(zip(pdf["C"], pdf["cohort"]))}

    def _table(self, parm: str) -> dict:
        with am.single_blas_thread():
            out = am.effects(self.design, self.b, self.cov, self.p0, parm, self.scale)
            if self.clustered_cov is None:
                return out
            wide = am.effects(self.design, self.b, self.clustered_cov, self.p0, parm, self.scale)
        for effect in ("age", "period", "cohort"):
            levels, value, lo, up = out[effect]
            sure = np.isin(levels, list(_determined(levels, value, lo, up)))  # what is NULL stays so
            out[effect] = levels, value, np.where(sure, wide[effect][2], lo), np.where(sure, wide[effect][3], up)
        return out

    def clustered(self, loans: DataFrame) -> "ApcFit":
        """This fit with intervals that allow for the same loan counting in every month.

        ``loans`` are the cleaned loan-months in the scope of the cube that the cells were made from. The
        covariance ``V`` of the parameters becomes ``V M V``, where ``M`` sums the outer products of each
        loan's contributions to the likelihood's gradient over all loans.
        """
        out = copy(self)
        with am.single_blas_thread():
            out.clustered_cov = self.cov @ self._gradient_products(loans) @ self.cov
        return out

    def _cells_by_loan(self, loans: DataFrame) -> DataFrame:
        """Each loan's cells in ``x``: twice the position in ``kept``, plus 1 for an event, so that the shuffle stays small."""
        cells = self.spark.createDataFrame([(r.month, r.cohort, i) for i, r in enumerate(self.kept.itertuples())],
                                           "month date, cohort date, cell int")
        place = 2 * F.col("cell") + F.when(F.col("ppd") >= 2, 1).otherwise(0)
        rows = loans.where("balance > 0").withColumn("cohort", F.trunc("orig_date", "MM")).join(F.broadcast(cells), ["month", "cohort"])
        return rows.select("loan_id", place.alias("x")).repartition("loan_id").groupBy("loan_id").agg(F.collect_list("x").alias("x"))

    def _gradient_products(self, loans: DataFrame) -> np.ndarray:
        """``M``, summed where the loans are; only entries by pairs of model parameters reach the driver."""
        ship_package_code()
        k, columns = self.design.n_cols, self.design.columns(*self.pos)
        expected, places = (self.kept["mu"] / self.kept["Y"]).to_numpy(float), list(columns.T)

        def products(batches):
            total = np.zeros((k, k))
            for batch in batches:
                for start in range(0, batch.num_rows, 2000):
                    x = batch.column("x").slice(start, 2000)
                    parts, owner = x.flatten(), np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy()))
                    cell, event = np.divmod(parts.to_numpy(), 2)
                    r, gradient = event - expected[cell], np.zeros((len(x), k))
                    for column in (p[cell] for p in places):
                        np.add.at(gradient, (owner[column >= 0], column[column >= 0]), r[column >= 0])
                    total += gradient.T @ gradient
            i, j = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

        summed = self._cells_by_loan(loans).select("x").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
        out = np.zeros((k, k))
        out[summed["i"], summed["j"]] = summed["v"]
        return out

    def _rows(self, kind: str, est) -> list:
        by_level = _determined(*est)
        return [(int(k), *[_f(x) for x in by_level.get(int(k), (None, None, None))])
                for k in sorted(self.levels.totals[kind])]

    def age_effects(self, parm: str = "ACP") -> DataFrame:
        return self.spark.createDataFrame(self._rows("A", self._table(parm)["age"]),
                                          "mob int, rate double, lo double, up double")

    def period_effects(self, parm: str = "ACP") -> DataFrame:
        rows = [(self._dates["P"][k], k, e, lw, u) for k, e, lw, u in
                self._rows("P", self._table(parm)["period"])]
        return self.spark.createDataFrame(rows, "month date, P int, prr double, lo double, up double")

    def cohort_effects(self, parm: str = "ACP") -> DataFrame:
        rows = [(self._dates["C"][k], k, e, lw, u) for k, e, lw, u in
                self._rows("C", self._table(parm)["cohort"])]
        return self.spark.createDataFrame(rows, "cohort date, C int, crr double, lo double, up double")

    def effects(self, parm: str = "ACP") -> DataFrame:
        """Age, period and cohort rows in one table (``effect, idx, month, estimate, lo, up``)."""
        return effects_table(self.age_effects(parm), self.period_effects(parm),
                             self.cohort_effects(parm))

    def drift(self) -> float:
        return self._table("ACP")["drift"]

    def fitted_cells(self) -> DataFrame:
        return self.fitted.select("month", "cohort", "D", "Y", F.col("mu").alias("fitted"),
                                  (F.col("mu") / F.col("Y").cast("double")).alias("fitted_rate"))

    def summary(self) -> DataFrame:
        """Deviance table of the nested models, each fitted by maximum likelihood."""
        n = len(self.d)
        na, npr, nc = len(self.design.ages), len(self.design.periods), len(self.design.cohorts)
        a_pos, p_pos, c_pos = self.pos
        eye = np.eye
        x_age = eye(na)[a_pos]
        designs = {
            "age": x_age,
            "age_drift": np.hstack([x_age, self.kept["P"].to_numpy(float)[:, None]]),
            "age_cohort": np.hstack([x_age, eye(nc)[c_pos][:, 1:]]),
            "age_period": np.hstack([x_age, eye(npr)[p_pos][:, 1:]]),
        }
        rows = []
        for name, x in designs.items():
            with am.single_blas_thread():
                b, mu, rank = am.poisson_fit_dense(x, self.d, self.y)
            ratio = float(np.exp(b[na])) if name == "age_drift" else None
            rows.append((name, n, int(n - rank), am.poisson_deviance(self.d, mu), ratio))
        rows.append(("age_period_cohort", n, n - self.rank,
                     am.poisson_deviance(self.d, self.kept["mu"].to_numpy()), float(np.exp(self.drift()))))
        return self.spark.createDataFrame(
            rows, "model string, n_cells bigint, df int, deviance double, drift_ratio double")


def _f(v):
    """Plain float, or None for a missing or non-finite value."""
    return None if v is None or not np.isfinite(v) else float(v)


# -- many segments at once -------------------------------------------------------------

def _pandas_levels(pdf: pd.DataFrame) -> Levels:
    rows = []
    for kind in ("A", "P", "C"):
        g = pdf.groupby(kind).agg(d=("D", "sum"), n=("D", "size")).reset_index()
        rows += [(kind, int(level), int(d), int(n)) for level, d, n in zip(g[kind], g["d"], g["n"])]
    return Levels.from_rows(rows)


#: Standard error of a log effect beyond which the data do not determine it: no finite maximum, or aliased levels.
UNDETERMINED = 100.0
#: Damping of the fit's steps, without which undetermined directions would not let it end.
RIDGE = 1e-10


def _determined(levels, estimates, lows, ups) -> dict:
    """Estimate and bounds of each level that the cells determine."""
    with np.errstate(all="ignore"):
        sure = np.log(ups) - np.log(estimates) < am.Z95 * UNDETERMINED
    return {int(k): (e, lw, u) for k, e, lw, u, ok in zip(levels, estimates, lows, ups, sure) if ok}


def _segment_effects(pdf: pd.DataFrame, p0: int, parm: str, scale: float) -> pd.DataFrame:
    """Fit one segment's cells in-task and return its effect rows (empty without ``p0``).

    Effects that the segment's cells do not determine are NULL.
    """
    levels = _pandas_levels(pdf)
    if p0 not in set(levels.kept("P").tolist()):
        return pd.DataFrame(columns=[f.name for f in EFFECT_SCHEMA.fields])
    kept = pdf[pdf["A"].isin(levels.kept("A")) & pdf["P"].isin(levels.kept("P"))
               & pdf["C"].isin(levels.kept("C"))]
    design = _pandas_levels(kept).design()
    pos = [np.searchsorted(arr, kept[k].to_numpy()) for k, arr in
           (("A", design.ages), ("P", design.periods), ("C", design.cohorts))]
    cols = design.columns(*pos)
    with am.single_blas_thread():
        b, cov, _ = am.poisson_fit(cols, kept["D"].to_numpy(float), kept["Y"].to_numpy(float), design.n_cols, ridge=RIDGE)
        eff = am.effects(design, b, cov, p0, parm, scale)
    months = dict(zip(pdf["P"], pdf["month"]))
    cohorts = dict(zip(pdf["C"], pdf["cohort"]))
    out = []
    for effect, kind, dates in (("age", "A", None), ("period", "P", months), ("cohort", "C", cohorts)):
        fitted = _determined(*eff[effect])
        for k in sorted(levels.totals[kind]):
            e, lw, u = fitted.get(k, (None, None, None))
            out.append((effect, k, None if dates is None else dates[k], _f(e), _f(lw), _f(u)))
    return pd.DataFrame(out, columns=[f.name for f in EFFECT_SCHEMA.fields])


def apc_by_segment(cells: DataFrame, by: Sequence[str] = ("area_code",),
                   reference_period: date = REFERENCE_PERIOD, first_period: date = FIRST_PERIOD,
                   parm: str = "ACP", scale: float = SCALE) -> DataFrame:
    """Effects fitted separately per segment, one task per segment; segments share nothing."""
    ship_package_code()
    p0 = reference_index(reference_period, first_period)
    by = list(by)
    schema = StructType([*(cells.schema[c] for c in by), *EFFECT_SCHEMA.fields])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        res = _segment_effects(pdf, p0, parm, scale)
        for c in by:
            res.insert(0, c, pdf[c].iloc[0] if len(res) else None)
        return res[[f.name for f in schema.fields]]

    cols = [*by, "month", "cohort", "A", "P", "C", "D", "Y"]
    return cells.select(*cols).groupBy(*by).applyInPandas(fit, schema)


def effects_table(age: DataFrame, period: DataFrame, cohort: DataFrame) -> DataFrame:
    """The three effect tables as one: ``effect, idx, month, estimate, lo, up``."""
    a = age.select(F.lit("age").alias("effect"), F.col("mob").alias("idx"),
                   F.lit(None).cast("date").alias("month"), F.col("rate").alias("estimate"), "lo", "up")
    p = period.select(F.lit("period").alias("effect"), F.col("P").alias("idx"), "month",
                      F.col("prr").alias("estimate"), "lo", "up")
    c = cohort.select(F.lit("cohort").alias("effect"), F.col("C").alias("idx"),
                      F.col("cohort").alias("month"), F.col("crr").alias("estimate"), "lo", "up")
    return a.unionByName(p).unionByName(c)


APC_CELLS_SQL = f"""
SELECT month, cohort, mob AS A,
       CAST(date_diff('month', DATE '2007-01-01', month) + 1 AS INTEGER) AS P,
       CAST(date_diff('month', DATE '2007-01-01', month) + 1 - mob AS INTEGER) AS C,
       dq2_n AS D, active_n AS Y, dq2_n / active_n AS rate
FROM ({VINTAGE_CUBE_SQL}) cube
WHERE mob >= 3 AND active_n > 0
"""

PERIOD_COHORT_CALENDARS_SQL = f"""
WITH cube AS ({VINTAGE_CUBE_SQL}),
kinds AS (SELECT DISTINCT 'period' AS kind, month FROM cube
          UNION SELECT DISTINCT 'cohort' AS kind, cohort AS month FROM cube)
SELECT kind, month, CAST(dense_rank() OVER (PARTITION BY kind ORDER BY month) AS INTEGER) AS rank,
       CAST(date_diff('month', min(month) OVER (PARTITION BY kind), month) + 1 AS INTEGER) AS "offset"
FROM kinds
"""
