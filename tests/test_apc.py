from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanwatch.operators import apc

# Made-up 3 x 4 table of events / exposure by age (rows) and period (columns).
GRID = {3: [(10, 1000), (14, 1100), (13, 1200), (12, 1300)],
        4: [(15, 900), (21, 980), (22, 1080), (17, 1170)],
        5: [(18, 800), (27, 880), (26, 950), (25, 1050)]}
FIRST, REF = date(2000, 1, 1), date(2000, 2, 1)


@pytest.fixture(scope="module")
def cells(spark):
    rows = []
    for a, vals in GRID.items():
        for p, (d, y) in enumerate(vals, start=1):
            m = date(2000, p, 1)
            c = date(2000 + (p - a - 1) // 12, (p - a - 1) % 12 + 1, 1)
            rows.append(("X", m, c, a, p, p - a, d, y, d / y))
    return spark.createDataFrame(rows, "area_code string, month date, cohort date, A int, P int, "
                                       "C int, D bigint, Y bigint, rate double")


@pytest.fixture(scope="module")
def fit(cells):
    return apc.ApcFit(cells.drop("area_code"), reference_period=REF, first_period=FIRST)


def test_golden_effects(fit):
    age = {r.mob: (r.rate, r.lo, r.up) for r in fit.age_effects().collect()}
    assert age[3] == pytest.approx((1.276632, 0.856809, 1.902163), abs=1e-6)
    assert age[5] == pytest.approx((2.941100, 2.141216, 4.039794), abs=1e-6)
    per = {r.P: (r.prr, r.lo, r.up) for r in fit.period_effects().collect()}
    assert per[2] == (1.0, 1.0, 1.0)
    assert per[1] == pytest.approx((0.768373, 0.511020, 1.155330), abs=1e-6)
    coh = {r.C: (r.crr, r.lo, r.up) for r in fit.cohort_effects().collect()}
    assert coh[-4] == pytest.approx((0.995636, 0.615147, 1.611472), abs=1e-6)
    assert coh[1] == pytest.approx((0.921312, 0.463047, 1.833112), abs=1e-6)
    assert np.exp(fit.drift()) == pytest.approx(0.972859, abs=1e-6)


def test_summary(fit):
    rows = {r.model: r for r in fit.summary().collect()}
    full = rows["age_period_cohort"]
    assert full.deviance == pytest.approx(0.029556, abs=1e-6) and full.df == 2
    assert full.drift_ratio == pytest.approx(0.972859, abs=1e-6)
    assert rows["age"].drift_ratio is None and rows["age_drift"].drift_ratio > 0
    assert rows["age"].deviance >= rows["age_drift"].deviance >= full.deviance


def test_curves_multiply_back_to_fitted_rates(fit):
    age = {r.mob: r.rate for r in fit.age_effects().collect()}
    per = {r.P: r.prr for r in fit.period_effects().collect()}
    coh = {r.C: r.crr for r in fit.cohort_effects().collect()}
    fitted = fit.fitted.select("A", "P", "C", "mu", "Y").collect()
    for r in fitted:
        assert age[r.A] / 100 * per[r.P] * coh[r.C] == pytest.approx(r.mu / r.Y, rel=1e-9)


def test_fitted_events_match_observed_per_level(fit):
    cells = fit.fitted_cells().join(fit.fitted.select("month", "cohort", "A", "P", "C"),
                                    ["month", "cohort"])
    for level in ("A", "P", "C"):
        for r in cells.groupBy(level).agg(F.sum("D").alias("d"), F.sum("fitted").alias("f")).collect():
            assert r.f == pytest.approx(r.d, rel=1e-8)


def test_apc_and_acp_share_the_fit(fit):
    acp = {r.P: r.prr for r in fit.period_effects("ACP").collect()}
    drifted = {r.P: r.prr for r in fit.period_effects("APC").collect()}
    d = fit.drift()
    for p in acp:
        assert drifted[p] == pytest.approx(acp[p] * np.exp(d * (p - 2)), rel=1e-12)


def test_segment_fit_equals_single_fit(fit, cells):
    seg = apc.apc_by_segment(cells, reference_period=REF, first_period=FIRST)
    single = {(r.effect, r.idx): r.estimate for r in fit.effects().collect()}
    got = {(r.effect, r.idx): r.estimate for r in seg.collect()}
    assert set(got) == set(single)
    for k, v in single.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_levels_without_events_are_null(spark, cells):
    extra = spark.createDataFrame([("X", date(2000, 5, 1), date(1999, 9, 1), 8, 5, -3, 0, 500, 0.0)],
                                  cells.schema)
    seg = apc.apc_by_segment(cells.unionByName(extra), reference_period=REF, first_period=FIRST)
    rows = {(r.effect, r.idx): r.estimate for r in seg.collect()}
    assert rows[("age", 8)] is None and rows[("period", 5)] is None
    assert rows[("period", 2)] == 1.0


def test_cells_and_calendars(spark):
    cube = spark.createDataFrame(
        [(date(2007, 1, 1), date(2006, 10, 1), 3, 10, 1), (date(2008, 1, 1), date(2007, 9, 1), 4, 0, 0),
         (date(2008, 3, 1), date(2006, 1, 1), 26, 5, 2), (date(2008, 3, 1), date(2008, 1, 1), 2, 5, 1)],
        "month date, cohort date, mob int, active_n bigint, dq2_n bigint")
    got = sorted((r.P, r.A, r.C, r.D, r.Y) for r in apc.apc_cells(cube).collect())
    assert got == [(1, 3, -2, 1, 10), (15, 26, -11, 2, 5)]
    cal = {(r.kind, r.month): (r.rank, r.offset) for r in apc.period_cohort_calendars(cube).collect()}
    assert cal[("period", date(2008, 3, 1))] == (3, 15)
    assert cal[("cohort", date(2008, 1, 1))] == (4, 25)


def test_undetermined_area_effects_are_null():
    import pandas as pd

    from loanwatch.operators import apc

    # made-up cells: every age from 3 to 8 in each of 12 periods, with events throughout ...
    full = pd.DataFrame([(a, p, p - a, 5 + (a * p) % 7, 100.0) for a in range(3, 9) for p in range(1, 13)], columns=list("APCDY"))
    # ... and two blocks that share no age, period or cohort, so nothing ties their levels together
    split = full[((full.A < 6) & (full.P < 5)) | ((full.A >= 6) & (full.P >= 11))]
    for cells, known in ((full, True), (split, False)):
        cells = cells.assign(month=None, cohort=None)
        got = apc._segment_effects(cells, 2, "ACP", 100.0)
        period = got[(got.effect == "period") & (got.idx != 2)].estimate
        assert period.notna().all() if known else period.isna().all()


def test_single_and_area_fits_agree_where_cells_leave_effects_open(spark):
    # made-up cells in two blocks that share no age, period or cohort
    rows = [("X", date(2000, p, 1), date(1999, 12 - (a + p) % 12, 1), a, p, p - a, 5 + (a * p) % 7, 100)
            for a in range(3, 9) for p in range(1, 13) if (a < 6 and p < 5) or (a >= 6 and p >= 11)]
    cells = spark.createDataFrame(rows, "area_code string, month date, cohort date, A int, P int, C int, D bigint, Y bigint")
    single = apc.ApcFit(cells.drop("area_code"), reference_period=REF, first_period=FIRST)
    alone = {(r.effect, r.idx): r.estimate for r in single.effects().collect()}
    area = {(r.effect, r.idx): r.estimate for r in apc.apc_by_segment(cells, reference_period=REF, first_period=FIRST).collect()}
    assert alone.keys() == area.keys() and None in alone.values()
    assert all(v == (None if area[k] is None else pytest.approx(area[k], rel=1e-9)) for k, v in alone.items())
    (full,) = single.summary().where("model = 'age_period_cohort'").collect()
    assert full.df == full.n_cells - np.linalg.matrix_rank(_dense(single)) > full.n_cells - single.design.n_cols


def _dense(fit):
    x = np.zeros((len(fit.d), fit.design.n_cols))
    for row, cols in enumerate(fit.design.columns(*fit.pos)):
        x[row, cols[cols >= 0]] = 1
    return x


def _loans(copies=1, n=300):
    """Made-up loans over 14 months; some stay late for good, so that their months are not new evidence each."""
    rng, rows = np.random.default_rng(8), []
    for i in range(n):
        start, late = int(rng.integers(0, 8)), int(rng.integers(3, 40))
        for age in range(3, 9):
            m = start + age
            row = (date(2000 + m // 12, m % 12 + 1, 1), date(2000, start + 1, 9), 2 if age >= late or rng.random() < 0.1 else None, 5)
            rows += [(i + n * c, *row) for c in range(copies)]
    return rows


def _clustered(spark, rows):
    loans = spark.createDataFrame(rows, "loan_id long, month date, orig_date date, ppd int, balance long")
    cube = loans.groupBy("month", F.trunc("orig_date", "MM").alias("cohort")).agg(
        F.count_if(F.col("ppd") >= 2).alias("dq2_n"), F.count("*").alias("active_n"))
    cells = apc.apc_cells(cube.withColumn("mob", F.months_between("month", "cohort").cast("int")), first_period=FIRST)
    fit = apc.ApcFit(cells, reference_period=date(2000, 8, 1), first_period=FIRST)
    return fit, fit.clustered(loans)


def test_clustered_intervals(spark):
    rows = _loans()
    fit, wide = _clustered(spark, rows)
    cell = {(r.month, r.cohort): (r.mu / r.Y, x) for r, x in zip(fit.kept.itertuples(), _dense(fit))}
    gradient = {}
    for loan, month, opened, ppd, _ in rows:
        expected, x = cell.get((month, opened.replace(day=1)), (0, None))
        if x is not None:
            gradient[loan] = gradient.get(loan, 0) + ((ppd == 2) - expected) * x
    m = sum(np.outer(u, u) for u in gradient.values())
    np.testing.assert_allclose(wide.clustered_cov, fit.cov @ m @ fit.cov, rtol=1e-8, atol=1e-10)

    def spread(f):
        return {(r.effect, r.idx): np.log(r.up / r.lo) for r in f.effects().collect() if r.estimate is not None}

    own, clustered, twice = spread(fit), spread(wide), spread(_clustered(spark, _loans(copies=2))[1])
    assert own.keys() == clustered.keys() and clustered["period", 8] == 0
    assert np.mean([clustered[k] > own[k] for k in own if k[0] == "cohort"]) > 0.7  # late loans stay late
    assert all(twice[k] * 2 ** 0.5 == pytest.approx(clustered[k], rel=1e-6) for k in clustered)


def test_loans_are_shuffled_as_one_number_a_month(spark):
    rows = _loans()
    fit, _ = _clustered(spark, rows)
    loans = spark.createDataFrame(rows, "loan_id long, month date, orig_date date, ppd int, balance long")
    by_loan = fit._cells_by_loan(loans)
    assert by_loan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert by_loan.schema["x"].dataType.simpleString() == "array<int>"
    kept = {(r.month, r.cohort) for r in fit.kept.itertuples()}
    assert sum(len(r.x) for r in by_loan.collect()) == sum((m, o.replace(day=1)) in kept and b > 0 for _, m, o, _, b in rows)
