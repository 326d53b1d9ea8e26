from datetime import date, datetime

import pytest

from loanwatch.operators import paths
from loanwatch.plans import entrypoints as ep
from loanwatch.schemas import LOAN_SNAPSHOTS

from helpers import duck, same_rows

AS_OF = date(2019, 4, 1)


def _snapshots(spark, rows):
    """Rows of loan, month in 2019, ppd, balance, writeoff."""
    return spark.createDataFrame([
        (loan, date(2019, m, 1), date(2019, 1, 15), loan, loan, "11", "신용", "A01", ppd, balance, writeoff, datetime(2019, m, 28))
        for loan, m, ppd, balance, writeoff in rows], LOAN_SNAPSHOTS)


def test_moves_between_states(spark):
    rows = [(1, 1, 0, 5, 0), (1, 2, 2, 5, 0), (1, 3, 0, 5, 0), (1, 4, 0, 0, 0),  # recovers, then closes
            (2, 1, 0, 5, 0), (2, 3, 7, 5, 0), (2, 4, 7, 0, 5),                   # misses a month, is written off
            (3, 3, None, 5, None)]
    got = {(r.month.month, r.from_state, r.to_state): (r.loans_n, r.share)
           for r in paths.loan_state_transitions(_snapshots(spark, rows), AS_OF).collect()}
    assert got == {(1, "0", "2"): (1, 0.5), (1, "0", "absent"): (1, 0.5), (2, "2", "0"): (1, 1.0),
                   (3, "0", "closed"): (1, 1.0), (3, "5+", "writeoff"): (1, 1.0), (3, "unknown", "absent"): (1, 1.0)}


def test_curve_counts_a_loan_from_its_first_late_month(spark):
    rows = [(1, 1, 0, 5, 0), (1, 2, 2, 5, 0), (1, 3, 0, 5, 0), (2, 1, 0, 5, 0), (3, 4, 0, 0, 5), (4, 2, 3, 0, 0)]
    curve = paths.vintage_delinquency_curves(_snapshots(spark, rows), AS_OF).orderBy("mob").collect()
    assert [(r.mob, r.loans_n, r.reached_n) for r in curve] == [(0, 4, 0), (1, 4, 1), (2, 4, 1), (3, 4, 2)]
    assert curve[-1].reached_share == 0.5


def test_no_rows(spark):
    none = _snapshots(spark, [(1, 1, 0, 5, 0)]).limit(0)
    assert paths.loan_state_transitions(none, AS_OF).count() == 0
    assert paths.vintage_delinquency_curves(none, AS_OF).count() == 0


def test_deliveries_are_shuffled_once_by_loan(spark, warehouse):
    loans = spark.read.parquet(f"{warehouse}/loan_snapshots.parquet")
    for job in (paths.loan_state_transitions, paths.vintage_delinquency_curves):
        plan = job(loans, date(2020, 2, 1))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(loan_id#") == 1


@pytest.mark.parametrize("name, sql", [
    ("loan_state_transitions", paths.LOAN_STATE_TRANSITIONS_SQL),
    ("vintage_delinquency_curves", paths.VINTAGE_DELINQUENCY_CURVES_SQL),
])
def test_against_sql(spark, warehouse, name, sql):
    same_rows(getattr(ep, name)(spark, warehouse).collect(), duck(warehouse).execute(sql).fetchall())
