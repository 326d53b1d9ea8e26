"""Outcomes of risk groups, carried bureau states, borrower sketches and forecast candidates."""

from datetime import date

import numpy as np
import pytest

from helpers import duck, same_rows
from loanwatch.operators import risk
from loanwatch.operators import snapshots as sn
from loanwatch.plans import entrypoints as ep
from loanwatch.schemas import INPUT_SCHEMAS, SNAPSHOT_COLUMNS
from loanwatch.sources.tables import InputTables

AS_OF = date(2020, 2, 1)


@pytest.mark.parametrize("name, sql", [("risk_flag_outcomes", risk.RISK_FLAG_OUTCOMES_SQL),
                                       ("carry_bureau_state_forward", risk.CARRY_BUREAU_STATE_FORWARD_SQL)])
def test_against_sql(spark, warehouse, name, sql):
    same_rows(getattr(ep, name)(spark, warehouse).collect(), duck(warehouse).execute(sql).fetchall())


def test_carried_flags_of_age_zero_are_those_of_the_month(spark, warehouse):
    t = InputTables(spark, warehouse)
    flags = ["loan_id", "month", *risk.FLAGS]
    carried = risk.carry_bureau_state_forward(sn.clean_loan_snapshots(t.loan_snapshots), t.bureau, AS_OF, max_age=0)
    same_rows(carried.select(*flags).collect(), ep.loan_risk_enrichment(spark, warehouse).select(*flags).distinct().collect())


def test_borrower_estimates_stay_near_exact_counts(spark, warehouse):
    got = {tuple(r)[:6]: r.borrowers for r in ep.distinct_borrowers_by_risk_group(spark, warehouse).collect()}
    want = {r[:6]: r[6] for r in duck(warehouse).execute(risk.DISTINCT_BORROWERS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_outcomes_by_hand(spark):
    def loan(loan_id, month, ppd, balance=100, writeoff=0):
        row = dict(loan_id=loan_id, month=date(2019, month, 1), orig_date=date(2018, 1, 5), customer_id=loan_id, receipt_no=loan_id,
                   subclass="11", product="신용", area_code="A01", ppd=ppd, balance=balance, writeoff=writeoff, loaded_at=None)
        return tuple(row[c] for c in SNAPSHOT_COLUMNS)

    rows = [loan(1, 1, 0), loan(1, 7, 2),                              # late in the sixth month: bad
            loan(2, 1, 0), loan(2, 8, 2),                              # only in the seventh: not bad
            loan(3, 1, 0), loan(3, 3, None, 0, 50),                    # written off: bad
            loan(4, 1, 0), loan(4, 2, 2, 0), loan(5, 1, None), loan(6, 1, 1), loan(7, 1, 0)]
    schemas = INPUT_SCHEMAS
    empty = {n: spark.createDataFrame([], schemas[n]) for n in ("bureau", "applications", "credit_info")}
    credit = spark.createDataFrame([(10, 4, "x"), (11, 4, "x"), (12, 7, "x")], schemas["credit_info"])
    twice = spark.createDataFrame([(10, 7, "01", None), (11, 7, "01", None), (12, 7, "01", None)], schemas["applications"])
    got = risk.risk_flag_outcomes(spark.createDataFrame(rows, schemas["loan_snapshots"]), empty["bureau"], twice, credit, date(2019, 8, 1))
    # loan 2 is current in January only; loan 7 has grades 4 (twice) and 7
    assert sorted(map(tuple, got.collect()), key=str) == [(4, 0, 0, 0, 1, 0, 0.0), (7, 0, 0, 0, 1, 0, 0.0), (None, 0, 0, 0, 4, 2, 0.5)]
