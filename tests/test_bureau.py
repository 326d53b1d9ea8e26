from datetime import date, datetime

import pytest

from loanwatch.operators import bureau as bu
from loanwatch.operators import history as hi
from loanwatch.operators import skew
from loanwatch.plans import entrypoints as ep
from loanwatch.schemas import BUREAU, EXPOSURE_HISTORY

from helpers import duck, same_rows

AS_OF = date(2020, 2, 1)


def test_latest_state_per_attribute(spark):
    rows = [  # a tie on the last day mixes rows; a NULL on the last day has no fallback
        (date(2019, 5, 5), 1, 9, 1, 0, 0), (date(2019, 5, 28), 1, 3, 4, 0, 0),
        (date(2019, 5, 28), 1, 5, None, 0, 0),
        (date(2019, 5, 1), 2, 7, 2, 0, 0), (date(2019, 5, 31), 2, None, 2, 0, 0),
    ]
    got = {r.customer_id: (r.grade, r.open_loans)
           for r in bu.bureau_latest_state(spark.createDataFrame(rows, BUREAU), AS_OF).collect()}
    assert got == {1: (5, 4), 2: (None, 2)}


def test_risk_shares_golden(spark):
    rows = [(date(2019, 5, 1), g, m, ld, lc, float(b), 1) for g, m, ld, lc, b in
            [(0, 0, 0, 0, 1), (8, 1, 0, 1, 2), (7, 1, 1, 0, 3), (3, 0, 0, 0, 4), (None, 1, 1, 1, 10)]]
    (r,) = bu.risk_shares(spark.createDataFrame(rows, EXPOSURE_HISTORY)).collect()
    assert r.total_bal == 10
    assert (r.subprime_share, r.multi_debt_share, r.latent_default_share, r.low_credit_share) == \
        pytest.approx((0.3, 0.5, 0.3, 0.2))


def test_history_refresh_keeps_old_overlapping_months(spark):
    def frame(months, value):
        return spark.createDataFrame([(date(2019, m, 1), 1, 0, 0, 0, value, 1) for m in months],
                                     EXPOSURE_HISTORY)
    history, batch = frame([3, 4], 1.0), frame([3, 4, 5], 2.0)
    taken = {r.month.month: r.reason for r in hi.new_batch_months(batch, history).collect()}
    assert taken == {3: "first", 5: "new"}
    got = {r.month.month: r.balance for r in hi.refresh_exposure_history(batch, history).collect()}
    assert got == {3: 2.0, 4: 1.0, 5: 2.0}
    again = hi.refresh_exposure_history(batch, hi.refresh_exposure_history(batch, history))
    assert {r.month.month: r.balance for r in again.collect()} == got


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 1 if i % 3 else i, date(2019, 1 + i % 2, 1)) for i in range(60)],
                                 "loan_id long, customer_id long, month date")
    right = spark.createDataFrame([(1, date(2019, 1, 1), "x"), (1, date(2019, 2, 1), "y"),
                                   (3, date(2019, 2, 1), "z")], "customer_id long, month date, v string")
    hot = skew.hot_keys(left, "customer_id", share=0.2, rows_per_task=10)
    assert hot == {1: 4} and skew.hot_keys(left, "customer_id", share=0.2) == {}
    split = skew.salted_left_join(left, right, ["customer_id", "month"], "customer_id", hot, spread_col="loan_id")
    same_rows(split.collect(), left.join(right, ["customer_id", "month"], "left").collect())


def test_enrichment_by_hand(spark):
    jan = date(2019, 1, 1)
    clean = spark.createDataFrame(
        [(i, jan, i, r, "A01", 100, "신용", "11", 0, 0, date(2018, 1, 1)) for i, r in ((1, 10), (2, 20), (3, 30), (4, None))],
        "loan_id long, month date, customer_id long, receipt_no long, area_code string, balance long, product string, "
        "subclass string, ppd int, writeoff long, orig_date date")
    state = spark.createDataFrame([(1, jan, 5, 3, 29, 0), (2, jan, None, 2, 30, 1)], "customer_id long, month date, "
                                  "grade int, open_loans int, days_past_due int, low_credit_amount long")
    applications = spark.createDataFrame([(100, 10, "01"), (200, 20, "01"), (201, 20, "01"), (300, 30, "02")],
                                         "application_id long, receipt_no long, business_type string")
    credit = spark.createDataFrame([(100, 9), (200, 7), (300, 8)], "application_id long, grade int")
    for hot in ({}, {1: 3, 2: 2}):
        rows = bu.loan_risk_enrichment(clean, state, applications, credit, jan, hot_customers=hot).select(
            "loan_id", "grade", "multi_debt", "latent_default", "low_credit").collect()
        # loan 2 has two new-business applications, one without a grade; loans 3 and 4 have nothing to take one from
        assert sorted(map(tuple, rows), key=str) == [
            (1, 5, 1, 0, 0), (2, 7, 0, 1, 1), (2, None, 0, 1, 1), (3, None, 0, 0, 0), (4, None, 0, 0, 0)]


QUERIES = [
    ("bureau_latest_state", bu.BUREAU_LATEST_STATE_SQL),
    ("loan_risk_enrichment", bu.LOAN_RISK_ENRICHMENT_SQL),
    ("risk_exposure", bu.RISK_EXPOSURE_SQL),
    ("risk_shares_by_segment", bu.RISK_SHARES_BY_SEGMENT_SQL),
    ("duplicate_new_business_receipts", bu.DUPLICATE_NEW_BUSINESS_RECEIPTS_SQL),
    ("new_batch_months", hi.new_batch_months_sql(bu.RISK_EXPOSURE_SQL)),
    ("refresh_exposure_history", hi.refresh_exposure_history_sql(bu.RISK_EXPOSURE_SQL)),
    ("history_vs_batch_differences", hi.history_vs_batch_differences_sql(bu.RISK_EXPOSURE_SQL)),
]


@pytest.mark.parametrize("name, sql", QUERIES)
def test_against_sql(spark, warehouse, name, sql):
    same_rows(getattr(ep, name)(spark, warehouse).collect(), duck(warehouse).execute(sql).fetchall())


def test_refresh_is_idempotent(spark, warehouse):
    from loanwatch.plans.monthly import MonthlyRun
    from loanwatch.sources.stage import Workspace
    from loanwatch.sources.tables import InputTables
    ws = Workspace.fresh(spark, "refresh-twice")
    first = MonthlyRun(InputTables(spark, warehouse), ws).refreshed_history().collect()
    second = MonthlyRun(InputTables(spark, warehouse), ws).refreshed_history().collect()
    same_rows(first, second)
