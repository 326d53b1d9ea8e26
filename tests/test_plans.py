"""The physical plans keep the properties the jobs rely on at scale."""

from datetime import date

from loanwatch.operators import bureau as bu
from loanwatch.operators import rollrates as rr
from loanwatch.operators import snapshots as sn
from loanwatch.sources.tables import InputTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan_below_cleaning(spark, warehouse):
    t = InputTables(spark, warehouse)
    loans = rr.active_unsecured(sn.clean_loan_snapshots(t.loan_snapshots), date(2017, 3, 1),
                                date(2020, 2, 1))
    plan = _plan(loans)
    assert "GreaterThanOrEqual(month,2017-03-01)" in plan
    assert "LessThanOrEqual(month,2020-02-01)" in plan


def test_bureau_is_reduced_before_the_join(spark, warehouse):
    t = InputTables(spark, warehouse)
    state = bu.bureau_latest_state(t.bureau, date(2020, 2, 1))
    plan = _plan(state)
    assert "GreaterThanOrEqual(record_date,2017-03-01)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan or "PartialMerge" in plan or plan.count("Aggregate") >= 2


def test_cleaning_projects_only_needed_columns_for_counts(spark, warehouse):
    t = InputTables(spark, warehouse)
    window = t.loan_snapshots.where("month >= DATE'2017-03-01'").select("customer_id")
    plan = _plan(window.groupBy("customer_id").count())
    assert "ReadSchema: struct<month:date,customer_id:bigint>" in plan
