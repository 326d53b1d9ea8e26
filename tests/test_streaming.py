from datetime import date, datetime

import pytest
from loanwatch.operators import snapshots as sn
from loanwatch.operators import vintage as vc
from loanwatch.plans.incremental import merge_new_rows
from loanwatch.schemas import LOAN_SNAPSHOTS
from loanwatch.sources.stage import Workspace

from helpers import same_rows


def _row(loan, month, ppd, bal, loaded, orig=date(2018, 1, 10)):
    return (loan, month, orig, 100 + loan, loan, "11", "신용", "A01", ppd, bal, 0, loaded)


# Made-up deliveries: a late row, a correction that moves a loan out of the
# delinquent count, an exact re-sent copy, and a correction that closes the
# only loan of a cell (the cell must disappear).
DELIVERIES = [
    [_row(1, date(2019, 1, 1), 0, 100, datetime(2019, 2, 1)),
     _row(2, date(2019, 1, 1), 3, 50, datetime(2019, 2, 1)),
     _row(3, date(2019, 2, 1), 0, 70, datetime(2019, 3, 1), orig=date(2018, 5, 2))],
    [_row(2, date(2019, 1, 1), 0, 50, datetime(2019, 6, 1)),
     _row(1, date(2019, 1, 1), 0, 100, datetime(2019, 2, 1)),
     _row(4, date(2019, 1, 1), 2, 40, datetime(2019, 9, 1))],
    [_row(3, date(2019, 2, 1), 0, 0, datetime(2019, 10, 1), orig=date(2018, 5, 2))],
]


def _all_rows(spark):
    return spark.createDataFrame([r for batch in DELIVERIES for r in batch], LOAN_SNAPSHOTS)


class _Stopped(Exception):
    pass


def test_incremental_merge_is_idempotent(spark):
    ws = Workspace.fresh(spark, "merge-test")
    rows = _all_rows(spark)
    cut = datetime(2019, 5, 1)
    merge_new_rows(ws, rows.where(rows.loaded_at < cut))
    once = merge_new_rows(ws, rows.where(rows.loaded_at >= cut)).collect()
    twice = merge_new_rows(ws, rows.where(rows.loaded_at >= cut)).collect()
    expected = vc.vintage_cube(vc.vintage_scope(sn.clean_loan_snapshots(rows))).collect()
    same_rows(once, expected)
    same_rows(twice, expected)
