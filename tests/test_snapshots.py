from datetime import date, datetime

from loanwatch.operators import snapshots as sn
from loanwatch.schemas import LOAN_SNAPSHOTS

from helpers import duck, same_rows


def _rows(spark, rows):
    return spark.createDataFrame(rows, LOAN_SNAPSHOTS)


def _r(loan, ppd, bal, wo, loaded, subclass="11", orig=date(2019, 1, 5)):
    return (loan, date(2019, 3, 1), orig, 7, loan, subclass, "신용", "A01", ppd, bal, wo, loaded)


def test_latest_delivery_wins_and_ties_take_largest(spark):
    t1, t2 = datetime(2019, 4, 2), datetime(2019, 6, 1)
    rows = [
        _r(1, 0, 100, 0, t1), _r(1, 2, 90, 0, t2),           # later correction wins
        _r(2, 1, 50, 0, t1), _r(2, 1, 50, 0, t1),            # exact re-sent copy
        _r(3, None, 70, 0, t2), _r(3, 1, 60, 0, t2),         # same time: larger ppd, NULL lowest
        _r(4, 1, 10, None, t1), _r(4, 1, 10, 5, t1),         # then writeoff
    ]
    got = {r.loan_id: (r.ppd, r.balance, r.writeoff)
           for r in sn.clean_loan_snapshots(_rows(spark, rows)).collect()}
    assert got == {1: (2, 90, 0), 2: (1, 50, 0), 3: (1, 60, 0), 4: (1, 10, 5)}


def test_cleaning_ignores_row_order_and_partitioning(spark, warehouse):
    df = spark.read.schema(LOAN_SNAPSHOTS).parquet(f"{warehouse}/loan_snapshots.parquet")
    a = sn.clean_loan_snapshots(df).collect()
    b = sn.clean_loan_snapshots(df.orderBy("loaded_at", ascending=False).repartition(7)).collect()
    same_rows(a, b)


def test_quarantine_takes_first_reason(spark):
    t = datetime(2019, 4, 2)
    rows = [
        _r(1, None, -5, None, t),                            # ppd_null before balance_negative
        _r(2, 0, -5, 0, t),                                   # balance_negative
        _r(3, 0, 5, -1, t),                                   # writeoff_negative
        _r(4, 0, 5, 0, t, orig=date(2019, 3, 31)),            # last day of month is fine
        _r(5, 0, 5, 0, t, orig=date(2019, 4, 1)),             # after month
        _r(6, 0, 5, 0, t, subclass=None),
        _r(7, 0, 5, 0, t), _r(7, 0, 5, 0, t),                 # clean repeats are not returned
    ]
    got = sorted((r.loan_id, r.reason) for r in sn.quarantine_snapshot_rows(_rows(spark, rows)).collect())
    assert got == [(1, "ppd_null"), (2, "balance_negative"), (3, "writeoff_negative"),
                   (5, "orig_after_month"), (6, "subclass_null")]


def test_against_sql(spark, warehouse):
    df = spark.read.schema(LOAN_SNAPSHOTS).parquet(f"{warehouse}/loan_snapshots.parquet")
    con = duck(warehouse)
    same_rows(sn.clean_loan_snapshots(df).collect(), con.execute(sn.CLEAN_LOAN_SNAPSHOTS_SQL).fetchall())
    same_rows(sn.quarantine_snapshot_rows(df).collect(),
              con.execute(sn.QUARANTINE_SNAPSHOT_ROWS_SQL).fetchall())
