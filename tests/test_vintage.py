from datetime import date, datetime

import pytest

from loanwatch.operators import rollrates as rr
from loanwatch.operators import snapshots as sn
from loanwatch.operators import vintage as vc
from loanwatch.plans import entrypoints as ep
from loanwatch.schemas import LOAN_SNAPSHOTS

from helpers import duck, same_rows

UNIT = 100000000


def test_golden_cell(spark):
    m, t = date(2007, 6, 1), datetime(2007, 7, 1)
    loans = [  # loan, orig_date, subclass, ppd, balance, writeoff (balances in 10^8 won)
        (1, date(2007, 1, 31), "11", 0, 1, 0), (2, date(2007, 1, 2), "12", 1, 2, 0),
        (3, date(2007, 1, 15), "11", 2, 3, 0), (4, date(2007, 1, 20), "11", 0, 0, 0.5),
        (5, date(2007, 1, 20), "11", 3, 0, 0), (6, date(2007, 1, 20), "21", 2, 4, 0),
        (7, date(2005, 12, 31), "11", 2, 4, 0), (8, date(2007, 1, 10), "11", None, 1, None),
    ]
    rows = [(k, m, o, k, k, s, "신용", "A01", p, int(b * UNIT),
             None if w is None else int(w * UNIT), t) for k, o, s, p, b, w in loans]
    cube = vc.vintage_cube(vc.vintage_scope(spark.createDataFrame(rows, LOAN_SNAPSHOTS)))
    (cell,) = cube.collect()
    assert cell.mob == 5 and cell.cohort == date(2007, 1, 1)
    assert [cell[c] for c in vc.CUBE_COUNTS] == [4, 2, 1, 5, 3, 2]
    assert [cell[c] for c in vc.CUBE_BALANCES] == pytest.approx([7.0, 5.0, 3.0, 6.5, 5.5, 3.5])
    (rate,) = vc.delinquency_rates(cube).collect()
    assert rate.dq_rate_n == pytest.approx(1 / 4) and rate.dq_rate_bal == pytest.approx(3 / 7)


def test_sum_with_no_terms_is_null(spark):
    rows = [(1, date(2008, 1, 1), date(2007, 1, 1), 1, 1, "11", "신용", "A01", 0, 5, 0,
             datetime(2008, 2, 1))]
    (cell,) = vc.vintage_cube(vc.vintage_scope(spark.createDataFrame(rows, LOAN_SNAPSHOTS))).collect()
    assert cell.dq1_bal is None and cell.gross_dq1_bal is None and cell.active_bal == 5 / UNIT


@pytest.mark.parametrize("name, sql", [
    ("extract_vintage_cube", vc.VINTAGE_CUBE_SQL),
    ("delinquency_rates", vc.DELINQUENCY_RATES_SQL),
    ("vintage_cube_by_segment", vc.VINTAGE_CUBE_BY_SEGMENT_SQL),
    ("delinquency_rates_by_segment", vc.DELINQUENCY_RATES_BY_SEGMENT_SQL),
    ("delinquency_buckets", rr.DELINQUENCY_BUCKETS_SQL),
    ("roll_rates", rr.ROLL_RATES_SQL),
    ("roll_rates_by_segment", rr.ROLL_RATES_BY_SEGMENT_SQL),
])
def test_against_sql(spark, warehouse, name, sql):
    same_rows(getattr(ep, name)(spark, warehouse).collect(), duck(warehouse).execute(sql).fetchall())


def test_segments_add_up(spark, warehouse):
    clean = sn.clean_loan_snapshots(spark.read.schema(LOAN_SNAPSHOTS).parquet(
        f"{warehouse}/loan_snapshots.parquet"))
    whole = vc.vintage_cube(vc.vintage_scope(clean))
    parts = vc.vintage_cube(vc.vintage_scope(clean), ("area_code",))
    summed = parts.groupBy("month", "cohort").sum(*vc.CUBE_COUNTS)
    same_rows(whole.select("month", "cohort", *vc.CUBE_COUNTS).collect(), summed.collect())


def test_roll_rates_golden(spark):
    buckets = spark.createDataFrame(
        [(date(2019, 1, 1), 1000, 10, 1, 0, 0), (date(2019, 2, 1), 800, 20, 5, 0, 0),
         (date(2019, 3, 1), 500, 16, 8, 0, 0)], "month date, current_n bigint, bucket1_n bigint, "
        "bucket2_n bigint, bucket3_n bigint, bucket4_n bigint")
    got = {r.month.month: (r.roll1, r.roll2) for r in rr.roll_rates(buckets).collect()}
    assert got == {1: (None, None), 2: (2.0, None), 3: (2.0, 0.8)}


def test_roll_rates_count_calendar_months(spark):
    buckets = spark.createDataFrame(
        [(date(2019, 1, 1), 1000, 10, 1, 0, 0), (date(2019, 3, 1), 500, 16, 8, 0, 0)],
        "month date, current_n bigint, bucket1_n bigint, bucket2_n bigint, bucket3_n bigint, "
        "bucket4_n bigint")
    got = {r.month.month: (r.roll1, r.roll2) for r in rr.roll_rates(buckets).collect()}
    assert got == {1: (None, None), 3: (None, 0.8)}
