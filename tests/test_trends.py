from datetime import date

import pytest

from loanwatch.operators import trends
from loanwatch.plans import entrypoints as ep

from helpers import duck, same_rows


def _rates(spark, values):
    return spark.createDataFrame([("A01", date(2019, m, 1), v) for m, v in values], "area_code string, month date, dq_rate_n double")


def test_direction_of_three_months(spark):
    rates = _rates(spark, [(1, 0.1), (2, 0.2), (3, 0.31), (4, 0.1), (6, 0.2), (7, 0.2), (8, 0.2), (9, None)])
    got = {r.month.month: r for r in trends.delinquency_trends(rates, windows={3: 6.313752}).collect()}
    assert {m: r.updn for m, r in got.items()} == {1: None, 2: None, 3: "up", 4: "flat", 6: None, 7: None, 8: "flat", 9: None}
    assert got[3].slope == pytest.approx(0.105)
    assert got[3].sup - got[3].slope == pytest.approx(6.313752 * (0.01 ** 2 / 6 / 2) ** 0.5)
    assert (got[8].slope, got[8].slw, got[8].sup) == (0, 0, 0)
    assert (got[6].slope, got[6].slw, got[6].sup) == (None, None, None)


def test_against_sql(spark, warehouse):
    same_rows(ep.area_delinquency_trends(spark, warehouse).collect(),
              duck(warehouse).execute(trends.AREA_DELINQUENCY_TRENDS_SQL).fetchall(), rel=1e-7)
