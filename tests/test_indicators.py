import os
import tempfile
from datetime import date

import pytest

from loanwatch.operators import indicators as ind
from loanwatch.plans import entrypoints as ep
from loanwatch.schemas import HOUSING, INDICATORS
from loanwatch.sources.tables import read_indicator_csv, read_series_text

from helpers import duck, same_rows


def _feed(spark, rows):
    return spark.createDataFrame([(t, "stat", c, "name", "n2", None, v) for t, c, v in rows], INDICATORS)


def test_parse_before_max_and_fill_forward(spark):
    feed = _feed(spark, [("201901", "FMB", " 9.5"), ("201901", "FMB", "10.2 "), ("201902", "FMB", "-"),
                         ("201903", "FMB", ""), ("201904", "FMB", "3"), ("201902", "MO3AC", "1.5")])
    got = {r.month.month: (r.exp_inflation, r.card_dq)
           for r in ind.macro_indicator_series(feed, date(2019, 5, 1)).collect()}
    assert got == {1: (10.2, None), 2: (10.2, 1.5), 3: (10.2, 1.5), 4: (3.0, 1.5), 5: (3.0, 1.5)}


def test_housing_dates_lines(spark):
    lines = spark.createDataFrame([(1, "30.2"), (229, " n/a"), (230, "")] +
                                  [(i, str(i)) for i in range(231, 234)], HOUSING)
    got = {r.month: r.housing_index for r in ind.housing_series(lines).collect()}
    assert got == {date(2005, 1, 1): None, date(2005, 2, 1): None, date(2005, 3, 1): 231.0,
                   date(2005, 4, 1): 232.0, date(2005, 5, 1): 233.0}


@pytest.mark.parametrize("name, sql", [("macro_indicator_series", ind.MACRO_INDICATOR_SERIES_SQL),
                                       ("housing_series", ind.HOUSING_SERIES_SQL)])
def test_against_sql(spark, warehouse, name, sql):
    same_rows(getattr(ep, name)(spark, warehouse).collect(), duck(warehouse).execute(sql).fetchall())


def test_cp949_csv_and_text_series(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv = os.path.join(folder, "feed.csv")
    with open(csv, "w", encoding="cp949") as f:
        f.write("time,stat_name,item_code1,item_name1,item_name2,item_name3,data_value\n")
        f.write("201901,기대인플레이션,FMB,기대인플레이션율,전국,,2.5\n")
    (row,) = read_indicator_csv(spark, csv).collect()
    assert row.item_name1 == "기대인플레이션율" and row.data_value == "2.5" and row.item_name3 is None
    txt = os.path.join(folder, "housing.txt")
    with open(txt, "w") as f:
        f.write("30.2\nn/a\n31.0\n")
    got = [(r.line_no, r.line) for r in read_series_text(spark, txt).orderBy("line_no").collect()]
    assert got == [(1, "30.2"), (2, "n/a"), (3, "31.0")]
