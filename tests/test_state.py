"""State that outlives a session: versions, months closed in turn, and jobs after their input changed."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from loanwatch.plans import entrypoints as ep
from loanwatch.sources.stage import Workspace
from loanwatch.sources.tables import InputTables, tables_at_close

JAN, FEB, MAR = date(2020, 1, 1), date(2020, 2, 1), date(2020, 3, 1)


def rows(spark, *values):
    return spark.createDataFrame(values, "month date, grade int, n long")


def held(table, version=None):
    return sorted(map(tuple, table.read(version).collect()), key=str)


def test_changed_input_is_read_again(spark, data_root):
    folder = f"{Workspace.fresh(spark, 'inputs').root}/tables"
    shutil.copytree(f"{data_root}/odd", folder)
    Path(folder).chmod(0o755)  # the tables may lie in a read-only folder
    before = ep.apc_cells(spark, folder).count()
    assert ep.apc_cells(spark, folder).count() == before
    loans = spark.read.parquet(f"{data_root}/odd/loan_snapshots.parquet").where("area_code < 'A05'")
    loans.write.parquet(f"{folder}/new")
    shutil.move(f"{folder}/loan_snapshots.parquet", f"{folder}/old")
    shutil.move(f"{folder}/new", f"{folder}/loan_snapshots.parquet")
    assert 0 < ep.apc_cells(spark, folder).count() < before


def test_a_close_sees_nothing_later(spark, warehouse):
    seen = tables_at_close(InputTables(spark, warehouse), date(2019, 6, 1))
    last = seen.loan_snapshots.agg(F.max("month"), F.max("loaded_at")).first()
    assert last[0] <= date(2019, 6, 1) and last[1] < datetime(2019, 8, 1)
    assert seen.bureau.agg(F.max("record_date")).first()[0] <= date(2019, 6, 30)
    assert seen.indicators.agg(F.max("time")).first()[0] <= "201906"
    assert seen.housing.count() == min(402, InputTables(spark, warehouse).housing.count())
    assert seen.exposure_history.agg(F.max("month")).first()[0] <= date(2019, 6, 1)
