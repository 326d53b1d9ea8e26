"""Shared assertions: Spark rows against DuckDB rows, order-free, with float tolerance."""

import math
from datetime import date

import duckdb

TABLES = ["loan_snapshots", "bureau", "applications", "credit_info", "indicators", "housing",
          "exposure_history"]


def duck(warehouse: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{warehouse}/{t}.parquet'")
    return con


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(actual, expected, rel=1e-9):
    a = sorted([tuple(r) for r in actual], key=_key)
    b = sorted([tuple(r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


def month(y, m):
    return date(y, m, 1)
