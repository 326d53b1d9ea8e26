"""Delinquency buckets and roll rates of active unsecured loans.

Buckets are counts per month, so the roll-rate window runs over a few hundred
monthly rows per segment. Months are first placed on a gap-free calendar per
segment: a lag of k rows is then exactly k calendar months, and a month with
no loans gives a NULL rate instead of shifting the comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import month_spine
from loanwatch.functions.numeric import ratio
from loanwatch.functions.windows import by_month
from loanwatch.operators.snapshots import CLEAN_LOAN_SNAPSHOTS_SQL

UNSECURED = "신용"
FIRST_BUCKET_MONTH = date(2006, 1, 1)
BUCKETS = ["current_n", "bucket1_n", "bucket2_n", "bucket3_n", "bucket4_n"]
ROLLS = ["roll1", "roll2", "roll3", "roll4"]


def active_unsecured(clean: DataFrame, start: date, as_of: date, product: str = UNSECURED) -> DataFrame:
    """Open unsecured loan-months from ``start`` to ``as_of``."""
    return clean.where((F.col("product") == product) & (F.col("balance") > 0)
                       & F.col("month").between(F.lit(start), F.lit(as_of)))


def delinquency_buckets(clean: DataFrame, as_of: date, start: date = FIRST_BUCKET_MONTH,
                        first_cohort: date = FIRST_BUCKET_MONTH, product: str = UNSECURED,
                        by: Sequence[str] = ()) -> DataFrame:
    """Loans per month by exact payment periods past due 0 to 4."""
    loans = active_unsecured(clean, start, as_of, product).where(
        F.col("orig_date") >= F.lit(first_cohort))
    ppd = F.col("ppd")
    return loans.groupBy(*by, "month").agg(
        *[F.count_if(ppd == k).alias(name) for k, name in enumerate(BUCKETS)])


def on_calendar(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left-join a monthly series onto every month from its first to its last, per segment."""
    bounds = series.groupBy(*by).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(*by, F.explode(month_spine(F.col("lo"), F.col("hi"))).alias("month"))
    return spine.join(series, [*by, "month"], "left")


def roll_rates(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``roll_k = 100 * bucket_k / current`` of k calendar months earlier.

    A ratio of totals, not of loan-level transitions; NULL when the earlier
    month has no row or no current loans.
    """
    w = by_month(by)
    filled = on_calendar(buckets, by).withColumn("_present", F.col("current_n").isNotNull())
    rolls = filled.select(
        *by, "month", "_present",
        *[ratio(F.col(f"bucket{k}_n") * 100, F.lag("current_n", k).over(w)).alias(f"roll{k}")
          for k in range(1, 5)])
    return rolls.where("_present").drop("_present")


def _buckets_sql(segment: str = "") -> str:
    key = f"{segment}, " if segment else ""
    return f"""
SELECT {key}month,
       CAST(count(*) FILTER (WHERE ppd = 0) AS BIGINT) AS current_n,
       CAST(count(*) FILTER (WHERE ppd = 1) AS BIGINT) AS bucket1_n,
       CAST(count(*) FILTER (WHERE ppd = 2) AS BIGINT) AS bucket2_n,
       CAST(count(*) FILTER (WHERE ppd = 3) AS BIGINT) AS bucket3_n,
       CAST(count(*) FILTER (WHERE ppd = 4) AS BIGINT) AS bucket4_n
FROM clean
WHERE product = '신용' AND balance > 0
  AND month BETWEEN DATE '2006-01-01' AND DATE '2020-02-01'
  AND orig_date >= DATE '2006-01-01'
GROUP BY ALL
"""


def _rolls_sql(segment: str = "") -> str:
    key = f"{segment}, " if segment else ""
    on = f"p.{segment} = b.{segment} AND " if segment else ""
    lags = ",\n       ".join(
        f"100 * b.bucket{k}_n / nullif((SELECT p.current_n FROM buckets p WHERE {on}"
        f"p.month = b.month - INTERVAL {k} MONTH), 0) AS roll{k}" for k in range(1, 5))
    sel = f"b.{segment}, " if segment else ""
    return f"""WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
buckets AS ({_buckets_sql(segment)})
SELECT {sel}b.month,
       {lags}
FROM buckets b"""


DELINQUENCY_BUCKETS_SQL = f"WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL})\n{_buckets_sql()}"
ROLL_RATES_SQL = _rolls_sql()
ROLL_RATES_BY_SEGMENT_SQL = _rolls_sql("area_code")
