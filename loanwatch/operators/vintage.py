"""Vintage cube and portfolio delinquency rates.

The cube has one row per closing month and origination month (cohort) with
six counts and six balances; ``mob`` (months on books) follows from the two.
It is a single partially-aggregated ``groupBy`` over the cleaned snapshots,
so its size is bounded by the calendar, not by the number of loans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwatch.functions.dates import month_spine, month_start, whole_months
from loanwatch.functions.numeric import in_units, ratio
from loanwatch.operators.snapshots import CLEAN_LOAN_SNAPSHOTS_SQL, version_rank

FIRST_PERIOD = date(2007, 1, 1)
FIRST_COHORT = date(2006, 1, 1)
VINTAGE_SUBCLASSES = ("11", "12")

CUBE_COUNTS = ["active_n", "dq1_n", "dq2_n", "gross_n", "gross_dq1_n", "gross_dq2_n"]
CUBE_BALANCES = ["active_bal", "dq1_bal", "dq2_bal", "gross_bal", "gross_dq1_bal", "gross_dq2_bal"]
CUBE_COLUMNS = ["month", "cohort", "mob"] + CUBE_COUNTS + CUBE_BALANCES


def vintage_scope(clean: DataFrame, first_period: date = FIRST_PERIOD,
                  subclasses: Sequence[str] = VINTAGE_SUBCLASSES,
                  first_cohort: date = FIRST_COHORT) -> DataFrame:
    """Rows of the vintage study: recent months, unsecured subclasses, open or written off."""
    return clean.where(
        (F.col("month") >= F.lit(first_period))
        & F.col("subclass").isin(*subclasses)
        & ((F.col("balance") > 0) | (F.col("writeoff") > 0))
        & (F.col("orig_date") >= F.lit(first_cohort)))


def cube_measures() -> list:
    """The twelve measures; a comparison with NULL is false, a NULL term adds nothing."""
    ppd, bal, wo = F.col("ppd"), F.col("balance"), F.col("writeoff")
    gross = bal + wo
    return [
        F.count_if(bal > 0).alias("active_n"),
        F.count_if((ppd >= 1) & (bal > 0)).alias("dq1_n"),
        F.count_if((ppd >= 2) & (bal > 0)).alias("dq2_n"),
        F.count(F.lit(1)).alias("gross_n"),
        F.count_if((ppd >= 1) | (wo > 0)).alias("gross_dq1_n"),
        F.count_if((ppd >= 2) | (wo > 0)).alias("gross_dq2_n"),
        F.sum(bal).alias("active_bal"),
        F.sum(F.when(ppd >= 1, bal)).alias("dq1_bal"),
        F.sum(F.when(ppd >= 2, bal)).alias("dq2_bal"),
        F.sum(gross).alias("gross_bal"),
        F.sum(F.when((ppd >= 1) | (wo > 0), gross)).alias("gross_dq1_bal"),
        F.sum(F.when((ppd >= 2) | (wo > 0), gross)).alias("gross_dq2_bal"),
    ]


def vintage_cube(scoped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cube of counts and balances per ``(*by, month, cohort)``; balances in 10^8 won.

    Sums stay integers until the final cast, so results are exact and
    independent of the summation order.
    """
    keyed = scoped.withColumn("cohort", month_start("orig_date"))
    cube = keyed.groupBy(*by, "month", "cohort").agg(*cube_measures())
    return cube.select(
        *by, "month", "cohort", whole_months("month", "cohort").alias("mob"),
        *[F.col(c) for c in CUBE_COUNTS],
        *[in_units(F.col(c)).alias(c) for c in CUBE_BALANCES])


def delinquency_rates(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of active loans and balance two or more periods late, per month."""
    return (cube.groupBy(*by, "month")
            .agg(ratio(F.sum("dq2_n"), F.sum("active_n")).alias("dq_rate_n"),
                 ratio(F.sum("dq2_bal"), F.sum("active_bal")).alias("dq_rate_bal")))


def _cube_sql(segment: str = "") -> str:
    key = f"{segment}, " if segment else ""
    return f"""
SELECT {key}month, cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS mob,
       CAST(count(*) FILTER (WHERE balance > 0) AS BIGINT) AS active_n,
       CAST(count(*) FILTER (WHERE ppd >= 1 AND balance > 0) AS BIGINT) AS dq1_n,
       CAST(count(*) FILTER (WHERE ppd >= 2 AND balance > 0) AS BIGINT) AS dq2_n,
       CAST(count(*) AS BIGINT) AS gross_n,
       CAST(count(*) FILTER (WHERE ppd >= 1 OR writeoff > 0) AS BIGINT) AS gross_dq1_n,
       CAST(count(*) FILTER (WHERE ppd >= 2 OR writeoff > 0) AS BIGINT) AS gross_dq2_n,
       CAST(sum(balance) AS DOUBLE) / 100000000 AS active_bal,
       CAST(sum(balance) FILTER (WHERE ppd >= 1) AS DOUBLE) / 100000000 AS dq1_bal,
       CAST(sum(balance) FILTER (WHERE ppd >= 2) AS DOUBLE) / 100000000 AS dq2_bal,
       CAST(sum(balance + writeoff) AS DOUBLE) / 100000000 AS gross_bal,
       CAST(sum(balance + writeoff) FILTER (WHERE ppd >= 1 OR writeoff > 0) AS DOUBLE)
         / 100000000 AS gross_dq1_bal,
       CAST(sum(balance + writeoff) FILTER (WHERE ppd >= 2 OR writeoff > 0) AS DOUBLE)
         / 100000000 AS gross_dq2_bal
FROM (SELECT *, date_trunc('month', orig_date)::DATE AS cohort FROM clean
      WHERE month >= DATE '2007-01-01' AND subclass IN ('11', '12')
        AND (balance > 0 OR writeoff > 0) AND orig_date >= DATE '2006-01-01')
GROUP BY ALL
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),\n" + body


VINTAGE_CUBE_SQL = _with_clean(f"cube AS ({_cube_sql()})\nSELECT * FROM cube")
VINTAGE_CUBE_BY_SEGMENT_SQL = _with_clean(f"cube AS ({_cube_sql('area_code')})\nSELECT * FROM cube")
DELINQUENCY_RATES_SQL = _with_clean(f"""cube AS ({_cube_sql()})
SELECT month, sum(dq2_n) / nullif(sum(active_n), 0) AS dq_rate_n,
       sum(dq2_bal) / nullif(sum(active_bal), 0) AS dq_rate_bal
FROM cube GROUP BY month""")
DELINQUENCY_RATES_BY_SEGMENT_SQL = _with_clean(f"""cube AS ({_cube_sql('area_code')})
SELECT area_code, month, sum(dq2_n) / nullif(sum(active_n), 0) AS dq_rate_n,
       sum(dq2_bal) / nullif(sum(active_bal), 0) AS dq_rate_bal
FROM cube GROUP BY area_code, month""")


def seen_versions(snapshots: DataFrame) -> DataFrame:
    """Deliveries that the cleaning rule picks at some close, from ``vis_from`` until before ``vis_to`` (NULL: for good)."""
    loaded = F.trunc(F.col("loaded_at").cast("date"), "MM")
    visible = F.greatest(F.col("month"), F.add_months(loaded, -1))
    w = Window.partitionBy("loan_id", "month").orderBy(version_rank(snapshots))
    versions = snapshots.withColumn("vis_from", visible).withColumn(
        "vis_to", F.lead("vis_from").over(w))
    return versions.where(F.col("vis_to").isNull() | (F.col("vis_to") > F.col("vis_from")))


def seen_at(versions: DataFrame, as_of: date) -> DataFrame:
    """Of ``seen_versions``, the current row of every loan-month at the close of ``as_of``."""
    close = F.lit(as_of)
    return versions.where((F.col("vis_from") <= close) & (F.col("vis_to").isNull() | (F.col("vis_to") > close))).drop("vis_from", "vis_to")


def delinquency_rates_as_seen(snapshots: DataFrame, as_of_months: Sequence[date]) -> DataFrame:
    """Delinquency rates per ``(as_of, month)`` from the rows loaded by each as-of close.

    A delivery is visible at ``as_of`` when its month is at most ``as_of``
    and it was loaded before the first day of the second month after
    ``as_of``: from ``greatest(month, loaded month - 1)`` on. Among visible
    deliveries of a loan-month the cleaning rule picks the best, and since
    later loads are visible later, each delivery is the pick from its own
    visibility month until the next delivery becomes visible. One window over
    loan-months gives those intervals; the measures are summed per
    ``(month, interval)`` and only these few aggregates are spread over the
    as-of months, so the snapshot rows are never copied per as-of month.
    """
    months = sorted({m.replace(day=1) for m in as_of_months})
    live = vintage_scope(seen_versions(snapshots))
    ppd, bal = F.col("ppd"), F.col("balance")
    parts = live.groupBy("month", "vis_from", "vis_to").agg(
        F.count_if((ppd >= 2) & (bal > 0)).alias("dq2_n"), F.count_if(bal > 0).alias("active_n"),
        F.sum(F.when(ppd >= 2, bal)).alias("dq2_bal"), F.sum(bal).alias("active_bal"))
    last = F.lit(months[-1])
    span = month_spine(F.greatest(F.col("vis_from"), F.lit(months[0])),
                       F.least(F.coalesce(F.add_months(F.col("vis_to"), -1), last), last))
    spread = parts.where(F.greatest(F.col("vis_from"), F.lit(months[0])) <= F.least(
        F.coalesce(F.add_months(F.col("vis_to"), -1), last), last))
    spread = spread.withColumn("as_of", F.explode(span)).where(F.col("as_of").isin(*months))
    return spread.groupBy("as_of", "month").agg(
        ratio(F.sum("dq2_n"), F.sum("active_n")).alias("dq_rate_n"),
        ratio(in_units(F.sum("dq2_bal")), in_units(F.sum("active_bal"))).alias("dq_rate_bal"))


def as_of_range(first: date, last: date) -> list[date]:
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = date(m.year + m.month // 12, m.month % 12 + 1, 1)
    return out


DELINQUENCY_RATES_AS_SEEN_SQL = f"""
WITH as_of_months AS (SELECT unnest(generate_series(DATE '2019-03-01', DATE '2020-02-01', INTERVAL 1 MONTH))::DATE AS as_of),
seen AS (
  SELECT a.as_of, s.* FROM as_of_months a JOIN loan_snapshots s
    ON s.month <= a.as_of AND s.loaded_at < (a.as_of + INTERVAL 2 MONTH)),
clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY as_of, loan_id, month
      ORDER BY loaded_at DESC NULLS LAST, ppd DESC NULLS LAST, balance DESC NULLS LAST,
               writeoff DESC NULLS LAST, subclass DESC NULLS LAST, product DESC NULLS LAST,
               orig_date DESC NULLS LAST, customer_id DESC NULLS LAST,
               receipt_no DESC NULLS LAST, area_code DESC NULLS LAST) AS rn
    FROM seen) WHERE rn = 1),
cube AS (
  SELECT as_of, month, date_trunc('month', orig_date) AS cohort,
         count(*) FILTER (WHERE ppd >= 2 AND balance > 0) AS dq2_n,
         count(*) FILTER (WHERE balance > 0) AS active_n,
         CAST(sum(balance) FILTER (WHERE ppd >= 2) AS DOUBLE) / 100000000 AS dq2_bal,
         CAST(sum(balance) AS DOUBLE) / 100000000 AS active_bal
  FROM clean
  WHERE month >= DATE '2007-01-01' AND subclass IN ('11', '12')
    AND (balance > 0 OR writeoff > 0) AND orig_date >= DATE '2006-01-01'
  GROUP BY ALL)
SELECT as_of, month, sum(dq2_n) / nullif(sum(active_n), 0) AS dq_rate_n,
       sum(dq2_bal) / nullif(sum(active_bal), 0) AS dq_rate_bal
FROM cube GROUP BY as_of, month
"""
