"""What becomes of single loans: moves between delinquency states, and cohorts at equal age.

Both follow a loan over its months, so the deliveries are shuffled once, by loan: cleaning
them and looking along each loan's months both work within that partitioning. A loan has
one row a month, which bounds the rows of a key by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwatch.functions.dates import whole_months
from loanwatch.operators.rollrates import FIRST_BUCKET_MONTH, UNSECURED
from loanwatch.operators.snapshots import CLEAN_LOAN_SNAPSHOTS_SQL, clean_loan_snapshots
from loanwatch.operators.vintage import FIRST_COHORT, VINTAGE_SUBCLASSES

#: Periods past due from which a loan counts as one state.
LAST_STATE = 5


def loan_state() -> Column:
    """``writeoff``, ``closed``, ``unknown``, or the periods past due as text, ``5+`` from five on."""
    ppd = F.col("ppd")
    return (F.when(F.col("writeoff") > 0, "writeoff").when(F.col("balance") <= 0, "closed")
            .when(ppd.isNull(), "unknown").when(ppd >= LAST_STATE, f"{LAST_STATE}+")
            .otherwise(F.greatest(ppd, F.lit(0)).cast("string")))


def loan_state_transitions(snapshots: DataFrame, as_of: date, start: date = FIRST_BUCKET_MONTH,
                           product: str = UNSECURED) -> DataFrame:
    """Open loans of ``product`` per month by their state then and one calendar month later.

    A loan without a row in the next month moves to ``absent``. ``share`` is of all
    loans that start the month in the same state.
    """
    rows = snapshots.where(F.col("month").between(F.lit(start), F.lit(as_of))).repartition("loan_id")
    along = Window.partitionBy("loan_id").orderBy("month")
    follows = F.lead("month").over(along) == F.add_months("month", 1)
    moves = clean_loan_snapshots(rows).withColumn("from_state", loan_state()).withColumn(
        "to_state", F.when(follows, F.lead("from_state").over(along)).otherwise("absent"))
    opened = moves.where((F.col("product") == product) & (F.col("balance") > 0)
                         & (F.col("orig_date") >= F.lit(start)) & (F.col("month") < F.lit(as_of)))
    counts = opened.groupBy("month", "from_state", "to_state").agg(F.count(F.lit(1)).alias("loans_n"))
    alike = Window.partitionBy("month", "from_state")
    return counts.withColumn("share", F.col("loans_n") / F.sum("loans_n").over(alike))


def vintage_delinquency_curves(snapshots: DataFrame, as_of: date, first_cohort: date = FIRST_COHORT,
                               subclasses: Sequence[str] = VINTAGE_SUBCLASSES) -> DataFrame:
    """Share of each cohort's loans that were ever two periods past due or written off, by months on books."""
    rows = snapshots.where(F.col("month") <= F.lit(as_of)).repartition("loan_id")
    reached = ((F.col("balance") > 0) & (F.col("ppd") >= 2)) | (F.col("writeoff") > 0)
    loans = clean_loan_snapshots(rows).groupBy("loan_id").agg(
        F.min("orig_date").alias("opened"), F.max(F.col("subclass").isin(*subclasses)).alias("in_scope"),
        F.min(F.when(reached, F.col("month"))).alias("month"))
    loans = loans.where(F.col("in_scope") & F.col("opened").between(F.lit(first_cohort), F.last_day(F.lit(as_of))))
    loans = loans.withColumn("cohort", F.trunc("opened", "MM"))
    mob = F.when(F.col("month").isNotNull(), F.greatest(whole_months("month", "cohort"), F.lit(0)))
    steps = loans.groupBy("cohort", mob.alias("mob")).agg(F.count(F.lit(1)).alias("n"))
    # a cohort has at most one step for each month
    curves = steps.groupBy("cohort").agg(F.sum("n").alias("loans_n"), F.collect_list(F.struct("mob", "n")).alias("steps"))
    ages = F.sequence(F.lit(0), whole_months("as_of", "cohort"))
    curve = curves.withColumn("as_of", F.lit(as_of)).withColumn("mob", F.explode(ages)).withColumn("reached_n", F.aggregate(
        F.filter("steps", lambda s: s.mob <= F.col("mob")), F.lit(0).cast("long"), lambda total, s: total + s.n))
    return curve.select("cohort", "mob", "loans_n", "reached_n", (F.col("reached_n") / F.col("loans_n")).alias("reached_share"))


LOAN_STATE_TRANSITIONS_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
states AS (
  SELECT *, CASE WHEN writeoff > 0 THEN 'writeoff' WHEN balance <= 0 THEN 'closed'
                 WHEN ppd IS NULL THEN 'unknown' WHEN ppd >= 5 THEN '5+' WHEN ppd < 1 THEN '0'
                 ELSE CAST(ppd AS VARCHAR) END AS state
  FROM clean),
moves AS (
  SELECT a.month, a.state AS from_state, coalesce(b.state, 'absent') AS to_state, CAST(count(*) AS BIGINT) AS loans_n
  FROM states a LEFT JOIN states b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.product = '신용' AND a.balance > 0 AND a.orig_date >= DATE '2006-01-01'
    AND a.month BETWEEN DATE '2006-01-01' AND DATE '2020-01-01'
  GROUP BY ALL)
SELECT *, loans_n / sum(loans_n) OVER (PARTITION BY month, from_state) AS share FROM moves
"""

VINTAGE_DELINQUENCY_CURVES_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
loans AS (
  SELECT date_trunc('month', min(orig_date))::DATE AS cohort,
         min(month) FILTER (WHERE (balance > 0 AND ppd >= 2) OR writeoff > 0) AS reached
  FROM clean WHERE month <= DATE '2020-02-01' GROUP BY loan_id
  HAVING min(orig_date) >= DATE '2006-01-01' AND bool_or(subclass IN ('11', '12'))),
ages AS (
  SELECT *, CAST(unnest(generate_series(0, date_diff('month', cohort, DATE '2020-02-01'))) AS INTEGER) AS mob FROM loans)
SELECT cohort, mob, CAST(count(*) AS BIGINT) AS loans_n,
       CAST(count(*) FILTER (WHERE date_diff('month', cohort, reached) <= mob) AS BIGINT) AS reached_n,
       count(*) FILTER (WHERE date_diff('month', cohort, reached) <= mob) / count(*) AS reached_share
FROM ages GROUP BY cohort, mob
"""
