"""What the risk groups of borrowers are worth: later delinquency, states carried over gaps, distinct borrowers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwatch.functions.dates import add_months, month_spine
from loanwatch.functions.numeric import ratio
from loanwatch.operators.bureau import (CLEAN_LOAN_SNAPSHOTS_SQL, FIRST_BUREAU_MONTH, FLAGS, LOAN_RISK_ENRICHMENT_SQL,
                                        bureau_latest_state, loan_risk_enrichment, risk_flags)
from loanwatch.operators.rollrates import active_unsecured
from loanwatch.operators.snapshots import clean_loan_snapshots

GROUP = ["grade", *FLAGS]


def risk_flag_outcomes(snapshots: DataFrame, bureau: DataFrame, applications: DataFrame, credit_info: DataFrame,
                       as_of: date, start: date = FIRST_BUREAU_MONTH, ahead: int = 6) -> DataFrame:
    """How many current loans of each grade and flags are two periods past due, or written off, within ``ahead`` months.

    Only months whose next ``ahead`` months have closed by ``as_of`` count. The snapshots are shuffled once, by
    loan: cleaning them and looking ahead both work within that partitioning.
    """
    rows = snapshots.where(F.col("month").between(F.lit(start), F.lit(as_of))).repartition("loan_id")
    number = F.year("month") * 12 + F.month("month")
    later = Window.partitionBy("loan_id").orderBy("_number").rangeBetween(1, ahead)
    fails = F.coalesce(((F.col("balance") > 0) & (F.col("ppd") >= 2)) | (F.col("writeoff") > 0), F.lit(False))
    followed = clean_loan_snapshots(rows).withColumn("_number", number).withColumn(
        "bad", F.coalesce(F.max(fails).over(later), F.lit(False)))
    last = add_months(as_of, -ahead)
    graded = loan_risk_enrichment(followed.where("ppd = 0"), bureau_latest_state(bureau, last), applications, credit_info,
                                  last, start, keep=("bad",))
    counted = graded.select("loan_id", "month", *GROUP, "bad").distinct()
    return counted.groupBy(*GROUP).agg(F.count("*").alias("loan_months_n"), F.count_if("bad").alias("bad_n")).withColumn(
        "bad_share", ratio(F.col("bad_n"), F.col("loan_months_n")))


def carry_bureau_state_forward(clean: DataFrame, bureau: DataFrame, as_of: date, max_age: int = 2,
                               start: date = FIRST_BUREAU_MONTH) -> DataFrame:
    """Active unsecured loan-months with their borrower's latest bureau state of that or up to ``max_age`` earlier months.

    Each state is first repeated for the months it is the latest in, at most ``max_age`` + 1 rows, so that
    the loans need only a join on customer and month, which spreads a customer with very many loans over the months.
    """
    states = bureau_latest_state(bureau, as_of, date(1900, 1, 1))
    following = F.add_months(F.lead("month").over(Window.partitionBy("customer_id").orderBy("month")), -1)
    until = F.least(F.add_months("month", max_age), following, F.lit(as_of))  # ignores a missing next state
    valid = states.withColumn("until", until).select(
        "customer_id", F.explode(month_spine(F.col("month"), F.col("until"))).alias("month"),
        F.col("month").alias("state_month"), "grade", *[f.alias(n) for f, n in zip(risk_flags(), FLAGS)])
    loans = active_unsecured(clean, start, as_of).select("loan_id", "month", "customer_id")
    return loans.join(valid, ["customer_id", "month"], "left").select(
        "loan_id", "month", "customer_id", "state_month", "grade", *[F.coalesce(f, F.lit(0)).alias(f) for f in FLAGS])


def borrower_summaries(enriched: DataFrame, precision: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct borrowers of each month and risk group, at most 2^``precision`` bytes.

    Estimates from merged sketches have a standard error of about 0.8% at the default precision.
    """
    return enriched.groupBy("month", *GROUP).agg(F.hll_sketch_agg("customer_id", precision).alias("borrowers"))


def distinct_borrowers(summaries: DataFrame, spans: Sequence[tuple[date, date]]) -> DataFrame:
    """Distinct borrowers of each risk group over each span of months (first, last), from stored summaries alone."""
    wanted = summaries.sparkSession.createDataFrame(list(spans), "first_month date, last_month date")
    inside = F.col("month").between(F.col("first_month"), F.col("last_month"))
    return (summaries.join(F.broadcast(wanted), inside).groupBy("first_month", "last_month", *GROUP)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("borrowers")).cast("double").alias("borrowers")))


RISK_FLAG_OUTCOMES_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}), enriched AS ({LOAN_RISK_ENRICHMENT_SQL}),
months AS (
  SELECT DISTINCT e.loan_id, e.month, e.grade, e.multi_debt, e.latent_default, e.low_credit
  FROM enriched e JOIN clean c ON c.loan_id = e.loan_id AND c.month = e.month AND c.ppd = 0
  WHERE e.month <= DATE '2019-08-01'),
judged AS (
  SELECT m.*, EXISTS (SELECT 1 FROM clean c WHERE c.loan_id = m.loan_id AND c.month > m.month
                      AND c.month <= m.month + INTERVAL 6 MONTH
                      AND ((c.balance > 0 AND c.ppd >= 2) OR c.writeoff > 0)) AS bad
  FROM months m)
SELECT grade, multi_debt, latent_default, low_credit, count(*) AS loan_months_n,
       count(*) FILTER (WHERE bad) AS bad_n, count(*) FILTER (WHERE bad) / count(*) AS bad_share
FROM judged GROUP BY ALL
"""

CARRY_BUREAU_STATE_FORWARD_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
latest AS (
  SELECT *, date_trunc('month', record_date)::DATE AS month FROM bureau
  WHERE record_date < DATE '2020-03-01'
  QUALIFY record_date = max(record_date) OVER (PARTITION BY customer_id, date_trunc('month', record_date))),
states AS (
  SELECT customer_id, month, max(grade) AS grade, max(open_loans) AS open_loans,
         max(days_past_due) AS days_past_due, max(low_credit_amount) AS low_credit_amount
  FROM latest GROUP BY customer_id, month),
loans AS (
  SELECT l.loan_id, l.month, l.customer_id,
         (SELECT max(s.month) FROM states s WHERE s.customer_id = l.customer_id
          AND s.month BETWEEN l.month - INTERVAL 2 MONTH AND l.month) AS state_month
  FROM clean l WHERE l.month BETWEEN DATE '2017-03-01' AND DATE '2020-02-01'
    AND l.product = '신용' AND l.balance > 0)
SELECT l.loan_id, l.month, l.customer_id, l.state_month, s.grade,
       CASE WHEN s.open_loans >= 3 THEN 1 ELSE 0 END AS multi_debt,
       CASE WHEN s.days_past_due >= 30 THEN 1 ELSE 0 END AS latent_default,
       CASE WHEN s.low_credit_amount > 0 THEN 1 ELSE 0 END AS low_credit
FROM loans l LEFT JOIN states s ON l.customer_id = s.customer_id AND l.state_month = s.month
"""

DISTINCT_BORROWERS_SQL = f"""
WITH enriched AS ({LOAN_RISK_ENRICHMENT_SQL}),
spans AS (SELECT unnest(generate_series(DATE '2017-03-01', DATE '2020-02-01', INTERVAL 1 MONTH))::DATE AS first_month)
SELECT first_month, DATE '2020-02-01' AS last_month, grade, multi_debt, latent_default, low_credit,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS borrowers
FROM spans JOIN enriched ON month >= first_month GROUP BY ALL
"""
