"""The monthly monitoring table and the approximate portfolio statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import month_spine
from loanwatch.operators.bureau import SHARES
from loanwatch.operators.rollrates import FIRST_BUCKET_MONTH, ROLLS


def calendar(start: date, end: date, spark) -> DataFrame:
    """Every first-of-month from ``start`` to ``end`` (a few hundred rows)."""
    return spark.range(1).select(F.explode(month_spine(F.lit(start), F.lit(end))).alias("month"))


def portfolio_monitoring_report(rates: DataFrame, rolls: DataFrame, shares: DataFrame,
                                as_of: date, start: date = FIRST_BUCKET_MONTH) -> DataFrame:
    """Delinquency rates, roll rates and risk shares side by side on a gap-free calendar.

    All inputs are monthly series, so the calendar and the three joins are
    broadcast-sized; a month missing from a source gives NULLs.
    """
    spine = calendar(start, as_of, rates.sparkSession)
    return (spine.join(rates.select("month", "dq_rate_n", "dq_rate_bal"), "month", "left")
            .join(rolls.select("month", *ROLLS), "month", "left")
            .join(shares.select("month", *SHARES), "month", "left")
            .select("month", "dq_rate_n", "dq_rate_bal", *ROLLS, *SHARES))


def approx_distinct_borrowers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers with a balance, per month.

    The sketch merges map-side, so a customer with a huge number of rows costs
    no more than any other; ``rsd`` = 1% keeps estimates well inside 5%.
    """
    return (clean.where(F.col("balance") > 0).groupBy("month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("borrowers")))


def approx_balance_quantiles_by_cohort(clean: DataFrame, as_of: date,
                                       accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of balance per origination year."""
    rows = clean.where((F.col("month") == F.lit(as_of)) & (F.col("balance") > 0))
    q = F.percentile_approx("balance", [0.5, 0.9], accuracy)
    out = rows.groupBy(F.year("orig_date").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("cohort_year", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"))


def risk_shares_sql(history_sql: str) -> str:
    """Risk shares over the rows of ``history_sql`` (a full exposure-history query)."""
    return f"""
WITH h AS ({history_sql}),
s AS (
  SELECT month,
    sum(CASE WHEN grade IN (0, 8, 9, 10) THEN balance ELSE 0 END) AS subprime_bal,
    sum(CASE WHEN multi_debt = 1 THEN balance ELSE 0 END) AS multi_debt_bal,
    sum(CASE WHEN low_credit = 1 THEN balance ELSE 0 END) AS low_credit_bal,
    sum(CASE WHEN latent_default = 1 THEN balance ELSE 0 END) AS latent_default_bal,
    sum(balance) AS total_bal
  FROM h WHERE grade IS NOT NULL GROUP BY month)
SELECT *, subprime_bal / nullif(total_bal, 0) AS subprime_share,
       multi_debt_bal / nullif(total_bal, 0) AS multi_debt_share,
       low_credit_bal / nullif(total_bal, 0) AS low_credit_share,
       latent_default_bal / nullif(total_bal, 0) AS latent_default_share
FROM s"""


def portfolio_monitoring_report_sql(rates_sql: str, rolls_sql: str, shares_sql: str) -> str:
    return f"""
WITH cal AS (SELECT unnest(generate_series(DATE '2006-01-01', DATE '2020-02-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT c.month, r.dq_rate_n, r.dq_rate_bal, o.roll1, o.roll2, o.roll3, o.roll4,
       s.subprime_share, s.multi_debt_share, s.low_credit_share, s.latent_default_share
FROM cal c
LEFT JOIN ({rates_sql}) r ON r.month = c.month
LEFT JOIN ({rolls_sql}) o ON o.month = c.month
LEFT JOIN ({shares_sql}) s ON s.month = c.month"""
