"""Month-wise refresh of the stored exposure history.

A new batch replaces stored history only for the months it *takes*: its
earliest month, plus every batch month history does not have. Any other
overlapping month keeps its stored rows, so this is not a general upsert.
The taken months are a short list of calendar months (bounded by the batch's
span), so they are broadcast into the semi and anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.schemas import EXPOSURE_COLUMNS, EXPOSURE_KEYS


def new_batch_months(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Months of ``batch`` that will replace history, with reason ``first`` or ``new``."""
    batch_months = batch.select("month").distinct()
    first = batch_months.agg(F.min("month").alias("month")).where(F.col("month").isNotNull())
    fresh = batch_months.join(history.select("month").distinct(), "month", "left_anti")
    taken = first.withColumn("reason", F.lit("first")).unionByName(
        fresh.join(F.broadcast(first), "month", "left_anti").withColumn("reason", F.lit("new")))
    return taken


def refresh_exposure_history(batch: DataFrame, history: DataFrame,
                             taken: DataFrame | None = None) -> DataFrame:
    """Stored rows of months not taken plus the batch rows of taken months."""
    taken = (taken if taken is not None else new_batch_months(batch, history)).select("month")
    kept = history.join(F.broadcast(taken), "month", "left_anti")
    added = batch.join(F.broadcast(taken), "month", "left_semi")
    return kept.select(*EXPOSURE_COLUMNS).unionByName(added.select(*EXPOSURE_COLUMNS))


def history_vs_batch_differences(batch: DataFrame, history: DataFrame,
                                 taken: DataFrame | None = None) -> DataFrame:
    """Stored and fresh values side by side for the months both hold.

    Keys match NULL grade to NULL grade. ``replaced`` tells whether the
    refresh takes the batch value for that month.
    """
    taken = (taken if taken is not None else new_batch_months(batch, history)).select("month")
    both = batch.select("month").distinct().join(history.select("month").distinct(), "month")
    stored = history.join(F.broadcast(both), "month", "left_semi").select(
        *EXPOSURE_KEYS, F.col("balance").alias("stored_balance"), F.col("loan_n").alias("stored_loan_n"))
    fresh = batch.join(F.broadcast(both), "month", "left_semi").select(
        *[F.col(k).alias(f"_b_{k}") for k in EXPOSURE_KEYS],
        F.col("balance").alias("batch_balance"), F.col("loan_n").alias("batch_loan_n"))
    cond = [stored[k].eqNullSafe(fresh[f"_b_{k}"]) for k in EXPOSURE_KEYS]
    joined = stored.join(fresh, cond, "full_outer")
    keys = [F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) if k != "grade" else
            F.when(F.col("month").isNotNull(), F.col("grade")).otherwise(F.col("_b_grade")).alias("grade")
            for k in EXPOSURE_KEYS]
    out = joined.select(*keys, "stored_balance", "stored_loan_n", "batch_balance", "batch_loan_n")
    marked = out.join(F.broadcast(taken.withColumn("replaced", F.lit(True))), "month", "left")
    return marked.select(*EXPOSURE_KEYS, "stored_balance", "stored_loan_n", "batch_balance",
                         "batch_loan_n", F.coalesce("replaced", F.lit(False)).alias("replaced"))


def _taken_sql(batch: str) -> str:
    return f"""(SELECT min(month) AS month, 'first' AS reason FROM {batch}
 UNION ALL
 SELECT DISTINCT month, 'new' FROM {batch}
 WHERE month NOT IN (SELECT month FROM exposure_history)
   AND month <> (SELECT min(month) FROM {batch}))"""


def new_batch_months_sql(batch_sql: str) -> str:
    return f"WITH batch AS ({batch_sql})\nSELECT * FROM {_taken_sql('batch')}"


def refresh_exposure_history_sql(batch_sql: str) -> str:
    return f"""WITH batch AS ({batch_sql}), taken AS {_taken_sql('batch')}
SELECT month, grade, multi_debt, latent_default, low_credit, balance, loan_n
FROM exposure_history WHERE month NOT IN (SELECT month FROM taken)
UNION ALL
SELECT month, grade, multi_debt, latent_default, low_credit, balance, loan_n
FROM batch WHERE month IN (SELECT month FROM taken)"""


def history_vs_batch_differences_sql(batch_sql: str) -> str:
    return f"""WITH batch AS ({batch_sql}), taken AS {_taken_sql('batch')},
both_months AS (SELECT DISTINCT month FROM batch INTERSECT SELECT DISTINCT month FROM exposure_history),
h AS (SELECT * FROM exposure_history WHERE month IN (SELECT month FROM both_months)),
b AS (SELECT * FROM batch WHERE month IN (SELECT month FROM both_months))
SELECT coalesce(h.month, b.month) AS month,
       CASE WHEN h.month IS NOT NULL THEN h.grade ELSE b.grade END AS grade,
       coalesce(h.multi_debt, b.multi_debt) AS multi_debt,
       coalesce(h.latent_default, b.latent_default) AS latent_default,
       coalesce(h.low_credit, b.low_credit) AS low_credit,
       h.balance AS stored_balance, h.loan_n AS stored_loan_n,
       b.balance AS batch_balance, b.loan_n AS batch_loan_n,
       coalesce(h.month, b.month) IN (SELECT month FROM taken) AS replaced
FROM h FULL OUTER JOIN b
  ON h.month = b.month AND h.grade IS NOT DISTINCT FROM b.grade
 AND h.multi_debt = b.multi_debt AND h.latent_default = b.latent_default
 AND h.low_credit = b.low_credit"""
