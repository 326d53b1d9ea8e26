"""Bureau state, loan enrichment, exposure by risk segment and risk shares.

The bureau table is reduced to one row per customer and month *before* it is
joined to the loans, so the join sees one bureau row per key. Each attribute
is the largest value on the customer's latest record date in the month:
``max(struct(record_date, x))`` orders first by date, then by value with NULL
lowest, which gives exactly that rule per attribute and lets Spark aggregate
partially before the shuffle (so the catch-all customer's many records are
combined map-side).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.functions.dates import month_start
from loanwatch.functions.numeric import in_units, ratio
from loanwatch.operators.rollrates import UNSECURED, active_unsecured
from loanwatch.operators.skew import salted_left_join
from loanwatch.operators.snapshots import CLEAN_LOAN_SNAPSHOTS_SQL

FIRST_BUREAU_MONTH = date(2017, 3, 1)
BUREAU_ATTRIBUTES = ["grade", "open_loans", "days_past_due", "low_credit_amount"]
NEW_BUSINESS = "01"
# Risk flag thresholds: three or more open loans, 30 or more unresolved days past due.
MULTI_DEBT_LOANS = 3
LATENT_DEFAULT_DAYS = 30
# Subprime bureau grades: unrated (0) and 8 to 10.
SUBPRIME_GRADES = (0, 8, 9, 10)
ENRICHED_COLUMNS = ["loan_id", "month", "customer_id", "area_code", "balance", "grade",
                    "multi_debt", "latent_default", "low_credit"]
FLAGS = ["multi_debt", "latent_default", "low_credit"]


def bureau_latest_state(bureau: DataFrame, as_of: date,
                        start: date = FIRST_BUREAU_MONTH) -> DataFrame:
    """One row per ``(customer_id, month)`` with the four latest attributes."""
    rows = bureau.where(F.col("record_date").between(F.lit(start), F.last_day(F.lit(as_of))))
    rows = rows.withColumn("month", month_start("record_date"))
    state = rows.groupBy("customer_id", "month").agg(
        *[F.max(F.struct("record_date", a)).alias(a) for a in BUREAU_ATTRIBUTES])
    return state.select("customer_id", "month", *[F.col(f"{a}.{a}").alias(a) for a in BUREAU_ATTRIBUTES])


def risk_flags() -> list:
    """The three 0/1 risk flags; a NULL attribute gives 0."""
    return [
        F.when(F.col("open_loans") >= MULTI_DEBT_LOANS, 1).otherwise(0).alias("multi_debt"),
        F.when(F.col("days_past_due") >= LATENT_DEFAULT_DAYS, 1).otherwise(0).alias("latent_default"),
        F.when(F.col("low_credit_amount") > 0, 1).otherwise(0).alias("low_credit"),
    ]


def loan_risk_enrichment(clean: DataFrame, bureau_state: DataFrame, applications: DataFrame,
                         credit_info: DataFrame, as_of: date, start: date = FIRST_BUREAU_MONTH,
                         product: str = UNSECURED, hot_customers: dict | None = None,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Active unsecured loan-months with bureau grade (else application grade) and flags.

    All joins are left joins, so unmatched loans stay. Applications and
    credit records are not deduplicated: a receipt with two new-business
    applications repeats its loan rows, as in the source system. They are joined
    with each other first, so that the loans are shuffled by receipt only once.
    Adaptive execution splits the join tasks of customers with very many loans; where it is off,
    ``hot_customers`` (see ``hot_keys``) names them and the tasks each is spread over.
    Columns of ``clean`` named in ``keep`` are passed on.
    """
    loans = active_unsecured(clean, start, as_of, product).select(
        "loan_id", "month", "customer_id", "receipt_no", "area_code", "balance", *keep)
    state = bureau_state.select("customer_id", "month", F.col("grade").alias("bureau_grade"),
                                "open_loans", "days_past_due", "low_credit_amount")
    with_bureau = salted_left_join(loans, state, ["customer_id", "month"], "customer_id",
                                   hot_customers or {}, spread_col="loan_id")
    new_business = (applications.where(F.col("business_type") == NEW_BUSINESS)
                    .select("receipt_no", "application_id"))
    scores = credit_info.select("application_id", F.col("grade").alias("application_grade"))
    graded = new_business.join(scores, "application_id", "left").select("receipt_no", "application_grade")
    joined = with_bureau.join(graded, "receipt_no", "left")
    return joined.select(
        "loan_id", "month", "customer_id", "area_code", "balance",
        F.coalesce("bureau_grade", "application_grade").alias("grade"), *risk_flags(), *keep)


def risk_exposure(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Balance (10^8 won) and loan count per month, grade and flag combination."""
    return (enriched.groupBy(*by, "month", "grade", *FLAGS)
            .agg(in_units(F.sum("balance")).alias("balance"),
                 F.count(F.lit(1)).alias("loan_n")))


def _share_amounts(balance: F.Column) -> list:
    grade = F.col("grade")
    return [
        F.sum(F.when(grade.isin(*SUBPRIME_GRADES), balance).otherwise(0)).alias("subprime_bal"),
        F.sum(F.when(F.col("multi_debt") == 1, balance).otherwise(0)).alias("multi_debt_bal"),
        F.sum(F.when(F.col("low_credit") == 1, balance).otherwise(0)).alias("low_credit_bal"),
        F.sum(F.when(F.col("latent_default") == 1, balance).otherwise(0)).alias("latent_default_bal"),
        F.sum(balance).alias("total_bal"),
    ]


SHARE_AMOUNTS = ["subprime_bal", "multi_debt_bal", "low_credit_bal", "latent_default_bal"]
SHARES = ["subprime_share", "multi_debt_share", "low_credit_share", "latent_default_share"]
RISK_SHARE_COLUMNS = ["month", *SHARE_AMOUNTS, "total_bal", *SHARES]


def _with_shares(amounts: DataFrame, by: Sequence[str]) -> DataFrame:
    return amounts.select(
        *by, "month", *SHARE_AMOUNTS, "total_bal",
        *[ratio(F.col(a), F.col("total_bal")).alias(s) for a, s in zip(SHARE_AMOUNTS, SHARES)])


def risk_shares(exposure: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shares of balance by subprime grade and each flag; ungraded rows leave."""
    graded = exposure.where(F.col("grade").isNotNull())
    return _with_shares(graded.groupBy(*by, "month").agg(*_share_amounts(F.col("balance"))), by)


def risk_shares_from_loans(enriched: DataFrame, by: Sequence[str] = ("area_code",)) -> DataFrame:
    """Risk shares straight from enriched loans, per segment and month; amounts in 10^8 won."""
    graded = enriched.where(F.col("grade").isNotNull())
    sums = graded.groupBy(*by, "month").agg(*_share_amounts(F.col("balance")))
    scaled = sums.select(*by, "month", *[in_units(F.col(c)).alias(c) for c in SHARE_AMOUNTS + ["total_bal"]])
    return _with_shares(scaled, by)


def duplicate_new_business_receipts(applications: DataFrame, clean: DataFrame) -> DataFrame:
    """Receipts with two or more new-business applications and the loan rows they touch."""
    dup = (applications.where(F.col("business_type") == NEW_BUSINESS)
           .groupBy("receipt_no").agg(F.count(F.lit(1)).alias("n_new"))
           .where(F.col("n_new") >= 2))
    touched = (clean.select("receipt_no").join(dup.select("receipt_no"), "receipt_no", "left_semi")
               .groupBy("receipt_no").agg(F.count(F.lit(1)).alias("affected_loan_rows")))
    return (dup.join(touched, "receipt_no", "left")
            .select("receipt_no", "n_new",
                    F.coalesce("affected_loan_rows", F.lit(0)).cast("bigint").alias("affected_loan_rows")))


BUREAU_LATEST_STATE_SQL = """
WITH b AS (
  SELECT *, date_trunc('month', record_date)::DATE AS month FROM bureau
  WHERE record_date BETWEEN DATE '2017-03-01' AND DATE '2020-02-29'),
last AS (SELECT customer_id, month, max(record_date) AS d FROM b GROUP BY ALL)
SELECT b.customer_id, b.month, max(grade) AS grade, max(open_loans) AS open_loans,
       max(days_past_due) AS days_past_due, max(low_credit_amount) AS low_credit_amount
FROM b JOIN last ON b.customer_id = last.customer_id AND b.month = last.month
                 AND b.record_date = last.d
GROUP BY ALL
"""

LOAN_RISK_ENRICHMENT_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
state AS ({BUREAU_LATEST_STATE_SQL})
SELECT a.loan_id, a.month, a.customer_id, a.area_code, a.balance,
       coalesce(s.grade, d.grade) AS grade,
       CASE WHEN s.open_loans >= 3 THEN 1 ELSE 0 END AS multi_debt,
       CASE WHEN s.days_past_due >= 30 THEN 1 ELSE 0 END AS latent_default,
       CASE WHEN s.low_credit_amount > 0 THEN 1 ELSE 0 END AS low_credit
FROM clean a
LEFT JOIN state s ON a.customer_id = s.customer_id AND a.month = s.month
LEFT JOIN applications c ON a.receipt_no = c.receipt_no AND c.business_type = '01'
LEFT JOIN credit_info d ON c.application_id = d.application_id
WHERE a.month BETWEEN DATE '2017-03-01' AND DATE '2020-02-01'
  AND a.product = '신용' AND a.balance > 0
"""

RISK_EXPOSURE_SQL = f"""
WITH e AS ({LOAN_RISK_ENRICHMENT_SQL})
SELECT month, grade, multi_debt, latent_default, low_credit,
       CAST(sum(balance) AS DOUBLE) / 100000000 AS balance, CAST(count(*) AS BIGINT) AS loan_n
FROM e GROUP BY ALL
"""

RISK_SHARES_BY_SEGMENT_SQL = f"""
WITH e AS ({LOAN_RISK_ENRICHMENT_SQL}),
s AS (
  SELECT area_code, month,
    CAST(sum(CASE WHEN grade IN (0, 8, 9, 10) THEN balance ELSE 0 END) AS DOUBLE) / 100000000 AS subprime_bal,
    CAST(sum(CASE WHEN multi_debt = 1 THEN balance ELSE 0 END) AS DOUBLE) / 100000000 AS multi_debt_bal,
    CAST(sum(CASE WHEN low_credit = 1 THEN balance ELSE 0 END) AS DOUBLE) / 100000000 AS low_credit_bal,
    CAST(sum(CASE WHEN latent_default = 1 THEN balance ELSE 0 END) AS DOUBLE) / 100000000 AS latent_default_bal,
    CAST(sum(balance) AS DOUBLE) / 100000000 AS total_bal
  FROM e WHERE grade IS NOT NULL GROUP BY ALL)
SELECT *, subprime_bal / nullif(total_bal, 0) AS subprime_share,
       multi_debt_bal / nullif(total_bal, 0) AS multi_debt_share,
       low_credit_bal / nullif(total_bal, 0) AS low_credit_share,
       latent_default_bal / nullif(total_bal, 0) AS latent_default_share
FROM s
"""

DUPLICATE_NEW_BUSINESS_RECEIPTS_SQL = f"""
WITH clean AS ({CLEAN_LOAN_SNAPSHOTS_SQL}),
dup AS (SELECT receipt_no, CAST(count(*) AS BIGINT) AS n_new FROM applications
        WHERE business_type = '01' GROUP BY receipt_no HAVING count(*) >= 2)
SELECT d.receipt_no, d.n_new,
       CAST((SELECT count(*) FROM clean c WHERE c.receipt_no = d.receipt_no) AS BIGINT)
         AS affected_loan_rows
FROM dup d
"""
