"""Raw snapshot deliveries to one current row per loan and month, and row checks.

The warehouse may deliver a loan-month several times: exact re-sent copies and
corrected versions with a later ``loaded_at``. ``clean_loan_snapshots`` keeps
the latest delivery; among rows with the same latest ``loaded_at`` it keeps
the greatest ``ppd``, then ``balance``, ``writeoff``, ``subclass``, ``product``
and ``orig_date``, NULL lowest. One ``max(struct)`` aggregate does this, so
Spark combines duplicates map-side before the shuffle on ``(loan_id, month)``
and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwatch.schemas import SNAPSHOT_COLUMNS

# Order in which versions of one loan-month are ranked; the remaining columns
# only make the choice total when two versions tie on all of these.
VERSION_ORDER = ["loaded_at", "ppd", "balance", "writeoff", "subclass", "product", "orig_date"]
_KEYS = ["loan_id", "month"]


def version_rank(df: DataFrame) -> F.Column:
    """Struct whose ordering ranks deliveries of one loan-month, later and larger first."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in VERSION_ORDER and c not in _KEYS]
    return F.struct(*[F.col(c) for c in VERSION_ORDER + rest])


def clean_loan_snapshots(snapshots: DataFrame) -> DataFrame:
    """One current row per ``(loan_id, month)``; values pass unchanged.

    Filters on ``month`` applied to the result are pushed below the aggregate
    to the scan, because ``month`` is a grouping key.
    """
    best = snapshots.groupBy(*_KEYS).agg(F.max(version_rank(snapshots)).alias("_v"))
    return best.select(*[F.col(c) if c in _KEYS else F.col(f"_v.{c}").alias(c)
                         for c in SNAPSHOT_COLUMNS])


# Checks in the order they are applied; a row is set aside under the first that holds.
QUARANTINE_RULES = [
    ("ppd_null", lambda: F.col("ppd").isNull()),
    ("ppd_negative", lambda: F.col("ppd") < 0),
    ("balance_negative", lambda: F.col("balance") < 0),
    ("writeoff_null", lambda: F.col("writeoff").isNull()),
    ("writeoff_negative", lambda: F.col("writeoff") < 0),
    ("orig_after_month", lambda: F.col("orig_date") > F.last_day("month")),
    ("subclass_null", lambda: F.col("subclass").isNull()),
    ("product_null", lambda: F.col("product").isNull()),
]


def quarantine_reason() -> F.Column:
    """The first failing check's name, NULL when every check passes."""
    expr = F.lit(None).cast("string")
    for reason, cond in reversed(QUARANTINE_RULES):
        expr = F.when(cond(), F.lit(reason)).otherwise(expr)
    return expr


def quarantine_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Every raw row failing a check, repeats kept, with its first failing ``reason``.

    A narrow filter with no shuffle; the rows stay in the source for other jobs.
    """
    return (snapshots.select(*SNAPSHOT_COLUMNS, quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


CLEAN_LOAN_SNAPSHOTS_SQL = """
SELECT loan_id, month, orig_date, customer_id, receipt_no, subclass, product, area_code,
       ppd, balance, writeoff, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id, month
    ORDER BY loaded_at DESC NULLS LAST, ppd DESC NULLS LAST, balance DESC NULLS LAST,
             writeoff DESC NULLS LAST, subclass DESC NULLS LAST, product DESC NULLS LAST,
             orig_date DESC NULLS LAST, customer_id DESC NULLS LAST,
             receipt_no DESC NULLS LAST, area_code DESC NULLS LAST) AS rn
  FROM loan_snapshots)
WHERE rn = 1
"""

QUARANTINE_SNAPSHOT_ROWS_SQL = """
SELECT * FROM (
  SELECT loan_id, month, orig_date, customer_id, receipt_no, subclass, product, area_code,
         ppd, balance, writeoff, loaded_at,
         CASE WHEN ppd IS NULL THEN 'ppd_null'
              WHEN ppd < 0 THEN 'ppd_negative'
              WHEN balance < 0 THEN 'balance_negative'
              WHEN writeoff IS NULL THEN 'writeoff_null'
              WHEN writeoff < 0 THEN 'writeoff_negative'
              WHEN orig_date > last_day(month) THEN 'orig_after_month'
              WHEN subclass IS NULL THEN 'subclass_null'
              WHEN product IS NULL THEN 'product_null' END AS reason
  FROM loan_snapshots)
WHERE reason IS NOT NULL
"""
