"""Joins that stay balanced when one key holds a large share of the rows.

A catch-all customer can hold a third of all loan rows. In a plain shuffle
join every row of that key lands in one task. ``hot_keys`` finds such keys
with one partially-aggregated count, and ``salted_left_join`` spreads their
rows over several tasks by a salt, copying only the few matching right-side
rows once per salt. The result equals the plain left join row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds at least this share of the rows, so there are at most 100 of them.
HOT_SHARE = 0.01
#: Rows of a hot key that one join task should read.
ROWS_PER_TASK = 1_000_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Values of ``key`` with at least ``share`` of the rows of ``df``, and the tasks each needs; one task is left out."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col(key).isNotNull() & (F.col("_n") > rows_per_task) & (F.col("_n") >= share * total))
    return {row[key]: -(-row["_n"] // rows_per_task) for row in hot.collect()}


def salted_left_join(left: DataFrame, right: DataFrame, on: Sequence[str], hot_col: str,
                     hot: dict, spread_col: str) -> DataFrame:
    """``left.join(right, on, "left")`` with the rows of each key in ``hot`` spread over its number of tasks.

    A hot key's left rows get a salt from a hash of ``spread_col`` (any
    column that varies within the key); its right rows are copied once per
    salt. Other keys keep salt 0 and are not copied. The left side is read once.
    """
    if not hot:
        return left.join(right, list(on), "left")
    tasks = F.lit(1)
    for value, n in hot.items():
        tasks = F.when(F.col(hot_col) == value, n).otherwise(tasks)
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(spread_col), tasks).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), tasks - 1)))
    return salted_left.join(salted_right, [*on, "_salt"], "left").drop("_salt")
