"""Delete later copies of repeated line runs, in DataFrame operations only.

The documents' lines become one long sequence of line ids. Prefix doubling ranks the
suffixes of that sequence by their first 1, 2, 4, ... lines, which sorts its suffix array
as deep as needed: suffixes that share a prefix are neighbours and form one interval.
The first place of an interval stays; lines of the others are deleted. Suffixes that begin
with a line found only once are alone in their interval and leave after the first ranking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwatch.llm.common import WORDS, saved, table

#: A repeated run counts from so many words on, in any number of lines.
MIN_WORDS = 50


def _ranked(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``x``, ``y`` with a ``rank`` that grows in their order over all partitions."""
    return saved(pairs.distinct().orderBy("x", "y").withColumn("rank", F.monotonically_increasing_id()))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines in runs that have an earlier copy, as ``row`` and ``pos`` (from 0).

    ``docs`` has ``row``, the order of the documents, and ``text``. Runs are as short as ``min_words`` allows, counted
    from each line on and back from each line, so that together they cover every longer run to its ends.
    """
    lines = docs.select("row", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "row", "pos", F.xxhash64(F.trim("line")).alias("x"), F.xxhash64(F.lit(1), F.trim("line")).alias("y"),
        F.regexp_count("line", F.lit(WORDS)).alias("words")).where("words > 0")
    again = lines.groupBy("x", "y").count().where("count > 1").select("x", "y")
    first = _ranked(again)
    by_doc = Window.partitionBy("row").orderBy("pos")
    numbered = lines.withColumn("n", F.row_number().over(by_doc) - 1)
    kept = numbered.join(first, ["x", "y"]).withColumn("run", F.col("n") - F.row_number().over(Window.partitionBy("row").orderBy("n")))
    to_end = Window.partitionBy("row", "run").orderBy("n")
    kept = saved(kept.withColumn("end", F.sum("words").over(to_end)).withColumn("begin", F.col("end") - F.col("words"))
                 .select("row", "run", "n", "pos", "begin", "end", "rank"))
    on = Window.partitionBy("row", "run").orderBy("begin").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("row", "run").orderBy("end").rangeBetween(-(min_words - 1), 0)
    runs = kept.select("row", "n", F.count("*").over(on).alias("length"), (F.max("end").over(on) - F.col("begin")).alias("w")).union(
        kept.select("row", F.min("n").over(back), F.count("*").over(back), F.col("end") - F.min("begin").over(back)))
    runs = saved(runs.where(F.col("w") >= min_words).select("row", "n", F.col("length").cast("int")).distinct()
                 .withColumn("level", F.floor(F.log2("length")).cast("int")))
    deepest = runs.agg(F.max("level")).first()[0]
    if deepest is None:
        return kept.select("row", "pos").limit(0)
    ranks, classes = kept.select("row", "n", "rank"), []
    for level in range(deepest + 1):
        other = ranks.select("row", F.col("n").alias("m"), F.col("rank").alias("y"))
        here = runs.where(F.col("level") == level).join(ranks.withColumnRenamed("rank", "x"), ["row", "n"]).withColumn(
            "m", F.col("n") + F.col("length") - (1 << level))
        classes.append(here.join(other, ["row", "m"]).select("row", "n", "length", "x", "y"))
        if level < deepest:
            pairs = ranks.withColumnRenamed("rank", "x").withColumn("m", F.col("n") + (1 << level)).join(other, ["row", "m"])
            ranks = saved(pairs.join(_ranked(pairs.select("x", "y")), ["x", "y"]).select("row", "n", "rank"))
    intervals = saved(reduce(DataFrame.union, classes))
    firsts = intervals.groupBy("length", "x", "y").agg(F.min(F.struct("row", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = intervals.join(firsts, ["length", "x", "y"]).where(F.struct("row", "n") != F.col("first"))
    covered = later.select("row", F.explode(F.sequence("n", F.col("n") + F.col("length") - 1)).alias("n")).distinct()
    return covered.join(kept, ["row", "n"]).select("row", "pos")


def _keyed(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``text``, with a ``row`` of its own for each row, in the order of ``doc_id``.

    That is ``doc_id`` itself where every row has one of its own. Otherwise the rows are sorted, those without ``doc_id``
    last, numbered and saved, so that each keeps its number.
    """
    ids = docs.select("doc_id", "text")
    if ids.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return ids.withColumn("row", F.col("doc_id"))
    given = ids.withColumn("given", F.monotonically_increasing_id())  # spreads rows of one doc_id over the partitions
    return saved(given.orderBy(F.asc_nulls_last("doc_id"), "given").drop("given").withColumn("row", F.monotonically_increasing_id()))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without later copies of repeated runs, ``n_lines`` and ``removed_lines`` of every row.

    The copy in the smallest ``doc_id`` stays, and in it the first; rows without ``doc_id`` come last. Lines are compared without blanks at
    their ends; blank lines neither count nor break a run, and stay. Null texts stay null with no lines, empty
    texts stay empty; of repeated rows the first keeps its lines. Other columns are ignored.
    """
    rows = _keyed(docs)
    gone = later_copies(rows, min_words).groupBy("row").agg(F.collect_set("pos").alias("gone"))
    full = rows.join(gone, "row", "left").withColumn("lines", F.split("text", "\n"))
    left = F.filter("lines", lambda x, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return full.select("doc_id", text.alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without later copies of repeated line runs."""
    return without_repeated_runs(table(spark, root, "documents"))
