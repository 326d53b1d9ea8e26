"""Mix sources to target weights by systematic sampling, in DataFrame operations only.

Within a source, the expected copies of its documents are summed one after another
from one random offset; a document is taken once for every whole number its share
crosses. Documents of like size stand together, so the words taken stay close to
the target whatever the sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwatch.llm.common import WORDS, saved, table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: Random offsets drawn for a source; the one that brings its words closest to the target is used.
_OFFSETS = 16
_SPREAD = 64  # pieces that the documents of one size class are dealt into


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``source_size`` and ``target`` of each source, from rows of ``source`` and ``source_size``.

    Sources take the weights in code-point order, null last, repeating. They share ``share`` times
    all words by weight; what would exceed ``most`` times a source's words goes to the others by weight.
    The windows see one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    n = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (n % len(weights) + 1).cast("int")).alias("w"))
    rows = rows.withColumn("most", F.col("source_size") * most).withColumn("all", share * F.sum("source_size").over(every))
    before = every.orderBy(F.col("most") / F.col("w"), "w", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_w = F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_w).withColumn("full", F.col("level") * F.col("w") >= F.col("most"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("w"), "level"))).over(every)["level"]
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("w") * level).alias("target"))


def copies(docs: DataFrame, seed: int = 0, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every row.

    A null text has size 0; a null source is a source of its own. Repeated rows are drawn one by one,
    an empty table gives no rows and other columns are ignored. The same rows give the same copies,
    however they are partitioned.
    """
    rows = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
                 .withColumn("class", F.floor(F.log2(F.col("size") + 1) * 16))
                 .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD))))
    pieces = rows.groupBy("source", "class", "piece").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("class", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("source", "class", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    goal = targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = starts.join(goal.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.withColumnsRenamed({"source": "_source", "class": "_class", "piece": "_piece"})
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))
                       & (F.col("piece") == F.col("_piece")))
    here = Window.partitionBy("source", "class", "piece").orderBy("size", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = placed.withColumn("at", F.col("start") + F.row_number().over(here)).withColumn("rate", rate)
    drawn = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / float(1 << 30) for k in range(_OFFSETS)]
    crossed = lambda offset: (F.floor(F.col("at") * F.col("rate") + offset)
                              - F.floor((F.col("at") - 1) * F.col("rate") + offset)).cast("int")
    totals = placed.groupBy("source").agg(F.first("target").alias("goal"), *[F.sum(F.col("size") * crossed(x)).alias(f"t{k}") for k, x in enumerate(drawn)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("goal")).alias("off"), x.alias("offset"))
                                    for k, x in enumerate(drawn)])).offset
    chosen = totals.select(F.col("source").alias("s"), nearest.alias("offset"))
    return (placed.join(chosen, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", crossed(F.col("offset")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken. Expects distinct ``doc_id``."""
    taken = copies(docs, seed).where("copies > 0").select(F.col("doc_id").alias("_taken"), "copies")
    return (docs.join(taken, docs.doc_id.eqNullSafe(taken._taken))
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of the ``documents`` table takes."""
    return copies(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
