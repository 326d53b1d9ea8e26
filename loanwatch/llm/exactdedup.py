"""Exact deduplication as a stream with keyed state, in DataFrame operations only.

A streaming aggregation keeps, for every digest seen so far and without expiry, the
smallest document id, the file it is in and the number of documents. The state lives in
RocksDB on the executors' disks and in the stream's checkpoint, so that later runs over
the same folder go on from it. Documents whose digest is taken are compared byte by byte
with the document that the state points to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import BLANKS, table
from loanwatch.session import checkpoint_root


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def hold_digests(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Stream the documents below ``path`` that ``state`` has not seen yet, and return what it holds.

    Returns ``digest``, ``keep_id``, ``file`` and ``group_size``. Each batch appends the entries it
    changed under its own number, and a replayed batch replaces them, so a stop loses and doubles nothing.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # small changes instead of whole snapshots, and buffers and files that many stores on one executor can afford:
    # without the last setting each store reserves megabytes of disk for files that stay small
    for name, value in (("changelogCheckpointing.enabled", "true"), ("writeBufferSizeMB", "4"), ("boundedMemoryUsage", "true"),
                        ("allowFAllocate", "false")):
        session.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{name}", value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))  # a store for each
    rows = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path}*")
    held = (rows.select(digest(normalised()).alias("digest"), F.struct("doc_id", F.col("_metadata.file_path").alias("file")).alias("first"))
            .groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("group_size")))

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/entries/batch={number}")

    query = (held.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", f"{state}/stream").trigger(availableNow=True).start())
    query.awaitTermination()
    latest = spark.read.parquet(f"{state}/entries").groupBy("digest").agg(
        F.max_by(F.struct("first", "group_size"), "batch").alias("e"))
    return latest.select("digest", F.col("e.first.doc_id").alias("keep_id"), F.col("e.first.file").alias("file"), "e.group_size")


def exact_duplicates(spark: SparkSession, path: str, state: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document below ``path``.

    Texts are equal when they are after each run of white space became one space; null counts as
    empty. The smallest ``doc_id`` of equal texts stays. ``state`` is the folder of the stream's state, a new one
    below the shared checkpoint folder unless given. Different texts that share a digest form groups of their own.
    """
    state = state or f"{checkpoint_root(spark)}/exact-dedup-{uuid.uuid4().hex}"
    held = hold_digests(spark, path, state, digest)
    docs = spark.read.parquet(path).select("doc_id", normalised().alias("text"))
    rows = docs.withColumn("digest", digest(F.col("text"))).join(held, "digest")
    alone = rows.where("group_size = 1").select("doc_id", "keep_id", "group_size", sha256(F.col("text")).alias("text_sha256"))
    shared = rows.where("group_size > 1")
    holders = shared.where("doc_id <=> keep_id").groupBy("digest").agg(F.min("text").alias("held_text"))
    checked = shared.join(holders, "digest").withColumn("same", F.col("text") == F.col("held_text"))
    hits = checked.select("doc_id", "keep_id", "digest", "same", sha256(F.col("text")).alias("text_sha256"))
    groups = hits.groupBy("digest", "same", "text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    hits = hits.drop("keep_id").join(groups, ["digest", "same", "text_sha256"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.union(hits).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_duplicates(spark, f"{root.rstrip('/')}/documents.parquet")
