"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their 8
bytes at the same position. The index posts each fingerprint under small
combinations of positional bytes chosen so that any 5 shared bytes contain one of
them; for each pair met there, the shared positional bytes are tallied, pairs below
the guaranteed minimum go, and the differing bits of the rest are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import connected_components, saved, table
from loanwatch.session import ship_package_code

SHINGLE_WORDS = 3
MAX_BITS = 3
_BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(shingle, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        h = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                      zip(starts[i:i + _BLOCK].tolist(), ends[i:i + _BLOCK].tolist())], dtype=">u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, signed 64-bit ``fingerprint`` and text hashes ``x``, ``y`` of every document; a null text counts as empty."""
    ship_package_code()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t.as_py(), shingle) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, pa.int64()), b.column("x"), b.column("y")],
                                             ["doc_id", "fingerprint", "x", "y"])

    return docs.select(F.col("doc_id").cast("long"), "text", *_text_hashes()).mapInArrow(
        hashed, "doc_id long, fingerprint long, x long, y long")


def _text_hashes() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")


def _byte(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, posted: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (columns ``fp``, ``rep``) with up to ``max_bits`` differing bits.

    ``posted`` bytes make one index key. The pairs found do not depend on it, only how many
    chance meetings are tallied (up to 7 bits, beyond which no byte need be shared): 3 suits a hundred million fingerprints, 5 a hundred billion.
    """
    least = 8 - max_bits  # bytes that a pair is sure to share
    if least < 1:
        raise ValueError(f"fingerprints with {max_bits} differing bits need not share any byte")
    posted = min(posted, least)
    groups = max(1, (least - 1) // (posted - 1)) if posted > 1 else 1
    keys = [k for g in range(groups) for k in combinations(range(g, 8, groups), posted)]
    masks = [sum(255 << 8 * p for p in k) for k in keys]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    post = prints.select("fp", "rep", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("k", "v"))
    a, b = post.toDF("fa", "a", "k", "v"), post.toDF("fb", "b", "k", "v")
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    shared = sum(((_byte(differ, p) == 0).cast("int") for p in range(8)), F.lit(0))
    near = (F.col("fa") < F.col("fb")) & (shared >= least) & (F.bit_count(differ) <= max_bits)
    return a.join(b, (a.k == b.k) & (a.v == b.v) & near).select("a", "b").distinct()


def _linked(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each fingerprint ``fp`` with its ``first`` row and its node ``rep``, and the components of these nodes.

    Nodes are ordered by ``doc_id``, missing ones last, and differ for every fingerprint, so that
    texts are linked by their likeness only, never by an id that they share or lack.
    """
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "x", "y")).alias("first")
    distinct = saved(prints.groupBy(F.col("fingerprint").alias("fp")).agg(first)
                     .select("fp", "first", F.struct("first.no_id", "first.doc_id", "fp").alias("rep")))
    return distinct, connected_components(close_pairs(distinct, max_bits))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, null where no row there has one.
    Null and empty texts have fingerprint zero. Repeated rows stay. Other columns are ignored. An empty
    table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle))
    distinct, parts = _linked(prints, max_bits)
    classes = (distinct.join(parts, distinct.rep == parts.node, "left")
               .select("fp", F.coalesce("component", "rep")["doc_id"].alias("component_id")))
    return (prints.join(classes, prints.fingerprint == classes.fp)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Only rows of one group compete, also where rows share a ``doc_id`` or have none.
    """
    distinct, parts = _linked(saved(fingerprints(docs)), MAX_BITS)
    kept = distinct.join(parts, distinct.rep == parts.node, "left_anti").select("first.doc_id", "first.x", "first.y")
    x, y = _text_hashes()
    same = docs.doc_id.eqNullSafe(kept.doc_id) & (x == kept.x) & (y == kept.y)
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(table(spark, root, "documents"))
