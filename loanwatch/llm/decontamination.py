"""Find benchmark items in training documents: n-gram seeds, then Smith-Waterman alignment.

Every n-gram of an item is a seed. Wherever a document holds one, and enough of the item's
words stand around it for a copy, these words are aligned with the item, so that copies
with words changed, left out or added are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import saved, table
from loanwatch.llm.terms import blocks, mix, word_hashes
from loanwatch.session import ship_package_code

#: Words of a seed. A copy of more than 10 words that reaches the threshold with words replaced or left out holds one.
NGRAM = 3
#: Share of the best possible alignment score from which a passage counts as a copy.
THRESHOLD = 0.6
_FILTER_BITS = 1 << 24


def _ngrams(texts: list[str | None], n: int) -> Iterator[tuple]:
    """Runs of texts: first text, words' texts and hashes, and hash and first word of each n-gram."""
    for start, run in blocks(texts):
        h, owner, *_ = word_hashes(run)
        k = max(0, len(h) - n + 1)
        gram = np.zeros(k, np.uint64)
        for i in range(n):
            gram = mix(gram + h[i:i + k])
        at = np.flatnonzero(owner[:k] == owner[n - 1:n - 1 + k])
        yield start, owner, h, gram[at].view(np.int64), at


def item_ngrams(items: DataFrame, n: int = NGRAM) -> DataFrame:
    """``item_id``, ``n_words``, all word hashes, and hash and place of each n-gram of the items."""
    ship_package_code()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("item_id").to_pylist()
            for start, owner, h, gram, at in _ngrams(b.column("text").to_pylist(), n):
                first = np.searchsorted(owner, owner[at])
                words = {o: h[owner == o].view(np.int64).tolist() for o in np.unique(owner[at])}
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([ids[start + o] for o in owner[at]], pa.int64()),
                    "words": pa.array([words[o] for o in owner[at]], pa.list_(pa.int64())),
                    "gram": gram, "place": (at - first).astype(np.int32)})

    return items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(
        cut, "item_id long, words array<long>, gram long, place int")


def _bitmap(grams: DataFrame) -> np.ndarray:
    """A filter of fixed size that is set at each n-gram; at most ``_FILTER_BITS`` places reach it."""
    places = grams.select(F.pmod("gram", F.lit(_FILTER_BITS)).cast("int").alias("p")).distinct().toArrow()["p"]
    bits = np.zeros(_FILTER_BITS, bool)
    bits[places.to_numpy()] = True
    return np.packbits(bits)


def _scan(docs: DataFrame, grams: DataFrame, n: int, reach: int) -> DataFrame:
    """N-grams of the documents that pass the filter, each with the words around it."""
    ship_package_code()
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(grams))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for b in batches:
            for start, owner, h, gram, at in _ngrams(b.column("text").to_pylist(), n):
                hit = np.flatnonzero(bits[gram % _FILTER_BITS])
                if len(hit):
                    ids, signed = b.column("doc_id").to_pylist(), h.view(np.int64)
                    first = np.searchsorted(owner, owner[at[hit]])
                    last = np.searchsorted(owner, owner[at[hit]], side="right")
                    low, high = np.maximum(first, at[hit] - reach), np.minimum(last, at[hit] + reach)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([ids[start + owner[i]] for i in at[hit]], pa.int64()), "gram": gram[hit],
                        "at": (at[hit] - first).astype(np.int64), "low": (low - first).astype(np.int64),
                        "passage": pa.array([signed[i:j] for i, j in zip(low, high)], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, gram long, at long, low long, passage array<long>")


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words (equal 2, different -1, gap -1): best score, and where it starts and ends in ``b``."""
    score, start = np.zeros(len(b) + 1, np.int64), np.arange(len(b) + 1)
    columns, best = np.arange(len(b) + 1), (0, 0, 0)
    for word in a:
        steps = np.where(b == word, 2, -1)
        down, diagonal = score - 1, np.r_[0, score[:-1] + steps]
        new = np.maximum(np.maximum(down, diagonal), 0)
        origin = np.where(new == 0, columns, np.where(diagonal >= down, np.r_[0, start[:-1]], start))
        reached = np.maximum.accumulate((new + columns) * (len(b) + 1) + columns)  # gaps along b
        source = reached % (len(b) + 1)
        score, start = reached // (len(b) + 1) - columns, origin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = int(score[end]), int(start[end]), end
    return best


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` (0 to 1), ``first_word``, ``last_word`` of each item's best copy in a document.

    Items with fewer than ``n`` words have no n-gram and are never found. Null texts hold no words,
    rows without an id are left out, repeated rows give one result and other columns are ignored.
    """
    seeds = saved(item_ngrams(items, n))
    longest = seeds.agg(F.max(F.size("words"))).first()[0] or 0
    hits = _scan(docs, seeds, n, longest + longest // 4 + n)
    # each word that a copy lacks costs at least its share of the score, so no copy lacks more than this
    missing = F.size(F.array_distinct("words")) - F.size(F.array_intersect("words", "passage"))
    meet = hits.join(seeds, "gram").where("doc_id is not null").where(missing <= (1 - threshold) * F.size("words") + 1e-9)
    # seeds that put the copy within a quarter of its length of each other share one passage, which reaches that much further
    meet = meet.withColumn("diagonal", F.floor(4 * (F.col("at") - F.col("place")) / F.size("words")))
    once = meet.groupBy("doc_id", "item_id", "diagonal").agg(F.min_by(F.struct("passage", "low", "at", "place", "words"), "at").alias("m"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for d, i, low, passage, words in zip(*(b.column(c).to_pylist() for c in ("doc_id", "item_id", "low", "passage", "words"))):
                s, first, end = align(np.array(words), np.array(passage))
                if s >= threshold * 2 * len(words):
                    out.append((d, i, s / (2 * len(words)), low + first, low + end - 1))
            cols = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "item_id", "score", "first_word", "last_word"])

    found = once.select("doc_id", "item_id", "m.low", "m.passage", "m.words").mapInArrow(
        aligned, "doc_id long, item_id long, score double, first_word long, last_word long")
    best = F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("b")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("first_word"), "b.last_word")


def without_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a copy of an item."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
