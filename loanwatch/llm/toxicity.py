"""Toxicity scores of documents by a factorization machine over hashed terms.

The machine gives each term a weight and a short vector; the product of two terms'
vectors says how much more (or less) toxic a text is that holds both. Terms are
words and their first four and five bytes, so that compounds of an insult count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import table
from loanwatch.llm.terms import blocks, word_hashes
from loanwatch.session import ship_package_code

#: Labelled documents of each class that the machine is fitted on, at most.
SAMPLE = 3000
BUCKETS = 1 << 20
#: Terms kept: those whose presence tells the classes apart best.
TERMS = 1024
_PREFIXES = (4, 5)


def _terms(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts with the distinct (text, bucket) pairs in them."""
    for start, run in blocks(texts):
        hashes, owner, *_ = word_hashes(run, _PREFIXES)
        pairs = np.unique(np.repeat(owner.astype(np.int64), hashes.shape[1]) * BUCKETS
                          + (hashes.ravel() % np.uint64(BUCKETS)).astype(np.int64))
        yield start, len(run), pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    """Weights by term; ``slot`` maps a bucket to its term, or to a last one without weight."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for start, n, owner, bucket in _terms(texts):
            term = self.slot[bucket]
            owner, term = owner[term < len(self.weights)], term[term < len(self.weights)]
            total = np.bincount(owner, self.weights[term], n) + self.bias
            for f in self.factors.T:
                total += 0.5 * (np.bincount(owner, f[term], n) ** 2 - np.bincount(owner, f[term] ** 2, n))
            out[start:start + n] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return out


def fit(texts: list[str | None], toxic: np.ndarray, factors: int = 4, steps: int = 300, seed: int = 0) -> FactorizationMachine:
    """Fit the machine to labelled texts by Adam on the logistic loss, both classes weighing the same.

    Without texts of both classes every score is the share of toxic ones (0 without any).
    """
    slot = np.full(BUCKETS, TERMS, np.int32)
    n1 = int(toxic.sum())
    if not 0 < n1 < len(toxic):
        return FactorizationMachine(slot, 30.0 if n1 else -30.0, np.zeros(TERMS), np.zeros((TERMS, factors)))
    found = [(owner + start, bucket) for start, _, owner, bucket in _terms(texts)]
    owner, bucket = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    seen = np.stack([np.bincount(bucket[toxic[owner] == y], minlength=BUCKETS) for y in (0, 1)])
    p = (seen + 0.5) / (np.array([[len(toxic) - n1], [n1]]) + 1)
    gain = np.abs(p[1] - p[0]) / np.sqrt(p.mean(0) * (1 - np.minimum(p.mean(0), 0.999)))
    best = np.argsort(-gain, kind="stable")[:TERMS]
    slot[best] = np.arange(TERMS)
    x = np.zeros((len(toxic), TERMS), np.float32)
    keep = slot[bucket] < TERMS
    x[owner[keep], slot[bucket[keep]]] = 1
    rng = np.random.default_rng(seed)
    theta = np.c_[np.zeros(TERMS), rng.normal(0, 0.01, (TERMS, factors))].astype(np.float32)
    bias, m, v = 0.0, np.zeros_like(theta), np.zeros_like(theta)
    weight = np.where(toxic, 0.5 / n1, 0.5 / (len(toxic) - n1)).astype(np.float32)
    for t in range(1, steps + 1):
        xv = x @ theta[:, 1:]
        z = bias + x @ theta[:, 0] + 0.5 * (xv ** 2 - x @ theta[:, 1:] ** 2).sum(1)
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic).astype(np.float32)
        g = np.c_[x.T @ error, x.T @ (error[:, None] * xv) - (x.T @ error)[:, None] * theta[:, 1:]] + 1e-4 * theta
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g ** 2
        theta -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-6)
        bias -= float(error.sum())
    return FactorizationMachine(slot, bias, theta[:, 0].astype(float), theta[:, 1:].astype(float))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on up to ``sample`` labelled documents of each class, picked by a hash of their id."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(7))
    picked = labels.where("toxic = 1").orderBy(order, "doc_id").limit(sample).union(
        labels.where("toxic = 0").orderBy(order, "doc_id").limit(sample))
    known = {r.doc_id: r.toxic for r in picked.collect()}  # bounded by the sample
    ids = docs.sparkSession.createDataFrame(list(known.items()) or [(0, 0)], "_id long, toxic int")
    if not known:
        ids = ids.limit(0)
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "toxic").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    return fit(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), bool))


def scored(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 added; null and empty texts get the score of no terms."""
    ship_package_code()
    shared = docs.sparkSession.sparkContext.broadcast(  # its size is fixed by BUCKETS and TERMS
        (model.slot, model.bias, model.weights, model.factors))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        for b in batches:
            scores = pa.array(machine.score(b.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*b.columns, scores], [*b.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{fields}, toxicity double")


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each row of the ``documents`` table; a fifth of the labels is held out of the fit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, table(spark, root, "labels").where(~_held_out()))
    return scored(docs, model).select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                     (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
