"""Hard negatives: rows of another label that score close below an anchor's positives.

Every vector is stored with one-bit codes: it is rotated, the signs are kept with their
alignment (how far the vector reaches along its code), and what the code leaves over is coded
again under the next rotation. An anchor is rotated likewise and cut into bit planes, so that
population counts estimate its inner product with all rows. What the codes leave of a row is
known by its length, which by the Cauchy-Schwarz inequality bounds the error. Rows whose
interval cannot reach the range asked for are passed over, the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwatch.llm.common import saved
from loanwatch.session import ship_package_code

LEVELS = 6  # codes of a vector; each leaves about 0.6 of the length before it
PLANES = 7  # bits of an anchor's rotated components
SCALE = 256  # components are scored as whole multiples of 1/256
ANCHOR_VALUES = 1 << 22  # components of the anchors that are sent to all tasks at once: 32 MB
TASK_ROWS = (1 << 11, 1 << 20)  # least and most rows of a task
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_QUERIES, _ROWS = 64, 1 << 11  # pairs estimated at once


def rotate(x: np.ndarray, level: int, back: bool = False) -> np.ndarray:
    """Rotate rows by random signs and a Hadamard transform; their length must be a power of two."""
    n = x.shape[1]
    signs = np.random.RandomState(level).choice([-1.0, 1.0], n)
    y, step = (x if back else x * signs), 1
    while step < n:
        y = y.reshape(len(x), -1, 2, step)
        y = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], 2)
        step *= 2
    y = y.reshape(len(x), n) / np.sqrt(n)
    return y * signs if back else y


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (rows, levels, words), their alignments (rows, levels) and the length of what they leave."""
    left, codes, aligned = x.astype(float), [], []
    for level in range(LEVELS):
        y = rotate(left, level)
        codes.append(_words(y >= 0))
        aligned.append(np.abs(y).mean(1))
        left = rotate(y - np.where(y >= 0, 1.0, -1.0) * aligned[-1][:, None], level, back=True)
    return np.stack(codes, 1), np.stack(aligned, 1), np.linalg.norm(left, axis=1)


class Planes:
    """Anchors prepared for estimates: bit planes of their rotations, with offset, step and rounding error."""

    def __init__(self, x: np.ndarray):
        self.length = np.linalg.norm(x.astype(float), axis=1)
        self.levels = []
        for level in range(LEVELS):
            y = rotate(x.astype(float), level)
            low = y.min(1, keepdims=True)
            step = np.maximum((y.max(1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-30)
            whole = np.rint((y - low) / step).astype(np.int64)
            planes = np.stack([_words((whole >> p & 1).astype(bool)) for p in range(PLANES)], 1)
            error = np.abs(y - low - step * whole).sum(1)
            self.levels.append((planes, low[:, 0], step[:, 0], whole.sum(1), error))
        self.width = x.shape[1]

    def bounds(self, own: slice, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of the anchors ``own`` with the coded rows."""
        estimate, doubt = 0.0, np.outer(self.length[own], rest)
        for level, (planes, low, step, total, error) in enumerate(self.levels):
            code, reach = codes[:, level], aligned[:, level]
            counts = np.zeros((len(low[own]), len(code)), np.int32)
            for word in range(code.shape[1]):
                for p in range(PLANES):
                    counts += np.bitwise_count(planes[own, p, word, None] & code[:, word]).astype(np.int32) << p
            signs = 2 * np.bitwise_count(code).sum(1, dtype=np.int64) - self.width
            estimate = estimate + reach * (2 * step[own, None] * counts - (step[own] * total[own])[:, None] + low[own, None] * signs)
            doubt += np.outer(error[own], reach)
        doubt += 1e-9 * (1 + np.abs(estimate) + doubt)  # rounding of this computation
        return estimate - doubt, estimate + doubt


class Ranges:
    """For each anchor and each of its score ranges, the best ``k`` rows met so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.reach = np.full(low.shape, -np.inf)  # the k-th best score, once k rows are known
        self.held = np.empty((0, 4), np.int64)  # anchor, range, score, row id

    def wanted(self, own: slice, lower: np.ndarray, upper: np.ndarray, fit: np.ndarray) -> np.ndarray:
        """Pairs that may belong to the best of any range."""
        found = np.zeros(fit.shape, bool)
        for low, high, reach in zip(self.low[own].T, self.high[own].T, self.reach[own].T):
            reach = reach.copy()
            unknown = np.flatnonzero(np.isneginf(reach) & (low <= high))
            if len(unknown) and fit.shape[1] >= self.k:
                sure = fit[unknown] & (lower[unknown] >= low[unknown, None]) & (upper[unknown] <= high[unknown, None])
                reach[unknown] = np.partition(np.where(sure, lower[unknown], -np.inf), -self.k, axis=1)[:, -self.k]
            found |= (upper >= np.maximum(low, reach)[:, None]) & (lower <= high[:, None])
        return found & fit

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        parts = [self.held]
        for j in range(self.low.shape[1]):
            inside = (score >= self.low[anchor, j]) & (score <= self.high[anchor, j])
            parts.append(np.stack([anchor[inside], np.full(inside.sum(), j), score[inside], ids[inside]], 1))
        held = np.concatenate(parts)
        held = held[np.lexsort((held[:, 3], -held[:, 2], held[:, 1], held[:, 0]))]
        group = held[:, 0] * self.low.shape[1] + held[:, 1]
        place = np.arange(len(held)) - np.searchsorted(group, group)
        last = held[place == self.k - 1]
        self.reach[last[:, 0], last[:, 1]] = last[:, 2]
        self.held = held[place < self.k]


def coded(vectors: DataFrame) -> DataFrame:
    """Rows that take part, one for each ``vec_id``: whole components ``x`` and their codes, evenly dealt over tasks."""
    ship_package_code()
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    rows = saved(vectors.where(usable).groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.struct(F.col("label").cast("long"), whole.alias("x"))).alias("row")).select("vec_id", "row.*"))
    n, longest = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    width = 1 << max(6, ((longest or 1) - 1).bit_length())
    tasks = min(max(-(-n // TASK_ROWS[1]), 3 * rows.sparkSession.sparkContext.defaultParallelism), -(-n // TASK_ROWS[0]))
    padded = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, aligned, rest = encode(_matrix(b.column("x"), np.int64))
            columns = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(aligned)), pa.array(rest)]
            yield pa.RecordBatch.from_arrays([*b.columns, *columns], ["vec_id", "label", "x", "codes", "aligned", "rest"])

    return saved(padded.repartition(max(1, tasks), "vec_id").mapInArrow(
        add_codes, "vec_id long, label long, x array<long>, codes binary, aligned array<double>, rest double"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _best(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """Best ``k`` rows of each anchor (by its place in ``anchors``) and range: ``anchor``, ``part``, ``score``, ``vec_id``, ``rank``."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = sent.value
        planes, ranges = Planes(anchors["x"]), Ranges(low, high, k)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                b = whole.slice(start, _ROWS)
                ids, labels = (np.asarray(b.column(c)) for c in ("vec_id", "label"))
                x, aligned, rest = _matrix(b.column("x"), np.int64), _matrix(b.column("aligned"), float), np.asarray(b.column("rest"))
                codes = np.frombuffer(b"".join(b.column("codes").to_pylist()), np.uint64).reshape(len(ids), LEVELS, -1)
                pairs = []
                for at in range(0, len(low), _QUERIES):
                    own = slice(at, at + _QUERIES)
                    fit = (anchors["label"][own, None] == labels) == same_label
                    fit &= anchors["vec_id"][own, None] != ids
                    pairs.append(np.argwhere(ranges.wanted(own, *planes.bounds(own, codes, aligned, rest), fit)) + [at, 0])
                anchor, row = np.concatenate(pairs).T
                score = np.concatenate([np.einsum("ij,ij->i", anchors["x"][anchor[i:i + _ROWS]], x[row[i:i + _ROWS]])
                                        for i in range(0, len(row), _ROWS)] or [row])
                ranges.add(anchor, score, ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in ranges.held.T], ["anchor", "part", "score", "vec_id"])

    found = rows.mapInArrow(search, "anchor long, part long, score long, vec_id long")
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of the rows where ``is_anchor`` (over ``vec_id``, ``label``) holds.

    Components of ``embedding`` are scaled by 256 and rounded down; a score is the inner product of two rows.
    An anchor's positives are the ``positives`` other rows of its ``label`` with the highest scores, smaller
    ``vec_id`` first among equal ones. For each, the best ``negatives`` rows of other labels are returned
    whose score is ``least`` to ``most`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score``, ``negative_score``. A positive without any has no row.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Of rows that
    share a ``vec_id``, the one with the smallest label and vector does. Shorter vectors are filled up with zeros.
    Other columns are ignored. An empty table, or one without anchors, gives an empty result. Scores are exact
    while they fit in 64 bits.

    All anchors are compared with all rows. They are sent to the tasks in blocks of bounded size, one scan each.
    """
    rows = coded(vectors)
    anchors = rows.where(is_anchor).select("vec_id", "label", "x")
    n, width = anchors.agg(F.count("*"), F.max(F.size("x"))).first()
    blocks = -(-n * (width or 1) // ANCHOR_VALUES)
    out = rows.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if held.num_rows:
            own = {c: held[c].to_numpy() for c in ("vec_id", "label")} | {"x": _matrix(held["x"].combine_chunks(), np.int64)}
            out = out.union(_mined(rows, own, positives, negatives, least, most))
    return out


def _mined(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int, least: int, most: int) -> DataFrame:
    n = len(anchors["vec_id"])
    every = np.iinfo(np.int64)
    near = _best(rows, anchors, np.full((n, 1), every.min), np.full((n, 1), every.max), positives, True)
    found = near.select("anchor", F.col("rank").cast("long"), "score", "vec_id").toArrow()
    anchor, rank, score, ids = (found[c].to_numpy() for c in found.column_names)
    low, high = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)
    low[anchor, rank - 1], high[anchor, rank - 1] = -(-least * score // 100), most * score // 100
    names = rows.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "part": rank - 1, "anchor_id": anchors["vec_id"][anchor], "positive_id": ids, "positive_score": score}))
    hard = _best(rows, anchors, low, high, negatives, False)
    return hard.join(names, ["anchor", "part"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
