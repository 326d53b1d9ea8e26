"""Find secrets in texts: known patterns, and formats learned from the credentials these find.

The labelled credentials of each kind go into a prefix tree of character classes. States whose
outgoing and ending frequencies do not differ significantly are merged, which gives a small
probabilistic automaton of the format. Every other run of credential characters that is as long as
the shortest of them is then scored by how likely an automaton is to write it. Ordinary runs of the
texts give an automaton of their own, so that common words are not taken for short secrets.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import cache, lru_cache, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import saved, table
from loanwatch.session import ship_package_code

#: Labelled credentials of each kind that an automaton is inferred from, at most.
SAMPLE = 300
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SPAN = "array<struct<kind: string, start: long, end: long, secret: string>>"


def known_secrets(text: str) -> list[tuple]:
    """Spans (kind, start, end, secret) of the known kinds."""
    spans = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        spans += [(kind, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def other_runs(text: str, spans: list[tuple], least: int) -> Iterator[re.Match]:
    """Runs of at least ``least`` credential characters that touch none of ``spans``."""
    taken = iter(sorted((s[1], s[2]) for s in spans))
    start, end = next(taken, (len(text) + 1,) * 2)
    for run in _runs_of(least).finditer(text):
        while end <= run.start():
            start, end = next(taken, (len(text) + 1,) * 2)
        if run.end() <= start:
            yield run


@cache
def _runs_of(least: int) -> re.Pattern:
    return re.compile(f"[A-Za-z0-9+/_=-]{{{least},}}")


#: Character classes: digit, a to f, other lower case, upper case, the rest.
_CLASSES = {i: "d" if chr(i).isdigit() else "h" if chr(i) in "abcdef" else "l" if chr(i).islower() else "u" if chr(i).isupper() else "-"
            for i in range(128)}


def _symbols(secret: str) -> str:
    return secret.translate(_CLASSES)


class Automaton:
    """Probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, secrets: list[str], alpha: float = 0.05):
        self.total, self.final, self.next, self.times = [0], [0], [{}], [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for s in sorted(map(_symbols, secrets)):
            q = 0
            for c in s:
                self.total[q] += 1
                self.times[q][c] = self.times[q].get(c, 0) + 1
                if c not in self.next[q]:
                    self.next[q][c] = len(self.total)
                    for column, empty in ((self.total, 0), (self.final, 0), (self.next, {}), (self.times, {})):
                        column.append(empty)
                q = self.next[q][c]
            self.total[q] += 1
            self.final[q] += 1
        self._merge_all()
        scores = sorted(map(self.score, secrets))
        #: Score that all but a twentieth of the labelled credentials reach.
        self.least = scores[len(scores) // 20]

    def _differ(self, a: int, b: int) -> bool:
        n, m = self.total[a], self.total[b]
        most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        shares = [(self.final[a], self.final[b])] + [(self.times[a].get(c, 0), self.times[b].get(c, 0)) for c in {*self.times[a], *self.times[b]}]
        return any(abs(x / n - y / m) > most for x, y in shares)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if self._differ(a, b):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.total[a] += self.total[b]
            self.final[a] += self.final[b]
            for c, q in self.next[b].items():
                self.times[a][c] = self.times[a].get(c, 0) + self.times[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], q))
                else:
                    self.next[a][c] = q

    def _merge_all(self) -> None:
        settled = [0]
        while True:
            open_ = [(q, c) for q in settled for c in sorted(self.next[q]) if self.next[q][c] not in settled]
            if not open_:
                return
            q, c = open_[0]
            b = self.next[q][c]
            same = next((a for a in settled if self._compatible(a, b)), None)
            if same is None:
                settled.append(b)
            else:
                self.next[q][c] = same
                self._fold(same, b)

    def score(self, secret: str) -> float:
        """Mean log-likelihood of the secret's character classes and its end."""
        return self.likelihood(_symbols(secret))

    def likelihood(self, s: str) -> float:
        q, total = 0, 0.0
        for c in s:
            if c not in self.next[q]:
                return -math.inf
            total += math.log(self.times[q][c] / self.total[q])
            q = self.next[q][c]
        return (total + math.log(max(self.final[q], 0.01) / self.total[q])) / (len(s) + 1)


def _labelled(docs: DataFrame, sample: int) -> DataFrame:
    """Up to ``sample`` known secrets of each kind, and as many ``other`` runs, one from a text; picked by hash."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for text in b.column("text").to_pylist():
                spans = known_secrets(text or "")
                found += [(s[0], s[3]) for s in spans]
                runs = (r[0] for r in other_runs(text or "", spans, 6))
                found += [("other", r) for r in islice(runs, zlib.crc32((text or "")[:99].encode("utf-8", "replace")) % 20, None, 1 << 30)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["kind", "secret"])

    found = saved(docs.select("text").mapInArrow(scan, "kind string, secret string").distinct())
    picked = [found.where(F.col("kind") == kind).orderBy(F.xxhash64("secret"), "secret").limit(sample) for kind in (*KINDS[:3], "other")]
    return reduce(DataFrame.union, picked)


def secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``known`` and ``learned`` spans (kind, start, end in code points, secret) of every row.

    Null texts count as empty; repeated rows give a row each, other columns are ignored, an empty table gives
    an empty result, and without known secrets there is nothing to learn from and ``learned`` is empty.
    """
    ship_package_code()
    by_kind: dict[str, list[str]] = {}
    for r in _labelled(docs, sample).collect():  # bounded by the sample
        by_kind.setdefault(r.kind, []).append(r.secret)
    ordinary = Automaton(by_kind.pop("other", [""]))
    formats = [Automaton(v) for _, v in sorted(by_kind.items())]
    least = min((len(s) for v in by_kind.values() for s in v), default=0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 16)
        def likely(symbols: str) -> bool:
            best = max((a.likelihood(symbols) for a in formats if a.likelihood(symbols) >= a.least), default=-math.inf)
            return best > ordinary.likelihood(symbols)

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())]))
        for b in batches:
            sides = [], []
            for text in b.column("text").to_pylist():
                known = known_secrets(text or "")
                runs = other_runs(text or "", known, least) if formats else ()
                learned = [("learned", r.start(), r.end(), r[0]) for r in runs if likely(_symbols(r[0]))]
                for side, spans in zip(sides, (known, learned)):
                    side.append([dict(zip(("kind", "start", "end", "secret"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *[pa.array(s, kind) for s in sides]], ["doc_id", "known", "learned"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, known {_SPAN}, learned {_SPAN}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of secrets in the ``documents`` table."""
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    in_order = F.transform(F.array_sort(F.transform(F.concat("known", "learned"), lambda s: F.struct(
        s.start.alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s.kind).alias("k"), s.alias("s")))), lambda x: x.s)
    return secrets(table(spark, root, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(text("known").cast("binary"), 256).alias("base_sha256"), text(in_order).alias("spans"))
