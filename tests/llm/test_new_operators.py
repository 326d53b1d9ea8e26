"""Spelling variants, URL rules and hard negatives against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanwatch.llm import negatives, urls, variants


def one_edit(a, b):
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(5)
    stems = ["banana", "aaaaaa", "straße", "lettering", "ÉCLAIRS", "öffnung", "Mississippi"]
    words = [(w, 40 * 6 ** i) for i, w in enumerate(stems[:4])] + [(w, 90) for w in stems[4:]]
    for stem in stems:
        for _ in range(25):  # made-up misspellings
            w = list(stem)
            for _ in range(rng.choice([1, 1, 2])):
                i = rng.randrange(len(w))
                w[i:i + rng.randrange(2)] = rng.choice(["", "a", "é", "s"])
            words.append(("".join(w), rng.choice([3, 5, 5, 7, 30])))
    texts = [f"{w}, 1{w}2" * (n // 2) + f" {w}" * (n % 2) for w, n in words] + [None, "", "- 7"]
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")

    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    count = {w: n for w, n in count.items() if n >= 5}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: v if v and count[v] >= 5 * count[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}
    got = [tuple(r) for r in variants.spelling_variants(rows).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(form[w] and form[form[w]] for w in count)
    assert variants.spelling_variants(rows.limit(0)).count() == 0


RULES = [("org", "/", "allow"), ("b.org", "/x/", "block"), ("b.org", "/x/1", "allow"), ("B.org", "/x/1", "block"), ("net", None, "block"),
         ("a.net", "/y", "allow"), ("a.net", "/z/deep/er", "allow"), (None, "/only/path", "block"), ("org", "/x/123456", "allow")]
URLS = [None, "", "no scheme.org/", "http://", "https://b.org", "https://B.ORG/x/", "http://w.b.org/x/12?q=/x/1", "http://xb.org/x/12", "x://a.net/y",
        "x://a.net/z/deep/er/", "x://a.net/z/deep/", "x://v.a.net?/y", "x://a.net#/y", "x:///only/path/1", "http://b.org:80/x/", "http://a..net/é\n/u",
        "http://" + "a." * 3000 + "net/" + "z/" * 3000, "http://b.org/x/1234567", "a://b://c.org/", "http://b.org/x/", "http://b.org/x/"]


def judge(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fits = []
    for h, p, v in RULES:
        h, p = (h or "").lower(), p or ""
        if (host == h or host.endswith("." + h)) and path.startswith(p):
            fits.append((len(h + p), len(h), v, h + p))
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


def test_url_rules_match_every_rule_tried(spark):
    pages = spark.createDataFrame([(u, "mine", "d") for u in URLS], "url string, rule string, digest string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judged(pages, rules)
    assert got.columns == ["url", "digest", "host", "path", "rule", "verdict"]
    assert Counter(tuple(r) for r in got.collect()) == Counter((u, "d", *judge(u)) for u in URLS)
    assert {tuple(r)[-2:] for r in urls.judged(pages, rules.limit(0), "block").collect()} == {(None, "block")}
    assert urls.judged(pages.limit(0), rules).count() == 0


def mined(rows, every, positives=5, negatives=3):
    """Hard negatives by scoring all pairs."""
    whole = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            whole[i] = min(whole.get(i, row), row)
    out = []
    for a, (label, x) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(map(int.__mul__, x, y)), i, lab == label) for i, (lab, y) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            hard = [(n, j) for n, j, same in scored if not same and -50 * p <= -100 * n <= -95 * p][:negatives]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("width, block", [(64, 1 << 22), (7, 1 << 22), (100, 600)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", block)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    vectors = (centres[rng.integers(0, 4, 400)] + rng.normal(size=(400, width)) * rng.choice([0, 0.1, 1], (400, 1))) / 8
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(None, rows[0][1], 1), (401, None, 1), (402, rows[0][1], None), (403, [None] * width, 1), (404, [float("nan")] * width, 1),
             (405, [float("-inf")] * width, 1), (410, [], 1), (420, [0.0] * width, 2), rows[10], (20, rows[3][1], 0), (430, [1.0], 9), (440, [0.5, 3.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, codes string")
    got = sorted(tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == mined(rows, 10) and len(got) > 100
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(df, F.col("vec_id") < 0).count() == 0


def test_bounds_hold_and_are_narrow():
    x = np.floor(np.random.default_rng(1).normal(size=(300, 128)) * 30)
    lower, upper = negatives.Planes(x[:40]).bounds(slice(0, 40), *negatives.encode(x))
    exact = x[:40] @ x.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert np.median(upper - lower) < 0.2 * np.median(np.linalg.norm(x, axis=1)) ** 2
