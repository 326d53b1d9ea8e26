"""Spelling variants: words one edit apart, grouped under their commonest form.

A word's letters, numbered where they repeat (``l1``, ``l2``), are a set: a binary vector
with a place for every numbered letter. One inserted, deleted or replaced letter changes at
most two places. The places are dealt into parts, so two such vectors agree in all parts but
two at most. Each word is therefore signed by what is left of its set without any two parts;
words one edit apart always share a signature, and words that share one are compared.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwatch.llm.common import saved

#: Runs of Latin letters, with those of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: More parts give longer signatures, which fewer words share, but more of them: 28 for 8 parts.
PARTS = 8


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and occurrences ``n`` in the column ``text`` of all rows, repeated rows included."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")
    counts = docs.select(runs).where(F.char_length("word") >= least_length).groupBy("word").count()
    return (counts.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= least_count))


def signatures(word: Column, parts: int = PARTS) -> Column:
    """What each two parts leave of the word's set of numbered letters, hashed."""
    letters = F.array_sort(F.split(word, ""))
    numbered = F.transform(letters, lambda c, i: F.xxhash64(c, i + 1 - F.array_position(letters, c)))

    def held_in(part: int) -> Column:
        return F.xxhash64(F.filter(numbered, lambda x: F.pmod(x, F.lit(parts)) == part))

    held = F.array(*[held_in(part) for part in range(parts)])
    return F.transform(F.array(held), lambda h: F.array(*[
        F.xxhash64(F.lit(a), F.lit(b), *[h[p] for p in range(parts) if p not in (a, b)])
        for a, b in combinations(range(parts), 2)]))[0]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` one edit apart, in both directions, with the count ``near_n`` of the second."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    other = signed.toDF("near", "near_n", "signature")
    one_edit = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return signed.join(other, (signed.signature == other.signature) & one_edit).select("word", "near", "near_n").distinct()


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``docs`` with its likely correct form.

    Words are runs of Latin letters, A-Z in lower case, of at least ``least_length`` letters and
    ``least_count`` occurrences ``n``. ``n_near`` counts the words one edit apart. ``form`` is the
    commonest of them (of equally common ones the first in code-point order) if it is at least
    ``times`` as common, with its count ``form_n``; else both are null. ``root`` is the last form
    reached from the word over forms, the word itself if it has none. ``times`` must be over 1.

    Null and empty texts have no words, repeated rows count each time, other columns are ignored,
    and an empty table gives an empty result.
    """
    words = saved(word_counts(docs, least_length, least_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root has a step of its own; each round doubles the way gone.

    Counts grow along the way, so it has no circles and few steps.
    """
    while True:
        onward = steps.toDF("root", "next")
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
