"""URL filters: allow and block rules for hosts with their subdomains and for paths.

A rule is looked up by its host and its path up to the last slash. A URL is expanded into
every such expression that could be a rule's: the ends of its host, each with the starts of
its path. Expressions meet rules on a short prefix of their SHA-256 digests, which keeps the
keys of the join small; the whole digests then tell real meetings from chance ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AFTER_SCHEME = "(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def _host(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case, port included) and ``path`` of ``url``; both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": _host(F.regexp_extract(url, _AFTER_SCHEME, 1)),
                              "path": F.regexp_extract(url, _AFTER_SCHEME, 2)})


def _digest(host: Column, folder: Column) -> Column:
    """Digest of a host and a path that is empty or starts and ends with a slash."""
    return F.unhex(F.sha2(F.concat_ws("\n", host, folder), 256))


def _prefix(digest: Column) -> Column:
    return F.substring(digest, 1, _PREFIX_BYTES)


def _prepared(rules: DataFrame) -> DataFrame:
    """Rules with the digest they are found by and how deep their host and path are."""
    path = F.coalesce("path", F.lit(""))
    folder = F.regexp_extract(path, "(?s)^.*/", 0)
    read = rules.select(_host(F.col("host")).alias("rule_host"), path.alias("rule_path"), folder.alias("folder"), "verdict").distinct()
    return read.select("rule_host", "rule_path", "verdict", _digest(F.col("rule_host"), F.col("folder")).alias("rule_digest"),
                       F.size(F.split("rule_host", r"\.")).alias("labels"), (F.size(F.split("folder", "/")) - 1).alias("slashes"))


def _expressions(addresses: DataFrame, labels: int, slashes: int) -> DataFrame:
    """Ends of ``host`` up to ``labels`` labels, each with the starts of ``path`` up to ``slashes`` slashes, as ``digest``."""
    ends = F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(labels)))
    starts = F.sequence(F.lit(0), F.least(F.size(F.split("path", "/", slashes + 2)) - 1, F.lit(slashes)))
    host = F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("end"))
    path = F.call_function("substring_index", F.col("path"), F.lit("/"), F.col("start"))
    return (addresses.withColumn("end", F.explode(ends)).withColumn("start", F.explode(starts))
            .select("host", "path", _digest(host, F.when(F.col("start") > 0, F.concat(path, F.lit("/"))).otherwise("")).alias("digest")))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides on ``url`` and its ``verdict``.

    ``rules`` have ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains where the page's path starts with the rule's. Of several, the one with the longest text
    wins, then the one with the longer host, then ``block``. Without a rule, ``rule`` is null and
    ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null hosts and paths of rules count as empty.
    Every row of ``pages`` stays once, repeated ones too; columns of these four names are replaced. Either
    table may be empty.
    """
    rules = _prepared(rules)
    deepest = rules.agg(F.max("labels"), F.max("slashes")).first()
    addressed = with_address(pages.drop("rule", "verdict"))
    if deepest[0] is None:
        return addressed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    text = F.concat("rule_host", "rule_path")
    order = F.struct(F.char_length(text), F.char_length("rule_host"), F.col("verdict").alias("decision"), text.alias("rule"))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    met = _expressions(addressed.select("host", "path").distinct(), *deepest).join(rules, _prefix(F.col("digest")) == _prefix(F.col("rule_digest")))
    best = met.groupBy("host", "path").agg(F.max(F.when(fits, order)).alias("best"))
    found = best.select("host", "path", "best.rule", F.col("best.decision").alias("verdict"))
    return addressed.join(found, ["host", "path"], "left").select(
        *addressed.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
