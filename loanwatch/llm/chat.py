"""Format conversations for training, in DataFrame operations only.

A turn's content is an array of typed parts. A visitor turns text parts into escaped
text and image, audio and document parts into numbered placeholders, and records what
each placeholder stands for and how many tokens it will expand to. Control strings all
begin with ``<``, which never occurs in escaped text, so that the output can be split
back into turns whatever the texts hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One part of a turn. ``amount`` is pixels of an image, seconds of audio, or pages of a document.
PART = "struct<kind: string, text: string, uri: string, amount: double>"
#: Content units that expand to one token: a 14 x 14 pixel patch, 40 ms of audio, 1/600 of a page.
UNITS = {"image": 196.0, "audio": 0.04, "document": 1 / 600}
END = "<end>\n"


#: What stands for each control character in texts. The backslash comes first when escaping, last when unescaping.
_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("amount")))


def _visit(parts: Column) -> Column:
    """The content string of one turn and its attachments, in order."""
    files = F.filter(parts, lambda p: p.kind.isin(*UNITS))
    tokens = lambda p: F.ceil(F.coalesce(p.amount, F.lit(0.0)) / F.element_at(
        F.create_map(*[F.lit(x) for kv in UNITS.items() for x in kv]), p.kind)).cast("long")
    start = F.struct(F.lit("").alias("s"), F.lit(0).alias("n"))
    step = lambda acc, p: F.when(p.kind.isin(*UNITS), F.struct(
        F.concat(acc.s, F.lit("<"), p.kind, F.lit(":"), acc.n.cast("string"), F.lit(">")).alias("s"), (acc.n + 1).alias("n"))
        ).otherwise(F.struct(F.concat(acc.s, escaped(F.coalesce(p.text, F.lit("")))).alias("s"), acc.n.alias("n")))
    return F.struct(F.aggregate(parts, start, step).s.alias("content"), F.transform(
        files, lambda p, i: F.struct(i.alias("number"), p.kind.alias("kind"), p.uri.alias("uri"), tokens(p).alias("tokens"))).alias("attachments"))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``formatted``, ``loss`` (start, from 0, and length of each assistant content in
    ``formatted``) and ``attachments`` (turn's place, number in the turn, kind, uri, expanded tokens). Turns are
    ordered by ``turn``, then role and parts, nulls first; repeated rows are repeated turns. Null roles, parts and
    texts count as empty, and other kinds of parts as text. A conversation becomes one string, so it must fit in one row.
    """
    none = F.array().cast(f"array<{PART}>")
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce(F.col("parts").cast(f"array<{PART}>"), none).alias("parts")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(F.concat(F.lit("<turn:"), escaped(t.role), F.lit(">")).alias("head"),
                                                       t.role.alias("role"), _visit(t.parts).alias("v"))).alias("t"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("loss"))

    def mark(acc: Column, t: Column) -> Column:
        begin, length = acc.at + F.length(t.head), F.length(t.v.content).cast("long")
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"),
                        F.when(t.role == "assistant", F.concat(acc.loss, span)).otherwise(acc.loss).alias("loss"))

    files = F.flatten(F.transform("t", lambda t, i: F.transform(t.v.attachments, lambda a: F.struct(
        i.alias("turn"), a.number.alias("number"), a.kind.alias("kind"), a.uri.alias("uri"), a.tokens.alias("tokens")))))
    return talks.select("conv_id", F.concat_ws("", F.transform("t", lambda t: F.concat(t.head, t.v.content, F.lit(END)))).alias("formatted"),
                        F.aggregate("t", start, mark).loss.alias("loss"), files.alias("attachments"))


def parsed(formatted_column: str = "formatted") -> Column:
    """The turns (``role``, ``text``) in a formatted string; placeholders stay in the text."""
    pieces = F.filter(F.split(F.col(formatted_column), END), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.regexp_extract(p, r"^<turn:([^>]*)>", 1)).alias("role"),
        unescaped(F.regexp_replace(p, r"^<turn:[^>]*>", "")).alias("text")))


def loss_text() -> Column:
    """All text under the loss mask, unescaped."""
    return F.concat_ws("", F.transform("loss", lambda s: unescaped(
        F.substr(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int")))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and describe, per conversation, what is read back from the output."""
    out = formatted(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return out.withColumn("turns", parsed()).withColumn("heard", loss_text()).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("heard").cast("long").alias("loss_chars"), F.sha2(F.col("heard").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
