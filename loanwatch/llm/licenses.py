"""Find license notices by an exact set-similarity join, in DataFrame operations only.

Template tokens are ordered by how often they occur in all texts, rarest first. A block of
text can hold the required share of a template's tokens only if it has one of the template's
first few (its prefix), so only blocks around those are joined with the templates. Length
and position filters drop pairs that cannot reach the threshold; the rest are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwatch.llm.common import saved, table

#: Phrases that name a license when their words stand one after another.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Further notices, found by their share of tokens only.
NOTICES = {"gpl": "gnu general public license", "bsd": "redistribution and use in source and binary forms",
           "all-rights-reserved": "copyright all rights reserved"}
#: Opening paragraphs of the licenses, long enough to be found with words missing or changed.
PARAGRAPHS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation "
           "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                "with the license you may obtain a copy of the license at",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "all-rights-reserved": "all rights reserved no part of this publication may be reproduced distributed or transmitted "
                           "in any form or by any means without the prior written permission of the publisher"}
THRESHOLD = 0.8
_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: lower-cased in A-Z, letters, digits and characters beyond ASCII."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, _SPLIT), "")


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    threshold: float = THRESHOLD, paragraphs: dict[str, str] = PARAGRAPHS) -> DataFrame:
    """License notices in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and ``last_word``
    (their first and last start), ``base_labels``, ``labels`` (also of blocks that hold at least ``threshold`` of a
    template's distinct tokens within one word more than its length on either side) and ``score``, the best share.
    Null texts count as empty; repeated rows give a row each, and other columns are ignored.
    """
    spark = docs.sparkSession
    templates = [(k, v.split(), of is phrases) for of in (phrases, notices, paragraphs) for k, v in of.items()]
    tokens = sorted({w for _, t, _ in templates for w in t})
    reach = max(len(t) for _, t, _ in templates) + 1
    # only the places of template tokens are needed from here on
    parsed = docs.select("doc_id", words(F.col("text")).alias("w")).select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.filter(F.transform("w", lambda w, i: F.when(w.isin(tokens), F.struct(i.alias("at"), w.alias("word")))),
                 lambda x: x.isNotNull()).alias("found"))
    rows = saved(parsed.withColumn("row", F.monotonically_increasing_id()))
    counted = rows.select(F.explode("found.word").alias("word")).groupBy("word").count()
    often = {r["word"]: r["count"] for r in counted.collect()}  # one entry for each template token at most
    prefix = []
    for label, template, phrase in templates:
        order = sorted(set(template), key=lambda w: (often.get(w, 0), w))
        needed = math.ceil(threshold * len(order) - 1e-9)
        prefix += [(w, label, n, template.index(w), " ".join(template), len(order), needed, phrase)
                   for n, w in enumerate(order[:len(order) - needed + 1])]
    index = spark.range(1).select(F.explode(F.array(*[F.struct(
        F.lit(w).alias("token"), F.lit(k).alias("label"), F.lit(n).alias("rank"), F.lit(o).alias("offset"),
        F.split(F.lit(t), " ").alias("template"), F.lit(d).alias("distinct"), F.lit(m).alias("needed"), F.lit(p).alias("phrase"))
        for w, k, n, o, t, d, m, p in prefix])).alias("x")).select("x.*")
    anchors = sorted({x[0] for x in prefix})
    blocks = F.filter(F.transform("found", lambda x, i: F.when(x.word.isin(anchors), F.struct(
        x.alias("x"), F.slice("found", F.greatest(i - reach + 1, F.lit(1)), F.lit(2 * reach + 1)).alias("near")))),
        lambda b: b.isNotNull())
    hits = rows.select("row", F.explode(blocks).alias("b")).select("row", "b.x.at", "b.x.word", "b.near")
    pairs = hits.join(F.broadcast(index), F.col("word") == F.col("token"))  # a row for each prefix token
    span = F.size("template") + 1
    inside = F.filter("near", lambda y: F.abs(y.at - F.col("at")) <= span)
    pairs = pairs.withColumn("inside", inside).where(
        (F.size("inside") >= F.col("needed")) & (F.col("distinct") - F.col("rank") >= F.col("needed")))
    start = F.col("at") - F.col("offset")
    whole = F.forall(F.sequence(F.lit(0), F.size("template") - 1), lambda i: F.exists(
        "near", lambda y: (y.at == start + i) & (y.word == F.get("template", i))))
    shares = pairs.select("row", "label", (F.size(F.array_intersect("inside.word", "template")) / F.col("distinct")).alias("share"),
                          F.when(F.col("phrase") & (F.col("rank") == 0) & whole, start.cast("long")).alias("start")).where(F.col("share") >= threshold)
    joined = lambda c: F.concat_ws(",", F.array_sort(F.collect_set(c)))
    found = shares.groupBy("row").agg(
        F.count("start").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        joined(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"), joined("label").alias("labels"), F.max("share").alias("score"))
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return license_notices(table(spark, root, "documents"))
