"""Licence notices found by diagonal voting.

A template is a short licence text.  Every pair of neighbouring words of a text is
hashed and joined with the same pairs of the templates.  A match at word `at` of
the text and word `offset` of the template votes for the diagonal `at - offset`:
the place where the template would begin.  Votes are summed by diagonal,
neighbouring diagonals (a word was added or left out) are merged, and each span
with enough votes is verified on the words themselves.  A template with `least = 1`
has to stand there word for word.

Texts are lower-cased; a word is a run of ASCII letters, digits and all characters
beyond ASCII.  Only DataFrame functions are used.

Defined cases: null counts as an empty text and has no words; equal texts are
matched once; an empty table gives an empty result; columns named `n_words` or
`licenses` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import written
from recordflow.llm.text_block import unused_name
from recordflow.operators.joins import broadcast_if_small

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = "struct<template:int,start:int,share:double>"


@dataclass(frozen=True)
class LicenseTemplate:
    """`words` must hold two words at least; `least` is the share of them that a span must have."""

    label: str
    words: str
    least: float = 0.8


#: Names of licences, to be found word for word.
LICENSE_NAMES = (
    LicenseTemplate("mit", "mit license", 1),
    LicenseTemplate("apache", "apache license", 1),
    LicenseTemplate("gpl", "general public license", 1),
)

#: Opening passages of common licences, to be found even if a few words differ, and further names, to be found word for word.
LICENSE_TEXTS = (
    LicenseTemplate(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
    LicenseTemplate(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    LicenseTemplate(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    LicenseTemplate(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at",
    ),
    LicenseTemplate("unlicense", "this is free and unencumbered software released into the public domain"),
    *(
        LicenseTemplate(label, words, 1)
        for label, words in (
            ("mpl", "mozilla public license"),
            ("isc", "isc license"),
            ("bsd", "bsd license"),
            ("lgpl", "lesser general public license"),
            ("agpl", "affero general public license"),
            ("epl", "eclipse public license"),
            ("bsl", "boost software license"),
            ("cc0", "under cc0"),
            ("cc0", "cc0 1 0"),
            ("cc0", "publicdomain zero 1 0"),
        )
    ),
    # The number after the last word tells CC BY from CC BY-SA; "licenses" begins the path of the licence's address.
    *(
        LicenseTemplate("cc-" + kind.replace(" ", "-"), f"{before} {kind} {version}", 1)
        for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")
        for before in ("cc", "licenses")
        for version in (1, 2, 3, 4)
    ),
    *(
        LicenseTemplate(label, f"commons {name} {after}", 1)
        for label, name in (
            ("cc-by", "attribution"),
            ("cc-by-sa", "attribution sharealike"),
            ("cc-by-nc", "attribution noncommercial"),
            ("cc-by-nd", "attribution noderivatives"),
            ("cc-by-nc-sa", "attribution noncommercial sharealike"),
            ("cc-by-nc-nd", "attribution noncommercial noderivatives"),
        )
        for after in (1, 2, 3, 4, "license")
    ),
)


def _hashed_pairs(rows: DataFrame, words: str, *keep: str) -> DataFrame:
    """One row per pair of neighbouring words: the columns `keep`, the first word's place `at` and the hash `pair`."""
    hashes = rows.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.greatest(F.size("hashes") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("hashes", F.lit(1), n), F.slice("hashes", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return hashes.select(*keep, F.posexplode(pairs).alias("at", "pair"))


def with_licenses(docs: DataFrame, text: str = "text", templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_TEXTS, slack: int = 3) -> DataFrame:
    """`docs` with `n_words` and `licenses`: array of (template, start, share), by template, then start.

    `template` is a place in `templates`, `start` a word from 0, `share` how much of the template
    stands there.  Diagonals of one inexact template at most `slack` words apart are merged.
    """
    rows = [(i, t.words.split(), len(t.words.split()), float(t.least)) for i, t in enumerate(templates)]
    table = docs.sparkSession.createDataFrame(rows, "template int, expected array<string>, length int, least double")
    marks = _hashed_pairs(table, "expected", "template", "length", "least").withColumnRenamed("at", "offset")

    lowered = F.lower(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    content = F.struct(F.xxhash64(lowered).alias("a"), F.xxhash64(lowered, F.lit(1)).alias("b"))  # names a text; equal texts share their spans
    words = F.array_remove(F.split(lowered, BETWEEN_WORDS), "")
    votes = (
        _hashed_pairs(docs.select(content.alias("content"), words.alias("words")), "words", "content")
        .join(F.broadcast(marks), "pair")  # some hundred rows, whatever the corpus
        .groupBy("content", "template", "length", "least", (F.col("at") - F.col("offset")).alias("diagonal"))
        .agg(F.count_distinct("at").alias("votes"))
    )
    along = Window.partitionBy("content", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("least") < 1, F.lit(slack)).otherwise(F.lit(0))
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("content", "template", "length", "least", "span")
        .agg(F.sum("votes").alias("votes"), F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"))
        # A word that differs takes two pairs with it.
        .where(F.col("votes") >= F.col("length") - 1 - 2 * F.ceil(F.col("length") * (1 - F.col("least"))))
        .groupBy(F.col("content").alias("_content"))
        .agg(F.array_sort(F.collect_list(F.struct("template", F.greatest("start", F.lit(0)).alias("start"), "length", "least"))).alias("_spans"))
    )
    expected = F.array(*[F.array(*[F.lit(w) for w in r[1]]) for r in rows])

    def verified(span: Column) -> Column:
        wanted = F.element_at(expected, span["template"] + 1)
        exact = F.slice("_words", span["start"] + 1, span["length"]) == wanted
        near = F.array_intersect(wanted, F.slice("_words", span["start"] + 1, span["length"] + slack))
        share = F.when(span["least"] < 1, F.size(near) / F.size(F.array_distinct(wanted))).otherwise(exact.cast("double"))
        return F.struct(span["template"].alias("template"), span["start"].alias("start"), share.alias("share"), span["least"].alias("least"))

    key = unused_name(docs, "content_key")
    found = F.filter(F.transform("_spans", verified), lambda s: s["share"] >= s["least"])
    slim = F.transform(found, lambda s: F.struct(s["template"], s["start"], s["share"]))
    return (
        docs.drop("n_words", "licenses", "_content", "_spans", "_words")
        .withColumn(key, content)
        .join(broadcast_if_small(written(spans, "license-spans")), F.col(key) == F.col("_content"), "left")
        .withColumn("_words", words)
        .withColumns({"n_words": F.size("_words").cast("long"), "licenses": F.coalesce(slim, F.array()).cast(f"array<{SPAN}>")})
        .drop(key, "_content", "_spans", "_words")
    )
