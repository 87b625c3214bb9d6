"""Licence notices in texts, found with a positional index of their rare words.

A notice is found where at least ``share`` of its words stand in their places and its key phrases are
complete. So of any few of its places one more than may be wrong, one must be right: the index has each
notice's rarest places, rare by the number of documents that hold the word. Where a document has one of
these words, the notice would begin at a fixed distance before it, and its words are compared from there.

Everything is a column expression over a document's own words. Only the number of documents per licence
word is gathered from the corpus. Texts are split once; words are kept of those texts only that hold
enough of some notice's words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.session import materialize
from feedweave.sources.tables import read_table

#: What lies between words, once A-Z are lower case: all of ASCII but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """``key`` is the part of the text that may not differ in any word."""

    label: str
    text: str
    key: str
    share: float = 0.8


#: Phrases that count wherever they stand.
PHRASES = tuple(
    Notice(label, text, text, 1.0)
    for text, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
)

#: Customary wordings of well-known licences.
NOTICES = (
    Notice("agpl", "licensed under the GNU Affero General Public License", "affero general public license"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Notice("cc0", "released under CC0 1.0 Universal", "cc0 1.0"),
    Notice("creative-commons", "licensed under a Creative Commons Attribution", "creative commons attribution"),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    Notice("gpl-or-later", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", "lesser general public license"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def _split(text: str) -> list[str]:
    return [x for x in re.split(_BETWEEN, text.lower()) if x]


def _words(docs: DataFrame) -> DataFrame:
    """``words``, the words of each text in their order; none for a null text."""
    lower = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.array_remove(F.split(lower, _BETWEEN), "").alias("words"))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def _wrong(notice: Notice) -> int:
    """How many words of the notice may be wrong."""
    n = len(_split(notice.text))
    return n - math.ceil(notice.share * n)


def _candidates(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """Per document ``n_words``, ``held``, the notices' words in it, and ``possible``, the notices that may stand in it.

    These are the numbers of notices of which it holds all words but those that may be wrong. ``words`` are
    null where there are none.
    """
    held = _words(docs).withColumn("held", F.array_intersect(_strings(sorted({w for n in notices for w in _split(n.text)})), "words"))
    # One expression per notice: in a lambda function over all notices, ``held`` would be computed anew for each.
    enough = [F.size(F.array_intersect(_strings(_split(n.text)), "held")) >= len({*_split(n.text)}) - _wrong(n) for n in notices]
    possible = F.array_compact(F.array(*(F.when(x, F.lit(k)) for k, x in enumerate(enough))))
    words = F.when(F.size("possible") > 0, F.col("words")).alias("words")
    return held.withColumn("possible", possible).select("doc_id", F.size("words").cast("long").alias("n_words"), "held", "possible", words)


def document_counts(candidates: DataFrame, notices: Sequence[Notice]) -> dict[str, int]:
    """In how many documents each word of the notices stands."""
    counts = candidates.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    return {w: 0 for n in notices for w in _split(n.text)} | {r["word"]: r["n"] for r in counts}


def _index(notice: Notice, exact: bool, counts: dict[str, int]) -> Column:
    """One notice as a literal: its words, the places that must be right, and its rarest places."""
    words, key = _split(notice.text), _split(notice.key)
    begin = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
    rare = sorted(range(len(words)), key=lambda k: (counts[words[k]], k))[: _wrong(notice) + 1]
    return F.struct(
        F.lit(notice.label).alias("label"),
        F.lit(exact).alias("phrase"),
        _strings(words).alias("words"),
        F.array(*map(F.lit, range(begin, begin + len(key)))).alias("key"),
        F.array(*(F.struct(F.lit(words[k]).alias("word"), F.lit(k).alias("at")) for k in rare)).alias("rare"),
        F.lit(len(words) - _wrong(notice)).alias("right"),
    )


def find_notices(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Per document its number of words, and ``found``: label, phrase, begin and share of each notice in it.

    ``begin`` is the notice's first word, from 0, and lies before the text if its first words are missing;
    ``share`` is the part of its words that stand in place. ``phrase`` tells the phrases from the notices.
    Null and empty texts have no words. Repeated rows are documents of their own, and other columns are
    ignored.
    """
    candidates = materialize(_candidates(docs, [*phrases, *notices]), "notices")
    counts = document_counts(candidates, [*phrases, *notices])
    index = F.array(*(_index(n, k < len(phrases), counts) for k, n in enumerate([*phrases, *notices])))

    def begins(notice: Column) -> Column:
        """Where the notice would begin for each of its rare words in the text."""
        at = F.transform(notice["rare"], lambda r: F.transform("words", lambda w, k: F.when(w == r["word"], k - r["at"])))
        return F.array_distinct(F.array_compact(F.flatten(at)))

    def compare(notice: Column, begin: Column) -> Column:
        right = F.filter(notice["words"], lambda w, k: F.get("words", begin + k) == w)
        complete = F.forall(notice["key"], lambda k: F.get("words", begin + k) == F.get(notice["words"], k))
        return F.when(
            complete & (F.size(right) >= notice["right"]),
            F.struct(notice["label"].alias("label"), notice["phrase"].alias("phrase"), begin.alias("begin"), (F.size(right) / F.size(notice["words"])).alias("share")),
        )

    possible = F.transform("possible", lambda k: F.get(index, k))
    found = F.flatten(F.transform(possible, lambda n: F.array_compact(F.transform(begins(n), lambda b: compare(n, b)))))
    return candidates.select("doc_id", "n_words", found.alias("found"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices; the score is the best share of a notice in place."""
    found = find_notices(read_table(spark, folder, "documents"))
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")
    begin = F.col("phrases")["begin"]
    return found.withColumn("phrases", F.filter("found", lambda x: x["phrase"])).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(begin).cast("long").alias("first_word"),
        F.array_max(begin).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
    )
