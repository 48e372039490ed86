"""Finding licence notices in text, with one positional index of rare words.

A template is a notice as it is usually worded. Its words that are rarest in the corpus go into an index that
all templates share: each says which templates hold it, and where. So a file's rare words point to templates
and to the places where these would begin. A template is found where enough of its rare words agree on one
place and its key phrase stands in the file. All of it is DataFrame expressions, evaluated row by row, so no
file leaves its partition.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import read
from stormgauge.llm.urls import ascii_lower

#: Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, key phrase, and the usual wording of the notice. A licence can have several.
TEMPLATES = [
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("mit", "mit license", "Released under the MIT License"),
    ("mit", "permission is hereby granted", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "attribution sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "cc0 1 0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("gnu-gpl", "gnu general public license", "Licensed under the GNU General Public License, version 3"),
    ("gnu-gpl", "gnu general public license", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gnu-lgpl", "gnu lesser general public license", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("gnu-agpl", "gnu affero general public license", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "redistribution and use", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "permission to use copy modify and or distribute", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("epl", "eclipse public license", "made available under the terms of the Eclipse Public License 2.0"),
    ("boost", "boost software license", "Distributed under the Boost Software License, Version 1.0"),
    ("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain"),
]
#: Index words per template, and the share of their weight that has to agree.
RARE_WORDS = 5
AGREEMENT = 0.6


def plain(text: Column) -> Column:
    """The words of a text with one space between them: runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Null gives an empty text."""
    return F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def template_words(text: str) -> list[str]:
    """The words of a template, as :func:`plain` finds them in files."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def word_counts(files: DataFrame, templates: Sequence[tuple[str, str, str]] = TEMPLATES) -> tuple[int, dict[str, int]]:
    """How many files there are, and how many hold each word of the templates."""
    words = sorted({w for _, _, text in templates for w in template_words(text)})
    held = F.array_intersect(F.split("plain", " "), F.array(*map(F.lit, words)))
    rows = files.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in rows}
    return counts.pop("", 0), counts


def rare_word_index(templates: Sequence[tuple[str, str, str]], total: int, counts: dict[str, int]) -> dict[str, list[tuple[int, int, float]]]:
    """For each index word the templates that hold it: their number, its place there, and its weight. The
    weights of a template add up to 1."""
    weight = lambda w: math.log(1 + total / (1 + counts.get(w, 0)))
    index = {}
    for number, (_, _, text) in enumerate(templates):
        places = {w: i for i, w in reversed(list(enumerate(template_words(text))))}
        best = sorted(places, key=lambda w: (-weight(w), w))[:RARE_WORDS]
        whole = sum(map(weight, best)) or 1.0
        for w in best:
            index.setdefault(w, []).append((number, places[w], weight(w) / whole))
    return index


def _found(words: Column, index: dict[str, list[tuple[int, int, float]]]) -> Column:
    """``template, score`` for each template of which enough index words agree on where it begins."""
    posting = lambda p: F.struct(F.lit(p[0]).alias("template"), F.lit(p[1]).alias("place"), F.lit(p[2]).alias("gain"))
    postings = F.create_map(*[c for w, found in index.items() for c in (F.lit(w), F.array(*map(posting, found)))])
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(list(index)), F.struct(w.alias("w"), i.alias("i")))))
    begun = F.array_sort(F.flatten(F.transform(hits, lambda h: F.transform(postings[h.w], lambda p: F.struct(
        p.template.alias("template"), (h.i - p.place).alias("at"), p.gain.alias("gain"))))))
    # Sorted by template and beginning, those that agree stand together: add up each run.
    first = F.struct(F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(0.0).alias("sum"),
                     F.array().cast("array<struct<template:int,score:double>>").alias("found"))

    def add(state: Column, hit: Column) -> Column:
        same = (state["template"] == hit["template"]) & (state["at"] == hit["at"])
        total = F.when(same, state["sum"]).otherwise(0.0) + hit["gain"]
        new = F.struct(hit["template"].alias("template"), F.least(total, F.lit(1.0)).alias("score"))
        # A template has few different sums, so this stays short however often it is found.
        found = F.when(total >= AGREEMENT, F.array_distinct(F.array_append(state["found"], new))).otherwise(state["found"])
        return F.struct(hit["template"].alias("template"), hit["at"].alias("at"), total.alias("sum"), found.alias("found"))

    return F.aggregate(begun, first, add, lambda s: s["found"])


def scanned(files: DataFrame, templates: Sequence[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for each row of
    ``files`` (``doc_id``, ``text``). ``templates`` are rows like those of :data:`TEMPLATES`, at least one.

    ``n_base`` counts the places of :data:`PHRASES`; ``first_word`` and ``last_word`` are the smallest and
    largest number of a word where one begins, null without any. ``labels`` has the templates' labels too.
    ``score`` is the best agreement of a template found, or 1 for a base phrase. Null texts are empty;
    repeated rows and null ids are judged like any other.
    """
    files = files.select("doc_id", plain(F.col("text")).alias("plain"))
    index = rare_word_index(templates, *word_counts(files, templates))
    text = F.col("plain")
    n_words = F.when(text == "", 0).otherwise(_spaces(text) + 1).cast("bigint")
    places, firsts, lasts, base = [], [], [], []
    for phrase, label in PHRASES.items():
        whole = rf"(?<![^ ]){phrase}(?![^ ])"
        held = text.contains(phrase)
        count = F.when(held, F.regexp_count(text, F.lit(whole))).otherwise(0)
        before = lambda greedy: _spaces(F.regexp_extract(text, rf"(?s)^(.*{greedy}){whole}", 1))
        found = held & (count > 0)
        places.append(count)
        firsts.append(F.when(found, before("?")))
        lasts.append(F.when(found, before("")))
        base.append(F.when(found, F.lit(label)))
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    keys, labels = (F.array(*map(F.lit, column)) for column in ([f" {key} " for _, key, _ in templates], [t[0] for t in templates]))
    made = F.filter(_found(F.split(text, " "), index), lambda f: padded.contains(keys[f.template]))
    found = files.select(
        "doc_id", n_words.alias("n_words"), sum(places[1:], places[0]).cast("bigint").alias("n_base"),
        F.least(*firsts).cast("bigint").alias("first_word"), F.greatest(*lasts).cast("bigint").alias("last_word"),
        F.array_compact(F.array(*base)).alias("base"), made.alias("made"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.transform("made", lambda f: labels[f.template]))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("made.score"), F.lit(0.0))).alias("score"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scanned(read(spark, base_dir, "documents"))
