"""License scans: exact set-similarity join of text blocks with license templates.

A block is a line of a sentence, or the words around a line break within one, so
that a license is found however its text is wrapped. It matches a template if it
contains at least ``CONTAINMENT`` of the template's distinct words. Words are ordered by how rare
they are in the corpus, and three filters leave few pairs to compare, without
losing a match:

* length: a block needs as many template words as the required overlap;
* prefix: block and template must share a word among their rarest ones;
* position: behind the first shared word enough words must follow on both sides.

Only words that occur in some template matter to an overlap, so blocks are
reduced to those first. Beside the templates, three short phrases are looked
for word by word.

Everything runs as DataFrame expressions. Nulls and odd input: a null or empty
text has no words, no places and no labels; repeated rows get the same result.
Extra columns are ignored.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import row_key
from tablehaul.sinks.storage import cut_lineage

#: (label, phrase)
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
#: (label, sentence that grants or names the license)
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)
CONTAINMENT = 0.8
#: ASCII characters that are neither letters nor digits separate words; all others belong to words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SENTENCE_END = r"[.!?]\s+|\n\s*\n"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrase_pattern(phrase: str) -> str:
    """The phrase's words one after the other, in either case (ASCII only)."""
    return rf"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]){f'{GAP}+'.join(phrase.split())}(?={GAP}|\z)"


def phrase_places(text: Column) -> dict[str, Column]:
    """n_words, n_base, first_word, last_word and base_labels of a text."""
    counts = {label: F.regexp_count(text, F.lit(_phrase_pattern(phrase))) for label, phrase in PHRASES}
    n_base = sum(counts.values(), F.lit(0))
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))

    def starts(phrase: str) -> Column:
        parts = F.array(*map(F.lit, phrase.split()))
        first = F.filter(F.transform(words, lambda w, k: F.when(w == parts[0], k)), lambda k: k.isNotNull())
        return F.filter(first, lambda k: F.slice(words, k + 1, len(phrase.split())) == parts)

    places = F.concat(*(F.when(counts[label] > 0, starts(phrase)).otherwise(F.array().cast("array<int>")) for label, phrase in PHRASES))
    labels = F.array_compact(F.array(*(F.when(counts[label] > 0, F.lit(label)) for label, _ in PHRASES)))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "n_base": n_base.cast("long"),
        "places": F.when(n_base > 0, places),
        "base": labels,
    }


def _words(text: Column) -> Column:
    return F.split(F.translate(text, _UPPER, _LOWER), GAP + "+")


def _blocks(sentence: Column, reach: int) -> Column:
    """Words of each line, and for each line break up to ``reach`` words on both sides of it."""
    lines = F.filter(F.transform(F.split(sentence, "\n"), lambda line: F.array_remove(_words(line), "")), lambda w: F.size(w) > 0)

    def across(line: Column, k: Column) -> Column:
        end = F.slice(line, F.greatest(F.size(line) - reach, F.lit(0)) + 1, reach)
        return F.concat(end, F.slice(F.flatten(F.slice(lines, k + 2, reach)), 1, reach))

    return F.when(F.contains(sentence, F.lit("\n")), F.concat(lines, F.transform(lines, across))).otherwise(F.array(_words(sentence)))


def template_matches(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_key, label, score): every template that some block of the document contains, with its best share."""
    spark = docs.sparkSession
    words_of = [(label, sorted(set(re.findall("[a-z0-9]+", text.lower())))) for label, text in templates]
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words in words_of]
    vocabulary = F.array(*map(F.lit, sorted({w for _, words in words_of for w in words})))
    longest = max(len(re.findall("[A-Za-z0-9]+", text)) for _, text in templates)
    blocks = (
        docs.select(row_key("doc_id", "text").alias("doc_key"), F.explode(F.split("text", _SENTENCE_END)).alias("sentence"))
        .select("doc_key", F.explode(_blocks(F.col("sentence"), longest)).alias("block"))
        .select("doc_key", F.array_intersect(vocabulary, "block").alias("words"))
        .where(F.size("words") >= min(needed))
    )
    blocks = cut_lineage(blocks)
    found = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    rank = {w: k for k, w in enumerate(sorted({w for _, ws in words_of for w in ws}, key=lambda w: (found.get(w, 0), w)))}
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    ordered = blocks.select("doc_key", F.array_sort(F.transform("words", lambda w: ranks[w])).alias("block_words"))
    prefix = F.slice("block_words", 1, F.size("block_words") - min(needed) + 1)
    probes = ordered.select("doc_key", "block_words", F.posexplode(prefix).alias("at", "word"))
    rarest = []
    for (label, words), need in zip(words_of, needed, strict=True):
        numbers = sorted(rank[w] for w in words)
        rarest += [(label, numbers, need, k, numbers[k]) for k in range(len(numbers) - need + 1)]
    index = spark.createDataFrame(rarest, "label string, template array<int>, need int, template_at int, word int")
    may_reach = F.least(F.size("block_words") - F.col("at"), F.size("template") - F.col("template_at")) >= F.col("need")
    overlap = F.size(F.array_intersect("block_words", "template"))
    return (
        probes.join(F.broadcast(index), "word")
        .where((F.size("block_words") >= F.col("need")) & may_reach)
        .where(overlap >= F.col("need"))
        .groupBy("doc_key", "label")
        .agg(F.max(overlap / F.size("template")).alias("score"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: words, places of the base phrases, the labels found, and the best match's share."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = template_matches(docs).groupBy("doc_key").agg(F.collect_set("label").alias("more"), F.max("score").alias("match"))
    base = docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), *(c.alias(k) for k, c in phrase_places(F.col("text")).items()))
    joined = base.join(matches, "doc_key", "left")
    all_labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("match", F.lit(0.0))).alias("score"),
    )
