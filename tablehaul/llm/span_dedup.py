"""Repeated passages: sliding spans of sentences, hashed and joined over the whole corpus.

Every run of consecutive sentences is hashed. A run that occurs more than once,
in other documents or further on in the same one, is repeated; its first
occurrence (smallest doc_id, then position) stays and the sentences covered by
any later one are removed. What is left of a text keeps its own spacing, and a
text without repeats comes back unchanged.

A sentence ends at ``.``, ``!``, ``?`` or a line break. A run has at least
``RUN_SENTENCES`` sentences and ``MIN_WORDS`` words, so short phrases that occur
everywhere are not taken for passages. A single sentence of ``LONG_SENTENCE``
words or more counts as a run by itself.

Nulls and odd input: a null text stays null, an empty one empty; a text that
repeats an earlier one as a whole becomes empty but its row stays. Exact
repeats of a row are one document and get the same result. Extra columns are
carried along.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablehaul.llm.frames import free_name, row_key
from tablehaul.sinks.storage import cut_lineage

RUN_SENTENCES = 2
MIN_WORDS = 12
LONG_SENTENCE = 24
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")


def sentences(text: str) -> list[str]:
    """The text cut after each sentence and the white space behind it; joined they give the text again."""
    return [s for s in _SENTENCE.findall(text) if s]


def spans(text: str | None, run: int = RUN_SENTENCES, min_words: int = MIN_WORDS, long: int = LONG_SENTENCE) -> list[tuple[int, int, int]]:
    """(hash, first sentence, number of sentences) of every run in the text."""
    words = [s.encode("utf-8", "surrogatepass").split() for s in sentences(text or "")]
    joined, n = [b" ".join(w) for w in words], len(words)
    before = list(accumulate(map(len, words), initial=0))  # words before each sentence
    found = {(k, k + 1) for k in range(n) if len(words[k]) >= long}
    # The shortest run from each sentence on, and the shortest up to each: together they reach both ends of a passage.
    for k in range(n + 1):
        end = max(k + run, bisect_left(before, before[k] + min_words))
        start = min(k - run, bisect_right(before, before[k] - min_words) - 1)
        found |= ({(k, end)} if end <= n else set()) | ({(start, k)} if start >= 0 else set())
    return [(xxhash.xxh3_64_intdigest(b"\n".join(joined[a:b])), a, b - a) for a, b in sorted(found)]


def span_table(docs: DataFrame) -> DataFrame:
    """(span, doc_id, doc_key, at, n): one row for each run of each document."""
    schema = "span long, doc_id long, doc_key long, at int, n int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = (batch.column(k).to_pylist() for k in range(3))
            found = [spans(t) for t in texts]
            each = np.repeat(np.arange(len(found)), [len(f) for f in found])
            flat = [x for f in found for x in f]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array([x[0] for x in flat], np.uint64).view(np.int64)),
                    pa.array(ids, pa.int64()).take(pa.array(each)),
                    pa.array(keys, pa.int64()).take(pa.array(each)),
                    pa.array([x[1] for x in flat], pa.int32()),
                    pa.array([x[2] for x in flat], pa.int32()),
                ],
                names=["span", "doc_id", "doc_key", "at", "n"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), row_key("doc_id", "text").alias("doc_key"), "text")
    return rows.mapInArrow(cut, schema)


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """Per document that repeats a passage: (doc_key, removed), the numbers of the sentences to remove."""
    table = span_table(docs)
    place = F.struct("doc_id", "doc_key", "at")
    # One row for each distinct run leaves a task, so a passage shared by very many documents is no hot key here.
    # Kept apart from the join, whose hot runs Spark can then split over several tasks.
    firsts = cut_lineage(
        table.groupBy("span")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .select("span", "first")
    )
    later = table.join(firsts, "span").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1)))).alias("removed")
    )


@F.pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, removed in batches:
        out = []
        for text, gone in zip(texts, removed, strict=True):
            if text is not None and gone is not None:
                drop = set(gone.tolist())
                text = "".join(s for k, s in enumerate(sentences(text)) if k not in drop)
            out.append(text)
        yield pd.Series(out, dtype=object)


def remove_repeated_passages(docs: DataFrame, removed_count: str | None = None) -> DataFrame:
    """The documents with later occurrences of repeated passages cut out of ``text``.

    ``removed_count`` names an extra column for the number of sentences removed.
    """
    key, gone = free_name(docs, "doc_key"), free_name(docs, "removed")
    removed = repeated_sentences(docs).select(F.col("doc_key").alias(key), F.col("removed").alias(gone))
    joined = docs.withColumn(key, row_key("doc_id", "text")).join(removed, key, "left")
    columns = [_without("text", gone).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if removed_count:
        columns.append(F.coalesce(F.size(gone), F.lit(0)).alias(removed_count))
    return joined.select(columns)
