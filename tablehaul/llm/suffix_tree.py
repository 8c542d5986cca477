"""Language-model scores from a probabilistic suffix tree.

The model predicts each word from a variable number of words before it. A
context is a candidate if it occurs ``MIN_CONTEXT`` times, and it is kept if its
next-word distribution diverges from its parent's (the same context without its
oldest word) by more than describing it costs. Each kept distribution is
smoothed with its parent's, and a text is scored with the longest kept suffix at
every position.

The tree grows with the corpus: the thresholds are fixed counts, and all counts
stay in Spark. Runs of words are known by 64-bit codes. A kept context changes the log
probability of what follows it by its own part, and by one more part for each
next word it has counted, so a text's score is a sum over its runs of words,
found by bringing them together with the table of parts, in buckets of bounded size. Runs that hold a fixed share of all
tokens, which would be hot keys there, are looked up. Before that, a bitmap of
bounded size drops most runs that cannot find a partner, and never another one.
Texts are turned into codes once. Tables that are read again are written to the shared working folder.

Nulls and odd input: a null or blank text is one end token; a null doc_id is
trained on; with no training text every word is unknown. Exact repeats of a row
are trained on as often as they occur and score alike. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablehaul.llm.frames import remainder, row_key, small_batches
from tablehaul.sinks.storage import remove_own, run_folder
from tablehaul.sinks.target import staging_copy

DEPTH = 4
MIN_CONTEXT = 10
MIN_ENTRY = 2
COMMON_SHARE = 1e-6
MOST_BITS = 1 << 28
BUCKET_TOKENS = 500_000
ROUND_BITS = 2  # texts are scored in 4 rounds, each with a quarter of all runs, so that a quarter of them lies on disk
BATCH_BYTES = 4_000_000  # of codes at a time; a task's memory is some 20 times as much
SUMS = ("rows", "known", "word_log", "part")  # what is added up for each document key
START, END = (xxhash.xxh3_64_intdigest(b"\n" + name) for name in (b"start", b"end"))  # no word holds a line break


def word_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts' words in a row, A-Z in lower case, each text between START and END; positions; text sizes."""
    whole = texts.take(pa.array(np.arange(len(texts))))  # the kernels below misread slices of an array
    plain = pc.fill_null(whole.cast(pa.large_string()), "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(plain))
    words = split.flatten().dictionary_encode()
    known = [xxhash.xxh3_64_intdigest(w) for w in words.dictionary.cast(pa.large_binary()).to_pylist()]
    filled = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)
    at = words.indices.to_numpy(zero_copy_only=False)
    real = filled[at] if len(at) else np.zeros(0, bool)
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))[real]
    sizes = np.bincount(text_of, minlength=len(texts)).astype(np.int64) + 1
    starts = np.cumsum(sizes + 1) - sizes - 1
    position = np.arange(int((sizes + 1).sum())) - np.repeat(starts, sizes + 1)
    codes = np.full(len(position), END, np.uint64)
    codes[starts] = START
    codes[np.arange(len(text_of)) + 2 * text_of + 1] = np.array(known, np.uint64)[at[real]]
    return codes, position, sizes


def joined_code(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Code of a run of words from those of the run without its last and without its first word."""
    code = context * np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(32)
    code = (code + suffix) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(32))


@F.pandas_udf(LongType())
def _joined_code(context: pd.Series, suffix: pd.Series) -> pd.Series:
    return pd.Series(joined_code(context.to_numpy(np.int64).view(np.uint64), suffix.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def longer_runs(codes: np.ndarray) -> np.ndarray:
    """From the code of the run that ends at each place, that of the run one word longer; the first place means nothing."""
    return joined_code(np.concatenate([codes[:1], codes[:-1]]), codes)


@dataclass
class Bitmap:
    """Tells for certain that a code is not in a table; its size is bounded, so some others pass as well."""

    bits: np.ndarray

    @staticmethod
    def of(codes: DataFrame, column: str, n: int) -> Bitmap:
        size = min(MOST_BITS, max(1 << 12, 1 << (16 * n).bit_length()))
        place = F.col(column).bitwiseAND(F.lit(size - 1))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
        words = codes.select(F.shiftright(place, 6).alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("mask"))
        found = words.toArrow()  # toPandas would make an object of every number first
        bits = np.zeros(size // 64, np.int64)
        bits[found["word"].to_numpy()] = found["mask"].to_numpy()
        return Bitmap(bits.view(np.uint64))

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _longs(**columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Results written inside remove their shuffle files at once; otherwise those of all counts would lie on disk together."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.dictionary.page.size", 8 << 20).parquet(path)  # room for the codes of all usual words
    return df.sparkSession.read.schema(df.schema).parquet(path)


def coded_texts(docs: DataFrame) -> DataFrame:
    """Written once: the columns of ``docs`` with ``text``, the last one, replaced by its ``codes``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, batch_text, BATCH_BYTES // 2):
            codes, _, sizes = word_stream(batch.column(batch_text))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*names, "codes"])

    *names, _ = docs.columns
    batch_text = len(names)
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]), "codes array<long>"])
    return _written(docs.mapInArrow(code, schema), f"{run_folder(docs.sparkSession, 'coded_texts')}/codes")


def coded_stream(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``word_stream`` gave for the texts whose codes are listed."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return codes, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths), lengths - 1


def word_counts(coded: DataFrame) -> DataFrame:
    """(run, n) of every word, and of START and END, over the column ``codes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH_BYTES):
            run, n = np.unique(coded_stream(batch.column(0))[0], return_counts=True)
            yield _longs(run=run, n=n)

    return coded.select("codes").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def together(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal codes together, and the places in it where another one starts."""
    order = np.argsort(codes)
    ordered = codes[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(codes)])


def bucket_bits(coded: DataFrame) -> int:
    """How many leading bits of a code name its bucket, so that a bucket gets about ``BUCKET_TOKENS`` words."""
    tokens = coded.agg(F.sum(F.size("codes"))).first()[0] or 0
    return max(ROUND_BITS, (tokens // BUCKET_TOKENS).bit_length())


def in_buckets(codes: np.ndarray, bits: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket of the ``codes``, with the bytes of its numbers in each column."""
    bucket = (codes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    edges = [0, *(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1).tolist(), len(order)] if len(order) else [0]
    packed = []
    for numbers in columns.values():
        data = numbers[order].tobytes()
        ends = pa.array(np.array(edges) * numbers.itemsize, pa.int32())
        packed.append(pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, ends.buffers()[1], pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays([pa.array(ordered[edges[:-1]].astype(np.int64)), *packed], names=["bucket", *columns])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a column from ``in_buckets``."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def run_counts(coded: DataFrame, length: int, contexts, suffixes, bits: int) -> DataFrame:
    """(context, suffix, n) of the runs of ``length`` words that occur ``MIN_ENTRY`` times and may count.

    The context, all but the last word, may be a candidate, and the suffix, all but the first, occur often enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH_BYTES):
            shorter, position, _ = coded_stream(batch.column(0))
            for _ in range(length - 2):
                shorter = longer_runs(shorter)
            last = np.flatnonzero(position >= length - 1)
            last = last[contexts.value.may_hold(shorter[last - 1])]
            last = last[suffixes.value.may_hold(shorter[last])]
            context, suffix = shorter[last - 1], shorter[last]
            run = joined_code(context, suffix)
            order, starts = together(run)
            first = order[starts]
            n = np.diff(np.append(starts, len(run))).astype(np.int32)
            yield in_buckets(run[first], bits, context=context[first], suffix=suffix[first], n=n)

    def add_up(rows: pa.Table) -> pa.Table:
        context, suffix = (unpacked(rows[c], np.uint64) for c in ("context", "suffix"))
        order, starts = together(joined_code(context, suffix))
        n = np.add.reduceat(unpacked(rows["n"], np.int32)[order].astype(np.int64), starts)
        often = n >= MIN_ENTRY
        first = order[starts[often]]
        return pa.Table.from_batches([_longs(context=context[first], suffix=suffix[first], n=n[often])])

    counted = coded.select("codes").mapInArrow(count, "bucket long, context binary, suffix binary, n binary")
    return counted.groupBy("bucket").applyInArrow(add_up, "context long, suffix long, n long")


def grow(shorter: DataFrame, entries: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Runs one word longer as (run, n, ends, p, part), and the kept contexts as (run, n, part).

    ``p`` is the probability of a run's last word after the others, ``part`` what is added to a text's log10 score.
    ``entries`` are the counted runs with their suffix's ``p`` as ``parent``. Both results are written to ``folder``.
    """
    seen = entries.groupBy("context").agg(
        F.sum("n").alias("seen"),
        F.count(F.lit(1)).alias("kinds"),
        F.sum("parent").alias("known"),
        F.sum(F.col("n") * F.log(F.col("n") / F.col("parent"))).alias("gain"),
    )
    candidates = shorter.where(~F.col("ends") & (F.col("n") >= MIN_CONTEXT)).select(F.col("run").alias("context"), F.col("n").alias("total"))
    rest = F.col("total") - F.col("seen")
    rest_gain = F.when(rest > 0, rest * F.log(rest / F.col("total") / F.greatest(1 - F.col("known"), F.lit(1e-12)))).otherwise(0.0)
    gain = F.col("gain") - F.col("seen") * F.log("total") + rest_gain
    mass = F.col("total") + F.col("kinds") + 1
    kept = _written(
        candidates.join(seen, "context")
        .where(gain > 0.5 * (F.col("kinds") + 1) * F.log("total"))
        .select("context", "total", mass.alias("mass"), ((rest + F.col("kinds") + 1) / mass).alias("passed_on")),
        f"{folder}/contexts",
    )
    own = F.col("n") / F.col("mass") + F.col("passed_on") * F.col("parent")
    longer = entries.join(kept, "context", "left").select(
        _joined_code("context", "suffix").alias("run"),
        "n",
        "ends",
        F.coalesce(own, "parent").alias("p"),
        F.coalesce(F.log10(own / F.col("parent") / F.col("passed_on")), F.lit(0.0)).alias("part"),
    )
    return _written(longer, f"{folder}/runs"), kept.select(F.col("context").alias("run"), F.col("total").alias("n"), F.log10("passed_on").alias("part"))


@dataclass
class LanguageModel:
    parts: DataFrame  # (run, n, known, word_log, part) of all words, kept contexts and their next words
    tokens: int
    distinct: int
    longest: int  # words of the longest run in ``parts``


def fit_language_model(texts: DataFrame, depth: int = DEPTH) -> LanguageModel:
    """Learn from the column ``text`` of all rows."""
    return _fit(coded_texts(texts.select("text")), depth)


def _fit(coded: DataFrame, depth: int = DEPTH) -> LanguageModel:
    with shuffles_removed(coded.sparkSession):
        return _grown(coded, depth)


def _grown(coded: DataFrame, depth: int) -> LanguageModel:
    """Count all training texts and grow the tree one context length at a time."""
    start, end = (int(np.uint64(x).view(np.int64)) for x in (START, END))
    folder = run_folder(coded.sparkSession, "language_model")
    words = _written(word_counts(coded), f"{folder}/words")
    is_word = F.col("run") != start
    total = words.where(is_word).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = int(total["n"] or 0), int(total["v"])
    parts = words.where(is_word).select("run", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("word_log"), F.lit(0.0).alias("part"))
    runs = words.select("run", "n", (F.col("run") == end).alias("ends"), ((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).alias("p"))
    longest, bits, found = 1, bucket_bits(coded), f"{folder}/found"
    for length in range(2, depth + 2):
        candidates = runs.where(~F.col("ends") & (F.col("n") >= MIN_CONTEXT))
        n = candidates.count()
        if not n:
            break
        often = runs.where(F.col("n") >= MIN_ENTRY)
        share = coded.sparkSession.sparkContext.broadcast
        contexts, suffixes = share(Bitmap.of(candidates, "run", n)), share(Bitmap.of(often, "run", often.count()))
        longest = length
        parents = often.select(F.col("run").alias("suffix"), F.col("p").alias("parent"), "ends")
        counted = run_counts(coded, length, contexts, suffixes, bits)
        with staging_copy(counted.join(parents, "suffix"), folder) as (entries, _):
            longer, kept = grow(runs, entries, f"{folder}/{length}")
        for more in (kept, longer.where("part != 0")):
            more.select("run", "n", "part").write.mode("append").parquet(found)
        remove_own(coded.sparkSession, f"{folder}/{length - 1}")  # nothing reads the shorter runs any more
        runs = longer
    if longest > 1:
        more = coded.sparkSession.read.schema("run long, n long, part double").parquet(found)
        parts = parts.unionByName(more.select("run", "n", F.lit(0).alias("known"), F.lit(0.0).alias("word_log"), "part"))
        remove_own(coded.sparkSession, f"{folder}/{longest}")
    merged = parts.groupBy("run").agg(*(f(c).alias(c) for f, c in ((F.max, "n"), (F.max, "known"), (F.max, "word_log"), (F.sum, "part"))))
    written = _written(merged, f"{folder}/parts")
    remove_own(coded.sparkSession, found)
    return LanguageModel(written, tokens, distinct, longest)


def _with_all_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with nulls for the columns that it lacks of ``run`` and ``SUMS``."""
    names = ["bucket", "doc_key", "run", *SUMS]
    have = dict(zip(batch.schema.names, batch.columns, strict=True))
    return pa.RecordBatch.from_arrays([have.get(c, pa.nulls(len(batch), pa.binary())) for c in names], names=names)


def bucketed_sums(runs: pa.Table, parts: pa.Table, bits: int) -> pa.Table:
    """What the runs of one bucket add to each document key, by the bucket's table of parts, in buckets of keys.

    Rows without runs hold sums already, which are passed on.
    """
    ready = runs.filter(pc.is_null(runs["run"]))
    runs = runs.filter(pc.is_valid(runs["run"]))
    key, run = unpacked(runs["doc_key"], np.uint64), unpacked(runs["run"], np.int64)
    order = np.argsort(parts["run"].to_numpy())
    known = parts["run"].to_numpy()[order]
    at = np.minimum(np.searchsorted(known, run), max(0, len(known) - 1))
    found = known[at] == run if len(known) else np.zeros(len(run), bool)
    keys, place = np.unique(key[found], return_inverse=True)
    sums = {c: np.bincount(place, parts[c].to_numpy()[order][at[found]], len(keys)) for c in SUMS[1:]}
    sums = {"rows": np.zeros(len(keys)), **sums}
    keys = np.concatenate([keys, unpacked(ready["doc_key"], np.uint64)])
    sums = {c: np.concatenate([sums[c], unpacked(ready[c], np.float64)]) for c in SUMS}
    return pa.Table.from_batches([in_buckets(keys, bits, doc_key=keys, **sums)])


def summed_by_key(rows: pa.Table) -> pa.Table:
    """The sums of each document key in one bucket of keys."""
    keys, place = np.unique(unpacked(rows["doc_key"], np.int64), return_inverse=True)
    sums = [np.bincount(place, unpacked(rows[c], np.float64), len(keys)) for c in SUMS]
    return pa.table([pa.array(c) for c in (keys, *sums)], names=["doc_key", *SUMS])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of (doc_id, held_out, text): token counts, the single-word base score and the tree's score, log10."""
    return _score(coded_texts(docs.select("doc_id", "held_out", row_key("doc_id", "text").alias("doc_key"), "text")), model)


def _score(coded: DataFrame, model: LanguageModel) -> DataFrame:
    often = F.col("n") >= max(1.0, COMMON_SHARE * model.tokens)
    common = model.parts.where(often).toArrow().sort_by("run")
    table = [common[c].to_numpy() for c in ("run", *SUMS[1:])]
    known = coded.sparkSession.sparkContext.broadcast((table, Bitmap.of(model.parts, "run", model.parts.count())))
    longest, bits = model.longest, bucket_bits(coded)

    packed = ", ".join(f"{c} binary" for c in SUMS)

    def sums_of(part: int) -> DataFrame:
        """Per document key the sums over the runs whose codes begin with the bits ``part``."""

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sums over the common runs of each document, and the other runs that may have a part, all in buckets."""
            (where, *values), bitmap = known.value
            for batch in small_batches(batches, 1, BATCH_BYTES):
                keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                codes, position, sizes = coded_stream(batch.column(1))
                text_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
                sums = np.zeros((len(values), len(sizes)))
                for length in range(1, longest + 1):
                    codes = longer_runs(codes) if length > 1 else codes
                    some = np.flatnonzero((codes >> np.uint64(64 - ROUND_BITS) == part) & (position >= length - 1))
                    some = some[bitmap.may_hold(codes[some])]
                    run, text = codes[some].view(np.int64), text_of[some]
                    at = np.minimum(np.searchsorted(where, run), max(0, len(where) - 1))
                    found = where[at] == run if len(where) else np.zeros(len(run), bool)
                    for total, value in zip(sums, values, strict=True):
                        total += np.bincount(text[found], value[at[found]], len(sizes))
                    rest = run[~found].view(np.uint64)
                    yield _with_all_columns(in_buckets(rest, bits, doc_key=keys[text[~found]], run=rest))
                rows = np.full(len(keys), float(part == 0))  # counted in one round only
                # They may go to any bucket, since they need no table.
                yield _with_all_columns(in_buckets(keys, bits, doc_key=keys, rows=rows, **dict(zip(SUMS[1:], sums, strict=True))))

        listed = coded.select("doc_key", "codes").mapInArrow(look_up, f"bucket long, doc_key binary, run binary, {packed}")
        tables = model.parts.where(~often & (F.shiftrightunsigned("run", 64 - ROUND_BITS) == part))
        tables = tables.select(F.shiftrightunsigned("run", 64 - bits).alias("bucket"), "run", *SUMS[1:])
        return (
            listed.groupBy("bucket").cogroup(tables.groupBy("bucket"))
            .applyInArrow(lambda runs, parts: bucketed_sums(runs, parts, bits), f"bucket long, doc_key binary, {packed}")
            .groupBy("bucket")
            .applyInArrow(summed_by_key, ", ".join(["doc_key long", *(f"{c} double" for c in SUMS)]))
        )

    folder = run_folder(coded.sparkSession, "language_model_sums")
    with shuffles_removed(coded.sparkSession):
        rounds = [_written(sums_of(part), f"{folder}/{part}") for part in range(1 << ROUND_BITS)]
    sums = reduce(DataFrame.unionByName, rounds).groupBy("doc_key").agg(*(F.sum(c).alias(c) for c in SUMS))
    # Equal rows share a key and were summed together, so each gets its share.
    share = sums.select("doc_key", *((F.col(c) / F.col("rows")).alias(c) for c in SUMS[1:]))
    base = F.col("word_log") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))
    rows = coded.select("doc_id", "held_out", "doc_key", (F.size("codes") - 1).cast("long").alias("n_tokens"))
    return rows.join(share, "doc_key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round("known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("part")).alias("score"),
    )


def score_held_out(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Train on all folds but one and score every document."""
    fold = (remainder("doc_id", folds) == held_out_fold).alias("held_out")
    coded = coded_texts(docs.select(F.col("doc_id").cast("long"), fold, row_key(F.col("doc_id").cast("long"), "text").alias("doc_key"), "text"))
    return _score(coded, _fit(coded.where("not held_out")))
