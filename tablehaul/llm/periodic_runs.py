"""Periodic runs of words, and texts with the repetitions taken out.

A run is a stretch of words in which words one period apart are equal, at least
two periods and ``LEAST_WORDS`` words long, that no neighbouring word extends.

Periods are searched at dyadic scales. Any run with a period between 2B-1 and
4B-2 holds a block of B words, starting at a multiple of B, that occurs again
one period later. So each block is compared with every place of the window that
follows it, by a convolution: the sum of squared differences at all shifts
comes from one product of number-theoretic transforms, which is exact in
integers. A sum of zero is a match, and its shift seeds a run that is extended word by word
in both directions. Blocks with a pair of words that does not recur within
the window cannot match and are left out beforehand.

Many texts are searched at once, a word of its own between any two. Time grows
with the words, not with the square of a text or of a run.

Nulls and odd input: a null or blank text has no runs and collapses to an empty
text. Texts of any length are searched whole. Repeated rows give repeated
results, an empty table none. Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import small_batches

LEAST_WORDS = 12
PRIME, GENERATOR, TWOS = 2_013_265_921, 31, 27  # PRIME = 15 * 2**27 + 1
CELLS_AT_ONCE = 1 << 20
RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_P = np.uint64(PRIME)


def _powers(root: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done : 2 * done] = out[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row (a power of two long), its results in bit-reversed order."""
    n = rows.shape[1]
    rows, half = rows.copy(), n // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1]
        turned = (first + _P - second) * _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half) % _P
        pairs[:, :, 0] = (first + second) % _P
        pairs[:, :, 1] = turned
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    n, half = rows.shape[1], 1
    rows = rows.copy()
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        root = pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME)
        first, second = pairs[:, :, 0].copy(), pairs[:, :, 1] * _powers(root, half) % _P
        pairs[:, :, 0] = (first + second) % _P
        pairs[:, :, 1] = (first + _P - second) % _P
        half *= 2
    return rows * np.uint64(pow(n, -1, PRIME)) % _P


def block_matches(stream: np.ndarray, places: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``size`` words at each place occur again ``low`` to ``high`` words later: places and distances.

    Sums are taken modulo a prime, so a rare pair that does not match may be among them, but no match is missing.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    width, n = high - low + size, 4 * size
    for start in range(0, len(places), max(1, CELLS_AT_ONCE // n)):
        part = places[start : start + max(1, CELLS_AT_ONCE // n)]
        at = part[:, None] + low + np.arange(width)
        block = np.zeros((len(part), n), np.uint64)
        window = np.zeros((len(part), n), np.uint64)
        block[:, :size] = stream[part[:, None] + np.arange(size)[::-1]]
        window[:, :width] = stream[np.minimum(at, len(stream) - 1)]  # the last word is one that no block holds
        products = transform_back(transform(block) * transform(window) % _P)[:, size - 1 : width]
        squares = np.cumsum(np.pad(window[:, :width] * window[:, :width] % _P, ((0, 0), (1, 0))), axis=1)
        window_squares = (squares[:, size:] - squares[:, :-size]) % _P
        block_squares = (block * block % _P).sum(axis=1, keepdims=True) % _P
        row, shift = np.nonzero((window_squares + block_squares) % _P == 2 * products % _P)
        found.append((part[row], shift + low))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _agreeing(stream: np.ndarray, place: int, distance: int, step: int) -> int:
    """How many words from ``place`` on, forwards (1) or backwards (-1), equal those ``distance`` later."""
    total, chunk = 0, 32
    while True:
        if step > 0:
            a, b = place + total, min(place + total + chunk, len(stream) - distance)
        else:
            a, b = max(0, place - total - chunk + 1), place - total + 1
        if a >= b:
            return total
        differ = np.flatnonzero(stream[a:b] != stream[a + distance : b + distance])
        if len(differ):
            return total + int(differ[0] if step > 0 else b - a - 1 - differ[-1])
        total, chunk = total + b - a, 2 * chunk


def _repeats_within(stream: np.ndarray, start: int, period: int) -> bool:
    """Whether the first period is itself a repetition of something shorter."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            part = period // prime
            if np.array_equal(stream[start : start + period - part], stream[start + part : start + period]):
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def find_runs(stream: np.ndarray, longest: int, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a stream of word numbers, none of them in more than ``longest`` words.

    The stream's last word must occur nowhere else in it.
    """
    gap = np.full(len(stream), len(stream), np.int64)
    pairs = stream[:-1].astype(np.int64) * (int(stream.max(initial=0)) + 1) + stream[1:].astype(np.int64)
    order = np.argsort(pairs, kind="stable")
    again = pairs[order[1:]] == pairs[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    until, step = np.zeros(len(stream), np.int64), np.ones(len(stream), np.int64)
    runs, size = [], 2
    while size == 2 or 2 * (2 * size - 1) <= longest:
        low, high = 1 if size == 2 else 2 * size - 1, 4 * size - 2
        blocks = len(stream) // size
        near = gap[: blocks * size].reshape(blocks, size)[:, :-1].max(axis=1, initial=0) <= high
        place, distance = block_matches(stream, np.flatnonzero(near) * size, size, low, high)
        new = (until[place] < place + distance) | (distance % step[place] != 0)  # the others repeat a shorter period
        place, distance = place[new], distance[new]
        order = np.lexsort((place, distance))
        place, distance = place[order], distance[order]
        edges = np.flatnonzero(np.diff(distance, prepend=0, append=0)).tolist()
        for first, last in zip(edges, edges[1:], strict=False):
            period, k = int(distance[first]), first
            while k < last:
                p = int(place[k])
                after, before = _agreeing(stream, p, period, 1), _agreeing(stream, p, period, -1)
                start, end = p - before + 1, p + after + period
                k = max(k + 1, first + int(np.searchsorted(place[first:last], p + after)))
                if after and end - start >= max(least, 2 * period) and not _repeats_within(stream, start, period):
                    runs.append((start, end - start, period))
                    later = until[start:end] < end
                    until[start:end][later], step[start:end][later] = end, period
        size *= 2
    return sorted(set(runs))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document all its runs, by start and period, and its words without what any run repeats."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4_000_000):
            texts = [(t or b"").split() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            sizes = np.array([len(t) for t in texts], np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            stream = np.empty(int((sizes + 1).sum()), np.uint64)
            for start, words in zip(starts.tolist(), texts, strict=True):
                stream[start : start + len(words)] = list(map(numbers.__getitem__, words))
            stream[starts + sizes] = len(numbers) + np.arange(len(texts))
            runs = np.array(find_runs(stream, int(sizes.max()), least), np.int64).reshape(-1, 3)
            of_text = np.searchsorted(starts, runs[:, 0], "right") - 1
            edges = np.searchsorted(of_text, np.arange(len(texts) + 1))
            for k in np.unique(of_text).tolist():
                kept = np.ones(len(texts[k]), bool)
                for start, length, period in runs[edges[k] : edges[k + 1]].tolist():
                    kept[start - starts[k] + period : start - starts[k] + length] = False
                texts[k] = [texts[k][i] for i in np.flatnonzero(kept).tolist()]
            columns = [pa.array(c) for c in (runs[:, 0] - starts[of_text], runs[:, 1], runs[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), listed, collapsed], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)


def describe_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document the number of runs, its longest one (the first of equals), and SHA-256 digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, least)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("top"), lines.alias("lines"), "collapsed")
    return longest.select(
        "doc_id",
        "n_runs",
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
