"""Mixing sources to target weights by balanced (cube) sampling.

Each source has a target amount of words. A document's expected number of
copies is its source's target over its size: the whole part is taken for sure
and the fraction becomes an inclusion probability. The cube method rounds these
probabilities to 0 or 1 without losing balance: three documents at a time move
along the direction that changes neither the number of documents nor the number
of words, until one of them is decided. Groups of documents do this in
parallel; each leaves a few undecided, which meet in fewer groups in the next
pass. At last a dozen remain per source, and the choice among them that lands
nearest the target is found by trying all.

Nulls and odd input: a null source is a source of its own, last in order; null
and blank texts have size 0 and add nothing; a source without words has target
0. Repeated rows are drawn separately. Draws are seeded from the data, so
reruns agree. Extra columns are ignored by ``mix`` and carried along by
``mixed_documents``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import WORD, free_name, row_key
from tablehaul.sinks.storage import cut_lineage

MAX_REPEATS = 3
GROUP_ROWS = 2_000
LANDING = 12


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: the total shared by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    out = {s: 0.0 for s in sizes}
    open_, left = {s for s in sizes if sizes[s] > 0}, float(sum(sizes.values()))
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > max_repeats * sizes[s]}
        if not full:
            return out | {s: share * weights[s] for s in open_}
        out |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def cube_flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator, leave: int) -> np.ndarray:
    """Round probabilities to 0 or 1, keeping their sum and the expected size, until ``leave`` are undecided."""
    p, size = p.astype(float).copy(), size.astype(float)
    waiting = np.flatnonzero((p > 0) & (p < 1)).tolist()[::-1]
    stop, draws = max(2, leave), rng.random(len(waiting) + 1)
    trio: list[int] = []
    for draw in draws:
        while len(trio) < 3 and waiting:
            trio.append(waiting.pop())
        if len(trio) < 3 or len(trio) + len(waiting) <= stop:
            break
        i, j, k = trio
        u = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[a]) / d if d > 0 else -p[a] / d for a, d in zip(trio, u, strict=True) if d)
        down = min(p[a] / d if d > 0 else (p[a] - 1) / d for a, d in zip(trio, u, strict=True) if d)
        step = up if draw * (up + down) < down else -down
        for a, d in zip(trio, u, strict=True):
            p[a] += step * d
            p[a] = 0.0 if p[a] < 1e-9 else 1.0 if p[a] > 1 - 1e-9 else p[a]
        trio = [a for a in trio if 0 < p[a] < 1]
    return p


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few that are left so that their total size is nearest the expected one, then their number."""
    p = p.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1))
    if len(open_):
        choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
        off = np.abs(choices @ size[open_] - p[open_] @ size[open_])
        spread = np.abs(choices.sum(1) - p[open_].sum())
        p[open_] = choices[np.lexsort((spread, np.round(off, 6)))[0]]
    return p


def _decide(level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The flight over one group of a source's documents, and the landing when the group is all that is left."""

    def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "doc_key"], kind="stable", ignore_index=True)
        seed = hashlib.sha256(repr((level, *map(str, key), len(rows))).encode()).digest()
        size = rows["size"].to_numpy(np.int64)
        p = cube_flight(rows["p"].to_numpy(float), size, np.random.default_rng(list(seed)), LANDING if last else 2)
        return rows.assign(p=land(p, size) if last else p)

    return decide


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: doc_id, doc_key, size, source_size, target and the number of copies the mix takes.

    Without ``weights``, sources in code-point order, null last, weigh 1, 2, 3
    and so on in turn. Only one total for each source reaches the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = cut_lineage(docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), F.col("source").cast("string"), size.alias("size")))
    per_source = units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    per_source.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    names = [r["source"] for r in per_source]
    weights = weights or {s: float(1 + k % 3) for k, s in enumerate(names)}
    sizes = {r["source"]: int(r["size"]) for r in per_source}
    target = targets(sizes, weights, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], target[s], target[s] / sizes[s] if sizes[s] else 0.0) for s in names],
        "of_source string, source_size long, target double, rate double",
    )
    planned = units.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    whole = F.floor("rate").cast("int")
    open_ = planned.withColumns({"whole": whole, "p": F.col("rate") - whole}).drop("rate")
    schema = open_.schema
    most, level, done = max((r["n"] for r in per_source), default=0), 0, []
    while most:
        groups = max(1, -(-most // GROUP_ROWS))
        group = F.pmod(F.xxhash64("doc_id", "doc_key", F.lit(level)), F.lit(groups)).alias("group")
        decided = cut_lineage(open_.groupBy("source", group).applyInPandas(_decide(level, groups == 1), schema))
        done.append(decided.where("p = 0 or p = 1"))
        if groups == 1:
            break
        open_, most, level = decided.where("p > 0 and p < 1"), 2 * groups, level + 1
    out = done[0] if done else open_
    for more in done[1:]:
        out = out.union(more)
    return out.select("doc_id", "doc_key", "size", "source_size", "target", (F.col("whole") + F.col("p").cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents as the mix takes them: absent, once, or repeated, with all their columns.

    Exact repeats of a row follow the largest number of copies drawn for any of them.
    """
    key, copies = free_name(docs, "mix_key"), free_name(docs, "copies")
    taken = mix(docs, weights, max_repeats).groupBy("doc_key").agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    joined = docs.withColumn(key, row_key("doc_id", "text")).join(taken.withColumnRenamed("doc_key", key), key)
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)
