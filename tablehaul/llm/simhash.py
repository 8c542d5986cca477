"""SimHash near-duplicates: exact comparison of fingerprints in tiles.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its
three-word shingles. Equal fingerprints are merged first, so copies are never
compared with one another. The distinct ones are laid out in tiles by the
population counts of their four 16-bit quarters. Two fingerprints within the
radius have counts that differ by no more than the radius in total, so all
other tile pairs are skipped. Inside a tile pair numpy compares every
fingerprint with every other by exclusive-or and bit count. Large tiles are cut
into blocks and their visitors into chunks, so one task holds a bounded number
of fingerprints whatever the corpus size, and a task returns only as many links
as connect what it found, never all pairs of a group.

Nulls and odd input: a null or blank text has fingerprint zero and is linked
like any other; repeated rows share a fingerprint; a null doc_id takes part but
never names a group while another id is there; an empty table gives no rows.
Extra columns are ignored by
``near_duplicates`` and carried along by ``keep_one_of_each``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.operators.components import component_roots
from tablehaul.llm.frames import free_name, row_key
from tablehaul.sinks.storage import cut_lineage

SHINGLE = 3
RADIUS = 2
SEED = 42
TASK_ROWS = 50_000
QUARTERS = (0, 16, 32, 48)
BASE = 17  # population counts of 16 bits run from 0 to 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit SimHash over the lower-cased text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    counts, step = np.zeros(64, np.int64), 1 << 16
    n = len(words) - width + 1
    for start in range(0, n, step):
        part = words[start : min(n, start + step) + width - 1]
        runs = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(k) for k in np.flatnonzero(2 * counts > n))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, doc_key, bits): the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", row_key("doc_id", "text").alias("doc_key"), bits("text").alias("bits"))


def spanning_links(own: np.ndarray, others: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius``, comparing ``own`` with itself and with ``others``.

    Only members with a neighbour are walked, and each is reached once, so the
    result has fewer links than members even where all are near each other.
    """
    everyone = np.concatenate([own, others])
    near = np.zeros(len(everyone), bool)
    step = max(1, (1 << 22) // max(1, len(everyone)))
    for start in range(0, len(own), step):
        rows = own[start : start + step]
        close = np.bitwise_count(rows[:, None] ^ everyone[None, :]) <= radius
        close[np.arange(len(rows)), start + np.arange(len(rows))] = False
        near[start : start + len(rows)] |= close.any(axis=1)
        near |= close.any(axis=0)
    links: list[tuple[int, int]] = []
    left_own = np.flatnonzero(near[: len(own)])
    left_others = len(own) + np.flatnonzero(near[len(own) :])
    while len(left_own):
        stack, left_own = [left_own[0]], left_own[1:]
        while stack:
            at = stack.pop()
            close = np.bitwise_count(everyone[left_own] ^ everyone[at]) <= radius
            found, left_own = left_own[close], left_own[~close]
            if at < len(own):
                close = np.bitwise_count(everyone[left_others] ^ everyone[at]) <= radius
                found, left_others = np.concatenate([found, left_others[close]]), left_others[~close]
            links += [(int(everyone[at]), int(everyone[k])) for k in found]
            stack += found.tolist()
    return links


def _tile(counts: Iterable) -> int | Column:
    """One number for the four population counts."""
    out = 0
    for count in counts:
        out = out * BASE + count
    return out


def _tile_plan(sizes: dict[int, int], radius: int, block: int) -> tuple[list[tuple], list[tuple], int]:
    """Which tiles visit which, into how many blocks and visitor chunks each is cut, and the rows that makes.

    There are at most 17^4 tiles, however many fingerprints they hold.
    """
    steps = [m for m in product(range(-radius, radius + 1), repeat=len(QUARTERS)) if sum(map(abs, m)) <= radius]
    ahead = [m for m in steps if m > (0,) * len(QUARTERS)]
    visits: Counter[int] = Counter()
    routes = []
    for tile, n in sizes.items():
        counts = [tile // BASE**k % BASE for k in reversed(range(len(QUARTERS)))]
        for step in ahead:
            there = [c + s for c, s in zip(counts, step, strict=True)]
            if all(0 <= c < BASE for c in there) and (home := _tile(there)) in sizes:
                routes.append((tile, home))
                visits[home] += n
        if n > block:
            visits[tile] += n
    cuts = [(tile, max(1, -(-n // block)), max(1, -(-visits[tile] // block))) for tile, n in sizes.items()]
    rows = sum(sizes[tile] * chunks + visits[tile] * blocks for tile, blocks, chunks in cuts)
    return routes, cuts, rows


def near_links(distinct: DataFrame, radius: int = RADIUS, block: int = 8_192) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``radius`` bits of each other."""
    spark = distinct.sparkSession
    quarter = F.lit(0xFFFF).cast("long")
    tile = _tile(F.bit_count(F.shiftrightunsigned("bits", k).bitwiseAND(quarter)) for k in QUARTERS)
    tiled = distinct.select("bits", tile.alias("tile"))
    sizes = {r["tile"]: r["count"] for r in tiled.groupBy("tile").count().collect()}
    routes, cuts, total = _tile_plan(sizes, radius, block)
    routes = F.broadcast(spark.createDataFrame(routes, "tile int, home int"))
    cuts = F.broadcast(spark.createDataFrame(cuts, "tile int, blocks int, chunks int"))

    def part(purpose: str, n: str) -> Column:
        return F.pmod(F.xxhash64("bits", F.lit(purpose)), F.col(n).cast("long")).cast("int")

    def each(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    at_home = tiled.join(cuts, "tile").withColumn("own_block", part("block", "blocks"))
    own = at_home.select("tile", F.col("own_block").alias("block"), each(F.col("chunks")).alias("chunk"), "bits", F.lit(True).alias("own"))
    guests = tiled.join(routes, "tile").select("bits", F.col("home").alias("tile")).join(cuts, "tile").select("bits", "tile", F.col("blocks").alias("reach"), "chunks")
    fellows = at_home.where("own_block > 0").select("bits", "tile", F.col("own_block").alias("reach"), "chunks")
    visitors = guests.union(fellows).select(
        "tile", each(F.col("reach")).alias("block"), part("chunk", "chunks").alias("chunk"), "bits", F.lit(False).alias("own")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in rows.groupby(["tile", "block", "chunk"], sort=False):
            bits, is_own = tile["bits"].to_numpy(np.int64), tile["own"].to_numpy(bool)
            found += spanning_links(bits[is_own], bits[~is_own], radius)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Small tiles share a task's call; each keeps to itself in it.
    batch = F.pmod(F.xxhash64("tile", "block", "chunk"), F.lit(max(1, total // TASK_ROWS))).alias("batch")
    return own.union(visitors).groupBy(batch).applyInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Per document: doc_id, doc_key, bits, and ``first``, the (id, key) of the group's smallest document."""
    marked = cut_lineage(fingerprints(docs, shingle))
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "doc_key")  # null ids come last
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min(place).alias("first")))
    roots = component_roots(near_links(distinct, radius))
    placed = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    placed = cut_lineage(placed)
    groups = placed.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(placed.select("bits", "root").join(groups, "root").select("bits", "first"), "bits")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Per document: doc_id, fingerprint as 16 hex digits, and component_id, the smallest id it is linked to."""
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The document of the smallest id of each group, with all its columns.

    Documents are told apart by id and text: one that shares its id with another text is judged by its own,
    and of rows that repeat both, one stays.
    """
    key = free_name(docs, "doc_key")
    grouped = _grouped(docs, shingle, radius).select(F.col("doc_key").alias(key), F.col("first.doc_key").alias("first_key"))
    fates = grouped.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.first("first_key").alias("first_key"))
    fates = cut_lineage(fates.where((F.col("n") > 1) | (F.col(key) != F.col("first_key"))))
    keyed = docs.withColumn(key, row_key("doc_id", "text"))
    kept = keyed.join(fates.select(key), key, "left_anti")
    repeated = fates.where(F.col(key) == F.col("first_key")).select(key)
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select([F.col(f"`{c}`") for c in docs.columns])
