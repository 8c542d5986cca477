"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to length 1, where the nearest by cosine are the nearest by
distance. Each table projects them on a few random (2-stable, normal)
directions and cuts the projections into cells. A query estimates, from the
distance within which neighbours lie, how likely one falls into each
cell around it, and visits cells in that order until the tables together reach
the wanted chance of success. The candidates of all tables are merged and ranked by exact cosine in
double precision.

The number of directions grows with the logarithm of the table, so a cell's
size does not grow with it; a table that fits one cell is searched as a whole.
That distance is the largest one that an exact search finds for a bounded sample
of queries, so a crowd of copies does not narrow the search of the others. Cells that hold many vectors are cut into blocks for different tasks.

Nulls and odd input: vectors that are null, empty, zero, or hold null or
non-finite numbers take no part, nor do those whose length is not the commonest
one. Rows with a query's own id are never its neighbours; an id that occurs
several times is returned once. Queries that find too few candidates in their cells, or
whose last one lies beyond that distance, are hashed again for a larger distance. Extra columns are ignored.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablehaul.sinks.storage import cut_lineage

TABLES = 2
SUCCESS = 0.96
CELL_ROWS = 512
CELLS_PER_DIRECTION = 6
MOST_CELLS = 4_096
BLOCK_ROWS = 1_024
SAMPLE_QUERIES = 64
WIDER = 1.3
_DIGIT = 1_000  # cells along one direction lie well within +-500 of the origin
_NORMAL = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))), otypes=[float])


def usable(vectors: DataFrame, vector: str) -> Column:
    """Whether a vector can be compared: finite, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Hashing:
    """Random directions and cell widths of all tables."""

    def __init__(self, dimensions: int, directions: int, distance: float, tables: int = TABLES, success: float = SUCCESS):
        rng = np.random.default_rng(11)
        self.distance = max(distance, 1e-3)
        self.width = max(1.5 * self.distance, 0.05)
        draw = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0][:, :directions] for _ in range(tables)]
        self.along = [math.sqrt(dimensions) * a for a in draw]
        self.shift = [rng.uniform(0, self.width, a.shape[1]) for a in self.along]
        self.success = 1 - (1 - success) ** (1 / tables)

    def places(self, unit: np.ndarray, table: int) -> np.ndarray:
        return (unit @ self.along[table] + self.shift[table]) / self.width

    @staticmethod
    def cell(steps: np.ndarray) -> np.ndarray:
        out = np.zeros(steps.shape[:-1], np.int64)
        for k in range(steps.shape[-1]):
            out = out * _DIGIT + steps[..., k].astype(np.int64) + _DIGIT // 2
        return out

    def probes(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Cells to visit for one query, likeliest first."""
        cells, chance = np.zeros(1, np.int64), np.ones(1)
        reach = math.ceil(4 * self.distance / self.width)
        for place in self.places(unit, table):
            near = math.floor(place) + np.arange(-reach, reach + 1)
            edges = (np.append(near, near[-1] + 1) - place) * self.width / self.distance
            cells = (cells[:, None] * _DIGIT + near + _DIGIT // 2).ravel()
            chance = (chance[:, None] * np.diff(_NORMAL(edges))).ravel()
            best = np.argsort(-chance, kind="stable")[:MOST_CELLS]
            cells, chance = cells[best], chance[best]
        return cells[: int(np.searchsorted(np.cumsum(chance), self.success)) + 1]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_blocks(rows: DataFrame, probes: DataFrame, blocks: Column) -> tuple[DataFrame, DataFrame]:
    """Deal a cell's rows to its blocks and send each of its probes to all of them."""
    block = F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)).alias("block")
    return rows.select("cell", block, "id", "vector"), probes.select("cell", every, "query_id", "query_vector")


def _search(rows: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query among those that share a cell and block with one of its probes."""

    def rank(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids, x = candidates["id"].to_numpy(np.int64), _unit(candidates["vector"])
            repeated = len(np.unique(ids)) < len(ids)
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                scores = _unit(part["query_vector"]) @ x.T
                for query, score in zip(part["query_id"], scores, strict=True):
                    score = np.where(ids == query, -np.inf, score)
                    best = np.lexsort((ids, -score))
                    if repeated:  # only the best row of each id counts
                        best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                    best = best[:k]
                    found += [(query, ids[b], score[b]) for b in best if score[b] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": float})

    near = rows.groupBy("cell", "block").cogroup(probes.groupBy("cell", "block")).applyInPandas(rank, "query_id long, id long, score double")
    best = near.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): up to ``k`` nearest rows of each query row, nearest first, ties to the smaller id."""
    usable_rows = vectors.where(usable(vectors, vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query")
    )
    lengths = usable_rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    dimensions, n = (lengths["length"], lengths["count"]) if lengths else (1, 0)
    rows = usable_rows.where(F.size("vector") == dimensions)
    queries = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))

    def exactly(some: DataFrame) -> DataFrame:
        one_cell = F.lit(0).cast("long").alias("cell")
        return _search(*_in_blocks(rows.select(one_cell, "*"), some.select(one_cell, "*"), F.lit(-(-n // BLOCK_ROWS) or 1)), k)

    directions = min(5, round(math.log(max(1, n / CELL_ROWS), CELLS_PER_DIRECTION)))
    if directions < 1:
        return exactly(queries)
    sample = exactly(queries.orderBy(F.xxhash64("query_id")).limit(SAMPLE_QUERIES))
    apart = F.sqrt(F.greatest(2 - 2 * F.col("score"), F.lit(0.0)))
    farthest = sample.where(F.col("rank") == k).agg(F.max(apart)).first()[0] or 1.0
    done, open_ = [], queries
    while True:
        hashing = Hashing(dimensions, min(directions, dimensions), farthest)
        found = cut_lineage(_in_cells(rows, open_, hashing, k))
        reached = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.max(apart).alias("last"))
        full = reached.where((F.col("n") >= min(k, n - 1)) & (F.col("last") <= hashing.distance + 1e-9)).select("query_id")
        done.append(found.join(full, "query_id", "left_semi"))
        open_ = cut_lineage(open_.join(full, "query_id", "left_anti"))
        if open_.isEmpty():
            break
        if farthest > 2:  # no two vectors of length 1 are farther apart, so these have hardly any others around
            done.append(exactly(open_))
            break
        farthest = hashing.distance * WIDER
    return reduce(DataFrame.unionByName, done)


def _in_cells(rows: DataFrame, queries: DataFrame, hashing: Hashing, k: int) -> DataFrame:
    """The nearest rows of each query among those in the cells it visits."""
    dimensions = hashing.along[0].shape[0]

    def cells(batches):
        for batch in batches:
            unit = _unit(batch["vector"]) if len(batch) else np.zeros((0, dimensions))
            for table in range(TABLES):
                cell = hashing.cell(np.floor(hashing.places(unit, table)))
                yield pd.DataFrame({"cell": cell * TABLES + table, "id": batch["id"], "vector": batch["vector"]})

    def visits(batches):
        for batch in batches:
            for table in range(TABLES):
                found = [hashing.probes(u, table) for u in (_unit(batch["query_vector"]) if len(batch) else ())]
                each = np.repeat(np.arange(len(batch)), [len(f) for f in found])
                cell = np.concatenate([*found, np.zeros(0, np.int64)]) * TABLES + table
                yield batch.iloc[each].assign(cell=cell)[["cell", "query_id", "query_vector"]]

    kind = rows.schema["vector"].dataType.simpleString()
    indexed = rows.select("id", "vector").mapInPandas(cells, f"cell long, id long, vector {kind}")
    probes = queries.mapInPandas(visits, f"cell long, query_id long, query_vector {kind}")
    sizes = indexed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = _in_blocks(indexed.join(sizes, "cell"), probes.join(sizes, "cell"), F.col("blocks"))
    return _search(*dealt, k)
