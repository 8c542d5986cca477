"""Connected components of a graph too large for one machine.

Alternating star steps: each node's neighbours are re-linked to the smallest
node it knows, first the larger neighbours, then the smaller ones. Every step
is an aggregation and a join on the node, so a hub with very many links is
pre-aggregated and its join can be split. The links shrink to one star per
component in a number of steps that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.sinks.storage import cut_lineage


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def component_roots(links: DataFrame) -> DataFrame:
    """Per linked node other than a root: (node, root), the root being the component's smallest node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, loops and
    rows with a null do not matter. Nodes absent from the result are roots.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(small.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
