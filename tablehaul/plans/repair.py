"""Finds the partitions in which a target differs from its source, and reloads only those.

Partitions are first told apart by their number of rows and two sums of row
hashes, one small row for each partition and side. Only the rows of partitions
that differ are then compared with one another, value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.operators.snapshot import comparable
from tablehaul.sinks.target import in_partitions, read_target, refresh_partitions


def _values(rows: DataFrame, key: str) -> list[Column]:
    return [comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema.fields if f.name != key]


def _digests(rows: DataFrame, key: str) -> DataFrame:
    """Per partition the number of rows and two sums that do not depend on their order."""
    values = _values(rows, key)
    # A hash passes over nulls, so which values are null is hashed as well.
    parts = [*values, F.array(*(v.isNull() for v in values))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *sums)


def differing_partitions(source: DataFrame, target: DataFrame, key: str) -> list:
    """Values of ``key`` (None for NULL) whose rows differ between the two, whichever side has any."""
    both = _digests(source, key).unionByName(_digests(target, key))
    same = (F.count(F.lit(1)) == 2) & (F.min("n") == F.max("n")) & (F.min("sum_1") == F.max("sum_1")) & (F.min("sum_2") == F.max("sum_2"))
    return [r[0] for r in both.groupBy(key).agg(same.alias("same")).where("not same").select(key).collect()]


def row_differences(source: DataFrame, target: DataFrame, key: str, partitions: list) -> DataFrame:
    """Per named partition how many source rows the target lacks and how many it has beyond the source; repeats count."""
    sides = [
        in_partitions(rows, key, partitions).select(key, *_values(rows, key), F.lit(sign).alias("_side"))
        for rows, sign in ((source, 1), (target.select(source.columns), -1))
    ]
    both = sides[0].union(sides[1])
    left = both.groupBy(*(f"`{c}`" for c in source.columns)).agg(F.sum("_side").alias("_left")).where("_left <> 0")
    missing, extra = F.greatest("_left", F.lit(0)), F.greatest(-F.col("_left"), F.lit(0))
    return left.groupBy(key).agg(F.sum(missing).alias("n_missing"), F.sum(extra).alias("n_extra"))


def repair_target(spark: SparkSession, source: DataFrame, target: str, key: str) -> DataFrame:
    """Make ``target`` equal to ``source`` by reloading the partitions that differ; returns how they differed.

    Equal partitions are left untouched, and those that the source lacks are
    dropped. A second run finds nothing. Only partition values and their two counts reach the driver.
    """
    partitions = differing_partitions(source, read_target(spark, target), key)
    found = row_differences(source, read_target(spark, target), key, partitions)
    report = spark.createDataFrame(found.collect(), found.schema)
    if partitions:
        refresh_partitions(spark, target, source, key, partitions)
    return report
