"""Operators on a table's time partition key.

The grain of a key column is decided from *every* key, not from a sample: a
single aggregation counts rows per shape (DAY, MONTH, YEAR, OTHER), partial
aggregation keeps the shuffle to four rows per task, and only those counts
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablehaul.functions.keys import (
    DAY,
    GRAINS,
    MONTH,
    OTHER,
    is_date_type,
    key_as_string,
    key_shape,
    key_to_date,
    key_to_date_by_shape,
)


class MixedKeyShapes(ValueError):
    """Raised when a key column mixes shapes and no grain was named."""


def probe_partition_key(df: DataFrame, key: str) -> DataFrame:
    """Zero or one row: the smallest non-null key (repeatable, unlike an arbitrary ``limit 1``)."""
    return df.select(key).where(F.col(key).isNotNull()).agg(F.min(key).alias(key)).where(F.col(key).isNotNull())


def key_shape_counts(df: DataFrame, key: str) -> DataFrame:
    """Row count per key shape among non-null keys."""
    text = key_as_string(key, df.schema[key].dataType) if not is_date_type(df.schema[key].dataType) else None
    if text is None:
        return df.where(F.col(key).isNotNull()).groupBy(F.lit(DAY).alias("shape")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
    return (
        df.select(key_shape(text).alias("shape"))
        .where(F.col("shape").isNotNull())
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


@dataclass(frozen=True)
class GrainDecision:
    grain: str
    counts: dict[str, int]
    named: bool


def decide_grain(counts: dict[str, int], named_grain: str | None = None) -> GrainDecision:
    """One shape gives the grain; none gives MONTH; several fail unless a grain is named."""
    if named_grain is not None:
        g = named_grain.upper()
        if g not in GRAINS:
            raise ValueError(f"unsupported grain {named_grain!r}")
        return GrainDecision(g, counts, True)
    shapes = [s for s, n in counts.items() if n > 0]
    if not shapes:
        return GrainDecision(MONTH, counts, False)
    if len(shapes) == 1 and shapes[0] != OTHER:
        return GrainDecision(shapes[0], counts, False)
    raise MixedKeyShapes(f"partition key shapes {sorted(shapes)} do not share one grain: {counts}")


def detect_key_grain(df: DataFrame, key: str, named_grain: str | None = None) -> GrainDecision:
    """Profile every key and decide the grain (only the shape counts reach the driver)."""
    counts = {r["shape"]: int(r["n_rows"]) for r in key_shape_counts(df, key).collect()}
    return decide_grain(counts, named_grain)


def replace_partition_column(df: DataFrame, key: str, converted: F.Column) -> DataFrame:
    """Other columns in their order, then ``converted`` under the key's name."""
    return df.select(*[F.col(c) for c in df.columns if c != key], converted.alias(key))


def convert_partition_key(df: DataFrame, key: str, grain: str) -> DataFrame:
    """Replace the key by the first day of its period at ``grain``; misfits become NULL."""
    key_type = df.schema[key].dataType
    if is_date_type(key_type):
        return replace_partition_column(df, key, F.col(key))
    return replace_partition_column(df, key, key_to_date(key_as_string(key, key_type), grain))


def partition_key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct key (NULL included): shape, date at its own shape, row count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        key,
        key_shape(key).alias("shape"),
        key_to_date_by_shape(key).alias("key_date"),
        "n_rows",
    )


NULL_KEY = "null"
BAD_SHAPE = "shape"
BAD_DATE = "date"


def quarantine_reason(key: str, grain: str) -> F.Column:
    """Why a row cannot land in a partition at ``grain``, or NULL when it can."""
    k = F.col(key)
    return (
        F.when(k.isNull(), F.lit(NULL_KEY))
        .when(key_shape(k) != grain, F.lit(BAD_SHAPE))
        .when(key_to_date(k, grain).isNull(), F.lit(BAD_DATE))
    )


def split_quarantine(df: DataFrame, key: str, grain: str = DAY) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with the key converted, quarantined rows with their raw key and reason)."""
    tagged = df.withColumn("reason", quarantine_reason(key, grain))
    good = convert_partition_key(tagged.where(F.col("reason").isNull()).drop("reason"), key, grain)
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
