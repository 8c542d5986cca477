"""Sizing and spot-check jobs: distinct counts, partition-size quantiles, heavy keys, samples.

All run as ordinary aggregations with partial (map-side) aggregation, so
the shuffle carries per-task sketches or counts, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.keys import DAY
from tablehaul.jobs.common import ACID_EVENTS, TXN_STATES, USAGE_DAILY, table
from tablehaul.operators.partition_keys import convert_partition_key
from tablehaul.operators.snapshot import snapshot

DISTINCT_RSD = 0.02
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _converted_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return convert_partition_key(table(spark, tables_dir, USAGE_DAILY), "dt", DAY)


def approx_distinct_keys_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct meters per landed day."""
    return _converted_usage(spark, tables_dir).groupBy("dt").agg(
        F.approx_count_distinct("meter_id", DISTINCT_RSD).cast("bigint").alias("approx_meters")
    )


def approx_partition_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of rows per month partition of the snapshot."""
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    sizes = snapshot(events, txns).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    qs = sizes.agg(F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return qs.select(
        F.posexplode(F.col("v")).alias("i", "rows_per_partition")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("rows_per_partition").cast("bigint"),
    )


def approx_heavy_clustering_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters holding at least 1% of readings, with their counts.

    One pass: each task keeps a frequent-items sketch beside its row count. An
    estimate is off by far less than a quarter of the wanted share, so that
    much less is asked of it and no heavy meter is missed.
    """
    usage = table(spark, tables_dir, USAGE_DAILY)
    seen = usage.agg(F.count(F.lit(1)).alias("total"), F.expr("approx_top_k(meter_id, 200, 10000)").alias("top"))
    return (
        seen.select("total", F.explode("top").alias("top"))
        .where(F.col("top.count") >= 0.75 * HEAVY_SHARE * F.col("total"))
        .select(F.col("top.item").alias("meter_id"), F.col("top.count").alias("approx_rows"))
    )


def keep_with_probability(df: DataFrame, fraction: float, seed: int, identity: list[str] | None = None) -> DataFrame:
    """Bernoulli sample by a seeded hash of each row's identity (all columns by default), whatever the partitioning."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity or df.columns]), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def sample_rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of every landed day partition.

    A row is drawn by its place in the source files, so exact copies of a row
    are kept or left independently.
    """
    usage = table(spark, tables_dir, USAGE_DAILY)
    placed = usage.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    drawn = keep_with_probability(placed, SAMPLE_FRACTION, SAMPLE_SEED, ["_file", "_row"]).drop("_file", "_row")
    return convert_partition_key(drawn, "dt", DAY)
