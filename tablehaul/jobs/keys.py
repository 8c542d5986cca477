"""Partition-key jobs over ``ops.usage_daily`` (day keys) and the row events (month keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.keys import (
    KEY_PATTERNS,
    DAY,
    day_key_to_date as day_key,
    month_key_to_date as month_key,
    year_key_to_date as year_key,
)
from tablehaul.jobs.common import ACID_EVENTS, USAGE_DAILY, table
from tablehaul.operators import partition_keys as pk

# A key's shape in SQL: whole-string ASCII digits of length 8, 6 or 4.
SHAPE_EXPR_SQL = """CASE WHEN dt IS NULL THEN NULL
     WHEN regexp_full_match(dt, '[0-9]{8}') THEN 'DAY'
     WHEN regexp_full_match(dt, '[0-9]{6}') THEN 'MONTH'
     WHEN regexp_full_match(dt, '[0-9]{4}') THEN 'YEAR' ELSE 'OTHER' END"""

DAY_DATE_EXPR_SQL = """CASE WHEN regexp_full_match(dt, '[0-9]{8}') AND substr(dt, 1, 4) <> '0000'
     THEN try_strptime(dt, '%Y%m%d')::DATE END"""
MONTH_DATE_EXPR_SQL = """CASE WHEN regexp_full_match(dt, '[0-9]{6}') AND substr(dt, 1, 4) <> '0000'
     THEN try_strptime(dt || '01', '%Y%m%d')::DATE END"""
YEAR_DATE_EXPR_SQL = """CASE WHEN regexp_full_match(dt, '[0-9]{4}') AND dt <> '0000'
     THEN try_strptime(dt || '0101', '%Y%m%d')::DATE END"""

DAY_KEY_TO_DATE_SQL = f"SELECT dt, {DAY_DATE_EXPR_SQL} AS key_date FROM usage_daily"
MONTH_KEY_TO_DATE_SQL = f"SELECT dt, {MONTH_DATE_EXPR_SQL} AS key_date FROM acid_events"
YEAR_KEY_TO_DATE_SQL = f"""
SELECT dt AS key, {YEAR_DATE_EXPR_SQL} AS key_date
FROM (SELECT CASE WHEN regexp_full_match(dt, '[0-9]{{8}}') THEN substr(dt, 1, 4) ELSE dt END AS dt
      FROM usage_daily)"""
DETECT_KEY_GRAIN_SQL = f"""
SELECT shape, count(*) AS n_rows FROM (SELECT {SHAPE_EXPR_SQL} AS shape FROM usage_daily)
WHERE shape IS NOT NULL GROUP BY shape"""
PARTITION_KEY_PROFILE_SQL = f"""
SELECT dt, {SHAPE_EXPR_SQL} AS shape,
       CASE {SHAPE_EXPR_SQL} WHEN 'DAY' THEN {DAY_DATE_EXPR_SQL} WHEN 'MONTH' THEN {MONTH_DATE_EXPR_SQL}
                         WHEN 'YEAR' THEN {YEAR_DATE_EXPR_SQL} END AS key_date,
       n_rows
FROM (SELECT dt, count(*) AS n_rows FROM usage_daily GROUP BY dt)"""
PROBE_PARTITION_KEY_SQL = "SELECT min(dt) AS dt FROM usage_daily HAVING min(dt) IS NOT NULL"
QUARANTINE_BAD_PARTITION_KEYS_SQL = f"""
SELECT *, CASE WHEN dt IS NULL THEN 'null'
               WHEN NOT regexp_full_match(dt, '[0-9]{{8}}') THEN 'shape' ELSE 'date' END AS reason
FROM usage_daily WHERE {DAY_DATE_EXPR_SQL.replace('END', 'END IS NULL')}"""


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, USAGE_DAILY)


def day_key_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usage row's raw key and its date (NULL unless a real ``yyyyMMdd`` date)."""
    return _usage(spark, tables_dir).select("dt", day_key("dt").alias("key_date"))


def month_key_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row event's raw month key and the first day of its month."""
    return table(spark, tables_dir, ACID_EVENTS).select("dt", month_key("dt").alias("key_date"))


def year_key_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year keys (the first four digits of a day key, else the raw key) and 1 January of that year."""
    dt = F.col("dt")
    key = F.when(dt.rlike(KEY_PATTERNS[DAY]), F.substring(dt, 1, 4)).otherwise(dt)
    return _usage(spark, tables_dir).select(key.alias("key")).select("key", year_key("key").alias("key_date"))


def detect_key_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per key shape of ``usage_daily.dt`` (the grain decision uses these counts)."""
    return pk.key_shape_counts(_usage(spark, tables_dir), "dt")


def partition_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw key: shape, date at its own shape, row count."""
    return pk.partition_key_profile(_usage(spark, tables_dir), "dt")


def probe_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest non-null key, or no row."""
    return pk.probe_partition_key(_usage(spark, tables_dir), "dt")
