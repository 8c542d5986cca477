"""Shared pieces of the jobs: table names, reading a table folder, run folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.sinks.storage import run_folder
from tablehaul.sinks.target import ensure_database
from tablehaul.sources.files import read_table

ACID_EVENTS = "acid_events"
TXN_STATES = "txn_states"
USAGE_DAILY = "usage_daily"
LEDGER = "ledger_entries"
CATALOG = "table_catalog"
CONTROL = "control_offsets"
SCHEMA_VERSIONS = "schema_versions"
RUN_LOG = "run_log"
VIEWS = "view_definitions"

JOB_TYPE = "daily"
SHIPMENTS = "shipments"
OPS = "ops"
FINANCE = "finance"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def job_folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


def job_database(spark: SparkSession, folder: str, part: str = "targets") -> str:
    """A new database for the targets of one run, in the run's folder."""
    job, run = folder.rsplit("/", 2)[1:]
    return ensure_database(spark, re.sub(r"[^0-9a-z]", "_", f"{job}_{run}_{part}".lower()), f"{folder}/{part}")


def job_target(spark: SparkSession, job: str, name: str) -> str:
    """A new target of its own for one run of a job."""
    return f"{job_database(spark, job_folder(spark, job))}.{name}"


def catalog_row(spark: SparkSession, tables_dir: str, db_name: str, table_name: str):
    rows = (
        table(spark, tables_dir, CATALOG)
        .where((F.col("db_name") == db_name) & (F.col("table_name") == table_name))
        .collect()
    )
    if len(rows) != 1:
        raise LookupError(f"{db_name}.{table_name}: {len(rows)} catalog rows")
    return rows[0]


def watermarks(spark: SparkSession, tables_dir: str, fractions: tuple[float, ...]) -> list[int]:
    """Transaction ids at fixed fractions of the id range: floor(min + f * (max - min)); 0 without transactions."""
    row = table(spark, tables_dir, TXN_STATES).agg(F.min("txn_id").alias("lo"), F.max("txn_id").alias("hi")).first()
    lo, hi = int(row["lo"] or 0), int(row["hi"] or 0)
    return [lo + (hi - lo) * int(round(f * 1000)) // 1000 for f in fractions]


def value_at_share(rows: DataFrame, column: str, part: int, of: int, buckets: int = 10_000) -> int | None:
    """The smallest value of an integer column with at least ``part``/``of`` of all values at or below it.

    Exact without sorting: counts of equal ranges find the range that holds the
    value, which is then divided again. At most ``buckets`` counts reach the driver.
    """
    value = F.col(column)
    row = rows.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n")).first()
    if not row["n"]:
        return None
    low, high, wanted = int(row["lo"]), int(row["hi"]), -(-row["n"] * part // of)
    while low < high:
        width = -(-(high - low + 1) // buckets)
        inside = rows.where((value >= low) & (value <= high))
        counts = inside.groupBy(F.expr(f"(`{column}` - {low}) div {width}").alias("bucket")).count().collect()
        for bucket, n in sorted((r["bucket"], r["count"]) for r in counts):
            if n >= wanted:
                break
            wanted -= n
        low, high = low + bucket * width, min(high, low + (bucket + 1) * width - 1)
    return low
