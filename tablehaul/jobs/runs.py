"""Jobs over the log of earlier migration attempts (``run_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehaul.jobs.common import CATALOG, CONTROL, JOB_TYPE, RUN_LOG, job_database, job_folder, table
from tablehaul.jobs.migrations import FolderSources
from tablehaul.plans import migrate as plan
from tablehaul.plans.migrate import Outcome
from tablehaul.sources.catalog import TEMPORARY_VIEW
from tablehaul.sources.control import project_control

SUCCESS_STATUSES = ("ok", "success")

_SECONDS_SQL = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"

RUN_HISTORY_SUMMARY_SQL = f"""
SELECT table_id, count(*) AS attempts,
       count(*) FILTER (WHERE lower(status) IN ('ok', 'success')) AS successes,
       arg_max(status, (started_at, log_id)) AS last_status,
       sum({_SECONDS_SQL}) FILTER (WHERE ended_at IS NOT NULL) AS total_seconds
FROM run_log GROUP BY table_id"""

FAILURE_ERROR_SUMMARY_SQL = """
SELECT regexp_replace(split_part(error_message, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS error_head,
       count(*) AS n_attempts, count(DISTINCT table_id) AS n_tables
FROM run_log WHERE lower(status) = 'failed' GROUP BY 1"""

STOPPED_RUN_DETECTION_SQL = """
SELECT s.run_id, s.table_id, n.n_attempts
FROM (SELECT run_id, arg_max(table_id, started_at) AS table_id FROM run_log
      WHERE lower(status) = 'running' AND ended_at IS NULL GROUP BY run_id) s
JOIN (SELECT run_id, count(*) AS n_attempts FROM run_log GROUP BY run_id) n USING (run_id)"""

RESTART_SCHEMA_MIGRATION_SQL = """
WITH per_table AS (SELECT run_id, table_id, arg_max(status, (attempt, started_at)) AS s FROM run_log GROUP BY ALL),
chosen AS (SELECT min(run_id) AS run_id FROM per_table WHERE lower(s) NOT IN ('ok', 'success')),
attempts AS (SELECT r.* FROM run_log r JOIN chosen c USING (run_id)),
db AS (SELECT DISTINCT t.db_name FROM attempts a JOIN table_catalog t USING (table_id)),
latest AS (SELECT table_id, arg_max(status, (attempt, started_at)) AS last_status FROM attempts GROUP BY table_id)
SELECT t.table_id, t.db_name, t.table_name, l.last_status
FROM table_catalog t JOIN db USING (db_name) LEFT JOIN latest l USING (table_id)
WHERE upper(t.table_type) <> 'TEMPORARY_VIEW'
  AND (l.last_status IS NULL OR lower(l.last_status) NOT IN ('ok', 'success'))"""

ESTIMATE_MIGRATION_DURATION_SQL = f"""
WITH train AS (
    SELECT n_rows::DOUBLE AS x, {_SECONDS_SQL} AS y FROM run_log
    WHERE lower(status) IN ('ok', 'success') AND ended_at IS NOT NULL AND n_rows IS NOT NULL
),
fit AS (SELECT covar_pop(y, x) / var_pop(x) AS b, avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) AS a FROM train)
SELECT table_id, a + b * est_rows AS predicted_seconds FROM table_catalog, fit WHERE est_rows IS NOT NULL"""


def is_success(status: F.Column) -> F.Column:
    return F.lower(status).isin(*SUCCESS_STATUSES)


def seconds_between(start: F.Column, end: F.Column) -> F.Column:
    """Elapsed seconds between two timestamps, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: attempts, successes, the latest attempt's status and total time spent."""
    log = table(spark, tables_dir, RUN_LOG)
    return log.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_success(F.col("status")), 1)).alias("successes"),
        F.max_by("status", F.struct("started_at", "log_id")).alias("last_status"),
        F.sum(seconds_between(F.col("started_at"), F.col("ended_at"))).alias("total_seconds"),
    )


def failure_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts grouped by the first line of their error message."""
    log = table(spark, tables_dir, RUN_LOG).where(F.lower("status") == "failed")
    head = F.regexp_replace(F.split_part("error_message", F.lit("\n"), F.lit(1)), r"^\s+|\s+$", "")
    return log.groupBy(head.alias("error_head")).agg(
        F.count(F.lit(1)).alias("n_attempts"), F.countDistinct("table_id").alias("n_tables")
    )


def stopped_run_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with an attempt still marked running and no end time, and how many attempts they logged."""
    log = table(spark, tables_dir, RUN_LOG)
    stuck = F.lower("status").eqNullSafe("running") & F.col("ended_at").isNull()
    return log.groupBy("run_id").agg(
        F.max_by(F.when(stuck, F.col("table_id")), F.when(stuck, F.col("started_at"))).alias("table_id"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(stuck.cast("int")).alias("_stuck"),
    ).where(F.col("_stuck") == 1).drop("_stuck")


def run_to_restart(spark: SparkSession, tables_dir: str) -> int | None:
    """The earliest run left unfinished: some table's latest attempt in it was not a success.

    That covers stopped runs (last attempt still running) and failed ones.
    Metadata only: one id reaches the driver.
    """
    log = table(spark, tables_dir, RUN_LOG)
    latest = log.groupBy("run_id", "table_id").agg(
        F.max_by("status", F.struct("attempt", "started_at")).alias("last_status")
    )
    return latest.where(~is_success(F.col("last_status"))).agg(F.min("run_id")).first()[0]


def restart_list(log: DataFrame, catalog: DataFrame, run_id: int) -> DataFrame:
    """Tables of the run's database that a restart must migrate, with their last status in that run."""
    attempts = log.where(F.col("run_id") == F.lit(run_id))
    dbs = attempts.join(catalog.select("table_id", "db_name"), "table_id").select("db_name").distinct()
    latest = attempts.groupBy("table_id").agg(
        F.max_by("status", F.struct("attempt", "started_at")).alias("last_status")
    )
    tables = catalog.where(F.upper("table_type") != TEMPORARY_VIEW).join(dbs, "db_name", "left_semi")
    return (
        tables.join(latest, "table_id", "left")
        .where(F.col("last_status").isNull() | ~is_success(F.col("last_status")))
        .select("table_id", "db_name", "table_name", "last_status")
    )


def new_attempts(log: DataFrame, listed: DataFrame, run_id: int, outcomes: list[Outcome]) -> DataFrame:
    """Log rows for tables migrated again in a run, numbered after its earlier attempts."""
    earlier = log.where(F.col("run_id") == run_id).groupBy("table_id").agg(F.max("attempt").alias("earlier"))
    ran = log.sparkSession.createDataFrame(
        [(k, o.table_name, o.status, o.started_at, o.ended_at, o.n_rows, o.error) for k, o in enumerate(outcomes, 1)],
        "number long, table_name string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_rows long, error_message string",
    )
    last_id = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    rows = ran.join(listed.select("table_id", "table_name"), "table_name").join(earlier, "table_id", "left")
    return rows.withColumns(
        {
            "log_id": F.col("number") + last_id,
            "run_id": F.lit(run_id),
            "attempt": F.coalesce("earlier", F.lit(0)) + 1,
        }
    ).select(*[F.col(f.name).cast(f.dataType) for f in log.schema])


def restart_schema_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the earliest unfinished (stopped or failed) run; return the tables it still had to migrate.

    Each of them is migrated, or fails, on its own; the attempts are written as
    ``run_log`` rows beside the targets.
    """
    run_id = run_to_restart(spark, tables_dir)
    log, catalog = table(spark, tables_dir, RUN_LOG), table(spark, tables_dir, CATALOG)
    if run_id is None:
        return restart_list(log, catalog, -1)
    remaining = restart_list(log, catalog, run_id)
    folder = job_folder(spark, "restart_schema_migration")
    listed = remaining.collect()
    outcomes = []
    for db_name in sorted({r["db_name"] for r in listed}):
        outcomes += plan.migrate_catalog_schema(
            spark, catalog, db_name, FolderSources(spark, tables_dir), job_database(spark, folder, db_name), f"{folder}/work",
            control=project_control(table(spark, tables_dir, CONTROL)), job_type=JOB_TYPE, raise_on_failure=False,
            only={r["table_name"] for r in listed if r["db_name"] == db_name},
        )
    new_attempts(log, remaining, run_id, outcomes).write.parquet(f"{folder}/{RUN_LOG}")
    return remaining


def duration_model(log: DataFrame) -> tuple[float | None, float]:
    """Least-squares line seconds = a + b * n_rows over successful attempts (two numbers reach the driver).

    Attempts that all had the same size give their mean and no slope; without attempts ``a`` is None.
    """
    train = log.where(
        is_success(F.col("status")) & F.col("ended_at").isNotNull() & F.col("n_rows").isNotNull()
    ).select(F.col("n_rows").cast("double").alias("x"), seconds_between(F.col("started_at"), F.col("ended_at")).alias("y"))
    row = train.agg(
        F.covar_pop("y", "x").alias("cov"), F.var_pop("x").alias("var"), F.avg("x").alias("mx"), F.avg("y").alias("my")
    ).first()
    if not row["var"]:
        return row["my"], 0.0
    b = row["cov"] / row["var"]
    return row["my"] - b * row["mx"], b


def estimate_migration_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted seconds per catalog table with an estimated size, from a line fitted to past attempts."""
    a, b = duration_model(table(spark, tables_dir, RUN_LOG))
    catalog = table(spark, tables_dir, CATALOG).where(F.col("est_rows").isNotNull())
    return catalog.select("table_id", (F.lit(a).cast("double") + F.lit(b) * F.col("est_rows")).alias("predicted_seconds"))


def predict_table_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each catalog table fails in the next run, from catalog, schema and run history."""
    from tablehaul.jobs.common import SCHEMA_VERSIONS
    from tablehaul.operators.failure_model import predict_failures
    from tablehaul.operators.schema_diff import evolution_verdicts

    versions = table(spark, tables_dir, SCHEMA_VERSIONS)
    return predict_failures(
        table(spark, tables_dir, CATALOG), evolution_verdicts(versions), versions, table(spark, tables_dir, RUN_LOG)
    )
