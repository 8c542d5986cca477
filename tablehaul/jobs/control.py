"""Control-table and catalog jobs: offsets, layouts, plans, schema histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.jobs.common import (
    ACID_EVENTS,
    CATALOG,
    CONTROL,
    FINANCE,
    JOB_TYPE,
    SCHEMA_VERSIONS,
    SHIPMENTS,
    TXN_STATES,
    USAGE_DAILY,
    job_target,
    table,
)
from tablehaul.jobs.events import SNAPSHOT_CTES_SQL
from tablehaul.operators import control as ctl
from tablehaul.operators.cutoff import filter_cutoff as cut_rows, offset_literal
from tablehaul.operators.schema_diff import column_changes, evolution_verdicts, schema_at
from tablehaul.operators.snapshot import snapshot
from tablehaul.operators.view_order import view_waves
from tablehaul.sinks.storage import work_root
from tablehaul.sinks.target import upsert, write_version
from tablehaul.sources.catalog import TEMPORARY_VIEW, is_view, resolve_layouts
from tablehaul.sources.control import project_control, scan_control_table as read_control

# Control rows matching each catalog table for job type 'daily' (literal underscores).
CONTROL_MATCHES_CTES_SQL = """
matches AS (
    SELECT t.table_id, t.db_name, t.table_name, c.*
    FROM table_catalog t LEFT JOIN control_offsets c
      ON lower(c.mapping_name) LIKE '%' || '\\_' || replace(lower(t.table_name), '_', '\\_') ESCAPE '\\'
     AND lower(c.mapping_name) LIKE '%\\_daily\\_%' ESCAPE '\\'
),
resolved AS (
    SELECT table_id, db_name, table_name, count(mapping_name) AS n_matches,
           max(ctl_ref_offset_type) AS t, max(ctl_ref_offset_id) AS i, max(ctl_ref_offset_date) AS d
    FROM matches GROUP BY table_id, db_name, table_name
),
offsets AS (
    SELECT table_id, db_name, table_name, n_matches,
           CASE WHEN n_matches = 1 AND t IS NOT NULL THEN CASE WHEN lower(t) = 'date' THEN d ELSE i END END AS "offset",
           n_matches >= 2 AS ambiguous,
           lower(t) = 'date' AS is_date
    FROM resolved
)"""

MATCH_CONTROL_ROWS_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """
SELECT table_id, table_name, mapping_name, ctl_ref_offset_type, ctl_ref_offset_id, ctl_ref_offset_date,
       count(mapping_name) OVER (PARTITION BY table_id) AS n_matches
FROM matches"""

RESOLVE_OFFSETS_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """
SELECT table_id, n_matches, "offset",
       CASE WHEN "offset" IS NULL THEN NULL WHEN is_date THEN 'date' ELSE 'id' END AS offset_kind
FROM offsets"""

CONTROL_OFFSET_PLAN_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """
SELECT table_id, db_name, table_name, n_matches, "offset", ambiguous FROM offsets"""

CONTROL_MATCH_LIKE_MODE_SQL = """
WITH matches AS (
    SELECT t.table_id, c.*
    FROM table_catalog t LEFT JOIN control_offsets c
      ON lower(c.mapping_name) LIKE '%_' || t.table_name AND lower(c.mapping_name) LIKE '%_daily_%'
),
resolved AS (
    SELECT table_id, count(mapping_name) AS n_matches,
           max(ctl_ref_offset_type) AS t, max(ctl_ref_offset_id) AS i, max(ctl_ref_offset_date) AS d
    FROM matches GROUP BY table_id
)
SELECT table_id, n_matches,
       CASE WHEN n_matches = 1 AND t IS NOT NULL THEN CASE WHEN lower(t) = 'date' THEN d ELSE i END END AS "offset"
FROM resolved"""

SCAN_CONTROL_TABLE_SQL = """
SELECT mapping_name, ctl_ref_offset_type, ctl_ref_offset_id, ctl_ref_offset_date FROM control_offsets"""

TABLE_LAYOUT_RESOLUTION_SQL = """
SELECT table_id,
       CASE WHEN len(partition_cols) = 1 THEN partition_cols[1] END AS partition_key,
       bucket_cols AS clustering,
       CASE WHEN len(partition_cols) > 1 THEN 'several partition columns' END AS error
FROM table_catalog WHERE upper(table_type) NOT IN ('VIRTUAL_VIEW', 'TEMPORARY_VIEW', 'VIEW')"""

MIGRATION_PLAN_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """
SELECT c.table_id,
       CASE WHEN c.source_system = 'sqlserver' THEN
                CASE WHEN upper(c.table_type) IN ('VIEW', 'VIRTUAL_VIEW') THEN NULL ELSE 'jdbc' END
            WHEN c.is_transactional THEN 'transactional' ELSE 'catalog' END AS flow,
       CASE WHEN len(c.partition_cols) = 1 THEN c.partition_cols[1] END AS partition_key,
       c.bucket_cols AS clustering,
       o."offset"
FROM table_catalog c JOIN offsets o ON o.table_id = c.table_id
WHERE upper(c.table_type) <> 'TEMPORARY_VIEW'"""

SCAN_JDBC_QUERY_SQL = """
SELECT db_name, table_name FROM table_catalog
WHERE source_system = 'sqlserver' AND table_type = 'BASE TABLE' AND db_name = 'finance'"""

FILTER_CUTOFF_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """
SELECT u.* FROM usage_daily u
WHERE (SELECT "offset" FROM offsets WHERE table_name = 'usage_daily' AND db_name = 'ops') IS NULL
   OR u.ctl_last_source_update <= CAST((SELECT "offset" FROM offsets
                                        WHERE table_name = 'usage_daily' AND db_name = 'ops') AS BIGINT)"""

AUDIT_COLUMN_PROFILE_SQL = "WITH" + SNAPSHOT_CTES_SQL.format(w="9223372036854775807") + "," + CONTROL_MATCHES_CTES_SQL + """,
cut AS (SELECT table_name, max("offset") AS o FROM offsets WHERE db_name = 'ops' GROUP BY table_name)
SELECT 'shipments' AS table_name, CAST(min(ctl_last_source_update) AS VARCHAR) AS min_value,
       CAST(max(ctl_last_source_update) AS VARCHAR) AS max_value,
       count(*) FILTER (WHERE ctl_last_source_update IS NULL) AS n_null,
       count(*) FILTER (WHERE ctl_last_source_update
                        > CAST((SELECT o FROM cut WHERE table_name = 'shipments') AS TIMESTAMP)) AS n_above
FROM snapshot
UNION ALL
SELECT 'usage_daily', CAST(min(ctl_last_source_update) AS VARCHAR), CAST(max(ctl_last_source_update) AS VARCHAR),
       count(*) FILTER (WHERE ctl_last_source_update IS NULL),
       count(*) FILTER (WHERE ctl_last_source_update
                        > CAST((SELECT o FROM cut WHERE table_name = 'usage_daily') AS BIGINT))
FROM usage_daily"""

PLAN_VIEW_WAVES_SQL = """
WITH RECURSIVE covered AS (SELECT * FROM table_catalog WHERE table_type NOT IN ('TEMPORARY_VIEW', 'VIEW')),
entries AS (SELECT DISTINCT table_id, unnest(depends_on) AS entry FROM covered WHERE table_type = 'VIRTUAL_VIEW'),
edges AS (SELECT e.table_id, c.table_id AS reads
          FROM entries e LEFT JOIN covered c ON c.db_name || '.' || c.table_name = e.entry),
reach AS (SELECT table_id, reads FROM edges UNION
          SELECT r.table_id, e.reads FROM reach r JOIN edges e ON e.table_id = r.reads),
lost AS (SELECT DISTINCT table_id FROM reach WHERE reads IS NULL),
looped AS (SELECT table_id FROM reach WHERE table_id = reads UNION
           SELECT r.table_id FROM reach r JOIN reach l ON l.table_id = r.reads AND l.reads = l.table_id),
fine AS (SELECT table_id, table_type = 'VIRTUAL_VIEW' AS is_view FROM covered
         WHERE table_id NOT IN (FROM lost) AND table_id NOT IN (FROM looped)),
steps AS (SELECT table_id, CAST(is_view AS INTEGER) AS wave FROM fine UNION
          SELECT e.table_id, s.wave + 1 FROM steps s JOIN edges e ON e.reads = s.table_id JOIN fine f ON f.table_id = e.table_id)
SELECT c.table_id, CAST(max(s.wave) AS INTEGER) AS wave,
       CASE WHEN c.table_id IN (FROM lost) THEN 'missing' WHEN c.table_id IN (FROM looped) THEN 'cycle' END AS blocked
FROM covered c LEFT JOIN steps s USING (table_id) GROUP BY c.table_id"""

# Column changes between each table's latest and previous schema version.
_SCHEMA_CHANGES_CTES = r"""
ranked AS (
    SELECT table_id, version, dense_rank() OVER (PARTITION BY table_id ORDER BY version DESC) AS rk
    FROM (SELECT DISTINCT table_id, version FROM schema_versions)
),
two AS (SELECT table_id FROM ranked GROUP BY table_id HAVING max(rk) >= 2),
cols AS (
    SELECT DISTINCT ON (s.table_id, s.version, s.col_pos) s.table_id, r.rk, lower(s.col_name) AS col_name,
           lower(regexp_replace(s.col_type, '\s+', '', 'g')) AS t, s.is_nullable AS n
    FROM schema_versions s JOIN ranked r USING (table_id, version)
    WHERE r.rk <= 2 AND s.table_id IN (SELECT table_id FROM two)
),
changes AS (
    SELECT coalesce(o.table_id, w.table_id) AS table_id, coalesce(o.col_name, w.col_name) AS col_name,
           CASE WHEN w.t IS NULL THEN 'dropped' WHEN o.t IS NULL THEN 'added' WHEN o.t <> w.t THEN 'retyped'
                WHEN o.n AND NOT w.n THEN 'tightened' WHEN NOT o.n AND w.n THEN 'relaxed' END AS change
    FROM (SELECT * FROM cols WHERE rk = 2) o
    FULL OUTER JOIN (SELECT * FROM cols WHERE rk = 1) w ON o.table_id = w.table_id AND o.col_name = w.col_name
)"""

SCHEMA_CHANGE_CHECK_SQL = "WITH" + _SCHEMA_CHANGES_CTES + "\nSELECT * FROM changes WHERE change IS NOT NULL"

LOAD_SCHEMA_EVOLUTION_SQL = "WITH" + _SCHEMA_CHANGES_CTES + """
SELECT table_id, reason IS NULL AS accepted, reason FROM (
    SELECT two.table_id,
           CASE WHEN bool_or(change = 'dropped') THEN 'dropped' WHEN bool_or(change = 'retyped') THEN 'retyped'
                WHEN bool_or(change = 'tightened') THEN 'tightened' END AS reason
    FROM two LEFT JOIN changes USING (table_id) GROUP BY two.table_id)"""


def _catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CATALOG).select("table_id", "db_name", "table_name")


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_control(table(spark, tables_dir, CONTROL))


def scan_control_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control table's four columns; an empty frame when the table does not exist."""
    return read_control(spark, f"{tables_dir.rstrip('/')}/{CONTROL}.parquet")


def match_control_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (catalog table, matching daily control row) pair with the table's match count."""
    return ctl.match_control_rows(
        table(spark, tables_dir, CATALOG), _control(spark, tables_dir), JOB_TYPE
    )


def resolve_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog table: number of matches, offset and its kind when exactly one row matches."""
    out = ctl.resolve_offsets(
        table(spark, tables_dir, CATALOG).select("table_id", "table_name"), _control(spark, tables_dir), JOB_TYPE
    )
    return out.select("table_id", "n_matches", "offset", "offset_kind")


def control_offset_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog table: matches, the offset the next run applies, and whether the match is ambiguous."""
    out = ctl.resolve_offsets(_catalog_tables(spark, tables_dir), _control(spark, tables_dir), JOB_TYPE)
    return out.select("table_id", "db_name", "table_name", "n_matches", "offset", "ambiguous")


def control_match_like_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset lookup with SQL LIKE semantics (underscore matches any one character)."""
    out = ctl.resolve_offsets(
        table(spark, tables_dir, CATALOG).select("table_id", "table_name"),
        _control(spark, tables_dir), JOB_TYPE, match=ctl.LIKE,
    )
    return out.select("table_id", "n_matches", "offset")


def table_layout_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-view table's time partition key and ordered clustering columns."""
    return resolve_layouts(table(spark, tables_dir, CATALOG))


def migration_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For a schema run: the flow, layout and offset of each listed table (temporary views skipped)."""
    catalog = table(spark, tables_dir, CATALOG).where(F.upper("table_type") != TEMPORARY_VIEW)
    offsets = ctl.resolve_offsets(
        catalog.select("table_id", "table_name"), _control(spark, tables_dir), JOB_TYPE
    ).select("table_id", "offset")
    sqlserver = F.col("source_system") == "sqlserver"
    flow = (
        F.when(sqlserver & is_view(F.col("table_type")), F.lit(None).cast("string"))
        .when(sqlserver, F.lit("jdbc"))
        .when(F.col("is_transactional"), F.lit("transactional"))
        .otherwise(F.lit("catalog"))
    )
    parts = F.col("partition_cols")
    return catalog.select(
        "table_id",
        flow.alias("flow"),
        F.when(F.size(parts) == 1, parts[0]).alias("partition_key"),
        F.col("bucket_cols").alias("clustering"),
    ).join(offsets, "table_id", "left")


def plan_view_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wave in which each catalog table and view can migrate, and why some views cannot."""
    work_root(spark)
    return view_waves(table(spark, tables_dir, CATALOG))


def scan_jdbc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables of relational schema ``finance`` from the exported catalog listing."""
    catalog = table(spark, tables_dir, CATALOG)
    return catalog.where(
        (F.col("source_system") == "sqlserver") & (F.col("table_type") == "BASE TABLE")
        & (F.col("db_name") == FINANCE)
    ).select("db_name", "table_name")


def filter_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``usage_daily`` rows at or below its daily offset (all rows when it has none)."""
    usage = table(spark, tables_dir, USAGE_DAILY)
    offset, _, _ = ctl.offset_for_table(_control(spark, tables_dir), USAGE_DAILY, JOB_TYPE)
    return cut_rows(usage, "ctl_last_source_update", offset)


def audit_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, nulls and rows above the current daily offset of each data table's audit column."""
    control = _control(spark, tables_dir)
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    frames = []
    for name, rows in (
        (SHIPMENTS, snapshot(events, txns)),
        (USAGE_DAILY, table(spark, tables_dir, USAGE_DAILY)),
    ):
        offset, _, _ = ctl.offset_for_table(control, name, JOB_TYPE)
        audit = F.col("ctl_last_source_update")
        above = (
            F.count(F.when(audit > offset_literal(offset, rows.schema["ctl_last_source_update"].dataType), 1))
            if offset is not None
            else F.lit(0)
        )
        frames.append(
            rows.agg(
                F.min(audit).cast("string").alias("min_value"),
                F.max(audit).cast("string").alias("max_value"),
                F.count(F.when(audit.isNull(), 1)).alias("n_null"),
                above.cast("bigint").alias("n_above"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return frames[0].unionByName(frames[1])


def schema_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-level differences between each table's latest and previous schema version."""
    return column_changes(table(spark, tables_dir, SCHEMA_VERSIONS))


def load_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every table's stored schema; whether its latest one was accepted, and the first reason if not.

    The schemas are kept in one target, a row for each column. It first holds
    the previous schemas; the reload replaces those whose successor is accepted
    and leaves the others as they are.
    """
    versions = table(spark, tables_dir, SCHEMA_VERSIONS)
    target = job_target(spark, "load_schema_evolution", SCHEMA_VERSIONS)
    write_version(schema_at(versions, 2), target)
    verdicts = evolution_verdicts(versions)
    accepted = schema_at(versions, 1).join(verdicts.where("accepted"), "table_id", "left_semi")
    upsert(spark, target, accepted, "table_id")
    return verdicts
