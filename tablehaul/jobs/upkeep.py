"""Jobs around a migration: what belongs together, and keeping migrated tables right afterwards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.keys import day_key_to_date, month_key_to_date
from tablehaul.jobs.common import (
    ACID_EVENTS, CATALOG, CONTROL, LEDGER, RUN_LOG, SCHEMA_VERSIONS, TXN_STATES, USAGE_DAILY, VIEWS,
    job_database, job_folder, table, value_at_share,
)
from tablehaul.jobs.events import SNAPSHOT_CTES_SQL
from tablehaul.operators.cutover import cutover_groups
from tablehaul.operators.shared_values import columns_with_shared_values
from tablehaul.plans.erase import Holder, erase_accounts, mark_events
from tablehaul.plans.totals_view import TotalsView, load_totals, refresh_totals
from tablehaul.sinks.target import write_version

PLAN_CUTOVER_GROUPS_SQL = """
WITH RECURSIVE covered AS (
    SELECT table_id, db_name || '.' || table_name AS name, table_type, depends_on, est_rows FROM table_catalog
    WHERE table_type IS NULL OR table_type NOT IN ('TEMPORARY_VIEW', 'VIEW')),
entries AS (SELECT table_id, unnest(depends_on) AS entry FROM covered WHERE table_type = 'VIRTUAL_VIEW'),
links AS (SELECT e.table_id AS a, c.table_id AS b FROM entries e JOIN covered c ON c.name = e.entry),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT table_id AS a, table_id AS b FROM covered
    UNION SELECT r.a, l.b FROM reached r JOIN both_ways l ON l.a = r.b),
grouped AS (SELECT a AS table_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT table_id, group_id, count(*) OVER g AS n_members, CAST(sum(est_rows) OVER g AS BIGINT) AS group_rows
FROM covered JOIN grouped USING (table_id) WINDOW g AS (PARTITION BY group_id)"""

# The bigint and the string columns of each table, for the reference query below.
COMPARED_COLUMNS = {
    ACID_EVENTS: (
        "original_transaction, row_id, current_transaction, \"row\".shipment_id AS \"row.shipment_id\", \"row\".account_id AS \"row.account_id\"",
        "dt, \"row\".status AS \"row.status\", \"row\".origin AS \"row.origin\", \"row\".destination AS \"row.destination\", "
        "\"row\".remarks AS \"row.remarks\"",
    ),
    TXN_STATES: ("txn_id", "state, user_name, host_name"),
    USAGE_DAILY: ("reading_id, meter_id, account_id, ctl_last_source_update", "quality, dt"),
    LEDGER: ("entry_id, account_id, row_version", "currency, memo"),
    CATALOG: ("table_id, est_rows", "db_name, table_name, source_system, table_type, storage_format"),
    CONTROL: (None, "mapping_name, ctl_ref_offset_type, ctl_ref_offset_id, ctl_ref_offset_date"),
    SCHEMA_VERSIONS: ("table_id", "col_name, col_type"),
    RUN_LOG: ("log_id, run_id, table_id, n_rows", "status, error_message"),
    VIEWS: ("table_id", "db_name, view_name, view_sql"),
}

FIND_JOIN_COLUMNS_SQL = "WITH cells AS (" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS t, c, '{kind}' AS kind, CAST(v AS VARCHAR) AS v"
    f" FROM (UNPIVOT (SELECT {columns} FROM {name}) ON COLUMNS(*) INTO NAME c VALUE v)"
    for name, both in COMPARED_COLUMNS.items()
    for kind, columns in zip(("bigint", "string"), both, strict=True)
    if columns
) + """),
counted AS (SELECT t, c, kind, v, count(*) AS n FROM cells GROUP BY ALL),
per_column AS (SELECT t, c, count(*) AS n_values, max(n) = 1 AS is_unique FROM counted GROUP BY ALL),
pairs AS (
    SELECT a.t, a.c, b.t AS t2, b.c AS c2, count(*) AS n_shared
    FROM counted a JOIN counted b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t GROUP BY ALL)
SELECT p.t AS table_name, p.c AS column_name, t2 AS other_table, c2 AS other_column, a.n_values, n_shared, b.is_unique AS other_unique
FROM pairs p JOIN per_column a ON a.t = p.t AND a.c = p.c JOIN per_column b ON b.t = t2 AND b.c = c2"""


def _account_months_sql(name: str, share: float) -> str:
    """CTEs that give the view at the smallest transaction id with ``share`` of all ids at or below it."""
    watermark = f"(SELECT quantile_disc(txn_id, {share}) FROM txn_states)"
    rows = SNAPSHOT_CTES_SQL.format(w=watermark).replace("committed", f"{name}_events").replace("snapshot AS", f"{name}_rows AS")
    return rows + f""",
{name} AS (SELECT account_id, dt, count(*) AS n, sum(amount) AS total FROM {name}_rows GROUP BY ALL)"""


REFRESH_VIEW_FROM_CHANGES_SQL = "WITH" + _account_months_sql("earlier", 0.5) + "," + _account_months_sql("later", 0.75) + """
SELECT CASE WHEN e.n IS NULL THEN l.account_id ELSE e.account_id END AS account_id,
       CASE WHEN e.n IS NULL THEN l.dt ELSE e.dt END AS dt,
       CASE WHEN e.n IS NULL THEN 'insert' WHEN l.n IS NULL THEN 'delete' ELSE 'update' END AS change,
       l.n AS n_shipments, CAST(l.total AS DECIMAL(28, 2)) AS total_amount
FROM earlier e FULL JOIN later l ON e.account_id IS NOT DISTINCT FROM l.account_id AND e.dt IS NOT DISTINCT FROM l.dt
WHERE e.n IS DISTINCT FROM l.n OR e.total IS DISTINCT FROM l.total"""

ERASE_ACCOUNTS_EVERYWHERE_SQL = """
WITH ids AS (SELECT DISTINCT account_id FROM ledger_entries WHERE posted_on = DATE '9999-12-31' AND account_id IS NOT NULL),
events AS (
    SELECT e.*, operation = 0 AS is_insert, ids.account_id IS NOT NULL AS hit
    FROM acid_events e LEFT JOIN ids ON ids.account_id = e."row".account_id),
marked AS (
    SELECT 'acid_events' AS table_name, dt, CASE WHEN is_insert THEN hit
           ELSE bool_or(is_insert AND hit) OVER i AND NOT bool_or(is_insert AND NOT hit) OVER i END AS gone
    FROM events WINDOW i AS (PARTITION BY original_transaction, bucket, row_id, dt)
    UNION ALL SELECT 'usage_daily', dt, account_id IN (FROM ids) FROM usage_daily
    UNION ALL SELECT 'ledger_entries', NULL, account_id IN (FROM ids) FROM ledger_entries)
SELECT table_name, dt, count(*) AS n_before, count(*) FILTER (gone) AS n_erased
FROM marked GROUP BY ALL HAVING count(*) FILTER (gone) > 0"""

ACCOUNT_MONTHS = TotalsView(("account_id",), "amount", "n_shipments", "total_amount")


def plan_cutover_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest groups of tables and views that can move to the target independently."""
    return cutover_groups(table(spark, tables_dir, CATALOG))


def find_join_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the source tables that share values, as candidates for the keys a migrated warehouse does not keep."""
    tables = {name: table(spark, tables_dir, name) for name in COMPARED_COLUMNS}
    events = tables[ACID_EVENTS]
    fields = [F.col(f"row.{f.name}").alias(f"row.{f.name}") for f in events.schema["row"].dataType.fields]
    return columns_with_shared_values({**tables, ACID_EVENTS: events.select(*events.columns, *fields)})


def refresh_view_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the view of shipments per account and month from half of all transactions to three quarters."""
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    earlier, later = (value_at_share(txns, "txn_id", part, 4) or 0 for part in (2, 3))
    database = job_database(spark, job_folder(spark, "refresh_view_from_changes"))
    target = f"{database}.account_months"
    load_totals(ACCOUNT_MONTHS, events, txns, earlier, target)
    changes = refresh_totals(spark, ACCOUNT_MONTHS, events, txns, later, target, f"{target}_changes")
    return changes.select("account_id", "dt", "change", "n_shipments", "total_amount")


def load_account_holders(spark: SparkSession, tables_dir: str, database: str) -> list[Holder]:
    """Migrate the tables that hold accounts' rows; ``landed`` is the date partition, ``dt`` stays as stored."""
    events, usage = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, USAGE_DAILY)
    write_version(events.withColumn("landed", month_key_to_date("dt")), f"{database}.{ACID_EVENTS}", partition_by="landed")
    write_version(usage.withColumn("landed", day_key_to_date("dt")), f"{database}.{USAGE_DAILY}", partition_by="landed")
    write_version(table(spark, tables_dir, LEDGER), f"{database}.{LEDGER}")
    return [
        Holder(ACID_EVENTS, f"{database}.{ACID_EVENTS}", partial(mark_events, landed="landed"), "landed", "dt"),
        Holder(USAGE_DAILY, f"{database}.{USAGE_DAILY}", partition_by="landed", reported_key="dt"),
        Holder(LEDGER, f"{database}.{LEDGER}"),
    ]


def erase_accounts_everywhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase every account with an entry posted on 9999-12-31 from the event log and the migrated tables."""
    closed = table(spark, tables_dir, LEDGER).where(F.col("posted_on") == F.lit("9999-12-31").cast("date")).select("account_id").distinct()
    database = job_database(spark, job_folder(spark, "erase_accounts_everywhere"))
    return erase_accounts(spark, load_account_holders(spark, tables_dir, database), closed, f"{database}.erasure_report")
