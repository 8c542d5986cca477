"""Migration jobs over a table folder.

The folder stands in for the source systems: ``acid_events`` and
``txn_states`` are the row events of the transactional Hive table
``ops.shipments``, ``usage_daily`` is the plain Hive table
``ops.usage_daily``, and ``ledger_entries`` is the relational table
``finance.ledger_entries``. ``table_catalog`` and ``control_offsets`` are the
catalog listing and the control table. Targets are written under a new run
folder inside the shared working folder, and each job returns what it reads
back from its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.keys import DAY, MONTH
from tablehaul.jobs.control import CONTROL_MATCHES_CTES_SQL
from tablehaul.jobs.events import MID_WATERMARK_SQL, SNAPSHOT_CTES_SQL
from tablehaul.jobs.keys import DAY_DATE_EXPR_SQL, MONTH_DATE_EXPR_SQL
from tablehaul.jobs.common import (
    ACID_EVENTS,
    CATALOG,
    CONTROL,
    FINANCE,
    JOB_TYPE,
    LEDGER,
    OPS,
    SHIPMENTS,
    TXN_STATES,
    USAGE_DAILY,
    VIEWS,
    catalog_row,
    job_database,
    job_folder,
    job_target,
    table,
    watermarks,
)
from tablehaul.operators.control import offset_for_table
from tablehaul.operators.cutoff import filter_cutoff
from tablehaul.operators.partition_keys import convert_partition_key, split_quarantine
from tablehaul.operators.snapshot import net_changes, snapshot
from tablehaul.plans import migrate as plan
from tablehaul.plans.views import migrate_views
from tablehaul.sinks.target import (
    in_partitions,
    read_target,
    refresh_partitions,
    staging_copy,
    target_properties,
    upsert,
    write_version,
)
from tablehaul.sources.catalog import is_view, layout_from_row
from tablehaul.sources.control import project_control
from tablehaul.sources.jdbc import RangeSplit, read_bounds, split_for, split_read

READ_RANGES = 8
SPLIT_COLUMN = "entry_id"

# Reference SQL: the shipments a migration should land (snapshot, daily cutoff, month key).
_SHIPMENTS_CTES = (
    SNAPSHOT_CTES_SQL.format(w="9223372036854775807")
    + ","
    + CONTROL_MATCHES_CTES_SQL
    + """,
cut AS (SELECT "offset" FROM offsets WHERE db_name = 'ops' AND table_name = 'shipments'),
landed AS (
    SELECT shipment_id, account_id, status, amount, weight_kg, origin, destination, remarks,
           ctl_last_source_update, """
    + MONTH_DATE_EXPR_SQL
    + """ AS dt
    FROM snapshot
    WHERE (SELECT "offset" FROM cut) IS NULL
       OR ctl_last_source_update <= CAST((SELECT "offset" FROM cut) AS TIMESTAMP)
)"""
)

MIGRATE_TRANSACTIONAL_TABLE_SQL = "WITH" + _SHIPMENTS_CTES + "\nSELECT * FROM landed"

MIGRATE_TABLE_ENTRY_SQL = "WITH" + _SHIPMENTS_CTES + """
SELECT 'shipments' AS table_name, 'ok' AS status, count(*) AS n_rows, 'MONTH' AS grain,
       (SELECT "offset" FROM cut) AS cutoff, CAST(NULL AS VARCHAR) AS error
FROM landed"""

PARTITION_ROW_TOTALS_SQL = "WITH" + _SHIPMENTS_CTES + """
SELECT dt, count(*) AS n_rows, coalesce(sum(CAST(amount * 100 AS BIGINT)), 0) AS total_cents
FROM landed GROUP BY dt"""

RECONCILE_MIGRATION_SQL = "WITH" + _SHIPMENTS_CTES + """
SELECT dt, count(*) AS source_rows, count(*) AS target_rows,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS source_amount, CAST(sum(amount) AS DECIMAL(28, 2)) AS target_amount,
       true AS matches
FROM landed GROUP BY dt"""

LOAD_TIME_PARTITIONED_SQL = "WITH" + SNAPSHOT_CTES_SQL.format(w="9223372036854775807") + """
SELECT """ + MONTH_DATE_EXPR_SQL + """ AS dt, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM snapshot GROUP BY 1"""

REPLACE_PARTITION_COLUMN_SQL = "WITH" + SNAPSHOT_CTES_SQL.format(w="9223372036854775807") + """
SELECT * EXCLUDE (dt), """ + MONTH_DATE_EXPR_SQL + """ AS dt FROM snapshot"""

MIGRATE_CATALOG_TABLE_SQL = "SELECT * EXCLUDE (dt), " + DAY_DATE_EXPR_SQL + " AS dt FROM usage_daily"
LOAD_CLUSTERED_SQL = MIGRATE_CATALOG_TABLE_SQL
OVERWRITE_SELECTED_PARTITIONS_SQL = MIGRATE_CATALOG_TABLE_SQL
REFRESH_LATE_PARTITIONS_SQL = "WITH" + CONTROL_MATCHES_CTES_SQL + """,
cut AS (SELECT CAST("offset" AS BIGINT) AS o FROM offsets WHERE db_name = 'ops' AND table_name = 'usage_daily'),
days AS (SELECT ctl_last_source_update AS u, """ + DAY_DATE_EXPR_SQL + """ AS dt FROM usage_daily)
SELECT dt, count(*) FILTER (WHERE u <= o) AS rows_before, count(u) AS rows_after
FROM days, cut GROUP BY dt HAVING count(*) FILTER (WHERE u > coalesce(o, -9223372036854775808)) > 0"""
USAGE_DAILY_PARTITION_TOTALS_SQL = (
    "SELECT " + DAY_DATE_EXPR_SQL + " AS dt, count(*) AS n_rows, sum(kwh) AS kwh_total FROM usage_daily GROUP BY 1"
)
SCAN_CATALOG_TABLE_SQL = "SELECT * FROM usage_daily"
DEDUPE_PLAIN_TABLE_SQL = "SELECT DISTINCT * FROM usage_daily"
MIGRATE_JDBC_TABLE_SQL = "SELECT * FROM ledger_entries"
SCAN_JDBC_TABLE_SQL = MIGRATE_JDBC_TABLE_SQL
MERGE_LEDGER_CHANGES_SQL = MIGRATE_JDBC_TABLE_SQL
LOAD_WIDE_DECIMAL_SQL = "SELECT entry_id, amount FROM ledger_entries"
MERGE_SNAPSHOT_INTO_TARGET_SQL = (
    "WITH" + SNAPSHOT_CTES_SQL.format(w=MID_WATERMARK_SQL.format(f=667)) + "\nSELECT * FROM snapshot"
)
JDBC_READ_BOUNDS_SQL = """
WITH b AS (SELECT min(entry_id) AS lo, max(entry_id) AS hi, CAST(ceil((max(entry_id) - min(entry_id) + 1) / 8) AS BIGINT) AS s
           FROM ledger_entries),
r AS (SELECT CAST(i AS INTEGER) AS range_no, lo + i * s AS lower,
             CASE WHEN i = 7 THEN hi ELSE lo + (i + 1) * s - 1 END AS upper FROM b, range(8) t(i))
SELECT r.range_no, r.lower, r.upper,
       (SELECT count(*) FROM ledger_entries l WHERE l.entry_id >= r.lower
           AND (r.range_no = 7 OR l.entry_id < r.lower + (SELECT s FROM b))) AS n_rows
FROM r"""


class FolderSources(plan.TableSources):
    """Serves the catalog tables from a table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir

    def plain(self, db: str, name: str) -> DataFrame:
        if (db, name) == (OPS, USAGE_DAILY):
            return table(self.spark, self.tables_dir, USAGE_DAILY)
        if (db, name) == (FINANCE, LEDGER):
            return table(self.spark, self.tables_dir, LEDGER)
        return super().plain(db, name)

    def row_events(self, db: str, name: str) -> tuple[DataFrame, DataFrame]:
        if (db, name) == (OPS, SHIPMENTS):
            return table(self.spark, self.tables_dir, ACID_EVENTS), table(self.spark, self.tables_dir, TXN_STATES)
        return super().row_events(db, name)


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_control(table(spark, tables_dir, CONTROL))


# ---------------------------------------------------------------- transactional table


def _migrate_shipments(spark: SparkSession, tables_dir: str, job: str) -> tuple[plan.Outcome, str]:
    folder = job_folder(spark, job)
    src = FolderSources(spark, tables_dir)
    events, txns = src.row_events(OPS, SHIPMENTS)
    layout = layout_from_row(catalog_row(spark, tables_dir, OPS, SHIPMENTS))
    target = f"{job_database(spark, folder)}.{SHIPMENTS}"
    outcome = plan.migrate_transactional_table(
        events, txns, layout, target, f"{folder}/work",
        table_name=SHIPMENTS, control=_control(spark, tables_dir), job_type=JOB_TYPE,
    )
    plan.report(spark, [outcome]).write.parquet(f"{folder}/report")
    return outcome, target


def migrate_transactional_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate ``ops.shipments`` as committed, cut off, month-partitioned and clustered; read it back."""
    _, target = _migrate_shipments(spark, tables_dir, "migrate_transactional_table")
    return read_target(spark, target)


def expected_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the shipments migration should load, computed straight from the events."""
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    offset, _, _ = offset_for_table(_control(spark, tables_dir), SHIPMENTS, JOB_TYPE)
    rows = filter_cutoff(snapshot(events, txns), plan.AUDIT_COLUMN, offset)
    return convert_partition_key(rows, "dt", MONTH)


def partition_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed month of the shipments migration: rows and total amount in cents."""
    landed = migrate_transactional_table(spark, tables_dir)
    return landed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum((F.col("amount") * 100).cast("bigint")), F.lit(0)).cast("bigint").alias("total_cents"),
    )


def reconcile_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source vs. target per month partition: counts and amount totals, flagged when they differ."""
    _, target = _migrate_shipments(spark, tables_dir, "reconcile_migration")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("dt").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("amount").alias(f"{name}_amount")
        )

    src = side(expected_shipments(spark, tables_dir), "source")
    tgt = side(read_target(spark, target), "target")
    joined = src.join(tgt, src["dt"].eqNullSafe(tgt["dt"]), "full_outer")
    return joined.select(
        F.coalesce(src["dt"], tgt["dt"]).alias("dt"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.col("source_amount").cast("decimal(28,2)").alias("source_amount"),
        F.col("target_amount").cast("decimal(28,2)").alias("target_amount"),
        (
            (F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0)))
            & F.col("source_amount").eqNullSafe(F.col("target_amount"))
        ).alias("matches"),
    )


def load_time_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshot partitioned by month; one row per landed partition with rows and amount."""
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    rows = convert_partition_key(snapshot(events, txns), "dt", MONTH)
    target = job_target(spark, "load_time_partitioned", SHIPMENTS)
    write_version(rows, target, partition_by="dt")
    return read_target(spark, target).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def replace_partition_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with ``dt`` converted to the first of its month and moved last."""
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    return convert_partition_key(snapshot(events, txns), "dt", MONTH)


# ---------------------------------------------------------------- plain table


def _migrate_usage(spark: SparkSession, tables_dir: str, job: str) -> str:
    layout = layout_from_row(catalog_row(spark, tables_dir, OPS, USAGE_DAILY))
    target = job_target(spark, job, USAGE_DAILY)
    plan.migrate_catalog_table(
        table(spark, tables_dir, USAGE_DAILY), layout, target, table_name=USAGE_DAILY,
        settings=plan.TableSettings(grain=DAY),
    )
    return target


def migrate_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy ``ops.usage_daily`` with its catalog layout (grain DAY named); read it back."""
    return read_target(spark, _migrate_usage(spark, tables_dir, "migrate_catalog_table"))


def load_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage readings written day-partitioned and clustered by the catalog's bucket columns."""
    return read_target(spark, _migrate_usage(spark, tables_dir, "load_clustered"))


def usage_daily_partition_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed day of the plain-table migration: readings and energy."""
    landed = migrate_catalog_table(spark, tables_dir)
    return landed.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("kwh").alias("kwh_total"))


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row and column of ``ops.usage_daily``."""
    return FolderSources(spark, tables_dir).plain(OPS, USAGE_DAILY)


def dedupe_plain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate ``ops.usage_daily`` with exact repeated rows collapsed to one."""
    target = job_target(spark, "dedupe_plain_table", USAGE_DAILY)
    write_version(table(spark, tables_dir, USAGE_DAILY).dropDuplicates(), target)
    return read_target(spark, target)


def quarantine_bad_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings with a valid day key; return the quarantined rest with its reason."""
    target = job_target(spark, "quarantine_bad_partition_keys", USAGE_DAILY)
    good, bad = split_quarantine(table(spark, tables_dir, USAGE_DAILY), "dt", DAY)
    write_version(good, target, partition_by="dt")
    write_version(bad, f"{target}_quarantine")
    return read_target(spark, f"{target}_quarantine")


REFRESHED_DAYS = 3


def overwrite_selected_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the converted table, then rewrite only its first few day partitions from the source."""
    target = _migrate_usage(spark, tables_dir, "overwrite_selected_partitions")
    source = convert_partition_key(table(spark, tables_dir, USAGE_DAILY), "dt", DAY)
    days = [
        r["dt"]
        for r in source.where(F.col("dt").isNotNull()).select("dt").distinct().orderBy("dt")
        .limit(REFRESHED_DAYS).collect()
    ]
    refresh_partitions(spark, target, source, "dt", days)
    return read_target(spark, target)


def refresh_late_days(spark: SparkSession, source: DataFrame, target: str, audit: str, key: str = "dt") -> DataFrame:
    """Add the source's rows above the target's recorded offset by rewriting only their partitions.

    Such a partition is written anew from all source rows up to the new offset,
    so a refresh that failed midway can simply be repeated. Returns one row per
    rewritten partition with its rows before and after; the partitions' counts
    are all that reaches the driver.
    """
    offset = target_properties(spark, target).get("offset")
    fresh = source.where(F.col(audit).isNotNull() if offset is None else F.col(audit) > int(offset))
    late = fresh.groupBy(key).agg(F.max(audit).alias("top")).collect()
    days = [r[key] for r in late]

    def counts() -> dict:
        rows = in_partitions(read_target(spark, target), key, days)
        return {r[key]: r["count"] for r in rows.groupBy(key).count().collect()}

    before, after = {}, {}
    if days:
        top = max(r["top"] for r in late)
        before = counts()
        refresh_partitions(
            spark, target, source.where(F.col(audit) <= top), key, days, properties={"offset": str(top)}
        )
        after = counts()
    return spark.createDataFrame(
        [(d, before.get(d, 0), after.get(d, 0)) for d in days], f"{key} date, rows_before long, rows_after long"
    )


def refresh_late_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings up to the control table's offset, then bring in the later batches day by day."""
    source = convert_partition_key(table(spark, tables_dir, USAGE_DAILY), "dt", DAY)
    offset, _, _ = offset_for_table(_control(spark, tables_dir), USAGE_DAILY, JOB_TYPE)
    target = job_target(spark, "refresh_late_partitions", USAGE_DAILY)
    old = source.limit(0) if offset is None else source.where(F.col(plan.AUDIT_COLUMN) <= int(offset))
    write_version(old, target, partition_by="dt", properties={} if offset is None else {"offset": offset})
    return refresh_late_days(spark, source, target, plan.AUDIT_COLUMN)


# ---------------------------------------------------------------- relational table


def migrate_jdbc_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy ``finance.ledger_entries``, as its files split it, unchanged; read it back."""
    folder = job_folder(spark, "migrate_jdbc_table")
    target = f"{job_database(spark, folder)}.{LEDGER}"
    outcome = plan.migrate_jdbc_table(table(spark, tables_dir, LEDGER), target, table_name=LEDGER)
    plan.report(spark, [outcome]).write.parquet(f"{folder}/report")
    return read_target(spark, target)


def scan_jdbc_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger read in 8 ranges whose bounds cover only its middle half: every row still once."""
    relation = table(spark, tables_dir, LEDGER)
    full = split_for(relation, SPLIT_COLUMN, READ_RANGES)
    if full is None:
        return relation
    quarter = (full.upper - full.lower) // 4
    return split_read(relation, RangeSplit(SPLIT_COLUMN, full.lower + quarter, full.upper - quarter, READ_RANGES))


def jdbc_read_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds and row counts of 8 entry_id ranges spanning the ledger's min to max."""
    relation = table(spark, tables_dir, LEDGER)
    split = split_for(relation, SPLIT_COLUMN, READ_RANGES)
    if split is None:  # no ids, no ranges
        return read_bounds(spark, relation, RangeSplit(SPLIT_COLUMN, 0, 0, 1)).limit(0)
    return read_bounds(spark, relation, split)


def load_wide_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger amounts, decimal(38,18), as read back from the migrated target."""
    return migrate_jdbc_table(spark, tables_dir).select("entry_id", "amount")


def ledger_type_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the ledger: how many entry_ids differ between source and migrated target."""
    source = table(spark, tables_dir, LEDGER)
    target = migrate_jdbc_table(spark, tables_dir)
    cols = source.columns
    s = source.select(F.col(SPLIT_COLUMN).alias("_k"), F.struct(*cols).alias("s"))
    t = target.select(F.col(SPLIT_COLUMN).alias("_k"), F.struct(*cols).alias("t"))
    joined = s.join(t, "_k", "full_outer")
    counts = joined.agg(
        *[F.count(F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) | F.col("s").isNull() | F.col("t").isNull(), 1))
          .alias(c) for c in cols]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, n_diff)").select(
        "column_name", F.col("n_diff").cast("bigint")
    )


def merge_ledger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert ledger rows changed since the stored offset into a target holding the rows up to it.

    The first load takes rows at or below the control-table offset and records
    that offset; the merge then reads only rows above the recorded offset,
    upserts them by entry_id and records the new offset, the highest
    row_version stored.
    """
    ledger = table(spark, tables_dir, LEDGER)
    offset, _, _ = offset_for_table(_control(spark, tables_dir), LEDGER, JOB_TYPE)
    target = job_target(spark, "merge_ledger_changes", LEDGER)
    initial = ledger if offset is None else ledger.where(F.col("row_version") <= F.lit(int(offset)))
    write_version(initial, target, properties={"offset": offset} if offset is not None else {})
    for _ in range(2):
        merge_ledger_once(spark, ledger, target)
    return read_target(spark, target)


def merge_ledger_once(spark: SparkSession, ledger: DataFrame, target: str) -> None:
    """One incremental step: rows above the recorded offset upserted, new offset recorded."""
    recorded = target_properties(spark, target).get("offset")
    changed = ledger if recorded is None else ledger.where(F.col("row_version") > F.lit(int(recorded)))
    top = changed.agg(F.max("row_version")).first()[0]
    if top is not None:  # else nothing changed, and the live version stays
        upsert(spark, target, changed, SPLIT_COLUMN, properties={"offset": str(top)})


def merge_snapshot_into_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a target holding the snapshot at W1 to the snapshot at W2 (ids at 1/3 and 2/3 of the range)."""
    w1, w2 = watermarks(spark, tables_dir, (0.333, 0.667))
    events, txns = table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)
    folder = job_folder(spark, "merge_snapshot_into_target")
    target = f"{job_database(spark, folder)}.{SHIPMENTS}"
    write_version(snapshot(events, txns, watermark=w1), target, properties={"watermark": str(w1)})
    with staging_copy(net_changes(events, txns, w1, w2), f"{folder}/work") as (changes, _):
        stay = changes.where("change <> 'delete'").drop("change")
        upsert(spark, target, stay, "shipment_id", changes.where("change = 'delete'"), properties={"watermark": str(w2)})
    return read_target(spark, target)


# ---------------------------------------------------------------- schema runs


def migrate_catalog_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate every listed table of ``ops``; one outcome row per table, carrying on past failures."""
    folder = job_folder(spark, "migrate_catalog_schema")
    outcomes = plan.migrate_catalog_schema(
        spark, table(spark, tables_dir, CATALOG), OPS, FolderSources(spark, tables_dir),
        job_database(spark, folder), f"{folder}/work",
        control=_control(spark, tables_dir), job_type=JOB_TYPE, raise_on_failure=False,
    )
    return plan.report(spark, outcomes)


def migrate_catalog_schema_with_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the tables of ``ops`` and every view over them; one outcome row for each."""
    folder = job_folder(spark, "migrate_catalog_schema_with_views")
    catalog, src, database = table(spark, tables_dir, CATALOG), FolderSources(spark, tables_dir), job_database(spark, folder)
    outcomes = plan.migrate_catalog_schema(
        spark, catalog.where(~is_view(F.col("table_type"))), OPS, src, database, f"{folder}/work",
        control=_control(spark, tables_dir), job_type=JOB_TYPE, raise_on_failure=False, settings={USAGE_DAILY: plan.TableSettings(grain=DAY)},
    )
    texts = table(spark, tables_dir, VIEWS).where(F.col("db_name") == OPS).select("view_name", "view_sql").collect()
    with staging_copy(snapshot(*src.row_events(OPS, SHIPMENTS)), f"{folder}/work") as (_, shipments):
        served = {
            SHIPMENTS: f"SELECT * FROM parquet.`{shipments}`",
            USAGE_DAILY: f"SELECT * FROM parquet.`{tables_dir.rstrip('/')}/{USAGE_DAILY}.parquet`",
        }
        outcomes += migrate_views(
            spark, OPS, served, {r["view_name"]: r["view_sql"] for r in texts}, database, raise_on_failure=False
        )
    return plan.report(spark, outcomes)


def migrate_jdbc_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every base table of relational schema ``finance``; one outcome row per table."""
    folder = job_folder(spark, "migrate_jdbc_schema")
    src = FolderSources(spark, tables_dir)
    catalog = table(spark, tables_dir, CATALOG)
    outcomes = plan.migrate_jdbc_schema(
        spark, plan.jdbc_base_tables(catalog, FINANCE), FINANCE, src.plain, job_database(spark, folder),
        raise_on_failure=False,
    )
    return plan.report(spark, outcomes)


def migrate_table_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry point run as ``daily HIVE ops warehouse shipments``."""
    folder = job_folder(spark, "migrate_table_entry")
    src = FolderSources(spark, tables_dir)
    outcomes = plan.migrate_entry(
        spark, "daily", "HIVE", OPS, "warehouse", SHIPMENTS,
        catalog=table(spark, tables_dir, CATALOG), sources=src, read_jdbc=src.plain,
        warehouse=f"{folder}/target", work_folder=f"{folder}/work", control=_control(spark, tables_dir),
    )
    return plan.report(spark, outcomes)
