"""Jobs over the transactional table ``ops.shipments``, kept as row events.

Each job reads ``acid_events`` and ``txn_states`` from a table folder. The
``*_SQL`` constants state the same results in plain SQL over tables of those
names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehaul.functions.keys import month_key_to_date
from tablehaul.jobs.common import ACID_EVENTS, TXN_STATES, job_folder, job_target, table, value_at_share, watermarks
from tablehaul.operators import snapshot as snap
from tablehaul.sinks.target import read_target, staging_copy, write_version

ROW_FIELDS = (
    "shipment_id", "account_id", "status", "amount", "weight_kg", "origin", "destination", "remarks",
    "ctl_last_source_update",
)

# The committed snapshot in SQL, shared by several reference queries below.
SNAPSHOT_CTES_SQL = """
committed AS (
    SELECT DISTINCT e.*
    FROM acid_events e JOIN txn_states t ON t.txn_id = e.current_transaction AND t.state = 'c'
    WHERE e.current_transaction <= {w}
),
snapshot AS (
    SELECT i.row.shipment_id AS shipment_id, i.row.account_id AS account_id, i.row.status AS status,
           i.row.amount AS amount, i.row.weight_kg AS weight_kg, i.row.origin AS origin,
           i.row.destination AS destination, i.row.remarks AS remarks,
           i.row.ctl_last_source_update AS ctl_last_source_update, i.dt AS dt
    FROM committed i
    WHERE i.operation = 0 AND NOT EXISTS (
        SELECT 1 FROM committed d
        WHERE d.operation = 2 AND d.original_transaction = i.original_transaction
          AND d.bucket = i.bucket AND d.row_id = i.row_id AND d.dt IS NOT DISTINCT FROM i.dt)
)"""

SNAPSHOT_TRANSACTIONAL_SQL = "WITH" + SNAPSHOT_CTES_SQL.format(w="9223372036854775807") + "\nSELECT * FROM snapshot"

MID_WATERMARK_SQL = "(SELECT min(txn_id) + ((max(txn_id) - min(txn_id)) * {f}) // 1000 FROM txn_states)"

SNAPSHOT_AS_OF_TRANSACTION_SQL = (
    "WITH" + SNAPSHOT_CTES_SQL.format(w=MID_WATERMARK_SQL.format(f=500)) + "\nSELECT * FROM snapshot"
)

NET_CHANGES_BETWEEN_TRANSACTIONS_SQL = (
    "WITH"
    + SNAPSHOT_CTES_SQL.format(w=MID_WATERMARK_SQL.format(f=333)).replace("committed", "c1").replace(
        "snapshot AS", "s1 AS")
    + ","
    + SNAPSHOT_CTES_SQL.format(w=MID_WATERMARK_SQL.format(f=667)).replace("committed", "c2").replace(
        "snapshot AS", "s2 AS")
    + """,
counted AS (
    SELECT * EXCLUDE (b, n), sum(b) AS b, sum(n) AS n
    FROM (SELECT *, 1 AS b, 0 AS n FROM s1 UNION ALL SELECT *, 0, 1 FROM s2) GROUP BY ALL
),
keyed AS (
    SELECT *, sum(b) OVER k AS had, sum(n) OVER k AS has, bool_or(b <> n) OVER k AS differs
    FROM counted WINDOW k AS (PARTITION BY shipment_id)
),
copies AS (SELECT *, unnest(range(CAST(CASE WHEN has = 0 THEN b ELSE n END AS BIGINT))) AS copy FROM keyed WHERE differs)
SELECT * EXCLUDE (b, n, had, has, differs, copy),
       CASE WHEN had = 0 THEN 'insert' WHEN has = 0 THEN 'delete' ELSE 'update' END AS change
FROM copies"""
)

INCREMENTAL_SNAPSHOT_SQL = """
WITH w AS (SELECT quantile_disc(txn_id, 0.5) AS w1, quantile_disc(txn_id, 0.75) AS w2 FROM txn_states),
between_them AS (
    SELECT DISTINCT e.* FROM acid_events e JOIN txn_states t ON t.txn_id = e.current_transaction AND t.state = 'c', w
    WHERE e.current_transaction > w1 AND e.current_transaction <= w2
),
keyed AS (
    SELECT *, bool_or(operation = 2) OVER i AS deleted, bool_or(operation = 0) OVER i AS inserted
    FROM between_them WINDOW i AS (PARTITION BY original_transaction, bucket, row_id, dt)
)
SELECT 'insert' AS change, original_transaction, bucket, row_id, row.shipment_id, row.account_id, row.status,
       row.amount, row.weight_kg, row.origin, row.destination, row.remarks, row.ctl_last_source_update, dt
FROM keyed WHERE operation = 0 AND NOT deleted
UNION ALL
SELECT DISTINCT 'delete', original_transaction, bucket, row_id, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR,
       NULL::DECIMAL(18, 2), NULL::DOUBLE, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::TIMESTAMP, dt
FROM keyed WHERE operation = 2 AND NOT inserted"""

COMPACT_ROW_EVENTS_SQL = """
WITH known AS (
    SELECT DISTINCT e.*, coalesce(t.state, 'o') = 'c' AS committed
    FROM acid_events e LEFT JOIN txn_states t ON t.txn_id = e.current_transaction WHERE coalesce(t.state, 'o') <> 'a'
),
no_ended AS (
    SELECT * FROM known i WHERE NOT (operation = 0 AND committed AND EXISTS (
        SELECT 1 FROM known d WHERE d.operation = 2 AND d.committed AND d.original_transaction = i.original_transaction
          AND d.bucket = i.bucket AND d.row_id = i.row_id AND d.dt IS NOT DISTINCT FROM i.dt))
)
SELECT * EXCLUDE (committed) FROM no_ended d WHERE NOT (operation = 2 AND committed AND NOT EXISTS (
    SELECT 1 FROM no_ended i WHERE i.operation = 0 AND d.original_transaction = i.original_transaction
      AND d.bucket = i.bucket AND d.row_id = i.row_id AND d.dt IS NOT DISTINCT FROM i.dt))"""

SHIPMENT_VERSION_HISTORY_SQL = """
WITH committed AS (
    SELECT DISTINCT e.*
    FROM acid_events e JOIN txn_states t ON t.txn_id = e.current_transaction AND t.state = 'c'
)
SELECT i.row.shipment_id AS shipment_id, i.row.account_id AS account_id, i.row.status AS status,
       i.row.amount AS amount, i.row.weight_kg AS weight_kg, i.row.origin AS origin,
       i.row.destination AS destination, i.row.remarks AS remarks,
       i.row.ctl_last_source_update AS ctl_last_source_update, i.dt AS dt,
       i.current_transaction AS valid_from_txn,
       (SELECT min(d.current_transaction) FROM committed d
        WHERE d.operation = 2 AND d.original_transaction = i.original_transaction
          AND d.bucket = i.bucket AND d.row_id = i.row_id AND d.dt IS NOT DISTINCT FROM i.dt) AS valid_to_txn
FROM committed i WHERE i.operation = 0"""

TRANSACTION_STATE_IMPACT_SQL = """
SELECT coalesce(t.state, 'unknown') AS state, e.operation, count(*) AS n_events
FROM (SELECT DISTINCT * FROM acid_events) e LEFT JOIN txn_states t ON t.txn_id = e.current_transaction
GROUP BY 1, 2"""

ORPHAN_EVENT_CHECK_SQL = """
SELECT DISTINCT e.original_transaction, e.bucket, e.row_id, e.operation, e.current_transaction
FROM acid_events e
WHERE NOT EXISTS (SELECT 1 FROM txn_states t WHERE t.txn_id = e.current_transaction)"""

REPEATED_EVENT_CHECK_SQL = """
SELECT original_transaction, bucket, row_id, operation, current_transaction, count(*) AS n_copies
FROM acid_events
GROUP BY operation, original_transaction, bucket, row_id, current_transaction, row, dt
HAVING count(*) >= 2"""

IDENTITY_CONFLICT_CHECK_SQL = """
WITH committed AS (
    SELECT DISTINCT e.*
    FROM acid_events e JOIN txn_states t ON t.txn_id = e.current_transaction AND t.state = 'c'
),
doubles AS (
    SELECT original_transaction, bucket, row_id, 'double insert' AS problem
    FROM committed WHERE operation = 0
    GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
dangling AS (
    SELECT DISTINCT d.original_transaction, d.bucket, d.row_id, 'dangling delete' AS problem
    FROM committed d
    WHERE d.operation = 2 AND NOT EXISTS (
        SELECT 1 FROM acid_events i WHERE i.operation = 0 AND i.original_transaction = d.original_transaction
          AND i.bucket = d.bucket AND i.row_id = d.row_id)
)
SELECT * FROM doubles UNION ALL SELECT * FROM dangling"""

LATE_ROW_REPORT_SQL = """
WITH committed AS (
    SELECT DISTINCT e.*, t.started_at
    FROM acid_events e JOIN txn_states t ON t.txn_id = e.current_transaction AND t.state = 'c'
    WHERE e.dt IS NOT NULL
)
SELECT dt, count(*) AS n_events,
       count(*) FILTER (WHERE started_at >= CAST(strptime(dt, '%Y%m') AS DATE) + INTERVAL 1 MONTH) AS n_late
FROM committed GROUP BY dt"""

HOT_KEY_SKEW_REPORT_SQL = (
    "WITH" + SNAPSHOT_CTES_SQL.format(w="9223372036854775807") + """,
pairs AS (SELECT dt, account_id, count(*) AS n_rows FROM snapshot GROUP BY dt, account_id),
shares AS (SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY dt) AS share FROM pairs)
SELECT dt, account_id, n_rows, share FROM shares WHERE share >= 0.05"""
)

STAGE_PARQUET_COPY_SQL = SNAPSHOT_TRANSACTIONAL_SQL


def _events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, ACID_EVENTS), table(spark, tables_dir, TXN_STATES)


def snapshot_transactional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed rows of ``ops.shipments``; ``dt`` stays the stored string."""
    events, txns = _events(spark, tables_dir)
    return snap.snapshot(events, txns)


def snapshot_as_of_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as it stood at the transaction halfway through the id range."""
    (w,) = watermarks(spark, tables_dir, (0.5,))
    events, txns = _events(spark, tables_dir)
    return snap.snapshot(events, txns, watermark=w)


def net_changes_between_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed keyed by shipment between the transactions at one and two thirds of the id range."""
    w1, w2 = watermarks(spark, tables_dir, (0.333, 0.667))
    events, txns = _events(spark, tables_dir)
    return snap.net_changes(events, txns, w1, w2)


def incremental_snapshot_between_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row changes written between the transactions at one half and three quarters of all ids, by identity."""
    events, txns = _events(spark, tables_dir)
    return snap.changes_from_events(events, txns, value_at_share(txns, "txn_id", 1, 2), value_at_share(txns, "txn_id", 3, 4))


def compact_row_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event log without events that no longer matter beside the full one; read it back."""
    target = job_target(spark, "compact_row_events", ACID_EVENTS)
    write_version(snap.compact_events(*_events(spark, tables_dir)), target)
    return read_target(spark, target)


def shipment_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committed version of each shipment with the transactions that opened and closed it."""
    events, txns = _events(spark, tables_dir)
    return snap.version_history(events, txns)


def transaction_state_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per transaction state ('unknown' when absent) and operation."""
    events, txns = _events(spark, tables_dir)
    states = txns.select(F.col("txn_id").alias("current_transaction"), "state")
    return (
        events.dropDuplicates()
        .join(states, "current_transaction", "left")
        .groupBy(F.coalesce("state", F.lit("unknown")).alias("state"), "operation")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def orphan_event_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events whose writing transaction has no transaction-table row."""
    events, txns = _events(spark, tables_dir)
    keys = ["original_transaction", "bucket", "row_id", "operation", "current_transaction"]
    known = txns.select(F.col("txn_id").alias("current_transaction"))
    return events.join(known, "current_transaction", "left_anti").select(*keys).dropDuplicates()


def repeated_event_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered two or more times, with their number of copies."""
    events = table(spark, tables_dir, ACID_EVENTS)
    keys = ["original_transaction", "bucket", "row_id", "operation", "current_transaction"]
    return (
        events.groupBy(*events.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select(*keys, "n_copies")
    )


def identity_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities with two or more distinct committed inserts, or a committed delete but no insert at all."""
    events, txns = _events(spark, tables_dir)
    ident = list(snap.IDENTITY)
    committed = snap.distinct_committed(events, txns)
    per_identity = committed.groupBy(*ident).agg(
        F.sum((F.col("operation") == snap.INSERT).cast("int")).alias("n_inserts"),
        F.max((F.col("operation") == snap.DELETE).cast("int")).alias("has_delete"),
    )
    any_insert = events.where(F.col("operation") == snap.INSERT).select(*ident).distinct()
    doubles = per_identity.where(F.col("n_inserts") >= 2).select(*ident, F.lit("double insert").alias("problem"))
    dangling = (
        per_identity.where(F.col("has_delete") == 1)
        .join(any_insert, ident, "left_anti")
        .select(*ident, F.lit("dangling delete").alias("problem"))
    )
    return doubles.unionByName(dangling)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month partition: committed events, and those written after the month had ended."""
    events, txns = _events(spark, tables_dir)
    committed = snap.distinct_committed(events.where(F.col("dt").isNotNull()), txns)
    started = txns.select(F.col("txn_id").alias("current_transaction"), "started_at")
    month_end = F.add_months(month_key_to_date("dt"), 1)
    late = F.col("started_at") >= month_end.cast("timestamp_ntz")
    return (
        committed.join(started, "current_transaction")
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count(F.when(late, 1)).alias("n_late"))
    )


def hot_key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(month, account) pairs holding at least 5% of that month's snapshot rows.

    Two-level aggregation: counts per (dt, account) first (partial aggregation
    absorbs a hot account before the shuffle), then a window over the few
    pairs of each month.
    """
    pairs = snapshot_transactional(spark, tables_dir).groupBy("dt", "account_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("dt"))
    return pairs.withColumn("share", share.cast("double")).where(F.col("share") >= 0.05)


def stage_parquet_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the snapshot as a flat Parquet copy, read it back, then remove the copy.

    The read-back rows are checkpointed into the shared checkpoint folder
    before the staging copy is removed, so the returned frame outlives it.
    """
    folder = job_folder(spark, "stage_parquet_copy")
    with staging_copy(snapshot_transactional(spark, tables_dir), folder) as (staged, _):
        kept = staged.checkpoint(eager=True)
    return kept
