"""Registered jobs compared with their reference SQL, run in DuckDB over the same tables.

Runs on the smallest scale and, when present, on the folder of odd rows
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from tablehaul.jobs import control, events, keys, migrations, runs, upkeep
from tablehaul.streaming import jobs as streams

CASES = [
    (events.snapshot_transactional, events.SNAPSHOT_TRANSACTIONAL_SQL),
    (events.snapshot_as_of_transaction, events.SNAPSHOT_AS_OF_TRANSACTION_SQL),
    (events.net_changes_between_transactions, events.NET_CHANGES_BETWEEN_TRANSACTIONS_SQL),
    (events.incremental_snapshot_between_watermarks, events.INCREMENTAL_SNAPSHOT_SQL),
    (events.compact_row_events, events.COMPACT_ROW_EVENTS_SQL),
    (events.shipment_version_history, events.SHIPMENT_VERSION_HISTORY_SQL),
    (events.transaction_state_impact, events.TRANSACTION_STATE_IMPACT_SQL),
    (events.orphan_event_check, events.ORPHAN_EVENT_CHECK_SQL),
    (events.repeated_event_check, events.REPEATED_EVENT_CHECK_SQL),
    (events.identity_conflict_check, events.IDENTITY_CONFLICT_CHECK_SQL),
    (events.late_row_report, events.LATE_ROW_REPORT_SQL),
    (events.hot_key_skew_report, events.HOT_KEY_SKEW_REPORT_SQL),
    (events.stage_parquet_copy, events.STAGE_PARQUET_COPY_SQL),
    (keys.day_key_to_date, keys.DAY_KEY_TO_DATE_SQL),
    (keys.month_key_to_date, keys.MONTH_KEY_TO_DATE_SQL),
    (keys.year_key_to_date, keys.YEAR_KEY_TO_DATE_SQL),
    (keys.detect_key_grain, keys.DETECT_KEY_GRAIN_SQL),
    (keys.partition_key_profile, keys.PARTITION_KEY_PROFILE_SQL),
    (keys.probe_partition_key, keys.PROBE_PARTITION_KEY_SQL),
    (control.match_control_rows, control.MATCH_CONTROL_ROWS_SQL),
    (control.resolve_offsets, control.RESOLVE_OFFSETS_SQL),
    (control.control_offset_plan, control.CONTROL_OFFSET_PLAN_SQL),
    (control.control_match_like_mode, control.CONTROL_MATCH_LIKE_MODE_SQL),
    (control.table_layout_resolution, control.TABLE_LAYOUT_RESOLUTION_SQL),
    (control.migration_plan, control.MIGRATION_PLAN_SQL),
    (control.plan_view_waves, control.PLAN_VIEW_WAVES_SQL),
    (control.scan_jdbc_query, control.SCAN_JDBC_QUERY_SQL),
    (control.scan_control_table, control.SCAN_CONTROL_TABLE_SQL),
    (control.filter_cutoff, control.FILTER_CUTOFF_SQL),
    (control.audit_column_profile, control.AUDIT_COLUMN_PROFILE_SQL),
    (control.schema_change_check, control.SCHEMA_CHANGE_CHECK_SQL),
    (control.load_schema_evolution, control.LOAD_SCHEMA_EVOLUTION_SQL),
    (runs.run_history_summary, runs.RUN_HISTORY_SUMMARY_SQL),
    (runs.failure_error_summary, runs.FAILURE_ERROR_SUMMARY_SQL),
    (runs.stopped_run_detection, runs.STOPPED_RUN_DETECTION_SQL),
    (runs.restart_schema_migration, runs.RESTART_SCHEMA_MIGRATION_SQL),
    (runs.estimate_migration_duration, runs.ESTIMATE_MIGRATION_DURATION_SQL),
    (migrations.migrate_transactional_table, migrations.MIGRATE_TRANSACTIONAL_TABLE_SQL),
    (migrations.migrate_table_entry, migrations.MIGRATE_TABLE_ENTRY_SQL),
    (migrations.partition_row_totals, migrations.PARTITION_ROW_TOTALS_SQL),
    (migrations.reconcile_migration, migrations.RECONCILE_MIGRATION_SQL),
    (migrations.load_time_partitioned, migrations.LOAD_TIME_PARTITIONED_SQL),
    (migrations.replace_partition_column, migrations.REPLACE_PARTITION_COLUMN_SQL),
    (migrations.migrate_catalog_table, migrations.MIGRATE_CATALOG_TABLE_SQL),
    (migrations.usage_daily_partition_totals, migrations.USAGE_DAILY_PARTITION_TOTALS_SQL),
    (migrations.refresh_late_partitions, migrations.REFRESH_LATE_PARTITIONS_SQL),
    (migrations.scan_catalog_table, migrations.SCAN_CATALOG_TABLE_SQL),
    (migrations.dedupe_plain_table, migrations.DEDUPE_PLAIN_TABLE_SQL),
    (migrations.quarantine_bad_partition_keys, keys.QUARANTINE_BAD_PARTITION_KEYS_SQL),
    (migrations.migrate_jdbc_table, migrations.MIGRATE_JDBC_TABLE_SQL),
    (migrations.scan_jdbc_table, migrations.SCAN_JDBC_TABLE_SQL),
    (migrations.jdbc_read_bounds, migrations.JDBC_READ_BOUNDS_SQL),
    (migrations.load_wide_decimal, migrations.LOAD_WIDE_DECIMAL_SQL),
    (migrations.merge_ledger_changes, migrations.MERGE_LEDGER_CHANGES_SQL),
    (migrations.merge_snapshot_into_target, migrations.MERGE_SNAPSHOT_INTO_TARGET_SQL),
    (upkeep.plan_cutover_groups, upkeep.PLAN_CUTOVER_GROUPS_SQL),
    (upkeep.find_join_columns, upkeep.FIND_JOIN_COLUMNS_SQL),
    (upkeep.refresh_view_from_changes, upkeep.REFRESH_VIEW_FROM_CHANGES_SQL),
    (upkeep.erase_accounts_everywhere, upkeep.ERASE_ACCOUNTS_EVERYWHERE_SQL),
    (streams.stream_row_events_snapshot, events.SNAPSHOT_TRANSACTIONAL_SQL),
    (streams.stream_ledger_changes_merge, migrations.MIGRATE_JDBC_TABLE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.fixture(scope="module")
def duck_views():
    cache = {}

    def connect(folder):
        if folder not in cache:
            con = duckdb.connect()
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
            cache[folder] = con
        return cache[folder]

    return connect


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, duck_views, job, sql):
    for folder in _folders(data_root):
        df = job(spark, folder)
        got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        res = duck_views(folder).execute(sql)
        want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
        assert df.columns == [c[0] for c in res.description], folder
        assert got == want, folder
