"""Streaming jobs over a table folder: each source table is read as a file stream.

Each job runs its query with ``availableNow`` (drain what is there, then
stop), which is how a scheduled incremental run works; the checkpoint makes
the next run start where this one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablehaul.functions.keys import DAY
from tablehaul.jobs.common import ACID_EVENTS, LEDGER, TXN_STATES, USAGE_DAILY, job_database, job_folder, table
from tablehaul.jobs.keys import DAY_DATE_EXPR_SQL
from tablehaul.operators.partition_keys import convert_partition_key
from tablehaul.sinks import storage
from tablehaul.sinks.target import read_target
from tablehaul.sources.files import table_path
from tablehaul.streaming import ingest

STREAM_USAGE_INTO_PARTITIONS_SQL = (
    "SELECT * EXCLUDE (dt), " + DAY_DATE_EXPR_SQL + " AS dt FROM usage_daily WHERE "
    + DAY_DATE_EXPR_SQL + " IS NOT NULL"
)

SNAPSHOT_COLUMNS = [
    "shipment_id", "account_id", "status", "amount", "weight_kg", "origin", "destination", "remarks",
    "ctl_last_source_update", "dt",
]


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream over one table of the folder, a file or a folder of files, typed by the table's own schema.

    A batch takes all files that are new, since a merge rewrites its target once for each batch.
    """
    stream = spark.readStream.schema(table(spark, tables_dir, name).schema)
    path = table_path(tables_dir, name)
    if storage.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)  # a stream reads folders only


def _drain(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_row_events_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the shipments snapshot from the row-event stream; return it once the stream is drained."""
    folder = job_folder(spark, "stream_row_events_snapshot")
    txns = table(spark, tables_dir, TXN_STATES)
    writer = ingest.maintain_snapshot(
        table_stream(spark, tables_dir, ACID_EVENTS), txns,
        f"{folder}/events", f"{folder}/snapshot", f"{folder}/checkpoint",
    )
    _drain(writer)
    schema = ingest.snapshot_with_identity(table(spark, tables_dir, ACID_EVENTS), txns).schema
    return ingest.read_snapshot(spark, f"{folder}/snapshot", schema, SNAPSHOT_COLUMNS)


def stream_usage_into_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest readings into day partitions with a quarantine side output; return the loaded rows."""
    folder = job_folder(spark, "stream_usage_into_partitions")
    stream = table_stream(spark, tables_dir, USAGE_DAILY)
    writer = ingest.land_partitioned(
        stream, f"{folder}/loaded", f"{folder}/quarantine", f"{folder}/checkpoint", "dt", DAY
    )
    _drain(writer)
    loaded_schema = convert_partition_key(table(spark, tables_dir, USAGE_DAILY), "dt", DAY).schema
    return ingest.read_landed(spark, f"{folder}/loaded", loaded_schema)


def stream_ledger_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the ledger's change stream into a target by entry_id; return the target."""
    folder = job_folder(spark, "stream_ledger_changes_merge")
    target = f"{job_database(spark, folder)}.{LEDGER}"
    writer = ingest.merge_latest(
        table_stream(spark, tables_dir, LEDGER), target, f"{folder}/checkpoint", "entry_id", "row_version"
    )
    _drain(writer)
    return read_target(spark, target)
