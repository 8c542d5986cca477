"""Streams into targets that already hold rows, and transactions that end late. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablehaul.jobs.events import snapshot_transactional
from tablehaul.operators.partition_keys import split_quarantine
from tablehaul.operators.snapshot import snapshot
from tablehaul.sinks.target import read_target
from tablehaul.streaming import ingest, jobs

EVENTS = (
    "operation int, original_transaction long, bucket int, row_id long, current_transaction long, "
    "row struct<shipment_id: long>, dt string"
)


def _run(spark, folder, schema, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = start(stream).trigger(availableNow=True).start()
    query.awaitTermination()


def _add(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_follows_late_commits_deletes_and_new_checkpoints(spark, scratch):
    inbox, ended = f"{scratch}/in", {1: "c", 2: "o", 3: "c", 4: "c"}
    everything = []

    def states():
        return spark.createDataFrame(list(ended.items()), "txn_id long, state string")

    def step(rows, checkpoint="one", folder=inbox):
        everything.extend(rows)
        _add(spark, folder, rows, EVENTS)
        schema = spark.createDataFrame([], EVENTS).schema
        _run(spark, folder, schema, lambda s: ingest.maintain_snapshot(
            s, states, f"{scratch}/store", f"{scratch}/snap", f"{scratch}/{checkpoint}"))
        events = spark.createDataFrame(everything, EVENTS)
        kept = ingest.read_snapshot(
            spark, f"{scratch}/snap", ingest.snapshot_with_identity(events, states()).schema, ["shipment_id", "dt"]
        )
        assert sorted(map(str, kept.collect())) == sorted(map(str, snapshot(events, states()).collect()))
        return {r["shipment_id"] for r in kept.collect()}

    insert = lambda txn, row, ship, dt: (0, txn, 0, row, txn, (ship,), dt)
    assert step([insert(1, 1, 10, "202401"), insert(2, 1, 20, "202401"), insert(1, 2, 11, "202402"), insert(1, 3, 12, None)]) == {10, 11, 12}
    ended[2] = "c"  # commits after its batch
    assert step([(2, 1, 0, 2, 3, None, "202402")]) == {10, 12, 20}  # and 202402 loses its last row
    assert step([insert(4, 1, 30, "202403")], "two", f"{scratch}/in2") == {10, 12, 20, 30}


def test_merge_and_landing_take_the_first_batches_of_a_new_checkpoint(spark, scratch, database):
    schema = "k long, version long, dt string"
    for turn, rows in enumerate([[(1, 1, "20240101"), (2, 1, "20240101")], [(1, 2, "20240101"), (3, 1, "bad")]]):
        inbox = f"{scratch}/in{turn}"
        _add(spark, inbox, rows, schema)
        kind = spark.createDataFrame([], schema).schema
        for _ in range(2):  # the second run finds nothing new
            _run(spark, inbox, kind, lambda s, t=turn: ingest.merge_latest(s, f"{database}.target", f"{scratch}/m{t}", "k", "version"))
            _run(spark, inbox, kind, lambda s, t=turn: ingest.land_partitioned(
                s, f"{scratch}/loaded", f"{scratch}/bad", f"{scratch}/l{t}"))
    assert sorted(tuple(r)[:2] for r in read_target(spark, f"{database}.target").collect()) == [(1, 2), (2, 1), (3, 1)]
    assert spark.read.parquet(f"{scratch}/loaded").count() == 3 and spark.read.parquet(f"{scratch}/bad").count() == 1


def _in_folders(spark, tables, scratch, *names):
    """The named tables as folders of three files each."""
    for name in names:
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_ledger_stream_takes_a_table_of_several_files(spark, small, scratch):
    merged = jobs.stream_ledger_changes_merge(spark, _in_folders(spark, small, scratch, "ledger_entries"))
    source = spark.read.parquet(f"{small}/ledger_entries.parquet")
    assert sorted(map(str, merged.collect())) == sorted(map(str, source.select(merged.columns).collect()))


def test_readings_and_events_streams_take_tables_of_several_files(spark, small, scratch):
    tables = _in_folders(spark, small, scratch, "usage_daily", "acid_events", "txn_states")
    readings, _ = split_quarantine(spark.read.parquet(f"{small}/usage_daily.parquet"), "dt", "DAY")
    for found, wanted in (
        (jobs.stream_usage_into_partitions(spark, tables), readings),
        (jobs.stream_row_events_snapshot(spark, tables), snapshot_transactional(spark, small)),
    ):
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.select(found.columns).collect())) != []


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_date_cutoff_is_midnight_in_every_session_zone(spark, zone):
    from tablehaul.operators.cutoff import filter_cutoff

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT explode(array('2024-06-29 23:59:59', '2024-06-30 00:00:00', '2024-06-30 00:00:01')) AS t")
        for kind in ("timestamp", "timestamp_ntz"):
            kept = filter_cutoff(times.select(F.col("t").cast(kind).alias("at"), "t"), "at", "2024-06-30")
            assert sorted(r["t"] for r in kept.collect()) == ["2024-06-29 23:59:59", "2024-06-30 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
