"""Migration flows: schema runs carry on past failures, the entry point validates its arguments,
and a row-event stream resumes from its checkpoint without losing or repeating rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablehaul.jobs import migrations
from tablehaul.jobs.common import ACID_EVENTS, CATALOG, TXN_STATES, table
from tablehaul.operators.snapshot import snapshot
from tablehaul.plans import migrate as plan
from tablehaul.streaming import ingest


class _Sources(plan.TableSources):
    def __init__(self, frames):
        self.frames = frames

    def plain(self, db, name):
        if name in self.frames:
            return self.frames[name]
        return super().plain(db, name)


def _catalog(spark):
    rows = [
        (1, "sales", "bad_keys", "hive", "MANAGED_TABLE", False, ["dt"], []),
        (2, "sales", "daily", "hive", "MANAGED_TABLE", False, ["dt"], ["id"]),
        (3, "sales", "flat", "hive", "EXTERNAL_TABLE", False, [], []),
        (4, "sales", "scratch_view", "hive", "TEMPORARY_VIEW", False, [], []),
    ]
    return spark.createDataFrame(
        rows,
        "table_id long, db_name string, table_name string, source_system string, table_type string, "
        "is_transactional boolean, partition_cols array<string>, bucket_cols array<string>",
    )


def test_schema_run_records_failures_and_raises_at_the_end(spark, scratch, database):
    frames = {
        "bad_keys": spark.createDataFrame([(1, "2024-02-29")], "id int, dt string"),
        "daily": spark.createDataFrame([(1, "20240101"), (2, "20240102")], "id int, dt string"),
        "flat": spark.createDataFrame([(1,)], "id int"),
    }
    args = (spark, _catalog(spark), "sales", _Sources(frames), database, f"{scratch}/work")
    with pytest.raises(plan.MigrationFailed) as failure:
        plan.migrate_catalog_schema(*args)
    outcomes = {o.table_name: o for o in failure.value.outcomes}
    assert set(outcomes) == {"bad_keys", "daily", "flat"}
    assert outcomes["bad_keys"].status == "failed" and outcomes["bad_keys"].error
    assert (outcomes["daily"].status, outcomes["daily"].n_rows, outcomes["daily"].grain) == ("ok", 2, "DAY")
    assert not spark.catalog.tableExists(f"{database}.bad_keys")
    quiet = plan.migrate_catalog_schema(*args, raise_on_failure=False)
    assert [o.status for o in quiet] == ["failed", "ok", "ok"]
    assert not os.listdir(f"{scratch}/work") if os.path.exists(f"{scratch}/work") else True


def test_entry_point_validates_before_reading(spark, scratch):
    def must_not_read(*_):
        raise AssertionError("read attempted")

    common = dict(catalog=_catalog(spark), sources=_Sources({}), read_jdbc=must_not_read,
                  warehouse=f"{scratch}/wh", work_folder=f"{scratch}/work")
    with pytest.raises(ValueError):
        plan.migrate_entry(spark, "daily", "ORACLE", "sales", "ds", "daily", **common)
    with pytest.raises(ValueError):
        plan.migrate_entry(spark, "daily", "HIVE", "sales", "", "daily", **common)
    with pytest.raises(LookupError):
        plan.migrate_entry(spark, "daily", "hive", "sales", "ds", "missing", **common)


def test_registered_schema_run(spark, small):
    report = {r["table_name"]: r for r in migrations.migrate_catalog_schema(spark, small).collect()}
    assert report["shipments"]["status"] == "ok" and report["shipments"]["grain"] == "MONTH"
    assert report["shipments"]["cutoff"] == "2024-06-30"
    assert report["usage_daily"]["status"] == "failed" and report["usage_daily"]["error"]
    listed = table(spark, small, CATALOG).where("db_name = 'ops' AND table_type <> 'TEMPORARY_VIEW'").count()
    assert len(report) == listed


def test_row_event_stream_resumes_from_checkpoint(spark, small, scratch):
    events = table(spark, small, ACID_EVENTS)
    txns = table(spark, small, TXN_STATES)
    landing = f"{scratch}/landing"
    parts = events.withColumn("_part", F.pmod(F.xxhash64("row_id", "current_transaction"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/part={i}-data")

    def run(glob_filter):
        stream = (
            spark.readStream.schema(events.schema)
            .option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(landing if glob_filter else landing)
        )
        query = ingest.maintain_snapshot(
            stream, txns, f"{scratch}/store", f"{scratch}/snapshot", f"{scratch}/checkpoint"
        ).trigger(availableNow=True).start()
        query.awaitTermination()

    run(True)
    run(True)
    schema = ingest.snapshot_with_identity(events, txns).schema
    cols = snapshot(events, txns).columns
    got = sorted(tuple(r) for r in ingest.read_snapshot(spark, f"{scratch}/snapshot", schema, cols).collect())
    want = sorted(tuple(r) for r in snapshot(events, txns).collect())
    assert got == want
