"""Structured Streaming ingestion into migration targets.

Every stream uses ``foreachBatch`` with writes that are idempotent per batch,
so the at-least-once replay of the last batch after a restart from the
checkpoint neither loses nor repeats rows. A batch is known by the stream's own
id and its number: a new checkpoint on an old target starts a new stream, whose
numbers begin again at 0 without meeting those of the old one.

* ``land_partitioned`` appends each batch under its own folder inside its day
  partition, replacing only that batch's folders on replay; late rows land in
  old day partitions without rewriting them;
* ``maintain_snapshot`` keeps the committed snapshot of a row-event stream,
  recomputing only the identities a batch touched and reading and rewriting
  only the partitions they live in;
* ``merge_latest`` upserts changed rows by key, keeping the highest version.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablehaul.operators.partition_keys import split_quarantine
from tablehaul.operators.snapshot import IDENTITY, snapshot
from tablehaul.sinks import storage
from tablehaul.sinks.target import (
    in_partitions,
    read_target,
    staging_copy,
    target_properties,
    write_version,
)

BATCH_COLUMN = "batch_id"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream when its checkpoint was made; it survives restarts."""
    return json.loads(storage.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def _write_batch_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for; rows of a partition meet in few tasks, large ones are split."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def land_partitioned(
    stream: DataFrame, loaded: str, quarantine: str, checkpoint: str, key: str = "dt", grain: str = "DAY"
):
    """Start a query that loads rows with a valid key by day and diverts the rest to quarantine."""

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_quarantine(batch, key, grain)
        name = F.lit(f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}")
        _write_batch_partitions(good.withColumn(BATCH_COLUMN, name), loaded, [key, BATCH_COLUMN])
        _write_batch_partitions(bad.withColumn(BATCH_COLUMN, name), quarantine, [BATCH_COLUMN])

    return stream.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows landed so far, typed by the loaded rows' schema (not by inferred folder names)."""
    with_batch = StructType(schema.fields + [StructField(BATCH_COLUMN, StringType())])
    return spark.read.schema(with_batch).parquet(path).select(*schema.names)


def _keys_renamed(df: DataFrame, key: str) -> DataFrame:
    """Identity columns under private names, so joins never confuse the two sides."""
    return df.select(*[F.col(c).alias(f"_k_{c}") for c in (*IDENTITY, key)])


def _identity_match(left: DataFrame, keys: DataFrame, key: str) -> Column:
    """Identity equality between ``left`` and a frame from ``_keys_renamed`` (NULL partitions match)."""
    cond = left[key].eqNullSafe(keys[f"_k_{key}"])
    for c in IDENTITY:
        cond = cond & (left[c] == keys[f"_k_{c}"])
    return cond


def maintain_snapshot(
    stream: DataFrame,
    txn_states: DataFrame | Callable[[], DataFrame],
    store: str,
    snapshot_path: str,
    checkpoint: str,
    key: str = "dt",
):
    """Start a query that keeps the committed snapshot of a row-event stream.

    Each batch is first stored by partition. The identities it touches are then
    recomputed from all their stored events, and so are those with events whose
    transaction had not ended, or was unknown, when last looked at; pass
    ``txn_states`` as a function to have it read anew for every batch. Only the
    partitions of these identities are read and rewritten: their current rows
    without the touched identities, plus the live rows. The rewrite goes
    through a staging copy because Spark cannot overwrite partitions of a
    dataset the same job reads. A partition left without rows gets one row
    without identity, which ``read_snapshot`` skips, since overwriting with
    nothing would leave the old rows.
    """
    waiting = f"{store.rstrip('/')}_waiting"

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states = txn_states() if callable(txn_states) else txn_states
        name = f"{stream_id(spark, checkpoint)}-{batch_id}"
        _write_batch_partitions(batch.withColumn(BATCH_COLUMN, F.lit(name)), store, [key, BATCH_COLUMN])
        touched = _keys_renamed(batch, key)
        last = storage.newest(spark, f"{waiting}/*/_SUCCESS")
        if last:
            touched = touched.unionByName(spark.read.schema(touched.schema).parquet(last.rsplit("/", 1)[0]))
        touched = touched.distinct()
        parts = [r[0] for r in touched.select(f"_k_{key}").distinct().collect()]
        if not parts:
            return
        stored = StructType([*batch.schema.fields, StructField(BATCH_COLUMN, StringType())])
        events = in_partitions(spark.read.schema(stored).parquet(store), key, parts).drop(BATCH_COLUMN)
        relevant = events.join(touched, _identity_match(events, touched, key), "left_semi")
        live = snapshot_with_identity(relevant, states, key)
        rows = live
        if storage.glob(spark, f"{snapshot_path}/{key}=*"):
            current = in_partitions(spark.read.schema(live.schema).parquet(snapshot_path), key, parts)
            rows = current.join(touched, _identity_match(current, touched, key), "left_anti").unionByName(live)
        empty = spark.createDataFrame([(p,) for p in parts], StructType([live.schema[key]]))
        marks = empty.select(*(F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in live.schema))
        with staging_copy(rows.where(F.col(IDENTITY[0]).isNotNull()).unionByName(marks), f"{snapshot_path.rstrip('/')}_staging") as (staged, _):
            _write_batch_partitions(staged, snapshot_path, [key])
        ended = states.where(F.lower("state").isin("c", "a")).select(F.col("txn_id").alias("current_transaction"))
        open_events = relevant.join(ended, "current_transaction", "left_anti")
        _keys_renamed(open_events, key).distinct().write.parquet(f"{waiting}/{storage.new_run_id()}")

    return stream.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)


def snapshot_with_identity(events: DataFrame, txn_states: DataFrame, key: str = "dt") -> DataFrame:
    """Snapshot rows that keep their identity columns (needed to replace them later)."""
    with_id = events.withColumn("_row", F.struct(F.col("row.*"), *[F.col(c) for c in IDENTITY]))
    snap = snapshot(with_id.drop("row").withColumnRenamed("_row", "row"), txn_states, partition_key=key)
    return snap


def read_snapshot(spark: SparkSession, snapshot_path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """The maintained snapshot, typed by its schema (partition values stay strings)."""
    if not storage.glob(spark, f"{snapshot_path}/*"):
        return spark.createDataFrame([], schema).select(*columns)
    rows = spark.read.schema(schema).parquet(snapshot_path).where(F.col(IDENTITY[0]).isNotNull())
    return rows.select(*columns)


def merge_latest(stream: DataFrame, target: str, checkpoint: str, key: str, version_column: str):
    """Start a query that upserts each batch into ``target``, keeping the highest version per key."""

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = f"batch_of_{stream_id(spark, checkpoint)}"
        latest_in_batch = _latest(batch, key, version_column)
        known = target_properties(spark, target)
        if batch_id <= int(known.get(stream, -1)):
            return
        rows = latest_in_batch
        if spark.catalog.tableExists(target):
            rows = _latest(read_target(spark, target).unionByName(latest_in_batch), key, version_column)
        top = batch.agg(F.max(version_column)).first()[0]
        offsets = [int(x) for x in (top, known.get("offset")) if x is not None]
        write_version(rows, target, properties=known | {stream: str(batch_id)} | ({"offset": str(max(offsets))} if offsets else {}))

    return stream.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)


def _latest(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """One row per key: the one with the highest version (one shuffle by key)."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(version_column).desc()))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
