"""Keeps a migrated view of totals up to date from a transactional table's events.

A view such as "shipments and their amount per account and month" need not be
computed anew after each transaction. One scan of the event log tells which rows
each of two snapshots holds, and one aggregation gives every group's totals at
both. Groups whose totals differ are the changes. They hold the new totals rather
than differences, so applying them twice does no harm, and a run that stopped
midway is simply repeated.

The target is partitioned by month. Only months with a changed group are
rewritten; the watermark is recorded last, as the start of the next run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.functions.keys import month_key_to_date
from tablehaul.operators.snapshot import snapshot, version_history
from tablehaul.sinks.target import read_target, refresh_partitions, target_properties, write_version

LANDED = "landed"
WATERMARK = "watermark"


@dataclass(frozen=True)
class TotalsView:
    """Row count and sum of ``amount`` per ``group_by`` and the table's partition key; nulls form groups like other values."""

    group_by: tuple[str, ...]
    amount: str
    count_as: str
    total_as: str
    partition_key: str = "dt"

    @property
    def keys(self) -> list[str]:
        return [*self.group_by, self.partition_key]

    def totals(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.count_as), F.sum(self.amount).alias(self.total_as))


def changed_totals(view: TotalsView, events: DataFrame, txn_states: DataFrame, after: int, until: int) -> DataFrame:
    """Groups whose totals at ``until`` are not those at ``after``: keys, change, and the later totals (NULL for 'delete')."""
    open_later = F.col("valid_to_txn").isNull()
    before = (F.col("valid_from_txn") <= after) & (open_later | (F.col("valid_to_txn") > after))

    def totals(held: Column) -> tuple[Column, Column]:
        return F.count_if(held), F.sum(F.when(held, F.col(view.amount)))

    (had, had_total), (has, has_total) = totals(before), totals(open_later)
    rows = version_history(events, txn_states, view.partition_key, until)
    both = rows.groupBy(*view.keys).agg(had.alias("_had"), had_total.alias("_had_total"), has.alias("_has"), has_total.alias("_has_total"))
    left = F.col("_has") > 0
    return both.where((F.col("_had") != F.col("_has")) | ~F.col("_had_total").eqNullSafe(F.col("_has_total"))).select(
        *view.keys,
        F.when(F.col("_had") == 0, "insert").when(left, "update").otherwise("delete").alias("change"),
        F.when(left, F.col("_has")).alias(view.count_as),
        F.when(left, F.col("_has_total")).alias(view.total_as),
    )


def load_totals(view: TotalsView, events: DataFrame, txn_states: DataFrame, watermark: int, target: str) -> None:
    """Write the view as of ``watermark`` to ``target``, by month."""
    rows = view.totals(snapshot(events, txn_states, watermark, view.partition_key))
    landed = rows.withColumn(LANDED, month_key_to_date(view.partition_key))
    write_version(landed, target, partition_by=LANDED, properties={WATERMARK: str(watermark)})


def refresh_totals(
    spark: SparkSession, view: TotalsView, events: DataFrame, txn_states: DataFrame, until: int, target: str, changes_target: str
) -> DataFrame:
    """Bring ``target`` from its recorded watermark to ``until``; returns the changes, which ``changes_target`` keeps."""
    after = int(target_properties(spark, target)[WATERMARK])
    write_version(changed_totals(view, events, txn_states, after, until), changes_target)
    changes = read_target(spark, changes_target)
    landed = changes.withColumn(LANDED, month_key_to_date(view.partition_key))
    months = [r[0] for r in landed.select(LANDED).distinct().collect()]
    live = read_target(spark, target)
    same_group = [live[k].eqNullSafe(changes[k]) for k in view.keys]
    rows = live.join(changes, same_group, "left_anti").unionByName(landed.where("change <> 'delete'").drop("change"))
    refresh_partitions(spark, target, rows, LANDED, months, properties={WATERMARK: str(until)})
    return changes
