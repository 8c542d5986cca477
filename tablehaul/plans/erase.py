"""Erases given accounts from migrated tables and from an event log.

A deleted row can come back from a transactional table's log, since every
snapshot of an earlier transaction is computed from it. So the log loses the
accounts' inserts, and with them the deletes that ended nothing else.

Only partitions that lose rows are rewritten. A table without partitions gets a
new version. Versions that earlier loads left behind still hold the accounts;
``superseded_versions`` lists them for the deployment to drop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehaul.operators.snapshot import DELETE, INSERT, identity_columns
from tablehaul.sinks.target import read_target, refresh_partitions, upsert, write_version

ERASED = "_erased"
Marker = Callable[[DataFrame, DataFrame], DataFrame]


def mark_rows(rows: DataFrame, accounts: DataFrame, column: str = "account_id") -> DataFrame:
    """``rows`` with a flag on those of the given accounts (column ``account_id``); a null id belongs to none."""
    ids = accounts.select(F.col("account_id").alias("_id")).distinct()
    return rows.join(ids, F.col(column) == F.col("_id"), "left").withColumn(ERASED, F.col("_id").isNotNull()).drop("_id")


def mark_events(events: DataFrame, accounts: DataFrame, partition_key: str = "dt", landed: str | None = None) -> DataFrame:
    """Events with a flag on the accounts' inserts and on the deletes of identities that no other insert has.

    ``landed`` names a column computed from the partition key by which the log
    is stored; a filter on it then reaches the scan.
    """
    same = Window.partitionBy(*identity_columns(partition_key), *([landed] if landed else []))
    is_insert = F.col("operation") == INSERT
    of_account = F.col("_of_account")
    marked = mark_rows(events, accounts, "row.account_id").withColumnRenamed(ERASED, "_of_account")
    orphaned = F.max(is_insert & of_account).over(same) & ~F.max(is_insert & ~of_account).over(same)
    erased = (is_insert & of_account) | ((F.col("operation") == DELETE) & orphaned)
    return marked.withColumn(ERASED, erased).drop("_of_account")


@dataclass(frozen=True)
class Holder:
    """A target that holds accounts' rows: the column it is partitioned by, and the source's key to report by."""

    name: str
    target: str
    mark: Marker = mark_rows
    partition_by: str | None = None
    reported_key: str | None = None


def _losses(spark: SparkSession, holder: Holder, accounts: DataFrame) -> DataFrame:
    key = F.col(holder.reported_key) if holder.reported_key else F.lit(None).cast("string")
    part = F.col(holder.partition_by) if holder.partition_by else F.lit(None).cast("date")
    marked = holder.mark(read_target(spark, holder.target), accounts)
    counts = marked.groupBy(key.alias("dt"), part.alias("part")).agg(F.count(F.lit(1)).alias("n_before"), F.count_if(ERASED).alias("n_erased"))
    return counts.where("n_erased > 0").select(F.lit(holder.name).alias("table_name"), "dt", "n_before", "n_erased", "part")


def erase_accounts(spark: SparkSession, holders: Sequence[Holder], accounts: DataFrame, report_target: str) -> DataFrame:
    """Erase the accounts from every holder; returns (table_name, dt, n_before, n_erased) for each key that lost rows.

    The report is written to ``report_target`` before anything is erased. A
    second run with the same accounts erases nothing and reports no rows.
    """
    losses = _losses(spark, holders[0], accounts)
    for holder in holders[1:]:
        losses = losses.unionByName(_losses(spark, holder, accounts))
    write_version(losses, report_target)
    report = read_target(spark, report_target)
    lost: dict[str, list] = {}
    for name, part in report.select("table_name", "part").distinct().collect():
        lost.setdefault(name, []).append(part)
    for holder in holders:
        if holder.name not in lost:
            continue
        live = read_target(spark, holder.target)
        if holder.partition_by:
            kept = holder.mark(live, accounts).where(~F.col(ERASED)).select(*live.columns)
            refresh_partitions(spark, holder.target, kept, holder.partition_by, lost[holder.name])
        else:
            upsert(spark, holder.target, live.limit(0), "account_id", accounts.where("account_id IS NOT NULL"))
    return report.drop("part")
