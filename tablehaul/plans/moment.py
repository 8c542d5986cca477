"""Several transactional tables migrated as they stood at one moment.

Transactions that span the tables may go on committing during the run. The
moment lies in the past and is chosen before any table is read; the transactions that
had committed by then are written down once, and every table's snapshot counts
just these. So no target shows a transaction that another one lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehaul.operators.snapshot import snapshot
from tablehaul.plans.migrate import OK, Outcome, run_each
from tablehaul.sinks.target import read_target, staging_copy, table_in, write_version


def counted_at(txn_states: DataFrame, moment: dt.datetime) -> DataFrame:
    """Transactions that had committed by ``moment``; those without an end time had not."""
    ended = F.col("ended_at") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return txn_states.where((F.col("state") == "c") & ended).select("txn_id", "state")


def migrate_at_one_moment(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    txn_states: DataFrame,
    moment: dt.datetime,
    database: str,
    work_folder: str,
    *,
    partition_key: str | None = "dt",
    raise_on_failure: bool = True,
) -> list[Outcome]:
    """Write a target for each table of row events, all holding the rows committed by ``moment``."""
    with staging_copy(counted_at(txn_states, moment), work_folder) as (counted, _):

        def one(name: str) -> Outcome:
            load = write_version(snapshot(tables[name], counted, partition_key=partition_key), table_in(database, name))
            return Outcome(name, OK, load.n_rows, cutoff=str(moment), load=load)

        return run_each(sorted(tables), one, raise_on_failure=raise_on_failure)


def total_report(spark: SparkSession, outcomes: list[Outcome], moment: dt.datetime, amount: str) -> DataFrame:
    """One row per loaded target: its rows, the total of one column, and the moment it shows."""
    totals = [
        read_target(spark, o.load.target).agg(F.sum(amount).cast("decimal(28,2)").alias("total_amount"))
        .select(F.lit(o.table_name).alias("table_name"), F.lit(o.n_rows).cast("long").alias("n_rows"), "total_amount")
        for o in outcomes if o.load
    ]
    rows = spark.createDataFrame([], "table_name string, n_rows long, total_amount decimal(28,2)")
    for each in totals:
        rows = rows.union(each)
    return rows.withColumn("as_of", F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))
