"""Snapshots of a transactional table kept as row events.

A transactional (ACID) table is stored as row events: ``operation`` 0 inserts
a row, 2 deletes one; ``row`` holds the inserted values and is NULL on
deletes. A row's identity is ``(original_transaction, bucket, row_id)`` plus
its partition key, and an update is a delete of the old identity plus an
insert of a new one. ``current_transaction`` is the writing transaction.

The committed state is: events of committed transactions, repeated deliveries
counted once, keeping the inserts whose identity has no delete.

Plan shape: one semi-join against the committed transaction ids (adaptive
execution broadcasts that side when its measured size allows, otherwise it
shuffles and splits skewed transactions), then a single shuffle by identity.
The delete flag is a window aggregate over the identity, and the final
de-duplication reuses the identity partitioning, so no second shuffle runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tablehaul.functions.kinds import holds_map

INSERT = 0
DELETE = 2
IDENTITY = ("original_transaction", "bucket", "row_id")
COMMITTED = "c"
ABORTED = "a"
OPEN = "o"


def committed_transactions(txn_states: DataFrame, watermark: int | None = None) -> DataFrame:
    """Ids of committed transactions, optionally only those at or below a watermark."""
    txns = txn_states.where(F.col("state") == COMMITTED)
    if watermark is not None:
        txns = txns.where(F.col("txn_id") <= F.lit(watermark))
    return txns.select(F.col("txn_id").alias("current_transaction"))


def committed_events(
    events: DataFrame, txn_states: DataFrame, watermark: int | None = None
) -> DataFrame:
    """Events written by committed transactions (repeats still present)."""
    if watermark is not None:
        events = events.where(F.col("current_transaction") <= F.lit(watermark))
    return events.join(committed_transactions(txn_states, watermark), "current_transaction", "left_semi")


def identity_columns(partition_key: str | None = "dt") -> list[str]:
    return list(IDENTITY) + ([partition_key] if partition_key else [])


def comparable(value: Column, kind: DataType) -> Column:
    """The value with every map in it replaced by its sorted entries."""
    if not holds_map(kind):
        return value
    if isinstance(kind, MapType):
        entry = StructType([StructField("key", kind.keyType), StructField("value", kind.valueType)])
        return F.array_sort(F.transform(F.map_entries(value), lambda e: comparable(e, entry)))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: comparable(x, kind.elementType))
    fields = [comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The rows without exact repeats, maps compared by their content."""
    maps = [f for f in rows.schema.fields if holds_map(f.dataType)]
    if not maps:
        return rows.dropDuplicates()
    # Spark cannot compare maps, so rows are told apart by their maps' sorted entries.
    same = {f"_same_{f.name}": comparable(F.col(f.name), f.dataType) for f in maps}
    plain = [f.name for f in rows.schema.fields if f not in maps]
    return rows.withColumns(same).dropDuplicates([*plain, *same]).drop(*same)


def live_inserts(events: DataFrame, partition_key: str | None = "dt") -> DataFrame:
    """Distinct insert events whose identity has no delete among ``events``."""
    ident = identity_columns(partition_key)
    has_delete = F.max((F.col("operation") == DELETE).cast("int")).over(Window.partitionBy(*ident))
    inserts = (
        events.withColumn("_deleted", has_delete)
        .where((F.col("operation") == INSERT) & (F.col("_deleted") == 0))
        .drop("_deleted")
    )
    return distinct_rows(inserts)


def flatten_rows(inserts: DataFrame, partition_key: str | None = "dt") -> DataFrame:
    """The ``row`` struct's fields in declared order, then the partition key."""
    return inserts.select("row.*", *([partition_key] if partition_key else []))


def snapshot(
    events: DataFrame,
    txn_states: DataFrame,
    watermark: int | None = None,
    partition_key: str | None = "dt",
) -> DataFrame:
    """Committed rows of the table, as of ``watermark`` when given."""
    committed = committed_events(events, txn_states, watermark)
    return flatten_rows(live_inserts(committed, partition_key), partition_key)


def distinct_committed(events: DataFrame, txn_states: DataFrame) -> DataFrame:
    """Committed events with repeated deliveries collapsed."""
    return committed_events(events, txn_states).dropDuplicates()


def version_history(
    events: DataFrame, txn_states: DataFrame, partition_key: str = "dt", watermark: int | None = None
) -> DataFrame:
    """Every committed insert, up to ``watermark`` when given, with its validity interval in transaction ids.

    ``valid_to_txn`` is the transaction of the committed delete of the same
    identity (the earliest one, if repeated), NULL while the row is current.
    Computed with one window over the identity.
    """
    ident = identity_columns(partition_key)
    deleted_by = F.min(
        F.when(F.col("operation") == DELETE, F.col("current_transaction"))
    ).over(Window.partitionBy(*ident))
    inserts = (
        committed_events(events, txn_states, watermark)
        .withColumn("valid_to_txn", deleted_by)
        .where(F.col("operation") == INSERT)
    )
    return distinct_rows(inserts).select(
        "row.*",
        partition_key,
        F.col("current_transaction").alias("valid_from_txn"),
        "valid_to_txn",
    )


def net_changes(
    events: DataFrame,
    txn_states: DataFrame,
    after: int,
    until: int,
    key: str = "shipment_id",
    partition_key: str = "dt",
) -> DataFrame:
    """Change feed, by ``key``, between the snapshots at transactions ``after`` and ``until``.

    A key whose rows are the same at both, order aside and repeats counted, has
    no output. Otherwise its later rows appear as 'insert' (it had none before)
    or 'update', or its earlier rows as 'delete' (it has none left). NULL is a
    key like any other.

    The events are scanned once: a row's first and last transaction tell which
    of the snapshots hold it. Rows are then counted and compared in one shuffle
    by ``key``.
    """
    rows = version_history(events, txn_states, partition_key, until)
    cols = [c for c in rows.columns if c not in ("valid_from_txn", "valid_to_txn")]
    open_later = F.col("valid_to_txn").isNull()
    before = (F.col("valid_from_txn") <= after) & (open_later | (F.col("valid_to_txn") > after))
    counted = (
        rows.withColumns({"_before": before.cast("int"), "_now": open_later.cast("int")})
        .where("_before + _now > 0")
        .repartition(key)
        .groupBy(*cols)
        .agg(F.sum("_before").alias("_before"), F.sum("_now").alias("_now"))
    )
    same_key = Window.partitionBy(key)
    had, has = F.sum("_before").over(same_key), F.sum("_now").over(same_key)
    differs = F.max(F.col("_before") != F.col("_now")).over(same_key)
    change = F.when(had == 0, "insert").when(has == 0, "delete").otherwise("update")
    copies = F.when(F.col("change") == "delete", F.col("_before")).otherwise(F.col("_now"))
    return (
        counted.withColumns({"change": change, "_differs": differs})
        .where("_differs")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*cols, "change")
    )


def changes_from_events(
    events: DataFrame, txn_states: DataFrame, after: int, until: int, partition_key: str = "dt"
) -> DataFrame:
    """Row changes, by identity, read from the events after one transaction and up to another alone.

    'insert' rows carry the row's fields; 'delete' rows name an identity that
    was there before. What was inserted and deleted in between does not appear.
    Applying the changes to the snapshot at ``after`` gives the one at ``until``.
    """
    ident = identity_columns(partition_key)
    between = committed_events(events.where(F.col("current_transaction") > after), txn_states, until)
    is_insert = F.col("operation") == INSERT
    same_identity = Window.partitionBy(*ident)
    lone = F.min("operation").over(same_identity) == F.max("operation").over(same_identity)
    changed = between.withColumn("_lone", lone).where("_lone").select(
        F.when(is_insert, "insert").otherwise("delete").alias("change"),
        *ident,
        F.when(is_insert, F.col("row")).alias("row"),
        F.when(is_insert, F.col("current_transaction")).alias("_by"),
    )
    return distinct_rows(changed).select("change", *IDENTITY, "row.*", *ident[len(IDENTITY):])


def compact_events(events: DataFrame, txn_states: DataFrame, partition_key: str = "dt") -> DataFrame:
    """The events that can still affect the table's rows, each once.

    Dropped are events of aborted transactions, committed inserts that a
    committed delete has ended, and those deletes themselves unless an insert
    of the same identity is still open. A transaction without a known state
    counts as open. One join with the transactions, one shuffle by identity.
    """
    states = txn_states.select(F.col("txn_id").alias("current_transaction"), F.col("state").alias("_state"))
    known = events.join(states, "current_transaction", "left").where(~F.col("_state").eqNullSafe(ABORTED))
    committed = F.col("_state").eqNullSafe(COMMITTED)
    is_insert, is_delete = F.col("operation") == INSERT, F.col("operation") == DELETE
    same_identity = Window.partitionBy(*identity_columns(partition_key))
    marked = known.withColumns(
        {
            "_committed": committed,
            "_ended": F.max(committed & is_delete).over(same_identity),
            "_open_insert": F.max(~committed & is_insert).over(same_identity),
        }
    )
    needless = F.col("_committed") & ((is_insert & F.col("_ended")) | (is_delete & ~F.col("_open_insert")))
    return distinct_rows(marked.where(~needless).select(*events.columns))
