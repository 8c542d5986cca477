"""Row-event snapshots checked against a brute-force replay of the same events."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablehaul.operators.snapshot import net_changes, snapshot, version_history

ROW = StructType([StructField("shipment_id", LongType()), StructField("status", StringType())])
EVENTS = StructType(
    [
        StructField("operation", IntegerType()),
        StructField("original_transaction", LongType()),
        StructField("bucket", IntegerType()),
        StructField("row_id", LongType()),
        StructField("current_transaction", LongType()),
        StructField("row", ROW),
        StructField("dt", StringType()),
    ]
)
TXNS = "txn_id long, state string"

# Made-up events: inserts, an update (delete + insert), a delete, an aborted
# delete, a repeated delivery, a null partition and an unknown transaction.
EVENT_ROWS = [
    (0, 1, 0, 1, 1, (101, "CREATED"), "202401"),
    (0, 1, 0, 2, 1, (102, "CREATED"), "202401"),
    (0, 1, 0, 3, 1, (103, "CREATED"), None),
    (0, 1, 0, 3, 1, (103, "CREATED"), None),
    (2, 1, 0, 1, 2, None, "202401"),
    (0, 2, 0, 1, 2, (101, "SHIPPED"), "202401"),
    (2, 1, 0, 2, 3, None, "202401"),
    (2, 1, 0, 3, 4, None, None),
    (0, 5, 0, 1, 5, (105, "CREATED"), "202402"),
    (2, 1, 0, 2, 9, None, "202402"),
]
TXN_ROWS = [(1, "c"), (2, "c"), (3, "c"), (4, "a"), (5, "o")]


def _replay(events, committed, watermark=None):
    events = set(events)
    live = {}
    ok = [e for e in events if e[4] in committed and (watermark is None or e[4] <= watermark)]
    deleted = {(e[1], e[2], e[3], e[6]) for e in ok if e[0] == 2}
    for e in ok:
        if e[0] == 0 and (e[1], e[2], e[3], e[6]) not in deleted:
            live[e[5][0]] = (e[5][0], e[5][1], e[6])
    return sorted(live.values())


def test_snapshot_matches_replay(spark):
    events = spark.createDataFrame(EVENT_ROWS, EVENTS)
    txns = spark.createDataFrame(TXN_ROWS, TXNS)
    committed = {t for t, s in TXN_ROWS if s == "c"}
    got = sorted(tuple(r) for r in snapshot(events, txns).collect())
    assert got == _replay(EVENT_ROWS, committed)
    assert got == [(101, "SHIPPED", "202401"), (103, "CREATED", None)]
    at1 = sorted(tuple(r) for r in snapshot(events, txns, watermark=1).collect())
    assert at1 == _replay(EVENT_ROWS, committed, 1)


def test_change_feed_and_history(spark):
    events = spark.createDataFrame(EVENT_ROWS, EVENTS)
    txns = spark.createDataFrame(TXN_ROWS, TXNS)
    feed = {r["shipment_id"]: r["change"] for r in net_changes(events, txns, 1, 3).collect()}
    assert feed == {101: "update", 102: "delete"}
    hist = {(r["shipment_id"], r["valid_from_txn"]): r["valid_to_txn"] for r in version_history(events, txns).collect()}
    assert hist == {(101, 1): 2, (102, 1): 3, (103, 1): None, (101, 2): None}


def test_plan_shuffles_events_once_by_identity(spark, capsys):
    events = spark.createDataFrame(EVENT_ROWS, EVENTS)
    txns = spark.createDataFrame(TXN_ROWS, TXNS)
    snapshot(events, txns).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(original_transaction") == 1
