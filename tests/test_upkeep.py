"""What must hold after erasing accounts, refreshing a view of totals, grouping tables and comparing columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablehaul.jobs import upkeep
from tablehaul.jobs.common import table
from tablehaul.operators.cutover import cutover_groups
from tablehaul.operators.shared_values import LONGEST_PLAIN, columns_with_shared_values
from tablehaul.operators.snapshot import snapshot
from tablehaul.plans.erase import erase_accounts, mark_events
from tablehaul.plans.totals_view import LANDED, load_totals, refresh_totals
from tablehaul.sinks.target import read_target, target_properties

CATALOG = "table_id long, db_name string, table_name string, table_type string, depends_on array<string>, est_rows long"
EVENT = "operation int, original_transaction long, bucket int, row_id long, current_transaction long, row struct<account_id: long>, dt string"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_erased_accounts_stay_gone_at_every_watermark(spark, small, database):
    holders = upkeep.load_account_holders(spark, small, database)
    log, txns = table(spark, small, "acid_events"), table(spark, small, "txn_states")
    usual = log.where("operation = 0 and dt >= '202301'").groupBy("row.account_id").count().orderBy("count", "account_id").limit(3)
    accounts = spark.createDataFrame(usual.select("account_id").collect(), "account_id long")
    files = {h.name: {r[0] for r in read_target(spark, h.target).select(F.input_file_name()).distinct().collect()} for h in holders[:2]}

    report = erase_accounts(spark, holders, accounts, f"{database}.first").collect()
    assert sum(r["n_erased"] for r in report) > 0
    kept = read_target(spark, holders[0].target).drop("landed")
    halfway = txns.selectExpr("cast(percentile_disc(0.5) within group (order by txn_id) as bigint)").first()[0]
    for watermark in (None, halfway):
        before = snapshot(log, txns, watermark).join(accounts, "account_id", "left_anti")
        assert _rows(snapshot(kept, txns, watermark).select(before.columns)) == _rows(before)
    for holder in holders[:2]:
        losing = {r["dt"] for r in report if r["table_name"] == holder.name}
        live = read_target(spark, holder.target).select("dt", "landed", F.input_file_name().alias("file"))
        touched = {r[0] for r in live.where(F.col("dt").isin(list(losing))).select("landed").distinct().collect()}
        untouched = {r["file"] for r in live.select("landed", "file").distinct().collect() if r["landed"] not in touched and r["landed"]}
        assert untouched <= files[holder.name]
    assert erase_accounts(spark, holders, accounts, f"{database}.second").count() == 0


def test_a_delete_stays_while_another_insert_has_its_identity(spark):
    events = spark.createDataFrame(
        [
            (0, 1, 0, 1, 1, (7,), None), (2, 1, 0, 1, 2, None, None),  # all of the erased account
            (0, 1, 0, 2, 1, (7,), "202401"), (0, 1, 0, 2, 1, (8,), "202401"), (2, 1, 0, 2, 2, None, "202401"),
            (2, 9, 0, 9, 3, None, "202401"), (0, 1, 0, 3, 1, (None,), "202401"), (0, 1, 0, 4, 1, None, "202401"),
        ],
        EVENT,
    )
    marked = mark_events(events, spark.createDataFrame([(7,), (None,)], "account_id long"))
    assert {(r["operation"], r["row_id"], r["row"] and r["row"]["account_id"]) for r in marked.where("_erased").collect()} == {
        (0, 1, 7), (2, 1, None), (0, 2, 7)
    }


def test_view_with_its_changes_is_the_view_at_the_later_watermark(spark, small, database):
    events, txns = table(spark, small, "acid_events"), table(spark, small, "txn_states")
    earlier, later = map(int, txns.selectExpr("percentile_disc(0.4) within group (order by txn_id)", "max(txn_id)").first())
    view, target = upkeep.ACCOUNT_MONTHS, f"{database}.totals"
    load_totals(view, events, txns, earlier, target)
    changes = refresh_totals(spark, view, events, txns, later, target, f"{database}.changes")
    assert {r[0] for r in changes.select("change").distinct().collect()} >= {"insert", "update"}
    assert _rows(read_target(spark, target).drop(LANDED)) == _rows(view.totals(snapshot(events, txns, later)))
    assert target_properties(spark, target)["watermark"] == str(later)
    assert refresh_totals(spark, view, events, txns, later, target, f"{database}.changes").count() == 0


def test_groups_follow_views_over_any_number_of_steps(spark):
    rows = [
        (9, "a", "t", "MANAGED_TABLE", [], 5), (8, "a", "v1", "VIRTUAL_VIEW", ["a.t", None, "a.gone"], None),
        (3, "b", "v2", "VIRTUAL_VIEW", ["a.v1", "b.twice"], None), (5, "b", "twice", "BASE TABLE", [], 7),
        (4, "b", "twice", "MANAGED_TABLE", [], None), (1, "a", "T", None, None, None), (2, "a", "hidden", "VIEW", ["a.t", "a.T"], 1),
        (6, "a", "lone", "VIRTUAL_VIEW", None, None), (7, "a", "same", "MANAGED_TABLE", ["a.T"], 0),
    ]
    got = {tuple(r) for r in cutover_groups(spark.createDataFrame(rows, CATALOG)).collect()}
    assert got == {(i, 3, 5, 12) for i in (3, 4, 5, 8, 9)} | {(1, 1, 1, None), (6, 6, 1, None), (7, 7, 1, 0)}
    assert cutover_groups(spark.createDataFrame([], CATALOG)).count() == 0


def test_columns_share_exact_values_of_one_type(spark):
    long_text = "x" * LONGEST_PLAIN
    left = spark.createDataFrame([(1, "", long_text + "a"), (1, "b", long_text), (2, None, None)], "id long, `a.b` string, note string")
    right = spark.createDataFrame([("1", 2, long_text + "a"), ("", 3, long_text + "b"), ("", None, "B")], "id string, ref long, note string")
    got = {tuple(r) for r in columns_with_shared_values({"l": left, "r": right, "none": left.selectExpr("1.5 as d")}).collect()}
    assert got == {
        ("l", "id", "r", "ref", 2, 1, True), ("r", "ref", "l", "id", 2, 1, False),
        ("l", "a.b", "r", "id", 2, 1, False), ("r", "id", "l", "a.b", 2, 1, True),
        ("l", "note", "r", "note", 2, 1, True), ("r", "note", "l", "note", 3, 1, True),
    }
    assert columns_with_shared_values({"l": left.limit(0), "r": right.limit(0)}).count() == 0
