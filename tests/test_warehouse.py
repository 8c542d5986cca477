"""Whole warehouses: views in any order, waves, restarts, late days and ranges. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablehaul.jobs import migrations
from tablehaul.jobs.common import LEDGER, table, value_at_share
from tablehaul.jobs.migrations import refresh_late_days
from tablehaul.operators.view_order import view_waves
from tablehaul.plans.views import migrate_views
from tablehaul.sinks.target import read_target, target_properties, write_version
from tablehaul.sources.jdbc import RangeSplit


def test_views_over_views_load_and_broken_ones_fail_alone(spark, database):
    views = {
        "top": "SELECT n FROM SHOP.Doubled WHERE n > 2",
        "doubled": "SELECT 2 * id AS n FROM shop.items",
        "lost": "SELECT * FROM shop.nowhere",
        "over_lost": "SELECT * FROM shop.lost",
        "hidden": None,
    }
    out = migrate_views(spark, "shop", {"items": "SELECT id FROM range(3)"}, views, database, raise_on_failure=False)
    assert {o.table_name: o.n_rows for o in out} == {"top": 1, "doubled": 3, "lost": None, "over_lost": None, "hidden": None}
    assert all(o.error for o in out if o.n_rows is None)
    assert [r["n"] for r in read_target(spark, f"{database}.top").collect()] == [4]
    assert not spark.catalog.databaseExists("shop")


def test_waves_follow_reads_and_name_what_blocks(spark):
    view = "VIRTUAL_VIEW"
    rows = [
        (1, "t", "MANAGED_TABLE", []), (2, "a", view, ["d.t", "d.t"]), (3, "b", view, ["d.a", "d.t"]), (4, "free", view, []),
        (5, "gone", view, ["d.nowhere"]), (6, "after_gone", view, ["d.gone", "d.x"]), (7, "x", view, ["d.y"]),
        (8, "y", view, ["d.x"]), (9, "after_x", view, ["d.x"]), (10, "temp", "TEMPORARY_VIEW", []),
    ]
    catalog = spark.createDataFrame(rows, "table_id long, table_name string, table_type string, depends_on array<string>")
    got = {r[0]: (r[1], r[2]) for r in view_waves(catalog.withColumn("db_name", F.lit("d"))).collect()}
    assert got == {
        1: (0, None), 2: (1, None), 3: (2, None), 4: (1, None), 5: (None, "missing"), 6: (None, "missing"),
        7: (None, "cycle"), 8: (None, "cycle"), 9: (None, "cycle"),
    }


def test_late_rows_rewrite_only_their_days_and_only_once(spark, database):
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame(
        [(1, 5, one), (2, 5, two), (3, 9, two), (3, 9, two), (4, 8, None), (5, None, one)], "id long, batch long, dt date"
    )
    write_version(rows.where("batch <= 5"), f"{database}.t", partition_by="dt", properties={"offset": "5"})
    got = {tuple(r) for r in refresh_late_days(spark, rows, f"{database}.t", "batch").collect()}
    assert got == {(two, 1, 3), (None, 0, 1)}
    assert sorted(r["id"] for r in read_target(spark, f"{database}.t").collect()) == [1, 2, 3, 3, 4]
    assert target_properties(spark, f"{database}.t") == {"offset": "9"}
    assert refresh_late_days(spark, rows, f"{database}.t", "batch").isEmpty()


def test_range_clauses_cover_every_row_once(spark):
    values = [None, -50, 0, 1, 9, 10, 11, 19, 20, 500]
    rows = spark.createDataFrame([(v,) for v in values], "k long")
    for split in (RangeSplit("k", 0, 20, 4), RangeSplit("k", 5, 6, 8), RangeSplit("k", 0, 0, 1)):
        found = [r["k"] for clause in split.predicates() for r in rows.where(clause).collect()]
        assert sorted(found, key=str) == sorted(values, key=str)


def test_value_at_share_is_exact(spark):
    values = sorted([3, 3, 7, 100, 10**12, 10**12 + 1, 5 * 10**12])
    rows = spark.createDataFrame([(v,) for v in values], "k long")
    for part, of in ((1, 2), (3, 4), (1, 7), (1, 1)):
        assert value_at_share(rows, "k", part, of, buckets=10) == values[-(-len(values) * part // of) - 1]


def test_relational_schema_loads_unchanged(spark, small):
    (row,) = migrations.migrate_jdbc_schema(spark, small).where("status = 'ok'").collect()
    assert (row["table_name"], row["n_rows"]) == ("ledger_entries", table(spark, small, LEDGER).count())
    assert {r["n_diff"] for r in migrations.ledger_type_roundtrip_check(spark, small).collect()} == {0}
