"""Settings for each table, relational databases, one moment for several tables, and repairs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.plans import migrate as plan
from tablehaul.plans.moment import migrate_at_one_moment, total_report
from tablehaul.plans.repair import differing_partitions, repair_target
from tablehaul.sinks.target import current_version, read_target, stored_layout, write_version
from tablehaul.sources.jdbc import JdbcDatabase, RangeSplit, split_read

CATALOG = (
    "table_id long, db_name string, table_name string, source_system string, table_type string, "
    "is_transactional boolean, partition_cols array<string>, bucket_cols array<string>"
)
CONTROL = "mapping_name string, ctl_ref_offset_type string, ctl_ref_offset_id string, ctl_ref_offset_date string"
EVENTS = "operation int, original_transaction long, bucket int, row_id long, current_transaction long, row struct<amount: decimal(18,2)>, dt string"


class _Served(plan.TableSources):
    def __init__(self, rows: DataFrame):
        self.rows = rows

    def plain(self, db, name):
        return self.rows

    def ready_snapshot(self, db, name):
        return self.rows


@pytest.mark.parametrize("transactional", [True, False])
def test_entry_point_takes_settings_for_its_table(spark, scratch, database, transactional):
    rows = spark.createDataFrame(
        [(1, 5, "20240101", "x"), (2, 7, "2024-01-02", "x"), (3, 9, "20240103", "x"), (4, None, "20240103", "y")],
        "id long, UPDATED_IN long, day string, region string",
    )
    catalog = spark.createDataFrame([(1, "ops", "use", "hive", "MANAGED_TABLE", transactional, ["region", "day"], ["id"])], CATALOG)
    settings = {"use": plan.TableSettings("updated_in", grain="day", time_key="day", fmt="orc", options={"compression": "zlib"})}
    (done,) = plan.migrate_entry(
        spark, "daily", "HIVE", "ops", database, "use",
        catalog=catalog, sources=_Served(rows), read_jdbc=None, warehouse=scratch, work_folder=f"{scratch}/work",
        control=spark.createDataFrame([("x_daily_use", "id", "7", None)], CONTROL), settings=settings,
    )
    loaded = {r["id"]: r["day"] for r in read_target(spark, f"{database}.use").collect()}
    assert loaded == {1: dt.date(2024, 1, 1), 2: None} | ({} if transactional else {3: dt.date(2024, 1, 3), 4: dt.date(2024, 1, 3)})
    layout = stored_layout(spark, done.load.version)
    assert (layout["format"], layout["options"], layout["partition_by"]) == ("orc", {"compression": "zlib"}, "day")
    files = read_target(spark, f"{database}.use").inputFiles()
    assert files and all(f.endswith(".zlib.orc") for f in files)


class _InSpark(JdbcDatabase):
    """Runs what would go to the database in Spark, over tables of its catalog."""

    def rows_of(self, table, predicates=None):
        rows = [self.spark.sql(f"SELECT * FROM {table} WHERE {p}") for p in predicates or ["true"]]
        return reduce(DataFrame.unionAll, rows)


def test_relational_database_is_listed_and_read_in_even_ranges(spark, database):
    keys = [(k,) for k in range(900)] + [(10**9 * k,) for k in range(1, 100)] + [(None,)]
    spark.createDataFrame(keys, "id long").write.saveAsTable(f"{database}.skewed")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(f"{database}.small")
    spark.sql("CREATE DATABASE INFORMATION_SCHEMA")
    try:
        rows = [(database, "skewed", "BASE TABLE"), (database, "small", "BASE TABLE"), (database, "v", "VIEW"), ("other", "t", "BASE TABLE")]
        names = spark.createDataFrame(rows, "TABLE_SCHEMA string, TABLE_NAME string, TABLE_TYPE string")
        names.write.saveAsTable("INFORMATION_SCHEMA.TABLES")
        source = _InSpark(spark, "jdbc:unused", split_columns={"skewed": "id"}, num_ranges=10)
        assert source.base_tables(database) == ["skewed", "small"]
        ranges = source.read_table(database, "skewed").groupBy(F.spark_partition_id()).count().count()
        assert ranges >= 10
        made = f"{database}_copy"
        spark.sql(f"CREATE DATABASE {made}")
        done = plan.migrate_jdbc_database(spark, source, database, made)
        assert {o.table_name: o.n_rows for o in done} == {"skewed": 1000, "small": 1}
        spark.sql(f"DROP DATABASE {made} CASCADE")
    finally:
        spark.sql("DROP DATABASE INFORMATION_SCHEMA CASCADE")


def test_skewed_keys_fill_all_ranges_alike(spark, database):
    from tablehaul.sources.jdbc import even_cuts_query, range_clauses

    rows = spark.createDataFrame([(k,) for k in [*range(900), *range(10**9, 10**9 + 100)]], "id long")
    rows.createOrReplaceTempView("skewed_keys")
    cuts = sorted(r[0] for r in spark.sql(f"SELECT * FROM {even_cuts_query('skewed_keys', 'id', 10)}").collect())
    assert [rows.where(c).count() for c in range_clauses("id", cuts[1:])] == [100] * 10


def test_ranges_scan_a_relation_once(spark, scratch):
    spark.range(1000).write.parquet(f"{scratch}/r")
    split = split_read(spark.read.parquet(f"{scratch}/r"), RangeSplit("id", 250, 749, 8))
    plan_text = split._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("FileScan") == 1 and split.rdd.getNumPartitions() == 8
    assert sorted(r[0] for r in split.collect()) == list(range(1000))


def test_tables_show_the_same_moment(spark, scratch, database):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    states = spark.createDataFrame(
        [(1, "c", day(1)), (2, "c", day(9)), (3, "c", day(3)), (4, "a", day(2)), (5, "o", None)], "txn_id long, state string, ended_at timestamp_ntz"
    )

    def table(*txns):
        return spark.createDataFrame([(0, t, 0, k, t, (Decimal(1),), None) for k, t in enumerate(txns)], EVENTS)

    tables = {"a": table(1, 2, 3, 3), "b": table(2, 4, 5), "c": table(3, 9)}
    done = migrate_at_one_moment(spark, tables, states, day(5), database, f"{scratch}/work")
    report = {r["table_name"]: (r["n_rows"], r["total_amount"]) for r in total_report(spark, done, day(5), "amount").collect()}
    assert report == {"a": (3, 3), "b": (0, None), "c": (1, 1)}


def test_repair_reloads_only_what_differs(spark, database):
    one, two, three = (dt.date(2024, 1, n) for n in (1, 2, 3))
    schema = "id long, v double, w string, dt date"
    source = spark.createDataFrame(
        [(1, None, "x", one), (2, float("nan"), None, two), (2, float("nan"), None, two), (3, 1.0, "é", None), (4, 0.5, None, three)], schema
    )
    wrong = spark.createDataFrame(
        [(1, None, "x", one), (2, float("nan"), None, two), (3, 1.0, "e", None), (9, 0.0, None, dt.date(2024, 1, 9)), (4, 0.5, None, three)], schema
    )
    target = f"{database}.t"
    write_version(wrong, target, partition_by="dt")
    version = current_version(spark, target)
    kept = {f for f in read_target(spark, target).inputFiles() if "01-01" in f or "01-03" in f}
    found = {tuple(r) for r in repair_target(spark, source, target, "dt").collect()}
    assert found == {(two, 1, 0), (None, 1, 1), (dt.date(2024, 1, 9), 0, 1)}
    assert read_target(spark, target).exceptAll(source).isEmpty() and read_target(spark, target).count() == 5
    assert kept <= set(read_target(spark, target).inputFiles()) and current_version(spark, target) == version
    assert differing_partitions(source, read_target(spark, target), "dt") == []
    assert repair_target(spark, source, target, "dt").isEmpty()


def test_null_values_that_change_places_are_seen(spark):
    a = spark.createDataFrame([(None, 5, "p")], "x long, y long, k string")
    b = spark.createDataFrame([(5, None, "p")], "x long, y long, k string")
    assert differing_partitions(a, b, "k") == ["p"]
