"""Versioned targets: swap on success, old target kept on failure, schema rules, layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablehaul.operators.schema_diff import SchemaChangeRejected
from tablehaul.sinks.target import (
    current_version,
    read_target,
    refresh_partitions,
    staging_copy,
    superseded_versions,
    upsert,
    write_version,
)


def _folder(spark, version: str) -> str:
    """The local folder that holds a version's files."""
    database, name = version.split(".")
    return spark.catalog.getDatabase(database).locationUri.removeprefix("file:") + f"/{name}"


def test_overwrite_swaps_and_failed_load_keeps_old_target(spark, database):
    target = f"{database}.t"
    write_version(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), target)
    write_version(spark.createDataFrame([(3, "c")], "id long, v string"), target)
    assert [tuple(r) for r in read_target(spark, target).collect()] == [(3, "c")]
    live = current_version(spark, target)
    bad = spark.range(100).select(
        F.col("id"), F.when(F.col("id") == 99, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")).alias("v")
    )
    with pytest.raises(Exception):
        write_version(bad, target)
    assert len(os.listdir(os.path.dirname(_folder(spark, live)))) == 2  # nothing is left of the failed load
    assert superseded_versions(spark, target) != [live] and len(superseded_versions(spark, target)) == 1
    assert current_version(spark, target) == live
    assert [tuple(r) for r in read_target(spark, target).collect()] == [(3, "c")]


def test_schema_evolution_rules(spark, database):
    target = f"{database}.customers"
    v1 = StructType([StructField("c_custkey", LongType(), False), StructField("c_name", StringType(), False)])
    write_version(spark.createDataFrame([(1, "a")], v1), target)
    dropped = StructType([StructField("c_custkey", LongType(), False)])
    with pytest.raises(SchemaChangeRejected):
        write_version(spark.createDataFrame([(1,)], dropped), target)
    retyped = StructType([StructField("c_custkey", StringType(), False), StructField("c_name", StringType(), False)])
    with pytest.raises(SchemaChangeRejected):
        write_version(spark.createDataFrame([("1", "a")], retyped), target)
    v2 = StructType([
        StructField("c_custkey", LongType(), False),
        StructField("c_name", StringType(), True),
        StructField("c_acctbal", IntegerType(), True),
    ])
    write_version(spark.createDataFrame([(2, None, 5)], v2), target)
    assert [tuple(r) for r in read_target(spark, target).collect()] == [(2, None, 5)]
    tightened = StructType([
        StructField("c_custkey", LongType(), False),
        StructField("c_name", StringType(), False),
        StructField("c_acctbal", IntegerType(), True),
    ])
    with pytest.raises(SchemaChangeRejected):
        write_version(spark.createDataFrame([(3, "x", 1)], tightened), target)


def test_pass_through_types_survive(spark, database):
    schema = StructType([
        StructField("id", LongType()),
        StructField("amount", DecimalType(38, 18)),
        StructField("flag", BooleanType()),
        StructField("payload", BinaryType()),
        StructField("day", DateType()),
        StructField("ts", TimestampNTZType()),
        StructField("tags", ArrayType(StringType())),
        StructField("attrs", MapType(StringType(), IntegerType())),
        StructField("address", StructType([StructField("city", StringType()), StructField("zip", IntegerType())])),
    ])
    rows = [
        (1, Decimal("12345678901234567890.123456789012345678"), True, b"\x00\xff", dt.date(1, 1, 1),
         dt.datetime(9999, 12, 31, 23, 59, 59, 999999), [], {"a": 1}, ("Oslo", None)),
        (2, None, None, None, None, None, None, None, None),
    ]
    target = f"{database}.types"
    write_version(spark.createDataFrame(rows, schema), target)
    assert sorted(read_target(spark, target).collect()) == sorted(spark.createDataFrame(rows, schema).collect())


def test_clustered_files_are_sorted_and_partitioned(spark, database):
    target = f"{database}.clustered"
    df = spark.range(2000).select(
        (F.col("id") % 7).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("c"),
        F.make_date(F.lit(2024), F.lit(1), (F.col("id") % 3 + 1).cast("int")).alias("dt"),
    )
    result = write_version(df, target, partition_by="dt", cluster_by=["c", "k"])
    assert result.n_rows == 2000
    dirs = sorted(os.path.basename(p) for p in glob.glob(f"{_folder(spark, result.version)}/dt=*"))
    assert dirs == ["dt=2024-01-01", "dt=2024-01-02", "dt=2024-01-03"]
    files = glob.glob(f"{_folder(spark, result.version)}/dt=*/*.parquet")
    for f in files:
        rows = [(r["c"], r["k"]) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


def test_refresh_only_named_partitions(spark, database):
    target = f"{database}.days"
    base = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "id long, dt date")
    write_version(base, target, partition_by="dt")
    version = _folder(spark, current_version(spark, target))
    untouched = sorted(glob.glob(f"{version}/dt=2024-01-02/*"))
    stamps = [os.path.getmtime(p) for p in untouched]
    fresh = spark.createDataFrame([(10, dt.date(2024, 1, 1)), (20, dt.date(2024, 1, 2))], "id long, dt date")
    refresh_partitions(spark, target, fresh, "dt", [dt.date(2024, 1, 1)])
    assert sorted(r["id"] for r in read_target(spark, target).collect()) == [2, 10]
    assert [os.path.getmtime(p) for p in untouched] == stamps


def test_upsert_replaces_inserts_and_deletes(spark, database):
    target = f"{database}.upsert"
    write_version(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string"), target)
    changes = spark.createDataFrame([(2, "B"), (4, "d")], "k long, v string")
    gone = spark.createDataFrame([(3,)], "k long")
    upsert(spark, target, changes, "k", gone)
    assert sorted(tuple(r) for r in read_target(spark, target).collect()) == [(1, "a"), (2, "B"), (4, "d")]


def test_staging_copy_removed_on_success_and_failure(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    with staging_copy(df, scratch) as (staged, path):
        assert staged.count() == 1
    assert not os.path.exists(path)
    with pytest.raises(RuntimeError):
        with staging_copy(df, scratch) as (_, path2):
            raise RuntimeError("stop")
    assert not os.path.exists(path2)


def test_refresh_can_empty_a_partition_and_fill_it_again(spark, database):
    target, day = f"{database}.emptied", dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(1, day), (2, dt.date(2024, 1, 2)), (3, None)], "id long, dt date")
    write_version(rows, target, partition_by="dt")
    refresh_partitions(spark, target, rows.limit(0), "dt", [day])
    assert sorted(r["id"] for r in read_target(spark, target).collect()) == [2, 3]
    refresh_partitions(spark, target, spark.createDataFrame([(9, day)], "id long, dt date"), "dt", [day])
    assert sorted(r["id"] for r in read_target(spark, target).collect()) == [2, 3, 9]


def test_orc_maps_and_layout_are_kept(spark, database):
    target = f"{database}.orc"
    rows = spark.createDataFrame([(1, {"a": 1}, "x"), (2, {"b": 2}, "y")], "k long, m map<string,int>, p string")
    write_version(rows, target, partition_by="p", cluster_by=["k"], fmt="orc")
    result = upsert(spark, target, spark.createDataFrame([(2, {"c": 3}, "y")], rows.schema), "k")
    assert {r["k"]: r["m"] for r in read_target(spark, target).collect()} == {1: {"a": 1}, 2: {"c": 3}}
    assert glob.glob(f"{_folder(spark, result.version)}/p=x/*.orc")


def test_failure_scores_after_a_load_in_the_same_session(spark, small, database):
    from tablehaul.jobs import runs

    write_version(spark.range(3).toDF("id"), f"{database}.any")
    scored = runs.predict_table_failure(spark, small)
    assert scored.where("p_fail between 0 and 1").count() == scored.count() > 0
