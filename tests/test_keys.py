"""Partition-key shapes and conversions, including awkward keys and time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablehaul.functions.keys import (
    day_key_to_date,
    key_shape,
    month_key_to_date,
    year_key_to_date,
)
from tablehaul.operators.partition_keys import (
    MixedKeyShapes,
    convert_partition_key,
    decide_grain,
    detect_key_grain,
    probe_partition_key,
)

AWKWARD = [
    ("20240229", "DAY", dt.date(2024, 2, 29)),
    ("20111230", "DAY", dt.date(2011, 12, 30)),
    ("15821010", "DAY", dt.date(1582, 10, 10)),
    ("20230229", "DAY", None),
    ("20241301", "DAY", None),
    ("00000101", "DAY", None),
    ("202402", "MONTH", dt.date(2024, 2, 1)),
    ("202413", "MONTH", None),
    ("2024", "YEAR", dt.date(2024, 1, 1)),
    ("0000", "YEAR", None),
    ("2024-02-29", "OTHER", None),
    ("2024021", "OTHER", None),
    ("202402291", "OTHER", None),
    ("", "OTHER", None),
    (" 2024", "OTHER", None),
    ("2024\n", "OTHER", None),
    ("２０２４", "OTHER", None),
    (None, None, None),
]


def _by_shape(k):
    return (
        F.when(key_shape(k) == "DAY", day_key_to_date(k))
        .when(key_shape(k) == "MONTH", month_key_to_date(k))
        .when(key_shape(k) == "YEAR", year_key_to_date(k))
    )


def test_awkward_keys(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in AWKWARD], "dt string")
    got = df.select("dt", key_shape("dt").alias("shape"), _by_shape(F.col("dt")).alias("d")).collect()
    assert [(r["dt"], r["shape"], r["d"]) for r in got] == AWKWARD


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/Sao_Paulo"])
def test_conversion_ignores_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([("20111230",)], "dt string").select(day_key_to_date("dt")).first()
        assert row[0] == dt.date(2011, 12, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)))
def test_any_date_round_trips_to_first_day_of_its_period(spark, day):
    keys = (f"{day.year:04d}{day.month:02d}{day.day:02d}", f"{day.year:04d}{day.month:02d}", f"{day.year:04d}")
    row = (
        spark.createDataFrame([keys], "d string, m string, y string")
        .select(day_key_to_date("d"), month_key_to_date("m"), year_key_to_date("y"))
        .first()
    )
    assert tuple(row) == (day, day.replace(day=1), day.replace(month=1, day=1))


def test_grain_policy():
    assert decide_grain({}).grain == "MONTH"
    assert decide_grain({"DAY": 5}).grain == "DAY"
    assert decide_grain({"DAY": 5, "MONTH": 1}, "day").grain == "DAY"
    with pytest.raises(MixedKeyShapes):
        decide_grain({"DAY": 5, "MONTH": 1})
    with pytest.raises(MixedKeyShapes):
        decide_grain({"OTHER": 3})


def test_grain_from_every_key_and_integer_keys(spark):
    mixed = spark.createDataFrame([(1, "20240101"), (2, "202401"), (3, None)], "id int, dt string")
    with pytest.raises(MixedKeyShapes):
        detect_key_grain(mixed, "dt")
    ints = spark.createDataFrame([(1, 20240131), (2, 20240201)], "id int, dt int")
    strs = spark.createDataFrame([(1, "20240131"), (2, "20240201")], "id int, dt string")
    assert detect_key_grain(ints, "dt").grain == "DAY"
    a = convert_partition_key(ints, "dt", "DAY").collect()
    b = convert_partition_key(strs, "dt", "DAY").collect()
    assert a == b
    assert convert_partition_key(ints, "dt", "DAY").columns == ["id", "dt"]


def test_all_null_keys_default_to_month_with_a_date_key(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, dt string")
    grain = detect_key_grain(df, "dt").grain
    out = convert_partition_key(df, "dt", grain)
    assert grain == "MONTH"
    assert out.schema["dt"].dataType.simpleString() == "date"
    assert probe_partition_key(df, "dt").count() == 0


def test_probe_is_the_smallest_key(spark):
    df = spark.createDataFrame([("b",), ("",), (None,), ("a",)], "dt string")
    assert probe_partition_key(df, "dt").collect()[0]["dt"] == ""
