"""Jobs without exact SQL answers: checked against exact counts, numpy, and their stated bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tablehaul.functions.keys import DAY
from tablehaul.jobs import runs, sketches
from tablehaul.jobs.common import ACID_EVENTS, CATALOG, RUN_LOG, TXN_STATES, USAGE_DAILY, table
from tablehaul.operators.partition_keys import convert_partition_key
from tablehaul.operators.snapshot import snapshot


def test_distinct_meters_within_five_percent(spark, small):
    approx = {r["dt"]: r["approx_meters"] for r in sketches.approx_distinct_keys_per_partition(spark, small).collect()}
    usage = convert_partition_key(table(spark, small, USAGE_DAILY), "dt", DAY)
    exact = {r["dt"]: r["n"] for r in usage.groupBy("dt").agg(F.countDistinct("meter_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * max(n, 1))
    assert close >= 0.95 * len(exact)


def test_heavy_meters_rules(spark, small):
    got = {r["meter_id"]: r["approx_rows"] for r in sketches.approx_heavy_clustering_keys(spark, small).collect()}
    usage = table(spark, small, USAGE_DAILY)
    total = usage.count()
    exact = {r["meter_id"]: r["count"] for r in usage.groupBy("meter_id").count().collect()}
    for meter, n in exact.items():
        if n >= 0.01 * total:
            assert meter in got and abs(got[meter] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert meter not in got


def test_partition_size_quantiles_rank(spark, small):
    rows = {r["q"]: r["rows_per_partition"] for r in sketches.approx_partition_size_quantiles(spark, small).collect()}
    sizes = sorted(
        r["n"] for r in snapshot(table(spark, small, ACID_EVENTS), table(spark, small, TXN_STATES))
        .groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    assert set(rows) == {0.5, 0.9, 0.99}
    for q, v in rows.items():
        lo = sum(1 for s in sizes if s < v) / len(sizes)
        hi = sum(1 for s in sizes if s <= v) / len(sizes)
        assert lo - 0.01 <= q <= hi + 0.01


def test_sample_is_reproducible_and_within_bounds(spark, small):
    a = sketches.sample_rows_per_partition(spark, small)
    b = sketches.sample_rows_per_partition(spark, small)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = table(spark, small, USAGE_DAILY).count()
    k = a.count()
    p = sketches.SAMPLE_FRACTION
    sd = math.sqrt(n * p * (1 - p))
    assert abs(k - n * p) <= 3.3 * sd + 1


def test_duration_line_matches_numpy(spark, small):
    log = table(spark, small, RUN_LOG)
    a, b = runs.duration_model(log)
    rows = [
        (r["n_rows"], (r["ended_at"] - r["started_at"]).total_seconds())
        for r in log.collect()
        if (r["status"] or "").lower() in ("ok", "success") and r["ended_at"] is not None and r["n_rows"] is not None
    ]
    x, y = np.array([float(r[0]) for r in rows]), np.array([r[1] for r in rows])
    b_np, a_np = np.polyfit(x, y, 1)
    assert math.isclose(a, a_np, rel_tol=1e-6, abs_tol=1e-6) and math.isclose(b, b_np, rel_tol=1e-6, abs_tol=1e-9)


def test_failure_prediction_scores_every_table(spark, small):
    out = runs.predict_table_failure(spark, small)
    rows = out.collect()
    assert len(rows) == table(spark, small, CATALOG).count()
    assert all(0.0 <= r["p_fail"] <= 1.0 for r in rows)
