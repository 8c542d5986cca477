"""Control-table matching and offset resolution on a small hand-made control table."""

from __future__ import annotations

from tablehaul.operators.control import LIKE, match_control_rows, resolve_offsets
from tablehaul.sources.control import CONTROL_SCHEMA, scan_control_table

# Made-up control rows covering each matching rule.
CONTROL_ROWS = [
    ("m_daily_orders_monthly", "DATE", None, "1998-06-30"),
    ("M_DAILY_EVENTS_DAILY", "id", "500", None),
    ("m_weekly_lineitem_yearly", "date", None, "1997-12-31"),
    ("a_daily_customer", "id", "10", None),
    ("b_daily_customer", "id", "20", None),
    ("m_daily_counterpart", "id", "7", None),
    ("m_daily_supplier", "date", "5", None),
    ("m_daily_region", None, "3", None),
    ("m_daily_region_copy ", "id", "9", None),
]
TABLES = ["orders_monthly", "events_daily", "lineitem_yearly", "customer", "part", "supplier", "region", "nation"]

EXPECTED = {
    "orders_monthly": (1, "1998-06-30", "date"),
    "events_daily": (1, "500", "id"),
    "lineitem_yearly": (0, None, None),
    "customer": (2, None, None),
    "part": (0, None, None),
    "supplier": (1, None, None),
    "region": (1, None, None),
    "nation": (0, None, None),
}


def _inputs(spark):
    control = spark.createDataFrame(CONTROL_ROWS, CONTROL_SCHEMA)
    tables = spark.createDataFrame(list(enumerate(TABLES)), "table_id long, table_name string")
    return tables, control


def test_literal_matching(spark):
    tables, control = _inputs(spark)
    got = {
        r["table_name"]: (r["n_matches"], r["offset"], r["offset_kind"])
        for r in resolve_offsets(tables, control, "daily").collect()
    }
    assert got == EXPECTED


def test_like_matching_treats_underscore_as_wildcard(spark):
    tables, control = _inputs(spark)
    got = {r["table_name"]: (r["n_matches"], r["offset"]) for r in resolve_offsets(tables, control, "daily", LIKE).collect()}
    assert got["part"] == (1, "7")
    assert got["customer"][0] == 2


def test_pairs_keep_copies_and_unmatched_tables(spark):
    tables, control = _inputs(spark)
    doubled = control.unionByName(control.where("mapping_name = 'a_daily_customer'"))
    rows = match_control_rows(tables, doubled, "daily").collect()
    customer = [r for r in rows if r["table_name"] == "customer"]
    assert len(customer) == 3 and {r["n_matches"] for r in customer} == {3}
    nation = [r for r in rows if r["table_name"] == "nation"]
    assert len(nation) == 1 and nation[0]["mapping_name"] is None and nation[0]["n_matches"] == 0


def test_brute_force_agrees(spark):
    tables, control = _inputs(spark)
    got = {(r["table_name"], r["mapping_name"]) for r in match_control_rows(tables, control, "daily").collect()
           if r["mapping_name"] is not None}
    want = {
        (t, m)
        for t in TABLES
        for (m, *_rest) in CONTROL_ROWS
        if m.lower().endswith("_" + t.lower()) and "_daily_" in m.lower()
    }
    assert got == want


def test_missing_control_table_is_empty(spark, scratch):
    df = scan_control_table(spark, f"{scratch}/does-not-exist")
    assert df.count() == 0 and df.columns == [f.name for f in CONTROL_SCHEMA.fields]
