"""The order in which tables and the views over them can be migrated.

Tables come first. A view follows everything it reads, so its wave is one more
than the highest wave among that. Waves are worked out level by level: each
level joins the views still open with what the levels before decided, so the
number of joins is the depth of the deepest view, whatever the number of views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.sources.catalog import TEMPORARY_VIEW

VIEW = "VIRTUAL_VIEW"
NOT_MIGRATED = (TEMPORARY_VIEW, "VIEW")
MISSING = "missing"
CYCLE = "cycle"


def view_waves(catalog: DataFrame) -> DataFrame:
    """Per table or view: (table_id, wave, blocked).

    ``blocked`` is 'missing' for a view that, itself or through other views,
    reads something the catalog does not list, and 'cycle' for one that is part
    of a loop of views or reads one that is; such views have no wave.
    """
    covered = catalog.where(~F.coalesce(F.col("table_type").isin(*NOT_MIGRATED), F.lit(False)))
    is_view = F.col("table_type").eqNullSafe(VIEW)
    names = covered.select(F.concat_ws(".", "db_name", "table_name").alias("entry"), F.col("table_id").alias("reads"))
    views = covered.where(is_view)
    entries = views.select("table_id", F.explode(F.array_distinct("depends_on")).alias("entry"))
    open_ = views.select("table_id").join(entries, "table_id", "left").join(names, "entry", "left").select(
        "table_id", "reads", (F.col("entry").isNotNull() & F.col("reads").isNull()).alias("lost")
    )
    # A null entry names nothing that is listed.
    nameless = F.exists(F.coalesce("depends_on", F.array().cast("array<string>")), lambda e: e.isNull())
    lost = views.where(nameless).select("table_id", F.lit(None).cast("long").alias("reads"), F.lit(True).alias("lost"))
    open_ = open_.unionByName(lost).checkpoint()
    decided = covered.where(~is_view).select(
        "table_id", F.lit(0).alias("wave"), F.lit(None).cast("string").alias("blocked")
    ).checkpoint()
    while True:
        known = decided.select(F.col("table_id").alias("reads"), "wave", F.col("blocked").isNotNull().alias("is_blocked"))
        seen = open_.join(known, "reads", "left").groupBy("table_id").agg(
            F.max(F.col("lost") | F.coalesce("is_blocked", F.lit(False))).alias("missing"),
            F.max(F.col("reads").isNotNull() & F.col("is_blocked").isNull()).alias("waits"),
            (F.coalesce(F.max("wave"), F.lit(0)) + 1).alias("wave"),
        )
        found = seen.where("missing or not waits").select(
            "table_id",
            F.when(~F.col("missing"), F.col("wave")).alias("wave"),
            F.when(F.col("missing"), F.lit(MISSING)).alias("blocked"),
        ).checkpoint()
        if found.isEmpty():
            break
        decided = decided.unionByName(found).checkpoint()
        open_ = open_.join(found.select("table_id"), "table_id", "left_anti").checkpoint()
    loops = open_.select("table_id").distinct().select(
        "table_id", F.lit(None).cast("int").alias("wave"), F.lit(CYCLE).alias("blocked")
    )
    return decided.unionByName(loops)
