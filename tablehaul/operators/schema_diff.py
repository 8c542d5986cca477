"""Schema changes between successive versions of a table.

A reload may add columns and relax required columns to nullable. It must not
drop a column, change a column's type, or make a nullable column required.
Names compare ignoring case; types compare ignoring case and blanks, so
``DECIMAL(18, 2)`` equals ``decimal(18,2)``.

The same rules apply to two ``StructType`` schemas (the writer's check) and to
a ``schema_versions`` history frame (one row per column of each version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ADDED = "added"
DROPPED = "dropped"
RETYPED = "retyped"
RELAXED = "relaxed"
TIGHTENED = "tightened"
REJECTING = (DROPPED, RETYPED, TIGHTENED)


class SchemaChangeRejected(ValueError):
    """A reload would drop, retype or tighten a column of the existing target."""


def _norm_type(t: str) -> str:
    return "".join(t.split()).lower()


def struct_changes(old: StructType, new: StructType) -> dict[str, str]:
    """Column name (lower case) to change, for every column that differs."""
    before = {f.name.lower(): f for f in old.fields}
    after = {f.name.lower(): f for f in new.fields}
    out: dict[str, str] = {}
    for name, f in before.items():
        g = after.get(name)
        if g is None:
            out[name] = DROPPED
        elif _norm_type(f.dataType.simpleString()) != _norm_type(g.dataType.simpleString()):
            out[name] = RETYPED
        elif f.nullable and not g.nullable:
            out[name] = TIGHTENED
        elif not f.nullable and g.nullable:
            out[name] = RELAXED
    for name in after:
        if name not in before:
            out[name] = ADDED
    return out


def rejection_reason(changes: dict[str, str]) -> str | None:
    present = set(changes.values())
    return next((r for r in REJECTING if r in present), None)


def check_evolution(old: StructType, new: StructType) -> None:
    """Raise when ``new`` cannot replace ``old`` under the evolution rules."""
    changes = struct_changes(old, new)
    reason = rejection_reason(changes)
    if reason is not None:
        cols = sorted(c for c, ch in changes.items() if ch in REJECTING)
        raise SchemaChangeRejected(f"reload rejected ({reason}): columns {cols}")


def schema_at(versions: DataFrame, back: int) -> DataFrame:
    """Column rows of each table's latest version (``back`` 1) or the one before (2), for tables with both."""
    cols = versions.dropDuplicates(["table_id", "version", "col_pos"])
    slot = "new" if back == 1 else "old"
    return cols.join(_latest_two(cols).where(F.col("slot") == slot), ["table_id", "version"], "left_semi")


def _latest_two(versions: DataFrame) -> DataFrame:
    """(table_id, version, slot) for the newest ('new') and the one before ('old')."""
    ranked = versions.select("table_id", "version").distinct().withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy("table_id").orderBy(F.col("version").desc()))
    )
    return ranked.where(F.col("_rank") <= 2).select(
        "table_id", "version", F.when(F.col("_rank") == 1, "new").otherwise("old").alias("slot"),
        F.max("_rank").over(Window.partitionBy("table_id")).alias("_n_versions"),
    ).where(F.col("_n_versions") == 2).drop("_n_versions")


def column_changes(schema_versions: DataFrame) -> DataFrame:
    """One row per column that changed between each table's latest and previous version."""
    cols = schema_versions.dropDuplicates(["table_id", "version", "col_pos"])
    picked = cols.join(_latest_two(cols), ["table_id", "version"])

    def side(slot: str) -> DataFrame:
        return picked.where(F.col("slot") == slot).select(
            "table_id",
            F.lower("col_name").alias("col_name"),
            F.lower(F.regexp_replace("col_type", r"\s+", "")).alias(f"{slot}_type"),
            F.col("is_nullable").alias(f"{slot}_nullable"),
        )

    old, new = side("old"), side("new")
    joined = old.join(new, ["table_id", "col_name"], "full_outer")
    change = (
        F.when(F.col("new_type").isNull(), F.lit(DROPPED))
        .when(F.col("old_type").isNull(), F.lit(ADDED))
        .when(F.col("old_type") != F.col("new_type"), F.lit(RETYPED))
        .when(F.col("old_nullable") & ~F.col("new_nullable"), F.lit(TIGHTENED))
        .when(~F.col("old_nullable") & F.col("new_nullable"), F.lit(RELAXED))
    )
    return joined.select("table_id", "col_name", change.alias("change")).where(F.col("change").isNotNull())


def evolution_verdicts(schema_versions: DataFrame) -> DataFrame:
    """Per table with two or more versions: whether the latest may replace the one before, and why not."""
    tables = _latest_two(schema_versions.dropDuplicates(["table_id", "version", "col_pos"])).select(
        "table_id"
    ).distinct()
    changes = column_changes(schema_versions)
    flags = changes.groupBy("table_id").agg(
        *[F.max((F.col("change") == r).cast("int")).alias(r) for r in REJECTING]
    )
    reason = F.coalesce(*[F.when(F.col(r) == 1, F.lit(r)) for r in REJECTING])
    return tables.join(flags, "table_id", "left").select(
        "table_id", reason.isNull().alias("accepted"), reason.alias("reason")
    )
