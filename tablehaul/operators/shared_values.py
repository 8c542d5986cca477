"""Columns of different tables that refer to one another, found by their values.

Every value is counted once for each column and then brought together with the
same value of all other columns, which gives the set of columns that have it.
Values with the same set are counted together. There are few such sets, and all
results follow from them: no pair of columns is joined, however many there are,
and a value that fills a third of a table is one row before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tablehaul.sinks.storage import cut_lineage

LONGEST_PLAIN = 64


def _value(name: str, kind: LongType | StringType) -> Column:
    """The value as text; long texts are told apart by a digest, which is longer than any text kept as it is."""
    value = F.col(f"`{name}`")
    if isinstance(kind, LongType):
        return value.cast("string")
    return F.when(F.octet_length(value) > LONGEST_PLAIN, F.concat(F.lit("sha256:"), F.sha2(value, 256))).otherwise(value)


def _value_counts(table_name: str, rows: DataFrame) -> DataFrame | None:
    """(holder, kind, value, repeated) for every bigint and string column at the top level."""
    fields = [f for f in rows.schema.fields if isinstance(f.dataType, (LongType, StringType))]
    if not fields:
        return None
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.typeName()).alias("kind"), _value(f.name, f.dataType).alias("value"))
        for f in fields
    ]
    counted = rows.select(F.inline(F.array(*cells))).where("value IS NOT NULL").groupBy("column_name", "kind", "value").count()
    holder = F.struct(F.lit(table_name).alias("table_name"), "column_name", (F.col("count") > 1).alias("repeated"))
    return counted.select("kind", "value", holder.alias("holder"))


def columns_with_shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns of one type in different tables that share a value.

    ``n_values`` counts the first column's distinct values, ``n_shared`` those
    that the other has too; ``other_unique`` tells whether no value occurs twice
    in the other. Nulls are no values, an empty text is one. ``tables`` needs
    at least one bigint or string column.
    """
    counted = [c for c in (_value_counts(name, rows) for name, rows in tables.items()) if c is not None]
    values = counted[0]
    for more in counted[1:]:
        values = values.unionByName(more)
    holders = values.groupBy("kind", "value").agg(F.array_sort(F.collect_list("holder")).alias("holders"))
    sets = cut_lineage(holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n")))
    one = sets.select("n", F.explode("holders").alias("a"), "holders")
    columns = one.groupBy("a.table_name", "a.column_name").agg(F.sum("n").alias("n_values"), (~F.max("a.repeated")).alias("is_unique"))
    pairs = (
        one.select("n", "a", F.explode("holders").alias("b"))
        .where("a.table_name <> b.table_name")
        .groupBy(
            F.col("a.table_name").alias("table_name"), F.col("a.column_name").alias("column_name"),
            F.col("b.table_name").alias("other_table"), F.col("b.column_name").alias("other_column"),
        )
        .agg(F.sum("n").alias("n_shared"))
    )
    others = columns.select(
        F.col("table_name").alias("other_table"), F.col("column_name").alias("other_column"), F.col("is_unique").alias("other_unique")
    )
    return (
        pairs.join(columns.drop("is_unique"), ["table_name", "column_name"])
        .join(others, ["other_table", "other_column"])
        .select("table_name", "column_name", "other_table", "other_column", "n_values", "n_shared", "other_unique")
    )
