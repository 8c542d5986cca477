"""Catalog metadata: which tables exist and how each one is laid out.

Two sources of catalog metadata are supported:

* a *catalog listing* frame with one row per table or view (``table_id``,
  ``db_name``, ``table_name``, ``source_system``, ``table_type``,
  ``is_transactional``, ``partition_cols``, ``bucket_cols``, ...), as exported
  from a Hive metastore or a database's information schema;
* the live Spark catalog, read through ``DESCRIBE TABLE EXTENDED ... AS JSON``,
  which keeps bucket columns in their declared order.

A target layout is at most one time partition column plus an ordered list of
clustering columns (the source's bucket columns; bucket count and sort
columns are not carried over).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VIEW_TYPES = ("VIRTUAL_VIEW", "TEMPORARY_VIEW", "VIEW")
TEMPORARY_VIEW = "TEMPORARY_VIEW"
BASE_TABLE = "BASE TABLE"
SEVERAL_PARTITION_COLUMNS = "several partition columns"


@dataclass(frozen=True)
class Layout:
    """Target layout of one table."""

    partition_key: str | None
    clustering: tuple[str, ...] = field(default_factory=tuple)
    partition_columns: tuple[str, ...] = field(default_factory=tuple)

    def resolve_partition_key(self, named_key: str | None = None) -> str | None:
        """The single time key; a caller must name it when there are several."""
        if named_key is not None:
            if named_key not in self.partition_columns:
                raise ValueError(f"{named_key!r} is not a partition column of {self.partition_columns}")
            return named_key
        if len(self.partition_columns) > 1:
            raise ValueError(
                f"{SEVERAL_PARTITION_COLUMNS}: {list(self.partition_columns)}; name the time key"
            )
        return self.partition_key


def qualified(db_name: str, table_name: str) -> str:
    """Quote both parts so odd names survive SQL."""
    return f"`{db_name.replace('`', '``')}`.`{table_name.replace('`', '``')}`"


def is_view(table_type: F.Column) -> F.Column:
    return F.upper(table_type).isin(*VIEW_TYPES)


def resolve_layouts(catalog: DataFrame) -> DataFrame:
    """One row per non-view table: its partition key, clustering columns and any layout error."""
    n_parts = F.size("partition_cols")
    return catalog.where(~is_view(F.col("table_type"))).select(
        "table_id",
        F.when(n_parts == 1, F.col("partition_cols")[0]).alias("partition_key"),
        F.coalesce(F.col("bucket_cols"), F.array().cast("array<string>")).alias("clustering"),
        F.when(n_parts > 1, F.lit(SEVERAL_PARTITION_COLUMNS)).alias("error"),
    )


def layout_from_row(row) -> Layout:
    parts = tuple(row["partition_cols"] or ())
    return Layout(
        partition_key=parts[0] if len(parts) == 1 else None,
        clustering=tuple(row["bucket_cols"] or ()),
        partition_columns=parts,
    )


def catalog_entry(catalog: DataFrame, db_name: str, table_name: str):
    """The catalog row of one table (metadata, one row), or None."""
    rows = (
        catalog.where((F.col("db_name") == db_name) & (F.col("table_name") == table_name))
        .limit(2)
        .collect()
    )
    if len(rows) > 1:
        raise ValueError(f"{db_name}.{table_name} is listed more than once")
    return rows[0] if rows else None


def layout_from_spark_catalog(spark: SparkSession, name: str) -> Layout:
    """Layout of a table registered in the Spark catalog, in declared bucket order."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    meta = json.loads(described)
    parts = tuple(meta.get("partition_columns") or ())
    buckets = tuple((meta.get("bucket_columns") or ()))
    return Layout(
        partition_key=parts[0] if len(parts) == 1 else None,
        clustering=buckets,
        partition_columns=parts,
    )
