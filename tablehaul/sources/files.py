"""Reading source tables that are laid out as one Parquet dataset per table.

A *table folder* holds ``<name>.parquet`` for each table (a file or a
directory of files). Jobs take the folder as an argument; nothing here knows
where a deployment keeps its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of one table, exactly as stored."""
    return spark.read.parquet(table_path(tables_dir, name))
