"""Relational sources read over JDBC.

A plain ``spark.read.jdbc(url, table)`` runs in a single task. For large
tables the read is split into ranges of a numeric column, one task per range.
Ranges only split the read, they never filter it: the first range also takes
values below the first bound and NULLs, the last one everything from the
last bound on, so every row is read exactly once whatever the bounds.

Bounds of equal width leave most ranges empty where keys are skewed, so ``JdbcDatabase``
asks the database for bounds between which about equally many rows lie.

``split_read`` applies a range plan to a relation that is already defined in
Spark: it is scanned once, and each range becomes one partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def range_clauses(column: str, cuts: list[int]) -> list[str]:
    """One WHERE clause per range, ``cuts`` being where ranges after the first begin; each row meets exactly one."""
    col = f'"{column}"' if not column.isidentifier() else column
    if not cuts:
        return ["1 = 1"]
    first, last = f"{col} < {cuts[0]} OR {col} IS NULL", f"{col} >= {cuts[-1]}"
    return [first, *(f"{col} >= {a} AND {col} < {b}" for a, b in zip(cuts, cuts[1:], strict=False)), last]


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ``num_ranges`` ranges of ``column``, equally wide between two bounds."""

    column: str
    lower: int
    upper: int
    num_ranges: int

    def stride(self) -> int:
        span = self.upper - self.lower + 1
        return max(1, -(-span // self.num_ranges))

    def boundaries(self) -> list[int]:
        """Start of every range after the first."""
        s = self.stride()
        return [self.lower + i * s for i in range(1, self.num_ranges)]

    def predicates(self) -> list[str]:
        return range_clauses(self.column, self.boundaries())

    def range_column(self, col: F.Column | None = None) -> F.Column:
        """Range number of each row under this split (NULLs fall in range 0)."""
        c = F.col(self.column) if col is None else col
        raw = F.floor((c - F.lit(self.lower)) / F.lit(self.stride())).cast("int")
        return F.coalesce(F.least(F.greatest(raw, F.lit(0)), F.lit(self.num_ranges - 1)), F.lit(0))


def list_base_tables_query(schema: str) -> str:
    """A subquery listing the base tables of one schema, in the standard information schema."""
    quoted = schema.replace("'", "''")
    return (
        "(SELECT TABLE_SCHEMA AS db_name, TABLE_NAME AS table_name "
        "FROM INFORMATION_SCHEMA.TABLES "
        f"WHERE TABLE_TYPE = 'BASE TABLE' AND TABLE_SCHEMA = '{quoted}') base_tables"
    )


def even_cuts_query(table: str, column: str, num_ranges: int) -> str:
    """A subquery with the value at which each of ``num_ranges`` equally full ranges begins."""
    return (
        f"(SELECT MIN({column}) AS cut FROM "
        f"(SELECT {column}, NTILE({num_ranges}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL) parts "
        "GROUP BY part) cuts"
    )


@dataclass(frozen=True)
class JdbcDatabase:
    """The tables of one database, each read by the range of its split column where ``split_columns`` names one.

    ``properties`` and ``options`` are those of Spark's JDBC reader.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    num_ranges: int = 64
    options: Mapping[str, str] = field(default_factory=dict)

    def rows_of(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """A table, or a named subquery that the database runs; with ``predicates``, one task for each."""
        reader = self.spark.read.options(**self.options)
        if predicates is None:
            return reader.jdbc(self.url, table, properties=dict(self.properties))
        return reader.jdbc(self.url, table, predicates=predicates, properties=dict(self.properties))

    def base_tables(self, schema: str) -> list[str]:
        """Names of a schema's base tables as the database stores them (metadata, collected)."""
        return sorted(r["table_name"] for r in self.rows_of(list_base_tables_query(schema)).select("table_name").collect())

    def read_table(self, schema: str, name: str) -> DataFrame:
        """A whole table; with a split column, one task for each of ``num_ranges`` equally full ranges."""
        table, column = f"{schema}.{name}", self.split_columns.get(name)
        if column is None:
            return self.rows_of(table)
        found = self.rows_of(even_cuts_query(table, column, self.num_ranges)).collect()
        return self.rows_of(table, range_clauses(column, sorted({int(r[0]) for r in found})[1:]))


def split_read(relation: DataFrame, split: RangeSplit) -> DataFrame:
    """A relation Spark already knows, scanned once, with one partition for each range."""
    return relation.repartitionById(split.num_ranges, split.range_column())


RANGE_SCHEMA = StructType(
    [
        StructField("range_no", IntegerType(), False),
        StructField("lower", LongType(), False),
        StructField("upper", LongType(), False),
    ]
)


def split_for(relation: DataFrame, column: str, num_ranges: int) -> RangeSplit | None:
    """A split spanning the column's actual min and max (one aggregate row)."""
    row = relation.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return None
    return RangeSplit(column, int(row["lo"]), int(row["hi"]), num_ranges)


def read_bounds(spark: SparkSession, relation: DataFrame, split: RangeSplit) -> DataFrame:
    """One row per range: its inclusive bounds and how many rows it reads.

    Counts come from one aggregation over the whole relation (partial
    aggregation keeps the shuffle to ``num_ranges`` rows per task).
    """
    s = split.stride()
    ranges = [
        (
            i,
            split.lower + i * s,
            split.upper if i == split.num_ranges - 1 else split.lower + (i + 1) * s - 1,
        )
        for i in range(split.num_ranges)
    ]
    counts = relation.groupBy(split.range_column().alias("range_no")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        spark.createDataFrame(ranges, RANGE_SCHEMA)
        .join(counts, "range_no", "left")
        .select("range_no", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )
