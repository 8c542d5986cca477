"""The control table: per-table cutoffs of the migration jobs.

Each row names a mapping ``<prefix>_<job type>_<table name>`` and an offset,
either an id or a date, chosen by ``ctl_ref_offset_type``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CONTROL_COLUMNS = ("mapping_name", "ctl_ref_offset_type", "ctl_ref_offset_id", "ctl_ref_offset_date")
CONTROL_SCHEMA = StructType([StructField(c, StringType(), True) for c in CONTROL_COLUMNS])

_MISSING_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def empty_control(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CONTROL_SCHEMA)


def project_control(df: DataFrame) -> DataFrame:
    """Keep the four control columns, as strings, in their fixed order."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in CONTROL_COLUMNS])


def scan_control_table(spark: SparkSession, source: str, *, is_path: bool = True) -> DataFrame:
    """Read the control table's four columns.

    ``source`` is a Parquet path (``is_path=True``) or a catalog table name.
    A control table that does not exist means "no cutoffs": the result is an
    empty frame with the four string columns. Any other read error raises.
    """
    try:
        df = spark.read.parquet(source) if is_path else spark.table(source)
        return project_control(df)
    except AnalysisException as err:
        if (err.getCondition() or "") in _MISSING_ERRORS:
            return empty_control(spark)
        raise
