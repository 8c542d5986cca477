"""The per-table cutoff: keep rows whose audit column is at or below the offset.

The offset arrives as text (an id or a ``yyyy-MM-dd`` date). It is cast once
to the audit column's type, on the literal side, so the comparison stays a
plain column-vs-constant predicate that Parquet, ORC and JDBC scans can push
down. A date offset means midnight at the start of that day. A cast that
fails is an error, never a silent "keep everything".
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


class BadOffset(ValueError):
    """The offset cannot be read as a value of the audit column's type."""


def _parse_date(text: str) -> dt.datetime:
    t = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            continue
    raise BadOffset(f"offset {text!r} is not a date or timestamp")


def offset_literal(offset: str, audit_type: DataType) -> Column:
    """The offset as a typed literal of the audit column's type."""
    text = offset.strip()
    if isinstance(audit_type, IntegralType):
        try:
            return F.lit(int(text)).cast(audit_type)
        except ValueError:
            raise BadOffset(f"offset {offset!r} is not an integer") from None
    if isinstance(audit_type, DecimalType):
        try:
            return F.lit(Decimal(text)).cast(audit_type)
        except InvalidOperation:
            raise BadOffset(f"offset {offset!r} is not a number") from None
    if isinstance(audit_type, FractionalType):
        try:
            return F.lit(float(text)).cast(audit_type)
        except ValueError:
            raise BadOffset(f"offset {offset!r} is not a number") from None
    if isinstance(audit_type, (TimestampNTZType, TimestampType)):
        # Cast from text: a Python datetime would be read in the machine's time zone first.
        return F.lit(_parse_date(text).isoformat(sep=" ")).cast(audit_type)
    if isinstance(audit_type, DateType):
        return F.lit(_parse_date(text).date())
    if isinstance(audit_type, StringType):
        return F.lit(offset)
    raise BadOffset(f"audit column of type {audit_type.simpleString()} cannot be compared with an offset")


def filter_cutoff(df: DataFrame, audit_column: str, offset: str | None) -> DataFrame:
    """Rows with ``audit_column <= offset``; no offset means no filter.

    With an offset, NULL audit values are dropped (the comparison is unknown).
    A missing audit column is an error when an offset is given. Its name ignores case.
    """
    if offset is None:
        return df
    found = [f for f in df.schema.fields if f.name.lower() == audit_column.lower()]
    if len(found) != 1:
        raise BadOffset(f"audit column {audit_column!r} not found; columns are {df.columns}")
    return df.where(F.col(f"`{found[0].name}`") <= offset_literal(offset, found[0].dataType))
