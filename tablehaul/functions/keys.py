"""Partition-key shapes and their conversion to dates.

Source tables often keep their time partition key as a string of digits:
``yyyyMMdd`` (DAY), ``yyyyMM`` (MONTH) or ``yyyy`` (YEAR). The functions here
classify such keys and turn them into the first day of their period, entirely
as Catalyst expressions so they stay inside whole-stage codegen.

Conversions never throw: a key of the wrong shape or an impossible date gives
NULL. Dates are built from the digits with ``try_make_timestamp_ntz``, which
does not depend on the session time zone and uses the proleptic Gregorian
calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

DAY = "DAY"
MONTH = "MONTH"
YEAR = "YEAR"
OTHER = "OTHER"
GRAINS = (DAY, MONTH, YEAR)

# Whole-string ASCII digit patterns per grain. \A and \z anchor at the very
# start and end, so a trailing newline or a blank never matches.
KEY_PATTERNS = {
    DAY: r"\A[0-9]{8}\z",
    MONTH: r"\A[0-9]{6}\z",
    YEAR: r"\A[0-9]{4}\z",
}


def _as_column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def key_shape(key: Column | str) -> Column:
    """DAY, MONTH, YEAR or OTHER for a non-null key; NULL for a null key."""
    k = _as_column(key)
    return (
        F.when(k.isNull(), F.lit(None).cast("string"))
        .when(k.rlike(KEY_PATTERNS[DAY]), F.lit(DAY))
        .when(k.rlike(KEY_PATTERNS[MONTH]), F.lit(MONTH))
        .when(k.rlike(KEY_PATTERNS[YEAR]), F.lit(YEAR))
        .otherwise(F.lit(OTHER))
    )


def _digits(k: Column, start: int, length: int) -> Column:
    return F.substring(k, start, length).cast("int")


def _ymd(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def day_key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` to its date; NULL unless 8 ASCII digits form a real date in year 1 or later."""
    k = _as_column(key)
    year = _digits(k, 1, 4)
    return F.when(
        k.rlike(KEY_PATTERNS[DAY]) & (year > 0),
        _ymd(year, _digits(k, 5, 2), _digits(k, 7, 2)),
    )


def month_key_to_date(key: Column | str) -> Column:
    """``yyyyMM`` to the first day of that month; NULL unless 6 ASCII digits with month 01-12, year > 0."""
    k = _as_column(key)
    year = _digits(k, 1, 4)
    return F.when(
        k.rlike(KEY_PATTERNS[MONTH]) & (year > 0),
        _ymd(year, _digits(k, 5, 2), F.lit(1)),
    )


def year_key_to_date(key: Column | str) -> Column:
    """``yyyy`` to 1 January of that year; NULL unless 4 ASCII digits other than 0000."""
    k = _as_column(key)
    year = _digits(k, 1, 4)
    return F.when(k.rlike(KEY_PATTERNS[YEAR]) & (year > 0), _ymd(year, F.lit(1), F.lit(1)))


_CONVERTERS = {DAY: day_key_to_date, MONTH: month_key_to_date, YEAR: year_key_to_date}


def key_to_date(key: Column | str, grain: str) -> Column:
    """Convert a key at a fixed grain; keys of any other shape become NULL."""
    try:
        return _CONVERTERS[grain.upper()](key)
    except KeyError:
        raise ValueError(f"unsupported grain {grain!r}; expected one of {GRAINS}") from None


def key_to_date_by_shape(key: Column | str) -> Column:
    """Convert each key at its own shape (used for profiling mixed keys)."""
    k = _as_column(key)
    shape = key_shape(k)
    return (
        F.when(shape == DAY, day_key_to_date(k))
        .when(shape == MONTH, month_key_to_date(k))
        .when(shape == YEAR, year_key_to_date(k))
    )


def key_as_string(key: Column | str, key_type: DataType) -> Column:
    """Normalise a partition key to text before classifying it.

    Integer keys are printed as digits; string keys pass through. Date keys are
    handled by the caller, since they need no conversion.
    """
    k = _as_column(key)
    if isinstance(key_type, StringType):
        return k
    if isinstance(key_type, IntegralType):
        return k.cast("string")
    raise TypeError(f"partition key of type {key_type.simpleString()} cannot be converted")


def is_date_type(key_type: DataType) -> bool:
    return isinstance(key_type, DateType)
