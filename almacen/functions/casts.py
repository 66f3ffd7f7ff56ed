"""Strict conversions from landed text to the fixed column types.

Each function takes a raw Column and returns the converted Column, NULL when
the raw value is NULL or does not convert.  Everything is a built-in Spark
expression (regular expression gate plus ``try_cast``), so it stays inside
whole-stage code generation and never raises on dirty input.

Rules shared by all feeds:
* numbers are plain signed decimals with ``.`` as decimal point; white space
  around them is ignored; integers take no fraction (``12.0`` fails);
* decimals round half up to the target scale (``0.125`` gives 0.13);
* dates are year-month-day (``31/01/2024`` fails);
* version times are ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``, UTC;
* integer ids outside the INT range fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text shapes accepted by each conversion.
INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"
TIMESTAMP_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\s*$"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove white space (space, tab, line breaks, form feed) around a text value."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def to_int(c: Column, dtype: T.DataType) -> Column:
    """INT from text or from a wider integer; NULL outside the INT range."""
    if _is_text(dtype):
        wide = F.when(c.rlike(INT_TEXT), strip_space(c).try_cast("bigint"))
    else:
        wide = c.cast("bigint")
    return F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))


def to_bigint(c: Column, dtype: T.DataType) -> Column:
    if _is_text(dtype):
        return F.when(c.rlike(INT_TEXT), strip_space(c).try_cast("bigint"))
    return c.cast("bigint")


def to_decimal(c: Column, dtype: T.DataType, precision: int = 10, scale: int = 2) -> Column:
    """DECIMAL(p, s) rounded half up; NULL on bad text or overflow."""
    target = f"decimal({precision},{scale})"
    if _is_text(dtype):
        return F.when(c.rlike(DECIMAL_TEXT), strip_space(c).try_cast(target))
    return c.try_cast(target)


def to_date(c: Column, dtype: T.DataType) -> Column:
    """DATE from year-month-day text; NULL for other layouts or bad days."""
    if _is_text(dtype):
        return F.when(c.rlike(DATE_TEXT), strip_space(c).try_cast("date"))
    return c.try_cast("date")


def to_utc_timestamp_text(c: Column, dtype: T.DataType) -> Column:
    """TIMESTAMP from either documented version-time layout, read as UTC.

    The text is cut to its seconds and marked as UTC, so the result does not
    depend on the session time zone; the cast takes either separator.
    """
    if not _is_text(dtype):
        return c.try_cast("timestamp")
    core = F.substring(strip_space(c), 1, 19)
    return F.when(c.rlike(TIMESTAMP_TEXT), F.concat(core, F.lit("Z")).try_cast("timestamp"))


def to_text(c: Column, dtype: T.DataType) -> Column:
    """Text columns are kept exactly as landed."""
    return c if _is_text(dtype) else c.cast("string")


CONVERTERS = {
    "int": to_int,
    "bigint": to_bigint,
    "decimal": to_decimal,
    "date": to_date,
    "timestamp": to_utc_timestamp_text,
    "string": to_text,
}


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a DATE (2024-02-29 gives 20240229)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
