"""Canonical values, value text and type tests.

Two copies of a table are compared by value, not by representation: NaN equals NaN, -0.0 equals
0.0, maps compare by their sorted entries and semi-structured values by their JSON text.  The same
canonical forms give the profile its distinct values, extremes and frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"
# A decimal number written as text: optional sign, digits, optional fraction and exponent,
# surrounded by optional white space.
DECIMAL_TEXT = (
    f"^{WHITESPACE_CLASS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(name: str) -> Column:
    """A column by its exact name; dots, spaces and back-ticks in the name are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.CharType, T.VarcharType))


def _is_variant(dt: T.DataType) -> bool:
    return type(dt).__name__ == "VariantType"


def canonical(c: Column, dt: T.DataType) -> Column:
    """A value of ``c`` that groups, sorts and compares by meaning rather than representation.

    Floating-point zero loses its sign (grouping already treats NaN as one value); maps become
    their entries sorted by key; semi-structured values become JSON text.  Other types are kept,
    so order and equality stay those of the column's own type.
    """
    if is_floating(dt):
        return F.when(c == F.lit(0.0).cast(dt), F.lit(0.0).cast(dt)).otherwise(c)
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    if _is_variant(dt):
        return F.to_json(c)
    return c


def utc_text(c: Column) -> Column:
    """Timestamp text as CAST AS STRING writes it in UTC, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ)).cast("string")


def value_text(c: Column, dt: T.DataType) -> Column:
    """A value as text, the way CAST AS STRING writes it with session time zone UTC."""
    if isinstance(dt, T.TimestampType):
        return utc_text(c)
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


WHITESPACE_CHARS = " \t\n\r\x0b\f"


def whitespace_only(c: Column) -> Column:
    """Strings of one or more ASCII white-space characters and nothing else.

    Trimming stops at the first other character, so long text costs almost nothing; a regular
    expression would scan every position of it.
    """
    return (F.length(c) > 0) & (F.length(F.trim(c, F.lit(WHITESPACE_CHARS))) == 0)


def number_value(c: Column, dt: T.DataType) -> Column | None:
    """The column as a number for moments: numbers as they are, numeric text parsed, else None.

    Text is parsed only when it reads as a decimal number (``DECIMAL_TEXT``); a look at its first
    non-blank character rules most other text out before the full pattern is tried.
    """
    if isinstance(dt, T.DecimalType):
        return c
    if is_numeric(dt):
        return c.cast("double") if not is_floating(dt) else c
    if is_string(dt):
        trimmed = F.trim(c, F.lit(WHITESPACE_CHARS))
        plausible = F.substring(trimmed, 1, 1).isin(list("0123456789+-."))
        return F.when(plausible & c.rlike(DECIMAL_TEXT), trimmed.cast("double"))
    return None


def null_or_nan(c: Column, dt: T.DataType) -> Column:
    """NULL, or NaN for float and double columns."""
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def utc_month(timestamp: str) -> Column:
    """The first day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(F.col(timestamp)) / 86_400_000_000).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")
