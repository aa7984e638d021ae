"""Type translation rules, as small broadcast rule tables.

Two rule sets are kept: the target warehouse's renames, used to render its DDL, and the cluster's
own column types, used to create Spark tables.  Both match the source type name exactly and
case-sensitively; a name with no rule is reported rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source type name -> target warehouse type name.  Any other name passes through unchanged.
WAREHOUSE_RENAMES = [
    ("INTEGER", "INT64"),
    ("DOUBLE", "FLOAT64"),
    ("NUMBER", "NUMERIC"),
    ("VARCHAR", "STRING"),
    ("TEXT", "STRING"),
    ("VARIANT", "STRING"),
]

# Source type name -> Spark type; NUMBER takes its precision and scale from the catalog.
SPARK_TYPES = [
    ("INTEGER", "bigint"),
    ("NUMBER", "decimal"),
    ("DOUBLE", "double"),
    ("FLOAT", "double"),
    ("VARCHAR", "string"),
    ("TEXT", "string"),
    ("VARIANT", "string"),
    ("OBJECT", "string"),
    ("DATE", "date"),
    ("TIMESTAMP_NTZ", "timestamp_ntz"),
    ("TIMESTAMP_TZ", "timestamp"),
    ("BOOLEAN", "boolean"),
    ("BINARY", "binary"),
    ("ARRAY", "array<string>"),
]

# Precision and scale for a NUMBER whose catalog entry leaves them NULL.
DEFAULT_PRECISION = 38
DEFAULT_SCALE = 9


def warehouse_type(data_type: Column) -> Column:
    """The target warehouse type for a source type name, as one CASE expression."""
    out = None
    for source, target in WAREHOUSE_RENAMES:
        out = (F.when(data_type == source, F.lit(target)) if out is None
               else out.when(data_type == source, F.lit(target)))
    return out.otherwise(data_type)


def warehouse_mapped(data_type: Column) -> Column:
    return data_type.isin([s for s, _ in WAREHOUSE_RENAMES])


def spark_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """The Spark type name for a source type, NULL when no rule covers it."""
    out = None
    for source, target in SPARK_TYPES:
        if target == "decimal":
            value = F.format_string(
                "decimal(%d,%d)",
                F.coalesce(precision, F.lit(DEFAULT_PRECISION)),
                F.coalesce(scale, F.lit(DEFAULT_SCALE)),
            )
        else:
            value = F.lit(target)
        out = F.when(data_type == source, value) if out is None else out.when(data_type == source, value)
    return out


def constraint_text(is_nullable: Column) -> Column:
    """'NOT NULL' for exactly 'NO', the empty string for exactly 'YES', anything else unchanged."""
    return F.when(is_nullable == "NO", F.lit("NOT NULL")).when(is_nullable == "YES", F.lit("")).otherwise(is_nullable)


_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_DIGITS = [3, 5, 10, 19]


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds every value of both types exactly, or None if neither widens to the other.

    Whole numbers widen to longer ones and to decimals with room for them, float to double, and decimals to
    decimals with as many digits on both sides of the point.  Length limits of text do not matter.
    """
    text = (T.StringType, T.CharType, T.VarcharType)
    if isinstance(a, text) and isinstance(b, text):
        return T.StringType()
    if _shape(a) == _shape(b):
        return a
    for narrow, wide in ((a, b), (b, a)):
        if narrow in _WHOLE and wide in _WHOLE and _WHOLE.index(narrow) < _WHOLE.index(wide):
            return wide
        if isinstance(narrow, T.FloatType) and isinstance(wide, T.DoubleType):
            return wide
        if isinstance(wide, T.DecimalType):
            whole = wide.precision - wide.scale
            if narrow in _WHOLE and whole >= _DIGITS[_WHOLE.index(narrow)]:
                return wide
            if isinstance(narrow, T.DecimalType) and wide.scale >= narrow.scale and whole >= narrow.precision - narrow.scale:
                return wide
    return None


def _shape(kind: T.DataType) -> str:
    """A type's text, which leaves out whether values inside it may be NULL."""
    return kind.simpleString()
