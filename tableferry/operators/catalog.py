"""The source catalog as tables.

A warehouse's ``information_schema`` becomes two DataFrames: ``tables`` (one row per table or
view) and ``columns`` (one row per column).  Exports of a live catalog overlap, so the column
table may hold repeated rows; operators that need one row per column de-duplicate explicitly.
Names are matched exactly - case, white space and Unicode included - because that is how the
source system tells tables apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_TABLE = "BASE TABLE"
KEY = ["table_schema", "table_name"]

COLUMN_FIELDS = ["table_catalog", "table_schema", "table_name", "column_name", "ordinal_position", "data_type", "is_nullable"]


def base_tables_of(tables: DataFrame) -> DataFrame:
    """Rows of the table catalog that are base tables (not views, external or temporary tables)."""
    return tables.where(F.col("table_type") == BASE_TABLE)


def base_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Every column row of every base table, ordered by schema, table and position.

    Repeated column rows stay repeated; columns of views and of tables missing from the table
    catalog are left out.
    """
    t = base_tables_of(tables).select(*KEY, "table_catalog")
    joined = columns.select(*KEY, "column_name", "ordinal_position", "data_type", "is_nullable").join(t, KEY)
    return joined.select(
        "table_schema", "table_catalog", "table_name", "column_name", "ordinal_position", "data_type", "is_nullable"
    ).orderBy("table_schema", "table_name", "ordinal_position")


def base_tables(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Base tables with at least one column, once each, as schema, catalog and table name."""
    return (
        base_tables_of(tables)
        .join(columns.select(*KEY), KEY, "left_semi")
        .select("table_schema", "table_catalog", "table_name")
    )


def schema_tables(columns: DataFrame, schema: str) -> DataFrame:
    """Distinct tables of one schema as the column catalog sees them, views included."""
    return (
        columns.where(F.col("table_schema") == F.lit(schema))
        .select("table_catalog", "table_schema", "table_name")
        .distinct()
    )


def schema_table_list(tables: DataFrame, schema: str) -> DataFrame:
    """Distinct tables of one schema as the table catalog lists them, of any table type."""
    return (
        tables.where(F.col("table_schema") == F.lit(schema))
        .select("table_catalog", "table_schema", "table_name")
        .distinct()
    )


def dedup(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed: NULL equals NULL, text is compared exactly."""
    return df.dropDuplicates()


def from_jdbc_view(view: DataFrame) -> DataFrame:
    """A database's ``INFORMATION_SCHEMA.COLUMNS`` view, in upper case, as the standard column shape."""
    upper = {c.upper(): c for c in view.columns}
    return view.select([F.col(upper[c.upper()]).alias(c) for c in COLUMN_FIELDS])
