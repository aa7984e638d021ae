"""The manifest against the catalog: what to copy, where, and how.

The manifest is a list of lines ``(schema_name, source_tab, destination_tab, partition_col)``
written by people, so it is dirty: schemas may be missing, lines repeat or contradict each other,
and some name tables that do not exist.  These operators decide, with exact text matching, which
catalog tables are in scope, what each one's target and partition column are, and which manifest
lines must be set aside.  Every decision is a join or an aggregate over the two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.catalog import KEY, base_tables_of
from tableferry.operators.schema import column_defs, column_lists, ddl_text

DEFAULT_SCHEMA = "SALES_0000"


def manifest_schema(default_schema: str) -> Column:
    """The line's schema, or the default when the cell is NULL or empty."""
    s = F.col("schema_name")
    return F.when(s.isNull() | (s == ""), F.lit(default_schema)).otherwise(s)


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def keyed_manifest(manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Manifest lines with ``table_schema`` and ``table_name`` resolved, other columns kept."""
    return manifest.withColumns(
        {"table_schema": manifest_schema(default_schema), "table_name": F.col("source_tab")}
    )


def work_list(manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Distinct (table_schema, table_name) of lines naming a table; text kept exactly."""
    m = keyed_manifest(manifest, default_schema)
    return m.where(F.col("source_tab").isNotNull() & (F.col("source_tab") != "")).select(*KEY).distinct()


def namespaces(tables: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Schemas holding base tables that the manifest also names: the target namespaces."""
    m = keyed_manifest(manifest, default_schema).select("table_schema")
    return base_tables_of(tables).select("table_schema").join(m, "table_schema", "left_semi").distinct()


def tables_in_scope(tables: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Base tables that some manifest line names exactly by schema and table, once each."""
    m = keyed_manifest(manifest, default_schema).select(*KEY)
    return (
        base_tables_of(tables)
        .join(m, KEY, "left_semi")
        .select("table_catalog", "table_schema", "table_name", "table_id")
    )


def _partition_choice(manifest: DataFrame, default_schema: str) -> DataFrame:
    """Per manifest key: the single partition column asked for, or a conflict."""
    m = keyed_manifest(manifest, default_schema).withColumn("p", _blank_to_null(F.col("partition_col")))
    entries = F.count_distinct(F.col("p")) + F.max(F.col("p").isNull()).cast("long")
    return m.groupBy(*KEY).agg(entries.alias("entries"), F.max("p").alias("p")).select(
        *KEY,
        F.when(F.col("entries") == 1, F.col("p")).alias("partition_column"),
        (F.col("entries") > 1).alias("conflict"),
    )


def partition_columns(tables: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """For each in-scope table, the partition column its manifest lines agree on, or a conflict."""
    scope = tables_in_scope(tables, manifest, default_schema).select(*KEY).distinct()
    return scope.join(_partition_choice(manifest, default_schema), KEY, "left").select(
        *KEY, "partition_column", F.coalesce(F.col("conflict"), F.lit(False)).alias("conflict")
    )


def target_names(manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Per manifest key, the target table: its one distinct non-empty destination, else the source name."""
    m = keyed_manifest(manifest, default_schema).withColumn("d", _blank_to_null(F.col("destination_tab")))
    return m.groupBy(*KEY).agg(F.count_distinct("d").alias("nd"), F.max("d").alias("d")).select(
        *KEY, F.when(F.col("nd") == 1, F.col("d")).otherwise(F.col("table_name")).alias("target_table")
    )


def copy_plan(manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The work list with each table's target name and the partition column its lines ask for, or a conflict."""
    return (
        work_list(manifest, default_schema)
        .join(target_names(manifest, default_schema), KEY)
        .join(_partition_choice(manifest, default_schema), KEY)
    )


def table_plan(
    tables: DataFrame, columns: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """One row per in-scope table: target name, column list, partition column, conflict and DDL text."""
    scope = tables_in_scope(tables, manifest, default_schema).select(*KEY).distinct()
    lists = column_lists(column_defs(tables, columns))
    plan = (
        scope.join(target_names(manifest, default_schema), KEY, "left")
        .join(partition_columns(tables, manifest, default_schema), KEY, "left")
        .join(lists, KEY, "left")
    )
    return plan.withColumn(
        "ddl", ddl_text(F.col("table_schema"), F.col("target_table"), F.col("column_list"), F.col("partition_column"))
    )


def schema_ddl(tables: DataFrame, columns: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The warehouse CREATE OR REPLACE statement of every in-scope table."""
    return table_plan(tables, columns, manifest, default_schema).select(*KEY, "ddl")


def _lower_column_names(columns: DataFrame) -> DataFrame:
    return columns.select(*KEY, F.lower(F.col("column_name")).alias("lc")).distinct()


def validate_manifest(
    manifest: DataFrame, tables: DataFrame, columns: DataFrame, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """One verdict per manifest line, the first that applies:

    ``empty_table``, ``not_found``, ``not_base_table``, ``conflict`` (lines for the same table ask
    for different partition columns), ``bad_partition`` (no such column, case ignored),
    ``repeat`` (an earlier line says the same, where NULL and empty cells are alike), else ``ok``.
    """
    cell = lambda name: F.coalesce(F.col(name), F.lit(""))
    m = keyed_manifest(manifest, default_schema).withColumns(
        {"destination": cell("destination_tab"), "partition": cell("partition_col")}
    )
    found = tables.groupBy(*KEY).agg(
        F.lit(True).alias("found"), F.max(F.col("table_type") == "BASE TABLE").alias("is_base")
    )
    conflicts = _partition_choice(manifest, default_schema).select(*KEY, F.col("conflict").alias("conflicting"))
    p = _blank_to_null(F.col("partition_col"))
    has_col = (
        m.select(*KEY, F.lower(p).alias("lc")).where(F.col("lc").isNotNull()).distinct()
        .join(_lower_column_names(columns), KEY + ["lc"], "left_semi")
        .withColumn("col_found", F.lit(True))
    )
    repeat_key = [*KEY, "destination", "partition"]
    first = m.groupBy(*repeat_key).agg(F.min("entry_id").alias("first_id"))
    checked = (
        m.join(found, KEY, "left")
        .join(conflicts, KEY, "left")
        .withColumn("lc", F.lower(p))
        .join(has_col, KEY + ["lc"], "left")
        .join(first, repeat_key, "left")
    )
    verdict = (
        F.when(F.col("source_tab") == "", "empty_table")
        .when(F.col("found").isNull(), "not_found")
        .when(~F.col("is_base"), "not_base_table")
        .when(F.col("conflicting"), "conflict")
        .when(p.isNotNull() & F.col("col_found").isNull(), "bad_partition")
        .when(F.col("first_id") < F.col("entry_id"), "repeat")
        .otherwise("ok")
    )
    return checked.select("entry_id", "table_schema", "table_name", verdict.alias("verdict"))


def estate_inventory(
    tables: DataFrame, columns: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Per source schema: base tables, views, other objects, columns, wide tables, manifest coverage, rows."""
    per_schema = tables.groupBy("table_schema").agg(
        F.count_if(F.col("table_type") == "BASE TABLE").cast("long").alias("base_tables"),
        F.count_if(F.col("table_type") == "VIEW").cast("long").alias("views"),
        F.count_if(~F.col("table_type").isin("BASE TABLE", "VIEW")).cast("long").alias("other_tables"),
        F.coalesce(F.sum(F.when(F.col("table_type") == "BASE TABLE", F.col("row_count"))), F.lit(0))
        .cast("long")
        .alias("total_rows"),
    )
    known = columns.join(tables.select(*KEY), KEY, "left_semi")
    per_table = known.groupBy(*KEY).agg(F.count_distinct("column_id").alias("n"))
    col_counts = known.groupBy("table_schema").agg(F.count_distinct("column_id").cast("long").alias("columns"))
    wide = per_table.groupBy("table_schema").agg(F.count_if(F.col("n") > 64).cast("long").alias("wide_tables"))
    listed = (
        tables_in_scope(tables, manifest, default_schema)
        .groupBy("table_schema")
        .agg(F.count(F.lit(1)).cast("long").alias("in_manifest"))
    )
    out = per_schema.join(col_counts, "table_schema", "left").join(wide, "table_schema", "left").join(
        listed, "table_schema", "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "table_schema",
        "base_tables",
        "views",
        "other_tables",
        F.coalesce("columns", zero).alias("columns"),
        F.coalesce("wide_tables", zero).alias("wide_tables"),
        F.coalesce("in_manifest", zero).alias("in_manifest"),
        "total_rows",
    )
