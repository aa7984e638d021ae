"""Schema translation: source column types to target types, column definitions and DDL text.

All translation is done by column expressions over the column catalog, so a whole estate is
translated in one query.  Two rule sets exist (see ``tableferry.functions.types``): the target
warehouse's six renames, used for its DDL, and the cluster's own types, used to create Spark
tables.  Neither guesses: names without a rule pass through (warehouse) or are reported (Spark).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.types import constraint_text, spark_type, warehouse_mapped, warehouse_type
from tableferry.functions.values import col
from tableferry.operators.catalog import KEY, base_tables_of


def map_types(columns: DataFrame) -> DataFrame:
    """One row per distinct source type name with its warehouse type and whether a rule applied."""
    d = columns.select("data_type").distinct()
    return d.select(
        "data_type", warehouse_type(F.col("data_type")).alias("target_type"), warehouse_mapped(F.col("data_type")).alias("mapped")
    )


def map_nullability(columns: DataFrame) -> DataFrame:
    """One row per distinct nullability flag with its constraint text."""
    d = columns.select("is_nullable").distinct()
    return d.select("is_nullable", constraint_text(F.col("is_nullable")).alias("constraint_text"))


def column_definition() -> F.Column:
    """'name TYPE' plus ' NOT NULL' when the source forbids NULL, with no trailing space."""
    return F.concat(
        F.col("column_name"),
        F.lit(" "),
        warehouse_type(F.col("data_type")),
        F.when(F.col("is_nullable") == "NO", F.lit(" NOT NULL")).otherwise(F.lit("")),
    )


def base_table_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct column rows of tables the catalog lists as base tables."""
    return columns.dropDuplicates().join(base_tables_of(tables).select(*KEY), KEY, "left_semi")


def column_defs(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each base-table column rendered as a warehouse column definition."""
    return base_table_columns(tables, columns).select(
        "table_schema", "table_name", "ordinal_position", "column_name", column_definition().alias("column_def")
    )


def column_lists(defs: DataFrame) -> DataFrame:
    """Per table, its column definitions joined with ', ' in ascending ordinal position.

    The list for one table is bounded by the number of columns a table may have, so it is
    assembled by one aggregate per table; nothing grows with the number of rows of the data.
    """
    return defs.groupBy(*KEY).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("ordinal_position", "column_def"))), lambda x: x["column_def"]
            ),
            ", ",
        ).alias("column_list"),
        F.count(F.lit(1)).cast("long").alias("num_columns"),
    )


def spark_types(columns: DataFrame) -> DataFrame:
    """Each distinct column row with its Spark type, whether a rule applied and its nullability."""
    d = columns.dropDuplicates()
    st = spark_type(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale"))
    return d.select(
        "column_id",
        "table_schema",
        "table_name",
        "column_name",
        "data_type",
        st.alias("spark_type"),
        st.isNotNull().alias("mapped"),
        (F.col("is_nullable") != "NO").alias("nullable"),
    )


def unmapped_types(columns: DataFrame) -> DataFrame:
    """Source type names no Spark rule covers, with the columns and tables that use them."""
    u = spark_types(columns).where(~F.col("mapped"))
    return u.groupBy("data_type").agg(
        F.count_distinct("column_id").cast("long").alias("num_columns"),
        F.count_distinct("table_schema", "table_name").cast("long").alias("num_tables"),
    )


def ddl_text(schema: F.Column, target: F.Column, column_list: F.Column, partition: F.Column) -> F.Column:
    """CREATE OR REPLACE TABLE in the warehouse dialect; identifiers are written as they are."""
    return F.concat(
        F.lit("CREATE OR REPLACE TABLE "),
        schema,
        F.lit("."),
        target,
        F.lit(" ("),
        F.coalesce(column_list, F.lit("")),
        F.lit(")"),
        F.when(partition.isNotNull(), F.concat(F.lit(" PARTITION BY "), partition)).otherwise(F.lit("")),
    )


def compare_schemas(source: DataFrame, target: DataFrame) -> DataFrame:
    """Column by column: missing, extra, type changed, moved or the same."""
    s = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(source.schema.fields)}
    t = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(target.schema.fields)}
    rows = []
    for name in list(s) + [n for n in t if n not in s]:
        sp, st = s.get(name, (None, None))
        tp, tt = t.get(name, (None, None))
        if tp is None:
            verdict = "missing"
        elif sp is None:
            verdict = "extra"
        elif st != tt:
            verdict = "type_changed"
        elif sp != tp:
            verdict = "moved"
        else:
            verdict = "same"
        rows.append((name, st, tt, sp, tp, verdict))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("source_type", T.StringType()),
            T.StructField("target_type", T.StringType()),
            T.StructField("source_position", T.IntegerType()),
            T.StructField("target_position", T.IntegerType()),
            T.StructField("verdict", T.StringType()),
        ]
    )
    return source.sparkSession.createDataFrame(rows, schema)


def _lost(c: Column, source: T.DataType, target: str) -> Column:
    """Whether a value that is not NULL has no equal value in the ``target`` type."""
    text = re.fullmatch(r"(?:var)?char\((\d+)\)", target)
    if text:
        return F.char_length(c.cast("string")) > int(text[1])
    if isinstance(source, T.TimestampType) and target == "date":
        return F.unix_micros(c) % 86_400_000_000 != 0
    if isinstance(source, T.DateType) and target == "timestamp":
        return F.lit(False)
    kept = c.try_cast(target).try_cast(source).eqNullSafe(c)
    if isinstance(source, (T.IntegerType, T.LongType)) and target in ("float", "double"):
        # The largest whole numbers round up to one past the range, which casts back to the largest again.
        kept &= c.cast(target) < 2.0 ** (31 if isinstance(source, T.IntegerType) else 63)
    return ~kept


def type_change_loss(df: DataFrame, planned: dict[str, str]) -> DataFrame:
    """For each planned column type, how many values it cannot hold unchanged; one pass over the table.

    A value is kept if it comes back equal from the target type.  Text must fit the length, trailing spaces
    included.  A time is kept as a date only at midnight UTC, and a date as a time always.
    """
    counts, rows = [], []
    for i, (name, target) in enumerate(planned.items()):
        source = df.schema[name].dataType
        lost = F.count_if(col(name).isNotNull() & _lost(col(name), source, target))
        counts += [F.count(col(name)).alias(f"n{i}"), lost.alias(f"lost{i}")]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(source.simpleString()).alias("source_type"),
            F.lit(target).alias("target_type"), F.col(f"n{i}").alias("num_values"), F.col(f"lost{i}").alias("lost_values"),
            (F.col(f"lost{i}") == 0).alias("safe"),
        ))
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def check_targets(created: DataFrame, columns: DataFrame, actual: DataFrame) -> DataFrame:
    """The columns that the source catalog lists for ``created`` tables against those that the targets have.

    ``created`` holds table_schema, table_name, target_table and partition_column; ``actual`` is what
    ``sources.lake.definitions`` reads.  Names match exactly, only the partition column ignores case.
    """
    expected = columns.dropDuplicates().join(
        created.select("table_schema", "table_name", "target_table", "partition_column"), ["table_schema", "table_name"]
    ).select(
        "column_id", "table_schema", "table_name", "target_table", "column_name",
        F.coalesce(
            spark_type(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")), F.lit("string")
        ).alias("expected_type"),
        (F.col("is_nullable") != "NO").alias("expected_nullable"),
        F.coalesce(F.lower("column_name") == F.lower("partition_column"), F.lit(False)).alias("expected_partition"),
    )

    def differs(what: str) -> Column:
        return F.col(f"expected_{what}") != F.col(f"actual_{what}")

    verdict = (
        F.when(F.col("actual_type").isNull(), "missing").when(differs("type"), "type")
        .when(differs("nullable"), "nullability").when(differs("partition"), "partitioning").otherwise("same")
    )
    return expected.join(actual, ["table_schema", "target_table", "column_name"], "left").select(
        "column_id", "table_schema", "table_name", "column_name", "expected_type", "actual_type", "expected_nullable",
        "actual_nullable", "expected_partition", "actual_partition", verdict.alias("verdict"),
    )
