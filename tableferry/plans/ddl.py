"""Creating the targets: namespaces and empty tables, from the manifest and the source catalog.

The plan - which tables, under which names, with which columns and partition column - is computed
by the scope and schema operators as DataFrames.  Only the resulting per-table definitions (names,
column names and types, bounded by the size of the catalog, never by the data) reach the driver,
which then issues one create per namespace and per table.  A failing table is reported and the
others carry on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.operators.catalog import KEY
from tableferry.functions.types import spark_type
from tableferry.operators.schema import base_table_columns
from tableferry.operators.scope import DEFAULT_SCHEMA, namespaces, table_plan
from tableferry.sources.lake import LakeTable, filesystem, path_segment

OUTCOME = "table_schema string, table_name string, status string, error string"


class LakeCatalog:
    """Target namespaces and tables as folders: ``root/<namespace>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/{path_segment(namespace)}"

    def create_namespace(self, namespace: str) -> bool:
        """Create the namespace when absent; True when this call created it."""
        fs, p = filesystem(self.spark, self.namespace_path(namespace))
        if fs.exists(p):
            return False
        fs.mkdirs(p)
        return True

    def table(self, namespace: str, table: str) -> LakeTable:
        return LakeTable(
            self.spark, f"{self.namespace_path(namespace)}/{path_segment(table)}", name=(namespace, table)
        )


def create_namespaces(
    catalog: LakeCatalog, tables: DataFrame, manifest: DataFrame, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Create each in-scope namespace if absent; one row per namespace with ``created``."""
    names = [r[0] for r in namespaces(tables, manifest, default_schema).collect()]
    rows = [(n, catalog.create_namespace(n)) for n in names]
    return catalog.spark.createDataFrame(rows, "namespace string, created boolean")


def _in_parallel(fn, items: list, parallelism: int) -> list:
    """Apply ``fn`` to every item on a few driver threads; each call submits its own small Spark job."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))


def _table_specs(tables: DataFrame, columns: DataFrame, manifest: DataFrame, default_schema: str) -> list:
    """Per in-scope table: plan fields and its typed columns in ordinal order."""
    plan = table_plan(tables, columns, manifest, default_schema)
    st = spark_type(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale"))
    cols = base_table_columns(tables, columns).groupBy(*KEY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "ordinal_position",
                    "column_name",
                    st.alias("spark_type"),
                    st.isNotNull().alias("mapped"),
                    (F.col("is_nullable") != "NO").alias("nullable"),
                    "data_type",
                )
            )
        ).alias("cols")
    )
    return plan.join(cols, KEY, "left").collect()


def create_tables(
    catalog: LakeCatalog, tables: DataFrame, columns: DataFrame, manifest: DataFrame,
    default_schema: str = DEFAULT_SCHEMA, unmapped_as_string: bool = False, parallelism: int = 8,
) -> DataFrame:
    """Create or replace each in-scope table empty, typed by the Spark rules, partitioned when set.

    status is 'rejected' on conflicting partition columns, 'failed' when the partition column is
    not a column of the table (case ignored) or a type has no rule, else 'created'.  With
    ``unmapped_as_string`` a type without a rule is carried as text instead of failing.
    """
    specs = _table_specs(tables, columns, manifest, default_schema)
    results = _in_parallel(lambda r: _create_one(catalog, r, unmapped_as_string), specs, parallelism)
    outcomes = [(r["table_schema"], r["table_name"], status, error) for r, (status, error) in zip(specs, results)]
    return catalog.spark.createDataFrame(outcomes, OUTCOME)


@lru_cache(maxsize=1000)
def _data_type(text: str) -> T.DataType:
    """A type by its name, which Spark parses; a catalog uses few types for many columns."""
    return T.DataType.fromDDL(text)


def _create_one(catalog: LakeCatalog, r, unmapped_as_string: bool) -> tuple[str, str | None]:
    if r["conflict"]:
        return "rejected", "manifest lines disagree on the partition column"
    cols = r["cols"] or []
    part = r["partition_column"]
    by_lower = {c["column_name"].lower(): c["column_name"] for c in cols}
    if part is not None and part.lower() not in by_lower:
        return "failed", f"partition column {part!r} is not a column of {r['table_schema']}.{r['table_name']}"
    unmapped = [c for c in cols if not c["mapped"]]
    if unmapped and not unmapped_as_string:
        names = ", ".join(f"{c['column_name']} {c['data_type']}" for c in unmapped)
        return "failed", f"no type rule for: {names}"
    fields = [
        T.StructField(
            c["column_name"], _data_type(c["spark_type"]) if c["mapped"] else T.StringType(), c["nullable"]
        )
        for c in cols
    ]
    try:
        target = catalog.table(r["table_schema"], r["target_table"])
        target.create(T.StructType(fields), [by_lower[part.lower()]] if part is not None else None)
    except Exception as e:
        return "failed", f"creating {r['table_schema']}.{r['target_table']} failed: {e}"
    return "created", None


def create_target_tables(
    catalog: LakeCatalog, tables: DataFrame, columns: DataFrame, manifest: DataFrame,
    default_schema: str = DEFAULT_SCHEMA, parallelism: int = 8,
) -> DataFrame:
    """The whole DDL job: validate the manifest, create namespaces, then every in-scope table.

    One row per in-scope table with its target name, partition column, warehouse DDL and status.
    Types without a Spark rule are carried as text, so only manifest problems stop a table.
    """
    required = {"entry_id", "schema_name", "source_tab", "destination_tab", "partition_col"}
    missing = required - set(manifest.columns)
    if missing:
        raise ValueError(f"manifest lacks columns {sorted(missing)}")
    manifest = manifest.where(F.col("source_tab").isNotNull() & (F.col("source_tab") != ""))
    create_namespaces(catalog, tables, manifest, default_schema)
    specs = _table_specs(tables, columns, manifest, default_schema)
    results = _in_parallel(lambda r: _create_one(catalog, r, unmapped_as_string=True), specs, parallelism)
    rows = []
    for r, (status, _) in zip(specs, results):
        part = None if r["conflict"] else r["partition_column"]
        rows.append((r["table_schema"], r["table_name"], r["target_table"], part, r["ddl"], status))
    return catalog.spark.createDataFrame(
        rows,
        "table_schema string, table_name string, target_table string, partition_column string, ddl string, status string",
    )
