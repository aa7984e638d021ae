"""Tables in the cluster's table catalog, found by name with ``spark.table`` and in SQL.

``CatalogEndpoint`` lets the copy jobs create and fill such tables.  ``PublishedTable`` is a name that readers use while
its rows are replaced: the name is a view of one stored version, and replacing the view is a single change in
the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableferry.functions.values import col
from tableferry.sources.endpoints import Endpoint
from tableferry.sources.lake import LakeTable


def quoted(*parts: str) -> str:
    """A name of several parts as SQL writes it."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts if p)


class CatalogEndpoint(Endpoint):
    """Tables of the cluster's catalog; a schema is one of its namespaces.

    ``catalog`` names one that is not the session's current one.  ``location`` is a folder for new namespaces, which
    otherwise lie in the warehouse.  Many catalogs ignore the case of names, so names that differ only in case are
    taken for the same table.
    """

    name = "catalog"

    def __init__(self, spark: SparkSession, catalog: str = "", fmt: str = "parquet", location: str | None = None):
        self.spark, self.catalog, self.fmt, self.location = spark, catalog, fmt, location

    def address(self, schema: str, table: str) -> str:
        return quoted(self.catalog, schema, table).lower()

    def create_namespace(self, schema: str) -> bool:
        """Create the namespace when absent; True when this call created it."""
        name = quoted(self.catalog, schema)
        if self.spark.catalog.databaseExists(name):
            return False
        place = f" LOCATION '{self.location}/{schema.lower()}'" if self.location else ""
        self.spark.sql(f"CREATE NAMESPACE {name}{place}")
        return True

    def create(self, schema: str, table: str, columns: T.StructType, partition_by: str | Sequence[str] | None = None) -> None:
        """Create or replace the table, empty; the namespace too if it is absent."""
        self.create_namespace(schema)
        writer = self.spark.createDataFrame([], columns).write.format(self.fmt).mode("overwrite")
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        (writer.partitionBy(*parts) if parts else writer).saveAsTable(self.address(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(self.address(schema, table))

    def write(self, df: DataFrame, schema: str, table: str, mode: str = "append") -> None:
        """Write rows, columns taken by name; a table that does not exist is created with their types."""
        exists = self.spark.catalog.tableExists(self.address(schema, table))
        if exists and mode in ("error", "errorifexists"):
            raise RuntimeError(f"target {schema}.{table} already exists")
        if exists and mode == "ignore":
            return
        if not exists or mode == "overwrite" and self.read(schema, table).schema != df.schema:
            self.create(schema, table, df.schema)
        columns = self.read(schema, table).columns
        df.select([col(c) for c in columns]).write.insertInto(self.address(schema, table), overwrite=mode == "overwrite")

    def truncate(self, schema: str, table: str) -> None:
        if self.spark.catalog.tableExists(self.address(schema, table)):
            self.spark.sql(f"TRUNCATE TABLE {self.address(schema, table)}")


class PublishedTable:
    """A table that readers find as ``namespace.name``, and its stored versions under the folder ``root``.

    Versions are never changed once they are published, so a query that began on an older one ends on it.
    """

    def __init__(self, spark: SparkSession, namespace: str, name: str, root: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), quoted(namespace, name)
        self._version_name = lambda version: quoted(namespace, f"{name}__{version.path[-12:]}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def new_version(self, schema: T.StructType) -> LakeTable:
        """An empty table beside the published one."""
        return LakeTable(self.spark, f"{self.root}/version-{uuid.uuid4().hex[:12]}").create(schema)

    def publish(self, version: LakeTable) -> None:
        """Let the name stand for ``version`` from now on, in one step."""
        name = self._version_name(version)
        self.spark.catalog.createTable(name, version.data_path, version.fmt, version.schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {name}")
