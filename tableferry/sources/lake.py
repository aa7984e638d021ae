"""Lake folders: plain file sinks and managed lake tables.

``write_lake`` is the plain sink: a DataFrame written to ``storage/folder/filename`` with any save
mode, optionally partitioned.  A partitioned write first rebalances on the partition columns, so
each task writes few partition folders and AQE splits a partition that holds a hot value.

``LakeTable`` is a target table in a lake: its data folder plus a one-line definition (schema in
column order and partition columns).  The definition lets an empty or truncated table keep its
columns, types and partitioning - Parquet alone cannot describe a table with no files - and lets a
partitioned table be read back with its columns in their original order and partition values in
their declared types ('007' stays text, a date stays a date).
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import col


def _columns(partition_by: str | Sequence[str] | None) -> list[str]:
    if not partition_by:
        return []
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def write_lake(
    df: DataFrame,
    storage: str,
    folder: str,
    filename: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to ``storage/folder/filename``; returns the path written."""
    path = f"{storage.rstrip('/')}/{folder}/{filename}"
    write_path(df, path, mode, partition_by, fmt)
    return path


def write_path(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    parts = _columns(partition_by)
    if parts:
        df = df.hint("rebalance", *parts)
        df.write.format(fmt).mode(mode).partitionBy(*parts).save(path)
    else:
        df.write.format(fmt).mode(mode).save(path)


def read_lake(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a lake folder with a known schema, columns in the schema's order, taken by name."""
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select([col(f.name) for f in schema.fields])


@lru_cache(maxsize=1)
def _classes(jvm):
    """Hadoop's path and the reader of streams, looked up once, as every part of their names is a call to the JVM."""
    return jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (HDFS, object stores, local), and the path itself."""
    p = _classes(spark.sparkContext._jvm)[0](path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file from the driver, replacing it if present."""
    fs, p = filesystem(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """A small metadata file's text, or None when it does not exist."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return _classes(spark.sparkContext._jvm)[1].toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_has_files(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = filesystem(spark, path)
    fs.mkdirs(p)


#: Characters that paths or their patterns give a meaning, and the percent sign that escapes them.
_FORBIDDEN = re.compile(r"[/\\\\:%*?{}\[\]\x00-\x1f\x7f]|^\.+$|^$")


def path_segment(name: str) -> str:
    """A folder name for a schema or table name: the name itself, with what paths forbid as %XX.

    An empty name becomes ``%``, which no other name does.
    """
    return _FORBIDDEN.sub(lambda m: "".join(f"%{ord(c):02X}" for c in m[0]) or "%", name)


#: Partition folders stand for NULL by this name, and for empty text too.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _to_folder(c: Column) -> Column:
    """Partition text as a folder name that no other text has: what reads as NULL gets a trailing ``%``."""
    return F.when(c.rlike(f"\\A({_NULL_FOLDER})?%*\\z"), F.concat(c, F.lit("%"))).otherwise(c)


def _from_folder(c: Column) -> Column:
    return F.when(c.rlike(f"\\A({_NULL_FOLDER})?%+\\z"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def stored_names(names: Sequence[str]) -> list[str]:
    """The names under which columns are stored: their own, with a number where another differs from them only in case."""
    taken = {n.lower() for n in names}
    seen: set[str] = set()
    out = []
    for name in names:
        stored, n = name, 2
        while stored.lower() in seen or stored != name and stored.lower() in taken:
            stored, n = f"{name}_{n}", n + 1
        seen.add(stored.lower())
        out.append(stored)
    return out


class LakeTable:
    """A table in a lake folder: ``<path>/data`` holds the rows, ``<path>/definition.json`` the schema.

    ``name`` is the table's (namespace, table), kept in its definition.  Columns may differ only in the case of their names;
    they are stored under other names, and paired by position where a name does not tell them apart.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", name: tuple[str, str] | None = None):
        self.name = name
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self._definition: tuple[T.StructType, list[str]] | None = None

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def definition_path(self) -> str:
        return f"{self.path}/definition.json"

    def create(self, schema: T.StructType, partition_by: str | Sequence[str] | None = None) -> "LakeTable":
        """Create or replace the table, empty, with ``schema`` and partition columns."""
        parts = _columns(partition_by)
        missing = [p for p in parts if p not in schema.fieldNames()]
        if missing:
            raise ValueError(f"partition columns not in the table: {missing}")
        namespace, table = self.name or (None, None)
        columns = [{"name": f.name, "type": f.dataType.simpleString(), "nullable": f.nullable} for f in schema.fields]
        text = json.dumps({"namespace": namespace, "table": table, "schema": schema.jsonValue(), "partition_by": parts,
                           "columns": columns})
        write_text_file(self.spark, self.definition_path, text)
        self._definition = (schema, parts)
        if folder_has_files(self.spark, self.data_path):
            self.truncate()
        else:
            make_folder(self.spark, self.data_path)
        return self

    def exists(self) -> bool:
        return self._definition is not None or read_text_file(self.spark, self.definition_path) is not None

    def definition(self) -> tuple[T.StructType, list[str]]:
        if self._definition is None:
            text = read_text_file(self.spark, self.definition_path)
            if text is None:
                raise FileNotFoundError(f"no lake table at {self.path}")
            d = json.loads(text)
            self._definition = (T.StructType.fromJson(d["schema"]), list(d["partition_by"]))
        return self._definition

    @property
    def schema(self) -> T.StructType:
        return self.definition()[0]

    @property
    def partition_by(self) -> list[str]:
        return self.definition()[1]

    def _stored(self) -> tuple[T.StructType, list[str]]:
        """The schema and partition columns by the names that they are stored under."""
        schema, parts = self.definition()
        names = dict(zip(schema.fieldNames(), stored_names(schema.fieldNames())))
        return T.StructType([T.StructField(names[f.name], f.dataType, f.nullable) for f in schema.fields]), [names[p] for p in parts]

    def truncate(self) -> None:
        """Remove every row and keep the definition; returns once the table is empty."""
        schema, parts = self._stored()
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.format(self.fmt).mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(self.data_path)

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Write rows, columns taken by name and cast to the table's types."""
        schema, parts = self._stored()
        if self.schema.names != schema.names and df.columns == self.schema.names:
            df = df.toDF(*schema.names)
        rows = df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        rows = rows.select([_to_folder(col(f.name)).alias(f.name) if f.name in parts and isinstance(f.dataType, T.StringType) else col(f.name) for f in schema.fields])
        write_path(rows, self.data_path, mode, parts, self.fmt)

    def read(self) -> DataFrame:
        schema, parts = self._stored()
        in_folder = lambda f: f.name in parts and isinstance(f.dataType, T.StringType)
        rows = read_lake(self.spark, self.data_path, schema, self.fmt)
        rows = rows.select([_from_folder(col(f.name)).alias(f.name) if in_folder(f) else col(f.name) for f in schema.fields])
        return rows if schema.names == self.schema.names else rows.toDF(*self.schema.names)


def definitions(spark: SparkSession, root: str) -> DataFrame:
    """The named tables under ``root/<namespace>/<table>``, one row per column, from their definitions."""
    text = spark.read.text(f"{root.rstrip('/')}/*/*/definition.json", wholetext=True)
    kind = ("namespace string, table string, partition_by array<string>, "
            "columns array<struct<name string, type string, nullable boolean>>")
    return text.select(F.from_json("value", kind).alias("d")).select("d.*").select(
        F.col("namespace").alias("table_schema"), F.col("table").alias("target_table"), "partition_by", F.inline("columns")
    ).select(
        "table_schema", "target_table", F.col("name").alias("column_name"), F.col("type").alias("actual_type"),
        F.col("nullable").alias("actual_nullable"),
        F.array_contains("partition_by", F.col("name")).alias("actual_partition"),
    )
