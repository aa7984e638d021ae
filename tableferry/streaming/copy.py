"""Continuous copy of a table that arrives as files in a landing folder.

The file source reads each new file once with the source's schema, and the file sink commits each
micro-batch atomically in its ``_spark_metadata`` log; together with the checkpoint this gives
exactly-once copies across stops and restarts: a file processed before a stop is not copied
again, and a batch interrupted half-way is redone without leaving its partial files visible to
readers of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def copy_files_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start copying every file that lands in ``landing`` into the folder ``target``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_copy(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a streamed copy (only files recorded in its metadata log)."""
    return spark.read.schema(schema).parquet(target)
