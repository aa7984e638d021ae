"""Where jobs keep intermediate tables.

Jobs that must cut lineage or hand a table from one step to the next write it under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  Nothing is ever written to a
machine-local temporary folder, so a lost executor never takes an intermediate result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes a query's shuffle files when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the cluster names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, object store) "
            "for intermediate tables"
        )
    return base.rstrip("/")


def work_area(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tableferry/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, cutting its lineage.

    Spark deletes the shuffle files of the write as soon as it ends.  Otherwise they would stay until the driver collects
    its garbage, and those of a job's steps would fill the disks together.
    """
    path = work_area(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
