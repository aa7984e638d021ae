"""Live views of the audit log while its events stream in.

Events arrive in ``logged_at`` order, so some arrive after events with a higher ``seq``, and some
arrive twice.  Both jobs keep, per key, the event with the highest (seq, event_id) seen so far as
a streaming ``max(struct(...))`` aggregate: a late event with a lower seq never replaces a higher
one, and a repeated event changes nothing.  The aggregate's state lives in the checkpoint, so a
stopped job restarts from its saved progress and reaches the same result.

Each micro-batch publishes the complete current view in a new folder under the output, so readers of an
older one are not disturbed; ``read_view`` reads the newest.  The view is one row per table (or per run),
bounded by the catalog's size, never by the data copied.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.ledger import KEY, STATE_COLUMNS
from tableferry.sources.lake import filesystem

#: Views that a running stream leaves for readers; it deletes its own older ones.
KEPT_VIEWS = 10


def read_view(spark: SparkSession, output: str) -> DataFrame:
    """The newest view that was published whole under ``output``."""
    fs, folder = filesystem(spark, output)
    views = sorted((f.getPath().toString() for f in fs.listStatus(folder)), reverse=True)
    for path in views:
        if fs.exists(filesystem(spark, f"{path}/_SUCCESS")[1]):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no view was published under {output} yet")


def _start(
    latest: DataFrame, view: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{output}/view-{time.time_ns():020d}"
        view(batch).write.parquet(path)
        made.append(path)
        if len(made) > KEPT_VIEWS:
            fs, old = filesystem(batch.sparkSession, made.pop(0))
            fs.delete(old, True)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def audit_state_stream(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish under ``output`` the current state of every logged table (see ``current_state``)."""
    rest = [c for c in STATE_COLUMNS if c not in KEY + ["seq", "event_id"]]
    latest = events.groupBy(*KEY).agg(F.max(F.struct("seq", "event_id", *rest)).alias("e"))

    def view(batch: DataFrame) -> DataFrame:
        return batch.select(*KEY, *[F.col(f"e.{c}").alias(c) for c in STATE_COLUMNS if c not in KEY])

    return _start(latest, view, output, checkpoint, available_now)


def run_progress_stream(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish under ``output``, per run, how many tables ended F, E, L or N within that run."""
    latest = events.groupBy("run_id", *KEY).agg(F.max(F.struct("seq", "event_id", "status")).alias("e"))

    def view(batch: DataFrame) -> DataFrame:
        status = F.col("e.status")
        return batch.groupBy("run_id").agg(
            F.count(F.lit(1)).cast("long").alias("num_tables"),
            F.count_if(status == "F").cast("long").alias("finished"),
            F.count_if(status == "E").cast("long").alias("errors"),
            F.count_if(status == "L").cast("long").alias("loading"),
            F.count_if(status == "N").cast("long").alias("not_started"),
        )

    return _start(latest, view, output, checkpoint, available_now)
