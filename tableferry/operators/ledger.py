"""The migration audit log: an append-only ledger of per-table events.

Each copy of a table writes events - ``N`` not started, ``L`` loading, ``F`` finished and
reconciled, ``E`` loaded but reconciliation found a difference - and the current state of a table
is its event with the highest ``seq`` (ties broken by the larger ``event_id``).  Events are never
updated in place: an update is a new event with ``seq`` one above the key's previous highest, so
late, repeated or concurrent writers cannot lose a state, and a rerun reads exactly where the last
run stopped.

The state is one aggregate, ``max(struct(seq, event_id, ...))`` per key, which aggregates
partially before the shuffle; no key, however many events it has, makes a hot task.

A ``Ledger`` stores event batches as Parquet folders under one location; each append writes its
own folder, so appends never share a temporary directory.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["dataset", "table_name"]
COUNTS = ["source_count", "target_count", "total_unmatched_rows", "missing_rows", "extra_rows"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("finish", T.TimestampType()),
        *[T.StructField(c, T.LongType()) for c in COUNTS],
        T.StructField("error", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
STATE_COLUMNS = [c for c in EVENT_COLUMNS if c != "logged_at"]
SETTLED = ["F", "E"]
PENDING = ["N", "L"]


def timestamp(value: _dt.datetime | str | None) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def current_state(events: DataFrame) -> DataFrame:
    """The current state of every key: its event with the highest seq, then the larger event_id.

    Repeated identical events count once and arrival order does not matter.
    """
    rest = [c for c in STATE_COLUMNS if c not in KEY + ["seq", "event_id"]]
    latest = events.groupBy(*KEY).agg(F.max(F.struct("seq", "event_id", *rest)).alias("e"))
    return latest.select(*KEY, *[F.col(f"e.{c}").alias(c) for c in STATE_COLUMNS if c not in KEY])


def pending(state: DataFrame) -> DataFrame:
    """Keys whose current status is not started or loading."""
    return state.where(F.col("status").isin(PENDING)).select(*KEY)


def settled(state: DataFrame) -> DataFrame:
    """Keys whose current status is finished or in error."""
    return state.where(F.col("status").isin(SETTLED)).select(*KEY)


def resume_plan(work: DataFrame, state: DataFrame) -> DataFrame:
    """Work-list keys (table_schema, table_name) not yet settled; all of them for an empty log."""
    done = settled(state).select(F.col("dataset").alias("table_schema"), "table_name")
    return work.join(done, ["table_schema", "table_name"], "left_anti")


def run_summary(events: DataFrame) -> DataFrame:
    """Per run: tables touched, their final states within the run, time span and rows copied."""
    per_key = events.groupBy("run_id", *KEY).agg(
        F.max(F.struct("seq", "event_id", "status", "target_count")).alias("f"),
        F.min("start").alias("s0"),
        F.max("finish").alias("f1"),
    )
    status = F.col("f.status")
    return per_key.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("num_tables"),
        F.count_if(status == "F").cast("long").alias("finished"),
        F.count_if(status == "E").cast("long").alias("errors"),
        F.count_if(status == "L").cast("long").alias("loading"),
        F.count_if(status == "N").cast("long").alias("not_started"),
        F.min("s0").alias("first_start"),
        F.max("f1").alias("last_finish"),
        F.coalesce(F.sum(F.when(status.isin(SETTLED), F.col("f.target_count"))), F.lit(0))
        .cast("long")
        .alias("rows_copied"),
    )


def errors(events: DataFrame) -> DataFrame:
    """Every distinct event carrying an error, with the error's first line and its line count."""
    e = events.where(F.col("error").isNotNull()).dropDuplicates()
    line_feeds = F.length("error") - F.length(F.regexp_replace("error", "\n", ""))
    return e.select(
        "event_id",
        *KEY,
        "run_id",
        "seq",
        "status",
        F.substring_index("error", "\n", 1).alias("headline"),
        (line_feeds + 1).cast("long").alias("num_lines"),
    )


def status_report(work: DataFrame, tables: DataFrame, events: DataFrame) -> DataFrame:
    """For each work-list key: whether the catalog has it as a base table, its state and last error."""
    base = (
        tables.where(F.col("table_type") == "BASE TABLE")
        .select("table_schema", "table_name")
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    per_key = events.groupBy(*KEY).agg(
        F.max(F.struct("seq", "event_id", "status", *COUNTS[:3])).alias("s"),
        F.max(F.when(F.col("error").isNotNull(), F.struct("seq", "event_id", "error"))).alias("x"),
    ).select(F.col("dataset").alias("table_schema"), "table_name", "s", "x")
    out = work.join(base, ["table_schema", "table_name"], "left").join(per_key, ["table_schema", "table_name"], "left")
    return out.select(
        "table_schema",
        "table_name",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.col("s.status").alias("status"),
        *[F.col(f"s.{c}").alias(c) for c in COUNTS[:3]],
        F.col("x.error").alias("last_error"),
    )


class Ledger:
    """An append-only audit log stored as Parquet event batches under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> "Ledger":
        """A new, empty ledger; fails when ``location`` already holds one."""
        ledger = cls(spark, location)
        spark.createDataFrame([], EVENT_SCHEMA).write.mode("errorifexists").parquet(f"{ledger.location}/batch-0")
        return ledger

    def events(self) -> DataFrame:
        return (
            self.spark.read.schema(EVENT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.location)
        )

    def state(self) -> DataFrame:
        return current_state(self.events())

    def append(self, events: DataFrame) -> None:
        """Write one batch of events in its own folder; the columns are taken by name."""
        batch = events.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        batch.write.mode("errorifexists").parquet(f"{self.location}/batch-{stamp}-{uuid.uuid4().hex[:8]}")

    def high_water(self) -> tuple[int, int]:
        """The largest event_id and run_id logged so far (0 for an empty ledger)."""
        row = self.events().agg(
            F.coalesce(F.max("event_id"), F.lit(0)).alias("e"), F.coalesce(F.max("run_id"), F.lit(0)).alias("r")
        ).first()
        return int(row["e"]), int(row["r"])

    def seed(self, keys: DataFrame, clock: _dt.datetime | str | None = None, run_id: int | None = None) -> DataFrame:
        """Log a not-started event (seq 1) for every (dataset, table_name) not yet in the ledger.

        Returns the seeded events as written.
        """
        last_event, last_run = self.high_water()
        run = run_id if run_id is not None else last_run + 1
        new = keys.select(*KEY).distinct().join(self.state().select(*KEY), KEY, "left_anti")
        events = new.select(
            (F.lit(last_event + 1) + F.monotonically_increasing_id()).alias("event_id"),
            F.lit(run).cast("long").alias("run_id"),
            *KEY,
            F.lit(1).cast("long").alias("seq"),
            F.lit("N").alias("status"),
            timestamp(clock).alias("start"),
            F.lit(None).cast("timestamp").alias("finish"),
            *[F.lit(None).cast("long").alias(c) for c in COUNTS],
            F.lit(None).cast("string").alias("error"),
            timestamp(clock).alias("logged_at"),
        )
        path = f"{self.location}/batch-seed-{uuid.uuid4().hex[:12]}"
        events.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(path)

    def record(
        self,
        outcomes: DataFrame,
        clock: _dt.datetime | str | None = None,
        run_id: int | None = None,
    ) -> DataFrame:
        """Merge per-table outcome rows into the log as new events; unknown keys are ignored.

        ``outcomes`` holds ``dataset``, ``table_name`` and any of ``status``, ``start``, ``finish``,
        the five counts and ``error``.  Given columns replace the key's current values; absent ones
        carry over, except that ``start`` becomes ``clock`` when the new status is 'L'.  A key given
        twice is an error.  Returns the events written.
        """
        dupes = outcomes.groupBy(*KEY).count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise ValueError(f"outcome batch names a table twice: {dupes[0]['dataset']}.{dupes[0]['table_name']}")
        last_event, _ = self.high_water()
        state = self.state()
        given = set(outcomes.columns)
        o = outcomes.select(*KEY, *[F.col(c).alias(f"new_{c}") for c in outcomes.columns if c not in KEY])
        j = o.join(state, KEY, "inner")

        def pick(c: str) -> Column:
            return F.col(f"new_{c}") if c in given else F.col(c)

        status = pick("status")
        if "start" in given:
            start = F.col("new_start")
        else:
            start = F.when(status == "L", timestamp(clock)).otherwise(F.col("start"))
        events = j.select(
            (F.lit(last_event + 1) + F.monotonically_increasing_id()).alias("event_id"),
            (F.lit(run_id).cast("long") if run_id is not None else F.col("run_id")).alias("run_id"),
            *KEY,
            (F.col("seq") + 1).alias("seq"),
            status.alias("status"),
            start.alias("start"),
            pick("finish").cast("timestamp").alias("finish"),
            *[pick(c).cast("long").alias(c) for c in COUNTS],
            pick("error").cast("string").alias("error"),
            timestamp(clock).alias("logged_at"),
        )
        path = f"{self.location}/batch-record-{uuid.uuid4().hex[:12]}"
        events.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(path)


class RunLog:
    """The ledger of one running copy job: reads the log once, then only appends.

    It holds the current state of the job's own tables in memory (one small entry per table), so logging a
    table costs the same however long the log has grown.  It may be shared between threads.
    """

    def __init__(self, ledger: Ledger, keys: DataFrame, clock: _dt.datetime | str | None = None):
        """Seed the (dataset, table_name) rows of ``keys`` not logged before, as a new run."""
        self.ledger = ledger
        self.run_id = ledger.high_water()[1] + 1
        ledger.seed(keys, clock=clock, run_id=self.run_id)
        self._lock = threading.Lock()
        self._next_event = ledger.high_water()[0] + 1
        mine = ledger.state().join(keys.select(*KEY).distinct(), KEY, "left_semi")
        self._state = {(r["dataset"], r["table_name"]): r.asDict() for r in mine.toLocalIterator()}

    def log(self, dataset: str, table: str, status: str, **values) -> None:
        """Append one event; values not given carry over, except that loading starts the clock anew."""
        now = _dt.datetime.now(_dt.timezone.utc)
        with self._lock:
            event = self._state[(dataset, table)]
            event |= {"start": now} if status == "L" else {}
            event |= values | {"status": status, "seq": event["seq"] + 1, "event_id": self._next_event, "run_id": self.run_id}
            self._next_event += 1
            row = tuple((event | {"logged_at": now})[c] for c in EVENT_COLUMNS)
        self.ledger.append(self.ledger.spark.createDataFrame([row], EVENT_SCHEMA))
