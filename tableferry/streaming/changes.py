"""A copy kept current from a feed of changes, until its source is switched off.

A change stores or deletes the row of one key and carries a version.  The highest version of a key wins, whenever it
arrives, so late and repeated changes do no harm, and a batch redone after a restart changes nothing.

The copy is a folder of steps.  Each micro-batch adds a step with its keys' highest versions, so it writes no more than
what changed.  Small steps are merged with the ones before them, so that there are few to read (their number grows with
the logarithm of the table), and each row is rewritten only as often.  Deleted keys stay in the steps, as older versions may still arrive.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.values import col
from tableferry.sources.lake import filesystem

#: A step is merged with those after it unless it is over this many times as large.
GROWTH = 2
#: Batches for which a replaced step stays, for readers that began before.
KEPT_BATCHES = 10


class ChangedTable:
    """The copy under ``path``, written by one stream at a time.

    ``schema`` is that of the changes: the table's columns, the ``version`` (a NULL version is older than any other), and
    ``deleted``, which is true where the change deletes the row.  ``key`` names the columns that identify a row; NULL is a value like others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], version: str = "version", deleted: str = "deleted"):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.version, self.deleted = key, version, deleted
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _steps(self) -> list[tuple[int, int, str]]:
        """The steps that make up the copy: first and last number, and folder."""
        fs, folder = filesystem(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in (re.fullmatch(r"step-(\d+)-(\d+)", n) for n in names) if m]
        steps: list[tuple[int, int, str]] = []
        for first, last, path in sorted(found, key=lambda s: (-s[1], s[0])):
            if (not steps or last < steps[-1][0]) and fs.exists(filesystem(self.spark, f"{path}/_SUCCESS")[1]):
                steps.append((first, last, path))
        return steps[::-1]

    def _next_number(self) -> int:
        """A number that no step has, not even one that was left unfinished."""
        fs, folder = filesystem(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.split("-")[2]) for n in names if n.startswith("step-")), default=-1) + 1

    def _latest(self, changes: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.names if c not in self.key]
        newest = F.max_by(F.struct(*[col(c) for c in rest]), F.struct(col(self.version))).alias("_newest")
        found = changes.groupBy(*[col(c) for c in self.key]).agg(newest)
        return found.select([col(c) if c in self.key else F.col("_newest").getField(c).alias(c) for c in self.schema.names])

    def _read(self, steps: list[tuple[int, int, str]]) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(path) for _, _, path in steps]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _size(self, path: str) -> int:
        fs, folder = filesystem(self.spark, path)
        return fs.getContentSummary(folder).getLength()

    def _write(self, changes: DataFrame, first: int, last: int) -> None:
        path = f"{self.path}/step-{first}-{last}"
        self._latest(changes).write.parquet(path)
        self._made.add(path)

    def apply(self, changes: DataFrame) -> None:
        """Add a batch of changes."""
        number = self._next_number()
        self._write(changes.select([col(c) for c in self.schema.names]), number, number)
        self._merge()
        while self._replaced and self._replaced[0][0] <= number - KEPT_BATCHES:
            fs, folder = filesystem(self.spark, self._replaced.pop(0)[1])
            fs.delete(folder, True)

    def _merge(self) -> None:
        steps = self._steps()
        size, at = self._size(steps[-1][2]), len(steps) - 1
        while at and (before := self._size(steps[at - 1][2])) <= GROWTH * size:
            size, at = size + before, at - 1
        merged = steps[at:]
        if len(merged) > 1:
            last = self._next_number()
            self._write(self._read(merged), merged[0][0], last)
            self._replaced += [(last, path) for _, _, path in merged if path in self._made]

    def read(self) -> DataFrame:
        """The table's present rows."""
        now = self._latest(self._read(self._steps()))
        return now.where(~F.coalesce(col(self.deleted), F.lit(False))).drop(self.version, self.deleted)


def apply_changes_stream(changes: DataFrame, table: ChangedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of changes to ``table``, batch by batch."""
    writer = changes.writeStream.foreachBatch(lambda batch, _: table.apply(batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
