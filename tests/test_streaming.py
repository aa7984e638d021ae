"""Streaming jobs survive a stop and restart and let late events correct the state."""

import random

from pyspark.sql import functions as F

from tableferry.operators import ledger as L
from tableferry.operators.reconcile import reconcile
from tableferry.streaming import audit as S
from tableferry.streaming import copy as C
from tableferry.streaming.changes import ChangedTable, apply_changes_stream
from tableferry.workspace import work_area


def test_copy_stream_restarts_without_loss_or_doubling(spark):
    src = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 3).alias("g"), F.lit("é").alias("s"))
    src = src.union(src.limit(5))  # repeated rows must stay repeated
    landing, target, ckpt = (work_area(spark, p) for p in ("t-landing", "t-target", "t-ckpt"))
    for part in range(3):
        src.where(F.col("g") == part).write.mode("append").parquet(landing)
        C.copy_files_stream(spark, landing, src.schema, target, ckpt, max_files_per_trigger=2).awaitTermination()
    back = C.read_copy(spark, target, src.schema)
    assert reconcile(src, back).first()["status"] == "F"


def test_audit_stream_keeps_highest_seq_despite_late_and_repeated_events(spark):
    cols = "event_id bigint, run_id bigint, dataset string, table_name string, seq bigint, status string"
    batches = [
        [(2, 1, "s", "t", 2, "L"), (3, 1, "s", "t", 3, "F")],
        [(1, 1, "s", "t", 1, "N"), (3, 1, "s", "t", 3, "F"), (4, 1, "s", "u", 1, "N")],  # late and repeated
    ]
    schema = None
    landing, out, ckpt = (work_area(spark, p) for p in ("a-landing", "a-out", "a-ckpt"))
    prog_out, prog_ckpt = work_area(spark, "p-out"), work_area(spark, "p-ckpt")
    for rows in batches:
        df = spark.createDataFrame(rows, cols)
        for c, t in [("start", "timestamp"), ("finish", "timestamp"), *[(c, "bigint") for c in L.COUNTS],
                     ("error", "string"), ("logged_at", "timestamp")]:
            df = df.withColumn(c, F.lit(None).cast(t))
        df.write.mode("append").parquet(landing)
        schema = df.schema
        S.audit_state_stream(spark.readStream.schema(schema).parquet(landing), out, ckpt).awaitTermination()
        S.run_progress_stream(spark.readStream.schema(schema).parquet(landing), prog_out, prog_ckpt).awaitTermination()
    state = {(r["dataset"], r["table_name"]): (r["seq"], r["status"]) for r in S.read_view(spark, out).collect()}
    assert state == {("s", "t"): (3, "F"), ("s", "u"): (1, "N")}
    prog = S.read_view(spark, prog_out).collect()
    assert [(r["run_id"], r["num_tables"], r["finished"], r["not_started"]) for r in prog] == [(1, 2, 1, 1)]


def test_changes_in_any_order_leave_the_highest_version(spark):
    rng = random.Random(7)
    kind = "id bigint, `a.b` array<struct<x:int>>, version int, deleted boolean"
    changes = [(k, None if v % 3 == 0 else [(v,), (k,)], v, v == 4) for k in [*range(30), None] for v in range(rng.randint(1, 6))]
    want = {}
    for k, row, v, deleted in changes:
        want[k] = (row, deleted)
    want = {k: row for k, (row, deleted) in want.items() if not deleted}
    landing, target, ckpt = (work_area(spark, p) for p in ("c-landing", "c-target", "c-ckpt"))
    feed = changes * 2
    rng.shuffle(feed)
    for at in range(0, len(feed), 60):
        part = spark.createDataFrame(feed[at : at + 60], kind)
        part.coalesce(1).write.mode("append").parquet(landing)
        table = ChangedTable(spark, target, part.schema, ["id"])
        apply_changes_stream(spark.readStream.schema(part.schema).parquet(landing), table, ckpt).awaitTermination()
    found = {r["id"]: r["a.b"] and [tuple(x) for x in r["a.b"]] for r in table.read().collect()}
    assert found == want
    # A batch that is redone changes nothing, and a step that was left unfinished is not read.
    table.apply(spark.createDataFrame(feed[:60], kind))
    spark.createDataFrame([(99, None, 9, False)], kind).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/step-900-900")
    assert {r["id"] for r in table.read().collect()} == set(want)
    assert len(table._steps()) < 5
    assert ChangedTable(spark, work_area(spark, "none"), part.schema, ["id"]).read().isEmpty()
