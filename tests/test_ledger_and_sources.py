"""Audit ledger, lake tables, manifest CSV, JDBC and warehouse endpoints on rows built here."""

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tableferry.operators import ledger as L
from tableferry.sources import lake
from tableferry.workspace import REMOVE_SHUFFLES, materialize, work_area

# Made up for these tests: a credential and an account host that must never show in errors.
SECRET = "made-up-secret"
ACCOUNT = "acct.example.invalid"

EVENT_COLS = "event_id bigint, run_id bigint, dataset string, table_name string, seq bigint, status string"


def events(spark, rows):
    df = spark.createDataFrame(rows, EVENT_COLS)
    for c, t in [("start", "timestamp"), ("finish", "timestamp"), *[(c, "bigint") for c in L.COUNTS],
                 ("error", "string"), ("logged_at", "timestamp")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return df.withColumn("start", F.timestamp_micros(F.col("event_id")))


@pytest.fixture()
def sample_events(spark):
    return events(spark, [
        (1, 1, "sales", "orders", 1, "N"), (2, 1, "sales", "orders", 2, "L"), (3, 1, "sales", "orders", 3, "F"),
        (4, 1, "archive", "orders", 1, "N"), (5, 1, "archive", "orders", 2, "L"), (5, 1, "archive", "orders", 2, "L"),
        (6, 1, "sales", "refund", 1, "N"), (7, 1, "sales", "refund", 2, "L"), (8, 2, "sales", "refund", 3, "E"),
        (9, 1, "hr", "staff", 1, "N"), (10, 2, "hr", "staff", 1, "L"),
    ])


def test_current_state_and_pending(sample_events):
    state = {(r["dataset"], r["table_name"]): (r["status"], r["event_id"]) for r in L.current_state(sample_events).collect()}
    assert state == {("sales", "orders"): ("F", 3), ("archive", "orders"): ("L", 5),
                     ("sales", "refund"): ("E", 8), ("hr", "staff"): ("L", 10)}
    assert {tuple(r) for r in L.pending(L.current_state(sample_events)).collect()} == {("archive", "orders"), ("hr", "staff")}


def test_resume_plan_and_run_summary(spark, sample_events):
    work = spark.createDataFrame([("sales", "orders"), ("archive", "orders"), ("sales", "ghost")], "table_schema string, table_name string")
    plan = {tuple(r) for r in L.resume_plan(work, L.current_state(sample_events)).collect()}
    assert plan == {("archive", "orders"), ("sales", "ghost")}
    empty = L.current_state(sample_events.limit(0))
    assert L.resume_plan(work, empty).count() == 3
    runs = {r["run_id"]: r.asDict() for r in L.run_summary(sample_events).collect()}
    assert (runs[1]["num_tables"], runs[1]["finished"], runs[1]["loading"], runs[1]["not_started"]) == (4, 1, 2, 1)
    assert (runs[2]["num_tables"], runs[2]["errors"], runs[2]["loading"], runs[2]["rows_copied"]) == (2, 1, 1, 0)


def test_errors_headline_and_lines(spark):
    ev = events(spark, [(1, 1, "a", "b", 1, "L")]).withColumn("error", F.lit("boom\nat x\nat y"))
    r = L.errors(ev.union(ev)).collect()
    assert [(x["headline"], x["num_lines"]) for x in r] == [("boom", 3)]


def test_ledger_record_appends_and_ignores_unknown_keys(spark, sample_events):
    log = L.Ledger.create(spark, work_area(spark, "test-ledger"))
    log.append(sample_events)
    upd = spark.createDataFrame([("hr", "staff", "E", "diff"), ("NO", "SUCH", "E", "x")],
                                "dataset string, table_name string, status string, error string")
    written = log.record(upd, clock="2026-01-01 11:00:00")
    assert written.count() == 1
    state = {(r["dataset"], r["table_name"]): r.asDict() for r in log.state().collect()}
    hr = state[("hr", "staff")]
    assert (hr["status"], hr["seq"], hr["error"]) == ("E", 2, "diff")
    assert ("NO", "SUCH") not in state and state[("sales", "orders")]["status"] == "F"
    with pytest.raises(ValueError):
        log.record(upd.union(upd))


def test_ledger_seed_skips_logged_keys(spark, sample_events):
    log = L.Ledger.create(spark, work_area(spark, "test-ledger"))
    log.append(sample_events)
    keys = spark.createDataFrame([("hr", "staff"), ("new", "one"), ("new", "one")], "dataset string, table_name string")
    seeded = log.seed(keys, clock="2025-01-01 00:00:00").collect()
    assert [(r["dataset"], r["table_name"], r["seq"], r["status"]) for r in seeded] == [("new", "one", 1, "N")]


def test_lake_table_keeps_definition_through_truncate(spark):
    src = spark.createDataFrame([(1, "007", None), (2, "", "x")], "id int, code string, note string")
    t = lake.LakeTable(spark, work_area(spark, "test-lake"))
    t.create(src.schema, "code")
    t.write(src)
    back = t.read()
    assert back.columns == ["id", "code", "note"] and back.schema["code"].dataType.simpleString() == "string"
    assert sorted((r["id"], r["code"]) for r in back.collect()) == [(1, "007"), (2, "")]
    t.truncate()
    t.truncate()
    assert t.read().count() == 0 and t.read().schema == t.schema


def test_partitioned_sink_reads_back_by_name(spark):
    src = spark.createDataFrame([(1, "a", None), (2, "b", "p")], "id int, v string, p string")
    path = lake.write_lake(src, work_area(spark, "test-sink"), "f", "t", "overwrite", ["p", "v"])
    back = lake.read_lake(spark, path, src.schema)
    assert back.columns == src.columns and sorted(back.collect()) == sorted(src.collect())
    lake.write_lake(src, os.path.dirname(os.path.dirname(path)), "f", "t", "append", ["p", "v"])
    assert spark.read.parquet(path).count() == 4


def test_stored_table_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = manager.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(REMOVE_SHUFFLES, None)
    rows = spark.range(1000).repartition(3, "id")
    stored = materialize(rows, spark, "shuffled")
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffles() - before
    assert stored.count() == rows.count() == 1000
    assert spark.conf.get(REMOVE_SHUFFLES, None) == setting
