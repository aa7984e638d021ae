"""Catalog tables, refreshes without a gap, even database reads, time limits and damaged manifest lines."""

import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import utc_month
from tableferry.operators import profile, reconcile
from tableferry.operators.ledger import Ledger, RunLog
from tableferry.plans import ddl
from tableferry.sources import lake
from tableferry.sources.table_catalog import CatalogEndpoint
from tableferry.workspace import work_area

MANIFEST = "entry_id long, schema_name string, source_tab string, destination_tab string, partition_col string"


def new_name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def ledger(spark):
    return Ledger.create(spark, work_area(spark, "test-ledger"))


def test_catalog_write_modes(spark):
    schema, target = new_name("modes"), CatalogEndpoint(spark, location=work_area(spark, "test-catalog"))
    target.write(spark.range(2), schema, "t")
    target.write(spark.range(3), schema, "t")
    target.write(spark.range(9), schema, "t", "ignore")
    assert target.read(schema, "t").count() == 5
    with pytest.raises(RuntimeError, match="already exists"):
        target.write(spark.range(1), schema, "T", "error")
    target.write(spark.range(1).selectExpr("id", "'n' as more"), schema, "t", "overwrite")
    assert [tuple(r) for r in target.read(schema, "t").collect()] == [(0, "n")]


def test_columns_that_differ_in_case_can_be_stored(spark):
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("id", "ID", "id_2")])
    table = lake.LakeTable(spark, work_area(spark, "test-case")).create(schema)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, 2, 3)], schema))
    assert table.read().columns == ["id", "ID", "id_2"] and tuple(table.read().first()) == (1, 2, 3)


def test_months_are_utc_in_any_session(spark):
    df = spark.createDataFrame([(1706745600,), (1706745599,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [str(r[0]) for r in df.select(utc_month("t")).collect()] == ["2024-02-01", "2024-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_drift_causes_and_totals(spark):
    at = lambda s: F.to_timestamp(F.lit(f"2024-05-01 10:00:{s}"))
    rows = lambda values, seconds: spark.createDataFrame(values, "k long, text string, n double, amount string").select(
        "k", "text", "n", at(seconds).alias("at"), F.col("amount").cast("decimal(9,2)").alias("amount"))
    source = rows([(1, "", 1.0, "1.50"), (1, "", 1.0, "1.50"), (2, " a ", float("nan"), "2"), (3, "b", -0.0, None), (4, None, 1.0, "9")], "01.5")
    target = rows([(1, None, 1.0, "1.50"), (1, None, 1.0, "1.50"), (2, " a", None, "3"), (3, "c", 0.0, None), (9, "x", 1.0, "9")], "01")
    found = {(r[0], r[1]): (r[2], r[3]) for r in reconcile.drift_causes(source, target, "k").collect()}
    assert found == {
        ("text", "emptied"): (2, 1), ("text", "trimmed"): (1, 1), ("text", "changed"): (1, 1), ("n", "nan_lost"): (1, 1),
        ("at", "fraction_lost"): (4, 3), ("amount", "changed"): (1, 1),
    }
    assert reconcile.drift_causes(source, source, "k").isEmpty()
    sums = reconcile.totals(source, target, {"text": F.col("text")}, "amount")
    assert {r["text"]: tuple(map(str, r[1:])) for r in sums.collect()}[None] == ("1", "2", "9.00", "3.00", "6.00")
    assert {r["text"]: str(r["difference"]) for r in sums.collect()}[""] == "3.00"


def test_namespaces_are_created_once(spark):
    tables = spark.createDataFrame(
        [("C", "S", "T1", "BASE TABLE"), ("C", "S", "T2", "BASE TABLE"), ("C", "V", "T3", "VIEW"), ("C", "N", "T4", "BASE TABLE")],
        "table_catalog string, table_schema string, table_name string, table_type string")
    lines = spark.createDataFrame([(1, "S", "T1", None, None), (2, "V", "T3", None, None)], MANIFEST)
    place = ddl.LakeCatalog(spark, work_area(spark, "test-namespaces"))
    made = [[tuple(r) for r in ddl.create_namespaces(place, tables, lines).collect()] for _ in range(2)]
    assert made == [[("S", True)], [("S", False)]]


def test_profiled_columns(spark):
    df = spark.createDataFrame([], "`a.b` int, c array<string>")
    assert [tuple(r) for r in profile.column_list(df, "S", "T").collect()] == [("S", "T", "a.b", "int", 1), ("S", "T", "c", "array<string>", 2)]
