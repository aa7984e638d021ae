"""Copy jobs from manifest to filled targets, repairs, incremental runs and comparison by meaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.operators import ledger as L
from tableferry.operators import meaning, reconcile, schema, scope
from tableferry.plans import ddl
from tableferry.sources import lake
from tableferry.workspace import work_area

MANIFEST = "entry_id long, schema_name string, source_tab string, destination_tab string, partition_col string"


def plan(spark, *lines):
    return scope.copy_plan(spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], MANIFEST))


def test_logging_does_not_read_the_log(spark):
    log = L.Ledger.create(spark, work_area(spark, "test-ledger"))
    run = L.RunLog(log, spark.createDataFrame([("d", "t")], "dataset string, table_name string"))
    log.events = log.state = log.high_water = None
    run.log("d", "t", "L", source_count=5)
    run.log("d", "t", "F", target_count=5)
    state = L.Ledger(spark, log.location).state().first()
    assert (state["seq"], state["status"], state["source_count"], state["target_count"]) == (3, "F", 5, 5)


def test_repair_changes_only_differing_keys(spark):
    kind = "k long, v string"
    want = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "n"), (5, "e")], kind)
    have = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (4, "d"), (None, "m"), (5, "e")], kind)
    steps = reconcile.repair_plan(want, have, "k")
    fixed = reconcile.repaired(want, have, "k", steps)
    assert reconcile.reconcile(want, fixed).first()["status"] == "F"
    assert {tuple(r) for r in reconcile.repair_summary(steps).collect()} == {
        ("add", 1, 0, 1), ("remove", 1, 1, 0), ("replace", 3, 4, 4), ("keep", 1, 0, 0)}
    again = reconcile.repair_summary(reconcile.repair_plan(want, fixed, "k")).where("num_keys > 0").collect()
    assert [r["action"] for r in again] == ["keep"]


@pytest.mark.parametrize("a, b, same", [
    ('{"a": 1, "b": [1, 2]}', '{"b":[1.0,2e0],"\\u0061":1}', True),
    ("[1, 2]", "[2, 1]", False),
    ('{"a": null}', "{}", False),
    ('{"a": 1}', '{"a": "1"}', False),
    ('{"a": 1}', '{"a": true}', False),
    ('{"a": ', '{"a":', False),
    ("NaN", " NaN", False),
    (None, "null", False),
    (None, None, True),
    ("[" * 100_000, "[" * 99_999, False),
])
def test_json_text_by_meaning(a, b, same):
    assert meaning.same_json_text(a, b) is same


def test_maps_by_meaning(spark):
    kind = "id long, m array<struct<name string, value string>>, j string"
    a = [(1, [("x", "1"), ("y", None)], "{}"), (2, [("x", "0"), ("x", "1"), None, (None, "z")], "1"), (3, None, "1"),
         (4, [("x", ""), ("y", "1")], "1"), (5, [], "1")]
    b = [(1, [("y", None), ("x", "1")], "{ }"), (2, [("x", "1")], "1.0"), (3, [], "1"), (4, [("x", None), ("X", "1"), ("y", "1")], "2"),
         (6, [], "1")]
    found = meaning.differences_by_meaning(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind), "id", "m", ["j"])
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == {
        3: ("changed", ["m"], []), 4: ("changed", ["j", "m"], ["X", "x"]), 5: ("missing", None, None), 6: ("extra", None, None)}


def test_values_that_a_type_cannot_hold(spark):
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(2**53 + 1, 0.1, "ab ", day), (2**63 - 1, float("nan"), "é", day + dt.timedelta(seconds=1)), (5, -0.0, "", None),
            (None, 1e300, None, None)]
    df = spark.createDataFrame(rows, "n long, f double, s string, t timestamp")
    found = schema.type_change_loss(df, {"n": "double", "f": "float", "s": "varchar(2)", "t": "date"}).collect()
    assert {r["column_name"]: (r["num_values"], r["lost_values"], r["safe"]) for r in found} == {
        "n": (3, 2, False), "f": (4, 2, False), "s": (3, 1, False), "t": (2, 1, False)}


def test_creating_another_table_takes_few_calls_to_the_jvm(spark, monkeypatch):
    catalog = ddl.LakeCatalog(spark, work_area(spark, "test-catalog"))
    columns = [{"column_name": f"c{i}", "data_type": "NUMBER", "spark_type": "decimal(12,2)", "mapped": True, "nullable": True} for i in range(20)]
    spec = {"conflict": False, "partition_column": None, "cols": columns, "table_schema": "S", "table_name": "t"}
    assert ddl._create_one(catalog, spec | {"target_table": "first"}, False) == ("created", None)
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **named: calls.append(args) or send(*args, **named))
    assert ddl._create_one(catalog, spec | {"target_table": "second"}, False) == ("created", None)
    # Objects that Python has dropped are released at any time, by commands that begin with "m".
    assert 0 < sum(not command.startswith("m\n") for command, *_ in calls) < 60
    assert catalog.table("S", "second").schema == T.StructType([T.StructField(f"c{i}", T.DecimalType(12, 2)) for i in range(20)])


def test_target_definitions_against_the_catalog(spark):
    catalog = ddl.LakeCatalog(spark, work_area(spark, "test-catalog"))
    tables = spark.createDataFrame([("C", "S.1", "T", "BASE TABLE", 1)], "table_catalog string, table_schema string, table_name string, table_type string, table_id long")
    names = [("id", "INTEGER", "NO"), ("day", "DATE", "YES"), ("gone", "TEXT", "YES"), ("place", "GEOGRAPHY", "YES")]
    columns = spark.createDataFrame(
        [(i, 1, "C", "S.1", "T", n, i + 1, kind, null, None, None) for i, (n, kind, null) in enumerate(names)],
        "column_id long, table_id long, table_catalog string, table_schema string, table_name string, column_name string, "
        "ordinal_position int, data_type string, is_nullable string, numeric_precision int, numeric_scale int")
    manifest = spark.createDataFrame([(1, "S.1", "T", "T/2", "DAY")], MANIFEST)
    made = ddl.create_target_tables(catalog, tables, columns, manifest)
    assert [r["status"] for r in made.collect()] == ["created"]

    def verdicts():
        found = schema.check_targets(made, columns, lake.definitions(spark, catalog.root)).collect()
        return {r["column_name"]: r["verdict"] for r in found}

    assert set(verdicts().values()) == {"same"}
    changed = T.StructType().add("id", "long").add("day", "date").add("place", "binary")
    catalog.table("S.1", "T/2").create(changed)
    assert verdicts() == {"id": "nullability", "day": "partitioning", "gone": "missing", "place": "type"}


def test_manifest_lines_repeat_whether_cells_are_null_or_empty(spark):
    tables = spark.createDataFrame([("S", "T", "BASE TABLE")], "table_schema string, table_name string, table_type string")
    columns = spark.createDataFrame([("S", "T", "Day")], "table_schema string, table_name string, column_name string")
    lines = [(1, "S", "T", None, "day"), (2, "S", "T", "", "day"), (3, "S", "T", "t2", "day"), (4, "S", "", None, None)]
    found = scope.validate_manifest(spark.createDataFrame(lines, MANIFEST), tables, columns)
    assert {r["entry_id"]: r["verdict"] for r in found.collect()} == {1: "ok", 2: "repeat", 3: "ok", 4: "empty_table"}
