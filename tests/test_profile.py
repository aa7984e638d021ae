"""Profile semantics on the edge table of the test plan, plus wide and oddly named tables."""

import datetime as dt
from decimal import Decimal
import math
import re
import statistics

import pytest
from pyspark.sql import functions as F

from tableferry.operators import profile as P


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(1, "a", "1"), (2, "a", "1"), (3, "", "4"), (4, "  ", "NaN"), (5, None, None), (6, "b", None)]
    df = spark.createDataFrame(rows, "id int, s string, x string").withColumn("x", F.col("x").cast("double"))
    return {r["column_names"]: r.asDict() for r in P.profile(df, schema_name="s", table_name="t").collect()}


def test_edge_counts(edges):
    i, s, x = edges["id"], edges["s"], edges["x"]
    assert (i["num_rows"], i["num_null"], i["count"]) == (6, 0, 6)
    assert (s["num_rows"], s["num_null"], s["count"]) == (6, 1, 5)
    assert (x["num_rows"], x["num_null"], x["count"]) == (6, 3, 4)
    assert (s["num_spaces"], s["num_blank"], x["num_spaces"], x["num_blank"]) == (1, 1, 0, 0)


def test_edge_moments(edges):
    assert edges["id"]["mean"] == pytest.approx(3.5)
    assert edges["id"]["stddev"] == pytest.approx(1.870829, rel=1e-6)
    assert edges["s"]["mean"] is None and edges["s"]["stddev"] is None
    assert math.isnan(edges["x"]["mean"]) and math.isnan(edges["x"]["stddev"])


def test_edge_extremes_and_frequencies(edges):
    i, s, x = edges["id"], edges["s"], edges["x"]
    assert (i["min"], i["counts_min"], i["max"], i["counts_max"]) == ("1", 1, "6", 1)
    assert (s["min"], s["counts_min"], s["max"], s["counts_max"]) == ("", 1, "b", 1)
    assert (x["min"], x["counts_min"], x["max"], x["counts_max"]) == ("1.0", 2, "NaN", 1)
    assert (i["num_distinct"], s["num_distinct"], x["num_distinct"]) == (6, 5, 4)
    assert (s["most_freq_value"], s["most_freq_value_count"]) == ("a", 2)
    assert (x["most_freq_value"], x["most_freq_value_count"]) == ("1.0", 2)
    assert (x["least_freq_value"], x["least_freq_value_count"]) == ("4.0", 1)
    assert (s["least_freq_value"], s["least_freq_value_count"]) == ("", 1)


def test_all_null_empty_and_typed_columns(spark):
    schema = "n int, d date, b boolean, m decimal(10,2), ts timestamp, a array<string>, mp map<string,int>"
    rows = [
        (None, dt.date(2024, 1, 2), True, Decimal("1.25"), dt.datetime(2023, 1, 1, 0, 0, 0, 500000), ["card", "sepa"], {"k": 1}),
        (None, None, False, Decimal("-0.50"), None, [], {"k": 1}),
    ]
    got = {r["column_names"]: r.asDict() for r in P.profile(spark.createDataFrame(rows, schema)).collect()}
    assert (got["n"]["counts_min"], got["n"]["min"], got["n"]["num_distinct"]) == (0, None, 1)
    assert (got["d"]["min"], got["b"]["min"], got["b"]["max"]) == ("2024-01-02", "false", "true")
    assert (got["m"]["min"], got["m"]["max"], got["m"]["mean"]) == ("-0.50", "1.25", pytest.approx(0.375))
    assert got["ts"]["max"] == "2023-01-01 00:00:00.5"
    assert (got["a"]["min"], got["a"]["max"]) == ("[]", "[card, sepa]")
    assert got["mp"]["num_distinct"] == 1
    empty = P.profile(spark.createDataFrame([], "x int, s string")).collect()
    assert [(r["num_rows"], r["num_null"], r["count"], r["num_distinct"], r["min"]) for r in empty] == [(0, 0, 0, 0, None)] * 2


def test_timestamps_are_written_in_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1,)], "x int").select(F.timestamp_micros(F.lit(1_672_531_200_500_000)).alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert P.profile(df).first()["min"] == "2023-01-01 00:00:00.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wide_table_with_odd_names_matches_each_column_alone(spark):
    base = spark.createDataFrame([(1, "a.b", 2.0), (1, "  ", None), (3, "", float("nan"))], "`count` int, `a.b c` string, `€` double")
    wide = base.select([F.col(f"`{c}`").alias(f"{c}_{k}") for k in range(1, 31) for c in base.columns])
    assert len(wide.columns) == 90
    single = {r["column_names"]: r.asDict() for r in P.profile(base).collect()}
    for r in P.profile(wide).collect():
        d = r.asDict()
        name = d.pop("column_names").rsplit("_", 1)[0]
        want = dict(single[name])
        want.pop("column_names")
        assert {k: str(v) for k, v in d.items()} == {k: str(v) for k, v in want.items()}


def test_approx_distinct_is_exact_for_small_columns(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 50).alias("small"), F.col("id").alias("big"),
        F.when(F.col("id") % 2 == 0, F.lit(-0.0)).otherwise(F.lit(0.0)).alias("zero"),
    ).union(spark.createDataFrame([(None, None, None)], "small bigint, big bigint, zero double"))
    got = {r["column_names"]: r["approx_distinct"] for r in P.approx_distinct(df).collect()}
    assert got["small"] == 51 and got["zero"] == 2
    assert abs(got["big"] - 3001) <= 0.05 * 3001


def test_compare_profiles_lists_differences(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "i int, s string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "i int, t string")
    got = {(r["column_names"], r["metric"]): (r["source_value"], r["target_value"]) for r in P.compare_profiles(a, b).collect()}
    assert got[("i", "max")] == ("2", "3")
    assert got[("s", "present")] == ("true", "false") and got[("t", "present")] == ("false", "true")
    assert P.compare_profiles(a, a).count() == 0


def test_large_ids_keep_their_deviation_and_every_nan_counts(spark):
    ids = [5_000_000_000_000 + 3 * i for i in range(1000)]
    nan = float("nan")
    df = spark.createDataFrame([(i, 1.0, nan if i % 2 else None) for i in ids], "id long, f float, d double")
    got = {r["column_names"]: r for r in P.profile(df).collect()}
    assert math.isclose(got["id"]["stddev"], statistics.stdev(range(0, 3000, 3)), rel_tol=1e-9)
    assert math.isclose(got["id"]["mean"], statistics.fmean(ids), rel_tol=1e-12)
    assert (got["f"]["num_null"], got["d"]["num_null"]) == (0, 1000)


def test_large_ids_after_many_nulls_keep_their_deviation(spark):
    df = spark.range(0, 4000, 1, 1).selectExpr("if(id < 2000, null, 5000000000000 + 3 * id) as id")
    got = P.profile(df, metrics=["stddev"]).first()
    assert math.isclose(got["stddev"], statistics.stdev(range(0, 6000, 3)), rel_tol=1e-9)


def test_approximate_distinct_counts(spark):
    df = spark.range(40000).selectExpr("id", "id % 97 as few", "if(id % 3 = 0, null, '') as text")
    got = {r[0]: r[1] for r in P.approx_distinct(df).collect()}
    assert got["few"] == 97 and got["text"] == 2 and abs(got["id"] / 40000 - 1) < 0.04


def test_partition_suggestion_prefers_dates(spark):
    df = spark.range(300).selectExpr("id", "date_add(date'2024-01-01', cast(id % 9 as int)) as day", "timestamp_seconds(id) as at", "id % 5 as part")
    got = {r["column_names"]: r for r in P.suggest_partition_column(P.profile(df)).collect()}
    assert [c for c, r in got.items() if r["chosen"]] == ["day"]
    assert got["at"]["partition_by"] == "to_date(at)" and got["part"]["score"] > got["id"]["score"]


def test_whole_numbers_over_the_full_range_have_moments(spark):
    ends = [-(2**63), 2**63 - 1, 0]
    got = P.profile(spark.createDataFrame([(x,) for x in ends], "x long"), metrics=["mean", "stddev"]).first()
    assert math.isclose(got["stddev"], statistics.stdev(ends), rel_tol=1e-9) and abs(got["mean"]) < 2**12


def test_no_task_sorts_or_mixes_the_values_of_columns(spark):
    df = spark.range(100).selectExpr("id", "cast(id as string) as text", "id % 7 as part")
    plan = P.profile(df, metrics=["most_freq_value"])._jdf.queryExecution().executedPlan().toString()
    grouped = [(how, keys) for how, keys in re.findall(r"(\w+Aggregate)\(keys?=\[([^\]]*)\]", plan) if keys]
    assert len(grouped) >= 3 and all(how == "HashAggregate" and "," not in keys for how, keys in grouped)
