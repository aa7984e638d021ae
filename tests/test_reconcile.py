"""Reconciliation laws on small tables built here, odd rows included."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tableferry.operators import reconcile as R


def one(df):
    return df.first().asDict()


def test_trade_one_row_for_another_is_an_error_both_ways(spark):
    s = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    t = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    r = one(R.reconcile(s, t))
    assert (r["source_count"], r["target_count"], r["total_unmatched_rows"], r["missing_rows"], r["extra_rows"]) == (3, 3, 0, 1, 1)
    assert r["status"] == "E"
    v = one(R.verdicts(s, t))
    assert (v["status"], v["one_way_status"]) == ("E", "F")


def test_null_equals_null_and_empty_sides_pass(spark):
    s = spark.createDataFrame([(1,), (None,)], "x int")
    t = spark.createDataFrame([(None,), (1,)], "x int")
    assert one(R.verdicts(s, t)) == {"status": "F", "one_way_status": "F"}
    e = spark.createDataFrame([], "x int")
    r = one(R.reconcile(e, e))
    assert (r["source_count"], r["target_count"], r["missing_rows"], r["extra_rows"], r["status"]) == (0, 0, 0, 0, "F")


def test_nan_negative_zero_arrays_and_column_order(spark):
    s = spark.createDataFrame(
        [(1, float("nan"), -0.0, ["a", None], "x"), (2, 1.5, 0.0, [], "")],
        "id int, f double, z double, a array<string>, s string",
    )
    t = s.select("s", "a", "z", "f", "id").withColumn("z", F.abs("z"))
    assert one(R.reconcile(s, t))["status"] == "F"
    swapped = one(R.reconcile(t, s))
    assert swapped["missing_rows"] == 0 and swapped["extra_rows"] == 0


def test_text_is_compared_exactly_and_timestamps_to_the_microsecond(spark):
    s = spark.createDataFrame([("EUR", 1)], "c string, n int").withColumn("ts", F.timestamp_micros(F.lit(1_000_001)))
    t = spark.createDataFrame([("EUR ", 1)], "c string, n int").withColumn("ts", F.timestamp_micros(F.lit(1_000_001)))
    u = spark.createDataFrame([("EUR", 1)], "c string, n int").withColumn("ts", F.timestamp_micros(F.lit(1_000_000)))
    assert one(R.reconcile(s, t))["status"] == "E"
    assert one(R.reconcile(s, u))["status"] == "E"


def test_swapping_sides_swaps_missing_and_extra(spark):
    s = spark.createDataFrame([(1,), (1,), (2,), (4,)], "x int")
    t = spark.createDataFrame([(1,), (3,), (3,)], "x int")
    a, b = one(R.reconcile(s, t)), one(R.reconcile(t, s))
    assert (a["missing_rows"], a["extra_rows"]) == (b["extra_rows"], b["missing_rows"]) == (3, 2)


def test_difference_rows_sum_to_missing_and_extra(spark):
    s = spark.createDataFrame([(1,), (1,), (2,), (4,)], "x int")
    t = spark.createDataFrame([(1,), (3,), (3,)], "x int")
    d = {(r["x"], r["side"]): r["copies"] for r in R.difference_rows(s, t).collect()}
    assert d == {(1, "missing"): 1, (2, "missing"): 1, (4, "missing"): 1, (3, "extra"): 2}


def test_unmatched_rows_are_one_way_and_distinct(spark):
    s = spark.createDataFrame([(1,), (1,), (2,), (2,)], "x int")
    t = spark.createDataFrame([(1,)], "x int")
    assert [r["x"] for r in R.unmatched_rows(s, t).collect()] == [2]
    assert one(R.unmatched_count(s, t))["total_unmatched_rows"] == 1


def test_key_differences_name_the_changed_columns(spark):
    s = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0), (4, "d", float("nan"))], "k int, s string, f double")
    t = spark.createDataFrame([(1, "a", 1.0), (2, "B", 2.5), (3, "c", 3.0), (3, "c", 3.0), (4, "d", float("nan"))], "k int, s string, f double")
    got = {r["k"]: (r["source_rows"], r["target_rows"], r["changed_columns"]) for r in R.key_differences(s, t, "k").collect()}
    assert got == {2: (1, 1, ["f", "s"]), 3: (1, 2, None)}


def test_key_differences_aggregate_before_each_shuffle(spark):
    s = spark.createDataFrame([(1, "a")], "k int, s string")
    plan = R.key_differences(s, s, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("partial_") >= 2


def test_a_hot_key_is_compared_whole(spark):
    s = spark.range(0, 30000).select(F.lit(7).alias("k"), F.col("id").alias("v"))
    t = s.where(F.col("v") != 5).union(s.where(F.col("v") == 9))
    got = R.key_differences(s, t, "k").collect()
    assert [(r["k"], r["source_rows"], r["target_rows"], r["changed_columns"]) for r in got] == [(7, 30000, 30000, None)]


def test_hash_sample_is_repeatable_and_whole(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k").withColumn("v", F.col("k") % 7)
    a = {r["k"] for r in R.hash_sample(df, "k").collect()}
    b = {r["k"] for r in R.hash_sample(df.repartition(5).orderBy(F.rand(1)), "k").collect()}
    h = lambda k: int(hashlib.md5(f"123:{k}".encode()).hexdigest()[:8], 16)
    assert a == b == {k for k in range(20000) if h(k) % 10000 < 1000}


def test_samples_hold_null_keys_and_tiny_fractions(spark):
    nulls = spark.range(0, 1000).select(F.lit(None).cast("long").alias("k"))
    assert R.hash_sample(nulls, "k", fraction=1.0).count() == 1000
    df = spark.range(0, 2_000_000).withColumnRenamed("id", "k")
    assert 10 < R.hash_sample(df, "k", fraction=0.00002).count() < 90
    assert R.sampled_estimate(df.limit(10), df.limit(10), "k", fraction=0.00001).count() == 1


@pytest.mark.parametrize(
    "source, target, status",
    [
        ("9007199254740993L as k", "9007199254740992D as k", "E"),
        ("'7' as k", "7 as k", "E"),
        ("date'2024-01-01' as k", "timestamp'2024-01-01' as k", "E"),
        ("1 as k", "1 as k, 2 as more", "E"),
        ("1 as k", "1L as k", "F"),
        ("1.5BD as k", "cast(1.5 as decimal(20,4)) as k", "F"),
        ("map('b', 1, 'a', 2) as k", "map('a', 2, 'b', 1) as k", "F"),
    ],
)
def test_verdict_looks_at_types_first(spark, source, target, status):
    s, t = (spark.range(1).selectExpr(x) if "," not in x or "more" not in x else spark.range(1).selectExpr(*x.split(", ")) for x in (source, target))
    assert one(R.reconcile(s, t))["status"] == status
    assert one(R.reconcile(s.limit(0), t.limit(0)))["status"] == status
    assert R.unmatched_rows(s, t).dtypes == s.dtypes and R.unmatched_rows(s, t).count() == int(status == "E")


def test_sampled_diff_is_empty_for_an_unchanged_reordered_copy(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    assert R.sampled_unmatched_rows(df, df.repartition(7), "k").count() == 0


def test_sampled_estimate_scales_the_sample(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    t = df.where(F.col("k") % 10 != 0)
    r = one(R.sampled_estimate(df, t, "k"))
    assert r["sampled_extra_rows"] == 0
    assert abs(r["estimated_missing_rows"] - 2000) < 4 * r["missing_rows_stderr"] + 1
    assert not math.isnan(r["missing_rows_stderr"])


def test_not_null_violations_count_only_nulls(spark):
    df = spark.createDataFrame([(None, "", float("nan")), ("a", " ", None)], "a string, b string, c double")
    got = {r["column_name"]: (r["null_rows"], r["violated"]) for r in R.not_null_violations(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (1, True), "b": (0, False), "c": (1, True)}
    with pytest.raises(ValueError):
        R.not_null_violations(df, ["zz"])
