"""Column profiling: twenty facts about every column of a table.

Two kinds of aggregates give them:

* a **simple pass** - global aggregates over the table as it is, a few columns in each: NULL/NaN counts,
  white-space and empty strings, non-NULL counts, mean, sample standard deviation and extremes (after one more
  for the range of whole numbers and decimals, where mean or deviation is asked for);
* a **frequency pass** - every column is grouped by its values by itself, and one global aggregate over the counted
  values gives distinct values, how often the extremes occur, and the most and least frequent values (ties to
  the smallest value, NULL last).  A task holds the values of one column only, and never sorts them.

Every aggregate is partial before its shuffle, so a dominant value costs one row per partition and no task is hot.
Values are written as text only at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import (
    canonical,
    col,
    is_string,
    null_or_nan,
    number_value,
    value_text,
    whitespace_only,
)


# Columns in one aggregate of the simple pass; the code generated for more of them is too long to be compiled well.
CHUNK = 8

LABELS = ["schema_name", "table_name", "column_names", "data_types"]
SIMPLE_METRICS = ["num_rows", "num_null", "num_spaces", "num_blank", "count", "mean", "stddev", "min", "max"]
FREQUENCY_METRICS = [
    "counts_min",
    "counts_max",
    "num_distinct",
    "most_freq_value",
    "most_freq_value_count",
    "least_freq_value",
    "least_freq_value_count",
]
PROFILE_COLUMNS = LABELS + [
    "num_rows",
    "num_null",
    "num_spaces",
    "num_blank",
    "count",
    "mean",
    "stddev",
    "min",
    "counts_min",
    "max",
    "counts_max",
    "num_distinct",
    "most_freq_value",
    "most_freq_value_count",
    "least_freq_value",
    "least_freq_value_count",
]


def _ranges(data: DataFrame, kinds: list[T.DataType]) -> list:
    """The least and the largest value of each whole-number or decimal column; None for other and for empty columns."""
    whole = [i for i, t in enumerate(kinds) if isinstance(t, (T.IntegralType, T.DecimalType))]
    if not whole:
        return [None] * len(kinds)
    found = data.agg(*[f(f"c{i}") for i in whole for f in (F.min, F.max)]).first()
    ranges = {i: (low, high) for i, low, high in zip(whole, found[::2], found[1::2]) if low is not None}
    return [ranges.get(i) for i in range(len(kinds))]


def _simple_pass(data: DataFrame, kinds: list[T.DataType], wanted: set[str]) -> DataFrame:
    """Per column, counts, moments and extremes, in one aggregate over the table for every ``CHUNK`` columns.

    Moments of whole numbers and decimals are taken of exact differences from the column's least value, so
    large ids lose no digits.
    """
    moments = wanted & {"mean", "stddev"}
    ranges = _ranges(data, kinds) if moments else [None] * len(kinds)
    chosen = [m for m in SIMPLE_METRICS if m in wanted]
    none = F.lit(None)
    parts = []
    for i, (t, span) in enumerate(zip(kinds, ranges)):
        if i % CHUNK == 0:
            parts.append((aggs := [], rows := []))
        c = F.col(f"c{i}")
        number, base = None, F.lit(0.0)
        if moments:
            number = number_value(c, t)
            if span is not None:
                low, high = span
                exact = t if isinstance(t, T.DecimalType) else T.LongType() if high - low < 2**63 else T.DecimalType(20, 0)
                number, base = c.cast(exact) - F.lit(low).cast(exact), F.lit(float(low))
            number = number.cast("double") if number is not None else none.cast("double")
        made = {
            "num_rows": lambda: F.count(F.lit(1)),
            "num_null": lambda: F.count_if(null_or_nan(c, t)),
            "num_spaces": lambda: F.count_if(whitespace_only(c)) if is_string(t) else F.lit(0),
            "num_blank": lambda: F.count_if(c == F.lit("")) if is_string(t) else F.lit(0),
            "count": lambda: F.count(c),
            "mean": lambda: F.avg(number) + base,
            "stddev": lambda: F.stddev_samp(number),
            "min": lambda: value_text(F.min(c), t),
            "max": lambda: value_text(F.max(c), t),
        }
        kind = lambda m: "double" if m in ("mean", "stddev") else "string" if m in ("min", "max") else "long"
        aggs += [made[m]().cast(kind(m)).alias(f"{m}_{i}") for m in chosen]
        rows.append(F.struct(F.lit(i).alias("pos"), *[F.col(f"{m}_{i}").alias(m) for m in chosen]))
    return reduce(DataFrame.unionByName, [data.agg(*aggs).select(F.inline(F.array(*rows))) for aggs, rows in parts])


def _frequencies(data: DataFrame, i: int, kind: T.DataType) -> DataFrame:
    """One row for column ``i``: distinct values, how often the extremes occur, most and least frequent values."""
    v, n, none = F.col(f"c{i}"), F.col("__n"), F.col(f"c{i}").isNull()
    counted = data.groupBy(v).agg(F.count(F.lit(1)).alias("__n"))
    found = counted.agg(
        F.count(F.lit(1)).alias("num_distinct"),
        F.min(F.struct((-n).alias("k"), none.alias("z"), v.alias("v"))).alias("mf"),
        F.min(F.struct(n.alias("k"), none.alias("z"), v.alias("v"))).alias("lf"),
        F.min(F.when(~none, F.struct(v.alias("v"), n.alias("k")))).alias("lo"),
        F.max(F.when(~none, F.struct(v.alias("v"), n.alias("k")))).alias("hi"),
    )
    return found.select(
        F.lit(i).alias("pos"),
        F.col("lo.k").alias("counts_min"),
        F.col("hi.k").alias("counts_max"),
        "num_distinct",
        value_text(F.col("mf.v"), kind).alias("most_freq_value"),
        (-F.col("mf.k")).alias("most_freq_value_count"),
        value_text(F.col("lf.v"), kind).alias("least_freq_value"),
        F.col("lf.k").alias("least_freq_value_count"),
    )


def _frequency_pass(data: DataFrame) -> DataFrame:
    """``_frequencies`` of every column."""
    return reduce(DataFrame.union, [_frequencies(data, i, f.dataType) for i, f in enumerate(data.schema.fields)])


def profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    schema_name: str | None = None,
    table_name: str | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Profile ``columns`` of ``df`` (all by default): one row per column.

    ``metrics`` restricts the output to some of the twenty fields and skips the pass they do
    not need.  Column names may hold dots, spaces or reserved words: columns are addressed by
    position internally and labelled with their exact names.
    """
    names = list(columns) if columns is not None else list(df.columns)
    wanted = set(metrics) if metrics is not None else set(SIMPLE_METRICS + FREQUENCY_METRICS)
    fields = [df.schema[n] for n in names]
    data = df.select([canonical(col(n), f.dataType).alias(f"c{i}") for i, (n, f) in enumerate(zip(names, fields))])
    labels = data.sparkSession.createDataFrame(
        [(i, n, f.dataType.simpleString()) for i, (n, f) in enumerate(zip(names, fields))],
        "pos int, column_names string, data_types string",
    )
    out = labels
    zero = F.lit(0).cast("long")
    if any(m in wanted for m in SIMPLE_METRICS) and names:
        simple = _simple_pass(data, [f.dataType for f in data.schema.fields], wanted)
        out = out.join(F.broadcast(simple), "pos", "left")
    if any(m in wanted for m in FREQUENCY_METRICS) and names:
        freq = _frequency_pass(data)
        out = out.join(F.broadcast(freq), "pos", "left")
        for m in ("counts_min", "counts_max", "num_distinct", "most_freq_value_count", "least_freq_value_count"):
            if m in wanted:
                out = out.withColumn(m, F.coalesce(F.col(m), zero))
    chosen = [m for m in PROFILE_COLUMNS[4:] if m in wanted]
    return out.orderBy("pos").select(
        F.lit(schema_name).cast("string").alias("schema_name"),
        F.lit(table_name).cast("string").alias("table_name"),
        "column_names",
        "data_types",
        *chosen,
    )


def column_list(df: DataFrame, schema_name: str | None, table_name: str | None) -> DataFrame:
    """The profiled columns with their type names and 1-based positions, labelled by the caller."""
    rows = [(schema_name, table_name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "schema_name string, table_name string, column_names string, data_types string, position int"
    )


def approx_distinct(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct values per column, estimated with one theta sketch of 2^``log_entries`` hashes each.

    Values are put in canonical form first (NaN one value, -0.0 equal to 0.0) and NULL counts as one
    value.  Counts below the sketch's size are exact; above it the standard error is under 1%.
    """
    names, aggs, rows = list(df.columns), [], []
    for i, n in enumerate(names):
        kind = df.schema[n].dataType
        text = value_text(canonical(col(n), kind), kind)
        # The mark keeps empty text, which sketches leave out.
        sketch = F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), text), log_entries))
        aggs.append((F.coalesce(sketch, F.lit(0)) + F.coalesce(F.max(col(n).isNull().cast("int")), F.lit(0))).cast("long").alias(f"d{i}"))
        rows.append(F.struct(F.lit(n).alias("column_names"), F.col(f"d{i}").alias("approx_distinct")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


COMPARED = [
    "num_rows",
    "num_null",
    "num_spaces",
    "num_blank",
    "count",
    "num_distinct",
    "min",
    "max",
    "counts_min",
    "counts_max",
]


def compare_profiles(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every (column, metric) whose value differs between the profiles of two tables.

    Columns are paired by name; a column on one side only gives a single 'present' row.
    Counts are compared as decimal text, extremes as their text, NULL equal to NULL.
    """
    wanted = [m for m in COMPARED]
    s = profile(source, metrics=wanted)
    t = profile(target, metrics=wanted)

    def long_form(p: DataFrame, side: str) -> DataFrame:
        parts = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in COMPARED]
        return p.select("column_names", F.inline(F.array(*parts))).withColumnRenamed("value", side)

    ls, lt = long_form(s, "source_value"), long_form(t, "target_value")
    both = ls.join(lt, ["column_names", "metric"], "inner").where(
        ~F.col("source_value").eqNullSafe(F.col("target_value"))
    )
    s_cols = s.select("column_names").withColumn("s", F.lit(True))
    t_cols = t.select("column_names").withColumn("t", F.lit(True))
    present = (
        s_cols.join(t_cols, "column_names", "full")
        .where(F.col("s").isNull() | F.col("t").isNull())
        .select(
            "column_names",
            F.lit("present").alias("metric"),
            F.coalesce(F.col("s"), F.lit(False)).cast("string").alias("source_value"),
            F.coalesce(F.col("t"), F.lit(False)).cast("string").alias("target_value"),
        )
    )
    return both.select("column_names", "metric", "source_value", "target_value").unionByName(present)


def suggest_partition_column(profile_df: DataFrame) -> DataFrame:
    """Rank the columns of a profile as partition columns for a lake copy and choose the best.

    Dates rank first because readers filter on them, and a timestamp is used by its date; ``partition_by``
    says so.  Text, whole-number and boolean columns follow.  They rank higher the more evenly their values
    spread and the more rows each value has.  Columns with over a tenth of NULLs, a single value, or one value
    in most rows are not eligible.  The best eligible column is ``chosen``; there may be none.
    """
    n = F.greatest(F.col("num_rows"), F.lit(1))
    stamp = F.col("data_types").isin("timestamp", "timestamp_ntz")
    temporal = stamp | (F.col("data_types") == "date")
    discrete = F.col("data_types").isin("string", "int", "bigint", "smallint", "tinyint", "boolean")
    null_share, top_share = F.col("num_null") / n, F.col("most_freq_value_count") / n
    reason = (
        F.when(~(temporal | discrete), "type unsuited to partitioning")
        .when(null_share > 0.1, "too many NULLs")
        .when(F.col("num_distinct") < 2, "a single value")
        .when(discrete & (top_share > 0.5), "one value holds most rows")
    )
    spread = (1 - top_share) * (1 - F.col("num_distinct") / n)
    score = F.when(reason.isNull(), F.when(temporal, 3 - null_share - F.when(stamp, 1).otherwise(0)).otherwise(spread))
    scored = profile_df.select(
        "column_names",
        "data_types",
        "num_distinct",
        null_share.alias("null_share"),
        top_share.alias("top_value_share"),
        F.when(stamp, F.concat(F.lit("to_date("), "column_names", F.lit(")"))).otherwise(F.col("column_names")).alias("partition_by"),
        reason.isNull().alias("eligible"),
        F.coalesce(reason, F.when(temporal, "readers prune by date").otherwise("evenly spread values")).alias("reason"),
        score.alias("score"),
    )
    # One row per column: the window is as small as the profile.
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("score"), "column_names"))
    return scored.withColumn("chosen", F.col("eligible") & (place == 1))
