"""Reconciliation of a source table with its copy.

Everything here derives from one plan: both sides are tagged, unioned by column name and grouped
by every column, which yields, for each distinct row, its number of copies in the source (``s``)
and in the target (``t``).  That single shuffle answers all the questions a migration asks:

* row counts                 - sum(s), sum(t)
* one-way unmatched rows     - distinct rows with s > 0 and t = 0 (SQL ``EXCEPT DISTINCT``)
* missing / extra rows       - sum(max(s - t, 0)), sum(max(t - s, 0)), duplicates counted
* the verdict                - 'F' when no row is missing or extra, else 'E'

Grouping compares whole rows with NULL equal to NULL, NaN equal to NaN and -0.0 equal to 0.0.
Partial aggregation collapses repeated rows before the shuffle, so a table in which one value
dominates a column does not skew any task.  Hashes are used to choose samples, never to decide
equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.sampling import in_sample
from tableferry.functions.types import common_type
from tableferry.functions.values import canonical, col, is_floating

SRC = "__tf_src_copies"
TGT = "__tf_tgt_copies"
SIDE = "__tf_side"

SUMMARY_COLUMNS = [
    "source_count",
    "target_count",
    "total_unmatched_rows",
    "missing_rows",
    "extra_rows",
    "status",
]


def comparable(source: DataFrame, target: DataFrame) -> bool:
    """Whether both sides have the same columns, in types that hold each other's values exactly."""
    return set(source.columns) == set(target.columns) and all(
        common_type(source.schema[c].dataType, target.schema[c].dataType) is not None for c in source.columns
    )


def aligned(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the source's columns, in the source's order, taken by name.

    A partitioned lake copy puts its partition columns last; pairing by name makes that harmless.
    Maps and semi-structured values are put in canonical form so that they can be grouped.  Types that
    differ are widened where that is exact.  Where it is not, both sides are compared as text.
    """
    missing = [c for c in source.columns if c not in target.columns]
    if missing:
        raise ValueError(f"target lacks source columns: {missing}")

    def side(df: DataFrame) -> DataFrame:
        out = []
        for n in source.columns:
            own, a, b = df.schema[n].dataType, source.schema[n].dataType, target.schema[n].dataType
            value = canonical(col(n), own)
            if a != b:
                shared = common_type(a, b)
                if shared is None:
                    value = value.cast("string")
                elif own != shared and isinstance(shared, T.AtomicType):
                    value = value.cast(shared)
            out.append(value.alias(n))
        return df.select(out)

    return side(source), side(target)


def _restored(source: DataFrame, name: str, keep_wide: bool = False) -> Column:
    """A compared column in the source's own type; with ``keep_wide``, only maps are put back."""
    kind = source.schema[name].dataType
    if isinstance(kind, T.MapType):
        return F.map_from_entries(col(name)).alias(name)
    if keep_wide or not isinstance(kind, T.AtomicType):
        return col(name)
    return col(name).cast(kind).alias(name)


def row_multiplicities(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per distinct row of either side, with its copies in the source and the target."""
    src, tgt = aligned(source, target)
    cols = [col(c) for c in src.columns]
    # Sides in types that cannot hold each other's values have no row in common, whatever its text.
    if not comparable(source, target):
        src, tgt = src.withColumn(SIDE, F.lit("source")), tgt.withColumn(SIDE, F.lit("target"))
        cols.append(F.col(SIDE))
    tagged = src.select(*cols, F.lit(1).cast("long").alias(SRC), F.lit(0).cast("long").alias(TGT)).unionByName(
        tgt.select(*cols, F.lit(0).cast("long").alias(SRC), F.lit(1).cast("long").alias(TGT))
    )
    return tagged.groupBy(*cols).agg(F.sum(SRC).alias(SRC), F.sum(TGT).alias(TGT))


def _summary(m: DataFrame | GroupedData) -> DataFrame:
    s, t = F.col(SRC), F.col(TGT)
    return m.agg(
        F.coalesce(F.sum(s), F.lit(0)).cast("long").alias("source_count"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("target_count"),
        F.count_if((s > 0) & (t == 0)).cast("long").alias("total_unmatched_rows"),
        F.coalesce(F.sum(F.greatest(s - t, F.lit(0))), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(t - s, F.lit(0))), F.lit(0)).cast("long").alias("extra_rows"),
    )


def _status(intact: Column) -> Column:
    return F.when(intact, F.lit("F")).otherwise(F.lit("E"))


def _one_way_status(source_count: Column, target_count: Column, unmatched: Column) -> Column:
    return F.when((source_count != target_count) | (unmatched > 0), F.lit("E")).otherwise(F.lit("F"))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One summary row: counts, one-way unmatched rows, missing and extra rows, and the verdict."""
    summary = _summary(row_multiplicities(source, target))
    intact = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & F.lit(comparable(source, target))
    return summary.withColumn("status", _status(intact))


def reconcile_by(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Counts and verdict for each distinct value of ``column``; a value that changed shows on both sides."""
    summary = _summary(row_multiplicities(source, target).groupBy(col(column)))
    intact = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & F.lit(comparable(source, target))
    return summary.drop("total_unmatched_rows").withColumn("status", _status(intact))


def verdicts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Both verdicts side by side: the two-way ``status`` and the count-plus-EXCEPT ``one_way_status``.

    The one-way rule passes copies that trade one row for another with equal counts
    (source {1,1,2} against target {1,2,3}); the two-way rule does not.
    """
    summary = _summary(row_multiplicities(source, target))
    return summary.select(
        _status((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & F.lit(comparable(source, target))).alias("status"),
        _one_way_status(F.col("source_count"), F.col("target_count"), F.col("total_unmatched_rows")).alias(
            "one_way_status"
        ),
    )


def compare_counts(source: DataFrame, target: DataFrame, label: str | None = None) -> DataFrame:
    """Both row counts, the signed difference source minus target, and whether they match.

    Both sides are scanned once, reading no columns, and summed in one global aggregate.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = source.select(one.alias("s"), zero.alias("t")).unionByName(target.select(zero.alias("s"), one.alias("t")))
    out = tagged.agg(
        F.coalesce(F.sum("s"), zero).alias("source_count"), F.coalesce(F.sum("t"), zero).alias("target_count")
    )
    return out.select(
        F.lit(label).cast("string").alias("label"),
        "source_count",
        "target_count",
        (F.col("source_count") - F.col("target_count")).alias("count_diff"),
        (F.col("source_count") == F.col("target_count")).alias("counts_match"),
    )


def unmatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows with no equal target row, in the source's columns (SQL EXCEPT DISTINCT)."""
    m = row_multiplicities(source, target)
    return m.where((F.col(SRC) > 0) & (F.col(TGT) == 0)).select([_restored(source, c) for c in source.columns])


def unmatched_count(source: DataFrame, target: DataFrame) -> DataFrame:
    """The number of rows ``unmatched_rows`` returns, as ``total_unmatched_rows``."""
    m = row_multiplicities(source, target)
    return m.agg(F.count_if((F.col(SRC) > 0) & (F.col(TGT) == 0)).cast("long").alias("total_unmatched_rows"))


def difference_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct row whose copies differ, with ``side`` ('missing' or 'extra') and ``copies``.

    Summing ``copies`` per side gives ``missing_rows`` and ``extra_rows`` of ``reconcile``.
    """
    m = row_multiplicities(source, target).where(F.col(SRC) != F.col(TGT))
    return m.select(
        *[_restored(source, c, keep_wide=True) for c in source.columns],
        F.when(F.col(SRC) > F.col(TGT), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        F.abs(F.col(SRC) - F.col(TGT)).cast("long").alias("copies"),
    )


def key_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Business keys whose bag of rows differs between the sides, with the columns that changed.

    Rows are first grouped whole (repeated rows collapse before the shuffle), then by key with
    partial aggregation, so a key that holds a large share of the rows is pre-aggregated on every
    executor instead of landing whole in one task.  Only rows whose copies differ are carried along.  ``changed_columns`` is filled when each side
    has exactly one row for the key, listing differing columns by ascending name.
    """
    names = list(source.columns)
    m = row_multiplicities(source, target)
    row, differs = F.struct(*[col(c) for c in names]), F.col(SRC) != F.col(TGT)
    per_key = m.groupBy(col(key)).agg(
        F.sum(SRC).cast("long").alias("source_rows"),
        F.sum(TGT).cast("long").alias("target_rows"),
        F.max(F.col(SRC) != F.col(TGT)).alias("_differs"),
        F.max_by(F.when(differs, row), F.when(differs, F.col(SRC))).alias("_src"),
        F.max_by(F.when(differs, row), F.when(differs, F.col(TGT))).alias("_tgt"),
    )
    changed = F.filter(
        F.array(*[F.when(~F.col("_src")[c].eqNullSafe(F.col("_tgt")[c]), F.lit(c)) for c in sorted(names)]),
        lambda x: x.isNotNull(),
    )
    one_each = (F.col("source_rows") == 1) & (F.col("target_rows") == 1)
    return per_key.where(F.col("_differs")).select(
        col(key),
        "source_rows",
        "target_rows",
        F.when(one_each, changed).alias("changed_columns"),
    )


def repair_plan(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """What each key of either side needs: ``add``, ``remove``, ``replace`` or ``keep``, and its rows on both sides."""
    per_key = row_multiplicities(source, target).groupBy(col(key)).agg(
        F.sum(SRC).alias("source_rows"), F.sum(TGT).alias("target_rows"), F.max(F.col(SRC) != F.col(TGT)).alias("_differs")
    )
    action = (
        F.when(~F.col("_differs"), "keep").when(F.col("target_rows") == 0, "add")
        .when(F.col("source_rows") == 0, "remove").otherwise("replace")
    )
    return per_key.select(col(key), action.alias("action"), "source_rows", "target_rows")


def repaired(source: DataFrame, target: DataFrame, key: str, plan: DataFrame) -> DataFrame:
    """The target with only the differing keys changed: their rows go, and the source's rows come in."""
    changed = plan.where("action <> 'keep'").select(col(key).alias("_changed"))

    def rows(df: DataFrame, how: str) -> DataFrame:
        return df.join(changed, df[f"`{key}`"].eqNullSafe(changed["_changed"]), how)

    return rows(target, "left_anti").unionByName(rows(source, "left_semi"))


def repair_summary(plan: DataFrame) -> DataFrame:
    """One row per action, also for those that no key needs: keys, target rows taken out and source rows put in."""
    out = []
    for action in ("add", "remove", "replace", "keep"):
        own, changes = F.col("action") == action, F.lit(action != "keep")
        out.append(F.struct(
            F.lit(action).alias("action"),
            F.count_if(own).cast("long").alias("num_keys"),
            F.coalesce(F.sum(F.when(own & changes, F.col("target_rows"))), F.lit(0)).cast("long").alias("rows_removed"),
            F.coalesce(F.sum(F.when(own & changes, F.col("source_rows"))), F.lit(0)).cast("long").alias("rows_added"),
        ))
    return plan.agg(F.array(*out).alias("r")).select(F.inline("r"))


def hash_sample(df: DataFrame, key: str, seed: int = 123, fraction: float = 0.1) -> DataFrame:
    """A repeatable sample: all rows whose key hash falls in ``fraction`` of the buckets.

    The hash depends only on the key, so every copy of a table yields the same sample and repeated
    rows are chosen together.
    """
    return df.where(in_sample(col(key), seed, fraction))


def sampled_unmatched_rows(
    source: DataFrame, target: DataFrame, key: str, seed: int = 123, fraction: float = 0.1
) -> DataFrame:
    """Sampled source rows with no equal row in the target sample drawn by the same hash."""
    return unmatched_rows(hash_sample(source, key, seed, fraction), hash_sample(target, key, seed, fraction))


def sampled_estimate(
    source: DataFrame, target: DataFrame, key: str, seed: int = 123, fraction: float = 0.1
) -> DataFrame:
    """Estimate missing and extra rows of a whole copy from the key-hash sample of both sides.

    Keys enter the sample independently with probability ``fraction``, so dividing the sampled
    counts by it is unbiased (Horvitz-Thompson).  The standard error uses the per-key excesses of
    the sample: sqrt((1 - f) / f^2 * sum(m_k^2)).  Both groupings aggregate partially before their
    shuffles, so a hot key is never gathered in one task.
    """
    src = source.where(in_sample(col(key), seed, fraction))
    tgt = target.where(in_sample(col(key), seed, fraction))
    m = row_multiplicities(src, tgt)
    per_key = m.groupBy(col(key)).agg(
        F.sum(SRC).alias("s"),
        F.sum(TGT).alias("t"),
        F.sum(F.greatest(F.col(SRC) - F.col(TGT), F.lit(0))).alias("miss"),
        F.sum(F.greatest(F.col(TGT) - F.col(SRC), F.lit(0))).alias("extra"),
    )
    f = float(fraction)
    agg = per_key.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("sampled_source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("sampled_target_rows"),
        F.coalesce(F.sum("miss"), F.lit(0)).cast("long").alias("sampled_missing_rows"),
        F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("sampled_extra_rows"),
        F.coalesce(F.sum(F.col("miss") * F.col("miss")), F.lit(0)).cast("double").alias("_m2"),
        F.coalesce(F.sum(F.col("extra") * F.col("extra")), F.lit(0)).cast("double").alias("_e2"),
    )
    scale = (1.0 - f) / (f * f)
    return agg.select(
        F.lit(f).alias("sample_fraction"),
        "sampled_source_rows",
        "sampled_target_rows",
        "sampled_missing_rows",
        "sampled_extra_rows",
        (F.col("sampled_source_rows") / f).alias("estimated_source_rows"),
        (F.col("sampled_missing_rows") / f).alias("estimated_missing_rows"),
        (F.col("sampled_extra_rows") / f).alias("estimated_extra_rows"),
        F.sqrt(F.col("_m2") * scale).alias("missing_rows_stderr"),
        F.sqrt(F.col("_e2") * scale).alias("extra_rows_stderr"),
    )


def reconcile_many(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One summary row per named (source, target) pair, all pairs in a single Spark job."""
    rows = [reconcile(s, t).select(F.lit(name).alias("pair"), *SUMMARY_COLUMNS) for name, s, t in pairs]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def not_null_violations(df: DataFrame, not_null_columns: Sequence[str]) -> DataFrame:
    """NULL counts of columns the source declares NOT NULL, in one pass over the copy.

    A declared column that the copy lacks is an error.
    """
    missing = [c for c in not_null_columns if c not in df.columns]
    if missing:
        raise ValueError(f"the copy lacks NOT NULL columns: {missing}")
    present = list(not_null_columns)
    counts = df.agg(*[F.count_if(col(c).isNull()).cast("long").alias(f"n{i}") for i, c in enumerate(present)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(present)])
    return counts.select(F.inline(rows)).withColumn("violated", F.col("null_rows") > 0)


def _cause(name: str, kind: T.DataType) -> Column:
    """What happened to a value between ``s`` and ``t``, two rows; NULL if nothing did."""
    source, target = (canonical(F.col(side)[name], kind) for side in ("s", "t"))
    found = F.when(source.eqNullSafe(target), F.lit(None))
    if isinstance(kind, T.StringType):
        found = found.when((source == "") & target.isNull(), "emptied")
    if is_floating(kind):
        found = found.when(F.isnan(source) & target.isNull(), "nan_lost")
    found = found.when(target.isNull(), "lost").when(source.isNull(), "filled")
    if isinstance(kind, T.StringType):
        bare = lambda c: F.regexp_replace(c, r"(?U)\A\s++|\s++\z", "")
        found = found.when(bare(source) == bare(target), "trimmed")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        found = found.when(F.date_trunc("second", source) == target, "fraction_lost")
    return found.otherwise("changed")


def drift_causes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """How the values of each column changed on the way from ``source`` to ``target``, counted by cause.

    Each target row is compared with the source row of its key; those without one are left out, and source rows that share
    a key are taken for copies.  The first cause that fits counts: 'emptied' ('' became NULL), 'nan_lost', 'lost' (another value
    became NULL), 'filled', 'trimmed' (white space at the ends), 'fraction_lost' (of a second), else 'changed'.  ``num_values`` counts
    target rows, ``num_keys`` distinct keys.
    """
    fields = [f for f in source.schema.fields if f.name != key]
    rows = lambda df, side: df.select(col(key).alias("k"), F.struct(*[col(f.name) for f in fields]).alias(side))
    pairs = rows(target, "t").join(rows(source.dropDuplicates([key]), "s"), "k")
    causes = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _cause(f.name, f.dataType).alias("cause")) for f in fields])
    found = pairs.select("k", F.inline(F.filter(causes, lambda c: c["cause"].isNotNull())))
    by_key = found.groupBy("column_name", "cause", "k").agg(F.count(F.lit(1)).alias("n"))
    return by_key.groupBy("column_name", "cause").agg(F.sum("n").alias("num_values"), F.count(F.lit(1)).alias("num_keys"))


def totals(source: DataFrame, target: DataFrame, groups: dict[str, Column], amount: str) -> DataFrame:
    """Rows and exact sums of ``amount`` on both sides for every group that either has, with the difference of the sums."""
    rows = lambda df, side: df.select(*[c.alias(name) for name, c in groups.items()], F.lit(side).alias("side"), col(amount).alias("amount"))
    of = lambda side: F.col("side") == side
    total = lambda side: F.coalesce(F.sum(F.when(of(side), F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias(f"{side}_amount")
    both = rows(source, "source").unionByName(rows(target, "target")).groupBy(*groups)
    found = both.agg(*[F.count_if(of(s)).alias(f"{s}_rows") for s in ("source", "target")], total("source"), total("target"))
    return found.withColumn("difference", (F.col("source_amount") - F.col("target_amount")).cast("decimal(28,2)"))
