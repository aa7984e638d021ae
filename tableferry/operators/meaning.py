"""Reconciling columns by meaning: maps written as lists of entries, and JSON text.

A copy may write the same map in another entry order, or the same JSON with other key order, spacing or
escapes.  Such rows are equal here.  Rows are paired by a key that is unique on both sides.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import canonical, col


def map_entries(entries: Column) -> Column:
    """A list of (name, value) entries as the map it stands for: its entries by ascending name.

    The last entry of a repeated name counts.  Entries that are NULL or have no name are ignored.
    """
    named = F.reverse(F.filter(entries, lambda e: e["name"].isNotNull()))
    names = F.transform(named, lambda e: e["name"])
    return F.array_sort(F.filter(named, lambda e, i: F.array_position(names, e["name"]) == i + 1))


def _not_json(text: str) -> None:
    raise ValueError(text)


def _json_value(text: str):
    """Parsed JSON in which numbers are one-element tuples, so that 1 equals 1.0 but neither true nor "1"."""

    def number(digits: str) -> tuple[Decimal]:
        return (Decimal(digits),)

    return json.loads(text, parse_int=number, parse_float=number, parse_constant=_not_json)


def same_json_text(a: str | None, b: str | None) -> bool:
    """Whether two texts are the same JSON value; text that is not valid JSON must be equal as text."""
    if a == b:
        return True
    if a is None or b is None:
        return False
    try:
        return _json_value(a) == _json_value(b)
    except (ValueError, ArithmeticError, RecursionError):
        return False


@F.pandas_udf(T.BooleanType())
def _same_json(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([same_json_text(x, y) for x, y in zip(a, b)], dtype=bool)


def differences_by_meaning(
    source: DataFrame, target: DataFrame, key: str, map_column: str, json_columns: Sequence[str] = ()
) -> DataFrame:
    """Keys that differ: ``missing``, ``extra`` or ``changed``, with the changed columns and map entries.

    JSON is parsed only where the two texts differ, in Arrow batches; everything else stays in the JVM.
    ``changed_<map_column>`` names the entries that were added, lost or given another value.
    """
    names = [c for c in source.columns if c != key]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        values = [
            (map_entries(col(c)) if c == map_column else canonical(col(c), df.schema[c].dataType)).alias(f"{prefix}{c}")
            for c in names
        ]
        return df.select(col(key), F.lit(True).alias(f"{prefix}_here"), *values)

    both = side(source, "s_").join(side(target, "t_"), key, "full")
    paired = F.col("s__here") & F.col("t__here")
    unequal = {c: ~col(f"s_{c}").eqNullSafe(col(f"t_{c}")) for c in names}
    texts = F.col("s__here").isNull() | F.col("t__here").isNull()
    for c in names:
        texts = texts | unequal[c]
    both = both.where(texts)
    for c in json_columns:
        asked = paired & unequal[c]
        both = both.withColumn(
            f"j_{c}", ~_same_json(F.when(asked, col(f"s_{c}")), F.when(asked, col(f"t_{c}")))
        )
        unequal[c] = col(f"j_{c}")
    changed = F.filter(F.array(*[F.when(unequal[c], F.lit(c)) for c in sorted(names)]), lambda x: x.isNotNull())
    empty = F.filter(F.coalesce(col(f"s_{map_column}"), col(f"t_{map_column}")), lambda e: F.lit(False))
    old, new = F.coalesce(col(f"s_{map_column}"), empty), F.coalesce(col(f"t_{map_column}"), empty)
    moved = F.concat(F.array_except(old, new), F.array_except(new, old))
    entries = F.coalesce(F.array_sort(F.array_distinct(F.transform(moved, lambda e: e["name"]))), F.array().cast("array<string>"))
    out = both.select(
        col(key),
        F.when(F.col("t__here").isNull(), "missing").when(F.col("s__here").isNull(), "extra").otherwise("changed").alias("verdict"),
        F.when(paired, changed).alias("changed_columns"),
        F.when(paired, entries).alias(f"changed_{map_column}"),
    )
    return out.where((F.col("verdict") != "changed") | (F.size("changed_columns") > 0))
