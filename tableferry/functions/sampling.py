"""Repeatable content-hash samples.

A row is chosen by the MD5 of ``'<seed>:<key>'``, so two copies of a table, however partitioned or
ordered, pick the same rows.  DuckDB and most warehouses compute the same digest, which lets a
sample be checked outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash values are compared modulo this many buckets; a fraction f keeps buckets below f * 10000.
HASH_BUCKETS = 10000


def key_hash(key: Column, seed: int) -> Column:
    """First 8 hex digits of MD5('<seed>:<key as plain text>') as an unsigned integer.

    NULL is hashed as a value of its own, marked so that no text equals it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("\0NULL"))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(key: Column, seed: int, fraction: float) -> Column:
    """True for rows whose key hash falls in the first ``fraction`` of the buckets.

    The rest of the hash orders keys within a bucket, so a fraction may also end inside one.
    """
    h = key_hash(key, seed)
    place = h % HASH_BUCKETS + F.floor(h / HASH_BUCKETS) / (2**32 / HASH_BUCKETS + 1)
    return place < fraction * HASH_BUCKETS
