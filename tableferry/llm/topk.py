"""Exact top-k search over sparse vectors with MaxScore.

Items are dealt into shards, each with an inverted index: for every term the items that have it and
their weights.  A list's largest and smallest weight bound what it can add to a query's score.  With a
score that k items already reach, the lists that together cannot lift an item that high are
non-essential: only the others are traversed, and the rest is probed while an item stays competitive.
The shards' best are then merged.

Queries run in small batches: a list is traversed once for all queries to which it is essential.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.workspace import materialize, read_table

#: Items of a shard's index (there are at least ``LEAST_SHARDS``), and queries run against it at once.
SHARD_ITEMS, LEAST_SHARDS, BLOCK_QUERIES = 16_384, 16, 16_384
#: Items that are scored first to find a score to beat, queries of a batch, and a score below all others.
SEEDS, BATCH_QUERIES, LOWEST = 512, 64, -(1 << 62)


class Index:
    """The inverted index of one shard: ``terms`` and ``weights`` are flat, ``sizes`` says how many an item has."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        items = np.repeat(place, sizes)
        used = weights != 0
        items, terms, weights = items[used], terms[used], weights[used]
        order = np.lexsort((items, terms))
        self.items, self.weights = items[order], weights[order]
        self.terms, first = np.unique(terms[order], return_index=True)
        self.edges = np.append(first, len(order))
        self.high, self.low = (np.append(f.reduceat(self.weights, first) if len(first) else first, 0) for f in (np.maximum, np.minimum))

    def _traverse(self, factors: np.ndarray, lists: np.ndarray, items: int) -> np.ndarray:
        """Scores of the first ``items`` items by the given lists; ``factors`` has a row for each list."""
        scores = np.zeros((items, factors.shape[1]), np.int64)
        for factor, at in zip(factors, lists.tolist()):
            if factor.any():
                posted = self.items[self.edges[at] : self.edges[at + 1]]
                posted = posted[: np.searchsorted(posted, items)]
                scores[posted] += self.weights[self.edges[at] : self.edges[at] + len(posted), None] * factor
        return scores

    def _probe(self, at: int, items: np.ndarray) -> np.ndarray:
        """The items' weights in one list."""
        posted = self.items[self.edges[at] : self.edges[at + 1]]
        found = np.minimum(np.searchsorted(posted, items), len(posted) - 1)
        return np.where(posted[found] == items, self.weights[self.edges[at] + found], 0)

    def search(self, own: np.ndarray, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(Query, id, score) of the k best items but its ``own`` for each query; ties go to the smaller id."""
        query = np.repeat(np.arange(len(own)), sizes)
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        lists, column = np.unique(at[known], return_inverse=True)
        factors = np.zeros((len(lists), len(own)), np.int64)
        factors[column, query[known]] = weights[known]

        bounds = np.where(factors > 0, factors * self.high[lists, None], factors * self.low[lists, None])
        order = np.argsort(-bounds, axis=0, kind="stable")
        ranked = np.take_along_axis(bounds, order, axis=0)
        rest = np.cumsum(ranked[::-1], axis=0)[::-1]
        seeds = self._traverse(factors, lists, min(SEEDS, len(self.ids)))
        seeds[self.ids[: len(seeds), None] == own] = LOWEST
        reached = np.partition(seeds, -k, axis=0)[-k] if len(seeds) >= k else np.full(len(own), LOWEST)

        essential = np.zeros(bounds.shape, bool)
        np.put_along_axis(essential, order, rest >= reached, axis=0)
        scores = self._traverse(np.where(essential, factors, 0), lists, len(self.ids))
        left = np.where(essential, 0, bounds)
        open_bound = left.sum(axis=0)
        item, query = np.nonzero((scores + open_bound >= reached) & (self.ids[:, None] != own))
        scores = scores[item, query]
        for i in np.argsort(-left.max(axis=1, initial=0), kind="stable").tolist():
            if essential[i].all() or not len(item):
                continue
            scores += np.where(essential[i], 0, factors[i])[query] * self._probe(lists[i], item)
            open_bound = open_bound - left[i]
            kept = scores + open_bound[query] >= reached[query]
            item, query, scores = item[kept], query[kept], scores[kept]
        order = np.lexsort((item, -scores, query))
        query = query[order]
        best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        best_query = query[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return own[best_query], self.ids[item[best]], scores[best]


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def top_k(items: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k items with the highest inner product for each item that ``is_query`` selects.

    ``items`` has ``id`` (long), ``terms`` (array of int, once each) and ``weights`` (array of long);
    rows with a null in one of them are left out, and of rows that share an id the smallest counts.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; an item is no result of its own query.
    Ties go to the smaller id, and a query has fewer results if there are fewer other items.
    """
    items = items.select("id", F.struct("terms", "weights").alias("v")).where(
        "id is not null and v.terms is not null and v.weights is not null"
    )
    items = materialize(items.groupBy("id").agg(F.min("v").alias("v")).select("id", "v.terms", "v.weights"), items.sparkSession, "search-items")
    queries = items.where(is_query)
    shards = max(LEAST_SHARDS, -(-items.count() // SHARD_ITEMS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return df.withColumn(own, part).withColumn(other, every).groupBy("shard", "block")

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if held.num_rows and asked.num_rows:
            terms, sizes = _flat(held["terms"])
            index = Index(held["id"].to_numpy(), terms, _flat(held["weights"])[0], sizes)
            (terms, sizes), (weights, _), own = _flat(asked["terms"]), _flat(asked["weights"]), asked["id"].to_numpy()
            ends = np.append(0, np.cumsum(sizes))
            for i in range(0, len(own), BATCH_QUERIES):
                part = slice(i, i + BATCH_QUERIES)
                flat = slice(ends[i], ends[min(i + BATCH_QUERIES, len(own))])
                found.append(index.search(own[part], terms[flat], weights[flat], sizes[part], k))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    found = (
        dealt(items, "shard", shards, "block", blocks)
        .cogroup(dealt(queries, "block", blocks, "shard", shards))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Dense ``embedding`` vectors as items whose terms are the components' places, times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(value.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").alias("id"),
        F.transform(value, lambda x, i: i).alias("terms"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("weights"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    items = quantised(read_table(spark, tables_dir, "embeddings"))
    return top_k(items, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
