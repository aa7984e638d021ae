"""Near-duplicate documents by MinHash.

A document is its set of 5-word shingles.  The minima of ``HASHES`` universal hashes estimate how alike two
sets are, and documents that agree on all minima of a band are candidates.  Equal sets are merged first.
Candidates are checked by their signatures and confirmed on their full sets, and the confirmed links are
followed to connected components by alternating large-star and small-star steps.

Within a band's bucket each document is compared with the bucket's smallest one.  Buckets that share documents
form a cluster.  Where those links leave a cluster in several components, the documents outside its largest
component are compared with all of the cluster, in blocks that count shared shingles through an index of the
block.  A block reports one link to each component, so no bucket is ever turned into all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import broadcast_if_small, chunks, mix, with_columns, word_hashes
from tableferry.workspace import materialize, read_table

#: Words of a shingle; links need this percentage of shared shingles.
SHINGLE, LIKENESS = 5, 75
#: Minima of a signature and of a band.  A pair at the limit shares no band with a chance of 6 in a million.
HASHES, BAND = 128, 4
#: Signatures keep this many bits of each minimum.  Pairs at the limit agree on about 98 of the 128 minima
#: so kept (standard deviation 4.8); pairs that agree on fewer than ``LEAST_AGREEING`` are not confirmed.
PLANES, LEAST_AGREEING = 4, 76

#: Documents outside the largest component, and documents they are compared with, in one block.
ASKED, HELD = 256, 2048

_rng = np.random.default_rng(20250101)
_FACTORS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64)
_PLACES = _rng.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' shingles, repeats included, and how many each text has."""
    words, n = word_hashes(texts)
    count = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    ends = np.repeat(np.cumsum(n), count)
    first = np.arange(count.sum()) + np.repeat(np.cumsum(n) - n - np.cumsum(count) + count, count)
    words = np.append(words, np.zeros(SHINGLE, np.uint64))
    out = np.zeros(len(first), np.uint64)
    for i, factor in enumerate(_PLACES):
        out += np.where(first + i < ends, words[first + i], np.uint64(0)) * factor
    return mix(out), count


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    hashes, count = _shingles(texts)
    ends = np.cumsum(count)
    return [np.unique(hashes[a:b]) for a, b in zip(ends - count, ends)]


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).view(np.int64).ravel())


def _signed(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each text: set size, two sums that tell sets apart, band keys and signature bits."""
    sets = _sets(texts)
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    minima = np.zeros((len(texts), HASHES), np.uint64)
    sums = np.zeros((len(texts), 2), np.uint64)
    if len(filled):
        hashes = np.concatenate(sets)
        starts = (np.cumsum(sizes) - sizes)[filled]
        for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            minima[filled, i] = np.minimum.reduceat(hashes * factor + offset, starts)
        sums[filled, 0] = np.add.reduceat(hashes, starts)
        sums[filled, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
    bands = np.zeros((len(texts), HASHES // BAND), np.uint64)
    for i in range(BAND):
        bands = mix(bands + minima[:, i::BAND] + np.uint64(i))
    bands = mix(bands + np.arange(HASHES // BAND, dtype=np.uint64))
    kept = mix(minima)
    planes = [np.packbits((kept >> np.uint64(i)).astype(np.uint8) & 1, axis=1).view(np.uint64) for i in range(PLANES)]
    return sizes, sums, bands, np.concatenate(planes, axis=1)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``sums`` (equal for equal sets), ``bands`` and ``bits`` of every document."""

    def convert(column: pa.Array) -> list[pa.Array]:
        texts = [(t or "").encode() for t in column.to_pylist()]
        parts = [_signed(texts[a:b]) for a, b in chunks(np.array([len(t) for t in texts]))]
        sizes, sums, bands, bits = (np.concatenate(x) for x in zip(*parts))
        return [pa.array(sizes), _lists(sums), _lists(bands), _lists(bits)]

    made = {"n_shingles": "long", "sums": "array<long>", "bands": "array<long>", "bits": "array<long>"}
    return with_columns(docs.select("doc_id", "text"), "text", made, convert).drop("text")


def _agreeing(a: str, b: str) -> Column:
    """How many of the minima's kept bits two signatures share."""
    halves = HASHES // 64
    differ = F.lit(0)
    for half in range(halves):
        word = F.lit(0).cast("long")
        for plane in range(PLANES):
            at = plane * halves + half
            word = word.bitwiseOR(F.get(a, F.lit(at)).bitwiseXOR(F.get(b, F.lit(at))))
        differ += F.bit_count(word)
    return F.lit(HASHES) - differ


def _shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and the full set of ``shingles`` of the documents in ``ids`` (column ``doc_id``)."""
    wanted = docs.select("doc_id", "text").join(broadcast_if_small(materialize(ids, docs.sparkSession, "candidates")), "doc_id", "left_semi")

    def convert(column: pa.Array) -> list[pa.Array]:
        sets = _sets([(t or "").encode() for t in column.to_pylist()])
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    sets = with_columns(wanted, "text", {"shingles": "array<long>"}, convert, 200).drop("text")
    return materialize(sets, docs.sparkSession, "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose documents share enough of their full shingle sets."""
    pairs = materialize(pairs.distinct(), docs.sparkSession, "candidate-pairs")
    sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= LIKENESS * either).select("a", "b").distinct()


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the ``asked`` and the other documents of a block that lie in different components."""
    asked, held = rows[rows["asked"]], rows[~rows["asked"]]
    out = set()
    if len(asked) and len(held):
        sizes = asked["shingles"].map(len).to_numpy()
        index = np.concatenate(asked["shingles"].to_list())
        order = np.argsort(index, kind="stable")
        index, of = index[order], np.repeat(np.arange(len(asked)), sizes)[order]
        ids, own = asked["id"].to_numpy(), asked["component"].to_numpy()
        for other, component, shingles in zip(held["id"], held["component"], held["shingles"]):
            first, last = np.searchsorted(index, shingles), np.searchsorted(index, shingles, side="right")
            n = last - first
            places = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            both = np.bincount(of[places], minlength=len(asked))
            near = 100 * both >= LIKENESS * (sizes + len(shingles) - both)
            out.update((i, component) for i in ids[near & (own != component)].tolist())
    return pd.DataFrame(list(out), columns=["a", "b"]).astype("int64")


def _links_across(buckets: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (document, component) between the components that ``links`` leave in a cluster of ``buckets``."""
    spark = docs.sparkSession
    cluster = components(buckets.select(F.col("leader").alias("a"), F.col("id").alias("b")))
    cluster = cluster.select("id", F.col("component").alias("cluster"))
    placed = (
        buckets.select("id").distinct().join(cluster, "id", "left").join(components(links), "id", "left")
        .select("id", F.coalesce("cluster", "id").alias("cluster"), F.coalesce("component", "id").alias("component"))
    )
    placed = materialize(placed, spark, "clusters")
    mixed = (
        placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
        .groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
        .where("n > main.n")
        .select("cluster", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / ASKED).alias("blocks"), F.ceil(F.col("n") / HELD).alias("parts"))
    )
    placed = materialize(placed.join(mixed, "cluster"), spark, "mixed-clusters")
    sets = _shingle_sets(placed.select(F.col("id").alias("doc_id")), docs).select(F.col("doc_id").alias("id"), "shingles")
    placed = placed.join(sets, "id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    columns = ["cluster", "block", "part", "id", "component", "shingles", "asked"]
    asked = placed.where("component <> main").withColumn("block", own("blocks")).withColumn("part", every("parts")).withColumn("asked", F.lit(True))
    held = placed.withColumn("part", own("parts")).withColumn("block", every("blocks")).withColumn("asked", F.lit(False))
    blocks = asked.select(columns).union(held.select(columns)).groupBy("cluster", "block", "part")
    return blocks.applyInPandas(_block_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that its links (``a``, ``b``) reach, for all linked ids but the smallest."""
    spark = links.sparkSession
    state = None
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = materialize(edges, spark, "edges")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u <> v").distinct(), spark, "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Words are separated by white space, with A-Z folded.  A text of fewer than five words is one shingle; a
    text without words, or a null one, is linked with nothing, and so is a row with a null id.  Rows that
    share an id belong to one group.
    """
    spark = docs.sparkSession
    signed = materialize(signatures(docs), spark, "signatures")
    alike = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("n_shingles", "sums").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    alike = materialize(alike, spark, "distinct-sets")
    buckets = alike.select("id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("band", "leader")
    buckets = materialize(buckets.join(leaders, "band"), spark, "buckets")
    bits = lambda name: alike.select(F.col("id").alias(name), F.col("bits").alias(f"bits_{name}"))
    near = _agreeing("bits_a", "bits_b") >= LEAST_AGREEING
    pairs = buckets.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(pairs.join(bits("a"), "a").join(bits("b"), "b").where(near).select("a", "b"), docs)
    links = materialize(links, spark, "links")

    links = links.union(_links_across(buckets, links, docs))
    # Only one document of each set takes part in the links, however many copies it has.
    filled = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    named = signed.where(filled).join(alike.select("n_shingles", "sums", "id"), ["n_shingles", "sums"]).select("doc_id", "n_shingles", "id")
    named = materialize(named, spark, "set-members")
    shared = named.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a <> last")
    links = links.union(shared.join(named, "doc_id").where("id <> a").select("a", "id"))
    group = components(links)
    rest = signed.where(~filled).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(group, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")).union(rest)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows with a null id stay.  Of rows that share an id and are kept, all stay.
    """
    groups = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    groups = materialize(groups, docs.sparkSession, "near-duplicates")
    return docs.join(broadcast_if_small(groups), "doc_id", "left_anti")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.withColumn("kept", kept)
