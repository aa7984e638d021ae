"""Removal of passages that repeat, located by automata of recurring phrases.

1. Every window of ``WINDOW`` words has an anchor, the ``ANCHOR`` words in it with the smallest hash, which equal windows
   share.  Neighbouring windows with one anchor form a run.  Only runs whose anchor recurs can repeat anything.
2. Those runs are dealt into shards by their anchor, so that equal windows meet.  A shard counts its windows, and the
   first place of one that recurs keeps it.  Neighbouring windows that always recur together make up one phrase.
3. Each shard compiles its phrases into an Aho-Corasick automaton over words.  All runs of the shard are streamed
   through it, which locates every phrase in them.

Hashes only choose what is looked at: an occurrence counts if its words equal the phrase's.  The runs of a very
common anchor are split over several shards.  Their windows are counted before, and each shard gets the phrases that
its runs may hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import chunks, mix, rolling_hashes, word_hashes
from tableferry.workspace import materialize, read_table

WINDOW, ANCHOR = 20, 8
#: Runs of a shard, and runs of one anchor in a shard.
SHARD_RUNS, ANCHOR_RUNS = 20_000, 2_000
#: Comes after all other ids.
NO_ID = (1 << 63) - 1

#: What tells documents apart: those that agree in id and text count as one.
KEY = ["id", "mark"]


def _anchor_places(grams: np.ndarray) -> np.ndarray:
    """The place of the smallest hash in every window, the first of equals."""
    return np.lib.stride_tricks.sliding_window_view(grams, WINDOW - ANCHOR + 1).argmin(axis=1)


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of the texts: text, first window, number of windows, anchor, and at how many places it has this."""
    hashes, n = word_hashes(texts, fold=False)
    count = np.maximum(n - WINDOW + 1, 0)
    doc = np.repeat(np.arange(len(texts)), count)
    if not len(doc):
        return doc, doc, doc, doc.astype(np.uint64), doc
    start = np.arange(len(doc)) + np.repeat(np.cumsum(n) - n - np.cumsum(count) + count, count)
    grams = rolling_hashes(hashes, ANCHOR)
    at = _anchor_places(grams)[start] + start
    anchor = grams[at]
    other = np.append(True, doc[1:] != doc[:-1])
    new = np.flatnonzero(other | np.append(True, anchor[1:] != anchor[:-1]))
    places = np.add.reduceat(np.append(True, at[1:] != at[:-1]) | other, new, dtype=np.int64)
    first = start[new] - (np.cumsum(n) - n)[doc[new]]
    return doc[new], first, np.diff(new, append=len(doc)), anchor[new], places


def _batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches, by the size of a text column."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        for i, j in chunks(sizes):
            yield batch.slice(i, j - i)


def _anchors(docs: DataFrame) -> DataFrame:
    """The first window of every run, its anchor and at how many ``places`` the run has this."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 2):
            doc, first, _, anchor, places = _runs(batch.column(2).to_pylist())
            columns = [batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc)), pa.array(first.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(places)]
            yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "first", "anchor", "places"])

    return docs.mapInArrow(run, "id long, mark long, first int, anchor long, places long")


def _pair(high: Column, low: Column) -> Column:
    """Two numbers under 2^31 as one, of which Spark gathers many in less time than of structs."""
    return F.shiftleft(high.cast("long"), 32) + low


def _recurring_runs(docs: DataFrame) -> DataFrame:
    """The runs whose anchor recurs: place, ``words`` as one text, anchor and in how many ``shards`` this is split."""
    anchors = materialize(_anchors(docs), docs.sparkSession, "anchors")
    recurring = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / ANCHOR_RUNS).cast("int")
    found = anchors.join(recurring, "anchor").groupBy(KEY).agg(F.collect_list(_pair(F.col("first"), shards)).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 2):
            texts = batch.column(2).to_pylist()
            doc, first, windows, anchor, _ = _runs(texts)
            lists = batch.column(3)
            wanted = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False)) << 32
            flat = lists.flatten()
            flat = flat.to_numpy()
            wanted |= flat >> 32
            place = doc.astype(np.int64) << 32 | first
            order = np.argsort(wanted)
            at = np.minimum(np.searchsorted(wanted[order], place), len(order) - 1)
            kept = np.flatnonzero(wanted[order][at] == place)
            words = [t.split() for t in texts]
            cut = [b" ".join(words[d][f : f + m + WINDOW - 1]) for d, f, m in zip(doc[kept].tolist(), first[kept].tolist(), windows[kept].tolist())]
            own = pa.array(doc[kept])
            columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(first[kept].astype(np.int32)), pa.array(anchor[kept].view(np.int64))]
            shards = flat[order[at[kept]]].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shards), pa.array(cut, pa.binary())], names=[*KEY, "first", "anchor", "shards", "words"])

    return docs.join(found, KEY).mapInArrow(run, "id long, mark long, first int, anchor long, shards int, words binary")


def _windows(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every window of the texts of runs: its text, number in this, hash and the place of its anchor in the text."""
    hashes, n = word_hashes(texts, fold=False)
    count = n - WINDOW + 1
    own = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    start = number + np.repeat(np.cumsum(n) - n, count)
    return own, number, rolling_hashes(hashes, WINDOW)[start], _anchor_places(rolling_hashes(hashes, ANCHOR))[start] + number


def _phrases(runs: DataFrame) -> DataFrame:
    """Where recurring windows stand first: the run's place and its ``windows``, with two digests of all places of each.

    The digests cover where the windows' anchors lie.  So neighbours with one anchor whose digests agree always occur together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 3):
            own, number, windows, anchor = _windows(batch.column(3).to_pylist())
            columns = [batch.column(i).take(pa.array(own)) for i in range(3)]
            made = [pa.array(x.astype(np.int32)) for x in (number, anchor + batch.column(2).to_numpy()[own])]
            yield pa.RecordBatch.from_arrays([*columns, *made, pa.array(windows.view(np.int64))], names=[*KEY, "first", "number", "anchor", "window"])

    windows = runs.select(*KEY, "first", "words").mapInArrow(run, "id long, mark long, first int, number int, anchor int, window long")
    place = F.struct(*KEY, "first", "number", "anchor")
    at = F.xxhash64(*KEY, "anchor")
    # Equal pairs cancel each other in the first digest, but not in the second.
    digests = F.bit_xor(at).alias("mixed"), F.sum(at.bitwiseAND(F.lit(0xFFFFFFFF))).alias("added")
    found = windows.groupBy("window").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n"), *digests).where("n > 1")
    return found.groupBy("place.id", "place.mark", "place.first").agg(F.sort_array(F.collect_list(F.struct("place.number", "place.anchor", "mixed", "added"))).alias("windows"))


def _spelled(texts: list[list[bytes]]) -> list[str]:
    """Each text with two characters for every word, from two alphabets, as an automaton is slow where many characters may follow."""
    number: dict[bytes, int] = {}
    coded = [[number.setdefault(w, len(number)) for w in words] for words in texts]
    size = int(len(number) ** 0.5) + 1
    spelled = [chr(i // size) + chr(size + i % size) for i in range(len(number))]
    return ["".join(map(spelled.__getitem__, ids)) for ids in coded]


def _stretches(windows: list[dict]) -> Iterator[tuple[int, int]]:
    """First and past last word of the phrases that a run's recurring windows make up."""
    start, before = 0, None
    for w in windows:
        now = w["number"], w["anchor"], w["mixed"], w["added"]
        if before is None or now != (before[0] + 1, *before[1:]):
            if before:
                yield start, before[0] + WINDOW
            start = now[0]
        before = now
    yield start, before[0] + WINDOW


def _shard_phrases(texts: list[bytes], copies: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and past last word of the phrases of runs that hold all windows like theirs.

    The ``texts`` are distinct, in the order of their first places, and occur ``copies`` times.
    """
    own, number, windows, anchor = _windows(texts)
    order = np.argsort(windows, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
    # Windows with equal sums have their anchors at the same places, as in _phrases.
    places = np.add.reduceat(mix(own[order].astype(np.uint64) << np.uint64(32) | anchor[order].astype(np.uint64)), new)
    recurs = np.add.reduceat(copies[own[order]], new) > 1
    first, places = order[new][recurs], places[recurs]
    if not len(first):
        return
    places = places[np.argsort(first)]
    first = np.sort(first)
    joined = (np.diff(first) == 1) & (np.diff(own[first]) == 0) & (np.diff(anchor[first]) == 0) & (places[1:] == places[:-1])
    ends = np.append(~joined, True)
    for i, j in zip(first[np.append(True, ~joined)].tolist(), first[ends].tolist()):
        yield int(own[i]), int(number[i]), int(number[j]) + WINDOW


def _merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches of words that overlap or touch, as one."""
    out = []
    for at, end in sorted(hits):
        if out and at <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((at, end))
    return out


def _locate(rows: pd.DataFrame) -> pd.DataFrame:
    """The words that phrases cover in a shard's runs, other than where they stand first.

    Runs of split anchors come with their recurring ``windows``, if any; the phrases of ``whole`` ones are found here.
    """
    rows = rows.sort_values([*KEY, "first"])
    places = list(zip(rows["id"], rows["mark"], rows["first"]))
    same, distinct = pd.factorize(rows["words"])
    texts = _spelled([words.split() for words in distinct])
    automaton, owners = ahocorasick.Automaton(), set()

    def learn(text: int, place: tuple, start: int, end: int) -> None:
        automaton.add_word(texts[text][2 * start : 2 * end], (end - start, (*place, start)))
        owners.add(place)

    whole = np.flatnonzero(rows["whole"])
    if len(whole):
        kinds, at, copies = np.unique(same[whole], return_index=True, return_counts=True)
        for i, start, end in _shard_phrases([distinct[k] for k in kinds], copies):
            learn(kinds[i], places[whole[at[i]]], start, end)
    for i in np.flatnonzero(rows["windows"].notna()):
        for start, end in _stretches(rows["windows"].iat[i]):
            learn(same[i], places[i], start, end)
    if not len(automaton):
        return pd.DataFrame({name: [] for name in (*KEY, "start", "end")}, dtype="int64")
    automaton.make_automaton()
    hits = [[(last // 2 + 1 - size, last // 2 + 1, phrase) for last, (size, phrase) in automaton.iter(text)] for text in texts]
    covered = [_merged([(at, end) for at, end, _ in found]) for found in hits]
    out = []
    for text, place, asked in zip(same.tolist(), places, rows["asked"]):
        if asked:
            found = _merged([(at, end) for at, end, phrase in hits[text] if phrase != (*place, at)]) if place in owners else covered[text]
            out += [(*place[:2], place[2] + at, place[2] + end) for at, end in found]
    return pd.DataFrame(out, columns=[*KEY, "start", "end"]).astype("int64")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every text without its repeated passages.

    Words are separated by white space and compared as they are.  A word goes if it is covered by a window of ``WINDOW`` words
    that also starts earlier: in a document with a smaller ``doc_id``, or further up in the same one.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces.  A null text has no words, and null ids come after all
    others.  Documents that share an id are told apart by their texts; equal rows count as one and get the same result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("doc_id", "text").alias("mark"), F.col("text").cast("binary").alias("text")
    )
    runs = materialize(_recurring_runs(docs.select(*KEY, "text")), spark, "recurring-runs")
    one, place = F.col("shards") == 1, [*KEY, "first"]
    phrases = materialize(_phrases(runs.where(~one)), spark, "phrases")
    shards = 1 + runs.count() // SHARD_RUNS
    shard = lambda part: F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard")
    none = F.lit(None).cast(phrases.schema["windows"].dataType).alias("windows")
    whole = runs.where(one).select(*place, "words", none, F.lit(True).alias("asked"), F.lit(True).alias("whole"), shard(F.lit(0)))
    own = F.pmod(F.xxhash64(*place), "shards").cast("int")
    every = F.when(F.col("windows").isNull(), F.array(own)).otherwise(F.sequence(F.lit(0), F.col("shards") - 1))
    split = runs.where(~one).join(phrases, place, "left").withColumn("own", own).withColumn("part", F.explode(every))
    split = split.select(*place, "words", "windows", (F.col("part") == F.col("own")).alias("asked"), F.lit(False).alias("whole"), shard(F.col("part")))
    dealt = whole.union(split)
    spans = dealt.groupBy("shard").applyInPandas(_locate, "id long, mark long, start long, end long")
    spans = materialize(spans.groupBy(KEY).agg(F.collect_list(_pair(F.col("start"), F.col("end"))).alias("spans")), spark, "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, found in zip(batch.column(1), batch.column(2)):
                words, found = text.as_py().split(), found.as_py()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in found or ():
                    edges[span >> 32] += 1
                    edges[span & 0xFFFFFFFF] -= 1
                kept = [w for w, n in zip(words, np.cumsum(edges).tolist()) if not n] if found else words
                made.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(x, t) for x, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.string()))]
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the rest."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
