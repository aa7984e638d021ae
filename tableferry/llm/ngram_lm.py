"""Scoring of texts with a word bigram model that is counted over the whole corpus.

Every word is sent to the shard of the word before it, for counting and for scoring alike.  A shard holds a
trie of two levels: contexts, and after each the words that followed it, as hashes relative to the context.
Both levels and the pointers between them rise, so they are kept in Elias-Fano form in a memory-mapped file,
with one byte for each smoothed probability.  A word unseen after its context costs the context's back-off
and its own frequency, which a second, smaller exchange looks up in the shard where it is a context itself.

Words are compared by 64-bit hashes.  Start and end of a text are one boundary token.  As every token but
the start is followed by one more, a context's count is also the word's count.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import chunks, word_hashes
from tableferry.llm.langid import held_out
from tableferry.workspace import materialize, read_table

#: Absolute discount of seen bigrams; hash of the boundary token; text bytes and documents sent at once, and bytes hashed at once.
DISCOUNT, BOUNDARY = 0.75, np.uint64(0x5851F42D4C957F2D)
BATCH_BYTES, BATCH_DOCUMENTS, HASHED_BYTES = 12_000_000, 60_000, 1_500_000

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
#: The place of the n-th set bit of each byte, from the lowest.
_NTH = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


class Rising:
    """A rising sequence of integers in Elias-Fano form, read from a file by memory mapping.

    The low bytes stand in a plain array; of the high part, a bit vector holds a one for each value after as
    many zeros as the high part is large.  A directory of ones per byte finds any value's bit.
    """

    def __init__(self, values: np.ndarray, file):
        most = int(values[-1]) if len(values) else 0
        self.width = -(-max(0, (most // max(1, len(values))).bit_length()) // 8)
        high = (values >> np.uint64(8 * self.width)).astype(np.int64) if self.width < 8 else np.zeros(len(values), np.int64)
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        packed = np.packbits(bits, bitorder="little")
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        self.low, self.high = mapped(low, file), mapped(packed, file)
        self.before = mapped(np.cumsum(_ONES[packed], dtype=np.int64)[7::8].astype(np.uint32), file)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, at, side="right")
        left = at - np.where(block > 0, self.before[block - 1] if len(self.before) else 0, 0)
        byte = block * 8
        ones = _ONES[self.high[byte]]
        while (over := left >= ones).any():
            left = np.where(over, left - ones, left)
            byte = byte + over
            ones = np.where(over, _ONES[self.high[np.minimum(byte, len(self.high) - 1)]], ones)
        out = (byte * 8 + _NTH[self.high[byte], left] - at).astype(np.uint64) << np.uint64(8 * self.width % 64)
        if self.width == 8:
            out[:] = 0
        for i in range(self.width):
            out |= self.low[at, i].astype(np.uint64) << np.uint64(8 * i)
        return out


def mapped(values: np.ndarray, file) -> np.ndarray:
    """``values`` appended to ``file`` and mapped from it."""
    if not values.size:
        return values
    file.seek(0, 2)
    file.write(b"\0" * (-file.tell() % 8))
    start = file.tell()
    file.write(np.ascontiguousarray(values).tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", start, values.shape)


class Trie:
    """Bigram probabilities of one shard.  ``contexts`` and ``words`` are sorted pairs, ``counts`` how often they occur."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, file):
        self.contexts, first = np.unique(contexts, return_index=True)
        kinds = np.diff([*first, len(words)])
        self.counts = np.add.reduceat(counts, first) if len(first) else np.zeros(0, np.int64)
        self.backoff = np.log10(DISCOUNT * kinds / np.maximum(self.counts, 1))
        place = np.repeat(np.arange(len(first), dtype=np.uint64), kinds)
        self.pointers = Rising(np.array([*first, len(words)], np.uint64), file)
        self.words = Rising(place << np.uint64(32) | words >> np.uint64(32), file)
        logs = np.log10((counts - DISCOUNT) / np.repeat(self.counts, kinds))
        self.levels = np.unique(np.quantile(logs, np.linspace(0, 1, 256), method="lower")) if len(logs) else np.zeros(1)
        self.codes = mapped((np.searchsorted(self.levels, logs, side="right") - 1).astype(np.uint8), file)

    def context(self, contexts: np.ndarray) -> np.ndarray:
        """The place of each context, or -1."""
        if not len(self.contexts):
            return np.full(len(contexts), -1)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return np.where(self.contexts[at] == contexts, at, -1)

    def find(self, place: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the context at ``place``; NaN if it never followed it."""
        out = np.full(len(words), np.nan)
        asked = np.flatnonzero(place >= 0)
        if not len(asked):
            return out
        low, high = self.pointers[place[asked]].astype(np.int64), self.pointers[place[asked] + 1].astype(np.int64)
        wanted = place[asked].astype(np.uint64) << np.uint64(32) | words[asked] >> np.uint64(32)
        end = high.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) // 2
            less = self.words[middle] < wanted[left]
            low[left[less]] = middle[less] + 1
            high[left[~less]] = middle[~less]
            left = left[low[left] < high[left]]
        inside = np.flatnonzero(low < end)
        inside = inside[self.words[low[inside]] == wanted[inside]]
        out[asked[inside]] = self.levels[self.codes[low[inside]]]
        return out


#: What the exchanges carry: packed arrays for a shard, or for the documents of a batch.
PACKED = "kind string, shard int, batch long, ids array<long>, tokens long, known_words long, data binary"


def _row(kind: str, *, shard=None, batch=None, ids=None, tokens=0, known_words=0, data=()) -> dict:
    return dict(kind=kind, shard=shard, batch=batch, ids=ids, tokens=tokens, known_words=known_words, data=pickle.dumps(data, 5))


def _sums(batch: int, documents: np.ndarray, **sums: np.ndarray) -> dict:
    """Sums of those documents of a batch that have any, as most shards hold words of few documents."""
    return _row("sums", batch=batch, data=(documents.astype(np.uint16), sums))


def _added(rows: pd.DataFrame, documents: int) -> dict[str, np.ndarray]:
    """The sums of a batch, added up for all of its documents."""
    out = {name: np.zeros(documents) for name in ("known", "counts", "score", "lost")}
    for data in rows["data"][rows["kind"] == "sums"]:
        on, sums = pickle.loads(data)
        for name, values in sums.items():
            out[name][on] += values
    return out


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards)).astype(np.int32)


def _send(texts: list[bytes], learned: np.ndarray, ids: list, batch: int, shards: int) -> Iterator[dict]:
    """The bigrams of a batch by shard: distinct pairs, and the documents in which each occurs."""
    # Hashing takes many times a text's size, so it goes in small steps; the batch stays large to merge more pairs.
    hashes, n = (np.concatenate(x) for x in zip(*(word_hashes(texts[i:j]) for i, j in chunks(np.array([len(t) for t in texts]), HASHED_BYTES))))
    ends = np.cumsum(n)
    words = np.insert(hashes, ends, BOUNDARY)
    contexts = np.insert(hashes, ends - n, BOUNDARY)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint16), n + 1)
    yield _row("documents", batch=batch, ids=ids, data=(n + 1, ~learned))
    shard = _shard(contexts, shards)
    top = np.uint64(0xFFFFFFFF00000000)
    order = np.argsort((contexts & top) | words >> np.uint64(32))
    order = order[np.argsort(shard[order], kind="stable")]
    contexts, words, doc, shard = contexts[order], words[order], doc[order], shard[order]
    edges = np.searchsorted(shard, np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        c, w, d = (x[edges[s] : edges[s + 1]] for x in (contexts, words, doc))
        new = np.flatnonzero(np.append(True, (c[1:] != c[:-1]) | (w[1:] != w[:-1])))
        fresh = np.flatnonzero(np.append(True, c[new][1:] != c[new][:-1]))
        size = lambda first, n: np.diff(first, append=n).astype(np.int32)
        yield _row("pairs", shard=s, batch=batch, data=(c[new][fresh], size(fresh, len(new)), w[new], size(new, len(c)), d, learned))


def _score(shards: int):
    """Counts a shard's bigrams, then scores them: sums by document, word counts, and unseen words for their shards."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sent = [(batch, *pickle.loads(data)) for batch, data in zip(rows["batch"], rows["data"])]
        contexts = np.concatenate([np.repeat(c, k) for _, c, k, *_ in sent])
        words = np.concatenate([w for _, _, _, w, *_ in sent])
        counts = np.concatenate([np.add.reduceat(on[d].astype(np.int64), np.cumsum(n, dtype=np.int64) - n) for *_, n, d, on in sent])
        seen = counts > 0
        contexts, words, counts = contexts[seen], words[seen], counts[seen]
        order = np.lexsort((words, contexts))
        contexts, words, counts = contexts[order], words[order], counts[order]
        new = np.flatnonzero(np.append(True, (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1]))[: len(words)])
        counts = np.add.reduceat(counts, new) if len(new) else counts
        out, unseen = [], {}
        with tempfile.TemporaryFile() as file:
            trie = Trie(contexts[new], words[new], counts, file)
            del contexts, words, counts, order, seen
            out.append(_row("words", shard=key[0], tokens=int(trie.counts.sum()), known_words=len(trie.contexts), data=(trie.contexts, trie.counts)))
            for batch, c, k, w, n, d, on in sent:
                place = trie.context(c)
                known = place >= 0
                count = np.zeros(len(c))
                count[known] = trie.counts[place[known]]
                backoff = np.zeros(len(c))
                backoff[known] = trie.backoff[place[known]]
                logs = trie.find(np.repeat(place, k), w)
                missing = np.isnan(logs)
                logs = np.where(missing, np.repeat(backoff, k), logs)
                present, of = np.unique(d, return_inverse=True)
                total = lambda x: np.bincount(of, np.repeat(x, n), len(present))
                by_word = lambda x: total(np.repeat(x, k))
                out.append(_sums(batch, present, known=by_word(known).astype(np.uint32), counts=by_word(np.log10(count + 1)), score=total(logs)))
                lost, where = np.repeat(w, np.where(missing, n, 0)), d[np.repeat(missing, n)]
                to = _shard(lost, shards)
                order = np.argsort(to, kind="stable")
                edges = np.searchsorted(to[order], np.arange(shards + 1))
                for s in np.flatnonzero(np.diff(edges)).tolist():
                    part = order[edges[s] : edges[s + 1]]
                    unseen.setdefault(s, []).append((batch, lost[part], where[part]))
        out += [_row("unseen", shard=s, data=x) for s, x in unseen.items()]
        return pd.DataFrame(out)

    return run


def _look_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For a shard, the log10 counts of unseen words, added up by document; for a batch, its sums so far in one row."""
    whole = rows[rows["kind"] == "documents"]
    if len(whole):
        sums = _added(rows, len(whole["ids"].iloc[0]))
        return pd.concat([whole, pd.DataFrame([_sums(key[0], np.arange(len(sums["score"])), **sums)])])
    known = rows[rows["kind"] == "words"]
    words, counts = pickle.loads(known["data"].iloc[0]) if len(known) else (np.zeros(0, np.uint64), np.zeros(0))
    out = [_row("size", tokens=int(known["tokens"].sum()), known_words=int(known["known_words"].sum()))]
    unseen: dict[int, list] = {}
    for data in rows["data"][rows["kind"] == "unseen"]:
        for batch, *found in pickle.loads(data):
            unseen.setdefault(batch, []).append(found)
    for batch, found in unseen.items():
        lost, where = (np.concatenate(x) for x in zip(*found))
        count = np.zeros(len(lost))
        if len(words):
            at = np.minimum(np.searchsorted(words, lost), len(words) - 1)
            count = np.where(words[at] == lost, counts[at], 0)
        present, of = np.unique(where, return_inverse=True)
        out.append(_sums(batch, present, score=np.bincount(of, np.log10(count + 1)), lost=np.bincount(of)))
    return pd.DataFrame(out)


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds up the sums of a batch's documents."""
    documents = rows[rows["kind"] == "documents"].iloc[0]
    tokens, held = pickle.loads(documents["data"])
    sums = _added(rows, len(tokens))
    return pd.DataFrame({
        "doc_id": pd.array(documents["ids"], "Int64"), "held_out": held, "n_tokens": tokens, "n_known": np.rint(sums["known"]).astype(np.int64),
        "counts": sums["counts"], "score": sums["score"], "lost": sums["lost"],
    })


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Count a model over the rows that ``learned`` selects and score all rows of ``doc_id`` (long) and ``text``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (by the
    bigram model).  A null text is empty and has one token, the end.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("tokens", pa.int64()), ("known_words", pa.int64()), ("data", pa.binary())])
        number, texts, on, ids, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for doc_id, text, flag in zip(*(column.to_pylist() for column in batch.columns)):
                texts.append((text or "").encode())
                on.append(flag)
                ids.append(doc_id)
                size += len(texts[-1])
                if size >= BATCH_BYTES or len(texts) >= BATCH_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist(list(_send(texts, np.array(on), ids, number, shards)), schema)
                    number, texts, on, ids, size = number + 1, [], [], [], 0
        if texts:
            yield pa.RecordBatch.from_pylist(list(_send(texts, np.array(on), ids, number, shards)), schema)

    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(send, PACKED)
    # The batches' document lists travel with the pairs, so the texts are read once.
    whole = F.col("kind") == "documents"
    key = F.when(whole, -1 - F.pmod(F.hash("batch"), F.lit(shards))).otherwise(F.col("shard")).alias("key")
    score = _score(shards)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return rows if key[0] < 0 else score(key, rows)

    parts = rows.groupBy(key).applyInPandas(run, PACKED)
    # Sums go straight to their batch, in the exchange that looks up unseen words, so only what is added up is stored.
    to = F.when(F.col("kind").isin("words", "unseen"), -1 - F.col("shard").cast("long")).otherwise(F.col("batch")).alias("key")
    parts = materialize(parts.groupBy(to).applyInPandas(_look_up, PACKED), spark, "document-sums")
    tokens, words = parts.where("kind = 'size'").agg(F.sum("tokens"), F.sum("known_words")).first()
    tokens, words = tokens or 0, words or 0
    size = F.log10(F.lit(float(tokens + words + 1)))
    sums = parts.where("kind <> 'size'").select("batch", "kind", "ids", "data")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, score double, lost double"
    return sums.groupBy("batch").applyInPandas(_gather, schema).select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") - F.col("lost") * size).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from six sevenths of the documents and score all of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out(F.col("doc_id"), 7, 2))
