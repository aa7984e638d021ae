"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to ``ORDER`` long.  A byte unseen after a context costs the
context's escape and is looked up after the next shorter one, down to a uniform guess.  A text goes to
the language that codes it in the fewest bits.  The statistics are frozen after training, so every
context's code lengths are worked out once and a text is scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import chunks, mix, with_columns
from tableferry.workspace import read_table

#: Bytes of context, and the labelled documents per language (on average) that a model is fitted on.
ORDER, SAMPLE_DOCUMENTS = 3, 2000
UNDETERMINED = "und"
#: Bytes whose costs are worked out at once, which bounds a task's memory whatever the texts' lengths.
PIECE = 100_000


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` bytes before it as one integer, and where each text's grams begin.

    Texts begin after a context of line breaks.
    """
    pad = b"\n" * ORDER
    data = np.frombuffer(pad + pad.join(texts), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        grams <<= np.uint64(8)
        grams |= data[i : i + len(grams)]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    keep = np.ones(len(grams), bool)
    for i in range(ORDER):
        keep[starts[1:] - 1 - i] = False
    return grams[keep], np.cumsum(sizes) - sizes


class Table:
    """Rows of values found by a 64-bit key, by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.keys, self.values = keys, values
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.rows[at] < 0
            self.rows[at[free]] = left[free]
            lost = self.rows[at] != left
            left, at = left[lost], (at[lost] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = self._slots(keys)
        found = self.rows[at]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)
            found[left] = self.rows[at[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found


@dataclass
class Model:
    """Frozen code lengths in bits.

    ``bytes_after[n]`` holds, by context of n bytes and next byte, a cost per language; ``escapes[n]``
    the cost of leaving a context of n bytes.
    """

    languages: list[str]
    bytes_after: list[Table]
    escapes: list[Table]

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each gram's last byte."""
        costs = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for n in range(ORDER, -1, -1):
            keys = grams[left] & np.uint64((1 << 8 * (n + 1)) - 1)
            rows = self.bytes_after[n].find(keys)
            seen = rows >= 0
            costs[left[seen]] += self.bytes_after[n].values[rows[seen]]
            left, keys = left[~seen], keys[~seen]
            rows = self.escapes[n].find(keys >> np.uint64(8))
            known = rows >= 0
            costs[left[known]] += self.escapes[n].values[rows[known]]
        costs[left] += 8
        return costs

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        totals = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts], np.int64)
        for a, b in chunks(sizes, PIECE):
            grams, _ = _grams(texts[a:b])
            filled = a + np.flatnonzero(sizes[a:b])
            ends = np.cumsum(sizes[filled])
            for at in range(0, len(grams), PIECE):
                past = min(at + PIECE, len(grams))
                of = slice(np.searchsorted(ends, at, "right"), np.searchsorted(ends, past, "left") + 1)
                starts = np.maximum((ends - sizes[filled])[of] - at, 0)
                totals[filled[of]] += np.add.reduceat(self._costs(grams[at:past]), starts, axis=0, dtype=np.float64)
        return totals


def freeze(counts: pd.DataFrame) -> Model:
    """A model from the counts of grams: columns ``lang``, ``gram`` (context and byte) and ``n``."""
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    grams, n = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.float64)
    shorter = np.full((1, len(languages)), 8.0)
    below = np.zeros(1, np.uint64)
    tables, escapes = [], []
    for order in range(ORDER + 1):
        keys, row = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        times = np.zeros((len(keys), len(languages)))
        np.add.at(times, (row, column), n)
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, times)
        np.add.at(kinds, of, times > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            known = np.log2((total + kinds)[of] / times)
        suffix = keys & np.uint64((1 << 8 * order) - 1)
        rest = shorter[np.searchsorted(below, suffix)] if order else shorter[np.zeros(len(keys), int)]
        costs = np.where(times > 0, known, escape[of] + rest)
        tables.append(Table(keys, costs.astype(np.float32)))
        escapes.append(Table(contexts, escape.astype(np.float32)))
        shorter, below = costs, keys
    return Model(languages, tables, escapes)


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model on ``text`` and ``lang``; rows with a null in either are left out.

    Languages with more than ``sample_documents`` rows are sampled down to about that many by a hash of
    the text, so the model's size does not grow with the corpus.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], [], [])
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_documents / size)).otherwise(share)
    drawn = (F.xxhash64("text") / 2.0**64 + 0.5) <= share

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = [t.encode() for t in texts]
                for a, b in chunks(np.array([len(t) for t in texts])):
                    grams, n = np.unique(_grams(texts[a:b])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counts = labelled.where(drawn).mapInPandas(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return freeze(counts) if len(counts) else Model([], [], [])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the language's share of the posterior probability.

    The language is ``und``, with score 0, where the text is null or has no letter or nothing was learned.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(column: pa.Array) -> list[pa.Array]:
        bits = shared.value.code_lengths([(t or "").encode() for t in column.to_pylist()])
        score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        return [pa.array(np.array(shared.value.languages, object)[bits.argmin(axis=1)], pa.string()), pa.array(score)]

    out = with_columns(docs, "text", {"lang_pred": "string", "score": "double"}, convert)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document's checksum falls into ``part`` of ``parts``; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all."""
    docs = read_table(spark, tables_dir, "documents")
    fold = held_out(F.col("doc_id"), 5, 0)
    model = train(docs.where(~fold))
    docs = docs.select("doc_id", "text", fold.alias("held_out"))
    return predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")
