"""Grouping of spelling variants: words that a single inserted, deleted or replaced letter tells apart.

Words lie as rows of padded code-point matrices.  For every pair of two blocks the lengths of the common prefix
and of the common suffix are counted position by position; the words are one edit apart exactly if these
add up to the longer word's length less one.

One edit leaves the first or the last half of a word as it is.  So only words that share a half are put into
the same blocks, and a half that very many words share is tiled: each of its blocks meets every other one
in a group of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.common import fold_ascii
from tableferry.workspace import materialize

#: Letters of a word, its least length and occurrences, and how much more frequent the form it belongs to is.
LETTERS, LEAST_LENGTH, LEAST_COUNT, FORM_RATIO = r"[a-zÀ-ÿ]+", 5, 3, 2
#: Words of a block, and rows of a task's group of blocks.
BLOCK, GROUP_ROWS = 4096, 50_000
#: Pairs that are compared at once.
AT_ONCE = 1 << 20


def words(docs: DataFrame) -> DataFrame:
    """Every occurrence of a word (a run of Latin letters, A-Z folded) as ``doc_id`` and ``word``; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(fold_ascii("text"), F.lit(LETTERS), F.lit(0))).alias("word"))


def _matrix(words: list[str]) -> np.ndarray:
    """The words' code points, one row a word, padded with zeros."""
    words = np.array(words, "U")
    return words.view(np.uint32).reshape(len(words), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``a`` with each row of ``b``."""
    same = a[:, 0, None] == b[:, 0]
    length = same.astype(np.uint8)
    for i in range(1, a.shape[1]):
        same &= a[:, i, None] == b[:, i]
        length += same
    return length


class Block:
    """Words with their code points from the front and from the back."""

    def __init__(self, front: np.ndarray, back: np.ndarray):
        self.front, self.back = front, back

    @classmethod
    def of(cls, words: list[str]) -> Block:
        return cls(_matrix(words), _matrix([w[::-1] for w in words]))

    def __getitem__(self, rows: np.ndarray) -> Block:
        return Block(self.front[rows], self.back[rows])

    def near(self, others: Block, length: int, half: int = 0) -> np.ndarray:
        """Which of these words, all ``length`` long, are one edit from which others, as long or one shorter.

        Pairs whose common prefix is at least ``half`` long are left out, if ``half`` is given.
        """
        prefix = _common(self.front[:, :length], others.front[:, :length])
        near = prefix < (half or length)
        near &= prefix + _common(self.back[:, :length], others.back[:, :length]) >= length - 1
        return near


def _best(near: np.ndarray, words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each word with near others: its number, how many these are, and the first; they are ordered from the best."""
    some = np.flatnonzero(near.any(axis=1))
    return np.stack([words[some], near[some].sum(axis=1), others[near[some].argmax(axis=1)]])


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within each block pair of a group."""
    key = ["half", "length", "side", "left", "right"]
    rows = rows.sort_values([*key, "n", "word"], ascending=[True] * 5 + [False, True], ignore_index=True)
    edges = np.flatnonzero((rows[key].shift() != rows[key]).any(axis=1)).tolist()
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    long = (rows["word"].str.len() == rows["length"]).to_numpy()
    asked, held = long & (rows["tile"] == rows["left"]).to_numpy(), (rows["tile"] == rows["right"]).to_numpy()
    lengths, backward = rows["length"].to_list(), (rows["side"] == "end").to_list()
    block = Block.of(words.tolist())
    found = [np.zeros((3, 0), np.int64)]
    for a, b in zip(edges, [*edges[1:], len(rows)]):
        left, right = a + np.flatnonzero(asked[a:b]), a + np.flatnonzero(held[a:b])
        if b == a + 1 or not len(left) or not len(right):
            continue
        others, step = block[right], max(1, AT_ONCE // len(right))
        for part in (left[i : i + step] for i in range(0, len(left), step)):
            near = block[part].near(others, lengths[a], lengths[a] // 2 if backward[a] else 0)
            if near.any():
                shorter = ~long[right]
                found += [_best(near, part, right), _best(near[:, shorter].T, right[shorter], part)]
    word, n_near, form = np.concatenate(found, axis=1)
    return pd.DataFrame({"word": words[word], "n_near": n_near, "form": words[form], "form_n": n[form]})


def _nearest(counts: DataFrame) -> DataFrame:
    """``word``, how many near words it has, and the most frequent of them; words without any are left out."""
    length = F.length("word")
    halves = F.array(*(
        F.struct(F.lit(side).alias("side"), (length + more).alias("length"), cut(F.floor((length + more) / 2).cast("int")).alias("half"))
        for side, cut in (("start", lambda n: F.left("word", n)), ("end", lambda n: F.right("word", n)))
        for more in (0, 1)
    ))
    key = ["side", "length", "half"]
    rows = counts.select("word", "n", F.inline(halves))
    large = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("tiles")).where("tiles > 1")
    rows = rows.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    pairs = F.array_distinct(F.concat(
        F.transform(every, lambda other: F.struct(F.col("tile").alias("left"), other.alias("right"))),
        F.transform(every, lambda other: F.struct(other.alias("left"), F.col("tile").alias("right"))),
    ))
    rows = rows.select("word", "n", *key, "tile", F.inline(pairs))
    groups = 1 + 4 * counts.count() // GROUP_ROWS
    group = F.pmod(F.xxhash64(*key, "left", "right"), F.lit(groups)).alias("group")
    found = rows.groupBy(group).applyInPandas(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def variants(words: DataFrame) -> DataFrame:
    """Every frequent ``word`` of the occurrences in ``words`` with the more frequent word that it is a variant of.

    Words of under ``LEAST_LENGTH`` letters or ``LEAST_COUNT`` occurrences take no part, nor do nulls.  ``form`` is the
    most frequent word that is one edit away, if that occurs at least ``FORM_RATIO`` times as often, else null;
    ties go to the word that is first in code-point order.  ``root`` is the last word on the way from form to form.  Also
    returns ``n`` (occurrences), ``n_near`` (all words one edit away) and ``form_n``.
    """
    spark = words.sparkSession
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= LEAST_COUNT), spark, "word-counts")
    found = counts.join(_nearest(counts), "word", "left")
    above = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = materialize(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(above, F.col("form")).alias("form"), F.when(above, F.col("form_n")).alias("form_n")),
        spark, "word-forms",
    )
    # Every round doubles how far a word sees; as counts at least double from form to form, few rounds do.
    ways = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), spark, "word-roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return found.join(ways.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
