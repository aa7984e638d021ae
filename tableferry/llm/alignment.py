"""Alignment of the tokens that two tokenizers cut from the same text.

Both tokenizers' tokens are intervals of bytes.  All of them are sorted by where they start, and a running maximum
of their ends is kept: where a token starts at that maximum, both tokenizers have ended a token, and a new group
begins.  Within a group, every token of one side is linked with those of the other that it overlaps.

No token of either vocabulary crosses from a character to a space behind it, so texts are aligned piece by piece,
and each distinct piece of a batch only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.bpe import byte_characters
from tableferry.llm.common import chunks
from tableferry.workspace import materialize, read_table

#: How byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Number pairs of at most so many rows (16 bytes each) are broadcast; beyond that the join is left to Spark.
BROADCAST_PAIRS = 4_000_000

_ODD_SPACE = re.compile(r"\s | \Z|\A ")
_PIECE_ENDS = re.compile(r"(?<=\S)(?= \s*\S)")


class ByteLevel:
    """A byte-level BPE vocabulary, from the JSON text of its tokenizer file; special tokens are ordinary text."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        byte = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece with a space before it."""
        return [self._encoding.encode_ordinary(" " + p) for p in pieces]


class Pieces:
    """A sentencepiece vocabulary, from its model file; it adds the space before a piece itself."""

    def __init__(self, data: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=data)
        name = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(name)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self._model.encode(pieces, num_threads=1)


def groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; ``starts`` rise, and a group ends where no interval reaches across."""
    reached = np.maximum.accumulate(ends)
    return np.cumsum(np.append(False, starts[1:] >= reached[:-1])[: len(starts)])


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``n`` of them, one range after the other."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


def _misspelled(pieces: list[str], tokens: list[bytes], sizes: np.ndarray, ids: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the tokens of each piece are not its bytes with a space in front."""
    whole = [f" {p}".encode() for p in pieces]
    length = np.fromiter(map(len, whole), np.int64, len(whole))
    owner = np.repeat(np.arange(len(n)), n)
    wrong = np.bincount(owner, sizes[ids], len(n)) != length
    joined = np.frombuffer(b"".join(map(tokens.__getitem__, ids[~wrong[owner]].tolist())), np.uint8)
    whole = np.frombuffer(b"".join([w for w, x in zip(whole, wrong.tolist()) if not x]), np.uint8)
    right = np.flatnonzero(~wrong)
    wrong[right[np.searchsorted(np.cumsum(length[right]), np.flatnonzero(joined != whole), "right")]] = True
    return wrong


class Aligned:
    """The alignment of some pieces of text.

    By piece: ``n_a``, ``n_b`` and ``n_groups``; its groups as ``text``; and its number of ``links``.  ``left`` and ``right``
    are the ids of all links, piece by piece.  ``good`` tells whether both sides spell the piece.
    """

    def __init__(self, pieces: list[str], a, b):
        sizes = [np.fromiter(map(len, side.tokens), np.int64) for side in (a, b)]
        coded = [_flat(side.encode(pieces)) for side in (a, b)]
        self.good = ~np.logical_or(*(_misspelled(pieces, side.tokens, size, *x) for side, size, x in zip((a, b), sizes, coded)))
        (ids_a, self.n_a), (ids_b, self.n_b) = ((ids[np.repeat(self.good, n)], n * self.good) for ids, n in coded)
        sizes = [size[ids] for size, ids in zip(sizes, (ids_a, ids_b))]
        ends_a, ends_b = map(np.cumsum, sizes)
        starts_a, starts_b = ends_a - sizes[0], ends_b - sizes[1]
        self._group(ids_a, ids_b, starts_a, ends_a, starts_b, ends_b)
        first = np.searchsorted(ends_b, starts_a, "right")
        n = np.searchsorted(starts_b, ends_a, "left") - first
        self.left, self.right = np.repeat(ids_a, n), ids_b[_ranges(first, n)]
        self.links = np.diff(np.append(0, np.cumsum(n))[np.append(0, np.cumsum(self.n_a))])

    def _group(self, ids_a, ids_b, starts_a, ends_a, starts_b, ends_b) -> None:
        """Write the groups as text: a group begins with ``;``, its other side with ``|``, any further id with ``,``."""
        ids, start, end = (np.concatenate(x) for x in ((ids_a, ids_b), (starts_a, starts_b), (ends_a, ends_b)))
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        piece = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (self.n_a, self.n_b)])
        order = np.lexsort((side, start))
        group = groups(start[order], end[order])
        order = order[np.lexsort((start[order], side[order], group))]
        group, side, ids, piece = np.sort(group), side[order], ids[order], piece[order]
        new = np.append(True, group[1:] != group[:-1])[: len(ids)]
        turned = np.append(True, side[1:] != side[:-1])[: len(ids)]
        width = len(str(ids.max())) if len(ids) else 1
        text = np.zeros((len(ids), width + 1), np.uint8)
        text[:, 0] = np.where(new, ord(";"), np.where(turned, ord("|"), ord(",")))
        for i in range(width):
            text[:, width - i] = np.where((ids >= 10**i) | (i == 0), ids // 10**i % 10 + ord("0"), 0)
        self.n_groups = np.bincount(piece[new], minlength=len(self.n_a))
        size = np.append(0, np.cumsum((text > 0).sum(axis=1)))[np.append(0, np.cumsum(self.n_a + self.n_b))].tolist()
        text = text[text > 0].tobytes().decode()
        self.text = [text[i:j] for i, j in zip(size, size[1:])]


def _split(text: str) -> list[str]:
    """The pieces of a text, each without the space before it; the first has none to begin with."""
    if not _ODD_SPACE.search(text):
        return text.split(" ")
    return [p[1:] for p in _PIECE_ENDS.split(" " + text)]


def align_texts(texts: list[str], a, b) -> list[np.ndarray | list]:
    """For each text: tokens of both sides, groups, the groups as text, and the links with how often each occurs."""
    number: dict[str, int] = {}
    codes, sizes = _flat([[number.setdefault(p, len(number)) for p in _split(t)] if t else [] for t in texts])
    pieces = Aligned(list(number), a, b)
    doc = np.repeat(np.arange(len(texts)), sizes)
    good = np.bincount(doc, ~pieces.good[codes], len(texts)) == 0
    codes, doc = codes[good[doc]], doc[good[doc]]
    total = lambda x: np.bincount(doc, x[codes], len(texts)).astype(np.int64)
    ends = np.cumsum(np.bincount(doc, minlength=len(texts))).tolist()
    parts = [pieces.text[c] for c in codes.tolist()]
    text = ["".join(parts[i:j])[1:] for i, j in zip([0, *ends], ends)]

    pairs, pair = np.unique(pieces.left << 32 | pieces.right, return_inverse=True)
    n = pieces.links[codes]
    linked = pair[_ranges((np.cumsum(pieces.links) - pieces.links)[codes], n)]
    linked, uses = np.unique(np.repeat(doc, n) * max(1, len(pairs)) + linked, return_counts=True)
    offsets = np.searchsorted(linked, np.arange(len(texts) + 1) * max(1, len(pairs)))
    pairs = pairs[linked % max(1, len(pairs))]
    fields = [pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, uses)]
    links = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
    return [total(pieces.n_a), total(pieces.n_b), total(pieces.n_groups), text, links]


MADE = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (``a_file``) and a sentencepiece one (``b_file``) on every text.

    Takes ``doc_id`` and ``text``, in front of which a space is put.  Returns ``doc_id``, the numbers of tokens and
    ``n_groups``, the ``groups`` in the form ``a1,a2|b1;a3|b2,b3`` and the ``links``: every pair of ids whose tokens overlap, with
    its number of occurrences.  Where the text is null or empty, or one vocabulary cannot spell it, there are no tokens.
    """
    context = docs.sparkSession.sparkContext
    files = [context.broadcast(open(path, "rb").read()) for path in (a_file, b_file)]
    names = [x.split(" ")[0] for x in MADE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevel(files[0].value), Pieces(files[1].value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for i, j in chunks(np.array([len(t) for t in texts])):
                made = align_texts(texts[i:j], a, b)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *map(pa.array, made[:-1]), made[-1]], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {MADE}")


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the whole corpus supports each text's links.

    ``aligned`` is a stored table with a unique ``row`` and ``links``.  A link's support is the number of texts in which
    it occurs.  Returns by ``row``: ``n_links``; ``n_best``, the links with the highest support of all that their left id has,
    ties included; and ``support``, the sum over all links.  Texts without links have no row.
    """
    spark = aligned.sparkSession
    links = aligned.select("row", F.inline("links"))
    counts = materialize(links.groupBy("a", "b").agg(F.count("*").alias("texts")), spark, "link-counts")
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    counts = counts.join(most, "a").select(_pair().alias("pair"), F.when(F.col("texts") == F.col("most"), F.col("texts")).otherwise(-F.col("texts")).alias("texts"))
    counts = materialize(counts, spark, "link-support")
    small = counts.count() <= BROADCAST_PAIRS
    found = links.select("row", _pair().alias("pair"), "n").join(F.broadcast(counts) if small else counts, "pair")
    return found.groupBy("row").agg(
        F.sum(F.col("n").cast("long")).alias("n_links"),
        F.sum(F.when(F.col("texts") > 0, F.col("n")).otherwise(0).cast("long")).alias("n_best"),
        F.sum(F.col("n") * F.abs("texts")).alias("support"),
    )


def _pair():
    return F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))


def aligned_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Align two public vocabularies on every document and weigh the links by the whole corpus."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    found = align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links")
    found = materialize(found, spark, "token-alignment")
    known = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return found.drop("links").join(link_support(found), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", known("n_links").alias("n_links"), known("n_best").alias("n_best"), known("support").alias("count_sum"), "groups_sha256"
    )
