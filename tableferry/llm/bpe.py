"""BPE encoding and decoding with the vocabulary and merges of a tokenizer file.

A word's parts and the ranks of its adjacent pairs lie in two short arrays.  The lowest rank is found by
a scan, the boundary between its parts deleted and the ranks beside it refreshed, until no pair can merge.
Texts are split at white space first, which no token crosses, and recent pieces are remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import with_columns
from tableferry.workspace import read_table

#: Pieces remembered by a task (two generations of this size), and the longest that is.
REMEMBERED, REMEMBERED_CHARS = 250_000, 48
#: Above this many parts, a heap finds the lowest rank instead of a scan; the merges are the same.
SCANNED_PARTS = 200

#: What the tokenizer file's ``\s`` matches.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NO_BREAK = regex.compile("[\x1c-\x1f]")
_PIECES = regex.compile(f"[^{WHITE_SPACE}]+")
NO_RANK = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class Bpe:
    """Encoder for the JSON text of a lower-casing BPE tokenizer with word ends."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks: dict[int, int] = {}
        self.joined: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[self.vocabulary[left] << 32 | self.vocabulary[right]] = rank
            self.joined.append(self.vocabulary[left + right])
        characters, end = byte_characters(), model["end_of_word_suffix"]
        self.bytes = [self.vocabulary[c] for c in characters]
        self.last_bytes = [self.vocabulary[c + end] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"])
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Merge adjacent parts (token ids), the lowest rank first and the leftmost of equals."""
        if len(parts) > SCANNED_PARTS:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            parts[i] = part = self.joined[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | part, NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(part << 32 | parts[i + 1], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        parts, n = [*parts, -1], len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i in range(n - 1) if (r := self.ranks.get(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or parts[j] < 0 or self.ranks.get(parts[i] << 32 | parts[j]) != rank:
                continue
            parts[i], parts[j] = self.joined[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := self.ranks.get(parts[k] << 32 | parts[after[k]])) is not None:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("i")
        for word in self._words.findall(piece):
            data = word.encode()
            parts = [self.bytes[b] for b in data]
            parts[-1] = self.last_bytes[data[-1]]
            ids.extend(self.merge(parts))
        return ids.tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode_piece(piece)
            if len(piece) > REMEMBERED_CHARS:
                return ids
        if len(self._recent) >= REMEMBERED:
            self._older, self._recent = self._recent, {}
        self._recent[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as 32-bit integers."""
        out = []
        for part in self._special.split(text) if "<" in text else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces = _PIECES.findall(part) if _NO_BREAK.search(part) else part.split()
            for piece in pieces:
                out.append(self._recent.get(piece) or self._piece(piece))
        return b"".join(out)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of every whole text in ``ids``; a null text is empty and gives no ids.

    The file is read once, by the session that plans the job, and sent to the workers.  A task makes its own encoder,
    since workers outlive their tasks and would keep a shared one, with all pieces that it remembers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    made: list[Bpe] = []

    def convert(texts: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(Bpe(spec.value))
        coded = [made[0].encode(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, coded)]) // 4
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(coded), np.int32))]

    return with_columns(df, text, {ids: "array<int>"}, convert)


def _written(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The ``tokens`` of every list of ids, joined by spaces; a null list gives an empty text."""
    words = tokens.take(lists.flatten())
    if words.null_count:
        raise KeyError("an id that the tokenizer file does not have")
    offsets = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), words), " ")


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that the token ids stand for, special tokens included; null ids give an empty text.

    The tokens are written as the vocabulary has them, with a space between; the file names no decoder.  Only they are
    sent to the workers, which keep what they load after a job as well.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    known = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    tokens = df.sparkSession.sparkContext.broadcast(pa.array([known.get(i) for i in range(max(known) + 1)], pa.string()))
    return with_columns(df, ids, {text: "string"}, lambda lists: [_written(lists, tokens.value)])


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of the ids and the decoded text."""
    path = tokenizer_file or tokenizer_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode(docs, path).select("doc_id", "token_ids")
    return decode(coded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
