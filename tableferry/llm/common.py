"""Helpers shared by the corpus operators: ASCII folding, size-checked broadcasts, span hashes.

``SpanHasher`` hashes any byte span of a batch of texts in constant time from one running sum, so
words, shingles and windows are all hashed by vector operations rather than one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 1_000_000
CHUNK_BYTES = 4_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df``, a stored table of narrow rows, if it has at most ``rows`` rows.

    Above that bound the join is left to Spark, which then shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_columns(
    df: DataFrame, source: str, made: dict[str, str], convert: Callable[[pa.Array], list[pa.Array]], rows: int = 1000
) -> DataFrame:
    """``df`` plus the columns ``made`` (name: type), converted from ``source`` in Arrow batches.

    Columns of ``df`` that already bear one of these names are replaced.
    """
    df = df.drop(*made)
    kinds = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in made.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                new = convert(part.column(part.schema.get_field_index(source)))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *made])

    return df.mapInArrow(run, StructType([*df.schema.fields, *kinds.fields]))


def pack(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays as bytes, with five bytes each for their types and lengths.

    Exchanges between many tasks carry many short arrays, which other formats would multiply in size.
    """
    heads = [np.uint32(len(a)).tobytes() + a.dtype.char.encode() for a in arrays]
    return b"".join([bytes([len(arrays)]), *heads, *[a.tobytes() for a in arrays]])


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    out, at = [], 1 + 5 * data[0]
    for i in range(1, at, 5):
        size, kind = int.from_bytes(data[i : i + 4], "little"), np.dtype(chr(data[i + 4]))
        out.append(np.frombuffer(data, kind, size, at))
        at += size * kind.itemsize
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    size = 1
    while size < n:
        step = np.uint64(pow(base, size, 1 << 64))
        out[size : 2 * size] = out[: min(size, n - size)] * step
        size *= 2
    return out


class SpanHasher:
    """Hashes spans of ``data`` (bytes as uint8): equal spans hash alike wherever they stand."""

    _up = _down = np.ones(0, np.uint64)
    _codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHasher._up) < n:
            SpanHasher._up = _powers(_MULTIPLIER, n + n // 4)
            SpanHasher._down = _powers(_INVERSE, n + n // 4)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self._codes[data] * self._up[: n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._down[starts])


def rolling_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive items (64-bit hashes themselves)."""
    n = len(items)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(items * _powers(_MULTIPLIER, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, n)[: n - size + 1])


def chunks(sizes: np.ndarray, most: int = CHUNK_BYTES):
    """Split consecutive texts of the given byte sizes into (first, past last) runs near ``most`` bytes."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every white-space separated word of the texts, A-Z folded unless ``fold`` is false.

    Returns the hashes in order and the number of words of each text.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    data = _FOLD[data] if fold else data
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return SpanHasher(data)(starts, ends), np.diff(np.searchsorted(starts, bounds))
