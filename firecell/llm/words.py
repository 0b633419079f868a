"""Hashes of words and word sequences for whole Arrow batches at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All words of a batch are hashed together in numpy:
a polynomial over the word's bytes modulo 2**64, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_BASE = 0x9E6D62D06F6A9A9B
WORD_BASE = 0xD6E8FEB86659FD93
MODULUS = 1 << 64

# Text handled in one numpy pass; one longer text is a pass of its own.
PIECE_BYTES = 4 << 20
# Bytes hashed against one table of powers; one longer word extends the table.
SPAN_BYTES = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the byte base and of its inverse, extended as words need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up = _powers(BYTE_BASE, n)
            self.down = _powers(pow(BYTE_BASE, -1, MODULUS), n)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


@dataclass
class Words:
    """The words of several texts, in order.

    Text ``i`` owns words ``first[i]`` to ``first[i + 1]``; word ``j`` is
    ``data[begin[j]:end[j]]`` and text ``i`` is ``data[offset[i]:offset[i + 1]]``.
    """

    data: np.ndarray
    offset: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def starts(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of every run of ``k`` words inside one text, and the
        number of runs before each text (one more entry than texts)."""
        counts = np.maximum(np.diff(self.first) - (k - 1), 0)
        before = np.concatenate([[0], np.cumsum(counts)])
        return np.arange(before[-1]) + np.repeat(self.first[:-1] - before[:-1], counts), before


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each text begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offset[0]:offset[-1]], offset - offset[0]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of a string column; ``lower`` folds A-Z first."""
    raw, offset = text_bytes(texts)
    data = LOWER[raw] if lower else raw
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offset] = True
    opens, shuts = solid.copy(), solid.copy()
    if len(data):
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        shuts[:-1] &= ~solid[1:] | edge[1:-1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(shuts) + 1
    hashes = np.empty(len(begin), dtype=np.uint64)
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + SPAN_BYTES, side="right")))
        lo, hi = begin[i], end[j - 1]
        up, down = _POWERS.get(hi - lo)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up[:hi - lo], out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - lo] - sums[begin[i:j] - lo]) * down[begin[i:j] - lo]
        i = j
    return Words(raw, offset, begin, end, np.searchsorted(begin, offset), mix(hashes))


def sequences(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of ``k`` consecutive word hashes; entry ``i`` starts at word ``i``."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for step in range(1, k):
        out *= np.uint64(WORD_BASE)
        out += hashes[step:step + n]
    return mix(out)


def shingle_sets(texts: pa.Array, k: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``k``-word shingle hashes.

    A text of fewer words has its whole sequence as one shingle; a text
    without words, or null, has none.
    """
    words = words_of(texts, lower)
    runs = sequences(words.hashes, k)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= k:
            yield np.unique(runs[a:b - k + 1])
        else:
            yield sequences(words.hashes[a:b], b - a) if b > a else np.zeros(0, dtype=np.uint64)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``PIECE_BYTES`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offset = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(offset, offset[row] + PIECE_BYTES, side="right")) - 1)
            yield batch.slice(row, upto - row)
            row = upto


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers Spark stores."""
    return x.view(np.int64)


def lists_of(values: np.ndarray, before: np.ndarray) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``values[before[i]:before[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values))
