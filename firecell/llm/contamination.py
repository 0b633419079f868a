"""Documents that contain benchmark items, whole or nearly whole.

Windows as long as an item are fingerprinted with SimHash and looked up among
the items' fingerprints by blocks of bits; what lies within the radius is
verified by the exact similarity of weighted shingles.  A window can only be
similar enough if most of its shingles are the item's, in whatever order, so
every position with that many is looked at and no other.  A document shorter
than the item is one window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.session import prepare
from firecell.llm.words import pieces, sequences, words_of

# Items held in memory at once; a larger benchmark is searched in several passes.
ITEMS_PER_PASS = 5_000
# Two texts of similarity 0.8 differ in 10 of 64 fingerprint bits on average,
# in more than RADIUS about once in a million.
RADIUS = 23
BLOCKS = 8


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """SimHash of a window: eight bytes, each bit the majority among its shingles' hashes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


BIT_COUNT = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


@dataclass
class SameSize:
    """Items of one length in words, with fingerprints indexed by blocks of bits.

    Fingerprints within ``RADIUS`` differ by at most ``RADIUS // BLOCKS`` bits
    in some block, so ``near[block, value]`` marks every item to look at.
    """

    ids: list[int] = field(default_factory=list)
    shingles: list[Counter] = field(default_factory=list)
    prints: list[np.ndarray] = field(default_factory=list)

    def index(self) -> None:
        self.table = np.array(self.prints)
        values = np.arange(256, dtype=np.uint8)
        self.near = np.stack([BIT_COUNT[values[:, None] ^ self.table[None, :, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)])

    def within_radius(self, found: np.ndarray) -> np.ndarray:
        marked = np.flatnonzero(self.near[np.arange(BLOCKS), found].any(axis=0))
        return marked[BIT_COUNT[self.table[marked] ^ found].sum(axis=1) <= RADIUS]


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: shingles weigh as often as they occur."""
    both = sum(min(n, b[x]) for x, n in a.items())
    return both / (a.total() + b.total() - both)


class Benchmark:
    """Items by length, and which lengths each of their shingles occurs in."""

    def __init__(self, items: list[tuple[int, str]], size: int, least: float) -> None:
        self.size, self.least = size, least
        self.sizes: dict[int, SameSize] = {}
        words = words_of(pa.array([text for _, text in items], pa.string()), lower=True)
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
            if b > a:
                own = self.sizes.setdefault(int(b - a), SameSize())
                shingles = sequences(words.hashes[a:b], min(size, b - a))
                own.ids.append(item)
                own.shingles.append(Counter(shingles.tolist()))
                own.prints.append(fingerprint(shingles))
        self.known: dict[int, np.ndarray] = {}
        for k in {min(size, length) for length in self.sizes}:
            found = {x for length, own in self.sizes.items() if min(size, length) == k for one in own.shingles for x in one}
            self.known[k] = np.sort(np.fromiter(found, dtype=np.uint64))
        for length, own in self.sizes.items():
            own.index()
            own.member = np.isin(self.known[min(size, length)], np.array([x for one in own.shingles for x in one], dtype=np.uint64))

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, SameSize, np.ndarray]]:
        """Text, first word, length and shingles of every window worth a fingerprint, and the items to hold it against."""
        for k, known in self.known.items():
            runs = sequences(hashes, k)
            at = np.searchsorted(known, runs)
            at[at == len(known)] = 0
            hits = np.flatnonzero(known[at] == runs)
            texts = np.searchsorted(first, hits, side="right") - 1
            inside = hits + k <= first[texts + 1]
            hits, texts = hits[inside], texts[inside]
            for length, same in self.sizes.items():
                if min(self.size, length) == k:
                    own = same.member[at[hits]]
                    for text, begin, n in self._laid(hits[own], texts[own], first, length, k):
                        yield text, begin, n, same, runs[begin:begin + n - k + 1]

    def _laid(self, hits: np.ndarray, texts: np.ndarray, first: np.ndarray, length: int, k: int) -> Iterator[tuple[int, int, int]]:
        """Every window in which enough shingles are an item's for the least similarity."""
        n = np.minimum(length, np.diff(first)[texts])
        # Of a and b shingles, similar texts share least / (1 + least) * (a + b).
        shared = self.least / (1 + self.least) * (n + length - 2 * (k - 1))
        need = np.maximum(np.ceil(shared - 1e-9).astype(np.int64), 1)
        last = np.arange(len(hits)) + need - 1
        full = np.flatnonzero(last < len(hits))
        last = last[full]
        full, last = (x[(texts[full] == texts[last]) & (hits[last] - hits[full] <= n[full] - k)] for x in (full, last))
        text, n = texts[full], n[full]
        lowest = np.maximum(hits[last] + k - n, first[text])
        highest = np.minimum(hits[full], first[text + 1] - n)
        done = -1
        for one, low, high, words in zip(text.tolist(), lowest.tolist(), highest.tolist(), n.tolist()):
            for begin in range(max(low, done + 1), high + 1):
                yield one, begin, words
            done = max(done, high)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Find benchmark items inside documents.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``.  Words end at any white space and are compared with A-Z in lower case, in shingles of
    ``size`` words (an item with fewer words is one shingle).  Null and empty
    texts match nothing.  Returns one row per document and item found:
    ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the best
    window, and its ``similarity`` (``least`` or more).
    """
    spark = prepare(docs.sparkSession)
    # Copies often carry other white space, such as no-break spaces.
    text = F.regexp_replace("text", r"[\p{Z}\x{85}]", " ").alias("text")
    items = benchmark.select("item_id", text).where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text)

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(shared.value, size, least)
            for piece in pieces(batches):
                words = words_of(piece.column("text"), lower=True)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for text, begin, length, same, shingles in index.windows(words.hashes, words.first):
                    near = same.within_radius(fingerprint(shingles))
                    own = Counter(shingles.tolist()) if len(near) else None
                    for i in near.tolist():
                        alike = similarity(own, same.shingles[i])
                        if alike >= least:
                            found = (alike, int(words.first[text]) - begin, length)
                            key = (text, same.ids[i])
                            best[key] = max(best.get(key, found), found)
                if best:
                    ids = piece.column("doc_id").take(pa.array([text for text, _ in best]))
                    alike, back, length = zip(*best.values())
                    yield pa.record_batch([ids, pa.array([i for _, i in best], pa.int64()), pa.array([-x for x in back], pa.int64()),
                                           pa.array(length, pa.int64()), pa.array(alike, pa.float64())],
                                          names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return docs.mapInArrow(find, "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double")

    return reduce(DataFrame.unionByName, map(search, range(passes)))
