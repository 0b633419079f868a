"""Removal of passages that already occur earlier in the corpus.

Every run of ``window`` words that also starts earlier (in a smaller document,
or sooner in the same one) is cut.  A count-min sketch keeps most windows out
of the exact comparison.  What it counts are cells: a window's cell is the
smallest ``GRAM``-word hash inside it, so neighbouring windows share a cell, and
equal windows always do.  Every stretch of text sends its own counts, these are
merged, and the merged sketch never underestimates: only windows whose cell is
estimated to repeat are grouped exactly, and no repeated one is lost.

The sketch is divided by cell into slices of bounded size, whose number grows
with the text.  It thus filters as well on a large corpus as on a small one, and
no task holds more than one slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firecell.llm.session import prepare
from firecell.llm.words import Words, lists_of, mix, pieces, sequences, signed, words_of

GRAM = 6
# Counters of a slice: one in each of DEPTH rows is raised for a cell.
DEPTH = 3
# Text whose cells share a slice of the sketch, and the fewest slices.
SLICE_BYTES = 256 << 20
LEAST_SLICES = 64
# Text for each counter of a row.  A cell stands for some 50 bytes, so about
# three in four counters stay empty.
BYTES_PER_COUNTER = 12
# What a row of cells is for, in the order in which a slice needs them.
COUNT, ASK, KNOWN = 0, 1, 2


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) value of every run of ``width`` entries."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def window_cells(words: Words, window: int) -> np.ndarray:
    """The cell of the window starting at each word."""
    gram = min(GRAM, window)
    if len(words.hashes) < window:
        return np.zeros(0, dtype=np.uint64)
    return _sliding(sequences(words.hashes, gram), window - gram + 1, np.minimum)


def _counted_cells(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells to count, one for each place in a text that gives a window its cell,
    and how many come before each text."""
    gram = min(GRAM, window)
    grams, width = sequences(words.hashes, gram), window - gram + 1
    starts, before = words.starts(window)
    # A place counts if one of the windows over it, inside its own text, has
    # its hash as cell; the largest cell over a place tells.
    largest = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    largest[starts + width - 1] = window_cells(words, window)[starts]
    chosen = np.flatnonzero((_sliding(largest, width, np.maximum) == grams) if len(grams) else grams)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= window:
            covered[a:b - gram + 1] = 1
    chosen = chosen[covered[chosen] > 0]
    return grams[chosen], np.searchsorted(chosen, words.first)


def _by_text(words: Words, x: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text that has a window, with the entries of ``x`` at its windows."""
    for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b - a >= window:
            yield row, x[a:b - window + 1]


def _cell_rows(docs: DataFrame, window: int, slices: int) -> DataFrame:
    """The cells of each stretch of text, by slice of the sketch.

    Rows to ``COUNT`` hold each cell once, or twice if the stretch repeats it.
    Rows to ``ASK`` hold the cells found once, with their documents.  The others
    are ``KNOWN`` to repeat; they need no slice and are spread, so that a passage
    in very many documents does not meet in one task.
    """

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, before = _counted_cells(words_of(piece.column("text")), window)
            ids = np.repeat(piece.column("doc_id").fill_null(0).to_numpy(), np.diff(before))
            mine = np.repeat(piece.column("first_of_text").fill_null(False).to_numpy(zero_copy_only=False), np.diff(before))
            found, ids = found[mine], ids[mine]
            if not len(found):
                continue
            distinct, at, counts = np.unique(found, return_inverse=True, return_counts=True)
            once = counts[at] == 1
            yield _sliced(COUNT, np.concatenate([distinct, distinct[counts > 1]]), None, slices)
            yield _sliced(ASK, found[once], ids[once], slices)
            yield _sliced(KNOWN, found[~once], ids[~once], slices)

    return docs.mapInArrow(cells, "slice int, purpose int, cells array<bigint>, ids array<bigint>")


def _sliced(purpose: int, cells: np.ndarray, ids: np.ndarray | None, slices: int) -> pa.RecordBatch:
    """One row for each slice that owns some of the cells."""
    owner = (mix(cells if purpose != KNOWN else cells ^ ids.view(np.uint64)) % np.uint64(slices)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    present, first = np.unique(owner[order], return_index=True)
    before = np.append(first, len(cells))
    lists = [lists_of(x[order], before) if x is not None else pa.nulls(len(present), pa.list_(pa.int64()))
             for x in (signed(cells), ids)]
    return pa.record_batch([pa.array(present), pa.array(np.full(len(present), purpose, np.int32)), *lists],
                           names=["slice", "purpose", "cells", "ids"])


def _slots(cells: np.ndarray, counters: int) -> Iterator[np.ndarray]:
    """The counter of each cell in every row of the sketch."""
    for row in range(1, DEPTH + 1):
        yield (mix(cells + np.uint64(row)) % np.uint64(counters)).astype(np.int64)


def _estimated_repeats(rows: DataFrame, counters: int) -> DataFrame:
    """Merge the counts of each slice, then return the cells that may repeat, by document."""

    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sketch = None, np.zeros((DEPTH, counters), dtype=np.uint8)
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy() for c in ("slice", "purpose")])
            turns = np.flatnonzero(np.any(np.diff(kinds), axis=0)) + 1
            for a, b in zip([0, *turns], [*turns, batch.num_rows]):
                if a == b:
                    continue
                part, (owner, purpose) = batch.slice(a, b - a), kinds[:, a]
                cells = part.column("cells").flatten().to_numpy().view(np.uint64)
                if owner != current:
                    current = owner
                    sketch[:] = 0
                if purpose == COUNT:
                    for row, slots in zip(sketch, _slots(cells, counters)):
                        slots, n = np.unique(slots, return_counts=True)
                        row[slots] = np.minimum(row[slots] + n, 2)
                    continue
                repeats = np.ones(len(cells), dtype=bool)
                if purpose == ASK:
                    for row, slots in zip(sketch, _slots(cells, counters)):
                        repeats &= row[slots] > 1
                ids = part.column("ids").flatten().to_numpy()
                yield pa.record_batch([pa.array(ids[repeats]), pa.array(signed(cells[repeats]))], names=["doc_id", "cell"])

    by_slice = rows.repartition("slice").sortWithinPartitions("slice", "purpose")
    return by_slice.mapInArrow(estimate, "doc_id bigint, cell bigint")


def _suspects(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of windows that may be repeated, once per document."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"))
            cells, full = window_cells(words, window), sequences(words.hashes, window)
            kept, counts = [np.zeros(0, np.uint64)], np.zeros(piece.num_rows, dtype=np.int64)
            for row, own in _by_text(words, cells, window):
                if piece.column("first_of_text")[row].as_py():
                    doubt = np.isin(own, _unsigned(piece.column("repeats")[row].values))
                    a = words.first[row]
                    kept.append(np.unique(full[a:a + len(own)][doubt]))
                    counts[row] = len(kept[-1])
            ids = np.repeat(piece.column("doc_id").to_numpy(zero_copy_only=False), counts)
            yield pa.record_batch([pa.array(signed(np.concatenate(kept))), pa.array(ids, pa.int64())],
                                  names=["hash", "doc_id"])

    return docs.mapInArrow(hashes, "hash bigint, doc_id bigint")


def _unsigned(values: pa.Array | None) -> np.ndarray:
    return np.zeros(0, np.uint64) if values is None else values.to_numpy(zero_copy_only=False).view(np.uint64)


def _cut(docs: DataFrame, window: int, carried: list[str]) -> DataFrame:
    """Drop the words of later occurrences from each text."""
    schema = StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, text string")
    schema = StructType([*schema, *(docs.schema[c] for c in carried)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"))
            cells, full = window_cells(words, window), sequences(words.hashes, window)
            gone = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for row, own in _by_text(words, cells, window):
                a, b = words.first[row], words.first[row + 1]
                if piece.column("first_of_text")[row].as_py():
                    own_hashes = full[a:a + len(own)]
                    doubt = np.flatnonzero(np.isin(own, _unsigned(piece.column("repeats")[row].values)))
                    _, sooner = np.unique(own_hashes[doubt], return_index=True)
                    again = ~np.isin(own_hashes[doubt], _unsigned(piece.column("earliest")[row].values))
                    repeat = np.ones(len(doubt), dtype=bool)
                    repeat[sooner] = again[sooner]
                    np.add.at(gone, a + doubt[repeat], 1)
                    np.add.at(gone, a + doubt[repeat] + window, -1)
                elif piece.column("doc_id")[row].is_valid:
                    gone[a] += 1
                    gone[b] -= 1
            removed = np.cumsum(gone)[:-1] > 0
            texts, counts = [], np.add.reduceat(np.append(removed, False), words.first[:-1], dtype=np.int64)
            counts[np.diff(words.first) == 0] = 0
            for row, text in enumerate(piece.column("text")):
                texts.append(_without(words, row, removed) if counts[row] else text.as_py())
            yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(words.first)), pa.array(counts),
                                   pa.array(texts, pa.string()), *map(piece.column, carried)], names=schema.names)

    return docs.mapInArrow(cut, schema)


def _without(words: Words, row: int, removed: np.ndarray) -> str:
    """A text without its removed words; each goes with the white space after it."""
    a, b = words.first[row], words.first[row + 1]
    edges = np.append(words.begin[a:b], words.offset[row + 1])
    data, out = words.data, [words.data[words.offset[row]:edges[0]].tobytes()]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], removed[a:b], [True]]).astype(np.int8)))
    for start, stop in zip(turns[::2], turns[1::2]):
        out.append(data[edges[start]:edges[stop]].tobytes())
    return b"".join(out).decode("utf-8")


def cut_repeated_passages(docs: DataFrame, window: int = 20, carry: str | None = None) -> DataFrame:
    """Remove every passage of ``window`` or more words that occurs earlier.

    Reads ``doc_id`` (bigint) and ``text``; ``carry`` may name one more column
    (a struct of several, say) to hand through, and the others are ignored.
    Words are compared unchanged.  Returns a row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``text`` without the removed words (white space
    around kept words stays; an untouched text stays as it is, null included)
    and the carried column.  Rows without a
    ``doc_id`` are returned unchanged.  Rows that share a ``doc_id`` count as
    one document, so passages they have in common stay.

    A text equal to an earlier one is settled by its digest.  For the rest,
    documents learn which of their cells may repeat and which of the windows
    there occur in no smaller document; the latter are minima, so a passage
    shared by very many documents is aggregated before it is shuffled.
    """
    prepare(docs.sparkSession)
    carried = [carry] if carry else []
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *carried)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(LEAST_SLICES, math.ceil(size / SLICE_BYTES))
    counters = max(1 << 10, math.ceil(size / slices / BYTES_PER_COUNTER))

    firsts = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").groupBy(F.md5("text"))
              .agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.lit(True).alias("first_of_text")))
    marked = docs.join(firsts, "doc_id", "left")
    repeats = (_estimated_repeats(_cell_rows(marked, window, slices), counters)
               .groupBy("doc_id").agg(F.collect_set("cell").alias("repeats")))
    known = marked.join(repeats, "doc_id", "left")
    earliest = (_suspects(known, window).groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
                .groupBy("doc_id").agg(F.collect_list("hash").alias("earliest")))
    return _cut(known.join(earliest, "doc_id", "left"), window, carried)
