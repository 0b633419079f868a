"""Cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models with exact counts of every word and
word pair of the corpus.  A document that the target model predicts better than
the background model does has a negative difference.

The counts are never in one place.  Documents are dealt into chunks; each chunk
sends its distinct words and pairs, ordered by hash and cut into ranges, and
gets back their counts over the whole corpus in the same order.  A word or pair
is sent once per chunk, however common it is, and ranges of which a chunk has
nothing are not exchanged, so that the exchange grows with the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.session import prepare
from firecell.llm.words import sequences, words_of
from firecell.session import scratch_path

PAIR_WEIGHT = 0.5
# Text in one chunk, about.
CHUNK_BYTES = 8 << 20
# Hash ranges are halved until one serves at most this much text, and there are
# 2 ** LEAST_RANGE_BITS at least.
RANGE_BYTES = 32 << 20
LEAST_RANGE_BITS = 10
# N-grams looked up at once.
LOOKUPS = 1 << 18


def _packed(x: np.ndarray) -> bytes:
    """Eight-byte integers with their first bytes together, then their second
    bytes and so on, which compresses sorted hashes and small counts well."""
    return x.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each text, which words follow another in their text, the
    sorted distinct hashes of words (even) and pairs (odd), and where each word
    and then each pair stands among those."""
    words = words_of(pa.concat_arrays(texts.chunks), lower=True)
    first, hashes = words.first, words.hashes
    del words
    follows = np.ones(len(hashes), dtype=bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    grams = np.concatenate([hashes >> np.uint64(1) << np.uint64(1), sequences(hashes, 2)[follows[1:]] | np.uint64(1)])
    del hashes
    keys = np.sort(grams)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    # Looked up in steps: sorting with places takes several times the memory.
    at = np.empty(len(grams), dtype=np.int32)
    for i in range(0, len(grams), LOOKUPS):
        at[i:i + LOOKUPS] = np.searchsorted(keys, grams[i:i + LOOKUPS])
    return first, follows, keys, at


def _count_chunks(docs: DataFrame, target: DataFrame, range_bits: int) -> DataFrame:
    """A row per chunk and hash range it has n-grams of: these with their counts in it."""
    starts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
    names = ["part", "chunk", "keys", "target", "background"]

    def count(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), *[pa.binary()] * 3)], names=names)
        first, follows, keys, at = _ngrams(rows["text"])
        ids = rows["doc_id"].to_pylist()
        listed = set(wanted["doc_id"].to_pylist()) - {None}
        mine = np.repeat([bool(own) or i in listed for i, own in zip(ids, rows["in_target"].to_pylist())], np.diff(first))
        counts = [np.bincount(x, minlength=len(keys)) for x in (at[np.concatenate([mine, mine[follows]])], at)]
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        held = np.flatnonzero(np.diff(cuts))
        packed = [pa.array([_packed(x[cuts[i]:cuts[i + 1]]) for i in held], pa.binary()) for x in (keys, *counts)]
        return pa.table([pa.array(held), pa.array(np.full(len(held), rows["chunk"][0].as_py())), *packed], names=names)

    return docs.groupBy("chunk").cogroup(target.groupBy("chunk")).applyInArrow(
        count, "part bigint, chunk bigint, keys binary, target binary, background binary")


def _add_up(counts: DataFrame) -> DataFrame:
    """Answer every row of ``_count_chunks`` with the counts over all chunks, and
    with the number of words in either model and of distinct words in its range."""

    def add(rows: pa.Table) -> pa.Table:
        each = [_unpacked(x) for x in rows["keys"]]
        keys, at = np.unique(np.concatenate(each), return_inverse=True)
        cuts, is_word = np.cumsum([len(x) for x in each])[:-1], keys & np.uint64(1) == 0
        columns, totals = [], []
        for name in ("target", "background"):
            own = np.concatenate([_unpacked(x) for x in rows[name]]).view(np.int64)
            sums = np.bincount(at, own, len(keys)).astype(np.int64)
            columns.append(pa.array([_packed(x) for x in np.split(sums[at], cuts)], pa.binary()))
            totals.append(int(sums[is_word].sum()))
        totals = [pa.array(np.full(rows.num_rows, x)) for x in (*totals, int(is_word.sum()))]
        return pa.table([rows["part"], rows["chunk"], *columns, *totals],
                        names=["part", "chunk", "target", "background", "n_target", "n_background", "n_distinct"])

    return counts.groupBy("part").applyInArrow(add, "part bigint, chunk bigint, target binary, background binary, "
                                                    "n_target bigint, n_background bigint, n_distinct bigint")


def _score(rows: pa.Table, answers: pa.Table, n_target: int, n_background: int, n_distinct: int) -> pa.Table:
    """Losses of a chunk's documents, given the answers on its n-grams and the size of both models."""
    first, follows, _, at = _ngrams(rows["text"])
    answers = answers.sort_by("part")
    n, losses = np.diff(first), []
    # Both models weigh as much text, so that smoothing costs them the same.
    for name, weight in (("target", 1.0), ("background", n_target / max(n_background, 1))):
        counts = np.concatenate([np.zeros(0), *(_unpacked(x) for x in answers[name])])
        counts *= weight
        single = counts[at[:len(follows)]]
        chance = (single + 1) / (n_target + n_distinct)
        before, alone, pair = single[:-1][follows[1:]], chance[follows], counts[at[len(follows):]]
        del counts, single
        chance[follows] = np.where(before > 0, PAIR_WEIGHT * pair / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone, alone)
        del before, alone, pair
        sums = np.concatenate([[0], np.cumsum(-np.log(chance))])
        losses.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(n, 1))
        del chance, sums
    columns = [pa.array(x, mask=n == 0) for x in (*losses, losses[0] - losses[1])]
    return pa.table([rows["doc_id"], pa.array(n), *columns],
                    names=["doc_id", "n_words", "target_loss", "background_loss", "difference"])


def cross_entropy_difference(docs: DataFrame, target: DataFrame | None = None, marked: str | None = None) -> DataFrame:
    """Score each document by how much better the target model predicts it.

    Reads ``doc_id`` and ``text``.  The target model learns from the documents
    whose ``doc_id`` is in ``target`` and from those where the boolean column
    named by ``marked`` is true; the background model learns from all.  Returns
    ``doc_id``, ``n_words``, the mean loss per word under either model in nats,
    and ``difference`` (target loss less background loss; lower is closer to
    the target).  Texts without words have null losses.
    """
    spark = prepare(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    range_bits = max(LEAST_RANGE_BITS, (size // RANGE_BYTES).bit_length())
    if target is None:
        target = spark.createDataFrame([], "doc_id bigint")
    doc_id, n_chunks = F.col("doc_id").cast("bigint"), F.lit(1 + size // CHUNK_BYTES)
    dealt = docs.select(F.pmod(F.xxhash64(F.coalesce(doc_id, F.xxhash64("text"))), n_chunks).alias("chunk"), doc_id.alias("doc_id"),
                        "text", (F.col(marked) if marked else F.lit(False)).alias("in_target"))
    listed = target.select(F.pmod(F.xxhash64(doc_id), n_chunks).alias("chunk"), doc_id.alias("doc_id"))
    path = scratch_path(spark, "ngram-counts")
    _add_up(_count_chunks(dealt, listed, range_bits)).write.parquet(path)
    answers = spark.read.parquet(path)
    sizes = ("n_target", "n_background", "n_distinct")
    totals = answers.groupBy("part").agg(*(F.max(c).alias(c) for c in sizes)).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in sizes)).first()

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        return _score(rows, found, *totals)

    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double")
