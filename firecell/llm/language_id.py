"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.session import prepare
from firecell.llm.words import pieces

BUCKETS = 1 << 15
UNKNOWN = "und"



def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of a string column end to end, A-Z in lower case, and
    where each text begins; null is empty."""
    texts = texts.fill_null("")
    offset = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    return np.where((points >= ord("A")) & (points <= ord("Z")), points + np.uint32(32), points), offset


def _buckets(points: np.ndarray, offset: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the 2-gram and of the 3-gram starting at each character; those
    that would leave their text go to the extra bucket ``BUCKETS``."""
    x = np.append(points, np.zeros(2, np.uint32))
    pairs = x[:-2] * np.uint32(2654435761) + x[1:-1] * np.uint32(2246822519)
    for size, mixed in ((2, pairs), (3, pairs + x[2:] * np.uint32(3266489917) + np.uint32(374761393))):
        found = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(17)).astype(np.int64)
        for back in range(1, size):
            ends = offset[1:] - back
            found[ends[ends >= offset[:-1]]] = BUCKETS
        yield found


def _counts(docs: DataFrame) -> DataFrame:
    """N-grams per language and bucket, added up within each task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            points, offset = _characters(piece.column("text"))
            coded = piece.column("lang").dictionary_encode()
            names, n = coded.dictionary.to_pylist(), len(coded.dictionary)
            owner = np.repeat(coded.indices.to_numpy(), np.diff(offset)).astype(np.int64)
            for found in _buckets(points, offset):
                table = np.bincount(owner * (BUCKETS + 1) + found, minlength=n * (BUCKETS + 1))
                for name, row in zip(names, table.reshape(n, -1)):
                    seen[name] = seen.get(name, 0) + row
        for name, row in seen.items():
            filled = np.flatnonzero(row[:BUCKETS])
            yield pa.record_batch([pa.array([name] * len(filled)), pa.array(filled), pa.array(row[filled])],
                                  names=["lang", "bucket", "n"])

    return docs.mapInArrow(count, "lang string, bucket bigint, n bigint")


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from every row with a ``text`` and a non-null ``lang``.

    Returns the languages and the log-probability of each bucket (rows) in
    each language (columns), the last row being zero for n-grams left out.
    The table has ``BUCKETS`` entries a language, however large the corpus.
    """
    prepare(labelled.sparkSession)
    rows = (_counts(labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL"))
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    table = np.ones((BUCKETS + 1, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    at = np.array([place[x] for x in rows["lang"].to_pylist()], dtype=np.int64)
    table[rows["bucket"].to_numpy(), at] += rows["n"].to_numpy()
    table[BUCKETS] = 1
    logs = np.log(table) - np.log(table[:BUCKETS].sum(axis=0, keepdims=True))
    logs[BUCKETS] = 0
    return languages, logs.astype(np.float32)


def identify_language(docs: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """Predict the language of each whole text.

    Reads ``doc_id`` and ``text`` only.  Returns ``doc_id``, ``lang_pred`` and
    ``score``, the posterior probability with equal priors.  A text that is
    null or has no letter, and any text when no language was learned, is
    ``und`` with score 0.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast((languages, logs))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for piece in pieces(batches):
            points, offset = _characters(piece.column("text"))
            totals = np.zeros((piece.num_rows, len(names)))
            for found in _buckets(points, offset):
                for column in range(len(names)):
                    sums = np.concatenate([[0], np.cumsum(table[:, column][found], dtype=np.float64)])
                    totals[:, column] += sums[offset[1:]] - sums[offset[:-1]]
            letters = np.concatenate([[0], np.cumsum((points >= ord("a")) & (points <= ord("z")))])
            lettered = letters[offset[1:]] > letters[offset[:-1]]
            for row in np.flatnonzero(~lettered):
                lettered[row] = any(map(str.isalpha, piece.column("text")[row].as_py() or ""))
            lettered &= len(names) > 0
            best, score = np.zeros(piece.num_rows, dtype=np.int64), np.zeros(piece.num_rows)
            if names:
                best = totals.argmax(axis=1)
                score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            guess = [names[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
            yield pa.record_batch([piece.column("doc_id"), pa.array(guess, pa.string()),
                                   pa.array(np.where(lettered, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")
