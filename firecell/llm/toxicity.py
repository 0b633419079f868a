"""Toxicity by a chain of linear classifiers.

Categories are predicted in a fixed order.  Each category's logistic model
sees the words of the text and the probabilities of the categories before it;
in training those probabilities come from models that had not seen the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecell.llm.session import prepare
from firecell.llm.words import pieces, words_of

FEATURE_BITS = 20
FOLDS = 3
STEPS = 40
# A feature needs this many training documents to get a weight.
LEAST_DOCUMENTS = 4
# Standard deviations by which a word's share of positive texts must differ.
LEAST_DEVIATIONS = 4


def text_features(text: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed words of each whole text, A-Z in lower case."""
    words = words_of(text, lower=True)
    hashed = (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(hashed[a:b])


def _plain(text: Column | str) -> Column:
    """The text with ASCII punctuation as white space, so that words match wherever they stand."""
    return F.regexp_replace(text, r"[!-/:-@\[-`{-~]+", " ").alias("text")


@dataclass
class Linear:
    """A logistic model: weights of the hashed words, of earlier probabilities, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def chance(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.constant, -30, 30)))


def _fit(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, truth: np.ndarray, use: np.ndarray) -> Linear:
    """Fit by gradient steps scaled per feature; ``use`` marks the training rows."""
    size, n = 1 << FEATURE_BITS, len(truth)
    inside = use[rows]
    rows, columns = rows[inside], columns[inside]
    seen = np.bincount(columns, minlength=size)
    frequent = seen[columns] >= LEAST_DOCUMENTS
    rows, columns = rows[frequent], columns[frequent]
    kept, columns = np.unique(columns, return_inverse=True)
    share = np.clip(truth[use].mean() if use.any() else 0.0, 1e-3, 1 - 1e-3)
    # Only words whose share of positive texts is no accident get a weight;
    # else the many others would add up in long texts.
    positive = np.bincount(columns, truth[rows], len(kept))
    both = np.bincount(columns, minlength=len(kept))
    telling = np.abs(positive - both * share) >= LEAST_DEVIATIONS * np.sqrt(both * share * (1 - share))
    rows, columns = rows[telling[columns]], (np.cumsum(telling) - 1)[columns[telling[columns]]]
    kept, positive, both = kept[telling], positive[telling], both[telling]
    weights = np.log((positive + 4 * share) / (both - positive + 4 * (1 - share))) - np.log(share / (1 - share))
    model = Linear(np.zeros(size, np.float32), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share))))
    scale = 0.5 / np.sqrt(both + 1)
    for _ in range(STEPS):
        sums = np.bincount(rows, weights[columns], n)
        error = np.where(use, model.chance(sums, earlier) - truth, 0)
        slope = np.bincount(columns, error[rows], len(kept))
        weights -= scale * (slope + 0.05 * weights)
        model.earlier -= earlier.T @ error / max(1, use.sum())
        model.constant -= error.sum() / max(1, use.sum())
    model.words[kept] = weights
    return model


def train_chain(labelled: DataFrame, categories: list[str], most_rows: int = 10_000) -> list[Linear]:
    """Learn one model per category, in order, from ``text`` and 0/1 columns.

    At most about ``most_rows`` rows are used, chosen by a hash of ``doc_id``;
    rows with a null category are left out.
    """
    prepare(labelled.sparkSession)
    labelled = labelled.select("doc_id", _plain("text"), *categories).dropna(subset=categories)
    share = min(1.0, most_rows / max(1, labelled.drop("text").count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = pa.array(list(text_features(piece.column("text"))), pa.list_(pa.int32()))
            yield pa.record_batch([found, *(piece.column(c).cast(pa.float64()) for c in categories)],
                                  names=["words", *categories])

    table = chosen.mapInArrow(features, ", ".join(["words array<int>", *(f"`{c}` double" for c in categories)])).toArrow()
    lengths = np.array([len(x) for x in table["words"]], dtype=np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = table["words"].combine_chunks().flatten().to_numpy() if len(lengths) else np.zeros(0, np.int32)
    fold, everyone = np.arange(len(lengths)) % FOLDS, np.ones(len(lengths), dtype=bool)
    earlier, chain = np.zeros((len(lengths), 0)), []
    for category in categories:
        truth = table[category].to_numpy()
        unseen = np.zeros(len(truth))
        if category != categories[-1]:
            for k in range(FOLDS):
                model = _fit(rows, columns, earlier, truth, fold != k)
                unseen[fold == k] = model.chance(np.bincount(rows, model.words[columns], len(truth)), earlier)[fold == k]
        chain.append(_fit(rows, columns, earlier, truth, everyone))
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(docs: DataFrame, chain: list[Linear], categories: list[str]) -> DataFrame:
    """The probability of each category for each whole text.

    Reads ``doc_id`` and ``text``; returns ``doc_id`` and one double column
    per category.  Null and empty texts get the probabilities of a text
    without any known word.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast([(m.words, m.earlier, m.constant) for m in chain])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [Linear(*parts) for parts in shared.value]
        for piece in pieces(batches):
            found = list(text_features(piece.column("text")))
            earlier = np.zeros((len(found), 0))
            for model in models:
                sums = np.array([model.words[x].sum() for x in found])
                earlier = np.column_stack([earlier, model.chance(sums, earlier)])
            yield pa.record_batch([piece.column("doc_id"), *map(pa.array, earlier.T)], names=["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _plain("text")).mapInArrow(
        score, ", ".join(["doc_id bigint", *(f"`{c}` double" for c in categories)]))
