"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard.

Two permutations make every coordinate of a signature: the first places each
shingle on a ring, the second gives the ring's places their ranks, and
coordinate ``k`` is the smallest rank after turning the ring by ``k`` places.
Documents that agree on all coordinates of a band are candidates; a link needs
the full shingle sets to be similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.components import components
from firecell.llm.session import prepare, settled
from firecell.llm.words import mix, pieces, sequences, shingle_sets, signed

RING_BITS = 20
ROWS_PER_BAND = 4
# Chance that a pair exactly at the threshold shares no band.
MISS_CHANCE = 1e-7
# Shingles looked up on the ring at once, which bounds memory for long texts.
LOOKUP = 1 << 15
# Documents of one group compared with each other in one step, and their shingles.
BLOCK = 128
BLOCK_SHINGLES = 1 << 20


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with ``MISS_CHANCE``."""
    agree = (percent / 100) ** ROWS_PER_BAND
    return 1 if agree >= 1 else max(1, math.ceil(math.log(MISS_CHANCE) / math.log(1 - agree)))


def turned_ranks(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the ranks that place ``p`` has after each turn of the ring."""
    ranks = np.random.default_rng(2_023).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def band_keys(shingles: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a non-empty shingle set's signature."""
    places = (mix(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    lowest = np.min([turned[places[i:i + LOOKUP]].min(axis=0) for i in range(0, len(places), LOOKUP)], axis=0)
    rows = lowest.reshape(-1, ROWS_PER_BAND).astype(np.uint64)
    keyed = np.column_stack([np.arange(1, len(rows) + 1, dtype=np.uint64), rows])
    return sequences(keyed.ravel(), ROWS_PER_BAND + 1)[::ROWS_PER_BAND + 1]


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: distinct shingles, a 128-bit key of the set, and its band keys."""
    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    bands = band_count(percent)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = turned_ranks(bands * ROWS_PER_BAND)
        for piece in pieces(batches):
            n, a, b, keys = [], [], [], []
            for shingles in shingle_sets(piece.column("text"), size):
                n.append(len(shingles))
                a.append(int(signed(mix(shingles)).sum()))
                b.append(int(signed(mix(shingles ^ np.uint64(0x5DEECE66D1CE4E5B))).sum()))
                keys.append(signed(band_keys(shingles, turned)) if len(shingles) else None)
            yield pa.record_batch([piece.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                                   pa.array(b, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, schema)


def _shingle_table(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            packed = [s.tobytes() for s in shingle_sets(piece.column("text"), size)]
            yield pa.record_batch([piece.column("doc_id"), pa.array(packed, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(sets, "id bigint, shingles binary")


def shared_count(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    if not len(x) or not len(y):
        return 0
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int((y[at] == x).sum())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for left, right in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
                both = shared_count(x, y)
                hits.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    with_sets = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    return with_sets.select("a", "b", "of_a", "of_b").mapInArrow(test, "a bigint, b bigint")


def _links_across(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one group that are still in different components.

    ``groups`` has ``hub``, ``id``, ``n_shingles`` and ``component``.  Each group is
    cut into blocks of about ``BLOCK`` documents, or fewer long ones; blocks of documents outside the
    group's largest component meet all its blocks, and only confirmed links
    leave a task.
    """
    sizes = groups.groupBy("hub", "component").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"))
    blocks_of = F.ceil(F.greatest(F.sum("size") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES))
    split = (sizes.groupBy("hub").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                      blocks_of.alias("blocks"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").drop("parts"))
    rows = settled(groups.join(split, "hub").join(sets, "id")
                   .withColumn("block", F.expr("pmod(xxhash64(id), blocks)")))
    member = F.struct("id", "component", "shingles")
    blocks = rows.groupBy("hub", "largest", "block").agg(F.collect_list(member).alias("all"))
    outside = rows.where("component <> largest").groupBy("hub", "block").agg(F.collect_list(member).alias("outside"))

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                largest = batch.column("largest")[row].as_py()
                ids, parts, (shingles, before) = _unpacked(batch.column("all")[row].values)
                sizes, found = np.diff(before), []
                others = batch.column("outside")[row].values
                for a, part, packed in zip(*(others.field(f) for f in ("id", "component", "shingles"))):
                    a, part, own = a.as_py(), part.as_py(), np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                    at = np.searchsorted(own, shingles)
                    at[at == len(own)] = 0
                    hits = np.concatenate([[0], np.cumsum(own[at] == shingles)])
                    both = hits[before[1:]] - hits[before[:-1]]
                    linked = 100 * both >= percent * (len(own) + sizes - both)
                    linked &= (parts != part) & ((parts == largest) | (ids > a))
                    found += [(a, b) for b in ids[linked].tolist()]
                if found:
                    yield pa.record_batch(list(map(pa.array, zip(*found))), names=["a", "b"])

    meetings = blocks.join(outside.withColumnRenamed("block", "other"), "hub").repartition("hub", "block", "other")
    return meetings.mapInArrow(test, "a bigint, b bigint")


def _unpacked(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Ids, components, and all shingle sets end to end with where each begins."""
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in members.field("shingles")]
    before = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    return (members.field("id").to_numpy(), members.field("component").to_numpy(), (np.concatenate(sets), before))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Reads ``doc_id`` (bigint) and ``text``; other columns are ignored.  Words
    are compared with A-Z in lower case.  A document with fewer than ``size``
    words is one shingle; one without words (or null) is linked with nothing.
    Rows that share a ``doc_id`` are one document, and a row without one gets
    no component.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest document reachable by links) and ``kept`` (is
    it that document).

    Equal sets are one class from the start, and each class is compared first
    with the smallest class of each of its bands: a large group of copies costs
    one comparison per member.  What is then still in different components is
    compared in blocks, so no link is lost.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed_docs = settled(_signatures(docs, size, percent))
    same = ["set_a", "set_b", "n_shingles"]
    filled = signed_docs.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # A class may hold a large part of all documents.  Its members meet the class
    # by share, so that they are looked up in as many tasks as there are.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.when(F.col("doc_id").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(tasks))).alias("share")
    shares = filled.groupBy(*same, share).agg(F.min("doc_id").alias("class_id"))
    classes = shares.groupBy(*same).agg(F.min("class_id").alias("class_id"))
    members = settled(signed_docs.select("doc_id", *same, share)
                      .join(shares.drop("class_id").join(classes, same), [*same, "share"], "left").drop("share"))

    firsts = members.where("doc_id = class_id").select("doc_id", *same)
    banded = (filled.join(firsts, ["doc_id", *same], "left_semi")
              .select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("band")))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    crowded = settled(banded.join(hubs.select("band", "hub"), "band"))

    involved = crowded.select(F.col("id").alias("doc_id")).distinct()
    sets = settled(_shingle_table(docs.join(involved, "doc_id", "left_semi"), size))
    to_hub = crowded.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = settled(_confirmed(to_hub, sets, percent))
    found = components(links)

    groups = (crowded.select("hub", "id", "n_shingles").distinct().join(found, F.col("id") == found.node, "left")
              .select("hub", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    more = settled(_links_across(groups, sets, percent))
    if not more.isEmpty():
        found = components(links.unionByName(more))

    return (members.join(found, members.class_id == found.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
