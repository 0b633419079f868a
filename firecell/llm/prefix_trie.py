"""The trie of conversations that begin with the same turns, with totals per node.

Totals such as leaves and shared bytes rise from the deepest nodes to the root
by time-forward processing: nodes are sorted by reverse level order, and each
sends its totals to its parent through a priority queue, which hands them over
when the parent's turn in the sorted order comes.

The few nodes that very many conversations pass through form the top of the
trie.  What hangs below it falls into subtrees that are each a small part of
the whole.  Those are spread over the cluster and processed first; then the top
receives the sums of their roots.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.rows import read_rows, write_rows
from firecell.llm.session import prepare, settled

ROOT = bytes(16)
# The top of the trie has at most this many nodes, however large the input.
TOP_NODES = 10_000
# Messages a task keeps in memory before it sorts them into a file.
QUEUE_LIMIT = 200_000
FILE_BLOCK = 10_000
# Length of the pieces of an id list that tasks join side by side.
PIECE_CHARS = 1 << 20

PATH = "conv_id bigint, depth bigint, node binary, parent binary, n_bytes bigint, ends boolean"
TOTALS = ("conv_id bigint, depth bigint, node binary, parent binary, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_bytes bigint")


class SpillingQueue:
    """A priority queue of tuples, smallest first, that sorts its overflow into files."""

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit = limit
        self.heap: list[tuple] = []
        # Of each file: its smallest item left, a number of its own, and the rest.
        self.files: list[tuple] = []
        self.numbers = count()

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            rest = self._stored(sorted(self.heap))
            heappush(self.files, (next(rest), next(self.numbers), rest))
            self.heap = []

    def smallest(self) -> tuple | None:
        return min(self.heap[:1] + [file[0] for file in self.files[:1]], default=None)

    def pop(self) -> tuple:
        if not self.files or self.heap and self.heap[0] <= self.files[0][0]:
            return heappop(self.heap)
        item, number, rest = self.files[0]
        following = next(rest, None)
        if following is None:
            heappop(self.files)
        else:
            heapreplace(self.files, (following, number, rest))
        return item

    @staticmethod
    def _stored(items: list[tuple]) -> Iterator[tuple]:
        """Write sorted items where the executor spills, and read them back block by block."""
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        with tempfile.TemporaryFile(dir=folder) as file:
            starts = range(0, len(items), FILE_BLOCK)
            for start in starts:
                pickle.dump(items[start:start + FILE_BLOCK], file)
            del items
            file.seek(0)
            for _ in starts:
                yield from pickle.load(file)


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node each turn leads to by a hash over all turns so far."""
    def nodes() -> Iterator[tuple]:
        for conv_id, rows in groupby(read_rows(batches), key=lambda r: r.conv_id):
            depth, node, parent, n_bytes = 0, ROOT, None, 0
            for row in rows:
                if row.said is None:
                    continue
                yield conv_id, depth, node, parent, n_bytes, False
                parent, node = node, hashlib.blake2b(node + row.said, digest_size=len(ROOT)).digest()
                depth, n_bytes = depth + 1, row.n_bytes
            yield conv_id, depth, node, parent, n_bytes, True

    yield from write_rows(nodes(), PATH)


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass totals to parents; rows come deepest first, then by node."""
    def settled_nodes() -> Iterator[tuple]:
        queue = SpillingQueue()
        for row in read_rows(batches):
            children, leaves, saved = row.n_children, row.n_leaves, row.saved_bytes
            while (message := queue.smallest()) and message[:2] == (-row.depth, row.node):
                _, _, child_leaves, child_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + child_leaves, saved + child_saved
            leaves = leaves or 1
            if row.parent is not None and not row.is_top:
                queue.push((1 - row.depth, row.parent, leaves, saved))
            yield row.conv_id, row.depth, row.node, row.parent, row.n_convs, children, leaves, saved

    yield from write_rows(settled_nodes(), TOTALS)


def _settle(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_totals, TOTALS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's way through the trie, from the root to its last turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` of ``turns``, ordered by
    ``turn`` (null first); turns with the same number are put in an order that
    depends on their content only.  Null roles and texts are empty.
    ``conversations`` may name further ids, of conversations without turns.
    Rows without a ``conv_id`` are left out.

    Returns a row per conversation and node: ``depth``, ``node``, ``parent``,
    ``n_bytes`` of the node's last text, and ``ends`` where the conversation
    ends.  A conversation is walked by one task, a turn at a time.
    """
    prepare(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    steps = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         said.alias("said"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    if conversations is not None:
        nothing = (F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "bigint"), ("said", "binary"), ("n_bytes", "bigint")))
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), *nothing))
    in_order = steps.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
    return settled(in_order.mapInArrow(_paths, PATH))


def prefix_trie(paths: DataFrame, top_nodes: int = TOP_NODES) -> DataFrame:
    """The trie's nodes with their totals, from ``conversation_paths``.

    A node stands for a distinct sequence of first turns.  Returns ``node``,
    ``depth``, ``conv_id`` (the smallest conversation through it),
    ``parent_conv_id`` (its parent's; null at the root), ``n_convs`` through
    it, ``n_children``, ``n_leaves`` below it (itself if it has no child), and
    ``saved_bytes``: the text that its subtree's conversations need not repeat
    when shared turns are stored once.  No conversations give no nodes.
    ``top_nodes`` bounds the part of the trie that one task completes.
    """
    passing = F.count(F.lit(1))
    nodes = settled(paths.groupBy("node", "depth", "parent", "n_bytes").agg(F.min("conv_id").alias("conv_id"), passing.alias("n_convs")))
    # A node has as many path rows as conversations, so fewer than top_nodes have this share of them.
    path_rows = nodes.agg(F.sum("n_convs")).first()[0] or 0
    top = (F.col("n_convs") * top_nodes > path_rows) | (F.col("depth") == 0)
    blank = nodes.select("conv_id", "depth", "node", "parent", "n_convs", top.alias("top"),
                         ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"))
    upper = F.broadcast(blank.where("top").select("node"))
    above = F.broadcast(blank.where("top").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))

    # Below the top, a node's shard is that of the first such node on its path.
    shards = (paths.join(upper, "node", "left_anti").groupBy("conv_id")
              .agg(F.min_by(F.xxhash64("node"), "depth").alias("shard")))
    none = F.lit(0).cast("bigint")
    lower = blank.where("NOT top").join(above, "parent", "left").withColumn("is_top", F.col("parent_conv_id").isNotNull())
    lower = lower.join(shards, "conv_id").withColumn("n_children", none).withColumn("n_leaves", none)
    lower = settled(_settle(lower.repartition("shard")))

    hanging = (lower.join(upper.withColumnRenamed("node", "parent"), "parent", "left_semi").groupBy("parent")
               .agg(passing.alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("below"))
               .withColumnRenamed("parent", "node"))
    crown = (blank.where("top").join(hanging, "node", "left").withColumn("is_top", F.lit(False))
             .withColumn("saved_bytes", F.col("saved_bytes") + F.coalesce("below", none)).fillna(0, ["n_children", "n_leaves"]))
    crown = _settle(crown.repartition(1))

    # Children of the top look their parents up in its few nodes, the others by a join.
    near = crown.unionByName(lower).join(above, "parent", "left")
    columns = ("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    parents = lower.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deep = near.where("parent_conv_id IS NULL AND depth > 0").drop("parent_conv_id").join(parents, "parent")
    return near.where("parent_conv_id IS NOT NULL OR depth = 0").select(*columns).unionByName(deep.select(*columns))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple]:
        for node, rows in groupby(read_rows(batches), key=lambda r: r.node):
            first, ids, size = None, [], 0
            for row in rows:
                if size > PIECE_CHARS:
                    yield node, first, ",".join(ids)
                    first, ids, size = None, [], 0
                first = row.conv_id if first is None else first
                ids.append(str(row.conv_id))
                size += len(ids[-1]) + 1
            yield node, first, ",".join(ids)

    yield from write_rows(pieces(), "node binary, first bigint, ids string")


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for node, rows in groupby(read_rows(batches), key=lambda r: r.node):
            digest = hashlib.sha256(next(rows).ids.encode())
            for row in rows:
                digest.update(b"," + row.ids.encode())
            yield node, digest.hexdigest()

    yield from write_rows(digests(), "node binary, ends_sha256 string")


def ending_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ascending ids joined by commas.

    The ids are joined in pieces by all tasks; one task then hashes a node's
    pieces in order, so a node where very many conversations end costs it a few
    long strings.
    """
    ends = paths.where("ends").select("node", "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _joined, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node binary, ends_sha256 string")
