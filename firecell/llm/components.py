"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.llm.session import settled


def _toward_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Rewire each node's neighbours to the smallest node among them.

    ``edges`` run from ``a`` to a smaller ``b``.  With ``both_ways`` a node
    rewires its larger neighbours, otherwise its smaller ones and itself.
    Minima are partially aggregated before the shuffle, so a node with very
    many neighbours never meets in one task.
    """
    if both_ways:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction and repeats do
    not matter, null ends and self-links are ignored.  Returns ``node`` and
    ``component`` for nodes that have a link, except that a component's
    smallest node may be left out: its label is itself.

    Alternates between rewiring larger and smaller neighbours until every
    component is a star around its minimum, which takes about the logarithm of
    the longest chain in rounds.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b AND a IS NOT NULL AND b IS NOT NULL").distinct())
    state = None
    while True:
        # In a finished forest of stars no node is both a centre and a leaf,
        # and each leaf has one centre; rewiring then changes nothing.
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = settled(_toward_minimum(_toward_minimum(edges, True), False))
