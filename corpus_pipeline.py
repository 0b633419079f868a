"""Prepare a document table for training: filter, de-duplicate, decontaminate, mix.

Each stage takes the session, the documents the stage before it kept, and the
folder of stored tables (labels, benchmark), and returns the documents that go
on.  ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.llm.contamination import find_contamination
from firecell.llm.mixing import mix_sources, shard_rows
from firecell.llm.near_duplicates import near_duplicates
from firecell.llm.queries import MIX_WEIGHTS, toxicity_scores
from firecell.llm.repeated_passages import cut_repeated_passages
from firecell.session import scratch_path
from firecell.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents found toxic."""
    return docs.join(toxicity_scores(spark, docs, sf_dir).where("toxic").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document of each group of near-duplicates.

    Of rows that share both ``doc_id`` and text, one stays.  Rows without a
    ``doc_id`` cannot be told apart and all stay.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus, and drop documents of nothing else."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    cut = cut_repeated_passages(docs.select("doc_id", "text", others), carry="others")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("others.n_chars"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return cut.where("n_removed = 0 OR n_removed < n_words").select(
        *(own.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into training shards by source weight.

    One row per copy taken: the document with ``shard`` and ``place``; a shard
    sorted by ``place`` is in random order.  Rows that share ``doc_id`` and
    source, or have no ``doc_id``, are taken together.  The documents' own
    columns of these names, if any, are replaced.
    """
    taken = shard_rows(mix_sources(docs, MIX_WEIGHTS)).select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_from"), "shard", "place").distinct()
    same = docs.doc_id.eqNullSafe(taken.taken_id) & docs.source.eqNullSafe(taken.taken_from)
    kept = [docs[c] for c in docs.columns if c.lower() not in ("shard", "place")]
    return docs.join(taken, same).select(*kept, taken.shard, taken.place)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the mixed shards."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
