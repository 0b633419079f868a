"""The corpus operators over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.llm.contamination import find_contamination
from firecell.llm.domain_score import cross_entropy_difference
from firecell.llm.labelled_urls import labelled_urls
from firecell.llm.language_id import identify_language, train
from firecell.llm.mixing import mix_sources
from firecell.llm.near_duplicates import near_duplicates
from firecell.llm.repeated_passages import cut_repeated_passages
from firecell.llm.token_counts import count_tokens
from firecell.llm.toxicity import score_toxicity, train_chain
from firecell.llm.url_filter import judge_urls
from firecell.llm.vector_links import link_vectors
from firecell.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Tokens a training sequence holds.
TOKEN_LIMIT = 1024
# Categories in the order the chain predicts them.
TOXICITY_CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5
MIX_WEIGHTS = [1, 2, 3]
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def toxicity_scores(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Category probabilities of ``docs``, learned from the stored labels, and the verdict."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    labelled = read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    scores = score_toxicity(docs, train_chain(labelled, TOXICITY_CATEGORIES), TOXICITY_CATEGORIES)
    return scores.select("doc_id", F.col("low_quality").alias("low_quality_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= TOXIC_FROM).alias("toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(spark, read_table(spark, data_dir, "documents"), data_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    guesses = identify_language(docs, *train(docs.where("NOT held_out")))
    return guesses.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
                          "lang_pred", "score")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents sharing 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document left after cutting passages that occur earlier, as a digest."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.93."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, labelled_urls(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with where and how similar they are."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, by
    default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counts = count_tokens(read_table(spark, data_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
