"""Mix sources to target weights over a number of output shards.

Each source's documents are dealt into blocks by hash, and the mix takes whole
blocks: as many passes over a source as its target allows, then a permuted
part of one more, and single documents of a last block to meet the target.  How many blocks of each source a shard gets is settled by a
splitting tree: at every node the blocks at hand are divided between the left
and the right half of the shards by drawing without replacement, which splits
all sources' quotas at once (a multivariate hypergeometric draw) and exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firecell.llm.session import prepare, settled

# Blocks per source.
BLOCKS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _chance(*parts: Column | str | int) -> Column:
    """A number that is random over its arguments and the same in every run."""
    return F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts))


def source_targets(sources: DataFrame, weights: list[int], most_passes: int) -> DataFrame:
    """Share all words among sources by weight, none above ``most_passes`` times its size.

    ``sources`` has ``source`` and ``source_size``, a row per source.  Weights
    repeat over the sources in code point order, null last.  Sources are
    filled from the one that reaches its limit first; the first that does not
    sets the level for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * most_passes
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (sources.withColumn("weight", weight)
            .withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("level", F.when(limit / F.col("weight") > F.col("level"), F.col("level")))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))).alias("target")))


def _block_copies(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How often the mix takes each block: every full pass, and in permuted
    order each block that still fits into what is then missing.

    The first block that does not fit is taken once more in part: its last
    copy is cut to ``part`` words, which is null for other blocks.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
                   _chance("source", "block", seed).alias("order"), "block", "words"))).alias("blocks"))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
               .withColumn("passes", passes.cast("int"))
               .withColumn("missing", F.col("target") - F.col("passes") * F.col("source_size")))
    start = F.struct(F.col("missing").alias("missing"), F.array().cast("array<int>").alias("more"))
    fitted = F.aggregate("blocks", start, lambda done, b: F.when(
        (b.words <= done.missing) & (b.words > 0),
        F.struct((done.missing - b.words).alias("missing"), F.array_append(done.more, F.lit(1)).alias("more")))
        .otherwise(F.struct(done.missing.alias("missing"), F.array_append(done.more, F.lit(0)).alias("more"))))
    fitted = sources.withColumn("fitted", fitted)
    left_out = F.filter(F.arrays_zip("blocks", F.col("fitted.more").alias("more")), lambda b: (b.more == 0) & (b.blocks.words > 0))
    rows = (fitted.withColumn("cut", F.when(F.col("fitted.missing") > 0, F.try_element_at(left_out, F.lit(1)).blocks.block))
            .select("source", "source_size", "target", "passes", "cut", F.col("fitted.missing").alias("rest"),
                    F.inline(F.arrays_zip("blocks", F.col("fitted.more").alias("more"))))
            .withColumn("part", F.when(F.col("blocks.block") == F.col("cut"), F.col("rest"))))
    return rows.select("source", "source_size", "target", "blocks.block", "part",
                       (F.col("passes") + F.col("more") + F.col("part").isNotNull().cast("int")).alias("copies"))


def _shard_quotas(copies: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source per shard, as the first and last of the source's
    permuted blocks that the shard draws."""
    urn = copies.select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    urn = urn.withColumn("low", F.lit(0)).withColumn("width", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("low", "width")
        drawn = F.row_number().over(node.orderBy(_chance("source", "block", "copy", seed, level), "source", "block", "copy"))
        left = F.floor(F.col("width") / 2).cast("int")
        urn = (urn.withColumn("drawn", drawn).withColumn("size", F.count(F.lit(1)).over(node)).withColumn("left", left)
               .withColumn("goes_left", F.col("drawn") * F.col("width") <= F.col("size") * F.col("left"))
               .select("source", "block", "copy", F.expr("if(goes_left OR width = 1, low, low + left)").alias("low"),
                       F.expr("CASE WHEN width = 1 THEN 1 WHEN goes_left THEN left ELSE width - left END").alias("width")))
    upto = Window.partitionBy("source").orderBy("low")
    return (urn.groupBy("source", "low").agg(F.count(F.lit(1)).alias("quota")).withColumn("last", F.sum("quota").over(upto))
            .select("source", F.col("low").alias("shard"), (F.col("last") - F.col("quota") + 1).alias("first"), "last"))


def mix_sources(docs: DataFrame, weights: list[int], shards: int = 16, most_passes: int = 3, seed: int = 17) -> DataFrame:
    """Choose how often each document is taken, and into which shards.

    Reads ``doc_id``, ``text`` and ``source``; a null source is a source of
    its own.  Returns ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words its source should give) and ``shards``,
    an array with one shard number per copy taken.  A source gives its target
    to within half a document; rows with the same ``doc_id`` go together.  Documents without words have size 0 and go
    with their block.  The same input gives the same mix.
    """
    prepare(docs.sparkSession)
    placed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                         F.pmod(_chance("doc_id", seed), F.lit(BLOCKS)).alias("block"))
    placed = settled(placed)
    blocks = settled(placed.groupBy("source", "block").agg(F.sum("size").alias("words")))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_passes)
    copies = settled(_block_copies(blocks, targets, seed))
    quotas = _shard_quotas(copies.where("copies > 0"), shards, seed)
    permuted = Window.partitionBy("source").orderBy(_chance("source", "block", "copy", seed, -1), "block", "copy")
    dealt = (copies.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
             .withColumn("rank", F.row_number().over(permuted)))
    quotas = quotas.withColumn("rank", F.explode(F.sequence("first", "last"))).select(F.col("source").alias("of"), "rank", "shard")
    drawn = (dealt.join(quotas, dealt.source.eqNullSafe(quotas.of) & (dealt["rank"] == quotas["rank"]))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).shard.alias("shards")))
    plan = (copies.join(drawn.withColumnRenamed("source", "of").withColumnRenamed("block", "nr"),
                        F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nr")), "left")
            .select(F.col("source").alias("from_source"), F.col("block").alias("from_block"), "source_size", "target", "part",
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))
    plan = settled(plan)
    columns = ("doc_id", "source", "size", "source_size", "target", "shards")
    same = F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("from_block"))
    # Of a block taken in part, documents are drawn until half of the next would not fit.
    in_block = placed.join(plan.where("part IS NOT NULL"), same).withColumn("draw", _chance("doc_id", seed, -2))
    upto = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    alike = F.sum("size").over(Window.partitionBy("source", "block", "draw"))
    cut = in_block.withColumn("fits", upto - alike / 2 <= F.col("part")).withColumn(
        "shards", F.when(F.col("fits"), F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.size("shards") - 1)))
    return placed.join(plan.where("part IS NULL"), same).select(*columns).unionByName(cut.select(*columns))


def shard_rows(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """One row per copy taken: ``shard``, ``place`` (sort a shard by it to shuffle it) and the document."""
    copies = mixed.select("doc_id", "source", "size", F.posexplode("shards").alias("copy", "shard"))
    return copies.select("shard", _chance("doc_id", "copy", seed).alias("place"), "doc_id", "source", "size")
