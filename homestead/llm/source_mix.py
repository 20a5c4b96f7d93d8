"""Mix sources to target weights by exact quotas of permuted blocks.

Every source is cut into blocks by a hash of doc_id, which permutes its
documents. A source's target is met by whole passes over it, then by a prefix
of its permuted fine blocks and one more fine block that fills the gap best, so
the words taken miss the target by less than one small block.

Drawn blocks go to output shards by a splitting tree: at each node the blocks
are put in random order and the first half goes left. The number of blocks that
each source sends left then follows the multivariate hypergeometric
distribution, every shard gets an equal number of blocks, and no block is drawn
twice. Tables of blocks are bounded by the settings below and the number of
sources, not by the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.staging import staged

#: Sources in code point order weigh these, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: No document is taken more often than this.
MOST_PASSES = 2
#: Fine blocks in a source; the permuted order of documents has so many places.
FINE_BLOCKS = 1 << 16
#: Blocks that all sources are dealt in together, about; each source has one at least.
DEALT_BLOCKS = 2048
#: The tree has two to this power leaves, the output shards.
SHARD_LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(FINE_BLOCKS)).cast("int")


def source_targets(sources: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Targets are in proportion to the weights and stop at ``MOST_PASSES`` times a
    source's size. In order of the level at which they stop, a source is full if
    what earlier ones leave, shared by weight, would exceed its limit. The share of
    the first source that isn't full is the largest one that keeps to a limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    limit = F.col("source_size") * MOST_PASSES
    stops = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = stops.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    rest = F.col("all_words") - F.coalesce(F.sum(limit).over(before), F.lit(0))
    heavy = F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share")))
    return (
        sources.withColumn("weight", weight)
        .withColumn("all_words", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("share", rest / heavy)
        .withColumn("level", level.over(everything))
        .withColumn(
            "target",
            F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))),
        )
        .select("source", "source_size", "target")
    )


def _quotas(fine: DataFrame) -> DataFrame:
    """For each source: size, target, whole passes, and which fine blocks one more pass takes."""
    sources = fine.groupBy("source").agg(F.sum("words").alias("source_size"))
    order = Window.partitionBy("source").orderBy("place")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    named = source_targets(sources).withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int"))
    named = named.withColumn("open", F.col("target") - F.col("passes") * F.col("source_size"))
    reach = (
        fine.join(named.select("source", "open").withColumnRenamed("source", "name"), F.expr("source <=> name"))
        .withColumn("upto", F.sum("words").over(order))
        .withColumn("fits", F.col("upto") <= F.col("open"))
    )
    cut = reach.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.lit(-1)).alias("last"),
        F.first("open").alias("open"),
        F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0)).alias("got"),
    )
    cut = cut.select(F.col("source").alias("name"), "last", (F.col("open") - F.col("got")).alias("gap"))
    miss = F.abs(F.col("words") - F.col("gap"))
    filler = (
        fine.join(cut, F.expr("source <=> name"))
        .groupBy("source")
        .agg(
            F.first("last").alias("last"),
            F.min(
                F.when(
                    (F.col("place") > F.col("last")) & (miss < F.col("gap")), F.struct(miss, F.col("place"))
                )
            )["place"].alias("filler"),
        )
        .withColumnRenamed("source", "name")
    )
    return named.join(filler, F.expr("source <=> name")).drop("name", "open")


def _shards(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """For each source, the shard of every block in every pass, as an array."""
    whole = F.greatest(F.sum("source_size").over(Window.partitionBy(F.lit(1))), F.lit(1))
    blocks = F.greatest(F.ceil(F.col("source_size") / whole * DEALT_BLOCKS), F.lit(1)).cast("int")
    counted = quotas.withColumn("blocks", blocks)
    nodes = counted.select(
        "source",
        F.explode(F.sequence(F.lit(0), F.col("blocks") * (MOST_PASSES + 1) - 1)).alias("block"),
        F.lit(0).alias("shard"),
    )
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block"), "source", "block"))
        right = (drawn > F.ceil(F.count("*").over(node) / 2)).cast("int")
        nodes = nodes.withColumn("shard", F.col("shard") * 2 + right)
    dealt = nodes.groupBy(F.col("source").alias("name")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "shard"))), lambda x: x["shard"]).alias("shards")
    )
    return counted.join(dealt, F.expr("source <=> name")).drop("name")


def plan_mix(docs: DataFrame, seed: int = 0, levels: int = SHARD_LEVELS) -> DataFrame:
    """``doc`` (the whole row as a struct) with size, source_size, target, taken and ``shards``.

    ``shards`` has the output shard of each time the document is taken, so its
    length is the number of copies. Null text has size 0; documents without
    words are taken as often as their block. A null source is a source of its
    own and comes last. Documents that share an id are taken or left together.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        _place(F.col("doc_id"), seed).alias("place"),
    )
    fine = staged(sized.groupBy("source", "place").agg(F.sum("size").alias("words")), "mix-blocks")
    plan = staged(_shards(_quotas(fine), levels, seed), "mix-plan").withColumnRenamed("source", "name")
    extra = (F.col("place") <= F.col("last")) | F.coalesce(F.col("place") == F.col("filler"), F.lit(False))
    copies = F.col("passes") + (extra & (F.col("passes") < MOST_PASSES)).cast("int")
    block = F.floor(F.col("place") * F.col("blocks") / FINE_BLOCKS).cast("int")
    return (
        sized.join(plan, F.expr("source <=> name"))
        .withColumn("copies", copies)
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.transform(
                F.slice(F.array(*map(F.lit, range(MOST_PASSES))), F.lit(1), F.col("copies")),
                lambda turn: F.get(F.col("shards"), turn * F.col("blocks") + block),
            ).alias("shards"),
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 0, levels: int = SHARD_LEVELS) -> DataFrame:
    """The mix itself: documents repeated as often as taken, by shard in shuffled order."""
    copies = plan_mix(docs, seed, levels).select("doc", F.posexplode("shards").alias("turn", "shard"))
    ordered = copies.withColumn("rank", F.xxhash64(F.lit(seed), F.col("doc.doc_id"), "turn"))
    return ordered.repartition("shard", F.pmod("rank", F.lit(64))).sortWithinPartitions("shard", "rank").select("doc.*")
