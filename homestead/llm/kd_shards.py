"""Shards of near equal bytes from a k-d tree over document metadata.

Documents are points whose coordinates are text length, language and source.
The tree is cut at byte-weighted medians along the widest coordinate of each
node, until every leaf holds its share of all bytes. Documents of one length,
language or source so tend to lie together. Equal texts get one point and stay
together; a group of copies too large for that is spread over many points.

Rows are first summed into cells of equal coordinates. Their number is bounded
by the bins below, so the levels of the tree don't read the documents again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.staging import staged

#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Points with one value of a coordinate are told apart by a hash with so many values.
PLACES = 1024
#: Bins of each coordinate; names are hashed into theirs.
BINS = {"length": 256, "lang": 256, "origin": 1024}
#: A group of copies over this share of a shard is spread.
SPREAD_SHARE = 0.125


def _bin(name: Column, bins: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(name, F.lit(""))), F.lit(bins)).cast("int")


def _points(docs: DataFrame, shards: int) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("digest"),
            _bin(F.col("lang"), BINS["lang"]).alias("lang"),
            _bin(F.col("source"), BINS["origin"]).alias("origin"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    groups = rows.groupBy("digest").agg(
        F.min("lang").alias("lang"), F.min("origin").alias("origin"), F.sum("size").alias("group_bytes")
    )
    whole = rows.agg((F.sum("size") * SPREAD_SHARE / shards).alias("most"))
    spread = F.col("group_bytes") > F.col("most")
    length = F.least(F.floor(F.log2("size") * 8), F.lit(BINS["length"] - 1)).cast("int")
    return staged(
        rows.drop("lang", "origin")
        .join(groups, "digest")
        .join(F.broadcast(whole))
        .withColumn("length", length)
        .withColumn(
            "place",
            F.pmod(F.when(spread, F.xxhash64("digest", "row")).otherwise(F.xxhash64("digest")), F.lit(PLACES)).cast("int"),
        )
        .select("doc_id", "size", "text_crc32", "row", "place", *BINS),
        "document-points",
    )


def _tree(cells: DataFrame, shards: int) -> Column:
    """The shard of a point, as one expression over its coordinates.

    A node is named by its first shard and its number of shards. Only one row
    per node comes to the driver, fewer than there are shards.
    """
    cuts: dict[tuple[int, int], tuple[Column, int]] = {}

    def halves(first: int, n: int) -> tuple[tuple[int, int], tuple[int, int]]:
        return (first, n // 2), (first + n // 2, n - n // 2)

    def descend(value: Callable[[int, int], Column], first: int = 0, n: int = shards) -> Column:
        if (first, n) not in cuts:
            return value(first, n)
        key, cut = cuts[first, n]
        left, right = halves(first, n)
        return F.when(key <= cut, descend(value, *left)).otherwise(descend(value, *right))

    level = [(0, shards)]
    while level := [node for node in level if node[1] > 1]:
        at = cells.select("*", descend(lambda first, n: F.lit(first)).alias("node"))
        spread = at.groupBy("node").agg(*((F.max(d) - F.min(d)).alias(d) for d in BINS)).collect()
        widest = {r["node"]: max(BINS, key=lambda d: (r[d] / BINS[d], d)) for r in spread}
        keys = {first: F.col(widest.get(first, "length")) * PLACES + F.col("place") for first, _ in level}
        order = Window.partitionBy("node").orderBy("key")
        found = (
            cells.select(
                descend(lambda first, n: F.lit(first)).alias("node"),
                descend(lambda first, n: keys.get(first, F.lit(0))).alias("key"),
                descend(lambda first, n: F.lit((n // 2) / n)).alias("share"),
                "bytes",
            )
            .groupBy("node", "share", "key")
            .agg(F.sum("bytes").alias("bytes"))
            .withColumn("middle", F.sum("bytes").over(order) - F.col("bytes") / 2)
            .withColumn("goal", F.sum("bytes").over(Window.partitionBy("node")) * F.col("share"))
            .groupBy("node")
            .agg(F.max(F.when(F.col("middle") <= F.col("goal"), F.col("key"))).alias("cut"))
        )
        medians = {r["node"]: r["cut"] for r in found.collect()}
        for first, n in level:
            cut = medians.get(first)
            cuts[first, n] = keys[first], -1 if cut is None else cut
        level = [half for node in level for half in halves(*node)]
    return descend(lambda first, n: F.lit(first))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes and 8 more; null text has none),
    text_crc32, shard and slot, the row's place in its shard, without gaps from
    0. Nulls in lang or source count as empty names. A single document larger
    than a shard's share stays whole.
    """
    points = _points(docs, shards)
    cells = staged(points.groupBy("place", *BINS).agg(F.sum("size").alias("bytes")), "document-cells")
    placed = points.withColumn("shard", _tree(cells, shards).cast("int"))
    part = Window.partitionBy("shard", "part")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PLACES)))
    starts = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    return (
        placed.withColumn("place", F.row_number().over(part.orderBy("row")) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
