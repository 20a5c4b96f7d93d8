"""Groups of documents with similar word shingles, by PartEnum signatures.

Two sets that are similar enough differ in few elements. The domain of shingles
is cut into more partitions than that, so some partitions hold the same
elements in both sets. A signature is the content of one partition, for sets of
one size band. Sets that can be similar agree in all but ``k`` signatures, so
it is enough to index the first ``k + 1`` signatures of each set in any common
order. Signatures known to be frequent come last in that order, which keeps
widely shared passages out of the index without losing a pair.

In each group with a common signature all members are first compared with the
member closest to the others, which joins most near copies. Only members that
this leaves in other components are then compared with the rest of their group,
in blocks of bounded size, so neither step lists all pairs of a group. These
comparisons use short histograms, whose distance is never more than that of the
sets; the few pairs that pass are compared exactly by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.components import connected_components
from homestead.llm.shingles import mixed, shingle_set
from homestead.llm.staging import staged
from homestead.shipping import ship_package

#: Partitions of the domain for each element of the largest set in a band.
PARTITIONS = 0.3
#: Frequent signatures and repeated sets that tasks are told of, at most. They only set the order of work.
TOLD = 100_000
#: Occurrences from which a task reports a signature, and from which a signature or set counts as frequent.
REPORTED, FREQUENT = 4, 16
#: Documents that a task compares others with at once.
BLOCK = 256
_FLUSH = 4_000_000
#: Counts in the histogram of a set.
COUNTS = 512


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a sorted set."""
    places = np.arange(len(shingles), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mixed(np.atleast_1d(mixed(shingles + places).sum(dtype=np.uint64)))[0].astype(np.int64))


def most_apart(size: int, largest: int, percent: int) -> int:
    """Elements in which a set differs at most from a similar one of up to ``largest`` elements."""
    return (100 - percent) * (size + min(largest, 100 * size // percent)) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size band that a set takes part in: ``k``, its signatures, and which are of empty partitions.

    Bands double in size. A set is in its own band, and in the next one if a
    set there can be similar.
    """
    size = len(shingles)
    band = size.bit_length()
    for largest in ((1 << band) - 1, (1 << band + 1) - 1):
        least = (largest + 1) // 2
        if size < least and 100 * size < percent * least:
            continue
        apart = most_apart(size, largest, percent)
        if not apart and size >= least:
            continue  # only equal sets are similar, and those have one key
        parts = int(PARTITIONS * largest) + 2
        where = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(where, kind="stable")
        counts = np.bincount(where, minlength=parts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(largest))[order], dtype=np.uint64)])
        ends = np.cumsum(counts)
        content = sums[ends] - sums[ends - counts]
        yield apart, mixed(content + np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(largest)), counts == 0


def histogram(shingles: np.ndarray) -> bytes:
    """Elements in each of ``COUNTS`` parts of the domain, 255 at most."""
    return np.minimum(np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=COUNTS), 255).astype(np.uint8).tobytes()


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of kind 0: a document's number of shingles, set key and histogram. Of kind 1: a signature's count within a task."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen, size = ["kind", "id", "n", "key", "counts", "doc_id"], [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *seen]), return_counts=True)
            found, n = found[n >= REPORTED].view(np.int64), n[n >= REPORTED]
            return pa.RecordBatch.from_arrays([pa.array(np.ones(len(n), np.int32)), pa.nulls(len(n), pa.int64()), pa.array(n), pa.array(found), pa.nulls(len(n), pa.binary()), pa.nulls(len(n), pa.int64())], names)

        for batch in batches:
            sets = [shingle_set(t.as_py() or b"", width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.zeros(len(sets), np.int32)),
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(map(set_key, sets), pa.int64()),
                    pa.array(map(histogram, sets), pa.binary()),
                    batch.column(2),
                ],
                names,
            )
            for shingles in {set_key(s): s for s in sets}.values():
                for _, found, empty in signatures(shingles, percent):
                    seen.append(found[~empty])
                    size += len(found)
            if size > _FLUSH:
                yield counted()
                seen.clear()
                size = 0
        yield counted()

    return docs.mapInArrow(profile, "kind int, id long, n long, key long, counts binary, doc_id long")


def _frequent(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys of a table with ``key`` and ``n``, sorted, with a value of each."""
    top = rows.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "key").limit(TOLD).select("key", value).collect()
    found = np.array([tuple(r) for r in top], np.int64).reshape(-1, 2)
    return tuple(found[np.argsort(found[:, 0])].T)


def _look_up(told: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: int) -> np.ndarray:
    known, values = told
    if not len(known):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


def _indexed(docs: DataFrame, width: int, percent: int, frequent, copied) -> DataFrame:
    """Rows of signature, set key, set size, and how many frequent signatures the set has (in thousandths)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            columns, done = ([], [], [], []), set()
            for doc_id, text in zip(ids, batch.column(1)):
                shingles = shingle_set(text.as_py() or b"", width)
                key = set_key(shingles)
                first = _look_up(copied, np.array([key]), -1)[0]
                if key in done or not len(shingles) or (first != -1 and first != doc_id):
                    continue
                done.add(key)
                for apart, found, empty in signatures(shingles, percent):
                    often = np.where(empty, np.iinfo(np.int64).max, _look_up(frequent, found.view(np.int64), 0))
                    chosen = found[np.lexsort((found, often))[: apart + 1]]
                    common = int(1000 * ((often > 0) & ~empty).sum() // max(1, (~empty).sum()))
                    for column, values in zip(columns, (chosen.view(np.int64), np.full(len(chosen), key), np.full(len(chosen), len(shingles)), np.full(len(chosen), common))):
                        column.append(values)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64)) for c in columns], ["signature", "vertex", "n", "common"]
                )

    return docs.mapInArrow(index, "signature long, vertex long, n long, common long")


def _blocks(items: DataFrame, values: DataFrame) -> DataFrame:
    """``items`` with ``values`` of their vertices: part by part, targets first."""
    return items.join(values, "vertex").repartition("group", "part").sortWithinPartitions("group", "part", "query")


def _near_pairs(items: DataFrame, histograms: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a query and a target of its part that can be similar by their histograms.

    ``items`` has group, part, query, vertex and label. Each query is compared
    with all targets of its part that have another label.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, targets, table = None, [], None
        for batch in batches:
            pairs = [np.empty((2, 0), np.int64)]
            for group, part, query, vertex, label, n, counts in zip(
                *(batch.column(c).to_pylist() for c in ("group", "part", "query", "vertex", "label", "n", "counts"))
            ):
                if (group, part) != block:
                    block, targets, table = (group, part), [], None
                if not query:
                    targets.append((vertex, n, label, np.frombuffer(counts, np.uint8)))
                    continue
                if not targets:
                    continue
                if table is None:
                    vertices, sizes, labels = (np.array([t[i] for t in targets]) for i in range(3))
                    table = np.stack([t[3] for t in targets]).astype(np.int16)
                apart = np.abs(table - np.frombuffer(counts, np.uint8)).sum(1)
                near = vertices[((100 + percent) * apart <= (100 - percent) * (n + sizes)) & (labels != label)]
                pairs.append(np.stack([np.minimum(near, vertex), np.maximum(near, vertex)]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(pairs, 1))), ["a", "b"])

    return _blocks(items, histograms).mapInArrow(compare, "a long, b long").distinct()


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, target = None, None
        for batch in batches:
            links = []
            for group, part, query, vertex, text in zip(*(batch.column(c).to_pylist() for c in ("group", "part", "query", "vertex", "text"))):
                shingles = shingle_set(text, width)
                if set_key(shingles) != vertex:
                    continue
                if not query:
                    block, target = (group, part), shingles
                elif (group, part) == block:
                    common = len(np.intersect1d(target, shingles, True))
                    if 100 * common >= percent * (len(target) + len(shingles) - common):
                        links.append((group, vertex))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return _blocks(_stars(pairs.select(F.col("a").alias("leader"), F.col("b").alias("vertex"))), texts).mapInArrow(compare, "a long, b long")


def _stars(pairs: DataFrame) -> DataFrame:
    """Items that compare each vertex with its leader."""
    queries = _in_parts(pairs, "leader").select(F.col("leader").alias("group"), "part", F.lit(True).alias("query"), "vertex", F.col("vertex").alias("label"))
    leaders = queries.select("group", "part").distinct().select("group", "part", F.lit(False).alias("query"), F.col("group").alias("vertex"), F.col("group").alias("label"))
    return queries.union(leaders)


def _in_parts(members: DataFrame, group: str) -> DataFrame:
    """Deal each group's rows into parts of about ``BLOCK`` rows; adds ``parts``, their number, and ``part``."""
    parts = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    return members.join(parts, group).withColumn("part", F.pmod(F.xxhash64("vertex"), F.col("parts")).cast("int"))


def _verified(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare pairs of set keys by one document's text for each."""
    pairs = staged(pairs, "near-pairs")
    vertices = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    first = profiles.join(vertices, "key").groupBy(F.col("key").alias("vertex")).agg(F.min("id").alias("id"))
    texts = docs.join(first, "id").select("vertex", "text").dropDuplicates(["vertex"])
    return staged(_links(pairs, texts, width, percent), "similar-links")


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of word shingles are similar.

    A set has the distinct runs of ``width`` words; a text with fewer words is
    one shingle, and one without words or null has none and is linked with
    nothing. Two documents are linked when they have at least ``percent`` per
    cent of their joint shingles in common. Returns a row for each row of
    ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to. A null doc_id never names a component unless all its ids are null.
    """
    ship_package(docs.sparkSession)
    # Rows are told apart by id and text, as an id can be null or have several texts.
    row, number = F.xxhash64("doc_id", "text").alias("id"), F.col("doc_id").cast("long").alias("doc_id")
    docs = docs.select(row, F.col("text").cast("binary").alias("text"), number)
    profiles = staged(_profiles(docs, width, percent), "shingle-profiles")
    docs = docs.drop("doc_id")
    counts = profiles.where("kind = 1").groupBy("key").agg(F.sum("n").alias("n"))
    profiles = profiles.where("kind = 0").drop("kind")
    copies = profiles.where("n > 0").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    index = _indexed(docs, width, percent, _frequent(counts, "n"), _frequent(copies, "id"))

    by_signature = Window.partitionBy("signature").orderBy(F.desc("common"), "vertex")
    members = staged(
        index.select("*", F.first("vertex").over(by_signature).alias("leader"), F.first("n").over(by_signature).alias("leader_n")).where("vertex <> leader").distinct(),
        "shared-signatures",
    )
    pairs = members.where(100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")).select("leader", "vertex").distinct()
    everyone = members.select("signature", "vertex").union(members.select("signature", "leader")).distinct()
    histograms = staged(
        profiles.join(everyone.select(F.col("vertex").alias("key")).distinct(), "key")
        .groupBy(F.col("key").alias("vertex"))
        .agg(F.first("n").alias("n"), F.first("counts").alias("counts")),
        "set-histograms",
    )
    links = _verified(_near_pairs(_stars(pairs), histograms, percent), profiles, docs, width, percent)

    labels = connected_components(links)
    label = F.coalesce("label", F.col("vertex"))
    labelled = everyone.join(labels, "vertex", "left").select("signature", "vertex", label.alias("label"))
    # Groups with the same members need one comparison; pairs have had theirs.
    open_groups = (
        labelled.groupBy("signature")
        .agg(F.count("*").alias("n"), F.min("label").alias("least"), F.max("label").alias("most"), F.bit_xor(F.xxhash64("vertex")).alias("members"), F.mode("label", True).alias("main"))
        .where("n > 2 and least <> most")
        .groupBy("n", "members")
        .agg(F.min_by("main", "signature").alias("main"), F.min("signature").alias("signature"))
        .select("signature", "main")
    )
    rest = staged(_in_parts(labelled.join(open_groups, "signature"), "signature"), "open-groups")
    targets = rest.select(F.col("signature").alias("group"), "part", F.lit(False).alias("query"), "vertex", "label")
    queries = rest.where("label <> main").select(
        F.col("signature").alias("group"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("query"), "vertex", "label"
    )
    more = _verified(_near_pairs(targets.union(queries), histograms, percent), profiles, docs, width, percent)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    labelled = profiles.join(labels, F.col("key") == F.col("vertex"), "left").withColumn("label", F.coalesce("label", "key"))
    first = labelled.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("n") == 0
    return labelled.join(first, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that links connect, all columns as they were.

    Rows are told apart by a hash of doc_id and text, so null and repeated ids
    do no harm; the row with the smallest hash stays. Whole rows that repeat
    stay or go together. Documents without words stay.
    """
    row = F.xxhash64("doc_id", "text")
    groups = group_similar(docs.select(row.alias("doc_id"), "text"), width, percent)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, row == F.col("gone"), "left_anti")
