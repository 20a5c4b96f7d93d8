"""Fingerprints of documents by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where chunks end, so an edit
changes only the chunks around it. Each chunk gives one character. A
fingerprint has two signatures, at a block size and at its double, chosen so
that about 64 characters cover the text. Fingerprints are compared where their
block sizes agree, by the edits between signatures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.shipping import ship_package

#: Bytes that the rolling hash sees, the smallest block, and characters in a signature at most.
CONTEXT, LEAST_BLOCK, LONGEST = 7, 3, 64
#: Signatures without a common run of so many characters count as unlike.
COMMON_RUN = 5
#: Documents in a run that one task reads in order, at most about.
RUN_ROWS = 50_000
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _signature(ends: np.ndarray, weighed: np.ndarray, size: int) -> str:
    """One character for each chunk; ``weighed`` has sums of position-weighted bytes."""
    ends = ends[: LONGEST - 1]
    bounds = np.append(ends, size) if not len(ends) or ends[-1] < size else ends
    firsts = np.append(0, bounds[:-1])
    # The sum of bytes times their distance from the chunk's end depends on the chunk alone.
    plain, ranked = weighed
    total = plain[bounds] - plain[firsts]
    placed = bounds.astype(np.uint32) * total - (ranked[bounds] - ranked[firsts])
    return _LETTERS[_mixed(placed * np.uint32(0x9E3779B1) + total) & np.uint32(63)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """``block:signature:signature at the double block``; empty text gives empty signatures."""
    size = len(text)
    if not size:
        return f"{LEAST_BLOCK}::"
    data = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    rolling = data.copy()
    for back in range(1, CONTEXT):
        rolling[back:] += data[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    rolling = _mixed(rolling)
    plain = np.zeros(size + 1, np.uint32)
    np.cumsum(data, out=plain[1:], dtype=np.uint32)
    ranked = np.zeros(size + 1, np.uint32)
    np.cumsum(data * np.arange(size, dtype=np.uint32), out=ranked[1:], dtype=np.uint32)
    block = LEAST_BLOCK
    while block * LONGEST < size:
        block *= 2
    # A place that ends a chunk at a block size also does so at half of it.
    ends = np.flatnonzero(rolling % np.uint32(LEAST_BLOCK) == 0) + 1
    level = rolling[ends - 1] // np.uint32(LEAST_BLOCK)

    def at(block: int) -> np.ndarray:
        return ends[level % np.uint32(block // LEAST_BLOCK) == 0]

    while block > LEAST_BLOCK and len(at(block)) < LONGEST // 2:
        block //= 2
    return f"{block}:{_signature(at(block), (plain, ranked), size)}:{_signature(at(block * 2), (plain, ranked), size)}"


def common_characters(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit for each character of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every = row = (1 << len(a)) - 1
    for c in b:
        both = row & places.get(c, 0)
        row = ((row + both) | (row - both)) & every
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """1 less the share of characters to insert or delete between two fingerprints, from 0 to 1."""
    if a == b:
        return 1.0
    (m, *x), (n, *y) = a.split(":"), b.split(":")
    sides = {int(m) << i: s for i, s in enumerate(x)}
    best = 0.0
    for i, other in enumerate(y):
        if (own := sides.get(int(n) << i)) and other:
            run = min(COMMON_RUN, len(own), len(other))
            if {own[j : j + run] for j in range(len(own) - run + 1)} & {other[j : j + run] for j in range(len(other) - run + 1)}:
                best = max(best, 2 * common_characters(own, other) / (len(own) + len(other)))
    return best


def _run_bounds(docs: DataFrame, runs: int) -> list[int]:
    """Ids that start a run: evenly spaced ones of a hashed sample, eight for each run."""
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    sample = sorted(r[0] for r in ids.orderBy(F.xxhash64("doc_id")).limit(8 * runs).collect())
    return sample[8::8] if len(sample) == 8 * runs else sample[1 :: max(1, len(sample) // runs)]


def _dealt_in_runs(docs: DataFrame) -> DataFrame:
    """Texts in runs of neighbouring doc_ids, one run to a partition, in order.

    The first document of each run also comes last in the run before it, marked
    as ``tail``, and the very first one at the end of the last run. So every
    document meets the next one in its own task, and texts are shuffled once.
    """
    spark = docs.sparkSession
    counted = docs.agg(F.count("*"), F.min("doc_id")).first()
    runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counted[0] // RUN_ROWS)
    bounds = np.array(_run_bounds(docs, runs), np.int64)
    last, least = len(bounds), counted[1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            run = np.where(known, np.searchsorted(bounds, ids, "right"), last)
            first = np.flatnonzero(known & np.isin(ids, bounds))
            very_first = np.flatnonzero(known & (ids == least) if least is not None else ~known)
            rows = np.concatenate([np.arange(len(ids)), first, very_first])
            runs = np.concatenate([run, run[first] - 1, np.full(len(very_first), last)])
            tail = np.arange(len(rows)) >= len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs, pa.int32()), pa.array(tail), *(c.take(pa.array(rows)) for c in batch.columns)],
                ["run", "tail", "doc_id", "text"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        rows.mapInArrow(deal, "run int, tail boolean, doc_id long, text string")
        .repartitionById(last + 1, F.col("run"))
        .sortWithinPartitions("run", "tail", F.col("doc_id").asc_nulls_last(), "text")
    )


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced.

    The last half of the code points, rounded down, gives way to as many from
    the start of the next document by doc_id; the last document is followed by
    the first. Null ids come last, and rows that share an id follow each other
    by text. Null text is empty. Returns doc_id, n_chars, fingerprint,
    edited_text, edited_fingerprint, near_edited and near_next.
    """
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "fingerprint", "edited_text", "edited_fingerprint", "near_edited", "near_next"]
        before = None
        for batch in batches:
            out = []
            for run, tail, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text.encode())
                if before and before[0] == run and not before[1]:
                    _, _, earlier, start, printed = before
                    half = len(start) // 2
                    edited = start[: len(start) - half] + text[:half]
                    new = fingerprint(edited.encode())
                    out.append((earlier, len(start), printed, edited, new, likeness(printed, new), likeness(printed, own)))
                before = (run, tail, doc_id, text, own)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return _dealt_in_runs(docs).mapInArrow(
        compare,
        "doc_id long, n_chars long, fingerprint string, edited_text string, edited_fingerprint string, near_edited double, near_next double",
    )
