"""Phrases whose words stand together more often than chance would have it.

Phrases are found by Rabin-Karp fingerprints. The words of a portion of text
lie in one buffer, and prefix sums of a polynomial over its bytes give the
fingerprint of any run of words from two places. Fingerprints are counted over
all documents, first of words, then of pairs and so on. A phrase
can only be frequent if everything inside it is, so each count leaves out what
the one before has shown to be rare.

What is frequent is handed on as a bitmap of fixed size, whatever the number of
phrases. Marks that two fingerprints share cost some work and change nothing:
the last pass reads the frequent phrases from the text, compares every occurrence
with the text of the first one, and counts them by text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.shingles import mixed
from homestead.llm.staging import staged
from homestead.shipping import ship_package

LONGEST = 5
#: Size of the bitmap of frequent phrases, as a power of two (16 MB).
FILTER_BITS = 27
#: Bytes of text worked on at once; fingerprints and distinct phrases kept back to be counted together.
_PORTION, _PENDING, _PHRASES = 1 << 20, 1 << 20, 300_000
#: Tasks of the last pass for each core.
TASKS_PER_CORE = 2

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK


def _powers_upto(base: int, n: int) -> np.ndarray:
    while len(_powers[base]) < n:
        known = _powers[base]
        _powers[base] = np.append(known, known * np.uint64(pow(base, len(known), 1 << 64)))
    return _powers[base][:n]


@dataclass
class Words:
    """Words of a portion of text in one language.

    ``letters`` holds each word followed by one space, ``starts`` and ``ends`` the
    words' places in it. Words of one piece of text have the same number in ``piece``.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    sums: np.ndarray
    seed: np.uint64

    def phrases(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words within a piece."""
        n = max(0, len(self.starts) - length + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1 :])

    def fingerprints(self, firsts: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the phrases that begin at ``firsts``."""
        begin, end = self.starts[firsts], self.ends[firsts + (length - 1)]
        there = _powers_upto(_INVERSE, len(self.sums))[begin]
        return mixed((self.sums[end] - self.sums[begin]) * there + self.seed)


def split_words(texts: list[str], lang: str) -> Words:
    """The texts' words with A-Z lower-cased; a text's end also ends a piece."""
    data = np.frombuffer("\n".join([*texts, ""]).encode().lower(), np.uint8)
    kind = _KIND[data]
    letter = np.concatenate([[False], kind == 0])
    first = letter[1:] & ~letter[:-1]
    letters = data[letter[1:] | letter[:-1]].copy()
    letters[_KIND[letters] > 0] = 32
    ends = np.flatnonzero(letters == 32)
    starts = np.append(0, ends[:-1] + 1) if len(ends) else ends
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_VALUES[letters] * _powers_upto(_BASE, len(letters)), out=sums[1:])
    seed = np.uint64(int.from_bytes(lang.encode()[:64], "little") * _BASE % (1 << 64))
    return Words(letters, starts, ends, np.cumsum(kind == _BREAK)[first], sums, seed)


def portions(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """Words of a batch with ``lang`` and ``text``, by language and in portions of bounded size."""
    by_lang: dict[str, list[str]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        by_lang.setdefault(lang, []).append(text)
    for lang, texts in by_lang.items():
        first = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _PORTION or i + 1 == len(texts):
                yield lang, split_words(texts[first : i + 1], lang)
                first, size = i + 1, 0


def marked(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their mark in the bitmap."""
    place = fingerprints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _may_be_frequent(words: Words, length: int, bitmap: np.ndarray) -> np.ndarray:
    """First words of the phrases whose first and last ``length - 1`` words are marked."""
    firsts = words.phrases(length)
    if length == 1:
        return firsts
    parts = words.phrases(length - 1)
    fine = np.zeros(len(words.starts), bool)
    fine[parts] = marked(bitmap, words.fingerprints(parts, length - 1))
    return firsts[fine[firsts] & fine[firsts + 1]]


def count_fingerprints(texts: DataFrame, length: int, bitmap: Broadcast) -> DataFrame:
    """``phrase`` (fingerprint) and ``n`` of the phrases that may be frequent, in parts to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["phrase", "n"])

        for batch in batches:
            for _, words in portions(batch):
                waiting.append(words.fingerprints(_may_be_frequent(words, length, bitmap.value), length))
                size += len(waiting[-1])
                if size > _PENDING:
                    yield counted()
                    size = 0
        if waiting:
            yield counted()

    return texts.mapInArrow(count, "phrase long, n long")


def frequent_bitmap(counts: DataFrame, least: int) -> np.ndarray:
    """Marks of all fingerprints counted at least ``least`` times. Spark makes it in parts of 4 kB."""
    frequent = counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = frequent.select((F.shiftrightunsigned("phrase", 64 - FILTER_BITS) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def same_as_first(words: Words, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each phrase has the same text as the one at place ``first`` of the list."""
    same = end - begin == (end - begin)[first]
    rows = np.flatnonzero(same & (first != np.arange(len(first))))
    lengths = (end - begin)[rows]
    if len(rows):
        offsets = np.cumsum(lengths) - lengths
        steps = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
        equal = words.letters[np.repeat(begin[rows], lengths) + steps] == words.letters[np.repeat(begin[first[rows]], lengths) + steps]
        same[rows] = np.logical_and.reduceat(equal, offsets)
    return same


def marked_phrases(words: Words, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, first words and fingerprints of the phrases that are marked, as is everything inside them.

    A mark alone also lets rare phrases through, the more of them the more phrases are frequent.
    """
    fine = np.ones(len(words.starts) + 1, bool)
    for length in range(1, LONGEST + 1):
        firsts = words.phrases(length)
        firsts = firsts[fine[firsts] & fine[firsts + 1]]
        prints = words.fingerprints(firsts, length)
        kept = marked(bitmap, prints)
        firsts = firsts[kept]
        yield length, firsts, prints[kept]
        fine[:] = False
        fine[firsts] = True


def phrase_texts(words: Words, bitmap: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """Texts of the marked phrases, with how often each one occurs."""
    text = words.letters.data
    for length, firsts, prints in marked_phrases(words, bitmap):
        begin, end = words.starts[firsts], words.ends[firsts + (length - 1)]
        _, first, group = np.unique(prints, return_index=True, return_inverse=True)
        same = same_as_first(words, begin, end, first[group])
        others = np.flatnonzero(~same)
        counts = np.append(np.bincount(group[same], minlength=len(first)), np.ones(len(others), np.int64))
        places = np.append(first, others)
        for a, b, n in zip(begin[places].tolist(), end[places].tolist(), counts.tolist()):
            yield bytes(text[a:b]), n


def count_phrases(texts: DataFrame, bitmap: Broadcast) -> DataFrame:
    """``lang``, text and ``n`` of all marked phrases, in parts to be added up.

    The empty phrase stands for all words of a language. Each task gives a row for nearly
    every frequent phrase. So there are as many tasks as keep all cores busy, and not
    more of them for more text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            found.clear()

        for batch in batches:
            for lang, words in portions(batch):
                counts = found.setdefault(lang, Counter())
                counts[b""] += len(words.starts)
                for phrase, n in phrase_texts(words, bitmap.value):
                    counts[phrase] += n
                if sum(map(len, found.values())) > _PHRASES:
                    yield from counted()
        yield from counted()

    tasks = TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInArrow(count, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Words and phrases of up to five words that a language has ``least`` times or more.

    Returns ``lang``, ``phrase`` (words joined by one space), ``words`` (their number)
    and ``n``. The row with no words counts all words of the language.
    """
    ship_package(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bitmap = share(np.zeros(1 << (FILTER_BITS - 3), np.uint8))
    for length in range(1, LONGEST + 1):
        longer = share(bitmap.value | frequent_bitmap(count_fingerprints(texts, length, bitmap), least))
        bitmap.unpersist()
        bitmap = longer
    counted = count_phrases(texts, bitmap).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return staged(counted.withColumn("words", words).where((F.col("n") >= least) | (F.col("words") == 0)), "frequent-phrases")


def find_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how far they exceed chance.

    ``docs`` has ``text`` and ``lang``. Words end at spaces and tabs, and no phrase
    goes over a line's end or one of ``.,;:!?``. A phrase that occurs ``a`` times is
    cut in two parts that occur ``l`` and ``r`` times; with ``n`` words in all, the
    cut scores floor(1000 * a * n / (l * r)). The lowest score of all cuts counts, of
    equal ones that of the shortest first part. A phrase that only occurs within one
    longer phrase is left out.

    Null text counts as empty and null lang as ``und``. Every row counts, so repeated
    rows count repeatedly. Ties in score go to the more frequent phrase, then to the
    one whose bytes come first. A table without frequent phrases gives no rows.
    """
    counts = frequent_phrases(docs, least)
    words = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice("parts", first, length), " ")

    cuts = (
        counts.where("words > 1")
        .select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("parts"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .select("lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = counts.where("words = 0").select("lang", "n")
    cuts = staged(cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang"), "phrase-cuts")

    within = cuts.where("words > 2 and k = 1 and r = a").select("lang", F.col("right").alias("phrase"))
    within = within.union(cuts.where("words > 2 and k = words - 1 and l = a").select("lang", "left")).distinct()
    score = F.expr("(1000 * cast(a as decimal(19)) * cast(n as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .join(within, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    leading = scored.withColumn("rank", part_rank).where(F.col("rank") <= top).withColumn("rank", rank)
    return leading.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
