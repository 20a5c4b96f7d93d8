"""How probable texts are under a language model of subwords.

The model draws pieces of an existing subword vocabulary one after the other until
it draws the end of the text. A text's probability is the sum over all ways to put
it together from pieces. No piece goes over a space, so the sum splits into one
factor for each word: a forward recursion over the word's letters, in logarithms.
Letters without a piece are put together from the vocabulary's byte pieces.

The vocabulary's own scores only rank its pieces. Their probabilities are learned
from the training documents: each distinct word is cut up once by the vocabulary's
tokenizer and counts as often as it occurs.

Words are counted and scored once each in one table, in which the documents look
their words up. The commonest words, at most :data:`COMMON_WORDS`, are sent to all
tasks; all others are joined, so that no word's rows pile up in one task.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestead.llm.shingles import mixed
from homestead.llm.staging import staged
from homestead.shipping import ship_package

#: A word is common if at least one in so many words is this one, so there are no more of them.
COMMON_WORDS = 50_000
#: Stands for the end of a text among words.
END = " "
_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Distinct words counted together, letters of a word up to which words are scored together, and letters of longer ones at once.
_COUNTED, _SHORT, _BLOCK = 200_000, 200, 4096


@lru_cache(1)
def _tokenizer(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@dataclass
class SubwordModel:
    """Natural logarithms of the probabilities of pieces (by hash), single bytes and the end of a text."""

    hashes: np.ndarray
    logs: np.ndarray
    of_bytes: np.ndarray
    end: float
    longest: int

    def __post_init__(self):
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self.hashes >> np.uint64(44)] = True

    def _spelled(self, points: np.ndarray) -> np.ndarray:
        """Each letter put together from byte pieces."""
        letters, at = np.unique(points, return_inverse=True)
        sums = [self.of_bytes[list(chr(p).encode())].sum() for p in letters.tolist()]
        return np.array(sums, np.float64)[at].reshape(points.shape)

    def pieces_at(self, points: np.ndarray) -> list[np.ndarray]:
        """For each length, the logarithms of the pieces that begin at each place of the words.

        ``points`` has the code points of words of equal length, one word in each column.
        """
        values = mixed(points.astype(np.uint64) + np.uint64(1))
        rolled, found = np.zeros_like(values), []
        for length in range(1, min(self.longest, len(points)) + 1):
            rolled = rolled[: len(points) - length + 1] * _BASE + values[length - 1 :]
            flat = rolled.ravel()
            hits = np.flatnonzero(self.marks[flat >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, flat[hits]), len(self.hashes) - 1)
            real = self.hashes[place] == flat[hits]
            logs = np.full(len(flat), -np.inf)
            logs[hits[real]] = self.logs[place[real]]
            found.append(logs.reshape(rolled.shape))
        found[0] = np.logaddexp(found[0], self._spelled(points))
        return found

    def _forward(self, points: np.ndarray) -> np.ndarray:
        pieces, upto = self.pieces_at(points), [np.zeros(points.shape[1])]
        for end in range(1, len(points) + 1):
            total = upto[end - 1] + pieces[0][end - 1]
            for length in range(2, min(end, self.longest) + 1):
                total = np.logaddexp(total, upto[end - length] + pieces[length - 1][end - length])
            upto.append(total)
        return upto[-1]

    def _forward_long(self, points: np.ndarray) -> float:
        """The same for one long word: only the pieces that occur are added up, block by block."""
        upto = np.full(len(points) + self.longest + 1, -np.inf)
        upto[0] = 0
        for first in range(0, len(points), _BLOCK):
            part = points[first : first + _BLOCK + self.longest - 1, None]
            arcs = []
            for length, logs in enumerate(self.pieces_at(part), 1):
                starts = np.flatnonzero(logs[:_BLOCK, 0] > -np.inf)
                arcs += zip(starts.tolist(), [length] * len(starts), logs[starts, 0].tolist())
            window = upto[first : first + _BLOCK + self.longest + 1].tolist()
            for start, length, log in sorted(arcs):
                window[start + length] = np.logaddexp(window[start + length], window[start] + log)
            upto[first : first + len(window)] = window
        return float(upto[len(points)])

    def score_words(self, words: list[str]) -> np.ndarray:
        """Base-10 logarithm of each word's probability, summed over all its segmentations."""
        out, by_length = np.empty(len(words)), {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, rows in by_length.items():
            points = np.frombuffer("".join(_SPACE + words[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(-1, length + 1).T
            out[rows] = self._forward(points) if length <= _SHORT else [self._forward_long(column) for column in points.T]
        if END in words:
            out[[i for i, word in enumerate(words) if word == END]] = self.end
        return out / np.log(10)


def fit_model(path: str, counts: dict[int, int], texts: int) -> SubwordModel:
    """Probabilities of the vocabulary's pieces from how often each one occurs in ``texts`` texts.

    Every piece and the end of the text count once more than they occur.
    """
    tokenizer = _tokenizer(path)
    n = np.array([counts.get(i, 0) + 1 for i in range(tokenizer.vocab_size())], np.float64)
    fixed = np.array([tokenizer.is_control(i) or tokenizer.is_unknown(i) for i in range(len(n))])
    logs = np.log(n / (n[~fixed].sum() + texts + 1))
    of_bytes = np.full(256, -np.inf)
    hashes, kept, longest = [], [], 1
    for i in np.flatnonzero(~fixed).tolist():
        piece = tokenizer.id_to_piece(i)
        if tokenizer.is_byte(i):
            of_bytes[int(piece[3:5], 16)] = logs[i]
            continue
        hashed = np.zeros(1, np.uint64)
        for value in mixed(np.array([ord(c) + 1 for c in piece], np.uint64)):
            hashed = hashed * _BASE + value
        hashes.append(hashed[0])
        kept.append(i)
        longest = max(longest, len(piece))
    order = np.argsort(np.array(hashes, np.uint64))
    return SubwordModel(np.array(hashes, np.uint64)[order], logs[kept][order], of_bytes, float(np.log((texts + 1) / (n[~fixed].sum() + texts + 1))), longest)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, its number ``n`` in all rows of ``docs`` and the number ``c`` in those with ``training``; each text ends with one END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {False: Counter(), True: Counter()}

        def counted() -> Iterator[pa.RecordBatch]:
            for training, counts in found.items():
                n = pa.array(counts.values(), pa.int64())
                words = pa.array(counts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, n, n if training else pa.array([0] * len(n), pa.int64())], ["word", "n", "c"])
                counts.clear()

        for batch in batches:
            for training, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[training].update(_words(text.as_py()))
                found[training][END.encode()] += 1
                if len(found[training]) > _COUNTED:
                    yield from counted()
        yield from counted()

    return docs.select("training", "text").mapInArrow(count, "word string, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def train_model(words: DataFrame, path: str) -> SubwordModel:
    """Fit a model on the table of :func:`count_words`. One number for each piece comes to the driver."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        totals = np.zeros(tokenizer.vocab_size(), np.int64)
        for batch in batches:
            pieces = tokenizer.encode(batch.column(0).to_pylist(), num_threads=1)
            times = np.repeat(batch.column(1).to_numpy(), [len(p) for p in pieces])
            np.add.at(totals, np.array([i for p in pieces for i in p], np.int64), times)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    learned = words.where((F.col("c") > 0) & (F.col("word") != END)).select("word", "c")
    counts = learned.mapInArrow(cut, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()
    texts = words.where(F.col("word") == END).agg(F.sum("c")).first()[0]
    return fit_model(path, dict(map(tuple, counts)), texts or 0)


def score_documents(docs: DataFrame, training: Column, *keep: str, vocabulary: str | None = None) -> DataFrame:
    """Log-probabilities of all whole texts, learned from the rows where ``training`` is true.

    Returns the columns ``keep`` with ``n_tokens`` (words and one end), ``n_known``
    (those that the training rows have), ``train_tokens``, ``score`` (base-10 logarithm of the text's
    probability by the model) and, for comparison, ``base_score``, that of a plain model
    of whole words with add-one smoothing. A-Z are lower-cased, and words end at ASCII white space.

    Null text counts as empty and is just an end. Repeated rows are learned and
    scored each. ``training`` that is null counts as false. ``vocabulary`` is a
    sentencepiece file that every executor can open; by default one of the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.select(F.coalesce(training, F.lit(False)).alias("training"), "text", F.struct(*keep).alias("kept"))
    words = staged(count_words(rows), "word-counts")
    total, known, distinct = words.agg(F.sum("n"), F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    model = spark.sparkContext.broadcast(train_model(words, path))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(model.value.score_words(batch.column(0).to_pylist())))

    base = F.log10((F.col("c") + 1) / F.lit(known + distinct + 1.0))
    words = staged(words.mapInArrow(value, "word string, n long, c long, score double").withColumn("base", base), "word-scores")
    common = words.where(F.col("n") >= F.lit((total or 0) / COMMON_WORDS)).select("word", "base", "score", F.expr("int(c > 0)"))
    common = spark.sparkContext.broadcast({word.encode(): values for word, *values in common.collect()})
    names = ["n_tokens", "n_known", "base_score", "score"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common.value
        for batch in batches:
            sums, rare, times, ends = [], [], [], [0]
            for text in batch.column(0):
                tokens = _words(text.as_py())
                n_known, base, score = 0, 0.0, 0.0
                for word, n in Counter([*tokens, END.encode()]).items():
                    if values := table.get(word):
                        base += n * values[0]
                        score += n * values[1]
                        n_known += n * values[2]
                    else:
                        rare.append(word)
                        times.append(n)
                sums.append((len(tokens) + 1, n_known, base, score))
                ends.append(len(rare))
            others = pa.StructArray.from_arrays([pa.array(rare, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["word", "times"])
            columns = [pa.array(c, k) for c, k in zip(zip(*sums) if sums else [()] * 4, [pa.int64()] * 2 + [pa.float64()] * 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)], ["row", "kept", *names, "rare"])

    kind = rows.schema["kept"].dataType.simpleString()
    schema = f"row long, kept {kind}, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: string, times: long>>"
    found = staged(rows.select("text", F.monotonically_increasing_id().alias("row"), "kept").mapInArrow(look_up, schema), "document-scores")
    rare = found.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(words.drop("n"), "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )

    def both(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return found.join(rare, "row", "left").select(
        "kept.*", "n_tokens", both("n_known", "more_known"), F.lit(known).cast("long").alias("train_tokens"), both("base_score", "more_base"), both("score", "more_score")
    )
