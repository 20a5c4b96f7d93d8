"""Language identification with averaged hashed subword embeddings.

A text is the average of its subwords' embeddings, where subwords are runs of
one to three code points of the lower-cased text, hashed into a fixed number of
rows. A linear softmax over the average gives the language. Both layers are
trained by stochastic gradient descent in numpy on a bounded sample of labelled
rows; tasks then score every whole text. A part of the sample that the training
doesn't see sets the temperature of the scores.

The scores only compare the known languages with each other, so they can't tell
that a text is in none of them. That is told by the share of its pairs and
triples of code points that the sample has: nearly all in a known language, even
in a short text, and far fewer in another one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestead.llm.staging import staged
from homestead.shipping import ship_package

#: Labelled rows that a model is fitted on, at most; languages share them about equally.
TRAINING_ROWS = 2000
ROWS, WIDTH = 4096, 16
#: Hashed pairs and triples of code points that are told apart, as a power of two.
SEEN_BITS = 20
#: Share of the sample's texts that may be less familiar than the rejection limit.
FALSE_REJECTION = 0.001
UNDETERMINED = "und"
#: Code points worked on at once; longer texts are counted in parts.
_PART = 1 << 20


def subword_hashes(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the text's runs of one, two and three code points, part by part."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    for first in range(0, len(points), _PART):
        part = points[first : first + _PART + 2]
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (part[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (part[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
        yield one[:_PART], two[:_PART], three[:_PART]


def subword_counts(text: str) -> np.ndarray:
    """How many subwords of the text fall into each hashed row."""
    counts = np.zeros(ROWS, np.int64)
    for part in subword_hashes(text):
        for hashed in part:
            counts += np.bincount(hashed >> np.uint32(20), minlength=ROWS)
    return counts


def familiar_share(text: str, seen: np.ndarray) -> float:
    """Share of the text's pairs and triples of code points that are marked in ``seen``."""
    found = total = 0
    for _, *longer in subword_hashes(text):
        for hashed in longer:
            found += int(np.count_nonzero(seen[hashed >> np.uint32(32 - SEEN_BITS)]))
            total += len(hashed)
    return found / max(1, total)


def familiar_subwords(texts: Iterable[str]) -> tuple[np.ndarray, float]:
    """Marks of the pairs and triples that the texts have, and the share of them that a text in a known language has at least.

    Each text is held against all others, so that what only itself has doesn't count.
    """
    texts = sorted(set(texts))
    having = np.zeros(1 << SEEN_BITS, np.int32)
    for text in texts:
        own = np.zeros(1 << SEEN_BITS, bool)
        for _, *longer in subword_hashes(text):
            for hashed in longer:
                own[hashed >> np.uint32(32 - SEEN_BITS)] = True
        having += own
    elsewhere = having > 1
    shares = [familiar_share(text, elsewhere) for text in texts]
    return having > 0, float(np.quantile(shares, FALSE_REJECTION))


def _averaged(texts: list[str]) -> np.ndarray:
    counts = np.array([subword_counts(t) for t in texts], np.float32).reshape(-1, ROWS)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Scores of each hashed row for each language with their temperature, and familiar subwords with the rejection limit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << SEEN_BITS, bool))
    least: float = 0.0

    def probabilities(self, averaged: np.ndarray) -> np.ndarray:
        return _softmax((averaged @ self.scores + self.bias) / self.temperature)

    def accepts(self, text: str) -> bool:
        """Whether the text is as familiar as texts in the known languages are."""
        return familiar_share(text, self.seen) >= self.least


def fit_model(texts: list[str], labels: list[str], epochs: int = 20, rate: float = 1.0, seed: int = 0) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((ROWS, 1), np.float32), np.zeros(1, np.float32))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    x = _averaged([texts[i] for i in order])
    y = np.array([languages.index(labels[i]) for i in order])
    held = len(x) // 5
    embeddings = random.normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    layer = random.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    scale = np.float32(1 / max(np.square(x).sum(1).mean(), 1e-6))  # as averages are small
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for rows in np.array_split(held + random.permutation(len(x) - held), max(1, (len(x) - held) // 32)):
            hidden = x[rows] @ embeddings
            wrong = _softmax(hidden @ layer + bias)
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= max(1, len(rows))
            back = wrong @ layer.T
            layer -= step * (hidden.T @ wrong)
            bias -= step * wrong.sum(0)
            embeddings -= step * scale * (x[rows].T @ back)
    model = LanguageModel(languages, embeddings @ layer, bias)
    model.seen, model.least = familiar_subwords(texts)
    if held:
        rows, true = np.arange(held), y[:held]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(np.maximum(model.probabilities(x[:held])[rows, true], 1e-9)).mean()

        model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return model


def sample_labelled(labelled: DataFrame, rows: int = TRAINING_ROWS) -> list[tuple[str, str]]:
    """At most ``rows`` different pairs of text and lang, about as many of each language.

    A pair's rank is a hash spread over its language's number of pairs, so small
    languages come in whole and the others share the rest. Copies of a text count
    once, however many there are. Only the chosen pairs' texts are collected.
    """
    key = F.xxhash64("text", "lang")
    pairs = staged(labelled.select("lang", key.alias("key")).distinct(), "labelled-texts")
    spread = F.pmod("key", F.lit(1 << 30)) / (1 << 30) * F.col("n")
    ranked = pairs.join(pairs.groupBy("lang").agg(F.count("*").alias("n")), "lang")
    chosen = {r[0] for r in ranked.orderBy(spread, "key").limit(rows).select("key").collect()}
    texts = labelled.where(key.isin(chosen)).groupBy(key.alias("key")).agg(F.first("text").alias("text"), F.first("lang").alias("lang"))
    return sorted((r["text"], r["lang"]) for r in texts.collect())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on rows with ``text`` and ``lang``; rows without either, or without a letter, don't count."""
    known = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("text", "lang")
    sample = sample_labelled(known, rows)
    return fit_model([text for text, _ in sample], [lang for _, lang in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc`` (the whole row as a struct) with lang_pred, score and accepted.

    Text that is null or has no letter is ``und`` with score 0 and is rejected;
    so is text that is less familiar than the model's limit, which keeps the
    language that scored best.
    """
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), 256):
                part = batch.slice(first, 256)
                known = part.column(1).to_pylist()
                texts = part.column(2).to_pylist()
                odds = model.probabilities(_averaged([t or "" for t in texts]))
                best, score = odds.argmax(1) if len(odds) else [], odds.max(1) if len(odds) else []
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)], pa.string()),
                        pa.array([float(s) if k else 0.0 for s, k in zip(score, known)], pa.float64()),
                        pa.array([bool(k and model.accepts(t)) for t, k in zip(texts, known)], pa.bool_()),
                    ],
                    ["doc", "lang_pred", "score", "accepted"],
                )

    rows = docs.select(F.struct("*").alias("doc"), has_letter(F.col("text")).alias("known"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc {kind}, lang_pred string, score double, accepted boolean")
