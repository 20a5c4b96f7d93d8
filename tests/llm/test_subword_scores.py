"""Text probabilities against sums over all segmentations written out."""

import math
import os
import random
import re
from collections import Counter
from functools import lru_cache

import pytest
import sentencepiece
from pyspark.sql import functions as F

from homestead.llm import subword_scores

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_model(words, texts):
    """Probability of each piece, from the tokenizer's segmentation of the training words."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=PATH)
    counts = Counter(i for word, n in words.items() for i in tokenizer.encode(word) * n)
    ids = [i for i in range(tokenizer.vocab_size()) if not tokenizer.is_control(i) and not tokenizer.is_unknown(i)]
    total = sum(counts.values()) + len(ids) + texts + 1
    return {tokenizer.id_to_piece(i): (counts[i] + 1) / total for i in ids}, (texts + 1) / total


def probability(word, pieces):
    """Sum over all segmentations, by plain recursion."""

    @lru_cache(None)
    def rest(at):
        if at == len(word):
            return 1.0
        spelled = math.prod(pieces[f"<0x{b:02X}>"] for b in word[at].encode())
        found = spelled * rest(at + 1)
        return found + sum(pieces.get(word[at:end], 0) * rest(end) for end in range(at + 1, min(len(word), at + 16) + 1))

    return rest(0)


@pytest.mark.parametrize("common", [50_000, 3, 1])
def test_scores_equal_written_out_sums(spark, monkeypatch, common):
    monkeypatch.setattr(subword_scores, "COMMON_WORDS", common)
    draw = random.Random(3)
    vocabulary = ["The", "the", "thonesen", "über", "東京", "🙂x", "a.b,c", "ction", "\x01", "▁", "New", "x" * 30]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 20))) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "\n unseen words"), (102, "the the"), (None, "only here"), (103, "")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    found = subword_scores.score_documents(docs, F.col("doc_id") < 50, "doc_id").collect()
    training = [plain_words(t) for i, t in rows if i is not None and i < 50]
    counts = Counter(w for words in training for w in words)
    pieces, end = plain_model(counts, len(training))
    n = sum(counts.values()) + len(training)
    expected = []
    for i, text in rows:
        words = plain_words(text)
        base = [math.log10((c + 1) / (n + len(counts) + 1 + 1)) for c in [*(counts[w] for w in words), len(training)]]
        score = sum(math.log10(probability("▁" + w, pieces)) for w in words) + math.log10(end)
        expected.append((i or -1, len(words) + 1, sum(w in counts for w in words) + 1, n, sum(base), score))
    for got, want in zip(sorted((r.doc_id or -1, *r[1:]) for r in found), sorted(expected), strict=True):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:])


def test_long_words_score_alike():
    model = subword_scores.fit_model(PATH, {400: 1000, 5000: 7}, 3)
    word = "".join(random.Random(1).choices("aetnsié東", k=9000))
    assert model.score_words([word[:180]])[0] == pytest.approx(model._forward_long(_points(word[:180])) / math.log(10))
    pieces = model._forward(_points(word)[:, None])[0]
    assert model.score_words([word, "a"])[0] == pytest.approx(pieces / math.log(10))


def _points(word):
    import numpy as np

    return np.array([0x2581, *map(ord, word)], np.uint32)


def test_no_documents(spark, no_documents):
    assert subword_scores.score_documents(no_documents, F.lit(True), "doc_id").collect() == []


def test_held_out_texts_are_likelier_than_with_shuffled_letters(spark, sf0001):
    """Each held-out text is also scored with the letters of every word turned around."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("n_chars > 200").select("doc_id", "text", F.lit(False).alias("turned"))
    words = F.transform(F.split("text", " "), lambda w: F.reverse(w))
    turned = docs.where("doc_id % 5 = 0").select("doc_id", F.array_join(words, " "), F.lit(True))
    found = subword_scores.score_documents(docs.union(turned), F.expr("doc_id % 5 > 0"), "doc_id", "turned").where("doc_id % 5 = 0")
    pairs = found.groupBy("doc_id").agg(F.max_by("turned", "score").alias("worse"))
    worse, n = pairs.agg(F.count_if("worse"), F.count("*")).first()
    assert n > 20 and worse <= 0.05 * n
