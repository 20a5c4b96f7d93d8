"""Repeated passages against a search of all word runs. Texts are made up."""

import random
from pathlib import Path

import numpy as np

from homestead.llm.repeated_passages import compact_windows, find_repeated_passages
from homestead.session import checkpoint_root


def test_compact_windows_against_all_passages():
    draw = np.random.default_rng(1)
    for n in (5, 20, 60):
        values = draw.integers(0, 1 << 62, n, np.uint64) << np.uint64(1)
        least = 5
        windows = list(zip(*compact_windows(values, least)))
        for i in range(n):
            for j in range(i + least - 1, n):
                place = i + int(np.argmin(values[i : j + 1]))
                assert [c for a, b, c in windows if a <= i <= c <= j <= b] == [place]


def make_texts():
    draw = random.Random(7)

    def fresh(n):
        return [f"w{draw.randrange(10**8)}" for _ in range(n)]

    passages = [fresh(n) for n in (51, 60, 200)]
    texts, shared = [], []
    for i in range(150):
        words, has = fresh(draw.randint(0, 300)), False
        if i % 3 == 0:
            at = draw.randint(0, len(words))
            words[at:at] = draw.choice(passages)
            has = True
        elif i % 3 == 1:  # too short to count
            at = draw.randint(0, len(words))
            words[at:at] = passages[1][:25]
        texts.append(" ".join(words))
        shared.append(has)
    changed = passages[2][:]
    changed[100] = "changed"
    return texts + [" ".join(fresh(40) + changed), None, ""], shared + [True, False, False]


def test_shared_passages_are_found_and_others_left_alone(spark):
    texts, shared = make_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = find_repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {i for i, has in enumerate(shared) if has}
    words = [(t or "").split() for t in texts]
    for r in found:
        own, like = words[r.doc_id][r.start_word : r.end_word], words[r.like_id][r.like_start : r.like_end]
        assert r.doc_id != r.like_id and len(own) == len(like) >= 50
        assert sum(a == b for a, b in zip(own, like)) >= 0.9 * len(own)


def test_short_passages_with_a_changed_word_are_found(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(1000):
        words = [f"w{draw.randrange(10**8)}" for _ in range(50)]
        texts += [" ".join(words), " ".join(words[:25] + ["changed"] + words[26:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in find_repeated_passages(docs).collect()}
    assert len(found) >= 0.995 * len(texts)


def test_passages_around_common_text_are_found(spark):
    draw = random.Random(13)

    def fresh(n):
        return [f"w{draw.randrange(10**8)}" for _ in range(n)]

    line, texts = fresh(35), []
    for common in [fresh(44) for _ in range(80)] * 8:  # two documents have each passage, and 16 have most of it
        passage = fresh(3) + common + fresh(3)
        texts += [fresh(60) + passage + fresh(60) for _ in "ab"]
    several = [line + fresh(15) for _ in range(40)]  # one document has all of these
    texts = [sum((fresh(60) + p for p in several), [])] + texts + [fresh(60) + p + fresh(60) for p in several]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(len(texts)))
    for i in range(len(several)):
        start = 110 * i + 60
        assert any(r.doc_id == 0 and r.start_word <= start and r.end_word >= start + 50 for r in found)
    for r in found:
        assert r.doc_id != r.like_id and r.end_word - r.start_word == r.like_end - r.like_start >= 50


def test_odd_rows(documents, no_documents):
    found = {r.doc_id for r in find_repeated_passages(documents).collect()}
    assert {1, 2, 3, 14, 15} <= found and not found & {4, 5, 6, 7, 8, 12, None}
    assert find_repeated_passages(no_documents).collect() == []


def test_keys_and_pairs_are_deleted_once_they_are_used(spark, documents):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "homestead"
    before = set(folder.glob("*"))
    assert find_repeated_passages(documents).count()
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before}
    assert "passage-texts" in left and not left & {"verbatim-keys", "verbatim-pairs", "least-shingles", "passage-keys", "passage-spans", "exact-passages"}
