"""Fingerprints, licenses, tokens and languages against plain Python and public libraries."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from homestead.llm import byte_bpe, language_id, license_scan, piecewise_hash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoding():
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_public_encoder_and_decode_exactly(documents, rows, encoding):
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(documents)).collect()
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            text = texts[r.doc_id]
            assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
            assert r.decoded == text.encode() and len(r.offsets) == len(r.ids)


def test_slices_of_random_signs(encoding):
    """Random strings of the signs that the splitter treats apart."""
    draw = random.Random(5)
    texts = ["".join(draw.choices("''' \n\t strevmdlSX1²!\0é🙂", k=draw.randint(0, 30))) for _ in range(5000)]
    found = byte_bpe.encode_texts(texts, byte_bpe._Slices(encoding._mergeable_ranks))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encoding.encode_ordinary(t) for t in texts]


def test_long_slices_merge_alike(encoding):
    ranks, draw = encoding._mergeable_ranks, random.Random(3)
    for _ in range(50):
        piece = "".join(draw.choices("aetnsi", k=draw.randint(2, 199))).encode()
        assert byte_bpe._merge_long(piece, ranks) == byte_bpe.merge_slice(piece, ranks) or piece in ranks


def test_edited_texts_and_next_documents(documents, rows):
    found = piecewise_hash.fingerprint_with_edits(documents).collect()
    order = sorted(((i is None, i or 0, t or "") for i, t, *_ in rows))
    expected = set()
    for (_, i, text), (*_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        expected.add((i, len(text), text[: len(text) - half] + after[:half]))
    assert {(r.doc_id or 0, r.n_chars, r.edited_text) for r in found} == expected and len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in found:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.edited_fingerprint == piecewise_hash.fingerprint(r.edited_text.encode())
        if r.doc_id is not None:
            assert r.fingerprint == piecewise_hash.fingerprint(texts[r.doc_id].encode())
    made = [r for r in found if r.doc_id and 105 <= r.doc_id < 139]
    assert sum(r.near_edited for r in made) > 0.4 * len(made) and sum(r.near_next for r in made) < 0.05 * len(made)


def test_common_characters_against_the_table_method():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ("".join(draw.choices("abcd", k=draw.randint(0, 20))) for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert piecewise_hash.common_characters(a, b) == table[-1][-1]


def test_fingerprints_survive_an_insertion():
    text = " ".join(map(str, range(2000))).encode()
    near = piecewise_hash.likeness(piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(text[:900] + b"new" + text[900:]))
    assert 0.8 < near < 1


def test_licenses_against_a_search_of_all_places(documents, rows):
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    for i, text, *_ in rows:
        if i is None:
            continue
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = sorted(
            (at, at + len(p.split()), label)
            for p, label in license_scan.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(p.split())] == p.split()
        )
        assert found[i].n_words == len(words)
        assert [(s.start, s.end, s.label) for s in found[i].spans if s.exact] == places


def test_notices_from_a_table(spark):
    """License texts made up for the test: whole ones are found by their words, with some left out or added."""
    draw = random.Random(3)
    terms = [f"term{draw.randrange(10**6)}" for _ in range(400)]
    other = [f"clause{draw.randrange(10**6)}" for _ in range(30)]
    notices = [(" ".join(terms), "house"), (", ".join(terms).upper(), "terms"), (" ".join(other), "other"), ("one", "short"), (None, "none")]
    changed = terms[:100] + ["new", "words"] + terms[100:250] + terms[252:]
    texts = ["a b " + " ".join(changed) + " c", "MIT License, " + " ".join(other), " ".join(terms[:200]), "one", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs, spark.createDataFrame(notices, "text string, label string"))
    spans = {r.doc_id: [(s.start, s.end, s.label) for s in r.spans] for r in found.collect()}
    assert spans == {0: [(2, 402, "house")], 1: [(0, 2, "mit"), (2, 32, "other")], 2: [], 3: [], 4: []}


def test_notices_with_changed_words(spark):
    texts = [
        "x y Permission is hereby granted, free of any charge, to any person obtaining a copy of this software z",
        "permission is granted to any person",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in license_scan.scan_licenses(docs).collect()}
    assert [(s.start, s.end, s.label) for s in found[0]] == [(2, 19, "mit")] and found[1] == []


def test_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train_language_model(docs.where("doc_id % 4 <> 2"), rows=400)
    found = language_id.identify_languages(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r.lang_pred == r.doc.lang for r in found]) > 0.97
    assert np.mean([r.accepted for r in found]) > 0.98


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    """Made-up texts: 5,000 copies of one beside a few hundred others in each language."""
    others = spark.range(900).selectExpr("concat('text ', id) text", "element_at(array('de', 'fr', 'en'), cast(id % 3 as int) + 1) lang")
    for i in range(4):
        copies = spark.range(5000).selectExpr(f"'copied text {i}' text", "'en' lang")
        sample = language_id.sample_labelled(others.union(copies).repartition(7), 300)
        counts = Counter(lang for _, lang in sample)
        assert len(sample) == len(set(sample)) == 300 and min(counts[x] for x in ("de", "fr", "en")) > 60


def test_texts_in_unlearned_languages_are_rejected(spark, sf001):
    """Made-up sentences and code, among short texts in the learned languages."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unknown = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στα δικαιώματα.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
        "q83Vx0kZpW7bYt2Jf9LmQd4RhUc6NsXgE1oKvTzAi5BwHyPjM3Cr",
        "да",
    ]
    for languages in (["en"], ["en", "fr"], ["en", "fr", "de", "es"]):
        known = docs.where(docs.lang.isin(languages))
        model = language_id.train_language_model(known.where("doc_id % 4 <> 2"))
        short = [" ".join(r.text.split()[:4]) for r in known.where("doc_id % 4 = 2").collect()]
        made = spark.createDataFrame(list(enumerate(unknown + short)), "doc_id long, text string")
        found = {r.doc.doc_id: r.accepted for r in language_id.identify_languages(made, model).collect()}
        assert not any(found[i] for i in range(len(unknown)))
        assert np.mean([found[i] for i in range(len(unknown), len(found))]) > 0.9


def test_languages_of_odd_rows(documents, rows):
    model = language_id.train_language_model(documents)
    found = {r.doc.doc_id: r for r in language_id.identify_languages(documents, model).collect()}
    assert len(found) == len({r[0] for r in rows})
    for i in (4, 5, 7):
        assert (found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False)
    assert found[8].lang_pred in ("en", "fr", "de")


def test_empty_tables(no_documents):
    model = language_id.train_language_model(no_documents)
    for result in (
        byte_bpe.decode_documents(byte_bpe.encode_documents(no_documents)),
        piecewise_hash.fingerprint_with_edits(no_documents),
        license_scan.scan_licenses(no_documents),
        language_id.identify_languages(no_documents, model),
    ):
        assert result.collect() == []
