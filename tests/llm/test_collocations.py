"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from homestead.llm import collocations


def by_hand(rows, least, top):
    """All phrases counted one by one, with exact integers."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    found = []
    for lang, phrases in counts.items():
        frequent = {p: a for p, a in phrases.items() if a >= least and len(p) > 1}
        inside = set()
        for longer, n in frequent.items():
            for length in range(2, len(longer)):
                for i in range(len(longer) - length + 1):
                    if n >= phrases[longer[i : i + length]]:
                        inside.add(longer[i : i + length])
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (phrases[p[:k]] * phrases[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), phrases[p[:k]], phrases[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up(seed, n):
    """Made-up lines in which some words follow each other often."""
    draw = random.Random(seed)
    common = ["New York City", "ad hoc", "é ß", "a a a a a a", "The end.", "one, two", "x\ty", "in the long run today"]
    for i in range(n):
        parts = draw.choices(common + [f"w{draw.randint(0, 40)}" for _ in range(8)], k=draw.randint(0, 30))
        yield draw.choice([" ", "  ", "\n"]).join(parts), draw.choice(["en", "de", None, "und"])


def test_equal_to_a_plain_count(spark):
    rows = [*made_up(1, 600), (None, "en"), ("", None), (" \t\n", "fr"), ("word " * 3000, "es")]
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, phrase int").repartition(4)
    for least, top in ((3, 2000), (20, 15)):
        found = collocations.find_collocations(docs, least, top).collect()
        assert sorted(map(tuple, found)) == by_hand(rows, least, top)


def test_no_documents(spark, no_documents, documents):
    assert collocations.find_collocations(no_documents).collect() == []
    assert collocations.find_collocations(documents, 10**6).collect() == []


def test_occurrences_are_compared_with_the_first_one():
    words = collocations.split_words([t for t, _ in made_up(2, 100)], "en")
    firsts = words.phrases(2)
    begin, end = words.starts[firsts], words.ends[firsts + 1]
    texts = [words.letters[a:b].tobytes() for a, b in zip(begin, end)]
    same = collocations.same_as_first(words, begin, end, np.zeros(len(firsts), np.int64))
    assert same.tolist() == [t == texts[0] for t in texts] and 1 < same.sum() < len(texts)


def test_more_parts_of_text_give_no_more_rows(spark):
    texts = spark.createDataFrame([("en", "in the long run")] * 400, "lang string, text string").repartition(100)
    everything = spark.sparkContext.broadcast(np.full(1 << (collocations.FILTER_BITS - 3), 255, np.uint8))
    rows = collocations.count_phrases(texts, everything).collect()
    tasks = collocations.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert tasks < 100 and len(rows) <= 11 * tasks
    assert sum(n for _, phrase, n in rows if phrase == "the long") == 400


def test_rare_phrases_with_a_mark_are_left_out():
    words = collocations.split_words(["one two three"], "en")
    bitmap = np.zeros(1 << (collocations.FILTER_BITS - 3), np.uint8)
    for first, length in ((0, 1), (1, 1), (0, 2), (1, 2), (0, 3)):
        place = int(words.fingerprints(np.array([first]), length)[0]) >> (64 - collocations.FILTER_BITS)
        bitmap[place >> 3] |= 1 << (place & 7)
    assert dict(collocations.phrase_texts(words, bitmap)) == {b"one": 1, b"two": 1, b"one two": 1}
