"""Similar documents against a comparison of all pairs."""

import random
import re

from homestead.llm.shingle_join import group_similar


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def plain_groups(rows, width, percent):
    sets = [(i, plain_set(t, width)) for i, t, *_ in rows]
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(sets, label):
        least[x] = min((y for y in (i, least.get(x)) if y is not None), default=None)
    return sorted(((i, len(s), least[x]) for (i, s), x in zip(sets, label)), key=str)


def edited(words, n, draw):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**9)}"
    return " ".join(words)


def make_near_copies():
    """Made-up texts: edits of a few originals, many of one of them, and a passage that all of some share."""
    draw = random.Random(4)
    texts = []
    for size in (3, 8, 20, 60, 150, 400):
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        texts += [edited(words, draw.randint(0, max(1, size // 40)), draw) for _ in range(12)]
    words = [f"w{draw.randrange(10**6)}" for _ in range(110)]
    texts += [edited(words, draw.randint(0, 8), draw) for _ in range(300)]
    texts += [" ".join(words[:12] + [f"x{draw.randrange(10**9)}" for _ in range(draw.randint(3, 60))]) for _ in range(200)]
    return [(i, t) for i, t in enumerate(texts)]


def test_groups_against_all_pairs(spark):
    rows = make_near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    for width, percent in ((4, 85), (5, 80)):
        found = sorted(map(tuple, group_similar(docs, width, percent).collect()), key=str)
        assert found == plain_groups(rows, width, percent)


def test_links_through_null_and_repeated_ids(spark):
    """A chain of edits whose middle text has no id, or the id of another text."""
    words = [f"c{i}" for i in range(100)]
    chain = [" ".join([f"new{j}" for j in range(6 * i)] + words[6 * i :]) for i in range(4)]
    for middle in (None, 7):
        rows = [(1, chain[0]), (middle, chain[1]), (2, chain[2]), (7, "quite another text of seven words here"), (3, chain[3])]
        for given in (rows, rows[::-1]):
            docs = spark.createDataFrame(given, "doc_id long, text string").coalesce(1)
            found = sorted(map(tuple, group_similar(docs).collect()), key=str)
            assert found == plain_groups(given, 5, 80)
            assert {i: c for i, _, c in found}[3] == 1


def test_odd_rows(documents, rows, no_documents):
    assert sorted(map(tuple, group_similar(documents).collect()), key=str) == plain_groups(rows, 5, 80)
    assert group_similar(no_documents).collect() == []
