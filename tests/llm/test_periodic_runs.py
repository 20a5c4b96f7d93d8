"""Runs of repeated words against a search of all periods."""

import random

from homestead.llm import periodic_runs
from homestead.llm.jobs import summarise_runs


def by_hand(words, least=(2, 2)):
    """Every period tried at every place; a run's period is the smallest that its words have."""
    n, best = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least[0], least[1] * period):
                best.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in best.items())


def test_runs_of_random_words():
    draw = random.Random(4)
    for _ in range(3000):
        words = draw.choices("ab" if draw.random() < 0.5 else "abcd", k=draw.randint(0, 40))
        if draw.random() < 0.5:
            words = words[:3] + (words[: draw.randint(1, 6)] * 9)[: draw.randint(1, 40)] + words[5:9]
        assert periodic_runs.runs_of(words) == by_hand(words)


def repeating_texts():
    """Made-up texts with and without runs, also some that end within the first repetition."""
    draw = random.Random(5)
    for i in range(400):
        words = draw.choices(["Ab", "ab", "c", "é", "x1", *(f"w{j}" for j in range(40))], k=draw.randint(0, 80))
        for _ in range(draw.randint(0, 3)):
            at, period = draw.randint(0, len(words)), draw.randint(1, 12)
            unit = draw.choices("pqrs", k=period)
            words[at:at] = (unit * 12)[: draw.randint(period, 6 * period)]
        yield i, draw.choice([" ", "\n", " \t "]).join(words)
    yield from ((1000, None), (1001, ""), (1002, " \n "), (1003, "ha " * 5), (1004, "ha " * 6), (1005, "ha " * 20000), (1005, "ha " * 6))
    yield 1006, " ".join(f"u{i % 7000}" for i in range(30000))
    yield None, "a b a b a b a b"


def test_runs_and_collapsed_texts(spark):
    rows = list(repeating_texts())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    found = periodic_runs.find_runs(docs, "doc_id").collect()
    expected = []
    for i, text in rows:
        words = (text or "").split()
        if len(words) < 10000:
            runs = by_hand(words, (6, 4))
        else:
            runs = [(0, len(words), 7000 if len(words) == 30000 else 1)]
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        expected.append((i or -1, runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    assert sorted((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)
    assert sum(bool(runs) for _, runs, _ in expected) > 50


def test_summary_names_the_run_with_most_periods(spark, no_documents):
    rows = [(1, "x " * 6 + "a b c " * 7 + "y " * 7), (2, "one two"), (3, None)]
    found = {r.doc_id: r for r in summarise_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][1:6] == (3, 6, 21, 3, 7000) and found[2][1:6] == found[3][1:6] == (0, None, None, None, None)
    assert summarise_runs(no_documents).collect() == []
