"""Personal data against plain Python patterns. All identifiers here are made up for the tests."""

import random
import re
import time

from homestead.llm.personal_data import find_personal_data, score_patterns

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 12 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d),
        "phone": lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15,
    }
    return sorted(
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text)
        if valid[kind](m[0])
    )


def test_patterns_against_plain_search(spark, documents, rows):
    draw = random.Random(2)
    pieces = ["a.b@c.de", "_x@y.com", "@", ".", "192.168.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100", "+44", " ", "é🙂", "0", "0001.2.3.004", "x", "-", "\n", "99999999999999999999999.1.1.1"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(1500)]
    texts += ["9" * 20000, "x" * 50000, "1 " * 5000, "a@" * 3000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t or "") for i, t in enumerate(texts)}
    assert find_personal_data(documents).count() == len(rows)


def test_context_finds_what_no_pattern_knows(spark):
    """Short numbers after a word that elsewhere comes before card numbers only."""
    cards = ["4111111111111111", "4012888888881881", "4222222222222220", "4000056655665556", "4242424242424242", "5555555555554444"]
    texts = [f"please charge {c} today" for c in cards] + ["please charge 123456 today", "there were 123 of them", "there were 55 left"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_personal_data(docs).collect()}
    assert found == {i: [(14, 4, 20, "id")] if i == 6 else [] for i in range(len(texts))}


def test_many_numbers_in_one_text(spark):
    """The work grows with the text, not with its square."""
    text = " ".join(f"no {i}" for i in range(100_000)) + " 10.0.0.1"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = find_personal_data(docs).first()
    assert [tuple(s) for s in found.base] == [(len(text) - 8, 1, len(text), "ip")] and time.monotonic() - began < 60


def test_share_of_planted_identifiers_that_context_finds(spark):
    """Made-up member numbers in contexts where card numbers also stand, and plain numbers elsewhere."""
    draw = random.Random(9)

    def card():
        digits = [draw.randrange(10) for _ in range(15)]
        return next("".join(map(str, [*digits, d])) for d in range(10) if luhn([*digits, d]))

    contexts = ["charge", "member", "account", "card:"]
    seeds = [f"some words {draw.choice(contexts)} {card()} and more" for _ in range(400)]
    planted = [f"some words {draw.choice(contexts)} {draw.randrange(10**5, 10**7)} and more" for _ in range(60)]
    clean = [f"there were {draw.randrange(10**6)} of them in {draw.randrange(1900, 2030)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(seeds + planted + clean)), "doc_id long, text string")
    hits = {r.doc_id for r in find_personal_data(docs).where("size(found) > 0").collect()}
    assert len(hits & set(range(400, 460))) >= 54 and not hits & set(range(460, 760))


def test_pattern_scores_spread(spark):
    edges = spark.createDataFrame(
        [("a", "0", i, i < 9) for i in range(10)] + [("b", "0", 9, False), ("c", "0", 20, False)],
        "before string, shape string, value long, seed boolean",
    )
    scores = {r.before: r.score for r in score_patterns(edges, 2).collect()}
    assert scores["a"] > scores["b"] > scores["c"] == 0


def test_empty_table(no_documents):
    assert find_personal_data(no_documents).collect() == []
