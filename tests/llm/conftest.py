"""Made-up documents with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeiorstnlu", k=draw.randint(2, 8))) for _ in range(n))


def make_documents() -> list[tuple]:
    base = words(1, 120)
    texts = {
        1: base,
        2: base.replace(" ", "\n\t ", 5),
        3: base + " ",
        4: "",
        5: None,
        6: None,
        7: "  \t\n ",
        8: "é",
        9: "It's I'll  'really' we're 12'34 ''s x  y\n\n z  ",
        10: "Released under the MIT License. mit license MIT\nLICENSE, GNU General  Public-License",
        11: "🙂" * 50 + " über straße ДОМ 東京",
        12: words(2, 5000),
        13: "a" * 3000 + "!" * 700 + " " * 300,
        14: base,
        15: base.upper(),
    }
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in texts.items()]
    rows += [(100 + i, words(100 + i, 10 + 7 * i), "fr", "s1", None) for i in range(40)]
    rows += [(200 + i, words(3, 30), None, "copied", 1) for i in range(60)]
    rows += [rows[0], rows[0], (None, base, "en", "s0", 1), (None, "only null id", "de", "s9", 1)]
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The made-up documents, with extra columns whose names the operators also use."""
    from pyspark.sql import functions as F

    made = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return made.withColumns({name: F.lit(7) for name in ("row", "size", "kept", "shard", "place", "name", "doc", "words")})


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
