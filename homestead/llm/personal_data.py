"""Personal data in documents: fixed patterns, and identifiers found by their context.

Email addresses, IP addresses, card and phone numbers are found by pattern.
They are the seeds of a bootstrap: the word before a seed and the seed's shape
make a lexical pattern. A graph joins patterns to all number-like words that
they match anywhere in the corpus. Scores pass over its edges for a few rounds:
a pattern scores by the share of its words that are personal data, a word by
its best pattern. What patterns with high scores match is taken as an
identifier of the kind ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestead.llm.staging import staged

#: Kinds in the order in which spans that start together are listed. Repeats
#: are possessive and starts inside a run are skipped, which finds the same
#: matches without retries over long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FOUND_KIND = "id"

#: Words with a digit, without ASCII white space.
_NUMBER_LIKE = r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*+"
#: Matches of a text that are placed together.
_PART = 256
#: Rounds of scoring, score that a pattern needs, and different seeds that it must have.
ROUNDS, LEAST_SCORE, LEAST_SEEDS = 3, 0.8, 3


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value, before), in code points; ``before`` is the text since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.char_length(piece["before"])
        end = begin + F.char_length(piece["value"])
        match = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(match)).alias("out"))

    def place(done: Column, part: Column) -> Column:
        """Places within a part are gathered apart, as each step copies what it has so far."""
        start = F.struct(done["at"].alias("at"), none.alias("out"))
        return F.aggregate(part, start, step, lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], new["out"]).alias("out")))

    def in_parts(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(_PART))
        return F.transform(firsts, lambda first: F.slice(matches, first, _PART))

    # The one-element array has the matches worked out once for all parts.
    parts = F.transform(F.array(F.slice(pieces, F.lit(1), F.size(found))), in_parts)[0]
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), place, lambda done: done["out"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of card numbers."""

    def weighed(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, place: total + weighed(place)) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: ~F.exists(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) > 3)
    & ~F.exists(F.split(value, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") > 255),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _spans_of(text: Column, order: int, kind: str) -> Column:
    def span(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.transform(F.filter(_matches(text, PATTERNS[kind]), lambda m: _VALID[kind](m["value"])), span)


def _base_spans(text: Column) -> Column:
    return F.array_sort(F.concat(*(_spans_of(text, order, kind) for order, kind in enumerate(PATTERNS))))


def _shape(value: Column) -> Column:
    """The word with runs of digits, capitals and other letters each as one sign."""
    for letters, sign in ((r"[0-9]+", "0"), (r"\p{Lu}+", "A"), (r"[\p{L}&&[^A]]+", "a")):
        value = F.regexp_replace(value, letters, sign)
    return value


def _candidates(text: Column, base: Column) -> Column:
    """Number-like words with their context, and whether a base span starts in them; words inside a span are left out."""

    def word(m: Column) -> Column:
        value = F.regexp_replace(m["value"], r"[^\p{L}\p{N}]+$", "")
        end = m["start"] + F.char_length(value)
        return F.struct(
            m["start"].alias("start"),
            end.alias("end"),
            F.xxhash64(value).alias("value"),
            _shape(value).alias("shape"),
            F.lower(F.regexp_extract(F.right(m["before"], F.lit(60)), r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*$", 1)).alias("before"),
            F.exists(base, lambda b: (b["start"] >= m["start"]) & (b["start"] < end)).alias("seed"),
            F.exists(base, lambda b: (b["start"] < end) & (b["end"] > m["start"])).alias("covered"),
        )

    words = F.transform(_matches(text, _NUMBER_LIKE), word)
    return F.filter(words, lambda w: (w["seed"] | ~w["covered"]) & (w["before"] != ""))


def score_patterns(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the patterns of a graph with ``before``, ``shape``, ``value`` and ``seed``.

    Returns before, shape, score and seeds, the number of different seeds.
    """
    pattern = ["before", "shape"]
    words = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for turn in range(rounds):
        scored = edges.join(words, "value").groupBy(*pattern)
        patterns = scored.agg((F.sum("score") / (F.count("*") + 0.5)).alias("score"), F.sum(F.col("seed").cast("int")).alias("seeds"))
        patterns = staged(patterns, "context-patterns")
        if turn < rounds - 1:
            best = F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score")))
            words = edges.join(patterns, pattern).groupBy("value").agg(best.alias("score"))
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns one row per row of ``docs``: doc_id, ``base`` and ``found``, arrays
    of (start, order, end, kind) in code points with the end exclusive. Null or
    empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    rows = rows.withColumn("base", F.when(F.col("text").rlike("[0-9@]"), _base_spans(F.col("text"))))
    words = F.when(F.col("text").rlike("[0-9]"), _candidates(F.col("text"), F.coalesce("base", F.array())))
    rows = staged(rows.select("doc_id", "row", "base", words.alias("words")), "personal-data")
    near = rows.select("row", F.explode("words").alias("word")).select("row", "word.*")
    edges = staged(near.groupBy("before", "shape", "value").agg(F.max("seed").alias("seed")), "context-words")
    good = score_patterns(edges).where((F.col("score") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS))
    span = F.struct("start", F.lit(len(PATTERNS)).alias("order"), "end", F.lit(FOUND_KIND).alias("kind"))
    found = near.where("not seed").join(good, ["before", "shape"]).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return rows.join(found, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("found", none).alias("found")
    )
