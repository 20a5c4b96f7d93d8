"""License texts in documents, found by voting on alignment diagonals.

Every pair of neighbouring words in a document is joined to the places where
license templates have that pair. A hit votes for the diagonal ``document place
- template place``. A passage that follows a template gathers its votes on one
diagonal, or on neighbouring ones where words were added or left out; these are
merged and kept if enough of the template's pairs were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestead.llm.staging import staged

#: License names whose words must stand together exactly.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Openings of common license notices, found even where a few words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Share of a notice's word pairs that a passage must have.
LEAST_FOUND = 0.7
#: Diagonals this near to each other belong to one passage.
NEAR = 3

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def document_words(text: Column) -> Column:
    """Words of lower-cased text: runs of digits, letters and all non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAP), "")


def _template_pairs(spark: SparkSession, texts_of_kind: dict[bool, dict[str, str]]) -> DataFrame:
    rows = []
    for exact, texts in texts_of_kind.items():
        for text, label in texts.items():
            words = text.split()
            rows += [(text, label, exact, len(words), at, *pair) for at, pair in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(
        rows, "template string, label string, exact boolean, n int, at int, first string, second string"
    ).withColumn("pair", F.xxhash64("first", "second"))


def notice_pairs(notices: DataFrame) -> DataFrame:
    """Neighbouring words of the license texts in a table of (text, label), in the form the scan joins to.

    Texts that differ only in case or punctuation count once, under the first
    of their labels. Texts of fewer than two words can't be found.
    """
    words = document_words(F.col("text"))
    texts = notices.select(F.array_join(words, " ").alias("template"), "label").where(~F.col("template").isin(*PHRASES))
    placed = (
        texts.groupBy("template").agg(F.min("label").alias("label"))
        .withColumn("words", F.split("template", " "))
        .where("size(words) > 1")
        .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    )
    first, second = F.get("words", F.col("at")), F.get("words", F.col("at") + 1)
    return placed.select(
        "template", "label", F.lit(False).alias("exact"), F.size("words").alias("n"), "at",
        first.alias("first"), second.alias("second"), F.xxhash64(first, second).alias("pair"),
    )


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """License passages of every document.

    ``notices`` is a table of license texts (text, label), of any length and
    number, to look for in place of the common openings in ``NOTICES``.

    Returns one row per row of ``docs``: doc_id, n_words, and ``spans``, an array
    of (start, end, label, exact, found) with word places from 0 and the share
    of the template's pairs found. Null or empty text has no words and no spans.
    """
    if notices is None:
        pairs = F.broadcast(_template_pairs(docs.sparkSession, {True: PHRASES, False: NOTICES}))
    else:
        pairs = _template_pairs(docs.sparkSession, {True: PHRASES}).union(notice_pairs(notices))
    words = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), document_words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words").cast("long"))
    # Place -1 stands for the document itself, so that those without a hit stay.
    places = words.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))).alias("place"))
    first, second = F.get("words", F.col("place")), F.get("words", F.col("place") + 1)
    hits = (
        places.select("doc_id", "row", "n_words", "place", F.when(F.col("place") >= 0, F.xxhash64(first, second)).alias("pair"), first.alias("word"), second.alias("next"))
        .join(pairs, "pair", "left")
        .where((F.col("place") < 0) | ((F.col("word") == F.col("first")) & (F.col("next") == F.col("second"))))
        .select("doc_id", "row", "n_words", "place", "template", "label", "exact", "n", "at")
    )
    hits = staged(hits, "license-hits")
    document = ["row", "template"]
    by_diagonal = Window.partitionBy(*document).orderBy("diagonal")
    votes = (
        hits.where("place >= 0")
        .withColumn("diagonal", F.col("place") - F.col("at"))
        .groupBy(*document, "diagonal")
        .agg(
            F.first("label").alias("label"),
            F.first("exact").alias("exact"),
            F.first("n").alias("n"),
            F.min("place").alias("start"),
            F.max("place").alias("end"),
            F.collect_set("at").alias("found"),
        )
    )
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("exact"), 0).otherwise(NEAR), F.lit(True))
    passages = (
        votes.withColumn("passage", F.sum(apart.cast("int")).over(by_diagonal))
        .groupBy(*document, "passage")
        .agg(
            F.first("label").alias("label"),
            F.first("exact").alias("exact"),
            F.first("n").alias("n"),
            F.min("start").alias("start"),
            (F.max("end") + 2).alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
        )
        .withColumn("found", F.col("found") / (F.col("n") - 1))
        .where(F.col("found") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_FOUND))
        .where(F.col("end") - F.col("start") <= F.col("n") + F.greatest(F.lit(NEAR * 2), F.floor(F.col("n") / 10)))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "label", "exact", "found"))).alias("spans"))
    )
    spans = F.coalesce(F.col("spans"), F.array().cast("array<struct<start:int,end:int,label:string,exact:boolean,found:double>>"))
    return hits.where("place < 0").join(passages, "row", "left").select("doc_id", "n_words", spans.alias("spans"))
