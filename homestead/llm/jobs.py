"""The corpus operators as jobs over a folder of tables.

Every job takes (spark, folder) and reads the whole table ``documents``. Most
return one row for each document. The operators keep their own outputs, such as texts,
spans and token ids; the jobs add digests and counts of them, which stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm import (
    byte_bpe,
    collocations,
    exact_copies,
    kd_shards,
    language_id,
    license_scan,
    periodic_runs,
    personal_data,
    piecewise_hash,
    shingle_join,
    source_mix,
    subword_scores,
)
from homestead.llm import (
    repeated_passages as passages,
)
from homestead.session import read_table


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents, and how like they are to an edited text's and the next document's."""
    found = piecewise_hash.fingerprint_with_edits(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in documents; ``base`` columns count the exact names alone."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["start"])).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["found"])), F.lit(0.0)).alias("score"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of documents, and the bytes that they decode to, as digests."""
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"))
    return byte_bpe.decode_documents(encoded).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of documents, from a model that never sees the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model).select("doc.doc_id", "lang_pred", "score", "accepted")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes."""
    found = kd_shards.shard_documents(read_table(spark, folder, "documents"), 24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    found = source_mix.plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return found.select("doc.doc_id", "size", "source_size", "target", "taken", "shards")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data; ``base`` columns are of fixed patterns alone."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.PATTERNS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "found"))).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.group_similar(read_table(spark, folder, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents have, exactly or nearly."""
    return passages.find_repeated_passages(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For each document, the number of runs, the one with most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.find_runs(docs, "doc_id")
    none = F.lit(None).cast(periodic_runs.RUN)

    def stronger(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", none, stronger)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of documents by a subword model that never sees the held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return subword_scores.score_documents(docs, ~F.col("held_out"), "doc_id", "held_out")
