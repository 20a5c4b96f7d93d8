"""A corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm import byte_bpe, exact_copies, language_id, shingle_join, source_mix
from homestead.llm.staging import staged
from homestead.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are in no known language or have no letters."""
    model = language_id.train_language_model(docs)
    return language_id.identify_languages(docs, model).where("accepted").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    return shingle_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with offsets for decoding."""
    encoded = byte_bpe.encode_documents(docs)
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
