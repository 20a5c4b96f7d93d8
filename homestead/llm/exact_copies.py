"""Exact duplicates of documents, with frequent texts settled without a shuffle.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space. A Misra-Gries summary of the texts' digests names the
few that can be frequent. For those, the row that stays is found by a partial
aggregate and sent to every task; all other digests are grouped by an ordinary
shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.staging import staged

#: Digests with more than this share of all rows are settled by broadcast; at most its inverse are.
FREQUENT_SHARE = 0.001

#: White space that has to change; a single space may stay as it is.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the normalised text in UTF-8; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def _first_row() -> Column:
    return F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))


def group_copies(rows: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Decide which row of each group of equal texts stays.

    ``rows`` has ``doc_id``, ``text_sha256`` and a unique ``row``, and should be
    a written table. Returns them with ``keep_id``, ``group_size`` and ``kept``.
    The smallest doc_id stays; null ids come last, and of rows that repeat an id
    the first one stays, so each group keeps exactly one row.
    """
    suspects = rows.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    frequent = (
        rows.join(F.broadcast(suspects), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(_first_row().alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    by_text = Window.partitionBy("text_sha256")
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumn("first", _first_row().over(by_text))
        .withColumn("group_size", F.count("*").over(by_text))
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "row",
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Reads ``doc_id`` and ``text`` only. An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id",
        text_digest(F.col("text")).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    return group_copies(staged(rows, "text-digests")).drop("row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The decision is made on ids and digests alone; whole rows move once, when
    those that stay are picked by row number.
    """
    rows = staged(
        docs.select(
            F.struct("*").alias("doc"),
            text_digest(F.col("text")).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digested-documents",
    )
    stay = group_copies(rows.select(F.col("doc.doc_id"), "text_sha256", "row")).where("kept")
    return rows.join(stay.select("row"), "row", "left_semi").select("doc.*")
