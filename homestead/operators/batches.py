"""Applying ordered groups of new rows to a history.

:func:`apply_groups_in_order` is the production path: it keeps the history and each
group in a merge log, so that a rerun merges only what is new or corrected.
:func:`replay_groups` computes the same final state in one pass over plain tables
(one shuffle on the key) and serves as its cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestead.operators.merge_log import MergeLog

_G = "__group"
_LAST = "__last"


def replay_groups(
    history: DataFrame, rows: DataFrame, group_col: str, key: str = "id"
) -> DataFrame:
    """Final state after merging each group of ``rows`` into ``history`` in increasing group order.

    Each step is an upsert: the distinct state rows whose key is absent from
    the group, plus all rows of the group. Hence, in the final state, a key of
    the last group keeps all its rows of it; a key last seen in an earlier
    group keeps that group's distinct rows; other keys keep their distinct
    history rows. Null keys never match: history and all but the last group's
    null-key rows collapse to distinct rows, the last group's are kept whole.
    """
    cols = history.columns
    last = rows.agg(F.max(group_col)).first()[0]
    if last is None:
        return history
    tagged = history.select(*cols, F.lit(None).cast(rows.schema[group_col].dataType).alias(_G)).unionByName(
        rows.select(*cols, F.col(group_col).alias(_G))
    )
    keyed = tagged.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(_G).alias(_LAST))
    winners = keyed.join(latest, on=key, how="inner").where(F.col(_G).eqNullSafe(F.col(_LAST)))
    unkeyed = tagged.where(F.col(key).isNull())
    in_last = F.col(_G).eqNullSafe(F.lit(last))
    kept_whole = winners.where(in_last).select(*cols).unionByName(unkeyed.where(in_last).select(*cols))
    collapsed = winners.where(~in_last).select(*cols).distinct().unionByName(
        unkeyed.where(~in_last).select(*cols).distinct()
    )
    return collapsed.unionByName(kept_whole)


def version_history(history: DataFrame, rows: DataFrame, group_col: str, key: str = "id") -> DataFrame:
    """Every version of each row, with the groups between which it was valid.

    A version is a distinct row of ``history`` (``from_batch`` null) or of one
    group of ``rows``. ``to_batch`` is the next later group in which the key
    occurs again, null if there is none. The versions with ``from_batch`` null or
    at most b and ``to_batch`` null or above b are the distinct rows of the state
    after merging group b. Null keys are never replaced.
    """
    cols = history.columns
    first = history.select(*cols, F.lit(None).cast("long").alias("from_batch")).distinct()
    later = rows.select(*cols, F.col(group_col).cast("long").alias("from_batch")).distinct()
    versions = first.unionByName(later)
    newest_first = Window.partitionBy(key).orderBy(F.col("from_batch").desc_nulls_last())
    groups = versions.where(F.col(key).isNotNull()).select(key, "from_batch").distinct()
    following = groups.withColumn("to_batch", F.lag("from_batch").over(newest_first)).where("to_batch is not null")
    following = following.select(F.col(key).alias(_G), F.col("from_batch").alias(_LAST), "to_batch")
    same = (F.col(key) == F.col(_G)) & F.col("from_batch").eqNullSafe(F.col(_LAST))
    return versions.join(following, same, "left").select(*cols, "from_batch", "to_batch")


def apply_groups_in_order(
    spark: SparkSession,
    history: DataFrame,
    rows: DataFrame,
    group_col: str,
    folder: str,
    key: str = "id",
) -> DataFrame:
    """Merge each group of ``rows`` into ``history`` in increasing order, with a version after each.

    A rerun over the same folder, with all rows so far, merges only the groups that
    are new or whose rows have changed, wherever they stand in the order. A group
    that was merged before and is now missing stops the run with an error. Rows
    with a null group count as one group, merged first. The versions are those of a
    :class:`~homestead.operators.merge_log.MergeLog`, which can also give the state
    after any group. One checksum for each group comes to the driver.
    """
    log = MergeLog(spark, folder, key).begin(history)
    log.merge(rows, group_col)
    return log.state()
