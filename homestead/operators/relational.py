"""Relational building blocks of the housing flow.

The enrichment join, the upsert by id and their parts. Each function returns
a lazy DataFrame. Whether a small side is broadcast is left to Spark, which
knows its size when the join runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by name; naming an absent column is harmless."""
    return df.drop(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select and order columns by name, whatever the source order."""
    return df.select(*names)


def cast_column(df: DataFrame, name: str, dtype: str = "double") -> DataFrame:
    """Replace a column with its cast; text that does not parse becomes null."""
    return df.withColumn(name, F.col(name).try_cast(dtype))


def enrich_join(facts: DataFrame, dim: DataFrame, on: str = "loc", how: str = "inner") -> DataFrame:
    """Equi-join facts to a dimension with one key column in the output.

    Inner: unmatched and null keys drop out, and a key the dimension lists
    k times yields k copies of each fact row.
    """
    return facts.join(dim, on=on, how=how)


def houses_in_known_locations(
    houses: DataFrame, locations: DataFrame, on: str = "loc",
) -> DataFrame:
    """Inner-join houses to locations, keeping the house columns and then the location's."""
    loc_cols = [c for c in locations.columns if c != on]
    dim = locations.select(on, *loc_cols)
    joined = houses.join(dim, on=on, how="inner")
    return joined.select(*houses.columns, *loc_cols)


def dimension_lookup(
    facts: DataFrame, dim: DataFrame, on: str, columns: Sequence[str],
) -> DataFrame:
    """Attach dimension columns to every fact row; a missing key gives nulls.

    A key listed k times in the dimension yields k rows.
    """
    return facts.join(dim.select(on, *columns), on=on, how="left").select(*facts.columns, *columns)


def filter_known_keys(
    facts: DataFrame, dim: DataFrame, on: str = "loc",
) -> DataFrame:
    """Keep fact rows whose key the dimension lists, once per listing.

    Only the dimension's key column takes part, so the join filters and
    multiplies but adds no columns.
    """
    keys = dim.select(on)
    return facts.join(keys, on=on, how="inner").select(*facts.columns)


def matched_history(history: DataFrame, incoming: DataFrame, on: str = "id") -> DataFrame:
    """History rows whose key occurs in the batch, once per matching batch row."""
    return history.join(incoming.select(on), on=on, how="inner").select(*history.columns)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows that equal no right row; rows compare whole, nulls equal."""
    return left.subtract(right.select(*left.columns))


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack two tables by column name, keeping every copy."""
    return left.unionByName(right.select(*left.columns))


def upsert(history: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Merge a batch into history: the batch replaces every history row sharing its key.

    Result = every batch row as is (copies kept) plus the distinct history
    rows whose key is null or absent from the batch. There is no latest-wins
    and no delete; a null key never matches. Columns are matched by name.

    Plan: the batch keys are de-duplicated map-side and anti-joined to the
    keyed history, whose de-duplication then reuses the join's partitioning
    on the key. Null-key history rows skip the join, so they cannot pile up
    in one join partition.
    """
    cols = history.columns
    batch = incoming.select(*cols)
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    keyed = (
        history.where(F.col(key).isNotNull())
        .join(batch_keys, on=key, how="left_anti")
        .select(*cols)
        .distinct()
    )
    unkeyed = history.where(F.col(key).isNull()).distinct()
    return keyed.unionByName(unkeyed).unionByName(batch)


def repeated_merge_changes(history: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose number of copies changes when the same batch is merged a second time.

    Returns the columns of ``history`` with ``copies_once`` and ``copies_twice``.
    A row with a key is replaced by itself, so only rows without one can change,
    and only those are merged here. No rows means that a merge can be repeated.
    """
    cols = history.columns
    batch = incoming.select(*cols).where(F.col(key).isNull())
    once = upsert(history.where(F.col(key).isNull()), batch, key)
    twice = upsert(once, batch, key)
    counted = once.select(*cols, F.lit(1).alias("once"), F.lit(0).alias("twice")).unionByName(
        twice.select(*cols, F.lit(0).alias("once"), F.lit(1).alias("twice"))
    )
    copies = counted.groupBy(*cols).agg(F.sum("once").alias("copies_once"), F.sum("twice").alias("copies_twice"))
    return copies.where("copies_once <> copies_twice")


def record_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the table's row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` and an observation that has its row count ``n`` once an action has read it, without a scan of its own."""
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias("n")), seen


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
