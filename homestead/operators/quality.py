"""Data-quality reports over house listings and the location dimension.

All reports are aggregations with map-side partial aggregation, so a hot key
(one location holding a large share of listings) is combined inside each
task before the shuffle. Distinct counts per group are written as two
aggregation levels rather than a ``count(DISTINCT)`` next to other aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestead.functions.pricing import house_price
from homestead.schemas import (
    BATHROOMS_DOMAIN,
    ROOMS_DOMAIN,
    SIZE_DOMAIN,
    YEAR_DOMAIN,
)

HOUSE_ATTRIBUTES = ("size", "loc", "rooms", "bathrooms", "year", "price")


def _in_domain(col: str, domain: tuple[int, int, int]) -> F.Column:
    first, last, step = domain
    c = F.col(col)
    ok = c.between(first, last)
    if step != 1:
        ok = ok & ((c - F.lit(first)) % F.lit(step) == 0)
    return F.coalesce(ok, F.lit(False))


def validation_reason() -> F.Column:
    """First failed domain check of a listing, or null when all pass.

    Order: loc_null, price_null, size (50..990 step 10), rooms (1..11),
    bathrooms (1..11), year (0..99).
    """
    return (
        F.when(F.col("loc").isNull(), F.lit("loc_null"))
        .when(F.col("price").isNull(), F.lit("price_null"))
        .when(~_in_domain("size", SIZE_DOMAIN), F.lit("size"))
        .when(~_in_domain("rooms", ROOMS_DOMAIN), F.lit("rooms"))
        .when(~_in_domain("bathrooms", BATHROOMS_DOMAIN), F.lit("bathrooms"))
        .when(~_in_domain("year", YEAR_DOMAIN), F.lit("year"))
    )


def validate_rows(listings: DataFrame) -> DataFrame:
    """Every listing with ``reason`` (first failed check) and ``valid`` (no failure)."""
    reason = validation_reason()
    return listings.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def price_mismatches(joined: DataFrame) -> DataFrame:
    """House-location pairs whose price is null or differs from the formula.

    ``joined`` holds house columns plus the location's ``crime`` and
    ``salary``. ``expected_price`` is null when either is null.
    """
    expected = house_price("size", "salary", "crime", "rooms", "bathrooms", "year")
    with_expected = joined.withColumn("expected_price", expected)
    differs = (
        F.col("price").isNull()
        | F.col("expected_price").isNull()
        | (F.col("price") != F.col("expected_price"))
    )
    return with_expected.where(differs)


def duplicate_keys(dim: DataFrame, key: str = "loc", values=("crime", "salary")) -> DataFrame:
    """Keys listed more than once, with their row count and number of distinct value tuples.

    Two nulls count as equal when tuples are compared.
    """
    per_version = dim.groupBy(key, *values).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    )
    return per_key.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_versions") > 1)


def repeated_ids(listings: DataFrame, key: str = "id") -> DataFrame:
    """Ids with several listing rows: rows, distinct versions, distinct files, batch span."""
    per_version = listings.groupBy(key, *HOUSE_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("batch_no").alias("b_min"),
        F.max("batch_no").alias("b_max"),
    )
    versions = per_version.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("b_min").alias("first_batch"),
        F.max("b_max").alias("last_batch"),
    )
    files = (
        listings.select(key, "source_file").distinct()
        .groupBy(key).agg(F.count("source_file").cast("bigint").alias("n_files"))
    )
    multi = versions.where(F.col("n_rows") > 1)
    return multi.join(files, on=key, how="inner").select(
        key, "n_rows", "n_versions", "n_files", "first_batch", "last_batch"
    )


def duplicate_rows(listings: DataFrame, keys=("source_file", "file_row")) -> DataFrame:
    """(source_file, file_row) pairs delivered more than once, with the copy count and id."""
    return (
        listings.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("id").alias("id"))
        .where(F.col("copies") > 1)
        .select(*keys, "id", "copies")
    )


def shard_summary(listings: DataFrame) -> DataFrame:
    """Per delivered shard: rows, distinct ids, first batch and arrival window."""
    per_id = listings.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("batch_no").alias("batch_no"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_id.groupBy("source_file").agg(
        F.min("batch_no").alias("batch_no"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("id").cast("bigint").alias("n_ids"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )


def rows_per_key(listings: DataFrame, key: str = "loc") -> DataFrame:
    """Row count and share of all rows per key value; a null key is one group."""
    total = listings.count()
    counts = listings.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.withColumn(
        "share", F.col("n_rows").cast("double") / F.lit(float(total) if total else float("nan"))
    )


def id_volumes(listings: DataFrame, base: DataFrame, key: str = "id") -> DataFrame:
    """Row counts, distinct ids of each table and ids shared by both, in one shuffle on the id."""
    tagged = listings.select(key, F.lit(1).alias("in_l"), F.lit(0).alias("in_b")).unionByName(
        base.select(key, F.lit(0).alias("in_l"), F.lit(1).alias("in_b"))
    )
    per_id = tagged.groupBy(key).agg(F.sum("in_l").alias("nl"), F.sum("in_b").alias("nb"))
    has_id = F.col(key).isNotNull()
    return per_id.agg(
        F.sum("nl").cast("bigint").alias("listing_rows"),
        F.count_if(has_id & (F.col("nl") > 0)).cast("bigint").alias("listing_ids"),
        F.sum("nb").cast("bigint").alias("base_rows"),
        F.count_if(has_id & (F.col("nb") > 0)).cast("bigint").alias("base_ids"),
        F.count_if(has_id & (F.col("nl") > 0) & (F.col("nb") > 0)).cast("bigint").alias("shared_ids"),
    )


def batch_start(batch_no: F.Column, origin: dt.datetime) -> F.Column:
    """Start of weekly batch ``batch_no``: ``origin`` plus that many weeks, in UTC micros."""
    origin_us = int(origin.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(origin_us) + batch_no * F.lit(7 * 86_400 * 1_000_000))


def late_rows(
    listings: DataFrame, origin: dt.datetime = dt.datetime(2026, 1, 5)
) -> DataFrame:
    """Listings whose event time precedes their batch week, with whole days late (rounded down)."""
    start = batch_start(F.col("batch_no"), origin)
    lag_us = F.unix_micros(start) - F.unix_micros(F.col("listed_at"))
    return (
        listings.where(F.col("listed_at") < start)
        .select(
            "source_file", "file_row", "id", "batch_no", "listed_at",
            F.floor(lag_us / F.lit(86_400 * 1_000_000)).cast("bigint").alias("days_late"),
        )
    )


def approx_distinct(df: DataFrame, key: str = "id", rsd: float = 0.02) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_ids"),
    )


def approx_percentiles(
    df: DataFrame, col: str = "price", probs=(0.1, 0.5, 0.9), accuracy: int = 1000
) -> DataFrame:
    """One-pass approximate percentiles; rank error at most ``1/accuracy`` of the row count."""
    est = df.agg(
        F.percentile_approx(col, list(probs), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("pv")).select(
        F.col("pv.p").alias("p"), F.col("pv.value").cast("bigint").alias("value")
    )
