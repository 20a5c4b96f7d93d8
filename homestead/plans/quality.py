"""Data-quality jobs over the listings and the location dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestead.operators import quality as q
from homestead.operators import relational as rel
from homestead.plans.common import output_folder, table, table_paths
from homestead.sources.paths import check_output_path

LISTING_COLUMNS = (
    "id", "size", "loc", "rooms", "bathrooms", "year", "price",
    "source_file", "file_row", "batch_no", "listed_at", "ingested_at",
)


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Check every listing against the value domains; write clean and quarantined rows.

    ``valid=true`` is the clean table, ``valid=false`` the quarantine with its
    reason. Each is written by itself, so no task has to sort its rows by table.
    Returns source_file, file_row, id, valid and reason for every row, read back.
    """
    listings = table(spark, folder, "house_listings")
    checked = q.validate_rows(listings)
    out = output_folder(spark, "validated")
    check_output_path(spark, out, table_paths(folder, "house_listings"))
    for valid in ("true", "false"):
        checked.where(f"valid = {valid}").drop("valid").write.parquet(f"{out}/valid={valid}")
    back = spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean"))
    return back.select("source_file", "file_row", "id", "valid", "reason")


def price_formula_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Listings in known locations whose price is missing or breaks the pricing formula."""
    listings = table(spark, folder, "house_listings")
    locations = table(spark, folder, "locations").select("loc", "crime", "salary")
    joined = rel.houses_in_known_locations(listings, locations, "loc")
    return q.price_mismatches(joined).select(
        "id", "source_file", "file_row", "loc", "price", "expected_price"
    )


def unknown_location_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Listings the enrichment drops: null location or one absent from the dimension."""
    listings = table(spark, folder, "house_listings")
    known = table(spark, folder, "locations").select("loc")
    return listings.join(known, on="loc", how="left_anti").select(*LISTING_COLUMNS)


def duplicate_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Location numbers listed more than once, and whether their values conflict."""
    return q.duplicate_keys(table(spark, folder, "locations"), "loc", ("crime", "salary"))


def repeated_house_ids(spark: SparkSession, folder: str) -> DataFrame:
    """House ids occurring in several listing rows, with versions, files and batch span."""
    return q.repeated_ids(table(spark, folder, "house_listings"), "id")


def duplicate_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows delivered more than once (same shard and row)."""
    return q.duplicate_rows(table(spark, folder, "house_listings"))


def distinct_house_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids of listings and history, and ids shared by both."""
    return q.id_volumes(table(spark, folder, "house_listings"), table(spark, folder, "base_houses"))


def rows_per_shard_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered shard: rows, distinct ids, first batch and arrival window."""
    return q.shard_summary(table(spark, folder, "house_listings"))


def houses_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per location and their share, showing the hot location and missing ones."""
    return q.rows_per_key(table(spark, folder, "house_listings"), "loc")


def late_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose event time precedes their batch week, with days late."""
    return q.late_rows(table(spark, folder, "house_listings"))


def approx_distinct_house_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and a HyperLogLog estimate (2% standard error) of distinct house ids."""
    return q.approx_distinct(table(spark, folder, "house_listings"), "id", 0.02)


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """10th, 50th and 90th listing price percentiles in one pass (rank error below 0.1%)."""
    return q.approx_percentiles(table(spark, folder, "house_listings"), "price", (0.1, 0.5, 0.9), 1000)


def location_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median listing price of each location and week, and its change since the location's previous week.

    A listing counts in the week, from Monday in UTC, in which it was listed; a row delivered twice counts once.
    """
    listings = table(spark, folder, "house_listings").where("loc is not null and price is not null and listed_at is not null").distinct()
    day = F.floor(F.unix_micros("listed_at") / 86_400_000_000).cast("int")
    week = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    weekly = listings.groupBy("loc", week.alias("week")).agg(F.count("*").alias("n_listings"), F.median("price").alias("median_price"))
    before = Window.partitionBy("loc").orderBy("week")
    return weekly.withColumns({
        "previous_week": F.lag("week").over(before),
        "change": F.col("median_price") - F.lag("median_price").over(before),
    })
