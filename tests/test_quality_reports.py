"""Quality reports over a few listings, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from homestead.plans import quality

RIGHT = 50_000 + 5_000 * 2 + 5_000 * 3 + 1_000 + 500 + 10_000 * 89
LISTINGS = [
    # id, loc, size, rooms, bathrooms, year, price, source_file, file_row, batch_no, listed_at
    (1, 1, 50, 1, 1, 10, RIGHT, "a", 0, 0, dt.datetime(2026, 1, 5)),
    (1, 1, 50, 1, 1, 10, RIGHT, "a", 0, 0, dt.datetime(2026, 1, 5)),
    (1, 1, 50, 1, 1, 10, None, "b", 1, 2, dt.datetime(2026, 1, 18, 23, 59)),
    (2, 1, 50, 1, 1, 10, RIGHT + 1, "b", 2, 1, dt.datetime(2026, 1, 10, 12)),
    (3, 9, 50, 1, 1, 10, 5, "b", 3, 1, None),
    (None, None, 50, 1, 1, 10, 5, "b", 4, 1, dt.datetime(2026, 1, 12)),
    (None, None, 50, 1, 1, 10, 5, "b", 5, 1, dt.datetime(2026, 2, 1)),
]


@pytest.fixture
def folder(spark, scratch):
    kinds = "id long, loc long, size long, rooms long, bathrooms long, year long, price long, source_file string, file_row long, batch_no long, listed_at timestamp"
    spark.createDataFrame(LISTINGS, kinds).write.parquet(f"{scratch}/house_listings.parquet")
    spark.createDataFrame([(1, 3, 2), (2, 0, 0)], "loc long, crime long, salary long").write.parquet(f"{scratch}/locations.parquet")
    return scratch


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_ids_count_copies_versions_and_files(spark, folder):
    found = quality.repeated_house_ids(spark, folder).where("id is not null")
    assert rows(found, "id", "n_rows", "n_versions", "n_files", "first_batch", "last_batch") == [(1, 3, 2, 2, 0, 2)]


def test_late_rows_are_before_their_week(spark, folder):
    found = quality.late_listing_rows(spark, folder)
    assert rows(found, "id", "file_row", "days_late") == [(1, 1, 0), (2, 2, 1)]


def test_price_mismatches_include_missing_prices_but_no_unknown_locations(spark, folder):
    found = quality.price_formula_mismatches(spark, folder)
    assert rows(found, "id", "price", "expected_price") == [(1, None, RIGHT), (2, RIGHT + 1, RIGHT)]


def test_validation_names_the_first_failed_check(spark, scratch):
    listings = [
        # file_row, loc, price, size, rooms, bathrooms, year
        (0, 1, 5, 50, 1, 1, 0),
        (0, 1, 5, 50, 1, 1, 0),
        (1, None, None, 0, 0, 0, -1),
        (2, 1, None, 0, 0, 0, -1),
        (3, 1, 5, 55, 0, 0, -1),
        (4, 1, 5, 1000, 1, 1, 0),
        (5, 1, 5, 990, 12, 0, 0),
        (6, 1, 5, 990, 11, 0, 100),
        (7, 1, 5, 990, 11, 11, 100),
        (8, 1, 5, None, 11, 11, 99),
    ]
    kinds = "file_row long, loc long, price long, size long, rooms long, bathrooms long, year long"
    df = spark.createDataFrame(listings, kinds).selectExpr("'a' source_file", "file_row id", "*")
    df.write.parquet(f"{scratch}/house_listings.parquet")
    found = quality.validate_listings(spark, scratch)
    reasons = [None, None, "loc_null", "price_null", "size", "size", "rooms", "bathrooms", "year", "size"]
    expected = [(row[0], reason is None, reason) for row, reason in zip(listings, reasons)]
    assert rows(found, "file_row", "valid", "reason") == sorted(expected, key=repr)


def test_validated_rows_are_written_without_sorting_them_by_table(spark, sf0001, monkeypatch):
    def sorting(*_):
        raise AssertionError("a write partitioned by a column sorts each task's rows")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", sorting)
    found = quality.validate_listings(spark, sf0001)
    assert found.count() == spark.read.parquet(f"{sf0001}/house_listings.parquet").count()
    assert found.where("valid != (reason is null)").isEmpty()
