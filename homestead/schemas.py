"""Table layouts and value domains of the housing data."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven-column house layout used by the enriched, history and merged tables.
HOUSE_COLUMNS: tuple[str, ...] = ("id", "loc", "size", "rooms", "bathrooms", "year", "price")

# Header of a raw new-house CSV shard, in its canonical order.
CSV_HEADER_COLUMNS: tuple[str, ...] = (
    "index", "id", "size", "loc", "rooms", "bathrooms", "year", "price",
)

# Location dimension columns.
LOCATION_COLUMNS: tuple[str, ...] = ("loc", "crime", "salary")

# Default model features and label.
FEATURE_COLUMNS: tuple[str, ...] = ("size", "rooms", "bathrooms", "year")
LABEL_COLUMN = "price"

# Value domains: (first, last, step) of each generated attribute.
SIZE_DOMAIN = (50, 990, 10)
ROOMS_DOMAIN = (1, 11, 1)
BATHROOMS_DOMAIN = (1, 11, 1)
YEAR_DOMAIN = (0, 99, 1)
CRIME_DOMAIN = (1, 10, 1)
SALARY_DOMAIN = (20, 90, 10)

# Default number of location numbers and generator seed.
DEFAULT_LOCATIONS = 10_000
DEFAULT_SEED = 10


def long_schema(names) -> T.StructType:
    """A schema of nullable BIGINT columns with the given names."""
    return T.StructType([T.StructField(n, T.LongType(), True) for n in names])


HOUSE_SCHEMA = long_schema(HOUSE_COLUMNS)
