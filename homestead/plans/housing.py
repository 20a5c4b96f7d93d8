"""Housing jobs: enrich a batch, merge it into history, and their building blocks.

Each job takes a session and the folder holding the input tables
(``locations``, ``house_listings``, ``base_houses``) and returns a DataFrame.
Jobs that produce files write them under the session's shared work area and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.functions.globs import glob_match
from homestead.operators import comparables
from homestead.operators import relational as rel
from homestead.operators.batches import apply_groups_in_order, version_history
from homestead.plans.common import output_folder, table, table_paths
from homestead.schemas import HOUSE_COLUMNS, HOUSE_SCHEMA, LOCATION_COLUMNS, long_schema
from homestead.sources.csv_io import csv_overwrite, csv_scan
from homestead.sources.paths import check_output_path
from homestead.sources.versions import add_version, current_data, new_data_folder

#: What one step of a location's crime or salary adds to a price.
LOCATION_WEIGHT = 5000
BOOKKEEPING_COLUMNS = ("file_row", "index")


def enrich_houses(
    houses: DataFrame, locations: DataFrame, shard_glob: str | None = None
) -> DataFrame:
    """Houses whose location is known, once per matching location row, in the seven-column layout.

    ``shard_glob`` keeps only rows read from matching shards. The join only
    filters and multiplies; no location column is added.
    """
    if shard_glob is not None:
        houses = houses.where(glob_match("source_file", shard_glob))
    houses = rel.drop_columns(houses, *BOOKKEEPING_COLUMNS)
    return rel.filter_known_keys(houses, locations, "loc").select(*HOUSE_COLUMNS)


def enrich_house_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the new-house batch and write it as headered CSV; returns the written rows."""
    listings = table(spark, folder, "house_listings")
    locations = table(spark, folder, "locations")
    enriched = enrich_houses(listings, locations)
    out = output_folder(spark, "enriched")
    csv_overwrite(enriched, out, inputs=table_paths(folder, "house_listings", "locations"))
    return csv_scan(spark, out, HOUSE_SCHEMA)


def merged_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Base history merged with the enriched new batch, which is written first, as the merge reads it twice."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    batch = output_folder(spark, "enriched-batch")
    enrich_houses(table(spark, folder, "house_listings"), table(spark, folder, "locations")).write.parquet(batch)
    return rel.upsert(history, spark.read.parquet(batch), "id")


def upsert_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the enriched batch into history by id and write the full snapshot as headered CSV."""
    merged = merged_snapshot(spark, folder)
    out = output_folder(spark, "snapshot")
    csv_overwrite(merged, out, inputs=table_paths(folder, "base_houses", "house_listings", "locations"))
    return csv_scan(spark, out, HOUSE_SCHEMA)


def upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every history row whose id the listings carry by all of that id's listing rows."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    incoming = table(spark, folder, "house_listings").select(*HOUSE_COLUMNS)
    return rel.upsert(history, incoming, "id")


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What a merge does: history rows kept, replaced and collapsed, and batch rows added.

    One shuffle on the id: history rows are counted per (id, row) and batch
    rows per id, then joined per id and summed.
    """
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    batch = enrich_houses(table(spark, folder, "house_listings"), table(spark, folder, "locations"))
    hist_rows = history.groupBy(*HOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id_hist = hist_rows.groupBy("id").agg(
        F.sum("copies").alias("h_rows"), F.count(F.lit(1)).alias("h_distinct")
    )
    per_id_batch = batch.groupBy("id").agg(F.count(F.lit(1)).alias("b_rows"))
    per_id = per_id_hist.join(per_id_batch, on="id", how="full_outer")
    matched = F.col("id").isNotNull() & F.col("b_rows").isNotNull() & F.col("h_rows").isNotNull()
    zero = F.lit(0)
    return per_id.agg(
        F.coalesce(F.sum("h_rows"), zero).cast("bigint").alias("history_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("h_rows"))), zero).cast("bigint").alias("replaced_rows"),
        F.coalesce(
            F.sum(F.when(~matched & F.col("h_distinct").isNotNull(), F.col("h_distinct"))), zero
        ).cast("bigint").alias("kept_rows"),
        F.coalesce(F.sum("b_rows"), zero).cast("bigint").alias("batch_rows"),
        F.count_if(matched).cast("bigint").alias("replaced_ids"),
    ).withColumn("result_rows", F.col("kept_rows") + F.col("batch_rows"))


def superseded_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows that the listings replace, once per listing row sharing the id."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    batch = table(spark, folder, "house_listings")
    return rel.matched_history(history, batch, "id")


def history_except_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct history rows equal to no listing row (whole-row comparison, nulls equal)."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    batch = table(spark, folder, "house_listings").select(*HOUSE_COLUMNS)
    return rel.except_distinct(history, batch)


def history_union_batch(spark: SparkSession, folder: str) -> DataFrame:
    """History and listing rows stacked by column name, every copy kept."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    batch = table(spark, folder, "house_listings")
    return rel.union_all(history, batch)


def houses_in_known_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Listings joined to their location rows, all columns of both (inner join on loc)."""
    listings = table(spark, folder, "house_listings")
    locations = table(spark, folder, "locations").select("loc", "crime", "salary")
    return rel.houses_in_known_locations(listings, locations, "loc")


def houses_with_location_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with their location's crime and salary; unmatched listings keep null attributes."""
    listings = table(spark, folder, "house_listings")
    locations = table(spark, folder, "locations")
    return rel.dimension_lookup(listings, locations, "loc", ["crime", "salary"])


def canonical_house_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The history table in the seven-column layout, chosen by name."""
    return rel.select_columns(table(spark, folder, "base_houses"), HOUSE_COLUMNS)


def drop_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without bookkeeping columns (file_row, index); absent names are ignored."""
    return rel.drop_columns(table(spark, folder, "house_listings"), *BOOKKEEPING_COLUMNS)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` listings by id, source_file, file_row."""
    listings = table(spark, folder, "house_listings")
    return rel.preview_rows(listings, n, ["id", "source_file", "file_row"])


INPUT_TABLES = ("locations", "house_listings", "base_houses", "listing_csv_lines", "scan_images")


def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every input table, as each job reports before it starts."""
    counts = [
        rel.record_count(table(spark, folder, name)).select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("n")
        )
        for name in INPUT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def apply_batches_in_order(
    spark: SparkSession, folder: str, state: str | None = None, listings: DataFrame | None = None
) -> DataFrame:
    """Merge each weekly listing batch into the history in turn, with a version after each.

    Given the ``state`` folder of an earlier run, only batches that are new or
    changed since then are merged; without one, a new folder is used. ``listings``
    are by default those of the folder.
    """
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    listings = table(spark, folder, "house_listings") if listings is None else listings
    state = state or output_folder(spark, "batches")
    return apply_groups_in_order(spark, history, listings.select(*HOUSE_COLUMNS, "batch_no"), "batch_no", state, "id")


def current_locations(locations: DataFrame, update: DataFrame) -> DataFrame:
    """One row for each location: that of ``update`` if it lists the location, else the last one of the latest file."""
    known = locations.select(*LOCATION_COLUMNS, F.struct(F.lit(0).alias("new"), "source_file", "file_row").alias("age"))
    new = update.select(*LOCATION_COLUMNS, F.expr("struct(1 as new, '' as source_file, 0L as file_row)").alias("age"))
    latest = known.union(new).groupBy("loc").agg(F.max_by(F.struct("crime", "salary"), "age").alias("latest"))
    return latest.select("loc", "latest.*")


def apply_location_update(spark: SparkSession, folder: str, update: DataFrame) -> DataFrame:
    """Bring locations, the stored history and its prices up to date with a new location file.

    ``update`` lists loc, crime and salary. The location table is written with one row
    for each location, and the history as headered CSV with ``changed`` for houses that
    now differ. A price moves by what the formula gives for the change of crime and
    salary. Values that are null or not listed leave the stored ones as they are, so
    the same file changes nothing a second time.
    """
    inputs = table_paths(folder, "locations", "base_houses")
    places, out = output_folder(spark, "locations"), output_folder(spark, "updated-history")
    check_output_path(spark, places, inputs)
    current_locations(table(spark, folder, "locations"), update).write.parquet(places)
    now = spark.read.parquet(places).select("loc", F.col("crime").alias("new_crime"), F.col("salary").alias("new_salary"))
    history = table(spark, folder, "base_houses")
    moved = sum((F.coalesce(F.col(f"new_{c}") - F.col(c), F.lit(0)) for c in ("crime", "salary")), F.lit(0))
    new = {c: F.coalesce(f"new_{c}", c) for c in ("crime", "salary")} | {"price": F.col("price") + LOCATION_WEIGHT * moved}
    same = [new[c].eqNullSafe(F.col(c)) for c in new]
    updated = history.join(now, "loc", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in history.columns], (~(same[0] & same[1] & same[2])).alias("changed")
    )
    csv_overwrite(updated, out, inputs=inputs)
    return csv_scan(spark, out, updated.schema)


def house_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each house and the weekly batches between which it was valid."""
    history = table(spark, folder, "base_houses").select(*HOUSE_COLUMNS)
    return version_history(history, table(spark, folder, "house_listings"), "batch_no", "id")


def enrich_pipeline(
    spark: SparkSession, houses_glob: str, locations_path: str, out: str, shard_glob: str | None = None
) -> DataFrame:
    """Enrichment over CSV shards: read every shard matching the glob and the location file,
    keep known locations, write the seven-column table as headered CSV, return it read back.
    """
    houses = csv_scan(spark, houses_glob, _long_schema_of(spark, houses_glob))
    locations = csv_scan(spark, locations_path, _long_schema_of(spark, locations_path))
    enriched = enrich_houses(houses, locations, shard_glob)
    csv_overwrite(enriched, out, inputs=[houses_glob, locations_path])
    return csv_scan(spark, out, HOUSE_SCHEMA)


def upsert_pipeline(spark: SparkSession, history_path: str, enriched_path: str, out: str) -> DataFrame:
    """Merge an enriched CSV batch into a CSV history by id and write the snapshot as CSV."""
    history = csv_scan(spark, history_path, HOUSE_SCHEMA)
    batch = csv_scan(spark, enriched_path, HOUSE_SCHEMA)
    merged = rel.upsert(history, batch, "id")
    csv_overwrite(merged, out, inputs=[history_path, enriched_path])
    return csv_scan(spark, out, HOUSE_SCHEMA)


def refresh_history(spark: SparkSession, history: str, houses_glob: str, locations_path: str) -> DataFrame:
    """Enrich new CSV shards and merge them into the CSV history kept at ``history``; returns the new state.

    ``history`` is a plain folder of headered CSV files at first. Each call writes a new
    version below it and changes no earlier file, so the history can be read and
    merged at the same path, and a failed call leaves the version before. The enriched
    batch is written once and merged from there. The version file also has the numbers
    of rows, counted while they were written. Read the state with :func:`current_history`.
    """
    batch, merged = new_data_folder(history), new_data_folder(history)
    houses, n_new = rel.counted(csv_scan(spark, houses_glob, _long_schema_of(spark, houses_glob)), "new houses")
    locations = csv_scan(spark, locations_path, _long_schema_of(spark, locations_path))
    enriched, n_known = rel.counted(enrich_houses(houses, locations), "known locations")
    enriched.write.parquet(batch)
    state, n_state = rel.counted(rel.upsert(current_history(spark, history), spark.read.parquet(batch), "id"), "state")
    state.write.option("header", True).csv(merged)
    counts = {"new_houses": n_new.get["n"], "enriched": n_known.get["n"], "rows": n_state.get["n"]}
    add_version(spark, history, {"data": merged, "counts": counts})
    return current_history(spark, history)


def current_history(spark: SparkSession, history: str) -> DataFrame:
    """The CSV history as its newest version has it."""
    return csv_scan(spark, current_data(spark, history), HOUSE_SCHEMA)


def _long_schema_of(spark: SparkSession, path: str):
    header = csv_scan(spark, path).columns
    return long_schema(header)


def comparable_houses(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every listing, the ``k`` most similar houses of the history in its location, to judge its price by."""
    listings = table(spark, folder, "house_listings").distinct()
    found = comparables.comparable_houses(listings, table(spark, folder, "base_houses"), k)
    return found.select("source_file", "file_row", "id", "price", "rank", "comparable_id", "comparable_price", "gap")
