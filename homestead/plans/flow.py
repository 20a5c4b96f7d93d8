"""The whole house-price flow on files, from generated shards to estimated prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.operators import modeling as m
from homestead.plans.common import output_folder, table
from homestead.plans.datasets import export_house_batch, export_initial_dataset
from homestead.plans.housing import enrich_pipeline, upsert_pipeline
from homestead.schemas import DEFAULT_LOCATIONS, FEATURE_COLUMNS, HOUSE_COLUMNS


def run_load_merge_train(spark: SparkSession, folder: str, out: str | None = None, shards: int = 64) -> DataFrame:
    """Initial load, new batch, enrichment, merge and training; each stage reads the files of the one before.

    The generated history and batch have as many houses as the given tables, and
    the batch starts halfway through the history's ids. All folders lie under
    ``out``, by default a new one. Returns the merged houses with ``in_train``
    and, for test rows, the forest's ``prediction``.
    """
    out = (out or output_folder(spark, "flow")).rstrip("/")
    n, new = (table(spark, folder, name).count() for name in ("base_houses", "house_listings"))
    export_initial_dataset(spark, folder, n, shards, out=f"{out}/initial", n_locations=DEFAULT_LOCATIONS)
    export_house_batch(spark, folder, new, n // 2, shards, seed=11, out=f"{out}/new", n_locations=DEFAULT_LOCATIONS)
    enrich_pipeline(spark, f"{out}/new/*/*.csv", f"{out}/initial/locations", f"{out}/enriched")
    merged = upsert_pipeline(spark, f"{out}/initial/base", f"{out}/enriched", f"{out}/merged")
    rows = merged.withColumn("in_train", m.in_train("id"))
    model = m.forest_fit(m.feature_vector(rows.where("in_train"), FEATURE_COLUMNS, "price", handle_invalid="skip"))
    prediction = F.when(~F.col("in_train"), F.col("prediction")).alias("prediction")
    return m.estimate(model, rows, to="prediction").select(*HOUSE_COLUMNS, "in_train", prediction)
