"""Helpers shared by the jobs: table access and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestead.session import read_table, work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named input table of the folder."""
    return read_table(spark, folder, name)


def table_paths(folder: str, *names: str) -> list[str]:
    """Paths of the named input tables, for output-overlap checks."""
    return [f"{folder.rstrip('/')}/{n}.parquet" for n in names]


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the session's shared work area."""
    return work_folder(spark, name)
