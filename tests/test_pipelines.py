"""The path-based jobs over real files, from generated CSV shards to a scored price model."""

from __future__ import annotations

import pytest

from homestead.plans import housing
from homestead.schemas import HOUSE_SCHEMA, long_schema
from homestead.sources import paths


def house(key: int, loc: int = 1, price: int = 7) -> tuple:
    return (key, loc, 50, 1, 1, 10, price)


def test_shard_glob_chooses_files(spark, scratch):
    for name, key in (("a", 1), ("b", 2)):
        spark.createDataFrame([house(key)], HOUSE_SCHEMA).coalesce(1).write.option("header", True).csv(f"{scratch}/in/{name}")
    spark.createDataFrame([(1, 2, 3)], long_schema(["loc", "crime", "salary"])).write.option("header", True).csv(f"{scratch}/loc")
    found = housing.enrich_pipeline(spark, f"{scratch}/in/a/*.csv", f"{scratch}/loc", f"{scratch}/out")
    assert [tuple(r) for r in found.collect()] == [house(1)]


class FailingSwap:
    """A file system whose second rename fails."""

    def __init__(self, fs):
        self.fs, self.renames = fs, 0

    def exists(self, path):
        return self.fs.exists(path)

    def rename(self, source, target):
        self.renames += 1
        return self.renames != 2 and self.fs.rename(source, target)


def test_replaced_content_is_kept_aside(spark, scratch):
    out = f"file://{scratch}/kept"
    first, second = (spark.createDataFrame([house(i)], HOUSE_SCHEMA) for i in (1, 2))
    assert paths.staged_replace(spark, out, first.write.parquet) is None
    aside = paths.staged_replace(spark, out, second.write.parquet)
    assert spark.read.parquet(out).first().id == 2 and spark.read.parquet(aside).first().id == 1
