"""Generators, hash split, examples and the price model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from homestead.functions.hashing import draw


def test_draw_known_values(spark):
    df = spark.range(3).select(draw(10, "size", F.col("id"), 95).alias("d"))
    assert [r.d for r in df.orderBy("id").collect()] == [60, 26, 41] or sorted(r.d for r in df.collect()) == [26, 41, 60]
