"""Repeatable pseudo-random draws keyed by a row's own key.

Seeded ``rand()`` and ``randomSplit`` change when the partitioning changes, so
generated attributes and train/test splits are instead derived from a hash of
``seed:tag:key``. The draw is a pure function of the key: the same on any
cluster size, in any engine that has MD5, and it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, key: Column | str, n: int) -> Column:
    """Integer in ``[0, n)``: the first 8 hex digits of ``md5('seed:tag:key')`` modulo ``n``.

    The key is written in decimal. A null key gives a null draw.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{tag}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(int(n))


def uniform_draw(
    key: Column | str, tag: str, start: int, stop: int, step: int = 1, seed: int = 10
) -> Column:
    """Uniform pick, with replacement, from ``range(start, stop, step)``."""
    n_values = len(range(start, stop, step))
    return F.lit(int(start)) + F.lit(int(step)) * draw(seed, tag, key, n_values)


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a whole row. Nulls count with their place, so a value that moves to another column changes it."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*columns, nulls)


def rows_checksum(columns: Sequence[str]) -> Column:
    """Aggregate that tells two sets of rows apart, copies included, in whatever order their rows come."""
    total = F.sum(row_hash(columns).cast("decimal(20,0)"))
    return F.concat_ws(":", F.count(F.lit(1)), total)
