"""Approximate distinct count and percentiles stay within their stated error."""

from __future__ import annotations

import os

from homestead.plans import quality
from tests.compare import duck
from tests.conftest import data_root


def test_estimates_within_bounds(spark):
    folder = os.path.join(data_root(), "sf0.01")
    con = duck(folder)
    rows, ids = con.execute("SELECT count(*), count(DISTINCT id) FROM house_listings").fetchone()
    est = quality.approx_distinct_house_ids(spark, folder).first()
    assert est.exact_rows == rows and abs(est.approx_ids - ids) <= 0.05 * ids
    prices = [p for (p,) in con.execute("SELECT price FROM house_listings WHERE price IS NOT NULL ORDER BY price").fetchall()]
    n = len(prices)
    for row in quality.approx_price_percentiles(spark, folder).collect():
        assert row.value in set(prices)
        lo = sum(1 for p in prices if p < row.value)
        hi = sum(1 for p in prices if p <= row.value)
        target = row.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
