"""Merging groups in order: reruns, late groups and groups that come in pieces."""

from __future__ import annotations

from collections import Counter

import pytest

from homestead.operators.batches import apply_groups_in_order, version_history
from homestead.operators.relational import repeated_merge_changes, upsert

SCHEMA = "id long, price long, week long"


def merged(spark, rows, folder):
    history = spark.createDataFrame([(1, 10), (2, 20), (9, 90)], "id long, price long")
    return sorted(map(tuple, apply_groups_in_order(spark, history, spark.createDataFrame(rows, SCHEMA), "week", folder).collect()))


def test_a_missing_group_stops_the_run(spark, scratch):
    merged(spark, [(1, 11, 0), (2, 22, 2)], scratch)
    with pytest.raises(ValueError, match="group=000000000000"):
        merged(spark, [(2, 22, 2)], scratch)


def test_versions_give_back_the_state_after_each_group(spark, scratch):
    history = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (None, 5)], "id long, price long")
    new = [(1, 11, 0), (1, 12, 0), (1, 12, 0), (2, 20, 3), (1, 12, 3), (None, 5, 0), (None, 6, 3)]
    versions = version_history(history, spark.createDataFrame(new, SCHEMA), "week")
    found = set(map(tuple, versions.collect()))
    assert found == {
        (1, 10, None, 0), (1, 11, 0, 3), (1, 12, 0, 3), (1, 12, 3, None), (2, 20, None, 3), (2, 20, 3, None),
        (None, 5, None, None), (None, 5, 0, None), (None, 6, 3, None),
    }
    for last in (0, 3):
        rows = spark.createDataFrame([r for r in new if r[2] <= last], SCHEMA)
        state = apply_groups_in_order(spark, history, rows, "week", f"{scratch}/{last}")
        valid = versions.where(f"coalesce(from_batch, 0) <= {last} and coalesce(to_batch, 99) > {last}")
        assert set(map(tuple, valid.select("id", "price").collect())) == set(map(tuple, state.collect()))


def test_only_rows_without_id_change_in_a_repeated_merge(spark):
    kinds = "id long, price long"
    history = spark.createDataFrame([(1, 10), (2, 20), (2, 20), (None, 5), (None, 5), (None, 7)], kinds)
    batch = spark.createDataFrame([(1, 11), (1, 11), (None, 5), (None, 6), (None, 6)], kinds)
    once = upsert(history, batch)
    results = [Counter(map(tuple, df.collect())) for df in (once, upsert(once, batch))]
    expected = {(*row, results[0][row], results[1][row]) for row in results[0] | results[1] if results[0][row] != results[1][row]}
    assert set(map(tuple, repeated_merge_changes(history, batch).collect())) == expected == {(None, 6, 2, 3)}
