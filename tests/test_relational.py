"""Upsert, enrichment and set operations on small hand-built tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from homestead.operators import relational as rel
from homestead.operators.batches import apply_groups_in_order, replay_groups


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_cases(spark):
    history = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d"), (3, "e"), (4, None), (None, "f"), (None, "f")],
        "k bigint, v string",
    )
    incoming = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (5, "z"), (None, "n")], "k bigint, v string")
    expected = [(1, "x"), (1, "x"), (1, "y"), (2, "c"), (3, "d"), (3, "e"), (4, None), (5, "z"), (None, "f"), (None, "n")]
    assert rows(rel.upsert(history, incoming, "k")) == Counter(expected)


def test_upsert_matches_columns_by_name(spark):
    history = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    incoming = spark.createDataFrame([("z", 2)], "v string, k bigint")
    assert rows(rel.upsert(history, incoming, "k")) == Counter([(1, "a"), (2, "z")])


def test_upsert_empty_sides(spark):
    history = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    empty = spark.createDataFrame([], "k bigint, v string")
    assert rows(rel.upsert(history, empty, "k")) == Counter([(1, "a")])
    batch = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    assert rows(rel.upsert(empty, batch, "k")) == Counter([(1, "a"), (1, "a")])


keys = st.one_of(st.none(), st.integers(0, 4))
vals = st.sampled_from(["a", "b", "c"])
table = st.lists(st.tuples(keys, vals), max_size=8)


@settings(max_examples=15, deadline=None)
@given(table, table)
def test_upsert_equals_except_form_and_is_idempotent(spark, hist, batch):
    h = spark.createDataFrame(hist, "k bigint, v string")
    b = spark.createDataFrame(batch, "k bigint, v string")
    merged = rel.upsert(h, b, "k")
    superseded = h.alias("a").join(b.alias("b"), on="k", how="inner").select("k", "a.v")
    except_form = h.subtract(superseded).union(b)
    assert rows(merged) == rows(except_form)
    if all(k is not None for k, _ in batch):
        assert rows(rel.upsert(merged, b, "k")) == rows(merged)


def test_enrich_filters_and_multiplies(spark):
    houses = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99), (1, 10)], "id bigint, loc bigint")
    locs = spark.createDataFrame([(10, 5), (20, 6), (20, 7)], "loc bigint, crime bigint")
    got = rel.filter_known_keys(houses, locs, "loc")
    assert rows(got) == Counter([(1, 10), (1, 10), (2, 20), (2, 20)])
    left = rel.dimension_lookup(houses, locs, "loc", ["crime"])
    assert rows(left) == Counter([(1, 10, 5), (1, 10, 5), (2, 20, 6), (2, 20, 7), (3, None, None), (4, 99, None)])


def test_matched_history_repeats_per_batch_row(spark):
    history = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id bigint, v string")
    batch = spark.createDataFrame([(1,), (1,), (None,), (3,)], "id bigint")
    assert rows(rel.matched_history(history, batch, "id")) == Counter([(1, "a"), (1, "a")])


def test_except_distinct_treats_nulls_equal(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    right = spark.createDataFrame([(1, None)], "k bigint, v string")
    assert rows(rel.except_distinct(left, right)) == Counter([(2, "x")])


@settings(max_examples=8, deadline=None)
@given(table, st.lists(st.tuples(keys, vals, st.integers(0, 3)), max_size=10))
def test_group_replay_equals_sequential_merges(spark, hist, groups):
    h = spark.createDataFrame(hist, "k bigint, v string")
    g = spark.createDataFrame(groups, "k bigint, v string, g bigint")
    expected = h
    for value in sorted({x[2] for x in groups}):
        expected = rel.upsert(expected, g.where(g.g == value).select("k", "v"), "k")
    assert rows(replay_groups(h, g, "g", "k")) == rows(expected)


def test_apply_groups_in_order_resumes(spark, scratch):
    h = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k bigint, v string")
    g = spark.createDataFrame([(1, "x", 0), (2, "y", 1), (2, "y", 1), (3, "z", 2)], "k bigint, v string, g bigint")
    state = f"file://{scratch}/state"
    first = apply_groups_in_order(spark, h, g.where(g.g < 2), "g", state, "k")
    assert rows(first) == Counter([(1, "x"), (2, "y"), (2, "y")])
    final = apply_groups_in_order(spark, h, g, "g", state, "k")
    assert rows(final) == rows(replay_groups(h, g, "g", "k"))
