"""Comparable houses against a plain search of all houses of the location."""

import random

import numpy as np

from homestead.operators.comparables import closest, comparable_houses

HOUSE = "id long, loc long, size long, rooms long, bathrooms long, year long, price long"


def value(house):
    return 1000 * house[2] + 1000 * house[3] + 500 * house[4] - 10000 * house[5]


def order(house):
    return tuple((x is None, x or 0) for x in (house[0], *house[2:]))


def test_against_all_houses_of_the_location(spark):
    draw = random.Random(5)

    def house(ids):
        attributes = draw.randint(50, 54), draw.randint(1, 3), draw.randint(1, 3), draw.randint(0, 1)
        return (draw.choice(ids), draw.choice([1, 1, 1, 2, None]), *attributes, draw.choice([None, 5, 6]))

    # Few ids, so that one id often has most of the closest houses.
    history = [house([None, 1, 2, 2, 2, 2, 3]) for _ in range(300)] + [(1, 3, 50, 1, 1, 0, 5)]
    listings = [(*house([None, 1, 2, 9]), row) for row in range(60)] + [(1, 3, 50, 1, 1, 0, 5, 60), (2, 3, 50, 1, 1, 0, 5, 61)]
    expected = []
    for *new, row in listings:
        found = [h for h in set(history) if h[1] is not None and h[1] == new[1] and (h[0] is None or h[0] != new[0])]
        found.sort(key=lambda h: (abs(value(h) - value(new)), order(h)))
        expected += [(row, i + 1, h[0], h[-1], abs(value(h) - value(new))) for i, h in enumerate(found[:3])]
    new = spark.createDataFrame(listings, HOUSE + ", file_row long")
    found = comparable_houses(new, spark.createDataFrame(history, HOUSE)).select("file_row", "rank", "comparable_id", "comparable_price", "gap")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_without_history_or_listings(spark):
    one, none = spark.createDataFrame([(1, 1, 50, 1, 1, 0, 5)], HOUSE), spark.createDataFrame([], HOUSE)
    assert comparable_houses(one, none).collect() == comparable_houses(none, one).collect() == []


def test_all_starts_are_searched_at_once():
    ids = np.random.default_rng(3).integers(0, 4, 200)
    starts = np.arange(201)
    row, place = closest(ids, starts, 3)
    for start in starts:
        expected = [i for i in range(start, 200) if np.count_nonzero(ids[start:i] == ids[i]) < 3][:6]
        assert sorted(place[row == start]) == expected
