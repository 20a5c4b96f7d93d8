"""Houses of the history that are most like a listing, by what the price formula makes of the house itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestead.functions.pricing import own_value
from homestead.schemas import HOUSE_COLUMNS
from homestead.shipping import ship_package


def _house() -> Column:
    """A house as a struct that sorts by id (null last), size, rooms, bathrooms, year and price (null last)."""
    names = ("id", "size", "rooms", "bathrooms", "year")
    return F.struct(F.col("id").isNull().alias("no_id"), *names, F.col("price").isNull().alias("no_price"), "price")


def closest(ids: np.ndarray, starts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of houses in order, as many from each start on as can be among the first ``k`` once any one id is left out.

    Returns the number of the start and the house's place for each. These are the first
    ``2 * k`` houses, without those that come after ``k`` others of their id.
    """
    by_id = np.argsort(ids, kind="stable")
    earlier = np.full(len(ids), -1)
    same = ids[by_id[k:]] == ids[by_id[:-k]]
    earlier[by_id[k:][same]] = by_id[:-k][same]
    found, rows, width = [], np.arange(len(starts)), 2 * k
    while len(rows):
        places = starts[rows, None] + np.arange(width)
        inside = places < len(ids)
        fine = inside & (earlier[np.where(inside, places, 0)] < starts[rows, None]) if len(ids) else inside
        fine &= np.cumsum(fine, 1) <= 2 * k
        done = (fine.sum(1) == 2 * k) | ~inside[:, -1]
        row, column = np.nonzero(fine & done[:, None])
        found.append((rows[row], places[row, column]))
        rows, width = rows[~done], 2 * width
    return tuple(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in (0, 1))


def _candidates(cells: pa.Table, k: int) -> pa.Table:
    """For each value asked for in one location, the closest houses at or below it and above it, by gap and then in order."""
    loc, is_house = cells["loc"][0], pc.is_valid(cells["house"])
    asked = np.unique(cells["value"].filter(pc.invert(is_house)).to_numpy())
    houses = pa.RecordBatch.from_struct_array(pa.concat_arrays(cells["house"].filter(is_house).chunks or [pa.array([], cells["house"].type)]))
    order = pc.sort_indices(houses, [(name, "ascending") for name in houses.schema.names])
    houses, values = houses.take(order), cells["value"].filter(is_house).to_numpy()[order.to_numpy()]
    ids = houses["id"].dictionary_encode("encode").indices.to_numpy()
    upward, downward = np.argsort(values, kind="stable"), np.argsort(-values, kind="stable")
    above = closest(ids[upward], np.searchsorted(values[upward], asked, "right"), k)
    below = closest(ids[downward], np.searchsorted(-values[downward], -asked, "left"), k)
    row = np.append(above[0], below[0])
    place = np.append(upward[above[1]], downward[below[1]])
    gap = np.abs(values[place] - asked[row])
    nearest = np.lexsort((place, gap, row))
    found = houses.take(pa.array(place[nearest]))
    near = pa.StructArray.from_arrays([pa.array(gap[nearest]), pa.StructArray.from_arrays(found.columns, found.schema.names)], ["gap", "house"])
    kind = pa.list_(pa.field("element", near.type))
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(asked)))).astype(np.int32)
    return pa.table([pa.repeat(loc, len(asked)), pa.array(asked), pa.ListArray.from_arrays(pa.array(ends), near, kind)], ["loc", "value", "near"])


def comparable_houses(listings: DataFrame, history: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` houses of the same location whose own value is closest to each listing's.

    Returns the columns of ``listings`` with ``rank`` (from 1), ``comparable_id``,
    ``comparable_price`` and ``gap``. Equal gaps go by id (null last), size, rooms,
    bathrooms, year and price. Equal houses of the history count once. A house with
    the listing's own id doesn't count. Listings without a location or an attribute, or
    with no house to compare with, have no row.

    Listings are not joined with all houses of their location. Houses of equal
    location and value are first cut to the few that can matter, so one task sees
    a location's distinct values, however many houses and listings it has.
    """
    ship_package(listings.sparkSession)
    order = F.col("house")
    houses = (
        history.select(*HOUSE_COLUMNS).distinct()
        .select("loc", own_value().alias("value"), "id", _house().alias("house"))
        .where("loc is not null and value is not null")
        .withColumn("n", F.row_number().over(Window.partitionBy("loc", "value", "id").orderBy(order))).where(F.col("n") <= k)
        .withColumn("n", F.row_number().over(Window.partitionBy("loc", "value").orderBy(order))).where(F.col("n") <= 2 * k)
        .select("loc", "value", "house")
    )
    valued = listings.select(F.struct("*").alias("listing"), "loc", own_value().alias("value")).where("loc is not null and value is not null")
    asked = valued.select("loc", "value").distinct().withColumn("house", F.lit(None).cast(houses.schema["house"].dataType))
    kind = houses.schema["house"].dataType.simpleString()
    near = houses.union(asked).groupBy("loc").applyInArrow(
        lambda cells: _candidates(cells, k), f"loc long, value long, near array<struct<gap: long, house: {kind}>>"
    )
    own = F.col("listing.id")
    others = F.filter("near", lambda found: own.isNull() | found["house"]["id"].isNull() | (found["house"]["id"] != own))
    return (
        valued.join(near, ["loc", "value"])
        .select("listing", F.posexplode(F.slice(others, 1, k)).alias("place", "found"))
        .select("listing.*", (F.col("place") + 1).alias("rank"), F.col("found.house.id").alias("comparable_id"), F.col("found.house.price").alias("comparable_price"), "found.gap")
    )
