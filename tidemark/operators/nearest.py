"""The nearest other point on the globe, by a grid search in growing steps.

Points are placed in cubes of a grid around the globe, where neither the 180th meridian nor the
poles are edges. A point is compared with its own cube and those on its nearer sides, eight in
all, which hold every point up to half a cube's side away. If the nearest one found lies within
that distance it is the answer; else the point goes on to cubes four times as large. Points that go on are far from each
other, so only a few of them look into the same cube, however many points it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

EARTH_KM = 6371.0088
# Sides of the first cubes to choose from, in earth radii, and the most places one may hold.
SIDES = [4.0**-n for n in range(1, 13)]
MOST_IN_CUBE = 12


def _place(side: float) -> dict[str, Column]:
    """Where a point lies in the grid, in cube sides from the globe's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {name: value / side for name, value in place.items()}


def _cube(side: float) -> list[Column]:
    return [F.floor(value).cast("long").alias(name) for name, value in _place(side).items()]


def near_cubes(points: DataFrame, side: float) -> DataFrame:
    """The points, each repeated for its own cube and the next ones on its nearer sides."""
    for axis, value in _place(side).items():
        points = points.withColumn(axis, F.explode(F.array(F.floor(value - 0.5).cast("long"), F.floor(value + 0.5).cast("long"))))
    return points


def _first_side(spots: DataFrame) -> float:
    """The largest side with which no cube holds more than ``MOST_IN_CUBE`` places."""
    for side in SIDES:
        most = spots.groupBy(*_cube(side)).count().agg(F.max("count")).first()[0]
        if most is None or most <= MOST_IN_CUBE:
            return side
    return SIDES[-1]


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_other(points: DataFrame) -> DataFrame:
    """For each point (``id, lon, lat``) the ``nearest_id`` and ``distance_km`` of the nearest other one.

    Ids are unique. Of equally near points (to a micrometre) the one with the smallest id counts.
    Points without an id or outside the ranges of longitude and latitude are left out. A single
    point has no neighbour: both columns are NULL.
    """
    valid = points.filter("id is not null and lon between -180 and 180 and lat between -90 and 90")
    # One pair of coordinates for each place: the poles, and the meridian's two sides.
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon") + 0.0)
    valid = materialize(valid.select("id", lon.alias("lon"), (F.col("lat") + 0.0).alias("lat")))
    spots = materialize(valid.groupBy("lon", "lat").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("sites")))
    shared = valid.join(spots.filter("sites > 1"), ["lon", "lat"])
    seconds = shared.filter("id != first").groupBy("first").agg(F.min("id").alias("second"))
    found = shared.join(seconds, "first").select(
        "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"), F.lit(0.0).alias("distance_km")
    )
    side = _first_side(spots)
    left = spots.filter("sites = 1").select(F.col("first").alias("id"), "lon", "lat")
    while not left.isEmpty() and side <= 4:
        there = spots.select(F.col("first").alias("other"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"), *_cube(side))
        km = distance_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
        # The repeated points are far larger than Spark's estimate of them, so they must not be broadcast.
        pairs = near_cubes(left, side).hint("merge").join(there, ["x", "y", "z"]).filter("id != other").select("id", "other", km.alias("km"))
        reach = 2 * EARTH_KM * math.asin(side / 4) * (1 - 1e-9) if side < 2 else math.inf
        # Farther ones can't be the answer yet; the margin keeps ties whole.
        best = pairs.filter(F.col("km") <= reach + 1e-8).groupBy("id").agg(F.min(F.struct(F.round("km", 9).alias("near"), "other", "km")).alias("best"))
        done = materialize(best.filter(F.col("best.km") <= reach).select("id", F.col("best.other").alias("nearest_id"), F.col("best.km").alias("distance_km")))
        found = found.unionByName(done)
        left = materialize(left.join(done, "id", "left_anti"))
        side *= 4
    alone = left.select("id", F.lit(None).cast("string").alias("nearest_id"), F.lit(None).cast("double").alias("distance_km"))
    return found.unionByName(alone)
