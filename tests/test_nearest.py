"""The grid search equals comparing every pair of points."""

import math
import random

from tidemark.operators.nearest import EARTH_KM, near_cubes, nearest_other


def km(a, b):
    (lon, lat), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(4)
    town = [(10 + rnd.random() / 1000, 50 + rnd.random() / 1000) for _ in range(150)]
    places = town + [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(60)]
    places += [(179.99, 5.0), (-179.99, 5.0), (180.0, -20.0), (-180.0, -20.0), (3.0, 90.0), (77.0, 90.0), (0.0, 0.0), (-0.0, 0.0)]
    places += [(-40.0, -41.0), (-41.0, -41.0), (-39.0, -41.0)] + town[:5] * 3  # a tie, and shared points
    points = {f"{rnd.randrange(10**9):09d}": p for p in places}
    rows = [(i, *p) for i, p in points.items()] + [(None, 1.0, 1.0), ("off", 181.0, 0.0), ("none", None, 0.0), ("nan", float("nan"), 0.0)]
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_other(spark.createDataFrame(rows, "id string, lon double, lat double")).collect()}
    assert got.keys() == points.keys()
    for i, p in points.items():
        near, other = min((round(km(p, q), 9), j) for j, q in points.items() if j != i)
        assert got[i][0] == other and math.isclose(got[i][1], near, abs_tol=1e-8), (i, p)


def test_a_single_point_has_no_neighbour(spark):
    one = spark.createDataFrame([("a", 1.0, 2.0)], "id string, lon double, lat double")
    assert [tuple(r) for r in nearest_other(one).collect()] == [("a", None, None)]
    assert nearest_other(one.limit(0)).count() == 0


def test_a_point_looks_into_eight_cubes(spark):
    one = spark.createDataFrame([("a", 10.0, 20.0)], "id string, lon double, lat double")
    assert near_cubes(one, 0.25).select("x", "y", "z").distinct().count() == near_cubes(one, 0.25).count() == 8
