"""The grid nearest-neighbour search must equal brute force, and the
distance functions must give the hand-computed miles."""

import random

import pytest

from fieldhouse.functions.geo import haversine_miles
from fieldhouse.operators.nearest import HAVERSINE, PLANAR, nearest_neighbours


def _points(spark, n, seed, clustered=False):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        if clustered and rnd.random() < 0.4:
            lat, lon = 40 + rnd.random() * 0.01, -75 + rnd.random() * 0.01
        else:
            lat, lon = rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)
        rows.append((round(lat, 3), round(lon, 3)))
    # Odd rows: poles, both sides of the date line, repeats and missing values.
    rows += [(90.0, 0.0), (-90.0, 45.0), (0.0, 179.999), (0.0, -179.999), rows[0], (None, 1.0)]
    return rows


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
@pytest.mark.parametrize("clustered", [False, True])
def test_grid_equals_brute_force(spark, metric, clustered):
    pts = spark.createDataFrame(_points(spark, 300, 1, clustered), "lat double, lon double")
    cand_rows = [(f"K{i % 150:03d}", la, lo) for i, (la, lo) in enumerate(_points(spark, 200, 2, clustered))]
    cands = spark.createDataFrame(cand_rows, "key string, clat double, clon double")
    brute = nearest_neighbours(pts, cands, metric, broadcast_limit=10_000)
    grid = nearest_neighbours(pts, cands, metric, broadcast_limit=0)
    cols = ["lat", "lon", "key", "distance"]
    b = sorted(tuple(r) for r in brute.select(cols).collect())
    g = sorted(tuple(r) for r in grid.select(cols).collect())
    assert len(b) == len(g) == pts.where("lat IS NOT NULL AND lon IS NOT NULL").distinct().count()
    for x, y in zip(b, g):
        assert x[:3] == y[:3]
        assert x[3] == pytest.approx(y[3], rel=1e-12)


@pytest.mark.parametrize(
    "a,b,miles",
    [
        ((0, 0), (0, 1), 69.170323),
        ((0, 179.5), (0, -179.5), 69.170323),
        ((0, 0), (90, 0), 6225.329109),
        ((0, 0), (0, 180), 12450.658217),
    ],
)
def test_haversine_miles(spark, a, b, miles):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b))], "alat double, alon double, blat double, blon double")
    got = df.select(haversine_miles("alat", "alon", "blat", "blon")).first()[0]
    assert got == pytest.approx(miles, abs=1e-6)


def test_haversine_null_and_metrics_differ(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "alat double, alon double, blat double, blon double")
    assert df.select(haversine_miles("alat", "alon", "blat", "blon")).first()[0] is None
    pts = spark.createDataFrame([(60.0, 0.0)], "lat double, lon double")
    cands = spark.createDataFrame([("N", 62.0, 0.0), ("E", 60.0, 3.0)], "key string, clat double, clon double")
    assert nearest_neighbours(pts, cands, PLANAR).first().key == "N"
    assert nearest_neighbours(pts, cands, HAVERSINE).first().key == "E"


def test_ties_go_to_smaller_key(spark):
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    cands = spark.createDataFrame(
        [("B", 0.0, 1.0), ("A", 0.0, -1.0), ("C", 1.0, 0.0)], "key string, clat double, clon double"
    )
    for limit in (0, 100):
        assert nearest_neighbours(pts, cands, PLANAR, limit).first().key == "A"


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_grid_equals_brute_force_on_tables(spark, tables, metric):
    teams = spark.read.parquet(f"{tables}/team_profiles.parquet")
    airports = spark.read.parquet(f"{tables}/airport_records.parquet").selectExpr(
        "airport AS key", "latitude AS clat", "longitude AS clon"
    )
    cols = ["lat", "lon", "key", "distance"]
    brute = sorted(tuple(r) for r in nearest_neighbours(teams, airports, metric, 10_000).select(cols).collect())
    grid = sorted(tuple(r) for r in nearest_neighbours(teams, airports, metric, 0).select(cols).collect())
    assert len(brute) == len(grid) > 0
    for x, y in zip(brute, grid):
        assert x[:3] == y[:3] and x[3] == pytest.approx(y[3], rel=1e-12)


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_dense_hot_spot_is_refined(spark, metric):
    # Invented points: most candidates and points crowd into one tiny area.
    rows = _points(spark, 400, 5, clustered=True)
    pts = spark.createDataFrame(rows, "lat double, lon double")
    cands = spark.createDataFrame(
        [(f"H{i:04d}", 40 + (i % 37) * 1e-4, -75 + (i // 37) * 1e-4) for i in range(600)]
        + [(f"S{i:03d}", la, lo) for i, (la, lo) in enumerate(_points(spark, 50, 6))],
        "key string, clat double, clon double",
    )
    brute = sorted(tuple(r) for r in nearest_neighbours(pts, cands, metric, 10_000).select("lat", "lon", "key", "distance").collect())
    grid = sorted(
        tuple(r)
        for r in nearest_neighbours(pts, cands, metric, 0, cell_occupancy=8).select("lat", "lon", "key", "distance").collect()
    )
    assert len(brute) == len(grid)
    for x, y in zip(brute, grid):
        assert x[:3] == y[:3] and x[3] == pytest.approx(y[3], rel=1e-12)


def test_all_pairs_are_not_sorted(spark):
    """A minimum of structs sorts its rows.  Only the nearest candidates may
    get there, as all pairs of a large table would fill a task's memory."""
    pts = spark.createDataFrame([(0.0, 0.0), (1.0, 5.0)], "lat double, lon double")
    cands = spark.createDataFrame([("A", 0.0, 1.0), ("B", 3.0, 1.0)], "key string, clat double, clon double")
    plan = nearest_neighbours(pts, cands)._jdf.queryExecution().sparkPlan().toString()
    last, *others = [line for line in plan.splitlines() if "Join" in line]
    assert "<=" in last and others
