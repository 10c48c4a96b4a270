"""Ratings, champions, trips and references, against SQL and plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from compare import assert_matches_sql, assert_same_rows, duck_rows
from fieldhouse.operators import elo
from fieldhouse.operators.matches import SLOTS, event_champions
from fieldhouse.operators.nearest import HAVERSINE, PLANAR, nearest_neighbours, pairs_within
from fieldhouse.plans import league, travel, venues, warehouse
from fieldhouse.schemas import RAW_MATCHES

POSTED_MATCHES = RAW_MATCHES + ", posted_at timestamp"

CASES = [
    (league.event_champions, league.EVENT_CHAMPIONS_SQL),
    (venues.team_directory, venues.TEAM_DIRECTORY_SQL),
    (travel.season_travel_bill, travel.SEASON_TRAVEL_BILL_SQL),
    (travel.nearest_event_premise, travel.NEAREST_EVENT_PREMISE_SQL),
    (warehouse.airport_reach, warehouse.AIRPORT_REACH_SQL),
    (warehouse.reference_integrity_audit, warehouse.REFERENCE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def plain_ratings(rows):
    """The ratings of ``year, event, level, match, slots, scores, posted_at``
    rows, one match after the other."""
    latest = {}
    for *key, slots, red, blue, posted in rows:
        rank = [(x is not None, x) if x is not None else (False, 0) for x in (red, blue)]
        rank += [(x is not None, x or "") for x in slots]
        if tuple(key) not in latest or latest[tuple(key)][0] < (posted, rank):
            latest[tuple(key)] = ((posted, rank), slots, red, blue)
    rating, played = defaultdict(lambda: 1500.0), defaultdict(int)
    ordered = sorted(latest.items(), key=lambda kv: (kv[1][0][0], kv[0][2], kv[0][3]))
    for (year, event, _, _), (_, slots, red, blue) in ordered:
        reds, blues = ([t for t in side if t is not None] for side in (slots[:3], slots[3:]))
        if red is None or blue is None or red < 0 or blue < 0 or not reds or not blues:
            continue
        r = sum(rating[year, event, t] for t in reds) / len(reds)
        b = sum(rating[year, event, t] for t in blues) / len(blues)
        d = 32 * ((red > blue) + 0.5 * (red == blue) - 1 / (1 + 10 ** ((b - r) / 400)))
        for t in reds:
            rating[year, event, t] += d
        for t in blues:
            rating[year, event, t] -= d
        for t in {*reds, *blues}:
            played[year, event, t] += 1
    return [(*key, rating[key], n) for key, n in played.items()]


def test_elo_equals_a_plain_loop(spark, tables):
    rows = duck_rows(tables, f"WITH {league.PARSED_MATCHES_CTE} SELECT year, event, level, match, "
                             f"[{', '.join(SLOTS)}], redscore, bluescore, posted_at FROM parsed")
    assert_same_rows(league.team_elo_ratings(spark, tables).collect(), plain_ratings(rows))


def test_elo_uses_corrections_and_ignores_repeats(spark):
    """Made-up matches: teams in two slots, on both sides and alone, ties,
    unplayed matches, and later postings with another winner."""
    rng, rows = random.Random(4), []
    for n in range(300):
        year, event, match = rng.choice(["2016", "2017"]), rng.choice(["aa", "bb", ""]), f"m{rng.randint(1, 60)}"
        slots = [rng.choice(["frc1", "frc2", "frc3", "frc4", "frc5B", None]) for _ in SLOTS]
        scores = rng.choice([(10, 5), (5, 10), (7, 7), (None, 3), (-1, -1), (0, 2)])
        rows.append((year, event, "q", match, slots, *scores, dt.datetime(2017, 3, 1, rng.randint(0, 9))))
    raw = [(f"{y}{e}_{level}{m}", *slots, red, blue, t) for y, e, level, m, slots, red, blue, t in rows]
    df = spark.createDataFrame(raw + raw[:50], POSTED_MATCHES)
    assert_same_rows(elo.elo_ratings(df).collect(), plain_ratings(rows))
    assert elo.elo_ratings(df.limit(0)).collect() == []


def test_champions_use_corrected_finals(spark):
    """Made-up finals: a correction turns the second match, and event bb ends even."""
    t = dt.datetime(2017, 3, 1)
    teams = [f"frc{i}" for i in range(1, 7)]
    rows = [
        ("2017aa_f1m1", *teams, 5, 1, t),
        ("2017aa_f1m2", *teams, 5, 1, t),
        ("2017aa_f1m2", *teams[:2], None, *teams[3:], 1, 5, t + dt.timedelta(hours=1)),
        ("2017aa_f1m3", "frc9", *teams[1:], 1, 5, t),
        ("2017aa_fm4", *teams, 9, 1, t),
        ("2017bb_f1m1", *teams, 5, 1, t),
        ("2017bb_f1m2", *teams, 1, 5, t),
    ]
    got = event_champions(spark.createDataFrame(rows + rows, POSTED_MATCHES)).collect()
    assert [tuple(r) for r in got] == [("2017", "aa", "blue", 2, 1, ["frc4", "frc5", "frc6"])]


def test_reference_audit_always_has_five_rows(spark, data_root, tmp_path):
    for name in ("match_rows", "team_profiles", "event_listings", "airport_records", "market_routes", "fare_markets"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    got = warehouse.reference_integrity_audit(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(c, 0, 0, 0) for c in ("fare_dest", "fare_origin", "match_event", "match_team", "route_market")]


def places(rng, n, prefix):
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 2)]
    spots += [(47 + rng.random() / 50, -122 + rng.random() / 50) for _ in range(n // 3)]
    spots += [(rng.choice([0.0, 90.0, -90.0]), rng.choice([180.0, -180.0, 179.99])) for _ in range(n - len(spots) - 1)]
    return [(f"{prefix}{i}", i % 3, *s) for i, s in enumerate(spots + [(None, 5.0)])]


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_nearest_within_a_season(spark, metric):
    """The grid search per group equals the broadcast one."""
    rng = random.Random(6)
    points = spark.createDataFrame(places(rng, 150, "p"), "p string, season int, lat double, lon double")
    cands = spark.createDataFrame(places(rng, 120, "c"), "key string, season int, clat double, clon double")
    cands = cands.where("season < 2")
    small = nearest_neighbours(points, cands, metric, by=["season"])
    grid = nearest_neighbours(points, cands, metric, broadcast_limit=0, cell_occupancy=8, by=["season"])
    assert small.where("season = 2").isEmpty()
    assert_same_rows(grid.collect(), small.collect())


@pytest.mark.parametrize("miles", [-1.0, 0.0, 1.0, 300.0, 6000.0, 13000.0])
def test_pairs_within_equal_all_pairs(spark, miles):
    rng = random.Random(7)
    points = spark.createDataFrame(places(rng, 90, "p"), "p string, season int, lat double, lon double")
    cands = spark.createDataFrame(places(rng, 70, "c"), "key string, season int, clat double, clon double")
    from fieldhouse.functions.geo import haversine_miles

    pairs = points.select("lat", "lon").distinct().crossJoin(cands.select("key", "clat", "clon"))
    expected = pairs.select("lat", "lon", "key", haversine_miles("lat", "lon", "clat", "clon").alias("miles")).where(f"miles <= {miles}")
    assert_same_rows(pairs_within(points, cands, miles).collect(), expected.collect())
