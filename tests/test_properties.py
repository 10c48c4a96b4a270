"""Property tests with generated match rows and coordinates."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldhouse.functions.geo import haversine_miles
from fieldhouse.functions.keys import MATCH_KEY_PATTERN
from fieldhouse.operators import matches as M
from fieldhouse.schemas import RAW_MATCHES

KEY_ALPHABET = "0123456789_mMqsfab -"
keys = st.text(alphabet=KEY_ALPHABET, min_size=0, max_size=16)
teams = st.one_of(st.none(), st.sampled_from(["frc1", "frc2", "frc3", "frc4", "frc5 ", "FRC6"]))
scores = st.one_of(st.none(), st.integers(min_value=-1, max_value=5))
rows = st.lists(st.tuples(keys, teams, teams, teams, teams, teams, teams, scores, scores), min_size=1, max_size=30)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@SETTINGS
@given(rows)
def test_key_parts_follow_the_pattern(spark, data):
    df = spark.createDataFrame(data, RAW_MATCHES)
    got = sorted((r.matchid, r.year, r.event, r.level, r.match) for r in M.parse_match_keys(df).collect())
    pattern = re.compile(MATCH_KEY_PATTERN)
    expected = sorted((k, *m.groups()) for k, *_ in data if (m := pattern.search(k)))
    assert got == expected


@SETTINGS
@given(rows)
def test_plays_and_wins_add_up(spark, data):
    df = spark.createDataFrame(data, RAW_MATCHES)
    parsed = M.parse_match_keys(df)
    n = parsed.count()
    decided = parsed.where("redscore IS NOT NULL AND bluescore IS NOT NULL AND redscore <> bluescore").count()
    assert sum(r.plays for r in M.team_plays(df).collect()) == 6 * n
    assert sum(r.wins for r in M.team_wins(df).collect()) == 3 * decided
    rec = {r.team: (r.plays, r.wins) for r in M.team_records(df).collect()}
    assert all(0 <= w <= p for p, w in rec.values())


coords = st.tuples(
    st.floats(min_value=-90, max_value=90, allow_nan=False), st.floats(min_value=-180, max_value=180, allow_nan=False)
)


@SETTINGS
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=20))
def test_distance_is_symmetric_and_bounded(spark, pairs):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in pairs], "alat double, alon double, blat double, blon double")
    out = df.select(
        haversine_miles("alat", "alon", "blat", "blon").alias("ab"),
        haversine_miles("blat", "blon", "alat", "alon").alias("ba"),
        haversine_miles("alat", "alon", "alat", "alon").alias("aa"),
    ).collect()
    for r in out:
        assert abs(r.ab - r.ba) <= 1e-9 * max(1.0, r.ab)
        assert 0 <= r.ab <= 12450.658217 + 1e-6
        assert r.aa == 0


venue_rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=6
)
team_points = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(venue_rows, team_points)
def test_balanced_assignment_never_ends_over_capacity(spark, venues, points):
    import datetime as dt

    from pyspark.sql import functions as F

    from fieldhouse.operators import capacity as C

    d = dt.date(2017, 3, 1)
    # Invented regionals on a small grid and teams on the same grid.
    events = spark.createDataFrame(
        [(f"E{i}", "Regional", "US", 2017, d, cap, float(x), float(y), str(i)) for i, (x, y, cap) in enumerate(venues)],
        "event_code string, event_subtype_moniker string, countrycode string, event_season int, date_start date, "
        "capacity_total int, lat double, lon double, id string",
    )
    teams = spark.createDataFrame(
        [(str(i), "251", "US", float(x), float(y)) for i, (x, y) in enumerate(points)],
        "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double",
    )
    out = C.balanced_assignment(teams, events)
    assert out.count() == len(points)
    caps = C._venues(events).select("venue", "cap")
    load = out.where(F.col("venue").isNotNull()).groupBy("venue").count()
    assert load.join(caps, "venue").where(F.col("cap").isNotNull() & (F.col("count") > F.col("cap"))).count() == 0
    for r in out.collect():
        assert r.nearest_code is not None
        assert r.moved == (r.venue != r.first_venue)
