"""The balanced assignment leaves no venue of known capacity over full and
only moves teams off venues that were over capacity."""

import datetime as dt
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import capacity as C
from fieldhouse.sources.tables import EVENT_LISTINGS, TEAM_PROFILES, read_table


def test_no_venue_over_capacity(spark, tables):
    teams, events = read_table(spark, tables, TEAM_PROFILES), read_table(spark, tables, EVENT_LISTINGS)
    out = C.balanced_assignment(teams, events)
    us_rows = teams.where(F.col("countrycode") == "US").count()
    assert out.count() == us_rows
    venues = C._venues(C.eligible_events(events)).select("venue", "cap")
    load = out.where(F.col("venue").isNotNull()).groupBy("venue").count()
    over = load.join(venues, "venue").where(F.col("cap").isNotNull() & (F.col("count") > F.col("cap")))
    assert over.count() == 0
    nearest = C.venue_capacity(teams, events)
    full_codes = {c for r in nearest.where("full").collect() for c in r.code}
    moved_from = {r.nearest_code for r in out.where("moved").collect()}
    assert moved_from <= full_codes
    stay = out.where("NOT moved AND event_code IS NOT NULL")
    assert stay.where(F.col("event_code") != F.col("nearest_code")).count() == 0


def test_small_case(spark):
    d = dt.date(2017, 3, 1)
    events = spark.createDataFrame(
        [("A", "Regional", "US", 2017, d, 2, 0.0, 0.0, "1"), ("B", "Regional", "US", 2017, d, 5, 0.0, 10.0, "2")],
        "event_code string, event_subtype_moniker string, countrycode string, event_season int, date_start date, "
        "capacity_total int, lat double, lon double, id string",
    )
    teams = spark.createDataFrame(
        [(str(i), "251", "US", 0.0, float(i)) for i in range(1, 5)],
        "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double",
    )
    got = {r.teamid: (r.nearest_code, r.event_code, r.moved) for r in C.balanced_assignment(teams, events).collect()}
    # Teams at 1..4 all start at A (capacity 2); the two farthest move to B.
    assert got == {
        "frc1": ("A", "A", False),
        "frc2": ("A", "A", False),
        "frc3": ("A", "B", True),
        "frc4": ("A", "B", True),
    }


def test_one_code_at_two_places(spark):
    d = dt.date(2017, 3, 1)
    events = spark.createDataFrame(
        [("A", "Regional", "US", 2017, d, 2, 0.0, 0.0), ("A", "Regional", "US", 2017, d, 5, 0.0, 10.0)],
        "event_code string, event_subtype_moniker string, countrycode string, event_season int, date_start date, "
        "capacity_total int, lat double, lon double",
    )
    teams = spark.createDataFrame(
        [(str(i), "251", "US", 0.0, float(i)) for i in range(1, 4)],
        "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double",
    )
    got = sorted((r.teamid, r.event_code, r.moved, r.distance) for r in C.balanced_assignment(teams, events).collect())
    assert got == [("frc1", "A", False, 1.0), ("frc2", "A", False, 2.0), ("frc3", "A", True, 7.0)]


def _by_hand(teams, venues):
    """Rounds of cuts and asks in plain Python; venues are ``(name, x, capacity)``."""
    def nearest(x, among):
        return min(((abs(x - at), name) for name, at, _ in among), default=(None, None))

    at = {i: nearest(x, venues) for i, (_, x) in enumerate(teams)}
    while True:
        held = {name: sorted((d, teams[i][0], i) for i, (d, v) in at.items() if v == name) for name, _, _ in venues}
        turned = [i for name, _, cap in venues if cap is not None for _, _, i in held[name][cap:]]
        if not turned:
            return [(teams[i][0], v, d) for i, (d, v) in at.items()]
        room = [v for v in venues if v[2] is not None and len(held[v[0]]) < v[2]]
        at |= {i: nearest(teams[i][1], room) for i in turned}


@pytest.mark.parametrize("listed", [C._LISTED_VENUES, 0])
def test_equals_plain_rounds(spark, monkeypatch, listed):
    """Venues are too few for all teams, and a third of the rows are repeated.
    Few venues are looked through in the tasks, many by the nearest search."""
    monkeypatch.setattr(C, "_LISTED_VENUES", listed)
    rng = random.Random(3)
    venues = [(f"V{i:02}", rng.randrange(0, 160) / 2, rng.choice([None, 0, 1, 2, 4, 9])) for i in range(20)]
    venues = list({x: (name, x, cap) for name, x, cap in venues}.values())
    teams = [(f"frc{i}", rng.randrange(0, 160) / 4) for i in range(80)]
    teams += teams[:40]
    events = spark.createDataFrame(
        [(name, "Regional", "US", 2017, dt.date(2017, 3, 1), cap, 0.0, x) for name, x, cap in venues],
        "event_code string, event_subtype_moniker string, countrycode string, event_season int, date_start date, "
        "capacity_total int, lat double, lon double",
    )
    rows = spark.createDataFrame(
        [(name[3:], "251", "US", 0.0, x) for name, x in teams],
        "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double",
    )
    got = [(r.teamid, r.event_code, r.distance) for r in C.balanced_assignment(rows, events).collect()]
    order = lambda r: (r[0], r[1] or "", r[2] or math.inf)
    want = _by_hand(teams, venues)
    assert any(v is None for _, v, _ in want)
    assert sorted(got, key=order) == sorted(want, key=order)


def test_many_rounds(spark):
    """Each venue in a row passes one team less to the next, so 14 rounds are
    needed.  A round's cost must not multiply with the rounds before it."""
    venues = [(f"V{i:02}", float(2**i), 1) for i in range(15)]
    teams = [(f"frc{i}", i / 100) for i in range(15)]
    events = spark.createDataFrame(
        [(name, "Regional", "US", 2017, dt.date(2017, 3, 1), cap, 0.0, x) for name, x, cap in venues],
        "event_code string, event_subtype_moniker string, countrycode string, event_season int, date_start date, "
        "capacity_total int, lat double, lon double",
    )
    rows = spark.createDataFrame(
        [(name[3:], "251", "US", 0.0, x) for name, x in teams],
        "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double",
    )
    began = time.monotonic()
    spark.sparkContext.setJobGroup("many-rounds", "balanced assignment of 14 rounds")
    got = [(r.teamid, r.event_code, r.distance) for r in C.balanced_assignment(rows, events).collect()]
    # Small rounds take as long as their jobs are many.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-rounds")) < 14 * 12
    assert sorted(got) == sorted(_by_hand(teams, venues))
    assert len({v for _, v, _ in got}) == 15
    assert time.monotonic() - began < 150


def test_overflow_report_adds_up(spark, tables):
    teams, events = read_table(spark, tables, TEAM_PROFILES), read_table(spark, tables, EVENT_LISTINGS)
    out = C.balanced_assignment(teams, events)
    report = C.venue_overflow(out).collect()
    moved = out.where("moved").count()
    assert sum(r.moved + r.unplaced for r in report) == moved
    for r in report:
        assert r.stayed + r.moved + r.unplaced == r.first_choice_teams
        assert r.moved + r.unplaced > 0
        assert r.avg_extra_distance is None or r.avg_extra_distance >= 0
