"""Hand-computed venue and travel cases with invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from fieldhouse.operators import capacity as C
from fieldhouse.operators import travel as T

EVENTS = "event_code string, event_name string, event_subtype_moniker string, countrycode string, " \
         "event_season int, date_start date, capacity_total int, lat double, lon double, id string"
TEAMS = "team_number_yearly string, fk_program_seasons string, countrycode string, lat double, lon double"


def _events(spark):
    d = dt.date
    rows = [
        ("EA", "A", "Regional", "US", 2017, d(2017, 3, 1), 1, 0.0, 0.0, "1"),
        ("EB", "B", "Regional", "US", 2017, d(2017, 3, 1), 1, 0.0, 0.0, "2"),
        ("EC", "C", "District Event", "CA", 2016, d(2016, 3, 9), 1, 0.0, 10.0, "3"),
        ("ED", "D", "Regional", "CA", 2017, d(2017, 3, 8), 5, 0.0, 9.0, "4"),
        ("EE", "E", "Regional", "US", 2017, d(2017, 3, 15), None, 0.0, 50.0, "5"),
    ]
    return spark.createDataFrame(rows, EVENTS)


def _teams(spark):
    rows = [
        ("1", "251", "US", 0.0, 1.0),
        ("2", "251", "US", 1.0, 0.0),
        ("3", "251", "US", 0.0, 2.0),
        ("4", "251", "US", 0.0, 9.0),
        ("5", "251", "US", None, None),
        ("6", "251", "CA", 0.0, 1.0),
    ]
    return spark.createDataFrame(rows, TEAMS)


def _venues(spark, strict):
    rows = C.venue_capacity(_teams(spark), _events(spark), strict=strict).collect()
    return sorted((tuple(r.code), r.week, r.capacity, r.nearby_teams, r.full) for r in rows)


def test_capacity_default(spark):
    assert _venues(spark, False) == [
        (("EA", "EB"), 1, 2, 3, True),
        (("EC",), 2, 1, 1, False),
        (("EE",), 3, None, 0, None),
    ]


def test_capacity_strict(spark):
    assert _venues(spark, True) == [
        (("EA", "EB"), 1, 2, 4, True),
        (("EE",), 3, None, 0, None),
    ]


def test_unlocated_team_gets_no_event(spark):
    got = {r.teamid: r.event_code for r in C.nearest_event_per_team(_teams(spark), _events(spark)).collect()}
    assert got == {"frc1": "EA", "frc2": "EA", "frc3": "EA", "frc4": "EC", "frc5": None}


AIRPORTS = "airport_seq_id string, airport string, latitude double, longitude double, " \
           "airport_is_closed boolean, airport_is_latest boolean"
FARES = "origin string, dest string, mktfare double, passengers string"


def _travel(spark):
    airports = spark.createDataFrame(
        [
            ("1", "CLS", 0.0, 0.1, True, True),
            ("2", "OLD", 0.0, 0.2, False, False),
            ("3", "NOF", 0.0, 0.3, False, True),
            ("4", "NUL", None, None, False, True),
            ("5", "AAA", 0.0, 1.0, False, True),
            ("6", "DST", 0.0, 19.1, False, True),
            ("7", "BBB", 0.0, 20.0, False, True),
        ],
        AIRPORTS,
    )
    from fieldhouse.schemas import AIRPORTS as FULL, column_names

    airports = airports.select(
        *[F.col(c) if c in airports.columns else F.lit(None).cast("string").alias(c) for c in column_names(FULL)]
    )
    fares = spark.createDataFrame(
        [
            ("CLS", "BBB", 10.0, "1"),
            ("OLD", "BBB", 10.0, "1"),
            ("NUL", "BBB", 10.0, "1"),
            ("AAA", "BBB", 100.0, "1"),
            ("AAA", "BBB", 300.0, "9"),
            ("AAA", "BBB", None, "1"),
            ("AAA", "DST", 50.0, "1"),
            ("BBB", "AAA", 900.0, "1"),
        ],
        FARES,
    )
    teams = spark.createDataFrame([("T", "251", "US", 0.0, 0.0)], TEAMS)
    d = dt.date(2017, 3, 1)
    events = spark.createDataFrame(
        [("EV1", "x", "Regional", "US", 2017, d, 1, 0.0, 19.0, "1"), ("EV2", "y", "Regional", "US", 2017, d, 1, 0.0, 1.5, "2")],
        EVENTS,
    )
    return teams, events, airports, fares


def test_flight_costs(spark):
    teams, events, airports, fares = _travel(spark)
    got = {
        r.event_code: (r.origin, r.dest, r.avg_fare)
        for r in T.team_event_flight_costs(teams, events, airports, fares).collect()
    }
    assert got == {"EV1": ("AAA", "BBB", 200.0), "EV2": ("AAA", "AAA", None)}
    one = T.flight_cost("T", "EV1", teams, events, airports, fares).collect()
    assert [(r.origin, r.dest, r.avg_fare) for r in one] == [("AAA", "BBB", 200.0)]
    assert T.flight_cost("T", "EV2", teams, events, airports, fares).count() == 0


def test_events_at_one_airport_are_all_options(spark):
    teams, events, airports, fares = _travel(spark)
    twin = events.where("event_code = 'EV1'").withColumn("event_code", F.lit("EV0"))
    got = T.cheapest_event_per_team(teams, events.unionByName(twin), airports, fares).collect()
    assert [tuple(r) for r in got] == [("T", "EV0", 200.0, 2)]
