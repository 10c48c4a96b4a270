import pytest

from compare import assert_same_rows, duck_rows
from fieldhouse.plans import warehouse as W


def test_refresh_is_idempotent(spark, tables, tmp_path):
    out = str(tmp_path / "league")
    first = {r.snapshot: r.rows for r in W.refresh_league_snapshots(spark, tables, out).collect()}
    again = {r.snapshot: r.rows for r in W.refresh_league_snapshots(spark, tables, out).collect()}
    assert first == again
    raw = duck_rows(tables, "SELECT count(*) FROM match_rows")[0][0]
    teams = duck_rows(tables, "SELECT count(*) FROM team_profiles")[0][0]
    events = duck_rows(tables, "SELECT count(*) FROM event_listings")[0][0]
    parsed = spark.read.parquet(f"{out}/matches").count()
    assert first == {
        "raw_matches": raw, "matches": parsed, "raw_teams": teams, "teams": teams,
        "raw_events": events, "events": events,
    }
    assert parsed < raw


def test_views_and_mileage_function(spark, tables):
    names = W.register_views(spark, tables)
    assert "events" not in names
    got = spark.sql("SELECT geodistance(0, 0, 0, 1) AS m, geodistance(0, 0, 0, 180) AS h, geodistance(NULL, 0, 0, 1) AS n").first()
    assert got.m == pytest.approx(69.170323, abs=1e-6)
    assert got.h == pytest.approx(12450.658217, abs=1e-6)
    assert got.n is None
    wins = spark.sql("SELECT sum(wins) FROM most_wins").first()[0]
    decided = spark.sql("SELECT count(*) FROM matches WHERE winner IS NOT NULL").first()[0]
    assert wins == 3 * decided
    plays = spark.sql("SELECT sum(plays) FROM most_plays").first()[0]
    assert plays == 6 * spark.sql("SELECT count(*) FROM matches").first()[0]
    assert W.register_sql_views(spark, tables).count() > 0
    assert set(names) == set(W.VIEW_NAMES)
    active = "(SELECT count(*) FROM airport_records WHERE NOT airport_is_closed AND airport_is_latest)"
    for view, rows in (("team_airport", "team_profiles"), ("routes", "market_routes")):
        pairs = active if view == "team_airport" else "1"
        assert spark.table(view).count() == duck_rows(tables, f"SELECT count(*) * {pairs} FROM {rows}")[0][0]
    assert spark.sql("SELECT min(geodistance) >= 0 FROM event_airport").first()[0]


def test_with_geodistance_adds_miles(spark):
    from fieldhouse.functions.geo import with_geodistance

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r.geodistance for r in with_geodistance(df, "a", "b", "c", "d").collect()]
    assert got[0] == pytest.approx(69.170323, abs=1e-6) and got[1] is None
