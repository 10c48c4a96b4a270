"""Warehouse jobs: the full refresh of the league snapshots and the SQL
surface (views and a mileage function) for ad-hoc queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.geo import EARTH_DIAMETER_MILES
from fieldhouse.operators import dimensions as D
from fieldhouse.operators import matches as M
from fieldhouse.operators import travel as T
from fieldhouse.operators.references import audit_references
from fieldhouse.plans.league import PARSED_MATCHES_CTE
from fieldhouse.plans.travel import EVENT_AIRPORT_TABLE_SQL, TEAM_AIRPORT_TABLE_SQL
from fieldhouse.sources.snapshots import write_snapshot
from fieldhouse.sources.tables import (
    AIRPORT_RECORDS,
    EVENT_LISTINGS,
    FARE_MARKETS,
    MARKET_ROUTES,
    MATCH_ROWS,
    TEAM_PROFILES,
    read_table,
)

SNAPSHOTS = ("raw_matches", "matches", "raw_teams", "teams", "raw_events", "events")


def refresh_snapshots(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Replace the six league snapshots under ``out``.

    Raw snapshots are written first; each derived snapshot is then built
    from its freshly written raw snapshot, so a rerun on the same input
    reproduces the same tables and appends nothing.
    """
    out = out.rstrip("/")
    stored: dict[str, DataFrame] = {}
    stored["raw_matches"] = write_snapshot(read_table(spark, root, MATCH_ROWS), f"{out}/raw_matches")
    stored["matches"] = write_snapshot(M.build_matches(stored["raw_matches"]), f"{out}/matches")
    stored["raw_teams"] = write_snapshot(read_table(spark, root, TEAM_PROFILES), f"{out}/raw_teams")
    stored["teams"] = write_snapshot(D.team_dimension(stored["raw_teams"]), f"{out}/teams")
    stored["raw_events"] = write_snapshot(read_table(spark, root, EVENT_LISTINGS), f"{out}/raw_events")
    stored["events"] = write_snapshot(D.event_dimension(stored["raw_events"]), f"{out}/events")
    return stored


def snapshot_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per snapshot with its stored row count, as a single job."""
    parts = [df.select(F.lit(name).alias("snapshot"), F.lit(1).alias("_one")) for name, df in stored.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("snapshot").agg(F.count("_one").alias("rows"))


def refresh_league_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reload and rebuild the league snapshots; return their row counts."""
    stored = refresh_snapshots(spark, root, out or runtime.scratch_path(spark, "league"))
    return snapshot_counts(stored)


# Views exposed to ad-hoc SQL.  The event table is exposed as
# ``league_events`` so it cannot hide an ``events`` table of the session.
VIEW_NAMES = (
    "raw_matches",
    "matches",
    "raw_teams",
    "teams",
    "raw_events",
    "league_events",
    "most_wins",
    "most_plays",
    "airports",
    "fares",
    "routes",
    "team_airport",
    "event_airport",
)

GEODISTANCE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION geodistance(
  from_lat DOUBLE, from_lon DOUBLE, to_lat DOUBLE, to_lon DOUBLE)
RETURNS DOUBLE
RETURN {EARTH_DIAMETER_MILES} * asin(sqrt(
  CASE WHEN pow(sin((radians(to_lat) - radians(from_lat)) / 2), 2)
            + pow(sin((radians(to_lon) - radians(from_lon)) / 2), 2) * cos(radians(from_lat)) * cos(radians(to_lat)) > 1
       THEN 1D
       ELSE pow(sin((radians(to_lat) - radians(from_lat)) / 2), 2)
            + pow(sin((radians(to_lon) - radians(from_lon)) / 2), 2) * cos(radians(from_lat)) * cos(radians(to_lat))
  END))
"""


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the league and travel tables, the win and play counts, the
    miles from every team and competition event to every active airport, and
    the ``geodistance(lat1, lon1, lat2, lon2)`` mileage function."""
    raw = read_table(spark, root, MATCH_ROWS)
    raw_teams = read_table(spark, root, TEAM_PROFILES)
    raw_events = read_table(spark, root, EVENT_LISTINGS)
    airports = read_table(spark, root, AIRPORT_RECORDS)
    views = {
        "raw_matches": raw,
        "matches": M.build_matches(raw),
        "raw_teams": raw_teams,
        "teams": D.team_dimension(raw_teams),
        "raw_events": raw_events,
        "league_events": D.event_dimension(raw_events),
        "most_wins": M.team_wins(raw).select("wins", "team"),
        "most_plays": M.team_plays(raw).select("plays", "team"),
        "airports": airports,
        "fares": read_table(spark, root, FARE_MARKETS),
        "routes": read_table(spark, root, MARKET_ROUTES),
        "team_airport": T.airport_distance_table(raw_teams, "team_number_yearly", airports),
        "event_airport": T.airport_distance_table(D.competition_events(raw_events), "event_code", airports),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(GEODISTANCE_FUNCTION)
    return list(views)


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL surface and answer one ad-hoc question through it:
    per active airport, the fare rows leaving it and the mileage to the
    nearest other active airport, all in SQL over the registered views."""
    register_views(spark, root)
    return spark.sql(
        """
        WITH active AS (
          SELECT airport, latitude, longitude FROM airports
          WHERE airport_is_closed IS FALSE AND airport_is_latest IS TRUE
            AND latitude IS NOT NULL AND longitude IS NOT NULL
        ),
        departures AS (SELECT origin, count(*) AS fare_rows FROM fares GROUP BY origin)
        SELECT a.airport, coalesce(d.fare_rows, 0) AS fare_rows,
               (SELECT min(geodistance(a.latitude, a.longitude, b.latitude, b.longitude))
                FROM active b WHERE b.airport <> a.airport) AS nearest_other_miles
        FROM active a LEFT JOIN departures d ON d.origin = a.airport
        """
    )


AIRPORT_REACH_QUERY = """
WITH active AS (
  SELECT DISTINCT airport, try_cast(city_market_id AS DECIMAL(38, 10)) AS market FROM airports
  WHERE airport_is_closed IS FALSE AND airport_is_latest IS TRUE
),
arrivals AS (
  SELECT dest AS airport, count(*) AS fare_rows, avg(mktfare) AS avg_fare FROM fares GROUP BY dest
),
-- Routes between the same two markets are summed first.  A code with several
-- markets still counts each of these sums once.
between AS (
  SELECT citymarketid_1 AS a, citymarketid_2 AS b, sum(CAST(fare AS DOUBLE)) AS total, count(fare) AS n
  FROM routes GROUP BY citymarketid_1, citymarketid_2
),
touching AS (SELECT explode(array_distinct(array(a, b))) AS market, a, b, total, n FROM between),
markets AS (
  SELECT airport, sum(total) / sum(n) AS market_fare
  FROM (SELECT DISTINCT airport, a, b, total, n FROM active JOIN touching USING (market)) GROUP BY airport
)
SELECT codes.airport, coalesce(teams, 0) AS teams, coalesce(events, 0) AS events,
       coalesce(fare_rows, 0) AS fare_rows, avg_fare, market_fare
FROM (SELECT DISTINCT airport FROM active) codes
LEFT JOIN (SELECT airport, count(*) AS teams FROM team_reach GROUP BY airport) USING (airport)
LEFT JOIN (SELECT airport, count(*) AS events FROM event_reach GROUP BY airport) USING (airport)
LEFT JOIN arrivals USING (airport)
LEFT JOIN markets USING (airport)
"""


def airport_reach(spark: SparkSession, root: str, max_miles: float = 100.0) -> DataFrame:
    """Per active airport, the teams and competition events within
    ``max_miles``, the fares into it and the fares of its city market.

    Registers the SQL views of ``register_views`` and two more, ``team_reach``
    and ``event_reach``: the pairs of ``team_airport`` and ``event_airport``
    within the distance, found without building all pairs.  The answer is one
    SQL query over the views.
    """
    register_views(spark, root)
    teams, events, airports = spark.table("raw_teams"), spark.table("raw_events"), spark.table("airports")
    T.airports_in_reach(teams, "team_number_yearly", airports, max_miles).createOrReplaceTempView("team_reach")
    T.airports_in_reach(D.competition_events(events), "event_code", airports, max_miles).createOrReplaceTempView("event_reach")
    return spark.sql(AIRPORT_REACH_QUERY)


def reference_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """References between the tables that lead nowhere, one row per kind."""
    names = (MATCH_ROWS, TEAM_PROFILES, EVENT_LISTINGS, AIRPORT_RECORDS, MARKET_ROUTES, FARE_MARKETS)
    return audit_references(*[read_table(spark, root, name) for name in names])


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

AIRPORT_REACH_SQL = f"""
WITH active AS (SELECT * FROM airport_records WHERE airport_is_closed IS FALSE AND airport_is_latest IS TRUE),
team_airport AS ({TEAM_AIRPORT_TABLE_SQL}),
event_airport AS ({EVENT_AIRPORT_TABLE_SQL})
SELECT c.airport,
       (SELECT count(DISTINCT team_number_yearly) FROM team_airport t WHERE t.airport = c.airport AND geodistance <= 100) AS teams,
       (SELECT count(DISTINCT event_code) FROM event_airport e WHERE e.airport = c.airport AND geodistance <= 100) AS events,
       (SELECT count(*) FROM fare_markets f WHERE f.dest = c.airport) AS fare_rows,
       (SELECT avg(mktfare) FROM fare_markets f WHERE f.dest = c.airport) AS avg_fare,
       (SELECT avg(CAST(fare AS DOUBLE)) FROM market_routes r WHERE EXISTS (
          SELECT 1 FROM active a WHERE a.airport = c.airport
          AND TRY_CAST(a.city_market_id AS DECIMAL(38, 10)) IN (r.citymarketid_1, r.citymarketid_2))) AS market_fare
FROM (SELECT DISTINCT airport FROM active) c
"""

_TEAM_SLOTS = " UNION ALL ".join(f"SELECT {slot} AS v FROM match_rows" for slot in M.SLOTS)

REFERENCE_INTEGRITY_SQL = f"""
WITH {PARSED_MATCHES_CTE},
refs AS (
  SELECT 'match_team' AS check_name, v, v IN (SELECT 'frc' || team_number_yearly FROM team_profiles) AS found
  FROM ({_TEAM_SLOTS}) WHERE v IS NOT NULL
  UNION ALL
  SELECT 'match_event', year || '|' || lower(event),
         EXISTS (SELECT 1 FROM event_listings e WHERE e.event_season = CAST(year AS INTEGER) AND lower(e.event_code) = lower(event))
  FROM parsed
  UNION ALL
  SELECT 'fare_origin', origin, origin IN (SELECT airport FROM airport_records) FROM fare_markets
  UNION ALL
  SELECT 'fare_dest', dest, dest IN (SELECT airport FROM airport_records) FROM fare_markets
  UNION ALL
  SELECT 'route_market', CAST(m AS VARCHAR),
         EXISTS (SELECT 1 FROM airport_records a WHERE TRY_CAST(a.city_market_id AS DECIMAL(38, 10)) = m)
  FROM (SELECT unnest([citymarketid_1, citymarketid_2]) AS m FROM market_routes)
)
SELECT c.check_name, count(v) AS checked, count_if(NOT found) AS missing,
       count(DISTINCT CASE WHEN NOT found THEN v END) AS missing_values
FROM (VALUES ('match_team'), ('match_event'), ('fare_origin'), ('fare_dest'), ('route_market')) c(check_name)
LEFT JOIN refs USING (check_name) GROUP BY c.check_name
"""
