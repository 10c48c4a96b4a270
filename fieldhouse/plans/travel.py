"""Travel-cost jobs: airports, nearest served airports, flight costs and the
precomputed distance tables.

Each job takes a session and the table folder.  ``*_SQL`` constants state
the same results in SQL over the tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import runtime
from fieldhouse.operators import capacity as C
from fieldhouse.operators import dimensions as D
from fieldhouse.operators import travel as T
from fieldhouse.plans.league import PARSED_MATCHES_CTE, SLOT_ROWS_CTE
from fieldhouse.schemas import AIRPORTS, column_names
from fieldhouse.sources.snapshots import write_interleaved
from fieldhouse.sources.tables import (
    AIRPORT_RECORDS,
    EVENT_LISTINGS,
    FARE_MARKETS,
    MATCH_ROWS,
    TEAM_PROFILES,
    read_table,
)

# The team and event the single flight-cost lookup prices by default.
LOOKUP_TEAM = "1"
LOOKUP_EVENT = "chmp"


def _inputs(spark, root):
    return (
        read_table(spark, root, TEAM_PROFILES),
        read_table(spark, root, EVENT_LISTINGS),
        read_table(spark, root, AIRPORT_RECORDS),
        read_table(spark, root, FARE_MARKETS),
    )


def active_airports(spark: SparkSession, root: str) -> DataFrame:
    return D.active_airports(read_table(spark, root, AIRPORT_RECORDS))


def served_airports(spark: SparkSession, root: str) -> DataFrame:
    return D.served_airports(
        read_table(spark, root, AIRPORT_RECORDS), read_table(spark, root, FARE_MARKETS)
    ).select("airport_seq_id", "airport", "latitude", "longitude")


def nearest_team_airport(spark: SparkSession, root: str) -> DataFrame:
    teams, _, airports, fares = _inputs(spark, root)
    return T.nearest_team_airport(teams, airports, fares).select(
        "team_number_yearly", "airport", "geodistance"
    )


def nearest_event_airport(spark: SparkSession, root: str) -> DataFrame:
    _, events, airports, fares = _inputs(spark, root)
    return T.nearest_event_airport(events, airports, fares).select(
        "event_code", "airport", "geodistance"
    )


def airport_catchment(spark: SparkSession, root: str) -> DataFrame:
    return T.airport_catchment(*_inputs(spark, root))


def team_event_flight_costs(spark: SparkSession, root: str) -> DataFrame:
    return T.team_event_flight_costs(*_inputs(spark, root)).select(
        "team", "event_code", "origin", "dest", "avg_fare"
    )


def flight_cost_lookup(
    spark: SparkSession, root: str, team: str = LOOKUP_TEAM, event_code: str = LOOKUP_EVENT
) -> DataFrame:
    return T.flight_cost(team, event_code, *_inputs(spark, root))


def cheapest_event_per_team(spark: SparkSession, root: str) -> DataFrame:
    return T.cheapest_event_per_team(*_inputs(spark, root))


def fare_distance_model(spark: SparkSession, root: str) -> DataFrame:
    return T.fare_distance_model(read_table(spark, root, FARE_MARKETS))


def flight_cost_with_estimate(spark: SparkSession, root: str) -> DataFrame:
    return T.flight_cost_with_estimate(*_inputs(spark, root))


def event_travel_budget(spark: SparkSession, root: str) -> DataFrame:
    """Fare to send every US team to its nearest eligible event, per event."""
    teams, events, airports, fares = _inputs(spark, root)
    assignment = C.nearest_event_per_team(teams, events)
    return T.event_travel_budget(assignment, teams, events, airports, fares)


def season_travel_bill(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team, the estimated fare to all events it played."""
    return T.season_travel_bill(read_table(spark, root, MATCH_ROWS), *_inputs(spark, root))


def nearest_event_premise(spark: SparkSession, root: str) -> DataFrame:
    """Per event, how many of the teams that played it had none nearer."""
    teams, events, _, _ = _inputs(spark, root)
    return T.nearest_event_premise(read_table(spark, root, MATCH_ROWS), teams, events)


def team_event_distances(spark: SparkSession, root: str) -> DataFrame:
    teams, events, _, _ = _inputs(spark, root)
    return T.team_event_distances(teams, events)


def build_event_airport_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Miles from every competition event row to every active airport,
    stored for lookups by event, by airport or by distance alone."""
    _, events, airports, _ = _inputs(spark, root)
    pairs = T.airport_distance_table(D.competition_events(events), "event_code", airports)
    path = out or runtime.scratch_path(spark, "event_airport")
    return write_interleaved(pairs, ["event_code", "airport", "geodistance"], path)


def build_team_airport_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Miles from every team row to every active airport, stored for lookups
    by team, by airport or by distance alone."""
    teams, _, airports, _ = _inputs(spark, root)
    pairs = T.airport_distance_table(teams, "team_number_yearly", airports)
    path = out or runtime.scratch_path(spark, "team_airport")
    return write_interleaved(pairs, ["team_number_yearly", "airport", "geodistance"], path)


def nearby_airport_savings(spark: SparkSession, root: str, max_miles: float = 100.0) -> DataFrame:
    """Served airports with another one in driving distance, and both fares."""
    return T.nearby_airport_savings(read_table(spark, root, AIRPORT_RECORDS), read_table(spark, root, FARE_MARKETS), max_miles)


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.


def haversine_sql(alat: str, alon: str, blat: str, blon: str) -> str:
    """Haversine miles as a SQL expression, h capped at 1."""
    h = (
        f"(pow(sin((radians({blat}) - radians({alat})) / 2), 2) + "
        f"pow(sin((radians({blon}) - radians({alon})) / 2), 2) * cos(radians({alat})) * cos(radians({blat})))"
    )
    return f"(7926.3352 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))"


_AIRPORT_COLS = ", ".join(c for c in column_names(AIRPORTS) if c != "x")

ACTIVE_AIRPORTS_SQL = f"""
SELECT {_AIRPORT_COLS} FROM airport_records
WHERE airport_is_closed IS FALSE AND airport_is_latest IS TRUE
"""

SERVED_CTE = """
active AS (SELECT * FROM airport_records WHERE airport_is_closed IS FALSE AND airport_is_latest IS TRUE),
served AS (SELECT * FROM active WHERE airport IN (SELECT origin FROM fare_markets))"""

SERVED_AIRPORTS_SQL = f"""
WITH {SERVED_CTE}
SELECT airport_seq_id, airport, latitude, longitude FROM served
"""

_NEAREST_AIRPORT = """
{name}_ranked AS (
  SELECT r.{key} AS k, s.airport, {miles} AS geodistance, s.latitude AS alat, s.longitude AS alon,
         row_number() OVER (PARTITION BY r.{key} ORDER BY {miles}, s.airport, s.latitude, s.longitude) AS rn
  FROM {rows} r JOIN served s
    ON r.lat IS NOT NULL AND r.lon IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
{name} AS (
  SELECT d.{key}, x.airport, x.geodistance, x.alat, x.alon
  FROM (SELECT DISTINCT {key} FROM {rows}) d
  LEFT JOIN {name}_ranked x ON x.k = d.{key} AND x.rn = 1
)"""

_MILES = haversine_sql("r.lat", "r.lon", "s.latitude", "s.longitude")

NEAREST_CTE = (
    SERVED_CTE
    + ",\ncomp AS (SELECT * FROM event_listings WHERE event_subtype_moniker IN ('Regional', 'District Event')),"
    + _NEAREST_AIRPORT.format(name="team_air", key="team_number_yearly", rows="team_profiles", miles=_MILES)
    + ","
    + _NEAREST_AIRPORT.format(name="event_air", key="event_code", rows="comp", miles=_MILES)
)

NEAREST_TEAM_AIRPORT_SQL = f"""
WITH {NEAREST_CTE}
SELECT team_number_yearly, airport, geodistance FROM team_air
"""

NEAREST_EVENT_AIRPORT_SQL = f"""
WITH {NEAREST_CTE}
SELECT event_code, airport, geodistance FROM event_air
"""

AIRPORT_CATCHMENT_SQL = f"""
WITH {NEAREST_CTE},
t AS (SELECT airport, count(*) AS teams, max(geodistance) AS max_team_miles FROM team_air WHERE airport IS NOT NULL GROUP BY airport),
e AS (SELECT airport, count(*) AS events FROM event_air WHERE airport IS NOT NULL GROUP BY airport)
SELECT coalesce(t.airport, e.airport) AS airport, coalesce(t.teams, 0) AS teams,
       coalesce(e.events, 0) AS events, t.max_team_miles
FROM t FULL OUTER JOIN e ON t.airport = e.airport
"""

FLIGHT_COSTS_CTE = f"""{NEAREST_CTE},
route AS (SELECT origin, dest, avg(mktfare) AS avg_fare FROM fare_markets WHERE mktfare IS NOT NULL GROUP BY origin, dest),
oloc AS (SELECT airport, min({{'lat': alat, 'lon': alon}}) AS p FROM team_air WHERE airport IS NOT NULL GROUP BY airport),
dloc AS (SELECT airport, min({{'lat': alat, 'lon': alon}}) AS p FROM event_air WHERE airport IS NOT NULL GROUP BY airport),
costs AS (
  SELECT t.team_number_yearly AS team, e.event_code, t.airport AS origin, e.airport AS dest, r.avg_fare,
         o.p.lat AS o_lat, o.p.lon AS o_lon, d.p.lat AS d_lat, d.p.lon AS d_lon
  FROM team_air t CROSS JOIN event_air e
  JOIN oloc o ON o.airport = t.airport
  JOIN dloc d ON d.airport = e.airport
  LEFT JOIN route r ON r.origin = t.airport AND r.dest = e.airport
  WHERE t.airport IS NOT NULL AND e.airport IS NOT NULL
)"""

TEAM_EVENT_FLIGHT_COSTS_SQL = f"""
WITH {FLIGHT_COSTS_CTE}
SELECT team, event_code, origin, dest, avg_fare FROM costs
"""

FLIGHT_COST_LOOKUP_SQL = f"""
WITH {FLIGHT_COSTS_CTE}
SELECT origin, dest, avg_fare FROM costs
WHERE team = '{LOOKUP_TEAM}' AND event_code = '{LOOKUP_EVENT}' AND avg_fare IS NOT NULL
"""

CHEAPEST_EVENT_PER_TEAM_SQL = f"""
WITH {FLIGHT_COSTS_CTE},
ranked AS (
  SELECT team, event_code, avg_fare,
         row_number() OVER (PARTITION BY team ORDER BY avg_fare, event_code) AS rn,
         count(*) OVER (PARTITION BY team) AS options
  FROM costs WHERE avg_fare IS NOT NULL
)
SELECT team, event_code, avg_fare, options FROM ranked WHERE rn = 1
"""

FARE_DISTANCE_MODEL_SQL = """
WITH train AS (SELECT mktdistance AS x, mktfare AS y FROM fare_markets
               WHERE mktfare IS NOT NULL AND mktfare > 0 AND bulkfare = 0)
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS rows,
       regr_r2(y, x) AS r2
FROM train
"""

FLIGHT_COST_WITH_ESTIMATE_SQL = f"""
WITH {FLIGHT_COSTS_CTE},
model AS ({FARE_DISTANCE_MODEL_SQL})
SELECT team, event_code, origin, dest,
       coalesce(avg_fare, intercept + slope * CASE WHEN origin = dest THEN 0
                                                    ELSE {haversine_sql('o_lat', 'o_lon', 'd_lat', 'd_lon')} END) AS est_fare,
       avg_fare IS NULL AS estimated
FROM costs CROSS JOIN model
"""

EVENT_TRAVEL_BUDGET_SQL = (
    "WITH "
    + FLIGHT_COSTS_CTE
    + """,
elig AS (SELECT * FROM event_listings WHERE (countrycode = 'US' AND event_season = 2017 AND event_subtype_moniker = 'Regional') OR event_subtype_moniker = 'District Event'),
us AS (SELECT * FROM team_profiles WHERE countrycode = 'US'),
nearest AS (
  SELECT t.team_number_yearly, t.fk_program_seasons, e.event_code,
         row_number() OVER (PARTITION BY t.team_number_yearly, t.fk_program_seasons
                            ORDER BY sqrt((t.lat - e.lat) * (t.lat - e.lat) + (t.lon - e.lon) * (t.lon - e.lon)), e.event_code) AS rn
  FROM us t JOIN elig e ON t.lat IS NOT NULL AND t.lon IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL
),
pairs AS (SELECT DISTINCT team_number_yearly, event_code FROM nearest WHERE rn = 1),
priced AS (
  SELECT p.event_code, r.avg_fare
  FROM pairs p
  LEFT JOIN team_air t ON t.team_number_yearly = p.team_number_yearly
  LEFT JOIN event_air e ON e.event_code = p.event_code
  LEFT JOIN route r ON r.origin = t.airport AND r.dest = e.airport
)
SELECT event_code, count(*) AS teams, count(avg_fare) AS priced, sum(avg_fare) AS total_fare,
       sum(avg_fare) / count(avg_fare) AS avg_fare
FROM priced GROUP BY event_code
"""
)

TEAM_EVENT_DISTANCES_SQL = f"""
SELECT t.team_number_yearly, t.fk_program_seasons, e.id AS event_id, e.event_code,
       {haversine_sql('t.lat', 't.lon', 'e.lat', 'e.lon')} AS miles
FROM team_profiles t
JOIN event_listings e
  ON e.event_subtype_moniker IN ('Regional', 'District Event')
 AND t.lat IS NOT NULL AND t.lon IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL
"""

EVENT_AIRPORT_TABLE_SQL = f"""
SELECT e.event_code, a.airport, {haversine_sql('e.lat', 'e.lon', 'a.latitude', 'a.longitude')} AS geodistance
FROM event_listings e
CROSS JOIN airport_records a
WHERE e.event_subtype_moniker IN ('Regional', 'District Event')
  AND a.airport_is_closed IS FALSE AND a.airport_is_latest IS TRUE
"""

TEAM_AIRPORT_TABLE_SQL = f"""
SELECT t.team_number_yearly, a.airport, {haversine_sql('t.lat', 't.lon', 'a.latitude', 'a.longitude')} AS geodistance
FROM team_profiles t
CROSS JOIN airport_records a
WHERE a.airport_is_closed IS FALSE AND a.airport_is_latest IS TRUE
"""


def team_travel_burden(spark: SparkSession, root: str) -> DataFrame:
    """How far each team row is from its nearest eligible event and its
    nearest served airport."""
    return T.team_travel_burden(*_inputs(spark, root))


TEAM_TRAVEL_BURDEN_SQL = f"""
WITH {SERVED_CTE},
elig AS (SELECT * FROM event_listings
         WHERE (countrycode = 'US' AND event_season = 2017 AND event_subtype_moniker = 'Regional')
            OR event_subtype_moniker = 'District Event'),
ev AS (
  SELECT t.team_number_yearly, t.fk_program_seasons, e.event_code,
         sqrt((t.lat - e.lat) * (t.lat - e.lat) + (t.lon - e.lon) * (t.lon - e.lon)) AS d,
         row_number() OVER (PARTITION BY t.team_number_yearly, t.fk_program_seasons
                            ORDER BY sqrt((t.lat - e.lat) * (t.lat - e.lat) + (t.lon - e.lon) * (t.lon - e.lon)), e.event_code) AS rn
  FROM team_profiles t JOIN elig e
    ON t.lat IS NOT NULL AND t.lon IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL
),
air AS (
  SELECT r.team_number_yearly, r.fk_program_seasons, s.airport, {_MILES} AS m,
         row_number() OVER (PARTITION BY r.team_number_yearly, r.fk_program_seasons ORDER BY {_MILES}, s.airport) AS rn
  FROM team_profiles r JOIN served s
    ON r.lat IS NOT NULL AND r.lon IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT t.team_number_yearly, t.fk_program_seasons, ev.event_code, ev.d AS event_degrees,
       air.airport, air.m AS airport_miles
FROM team_profiles t
LEFT JOIN ev ON ev.team_number_yearly = t.team_number_yearly AND ev.fk_program_seasons = t.fk_program_seasons AND ev.rn = 1
LEFT JOIN air ON air.team_number_yearly = t.team_number_yearly AND air.fk_program_seasons = t.fk_program_seasons AND air.rn = 1
"""

_VISITS_CTE = f"""{PARSED_MATCHES_CTE},{SLOT_ROWS_CTE},
visits AS (SELECT DISTINCT year, event, team FROM slots WHERE team IS NOT NULL)"""

SEASON_TRAVEL_BILL_SQL = f"""
WITH {_VISITS_CTE},
{NEAREST_CTE.strip()},
route AS (SELECT origin, dest, avg(mktfare) AS avg_fare FROM fare_markets WHERE mktfare IS NOT NULL GROUP BY origin, dest),
stops AS (
  SELECT r.event_season AS season, lower(r.event_code) AS code, s.airport,
         row_number() OVER (PARTITION BY r.event_season, lower(r.event_code) ORDER BY {_MILES}, s.airport) AS rn
  FROM event_listings r JOIN served s
    ON r.lat IS NOT NULL AND r.lon IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT v.year, v.team, count(*) AS trips, count(avg_fare) AS priced, sum(avg_fare) AS total_fare
FROM visits v
LEFT JOIN team_air t ON 'frc' || t.team_number_yearly = v.team
LEFT JOIN stops e ON e.rn = 1 AND e.season = CAST(v.year AS INTEGER) AND e.code = lower(v.event)
LEFT JOIN route r ON r.origin = t.airport AND r.dest = e.airport
GROUP BY v.year, v.team
"""

NEAREST_EVENT_PREMISE_SQL = f"""
WITH {_VISITS_CTE},
places AS (SELECT event_season AS season, lower(event_code) AS code, lat, lon FROM event_listings
           WHERE event_subtype_moniker IN ('Regional', 'District Event') AND lat IS NOT NULL AND lon IS NOT NULL),
homes AS (SELECT profile_year AS season, 'frc' || team_number_yearly AS team, lat, lon FROM team_profiles
          WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT r.season, r.team, p.code, min(sqrt((r.lat - p.lat) * (r.lat - p.lat) + (r.lon - p.lon) * (r.lon - p.lon))) AS degrees,
         min({haversine_sql('r.lat', 'r.lon', 'p.lat', 'p.lon')}) AS miles
  FROM homes r JOIN places p ON p.season = r.season GROUP BY r.season, r.team, p.code
),
ranked AS (SELECT *, min(degrees) OVER (PARTITION BY season, team) AS nearest FROM pairs)
SELECT v.year, v.event, count(*) AS teams, count_if(degrees <= nearest) AS nearest_teams, avg(miles) AS mean_miles
FROM visits v JOIN ranked r ON r.season = CAST(v.year AS INTEGER) AND r.team = v.team AND r.code = lower(v.event)
GROUP BY v.year, v.event
"""

_APART = haversine_sql("x.latitude", "x.longitude", "y.latitude", "y.longitude")

NEARBY_AIRPORT_SAVINGS_SQL = f"""
WITH {SERVED_CTE},
pairs AS (
  SELECT x.airport, y.airport AS alternative, min({_APART}) AS miles
  FROM served x JOIN served y ON x.airport <> y.airport AND {_APART} <= 100 GROUP BY ALL
),
route AS (SELECT origin, dest, avg(mktfare) AS fare FROM fare_markets GROUP BY ALL HAVING count(mktfare) > 0)
SELECT p.airport, p.alternative, p.miles, count(b.fare) AS shared,
       avg(CASE WHEN b.fare IS NOT NULL THEN a.fare END) AS airport_fare, avg(b.fare) AS alternative_fare,
       count_if(coalesce(b.fare < a.fare, false)) AS cheaper
FROM pairs p
LEFT JOIN route a ON a.origin = p.airport AND a.dest <> p.airport AND a.dest <> p.alternative
LEFT JOIN route b ON b.origin = p.alternative AND b.dest = a.dest
GROUP BY p.airport, p.alternative, p.miles
"""
