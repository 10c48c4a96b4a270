"""Team and event dimension jobs and the venue capacity study.

Each job takes a session and the table folder.  ``*_SQL`` constants state
the same results in SQL over the tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.operators import capacity as C
from fieldhouse.operators import dimensions as D
from fieldhouse.operators import sites
from fieldhouse.schemas import RAW_EVENTS, RAW_TEAMS, column_names
from fieldhouse.sources.tables import EVENT_LISTINGS, TEAM_PROFILES, read_table

# The season the venue study and the season listings cover by default.
STUDY_SEASON = 2017


def _teams(spark, root):
    return read_table(spark, root, TEAM_PROFILES)


def _events(spark, root):
    return read_table(spark, root, EVENT_LISTINGS)


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.team_dimension(_teams(spark, root))


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    """One current record per team, gaps filled from its earlier profiles."""
    return D.team_directory(_teams(spark, root))


def event_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.event_dimension(_events(spark, root))


def competition_events(spark: SparkSession, root: str) -> DataFrame:
    return D.competition_events(_events(spark, root))


def eligible_events(
    spark: SparkSession, root: str, country: str = "US", season: int = STUDY_SEASON, strict: bool = False
) -> DataFrame:
    return D.eligible_events(_events(spark, root), country, season, strict)


def season_events(
    spark: SparkSession, root: str, year: int | None = STUDY_SEASON, program: str = "FRC"
) -> DataFrame:
    return D.season_events(_events(spark, root), year, program)


def season_teams(
    spark: SparkSession, root: str, seasons: Sequence[str] = D.LISTED_SEASONS, program: str = "FRC"
) -> DataFrame:
    return D.season_teams(_teams(spark, root), seasons, program)


def event_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    return D.event_week_calendar(_events(spark, root))


def team_location_gaps(spark: SparkSession, root: str) -> DataFrame:
    return D.team_location_gaps(_teams(spark, root), _events(spark, root))


def nearest_event_per_team(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return C.nearest_event_per_team(
        _teams(spark, root), _events(spark, root), strict=strict
    ).select("teamid", "fk_program_seasons", "event_code")


def teams_per_event(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return C.teams_per_event(_teams(spark, root), _events(spark, root), strict=strict)


def event_demand(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return C.event_demand(_teams(spark, root), _events(spark, root), strict=strict).select(
        "id", "event_code", "team_count"
    )


def venue_capacity(
    spark: SparkSession, root: str, strict: bool = False, week_offset: int = 8
) -> DataFrame:
    return C.venue_capacity(
        _teams(spark, root), _events(spark, root), strict=strict, week_offset=week_offset
    )


def venue_capacity_report(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` busiest venue-and-date groups if every US team attends its
    nearest eligible event."""
    return C.top_venues(C.venue_capacity(_teams(spark, root), _events(spark, root)), k)


def new_venue_sites(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The known venues that would bring teams closest to an event if added."""
    return sites.new_venue_sites(_teams(spark, root), _events(spark, root), k)


# ---------------------------------------------------------------------------
# The same results in SQL over ``team_profiles`` and ``event_listings``.

_EVENT_COLS = ", ".join(column_names(RAW_EVENTS))
_TEAM_COLS = ", ".join(column_names(RAW_TEAMS))

TEAM_DIMENSION_SQL = """
SELECT 'frc' || coalesce(team_number_yearly, '') AS teamid, team_number_yearly AS number,
       profile_year AS mostrecentyear, team_rookieyear AS rookieyear,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END AS location,
       program_name AS sponsors, team_nickname AS nickname, countrycode AS country
FROM team_profiles
"""

EVENT_DIMENSION_SQL = f"""
SELECT {_EVENT_COLS},
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {{'lon': lon, 'lat': lat}} END AS location
FROM event_listings
"""

COMPETITION_EVENTS_SQL = f"""
SELECT {_EVENT_COLS} FROM event_listings
WHERE event_subtype_moniker IN ('Regional', 'District Event')
"""

ELIGIBLE_WHERE = """
(countrycode = 'US' AND event_season = 2017 AND event_subtype_moniker = 'Regional')
OR event_subtype_moniker = 'District Event'"""

ELIGIBLE_EVENTS_SQL = f"""
SELECT {_EVENT_COLS} FROM event_listings WHERE {ELIGIBLE_WHERE}
"""

SEASON_EVENTS_SQL = f"""
SELECT {_EVENT_COLS} FROM event_listings
WHERE event_type = 'FRC' AND date_end BETWEEN DATE '2017-01-20' AND DATE '2017-08-20'
"""

SEASON_TEAMS_SQL = f"""
SELECT {_TEAM_COLS} FROM team_profiles
WHERE team_type = 'FRC' AND fk_program_seasons IN ('247', '249', '251', '253')
"""

EVENT_WEEK_CALENDAR_SQL = """
SELECT event_season, CAST(weekofyear(date_start) - 8 AS INTEGER) AS week, event_subtype_moniker,
       count(*) AS events, CAST(sum(capacity_total) AS BIGINT) AS capacity,
       count_if(capacity_total IS NULL) AS unknown_capacity
FROM event_listings GROUP BY ALL
"""

TEAM_LOCATION_GAPS_SQL = """
SELECT 'team' AS kind, profile_year AS year, countrycode AS country, count(*) AS rows,
       count_if(lat IS NULL OR lon IS NULL) AS missing
FROM team_profiles GROUP BY profile_year, countrycode
UNION ALL
SELECT 'event', event_season, countrycode, count(*), count_if(lat IS NULL OR lon IS NULL)
FROM event_listings GROUP BY event_season, countrycode
"""

NEAREST_EVENT_CTE = f"""
elig AS (SELECT * FROM event_listings WHERE {ELIGIBLE_WHERE}),
us AS (SELECT * FROM team_profiles WHERE countrycode = 'US'),
ranked AS (
  SELECT t.team_number_yearly, t.fk_program_seasons, e.event_code,
         row_number() OVER (
           PARTITION BY t.team_number_yearly, t.fk_program_seasons
           ORDER BY sqrt((t.lat - e.lat) * (t.lat - e.lat) + (t.lon - e.lon) * (t.lon - e.lon)), e.event_code
         ) AS rn
  FROM us t JOIN elig e
    ON t.lat IS NOT NULL AND t.lon IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL
),
assigned AS (
  SELECT u.team_number_yearly, u.fk_program_seasons, r.event_code
  FROM us u LEFT JOIN ranked r
    ON r.team_number_yearly = u.team_number_yearly AND r.fk_program_seasons = u.fk_program_seasons
   AND r.rn = 1
)"""

NEAREST_EVENT_PER_TEAM_SQL = f"""
WITH {NEAREST_EVENT_CTE}
SELECT 'frc' || team_number_yearly AS teamid, fk_program_seasons, event_code FROM assigned
"""

TEAMS_PER_EVENT_SQL = f"""
WITH {NEAREST_EVENT_CTE}
SELECT event_code, count(*) AS team_count FROM assigned GROUP BY event_code
"""

EVENT_DEMAND_SQL = f"""
WITH {NEAREST_EVENT_CTE},
counts AS (SELECT event_code, count(*) AS team_count FROM assigned WHERE event_code IS NOT NULL GROUP BY event_code)
SELECT e.id, e.event_code, c.team_count FROM elig e LEFT JOIN counts c ON c.event_code = e.event_code
"""

_VENUES = f"""
WITH {NEAREST_EVENT_CTE},
counts AS (SELECT event_code, count(*) AS team_count FROM assigned WHERE event_code IS NOT NULL GROUP BY event_code),
demand AS (
  SELECT e.*, coalesce(c.team_count, 0) AS demand,
         CASE WHEN e.lon IS NOT NULL AND e.lat IS NOT NULL THEN {{'lon': e.lon, 'lat': e.lat}} END AS location
  FROM elig e LEFT JOIN counts c ON c.event_code = e.event_code
),
venues AS (
  SELECT list_sort(list({{'code': event_code, 'name': event_name}})) AS ev,
         CAST(weekofyear(date_start) - 8 AS INTEGER) AS week,
         CAST(sum(capacity_total) AS BIGINT) AS capacity,
         CAST(sum(demand) AS BIGINT) AS nearby_teams
  FROM demand GROUP BY location, date_start
)
SELECT list_transform(ev, lambda x: x.name) AS name, list_transform(ev, lambda x: x.code) AS code,
       week, capacity, nearby_teams, capacity < nearby_teams AS "full"
FROM venues"""

VENUE_CAPACITY_SQL = _VENUES

VENUE_CAPACITY_REPORT_SQL = f"""{_VENUES}
ORDER BY nearby_teams DESC, code, week, name, capacity NULLS FIRST LIMIT 50
"""


def capacity_balanced_assignment(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """US teams sent to their nearest venue, then moved off over-capacity
    venues to the nearest venues with room until no venue is over."""
    return C.balanced_assignment(_teams(spark, root), _events(spark, root), strict=strict).drop(
        "first_venue", "first_distance"
    )


def venue_overflow_report(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """For each venue the balanced assignment had to empty partly: how many
    teams stayed, moved or found no place, and how much farther the moved
    teams travel."""
    return C.venue_overflow(
        C.balanced_assignment(_teams(spark, root), _events(spark, root), strict=strict)
    )


def _latest_known(column: str, known: str | None = None) -> str:
    return (
        f"first({column} ORDER BY profile_year DESC, fk_program_seasons DESC, {column} DESC) "
        f"FILTER (WHERE {known or column + ' IS NOT NULL'})"
    )


TEAM_DIRECTORY_SQL = f"""
SELECT team_type, team_number_yearly, max(profile_year) AS mostrecentyear, min(profile_year) AS first_year,
       count(DISTINCT fk_program_seasons) AS seasons,
       {_latest_known('team_nickname')} AS nickname, {_latest_known('team_city')} AS city,
       {_latest_known('team_postalcode')} AS postalcode, {_latest_known('countrycode')} AS country,
       {_latest_known('team_rookieyear')} AS rookieyear, {_latest_known('program_name')} AS sponsors,
       {_latest_known('lat', 'lat IS NOT NULL AND lon IS NOT NULL')} AS lat,
       {_latest_known('lon', 'lat IS NOT NULL AND lon IS NOT NULL')} AS lon
FROM team_profiles GROUP BY team_type, team_number_yearly
"""
