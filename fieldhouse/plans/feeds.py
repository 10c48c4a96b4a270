"""Listing and feed jobs: saved search pages to season listings, the
per-year event feed, its geocoding and CSV exports.

Exports write a CSV folder (replacing it) and return the exported rows.
``*_SQL`` constants state the same results in SQL for the tests where SQL
can express them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import runtime
from fieldhouse.operators import feeds as FE
from fieldhouse.plans.travel import haversine_sql
from fieldhouse.sources.csv_files import export_csv
from fieldhouse.sources.tables import (
    EVENT_FEED,
    EVENT_LISTINGS,
    GEO_CANDIDATES,
    SEARCH_PAGES,
    TEAM_PROFILES,
    read_table,
)

# Season year of the event listing export unless another is given.
LISTING_YEAR = 2017


def search_hit_locations(spark: SparkSession, root: str) -> DataFrame:
    return FE.hit_locations(read_table(spark, root, SEARCH_PAGES))


def export_season_teams(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Season team listing from the saved team pages, exported as CSV."""
    listing = FE.season_team_listing(read_table(spark, root, SEARCH_PAGES))
    export_csv(listing, FE.TEAM_LISTING_FIELDS, out or runtime.scratch_path(spark, "season_teams_csv"))
    return listing


def export_season_events(
    spark: SparkSession, root: str, year: int | None = LISTING_YEAR, out: str | None = None
) -> DataFrame:
    """Season event listing of ``year`` from the saved event pages, exported
    as CSV.  A missing year is an error."""
    listing = FE.season_event_listing(read_table(spark, root, SEARCH_PAGES), year)
    export_csv(listing, FE.EVENT_LISTING_FIELDS, out or runtime.scratch_path(spark, "season_events_csv"))
    return listing


def flatten_event_feed(spark: SparkSession, root: str) -> DataFrame:
    return FE.flatten_event_feed(read_table(spark, root, EVENT_FEED))


def geocode_events(spark: SparkSession, root: str) -> DataFrame:
    return FE.geocode_events(
        read_table(spark, root, EVENT_FEED), read_table(spark, root, GEO_CANDIDATES)
    ).select("key", "address", "lat", "long")


def export_geocoded_event_feed(
    spark: SparkSession, root: str, year: int | None = None, out: str | None = None
) -> DataFrame:
    """The geocoded, flattened feed exported as CSV with dotted district
    headers."""
    feed = FE.geocoded_feed(read_table(spark, root, EVENT_FEED), read_table(spark, root, GEO_CANDIDATES), year)
    export_csv(
        feed,
        FE.GEOCODED_FEED_COLUMNS,
        out or runtime.scratch_path(spark, "event_feed_csv"),
        header_names=FE.FEED_HEADER,
    )
    return feed


def feed_listing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return FE.feed_listing_reconcile(
        read_table(spark, root, EVENT_FEED), read_table(spark, root, EVENT_LISTINGS)
    )


def event_location_repair(spark: SparkSession, root: str) -> DataFrame:
    """Listed events, those without coordinates placed by the geocoded feed."""
    return FE.repair_event_locations(*[read_table(spark, root, t) for t in (EVENT_LISTINGS, EVENT_FEED, GEO_CANDIDATES)])


def team_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the saved search pages would change in the stored team profiles."""
    return FE.team_listing_changes(read_table(spark, root, SEARCH_PAGES), read_table(spark, root, TEAM_PROFILES))


# ---------------------------------------------------------------------------
# The same results in SQL.

FLATTEN_EVENT_FEED_SQL = """
SELECT key, name, event_code, event_type, city, state_prov, country, start_date, end_date, year,
       district.display_name AS district_display_name, district.key AS district_key,
       district.year AS district_year, district.abbreviation AS district_abbreviation
FROM event_feed
"""

_GEOCODE_CTE = """
addr AS (
  SELECT *, coalesce(city, 'null') || ', ' || state_prov || ' ' || country AS address FROM event_feed
),
best AS (
  SELECT address, latitude, longitude,
         row_number() OVER (PARTITION BY address ORDER BY rank, latitude, longitude) AS rn
  FROM geo_candidates
)"""

GEOCODE_EVENTS_SQL = f"""
WITH {_GEOCODE_CTE}
SELECT a.key, a.address, b.latitude AS lat, b.longitude AS long
FROM addr a LEFT JOIN best b ON b.address = a.address AND b.rn = 1
"""

GEOCODED_FEED_SQL = f"""
WITH {_GEOCODE_CTE}
SELECT key, name, event_code, event_type, city, state_prov, country, start_date, end_date, year,
       district.display_name AS district_display_name, district.key AS district_key,
       district.year AS district_year, district.abbreviation AS district_abbreviation,
       b.latitude AS lat, b.longitude AS long
FROM addr a LEFT JOIN best b ON b.address = a.address AND b.rn = 1
"""

FEED_LISTING_RECONCILE_SQL = """
WITH f AS (SELECT lower(trim(event_code)) AS event_code, year, min(start_date) AS feed_start
           FROM event_feed GROUP BY ALL),
l AS (SELECT lower(trim(event_code)) AS event_code, event_season AS year, min(date_start) AS listing_start
      FROM event_listings GROUP BY ALL)
SELECT coalesce(f.event_code, l.event_code) AS event_code, coalesce(f.year, l.year) AS year,
       f.event_code IS NOT NULL AS in_feed, l.event_code IS NOT NULL AS in_listing,
       feed_start, listing_start,
       CASE WHEN f.event_code IS NOT NULL AND l.event_code IS NOT NULL THEN feed_start = listing_start END AS same_start
FROM f FULL OUTER JOIN l ON f.event_code = l.event_code AND f.year = l.year
"""

_OFF_MILES = haversine_sql("l.lat", "l.lon", "f.lat", "f.long")

EVENT_LOCATION_REPAIR_SQL = f"""
WITH {_GEOCODE_CTE},
f AS (
  SELECT a.year, lower(a.event_code) AS code, b.latitude AS lat, b.longitude AS long,
         row_number() OVER (PARTITION BY a.year, lower(a.event_code) ORDER BY a.key) AS rn
  FROM addr a JOIN best b ON b.address = a.address AND b.rn = 1
  WHERE a.city IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
)
SELECT l.id, l.event_code, l.event_season,
       CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lat ELSE f.lat END AS lat,
       CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN l.lon ELSE f.long END AS lon,
       CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN 'listing' WHEN f.code IS NOT NULL THEN 'feed' END AS source,
       {_OFF_MILES} AS off_miles
FROM event_listings l LEFT JOIN f ON f.rn = 1 AND f.year = l.event_season AND f.code = lower(l.event_code)
"""

_TEAM_FIELDS = sorted(set(FE.TEAM_LISTING_FIELDS) - set(FE.PROFILE_KEY))
_NUMBERS = {"profile_year": "INTEGER", "team_rookieyear": "INTEGER"}
_JSON_FIELDS = ", ".join(
    f"CAST(doc->>'$.location[0].{c}' AS DOUBLE) AS {c}" if c in ("lat", "lon")
    else f"CAST(doc->>'$.{'countryCode' if c == 'countrycode' else c}' AS {_NUMBERS.get(c, 'VARCHAR')}) AS {c}"
    for c in FE.TEAM_LISTING_FIELDS
)
_DIFFERING = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _TEAM_FIELDS)

TEAM_LISTING_CHANGES_SQL = f"""
WITH docs AS (
  SELECT fetched_at, page_id, unnest(json_extract(body, '$.hits.hits[*]._source')) AS doc,
         unnest(range(len(json_extract(body, '$.hits.hits[*]._source')))) AS position
  FROM search_pages WHERE index_name = 'teams'
),
fields AS (SELECT fetched_at, page_id, position, {_JSON_FIELDS} FROM docs),
n AS (
  SELECT * FROM fields
  WHERE team_type = 'FRC' AND fk_program_seasons IN ('247', '249', '251', '253') AND team_number_yearly IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_number_yearly, fk_program_seasons
                             ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
),
o AS (SELECT * FROM team_profiles WHERE team_type = 'FRC' AND fk_program_seasons IN ('247', '249', '251', '253')),
both_sides AS (
  SELECT coalesce(n.team_number_yearly, o.team_number_yearly) AS team_number_yearly,
         coalesce(n.fk_program_seasons, o.fk_program_seasons) AS fk_program_seasons,
         CASE WHEN o.team_type IS NULL THEN 'added' WHEN n.team_type IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN n.team_type IS NULL OR o.team_type IS NULL THEN [] ELSE
           list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS fields
  FROM n FULL JOIN o ON n.team_number_yearly = o.team_number_yearly AND n.fk_program_seasons = o.fk_program_seasons
)
SELECT * FROM both_sides WHERE change <> 'changed' OR len(fields) > 0
"""
