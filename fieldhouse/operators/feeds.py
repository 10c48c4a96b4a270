"""The season listings built from saved search pages, and the second
(per-year) event feed with its geocoding.

The saved inputs stand in for the remote services: search pages are the
responses of the paged search service, and geocoder answers are a table of
candidates per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.geo import haversine_miles
from fieldhouse.operators.dimensions import LISTED_SEASONS, season_events, season_teams
from fieldhouse.schemas import RAW_EVENTS, RAW_TEAMS, column_names
from fieldhouse.sources.search import (
    EVENT_DOC,
    KEY_DOC,
    TEAM_DOC,
    first_location,
    listing_fields,
    search_hits,
    sorted_listing,
)

FEED_COLUMNS = (
    "key",
    "name",
    "event_code",
    "event_type",
    "city",
    "state_prov",
    "country",
    "start_date",
    "end_date",
    "year",
)
DISTRICT_FIELDS = ("display_name", "key", "year", "abbreviation")
FLAT_FEED_COLUMNS = FEED_COLUMNS + tuple(f"district_{f}" for f in DISTRICT_FIELDS)
GEOCODED_FEED_COLUMNS = FLAT_FEED_COLUMNS + ("lat", "long")
# Header names of the exported feed: the district fields keep their dots.
FEED_HEADER = {f"district_{f}": f"district.{f}" for f in DISTRICT_FIELDS}


def hit_locations(pages: DataFrame) -> DataFrame:
    """One row per saved hit: page, index, hit id, the team number or event
    code, and the first location's coordinates."""
    hits = search_hits(pages, KEY_DOC)
    lat, lon = first_location()
    return hits.select(
        "page_id",
        "index_name",
        "hit_id",
        F.when(F.col("index_name") == "teams", F.col("doc.team_number_yearly"))
        .otherwise(F.col("doc.event_code"))
        .alias("doc_key"),
        lat,
        lon,
    )


def season_team_listing(
    pages: DataFrame, seasons=LISTED_SEASONS, program: str = "FRC"
) -> DataFrame:
    """The team listing from saved ``teams`` pages: filtered to ``program``
    and ``seasons``, 17 fields, sorted by team number as text."""
    docs = listing_fields(search_hits(pages, TEAM_DOC, "teams"), RAW_TEAMS)
    return sorted_listing(season_teams(docs, seasons, program), "team_number_yearly")


def season_event_listing(pages: DataFrame, year: int | None, program: str = "FRC") -> DataFrame:
    """The event listing of one season from saved ``events`` pages: 38
    fields, sorted by event name as text."""
    if year is None:
        raise ValueError("the event listing needs a season year")
    docs = listing_fields(search_hits(pages, EVENT_DOC, "events"), RAW_EVENTS)
    return sorted_listing(season_events(docs, year, program), "event_name")


TEAM_LISTING_FIELDS = tuple(column_names(RAW_TEAMS))
EVENT_LISTING_FIELDS = tuple(column_names(RAW_EVENTS))


def flatten_event_feed(feed: DataFrame) -> DataFrame:
    """The ten top-level feed fields plus the four district fields (NULL
    when the event has no district)."""
    return feed.select(
        *FEED_COLUMNS, *[F.col(f"district.{f}").alias(f"district_{f}") for f in DISTRICT_FIELDS]
    )


def feed_address(feed: DataFrame) -> DataFrame:
    """Add the geocoder address ``city, state_prov country``; a missing
    city is spelled ``null``, as the address template renders it."""
    return feed.withColumn(
        "address",
        F.concat(
            F.coalesce(F.col("city"), F.lit("null")),
            F.lit(", "),
            F.col("state_prov"),
            F.lit(" "),
            F.col("country"),
        ),
    )


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """One candidate per address: lowest rank, then lowest latitude, then
    longitude.  A map-side-combined arg-min per address."""
    return gazetteer.groupBy("address").agg(
        F.min(F.struct("rank", "latitude", "longitude")).alias("b")
    ).select("address", F.col("b.latitude").alias("lat"), F.col("b.longitude").alias("long"))


def geocode_events(feed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every feed row with its address and the best candidate's
    coordinates; NULL coordinates when the address has no candidate."""
    return feed_address(feed).join(best_candidates(gazetteer), "address", "left")


def geocoded_feed(feed: DataFrame, gazetteer: DataFrame, year: int | None = None) -> DataFrame:
    """The flattened feed with coordinates, optionally for one year."""
    if year is not None:
        feed = feed.where(F.col("year") == year)
    with_addr = feed_address(flatten_event_feed(feed))
    return with_addr.join(best_candidates(gazetteer), "address", "left").select(*GEOCODED_FEED_COLUMNS)


def feed_listing_reconcile(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed events against listed events by normalised code and year.

    Codes are lower-cased and trimmed; the feed's ``year`` meets the
    listing's ``event_season``.  Each side keeps its earliest start date per
    key; a full outer join then flags keys found on one side only and start
    dates that disagree.
    """
    def code(c: str):
        return F.lower(F.trim(F.col(c)))

    f = feed.groupBy(code("event_code").alias("event_code"), F.col("year")).agg(
        F.min("start_date").alias("feed_start")
    )
    l = listings.groupBy(code("event_code").alias("event_code"), F.col("event_season").alias("year")).agg(
        F.min("date_start").alias("listing_start")
    )
    j = f.withColumn("_f", F.lit(True)).join(l.withColumn("_l", F.lit(True)), ["event_code", "year"], "full")
    return j.select(
        "event_code",
        "year",
        F.coalesce("_f", F.lit(False)).alias("in_feed"),
        F.coalesce("_l", F.lit(False)).alias("in_listing"),
        "feed_start",
        "listing_start",
        F.when(F.col("_f") & F.col("_l"), F.col("feed_start") == F.col("listing_start")).alias("same_start"),
    )


def repair_event_locations(listings: DataFrame, feed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listed events with coordinates, taken from the geocoded feed where the
    listing has none, and the miles between the two where both exist.

    Feed events belong to a listing of the same year and code, ignoring case.
    Those without a city have no usable address; of several located ones the
    smallest ``key`` counts.  A point is never put together from two sources.
    """
    found = geocode_events(feed.where(F.col("city").isNotNull()), gazetteer)
    places = (
        found.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
        .groupBy(F.col("year").alias("event_season"), F.lower("event_code").alias("_code"))
        .agg(F.min(F.struct("key", "lat", "long")).alias("feed"))
    )
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    located = F.col("feed").isNotNull()
    return (
        listings.select("id", "event_code", "event_season", "lat", "lon", F.lower("event_code").alias("_code"))
        .join(places, ["event_season", "_code"], "left")
        .select(
            "id",
            "event_code",
            "event_season",
            F.when(own, F.col("lat")).otherwise(F.col("feed.lat")).alias("lat"),
            F.when(own, F.col("lon")).otherwise(F.col("feed.long")).alias("lon"),
            F.when(own, F.lit("listing")).when(located, F.lit("feed")).alias("source"),
            F.when(own & located, haversine_miles("lat", "lon", "feed.lat", "feed.long")).alias("off_miles"),
        )
    )


PROFILE_KEY = ("team_number_yearly", "fk_program_seasons")


def team_listing_changes(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """The profiles that a reload from saved pages would add, remove or change.

    Both sides are the season team listing, matched by team number and
    season; rows without a number have no match and are left out.  Of repeated
    hits the one fetched last counts, then the greatest page and the last on
    it.  Old and new rows meet in one aggregate that keeps a row per side and
    key, so the comparison takes a single shuffle.
    """
    fields = sorted(set(column_names(RAW_TEAMS)) - set(PROFILE_KEY))
    # The fetch time travels inside the page id, which every hit carries.
    dated = pages.withColumn("page_id", F.struct("fetched_at", "page_id"))
    hits = listing_fields(search_hits(dated, TEAM_DOC, "teams"), RAW_TEAMS, keep=("page_id", "position"))
    new = season_teams(hits, LISTED_SEASONS).select(
        *PROFILE_KEY,
        F.struct("page_id.fetched_at", "page_id.page_id", "position", *fields).alias("new"),
    )
    old = season_teams(teams, LISTED_SEASONS).select(*PROFILE_KEY, F.struct(*fields).alias("old"))
    sides = (
        new.unionByName(old, allowMissingColumns=True)
        .where(F.col("team_number_yearly").isNotNull())
        .groupBy(*PROFILE_KEY)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in fields])
    )
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    return (
        sides.select(
            *PROFILE_KEY,
            F.when(both, F.lit("changed")).when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
            F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("fields"),
        )
        .where((F.col("change") != "changed") | (F.size("fields") > 0))
    )
