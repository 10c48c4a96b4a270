"""The league and travel tables as stored Parquet files.

A table folder holds one ``<name>.parquet`` per table.  Reading through
``read_table`` keeps filters and column pruning pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_ROWS = "match_rows"
TEAM_PROFILES = "team_profiles"
EVENT_LISTINGS = "event_listings"
EVENT_FEED = "event_feed"
GEO_CANDIDATES = "geo_candidates"
SEARCH_PAGES = "search_pages"
AIRPORT_RECORDS = "airport_records"
MARKET_ROUTES = "market_routes"
FARE_MARKETS = "fare_markets"

ALL_TABLES = (
    MATCH_ROWS,
    TEAM_PROFILES,
    EVENT_LISTINGS,
    EVENT_FEED,
    GEO_CANDIDATES,
    SEARCH_PAGES,
    AIRPORT_RECORDS,
    MARKET_ROUTES,
    FARE_MARKETS,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(root, name))
