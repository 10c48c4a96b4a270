"""Fare survey jobs: route and airport statistics, data checks against the
airport and route tables, and the approximate summaries.

Each job takes a session and the table folder.  ``*_SQL`` constants state
the same results in SQL over the tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import runtime
from fieldhouse.operators import fares as FA
from fieldhouse.sources.snapshots import write_snapshot
from fieldhouse.sources.tables import AIRPORT_RECORDS, FARE_MARKETS, MARKET_ROUTES, read_table


def _fares(spark, root):
    return read_table(spark, root, FARE_MARKETS)


def route_avg_fare(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_avg_fare(_fares(spark, root))


def route_fare_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_fare_by_carrier(_fares(spark, root))


def route_weighted_fare(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_weighted_fare(_fares(spark, root))


def route_fare_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_fare_quarterly(_fares(spark, root))


def airport_departures(spark: SparkSession, root: str) -> DataFrame:
    return FA.airport_departures(_fares(spark, root))


def unknown_fare_airports(
    spark: SparkSession, root: str, out: str | None = None, fare_snapshot: str | None = None
) -> DataFrame:
    """Fare airport codes with no airport record, written as a validation
    report: to ``out``; else beside ``fare_snapshot`` (the stored fare
    table) as ``<fare_snapshot>_airport_check``; else to a fresh folder
    under the session's checkpoint root."""
    report = FA.unknown_fare_airports(_fares(spark, root), read_table(spark, root, AIRPORT_RECORDS))
    if out is None and fare_snapshot is not None:
        out = f"{fare_snapshot.rstrip('/')}_airport_check"
    return write_snapshot(report, out or runtime.scratch_path(spark, "fare_airport_check"))


def route_fare_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_fare_reconcile(_fares(spark, root), read_table(spark, root, MARKET_ROUTES))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    return FA.heavy_routes(_fares(spark, root))


def approx_route_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return FA.route_fare_quantiles(_fares(spark, root))


def route_fare_outliers(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Routes with fares at least ``factor`` times their median fare."""
    return FA.fare_outliers(_fares(spark, root), factor)


def approx_origin_fare_means(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return FA.origin_fare_means_sampled(_fares(spark, root), fraction)


# ---------------------------------------------------------------------------
# The same results in SQL over ``fare_markets``, ``airport_records`` and
# ``market_routes``.

ROUTE_AVG_FARE_SQL = """
SELECT origin, dest, avg(mktfare) AS avg_fare, count(mktfare) AS fares
FROM fare_markets GROUP BY origin, dest
"""

ROUTE_FARE_BY_CARRIER_SQL = """
SELECT origin, dest, tkcarrier, count(*) AS markets,
       CAST(sum(CAST(passengers AS BIGINT)) AS BIGINT) AS passengers, avg(mktfare) AS avg_fare
FROM fare_markets GROUP BY origin, dest, tkcarrier
"""

ROUTE_WEIGHTED_FARE_SQL = """
SELECT origin, dest, count(*) AS markets, CAST(sum(CAST(passengers AS BIGINT)) AS BIGINT) AS passengers,
       sum(mktfare * CAST(passengers AS BIGINT)) / sum(CAST(passengers AS BIGINT)) AS weighted_fare
FROM fare_markets
WHERE mktfare IS NOT NULL AND mktfare > 0 AND bulkfare = 0
GROUP BY origin, dest
"""

ROUTE_FARE_QUARTERLY_SQL = """
WITH q AS (
  SELECT origin, dest, year, quarter, count(*) AS markets, avg(mktfare) AS avg_fare
  FROM fare_markets GROUP BY origin, dest, year, quarter
)
SELECT *, avg_fare - lag(avg_fare) OVER (PARTITION BY origin, dest ORDER BY year, quarter) AS change
FROM q
"""

AIRPORT_DEPARTURES_SQL = """
SELECT origin, count(*) AS markets, CAST(sum(CAST(passengers AS BIGINT)) AS BIGINT) AS passengers,
       count(DISTINCT dest) AS destinations,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM fare_markets) AS share
FROM fare_markets GROUP BY origin
"""

UNKNOWN_FARE_AIRPORTS_SQL = """
SELECT origin AS code, 'origin' AS role, count(*) AS rows FROM fare_markets
WHERE origin NOT IN (SELECT airport FROM airport_records) GROUP BY origin
UNION ALL
SELECT dest, 'dest', count(*) FROM fare_markets
WHERE dest NOT IN (SELECT airport FROM airport_records) GROUP BY dest
"""

ROUTE_FARE_RECONCILE_SQL = """
WITH s AS (
  SELECT least(CAST(origincitymarketid AS BIGINT), CAST(destcitymarketid AS BIGINT)) AS market_low,
         greatest(CAST(origincitymarketid AS BIGINT), CAST(destcitymarketid AS BIGINT)) AS market_high,
         quarter, count(*) AS survey_rows, avg(mktfare) AS survey_fare
  FROM fare_markets WHERE mktfare IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT CAST(citymarketid_1 AS BIGINT) AS market_low, CAST(citymarketid_2 AS BIGINT) AS market_high,
         quarter, avg(CAST(fare AS DOUBLE)) AS table_fare
  FROM market_routes GROUP BY ALL
)
SELECT coalesce(s.market_low, t.market_low) AS market_low, coalesce(s.market_high, t.market_high) AS market_high,
       coalesce(s.quarter, t.quarter) AS quarter, s.survey_rows, s.survey_fare, t.table_fare,
       s.survey_fare - t.table_fare AS diff
FROM s FULL OUTER JOIN t
  ON s.market_low = t.market_low AND s.market_high = t.market_high AND s.quarter = t.quarter
"""

HEAVY_ROUTES_SQL = """
SELECT origin, dest, count(*) AS markets FROM fare_markets GROUP BY origin, dest
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fare_markets)
"""
