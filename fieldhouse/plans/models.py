"""Graph and model jobs over the match and fare tables: team connectivity,
airport hop distances, per-event offensive ratings and the match outcome
model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators import graph as G
from fieldhouse.plans.league import WITH_MATCH_SLOTS
from fieldhouse.operators import matches as M
from fieldhouse.operators import outcome as O
from fieldhouse.operators import ratings as R
from fieldhouse.sources.tables import FARE_MARKETS, MATCH_ROWS, read_table


def team_connectivity_components(spark: SparkSession, root: str) -> DataFrame:
    return M.team_components(read_table(spark, root, MATCH_ROWS))


def busiest_origin(fares: DataFrame) -> DataFrame:
    """The origin with most fare rows, ties by code, as a one-row frame."""
    return (
        fares.groupBy(F.col("origin").alias("node"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("node"))
        .limit(1)
        .select("node")
    )


def airport_hop_distance(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Fewest fare markets from ``source`` (default: the busiest origin) to
    every reachable airport; markets without a fare are not edges."""
    fares = read_table(spark, root, FARE_MARKETS)
    edges = fares.where(F.col("mktfare").isNotNull()).select("origin", "dest")
    start = busiest_origin(fares) if source is None else spark.range(1).select(F.lit(source).alias("node"))
    hops = G.hop_distances(edges, start)
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("hops"))


def team_offensive_rating(spark: SparkSession, root: str) -> DataFrame:
    return R.offensive_ratings(read_table(spark, root, MATCH_ROWS))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    return O.fit_outcome_model(read_table(spark, root, MATCH_ROWS))


def event_strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    """How strong each event's field was, by its teams' earlier seasons."""
    return O.event_strength(read_table(spark, root, MATCH_ROWS))


EVENT_STRENGTH_SQL = f"""{WITH_MATCH_SLOTS},
per_year AS (
  SELECT year, team, count(*) AS plays, sum(CAST(won AS INTEGER)) AS wins
  FROM slots WHERE team IS NOT NULL GROUP BY year, team
),
prior AS (
  SELECT team, year,
         coalesce(sum(plays) OVER (PARTITION BY team ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pp,
         coalesce(sum(wins) OVER (PARTITION BY team ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pw
  FROM per_year
),
present AS (SELECT DISTINCT year, event, team FROM slots WHERE team IS NOT NULL)
SELECT p.year, p.event, count(*) AS teams, avg((pw + 1.0) / (pp + 2.0)) AS avg_prior_win_rate,
       count_if(pp > 0) AS known_teams
FROM present p JOIN prior r ON r.team = p.team AND r.year = p.year
GROUP BY p.year, p.event
"""
