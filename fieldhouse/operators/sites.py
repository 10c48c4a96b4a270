"""Where new venues would spare teams the most travel.

Each site is the known venue that most lowers the teams' total distance to
their nearest event, given the events and the sites chosen before it.  Only
venues closer to a team than its nearest event can ever help it.  Those pairs
are found once and stored; every choice is then one aggregate over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.geo import haversine_miles
from fieldhouse.operators.capacity import country_teams
from fieldhouse.operators.dimensions import eligible_events
from fieldhouse.operators.nearest import HAVERSINE, nearest_neighbours, pairs_closer

SITE_COLUMNS = "rank int, lat double, lon double, teams long, miles_saved double"


def _located(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def helpful_venues(teams: DataFrame, events: DataFrame, venues: DataFrame) -> DataFrame:
    """Every place of ``teams`` with the ``venues`` closer to it than its
    nearest event: ``lat, lon, teams`` at the place, ``reach`` in miles to the
    nearest event, and the venue's ``clat, clon, miles``."""
    stops = events.select(F.lit("").alias("key"), F.col("lat").alias("clat"), F.col("lon").alias("clon"))
    homes = (
        _located(teams)
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("teams"))
        .join(nearest_neighbours(teams, stops, HAVERSINE).select("lat", "lon", F.col("distance").alias("reach")), ["lat", "lon"])
    )
    return pairs_closer(homes, _located(venues).select(F.col("lat").alias("clat"), F.col("lon").alias("clon")).distinct())


def new_venue_sites(teams: DataFrame, events: DataFrame, k: int = 10, country: str = "US") -> DataFrame:
    """Up to ``k`` sites in the order of choice, with the team rows that each
    brings closer to an event and the miles it saves them in total.

    Candidates are the places of all listed events.  Equal savings, to a
    millionth of a mile, go to the smaller latitude and then longitude.  Choosing
    ends early when no venue saves anything.
    """
    spark = teams.sparkSession
    pairs = helpful_venues(country_teams(teams, country), eligible_events(events, country), events)
    path = runtime.scratch_path(spark, "helpful-venues")
    pairs.write.parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)

    chosen: list[tuple] = []
    while len(chosen) < k:
        # The distance left after the sites so far, as an expression of the row.
        to_sites: list[Column] = [haversine_miles("lat", "lon", F.lit(s[1]), F.lit(s[2])) for s in chosen]
        left = reduce(F.least, to_sites, F.col("reach"))
        best = (
            pairs.withColumn("saved", left - F.col("miles"))
            .where(F.col("saved") > 0)
            .groupBy("clat", "clon")
            .agg(F.sum("teams").alias("teams"), F.sum(F.col("saved") * F.col("teams")).alias("miles_saved"))
            .orderBy(F.round("miles_saved", 6).desc(), "clat", "clon")
            .first()
        )
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
    return spark.createDataFrame(chosen, SITE_COLUMNS)
