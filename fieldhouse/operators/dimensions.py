"""Team, event and airport dimensions, and the row filters the studies use.

All of these are narrow projections and filters: they add no shuffle, and
their predicates reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.schemas import AIRPORTS, column_names

REGIONAL = "Regional"
DISTRICT = "District Event"
# Event kinds a team can be sent to: regionals and district events.
COMPETITION_MONIKERS = (REGIONAL, DISTRICT)
# Program seasons of the team listing: 2015, 2016, 2017 and 2018.
LISTED_SEASONS = ("247", "249", "251", "253")


def point(lon: str = "lon", lat: str = "lat") -> Column:
    """A ``struct<lon, lat>`` point, NULL when either coordinate is NULL."""
    return F.when(
        F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat")),
    )


def team_dimension(raw_teams: DataFrame) -> DataFrame:
    """The team table: prefixed id, number, years, location, sponsors,
    nickname and country.  One row per profile row; values are not cleaned."""
    return raw_teams.select(
        F.concat_ws("", F.lit("frc"), F.col("team_number_yearly")).alias("teamid"),
        F.col("team_number_yearly").alias("number"),
        F.col("profile_year").alias("mostrecentyear"),
        F.col("team_rookieyear").alias("rookieyear"),
        point().alias("location"),
        F.col("program_name").alias("sponsors"),
        F.col("team_nickname").alias("nickname"),
        F.col("countrycode").alias("country"),
    )


def team_directory(raw_teams: DataFrame) -> DataFrame:
    """One current record per ``team_type`` and ``team_number_yearly``.

    Each value is the latest one known: that of the latest profile, by
    ``profile_year`` and then season, in which it is not NULL.  ``lat`` and
    ``lon`` come from one profile.  "Latest known" is a maximum over (year,
    season, value), which merges in any order, so the table is one aggregate
    that folds a team's profiles map-side.
    """

    def latest(value: Column, known: Column) -> Column:
        return F.max(F.when(known, F.struct("profile_year", "fk_program_seasons", value.alias("v"))))["v"]

    texts = {
        "nickname": "team_nickname",
        "city": "team_city",
        "postalcode": "team_postalcode",
        "country": "countrycode",
        "rookieyear": "team_rookieyear",
        "sponsors": "program_name",
    }
    place = latest(F.struct("lat", "lon"), F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        raw_teams.groupBy("team_type", "team_number_yearly")
        .agg(
            F.max("profile_year").alias("mostrecentyear"),
            F.min("profile_year").alias("first_year"),
            F.size(F.collect_set("fk_program_seasons")).cast("long").alias("seasons"),
            *[latest(F.col(c), F.col(c).isNotNull()).alias(name) for name, c in texts.items()],
            place.alias("place"),
        )
        .select("*", F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon"))
        .drop("place")
    )


def event_dimension(raw_events: DataFrame) -> DataFrame:
    """Every raw event column plus ``location``."""
    return raw_events.withColumn("location", point())


def competition_events(events: DataFrame) -> DataFrame:
    """Regionals and district events, in any country and season."""
    return events.where(F.col("event_subtype_moniker").isin(*COMPETITION_MONIKERS))


def eligible_events(
    events: DataFrame, country: str = "US", season: int = 2017, strict: bool = False
) -> DataFrame:
    """Events a team may be sent to in the venue study.

    That country's regionals of that season, plus district events.  Without
    ``strict``, district events of every country and season are eligible;
    with it, country and season restrict them too.
    """
    local = (F.col("countrycode") == country) & (F.col("event_season") == season)
    moniker = F.col("event_subtype_moniker")
    if strict:
        cond = local & moniker.isin(*COMPETITION_MONIKERS)
    else:
        cond = (local & (moniker == REGIONAL)) | (moniker == DISTRICT)
    return events.where(F.coalesce(cond, F.lit(False)))


def season_events(events: DataFrame, year: int | None, program: str = "FRC") -> DataFrame:
    """Events of ``program`` whose ``date_end`` falls from 20 January to
    20 August of ``year``, inclusive."""
    if year is None:
        raise ValueError("season_events needs a season year")
    return events.where(
        (F.col("event_type") == program)
        & F.col("date_end").between(F.make_date(F.lit(year), F.lit(1), F.lit(20)),
                                    F.make_date(F.lit(year), F.lit(8), F.lit(20)))
    )


def season_teams(
    teams: DataFrame, seasons: Sequence[str] = LISTED_SEASONS, program: str = "FRC"
) -> DataFrame:
    """Team profiles of ``program`` in the listed program seasons."""
    return teams.where(
        (F.col("team_type") == program) & F.col("fk_program_seasons").isin(*seasons)
    )


def active_airports(airports: DataFrame) -> DataFrame:
    """Open airports in their latest version; a NULL flag excludes the row."""
    cols = [c for c in column_names(AIRPORTS) if c != "x"]
    return airports.where(
        F.col("airport_is_closed").eqNullSafe(False) & F.col("airport_is_latest").eqNullSafe(True)
    ).select(*cols)


def served_airports(airports: DataFrame, fares: DataFrame) -> DataFrame:
    """Active airports whose code is the origin of at least one fare.

    A semi join against the distinct fare origins: the map-side partial
    aggregate shrinks the fare side to its few distinct codes before the
    shuffle, and each airport row is kept once.
    """
    origins = fares.select(F.col("origin").alias("_origin")).distinct()
    act = active_airports(airports)
    return act.join(origins, act["airport"] == origins["_origin"], "left_semi")


def event_week_calendar(events: DataFrame, week_offset: int = 8) -> DataFrame:
    """Events and summed capacity per season, competition week and subtype.

    The competition week is the ISO week of ``date_start`` minus
    ``week_offset`` and may be zero or negative.
    """
    return (
        events.withColumn("week", F.weekofyear("date_start") - F.lit(week_offset))
        .groupBy("event_season", "week", "event_subtype_moniker")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.col("capacity_total").cast("long")).alias("capacity"),
            F.count(F.when(F.col("capacity_total").isNull(), F.lit(1))).alias(
                "unknown_capacity"
            ),
        )
    )


def team_location_gaps(teams: DataFrame, events: DataFrame) -> DataFrame:
    """Rows without coordinates per kind, year and country code."""
    missing = F.col("lat").isNull() | F.col("lon").isNull()

    def gaps(df: DataFrame, kind: str, year: str) -> DataFrame:
        return (
            df.select(F.col(year).alias("year"), F.col("countrycode").alias("country"), missing.alias("m"))
            .groupBy("year", "country")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("m"), F.lit(1))).alias("missing"))
            .select(F.lit(kind).alias("kind"), "year", "country", "rows", "missing")
        )

    return gaps(teams, "team", "profile_year").unionByName(gaps(events, "event", "event_season"))
