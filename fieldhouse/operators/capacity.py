"""The venue capacity study.

If every team of a country attends its nearest eligible event (planar
distance in degrees, ties by event code), how many teams does each event,
and each venue-and-date group of events, receive, and which venues are
over capacity?
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.operators.dimensions import eligible_events, point
from fieldhouse.operators.nearest import PLANAR, nearest_neighbours

# Most venues with room that are handed to every task as a list.
_LISTED_VENUES = 16_384


def nearest_event(
    teams: DataFrame, events: DataFrame, metric: str = PLANAR
) -> DataFrame:
    """Add ``event_code``, the code of the nearest located event, to every
    team row.  A row without coordinates gets NULL; no row is dropped or
    repeated."""
    cands = events.select(
        F.col("event_code").alias("key"), F.col("lat").alias("clat"), F.col("lon").alias("clon")
    )
    best = nearest_neighbours(teams, cands, metric).select(
        "lat", "lon", F.col("key").alias("event_code")
    )
    return _join_places(teams, best)


def _join_places(teams: DataFrame, found: DataFrame) -> DataFrame:
    """Add what was found for each place (``lat``, ``lon``) to its teams.
    Rows without coordinates never match.  They stay out of the join, where
    they would all meet in one task."""
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return teams.where(located).join(found, ["lat", "lon"], "left").unionByName(teams.where(~located), allowMissingColumns=True)


def country_teams(teams: DataFrame, country: str = "US") -> DataFrame:
    return teams.where(F.col("countrycode") == country)


def nearest_event_per_team(
    teams: DataFrame,
    events: DataFrame,
    country: str = "US",
    season: int = 2017,
    strict: bool = False,
) -> DataFrame:
    """Each team row of ``country`` with its nearest eligible event code."""
    assigned = nearest_event(country_teams(teams, country), eligible_events(events, country, season, strict))
    return assigned.select(
        F.concat_ws("", F.lit("frc"), F.col("team_number_yearly")).alias("teamid"),
        "fk_program_seasons",
        "event_code",
        "team_number_yearly",
    )


def teams_per_event(
    teams: DataFrame,
    events: DataFrame,
    country: str = "US",
    season: int = 2017,
    strict: bool = False,
) -> DataFrame:
    """Team rows per nearest event code; unassigned rows form a NULL code."""
    return (
        nearest_event_per_team(teams, events, country, season, strict)
        .groupBy("event_code")
        .agg(F.count(F.lit(1)).alias("team_count"))
    )


def event_demand(
    teams: DataFrame,
    events: DataFrame,
    country: str = "US",
    season: int = 2017,
    strict: bool = False,
) -> DataFrame:
    """Every eligible event row with the team count of its code (NULL when
    no team chose it).  A code on several rows gives each the full count."""
    counts = teams_per_event(teams, events, country, season, strict).where(
        F.col("event_code").isNotNull()
    )
    return eligible_events(events, country, season, strict).join(counts, "event_code", "left")


def venue_capacity(
    teams: DataFrame,
    events: DataFrame,
    country: str = "US",
    season: int = 2017,
    strict: bool = False,
    week_offset: int = 8,
) -> DataFrame:
    """Eligible events pooled by venue point and start date.

    Per group: event names and codes (sorted by code, then name, and kept
    aligned), the competition week, summed capacity, summed demand and
    ``full`` = capacity below demand (NULL when capacity is unknown).
    """
    demand = event_demand(teams, events, country, season, strict)
    grouped = (
        demand.withColumn("location", point())
        .groupBy("location", "date_start")
        .agg(
            F.array_sort(F.collect_list(F.struct("event_code", "event_name"))).alias("ev"),
            F.sum(F.col("capacity_total").cast("long")).alias("capacity"),
            F.sum(F.coalesce(F.col("team_count"), F.lit(0))).alias("nearby_teams"),
        )
    )
    return grouped.select(
        F.transform("ev", lambda e: e["event_name"]).alias("name"),
        F.transform("ev", lambda e: e["event_code"]).alias("code"),
        (F.weekofyear("date_start") - F.lit(week_offset)).alias("week"),
        "capacity",
        "nearby_teams",
        (F.col("capacity") < F.col("nearby_teams")).alias("full"),
    )


def top_venues(venues: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` groups with most nearby teams, then by codes and week.

    Names and capacity break any remaining tie, so the cut is deterministic.
    """
    return venues.orderBy(
        F.desc("nearby_teams"), F.asc("code"), F.asc("week"), F.asc("name"), F.asc_nulls_first("capacity")
    ).limit(k)


def _venues(events: DataFrame) -> DataFrame:
    """Located eligible event rows pooled into venue-and-date groups, each
    named by its smallest code, start date and place, with summed capacity."""
    return (
        events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon", "date_start")
        .agg(
            F.min("event_code").alias("code"),
            F.sum(F.col("capacity_total").cast("long")).alias("cap"),
        )
        .select(
            F.concat_ws("|", "code", *(F.col(c).cast("string") for c in ("date_start", "lat", "lon"))).alias("venue"),
            "code",
            F.col("lat").alias("vlat"),
            F.col("lon").alias("vlon"),
            "cap",
        )
    )


def _nearest_listed(venues: list[Row]):
    """A function of ``lat, lon`` that gives the nearest of ``venues``, ties by
    name, with its distance in degrees and its capacity; NULL without a place."""
    venues = sorted(venues, key=lambda v: v.venue)
    vlat, vlon = (np.array([v[c] for v in venues], dtype=float) for c in ("vlat", "vlon"))
    names = np.array([v.venue for v in venues] + [None], dtype=object)
    caps = np.array([v.cap for v in venues] + [None], dtype=object)
    block = max(1, 1_000_000 // max(len(venues), 1))

    @F.pandas_udf("dist double, venue string, cap long")
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        best, dist = np.full(len(lat), -1), np.full(len(lat), np.nan)
        asking = np.flatnonzero(lat.notna() & lon.notna()) if venues else np.empty(0, int)
        for i in range(0, len(asking), block):
            rows = asking[i : i + block]
            dlat = lat.to_numpy(float)[rows, None] - vlat
            dlon = lon.to_numpy(float)[rows, None] - vlon
            apart = np.sqrt(dlat * dlat + dlon * dlon)
            best[rows] = apart.argmin(axis=1)
            dist[rows] = apart.min(axis=1)
        return pd.DataFrame({"dist": dist, "venue": names[best], "cap": pd.array(caps[best], dtype="Int64")})

    return nearest


def balanced_assignment(
    teams: DataFrame,
    events: DataFrame,
    country: str = "US",
    season: int = 2017,
    strict: bool = False,
) -> DataFrame:
    """Send each team to its nearest venue, then move teams off venues that
    are over capacity until none is.

    Each round, every over-capacity venue keeps the teams nearest to it
    (ties by team) up to its capacity and turns the rest away; each of these
    then asks the nearest venue that still has room.  A venue may be asked by
    more teams than it has room for; the next round settles that by distance
    again, so a nearer team can displace a farther one.  A venue that turned
    a team away is full and stays full, so no team ever asks it again and
    there are at most as many rounds as venues.  A team that finds no venue
    with room is left unplaced (NULL).  Venues of unknown capacity keep their
    teams and take no one else.

    A round is one pass over the stored teams.  Only the first teams of each
    venue are ranked, up to the largest capacity.  Spark trims them to that
    number per partition before the shuffle, so a popular venue never gathers
    all of its teams in one task.  Where a venue's last place falls says both
    which teams it turns away and whether it has room.  Up to
    ``_LISTED_VENUES`` with room are handed to every task, where the teams turned
    away look through them without a shuffle; more are searched by
    ``nearest_neighbours``.  Teams are stored as a table every round, which keeps
    planning short however many rounds there are.
    """
    us = country_teams(teams, country).select(
        F.concat_ws("", F.lit("frc"), F.col("team_number_yearly")).alias("teamid"), "fk_program_seasons", "lat", "lon"
    )
    venues = runtime.stored(_venues(eligible_events(events, country, season, strict)), "venues")

    def dealt(rows: DataFrame) -> DataFrame:
        """The rows are few bytes but much work, so all cores get their share."""
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "row")

    def sent(rows: DataFrame, among: DataFrame, name: str) -> DataFrame:
        """Stored rows whose ``at`` is the nearest venue ``among`` those given where ``turned`` holds."""
        listed = among.select("venue", "vlat", "vlon", "cap").limit(_LISTED_VENUES + 1).collect()
        if len(listed) <= _LISTED_VENUES:
            place = [F.when(F.col("turned"), F.col(c)) for c in ("lat", "lon")]
            asked = rows.withColumn("ask", _nearest_listed(listed)(*place))
        else:
            rows = runtime.stored(rows, "judged")
            cands = among.select(F.col("venue").alias("key"), F.col("vlat").alias("clat"), F.col("vlon").alias("clon"))
            found = nearest_neighbours(rows.where("turned"), cands, PLANAR).withColumnRenamed("key", "venue")
            found = found.join(venues.select("venue", "cap"), "venue")
            found = found.select("lat", "lon", F.struct(F.col("distance").alias("dist"), "venue", "cap").alias("ask"))
            asked = dealt(_join_places(rows.where("turned"), found).unionByName(rows.where("NOT turned"), allowMissingColumns=True))
        at = F.when(~F.col("turned"), F.col("at")).when(F.col("ask.venue").isNotNull(), F.col("ask"))
        return runtime.stored(asked.withColumn("at", at).drop("turned", "ask"), name)

    # Rows are numbered in the order in which equally near teams are kept.  A
    # team may be listed twice; once stored, the numbers stay.
    numbered = runtime.stored(
        us.orderBy("teamid", "fk_program_seasons", "lat", "lon").withColumn("row", F.monotonically_increasing_id()), "teams"
    )
    nowhere = F.lit(None).cast("struct<dist: double, venue: string, cap: bigint>")
    base = sent(dealt(numbered).withColumns({"at": nowhere, "turned": F.lit(True)}), venues, "first-venues")
    most = venues.agg(F.max("cap")).first()[0] or 0
    w = Window.partitionBy("at.venue").orderBy("at.dist", "row")
    assign = base.select("row", "lat", "lon", "at")
    while True:
        # A full venue has a team in its last place, an overfull one also a team after it.
        last = runtime.stored(
            assign.where(F.col("at.cap").isNotNull())
            .select("row", "at", F.row_number().over(w).alias("rn"))
            .where(F.col("rn") <= int(most) + 1)
            .select("at.*", "row", (F.col("rn") - F.col("at.cap")).alias("past"))
            .where(F.col("past").isin(0, 1)),
            "last-places",
        )
        over = last.where("past = 1").select(F.col("venue").alias("over"), F.struct("dist", "row").alias("cut"))
        if over.isEmpty():
            break
        judged = assign.join(F.broadcast(over), F.col("at.venue") == F.col("over"), "left").select(
            *assign.columns, F.coalesce(F.struct("at.dist", "row") >= F.col("cut"), F.lit(False)).alias("turned")
        )
        room = venues.where(F.col("cap") > 0).join(last.select("venue"), "venue", "left_anti")
        assign = sent(judged, room, "assigned")
    named = venues.select("venue", "code")
    return (
        base.select("row", "teamid", "fk_program_seasons", F.col("at.venue").alias("first_venue"), F.col("at.dist").alias("first_distance"))
        .join(assign.select("row", "at.venue", "at.dist"), "row", "left")
        .join(named.withColumnRenamed("venue", "first_venue").withColumnRenamed("code", "nearest_code"), "first_venue", "left")
        .join(named, "venue", "left")
        .select(
            "teamid",
            "fk_program_seasons",
            "nearest_code",
            F.col("code").alias("event_code"),
            "venue",
            (F.col("first_venue").isNotNull() & ~F.col("venue").eqNullSafe(F.col("first_venue"))).alias("moved"),
            F.col("dist").alias("distance"),
            "first_venue",
            "first_distance",
        )
    )


def venue_overflow(assignment: DataFrame) -> DataFrame:
    """Per venue that teams had to leave: teams sent there first, teams that
    stayed, teams moved elsewhere or left unplaced, the venues they went to
    and the mean extra distance (degrees) of the moved teams."""
    moved_any = assignment.groupBy("first_venue").agg(F.max(F.col("moved").cast("int")).alias("m"))
    touched = assignment.join(moved_any.where("m = 1").select("first_venue"), "first_venue").where(
        F.col("first_venue").isNotNull()
    )
    gone = F.col("moved")
    return touched.groupBy(F.col("first_venue").alias("venue"), "nearest_code").agg(
        F.count(F.lit(1)).alias("first_choice_teams"),
        F.count(F.when(~gone, F.lit(1))).alias("stayed"),
        F.count(F.when(gone & F.col("venue").isNotNull(), F.lit(1))).alias("moved"),
        F.count(F.when(gone & F.col("venue").isNull(), F.lit(1))).alias("unplaced"),
        F.countDistinct(F.when(gone, F.col("venue"))).alias("destinations"),
        F.avg(F.when(gone & F.col("venue").isNotNull(), F.col("distance") - F.col("first_distance"))).alias(
            "avg_extra_distance"
        ),
    ).select(
        "venue",
        F.col("nearest_code").alias("code"),
        "first_choice_teams",
        "stayed",
        "moved",
        "unplaced",
        "destinations",
        "avg_extra_distance",
    )

