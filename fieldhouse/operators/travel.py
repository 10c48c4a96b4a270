"""The travel-cost study: nearest served airports and mean fares.

A team flies from the served airport nearest to it to the served airport
nearest to the event.  An airport is served when it is active (open, latest
version) and is the origin of at least one fare.  Distances are haversine
miles; ties go to the smaller airport code.  A flight's cost is the
unweighted mean of the non-NULL market fares from origin to destination.

Everything that would be a team-by-event product is computed per route
instead: fares depend only on the two airports, and only routes with fares are
joined, which are never more than the fares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.geo import haversine_miles, planar_distance
from fieldhouse.operators.dimensions import active_airports, competition_events, eligible_events, served_airports
from fieldhouse.operators.matches import event_visits
from fieldhouse.operators.nearest import (
    BRUTE_FORCE_LIMIT,
    HAVERSINE,
    PLANAR,
    nearest_neighbours,
    pair_table,
    pairs_within,
)

# Blocks into which events are dealt when every team is priced to every event.
_EVENT_BLOCKS = 16


def _airport_candidates(airports: DataFrame, fares: DataFrame) -> DataFrame:
    return served_airports(airports, fares).select(
        F.col("airport").alias("key"), F.col("latitude").alias("clat"), F.col("longitude").alias("clon")
    )


def _per_key(rows: DataFrame, key: str, best: DataFrame) -> DataFrame:
    """Fold per-point nearest airports into one per distinct ``key``: the
    closest over all of the key's located rows, ties by airport code."""
    per_key = (
        rows.select(key, "lat", "lon")
        .join(best, ["lat", "lon"])
        .groupBy(key)
        .agg(F.min(F.struct("distance", "key", "key_lat", "key_lon")).alias("b"))
    )
    keys = rows.select(key).distinct()
    return keys.join(per_key, key, "left").select(
        key,
        F.col("b.key").alias("airport"),
        F.col("b.distance").alias("geodistance"),
        F.col("b.key_lat").alias("airport_lat"),
        F.col("b.key_lon").alias("airport_lon"),
    )


def nearest_airport_by(
    rows: DataFrame, key: str, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Nearest served airport per distinct ``key`` over all of the key's
    located rows.  Keys without a located row get NULL airport and miles.

    Returns ``key, airport, geodistance, airport_lat, airport_lon``.
    """
    cands = runtime.cut_lineage(_airport_candidates(airports, fares))  # one pass over the fares
    return _per_key(rows, key, nearest_neighbours(rows, cands, HAVERSINE))


def nearest_airports(
    teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> tuple[DataFrame, DataFrame, bool]:
    """Nearest served airports of team numbers and of competition event
    codes, from one search.

    The served airports are found once (one pass over the fares) and
    stored; team and event locations are searched together; the per-point
    answer is stored too, so the later joins reuse it instead of repeating
    the search.  The third value says whether the served airports passed the
    broadcast size check; any set of their codes is then small as well.
    """
    cands = runtime.cut_lineage(_airport_candidates(airports, fares))
    n = runtime.bounded_count(cands, runtime.BROADCAST_ROW_LIMIT)
    small, brute = n <= runtime.BROADCAST_ROW_LIMIT, n <= BRUTE_FORCE_LIMIT
    comp = competition_events(events)
    points = teams.select("lat", "lon").unionByName(comp.select("lat", "lon"))
    best = runtime.cut_lineage(nearest_neighbours(points, cands, HAVERSINE, candidates_small=brute))
    return _per_key(teams, "team_number_yearly", best), _per_key(comp, "event_code", best), small


def nearest_team_airport(teams: DataFrame, airports: DataFrame, fares: DataFrame) -> DataFrame:
    """Nearest served airport per team number."""
    return nearest_airport_by(teams, "team_number_yearly", airports, fares)


def nearest_event_airport(events: DataFrame, airports: DataFrame, fares: DataFrame) -> DataFrame:
    """Nearest served airport per competition event code."""
    return nearest_airport_by(competition_events(events), "event_code", airports, fares)


def route_fares(fares: DataFrame) -> DataFrame:
    """Unweighted mean of non-NULL fares per directed airport pair."""
    return fares.groupBy("origin", "dest").agg(
        F.avg("mktfare").alias("avg_fare"), F.count("mktfare").alias("fares")
    )


def _airport_places(df: DataFrame, name: str, lat: str, lon: str) -> DataFrame:
    """The airports in use, each code once with one location, even if two
    active records share it."""
    return (
        df.where(F.col("airport").isNotNull())
        .groupBy(F.col("airport").alias(name))
        .agg(F.min(F.struct("airport_lat", "airport_lon")).alias("p"))
        .select(name, F.col("p.airport_lat").alias(lat), F.col("p.airport_lon").alias(lon))
    )


def _used_fares(origins: DataFrame, dests: DataFrame, fares: DataFrame, small: bool) -> DataFrame:
    """Mean fare per route between the origins and destinations in use.

    Fares are first cut to these by semi joins.  ``small`` says that the codes
    are few enough to be broadcast, so that fares are averaged where they lie
    and a hub airport's do not meet in one task.  Routes without fares are
    left out: all pairs of airports would grow with the square of the tables."""
    origins, dests = origins.select("origin").distinct(), dests.select("dest").distinct()
    if small:
        origins, dests = F.broadcast(origins), F.broadcast(dests)
    return (
        fares.where(F.col("mktfare").isNotNull())
        .join(origins, "origin", "left_semi")
        .join(dests, "dest", "left_semi")
        .groupBy("origin", "dest")
        .agg(F.avg("mktfare").alias("avg_fare"))
    )


def team_event_flight_costs(
    teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Mean fare for every team number and competition event code that both
    have a nearest served airport; NULL where the route has no fare.

    Only routes with fares are joined, never all pairs of airports.  Events
    are dealt into blocks by airport.  A team meets the fares of its airport
    block by block, so the many rows that a hub airport gives are spread, and
    then looks up each event of the block."""
    team_air, event_air, small = nearest_airports(teams, events, airports, fares)
    team_air, event_air = (runtime.cut_lineage(a.where("airport IS NOT NULL")) for a in (team_air, event_air))
    origins = _airport_places(team_air, "origin", "o_lat", "o_lon")
    dests = _airport_places(event_air, "dest", "d_lat", "d_lon")
    block = F.pmod(F.hash("dest"), F.lit(_EVENT_BLOCKS)).alias("block")
    routes = (
        _used_fares(origins, dests, fares, small)
        .groupBy("origin", block)
        .agg(F.map_from_entries(F.collect_list(F.struct("dest", "avg_fare"))).alias("fares"))
    )
    t = (
        team_air.select(F.col("team_number_yearly").alias("team"), F.col("airport").alias("origin"))
        .join(runtime.lookup_side(origins), "origin")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(_EVENT_BLOCKS - 1))).alias("block"))
        .repartition(teams.sparkSession.sparkContext.defaultParallelism * 4, "team", "block")
    )
    e = event_air.select("event_code", F.col("airport").alias("dest")).join(dests, "dest").select("*", block)
    return (
        t.join(runtime.lookup_side(routes), ["origin", "block"], "left")
        .join(runtime.lookup_side(e), "block")
        .select(
            "team", "event_code", "origin", "dest", F.col("fares")[F.col("dest")].alias("avg_fare"), "o_lat", "o_lon", "d_lat", "d_lon"
        )
    )


def flight_cost(
    team: str,
    event_code: str,
    teams: DataFrame,
    events: DataFrame,
    airports: DataFrame,
    fares: DataFrame,
) -> DataFrame:
    """One ``origin, dest, avg_fare`` row for a team and an event, or no row
    when either has no served airport or the route has no fare.

    The two airports are found first and become literals of the fare scan,
    so fares stored by origin and destination are read for one route only."""
    t, e, _ = nearest_airports(
        teams.where(F.col("team_number_yearly") == team), events.where(F.col("event_code") == event_code), airports, fares
    )
    # One team number and one event code have one airport each.
    route = t.select("airport").crossJoin(e.select(F.col("airport").alias("dest"))).first()
    origin, dest = route or (None, None)
    return (
        fares.where(F.col("mktfare").isNotNull() & (F.col("origin") == F.lit(origin)) & (F.col("dest") == F.lit(dest)))
        .groupBy("origin", "dest")
        .agg(F.avg("mktfare").alias("avg_fare"))
    )


def airport_catchment(
    teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Per airport: team numbers and event codes that have it as nearest,
    and the largest team distance to it."""
    team_air, event_air, small = nearest_airports(teams, events, airports, fares)
    t = team_air.where("airport IS NOT NULL")
    e = event_air.where("airport IS NOT NULL")
    tc = t.groupBy("airport").agg(
        F.count(F.lit(1)).alias("teams"), F.max("geodistance").alias("max_team_miles")
    )
    ec = e.groupBy("airport").agg(F.count(F.lit(1)).alias("events"))
    return tc.join(ec, "airport", "full").select(
        "airport",
        F.coalesce("teams", F.lit(0)).alias("teams"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "max_team_miles",
    )


def cheapest_event_per_team(
    teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """The competition event each team number reaches at the lowest mean
    fare, ties by event code, and how many events have a fare.

    The choice depends only on the team's airport, so it is made once per
    origin airport and then handed to that airport's teams.  Events at one
    airport cost the same, so only their first code and their number count.
    """
    team_air, event_air, small = nearest_airports(teams, events, airports, fares)
    t = team_air.where("airport IS NOT NULL").select(
        F.col("team_number_yearly").alias("team"), F.col("airport").alias("origin")
    )
    e = (
        event_air.where("airport IS NOT NULL")
        .groupBy(F.col("airport").alias("dest"))
        .agg(F.min("event_code").alias("event_code"), F.count(F.lit(1)).alias("events"))
    )
    per_origin = (
        _used_fares(t, e, fares, small)
        .join(e, "dest")
        .groupBy("origin")
        .agg(F.min(F.struct("avg_fare", "event_code")).alias("b"), F.sum("events").alias("options"))
    )
    return t.join(per_origin, "origin").select(
        "team", F.col("b.event_code").alias("event_code"), F.col("b.avg_fare").alias("avg_fare"), "options"
    )


def fare_distance_model(fares: DataFrame) -> DataFrame:
    """Least-squares line of fare on market distance, with intercept.

    Fitted on rows with a positive, non-NULL fare and no bulk fare.  Uses
    Spark's single-pass, mergeable moment aggregates, so the fit is one
    distributed aggregation whatever the data size.
    """
    train = fares.where(
        F.col("mktfare").isNotNull() & (F.col("mktfare") > 0) & (F.col("bulkfare") == 0)
    )
    m = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("mktdistance").alias("mx"),
        F.avg("mktfare").alias("my"),
        F.covar_pop("mktdistance", "mktfare").alias("cxy"),
        F.var_pop("mktdistance").alias("vx"),
        F.var_pop("mktfare").alias("vy"),
    )
    slope = F.col("cxy") / F.col("vx")
    return m.select(
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        "rows",
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def flight_cost_with_estimate(
    teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Team-to-event cost, falling back to the fare-distance line where the
    route has no fare (distance between the two airports in miles)."""
    costs = team_event_flight_costs(teams, events, airports, fares)
    model = fare_distance_model(fares)
    miles = F.when(F.col("origin") == F.col("dest"), F.lit(0.0)).otherwise(
        haversine_miles("o_lat", "o_lon", "d_lat", "d_lon")
    )
    # The model is a single row.
    return costs.crossJoin(F.broadcast(model)).select(
        "team",
        "event_code",
        "origin",
        "dest",
        F.coalesce(F.col("avg_fare"), F.col("intercept") + F.col("slope") * miles).alias("est_fare"),
        F.col("avg_fare").isNull().alias("estimated"),
    )


def flight_costs(
    pairs: DataFrame, teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Mean fare for a table of ``team_number_yearly, event_code`` pairs,
    from the team's nearest served airport to the event's; pairs without an
    airport or a fare keep a NULL fare.  Gives ``team, event_code, origin,
    dest, avg_fare``."""
    team_air, event_air, small = nearest_airports(teams, events, airports, fares)
    team_air = team_air.select("team_number_yearly", F.col("airport").alias("origin"))
    event_air = event_air.select("event_code", F.col("airport").alias("dest"))
    return (
        pairs.join(team_air, "team_number_yearly", "left")
        .join(event_air, "event_code", "left")
        .join(_used_fares(team_air, event_air, fares, small), ["origin", "dest"], "left")
        .select(F.col("team_number_yearly").alias("team"), "event_code", "origin", "dest", "avg_fare")
    )


def event_travel_budget(
    assignment: DataFrame, teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Per assigned event code: teams sent there, how many have a fare, and
    the summed and mean fare.

    ``assignment`` holds ``team_number_yearly, event_code`` rows, such as
    the nearest-event assignment of the venue study.
    """
    pairs = assignment.where("event_code IS NOT NULL").select("team_number_yearly", "event_code").distinct()
    priced = flight_costs(pairs, teams, events, airports, fares)
    return priced.groupBy("event_code").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count("avg_fare").alias("priced"),
        F.sum("avg_fare").alias("total_fare"),
        (F.sum("avg_fare") / F.count("avg_fare")).alias("avg_fare"),
    )


def season_travel_bill(
    raw: DataFrame, teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame
) -> DataFrame:
    """Per season year and team: the events it played (``trips``), how many of
    these trips have a fare (``priced``) and the sum of those fares.

    A team flies from the served airport nearest to any of its profiles.  An
    event of a season is reached through the served airport nearest to any of
    the places listed for its code, in any case, in that season.  A trip
    without an airport at either end, or without fares between them, counts
    but has no price.

    Team and event places share one nearest-airport search.  The airports of
    events and the route means are looked up, so that the many trips to a
    large event, or from a hub airport, stay where they are.
    """
    cands = runtime.cut_lineage(_airport_candidates(airports, fares))
    stops = events.select(
        F.struct(F.col("event_season").alias("season"), F.lower("event_code").alias("code")).alias("stop"), "lat", "lon"
    )
    points = teams.select("lat", "lon").unionByName(stops.select("lat", "lon"))
    best = runtime.cut_lineage(nearest_neighbours(points, cands, HAVERSINE))
    homes = runtime.cut_lineage(
        _per_key(teams, "team_number_yearly", best)
        .where("airport IS NOT NULL")
        .select(F.concat(F.lit("frc"), "team_number_yearly").alias("team"), F.col("airport").alias("origin"))
    )
    venues = runtime.lookup_side(
        _per_key(stops, "stop", best).where("airport IS NOT NULL").select("stop.*", F.col("airport").alias("dest"))
    )
    # Fares are averaged where they lie, before any join by airport.
    means = runtime.lookup_side(
        route_fares(fares)
        .where("avg_fare IS NOT NULL")
        .join(homes.select("origin").distinct(), "origin", "left_semi")
        .join(venues.select("dest").distinct(), "dest", "left_semi")
        .select("origin", "dest", "avg_fare")
    )
    trips = event_visits(raw).withColumns({"season": F.col("year").cast("int"), "code": F.lower("event")})
    return (
        trips.join(homes, "team", "left")
        .join(venues, ["season", "code"], "left")
        .join(means, ["origin", "dest"], "left")
        .groupBy("year", "team")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("avg_fare").alias("priced"),
            F.sum("avg_fare").alias("total_fare"),
        )
    )


def nearest_event_premise(raw: DataFrame, teams: DataFrame, events: DataFrame) -> DataFrame:
    """How far the venue study's premise holds: of the teams that played an
    event, how many had no competition event of that season nearer to them.

    Per ``year, event``: ``teams`` that can be placed, ``nearest_teams`` for
    which no located regional or district event of the year was nearer in
    degrees (events equally near all qualify), and the mean miles they
    travelled.  Teams are placed by their profiles of that year, events by
    their listings, whose codes may differ in case; where there are several,
    the smallest distance holds.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    venues = runtime.lookup_side(
        competition_events(events)
        .where(located)
        .select(F.col("event_season").alias("season"), F.lower("event_code").alias("code"),
                F.col("lat").alias("clat"), F.col("lon").alias("clon"))
        .distinct()
    )
    homes = (
        teams.where(located)
        .select(F.col("profile_year").alias("season"), F.concat(F.lit("frc"), "team_number_yearly").alias("team"), "lat", "lon")
        .distinct()
    )
    near = nearest_neighbours(homes, venues.withColumnRenamed("code", "key"), PLANAR, by=["season"])
    nearest = homes.join(near, ["season", "lat", "lon"]).groupBy("season", "team").agg(F.min("distance").alias("nearest"))
    visits = event_visits(raw).withColumns({"season": F.col("year").cast("int"), "code": F.lower("event")})
    travelled = (
        visits.join(homes, ["season", "team"])
        .join(venues, ["season", "code"])
        .groupBy("year", "event", "season", "team")
        .agg(
            F.min(planar_distance("lat", "lon", "clat", "clon")).alias("degrees"),
            F.min(haversine_miles("lat", "lon", "clat", "clon")).alias("miles"),
        )
    )
    return (
        travelled.join(nearest, ["season", "team"])
        .groupBy("year", "event")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.count(F.when(F.col("degrees") <= F.col("nearest"), F.lit(1))).alias("nearest_teams"),
            F.avg("miles").alias("mean_miles"),
        )
    )


def airports_in_reach(rows: DataFrame, key: str, airports: DataFrame, max_miles: float) -> DataFrame:
    """The rows of ``airport_distance_table`` at most ``max_miles`` long, each
    distinct ``key`` and airport code once with its fewest miles.  Only places
    near each other are compared, not every row with every airport."""
    cands = active_airports(airports).select(
        F.col("airport").alias("key"), F.col("latitude").alias("clat"), F.col("longitude").alias("clon")
    )
    near = pairs_within(rows, cands, max_miles).select("lat", "lon", F.col("key").alias("airport"), "miles")
    return (
        rows.select(key, "lat", "lon").distinct()
        .join(near, ["lat", "lon"])
        .groupBy(key, "airport")
        .agg(F.min("miles").alias("geodistance"))
    )


def nearby_airport_savings(airports: DataFrame, fares: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Pairs of served airports at most ``max_miles`` apart, with their mean
    fares to the destinations that both serve and how many of these are
    cheaper from the other airport.

    Fares are averaged per route first, so what the joins carry is bounded by
    the airports, not by the fares.  A pair is worked out once and then listed
    from both ends, so both rows agree to the last digit.
    """
    places = served_airports(airports, fares).select(
        F.col("airport").alias("key"), F.col("latitude").alias("clat"), F.col("longitude").alias("clon")
    )
    places = runtime.cut_lineage(places.dropna().distinct())
    ends = places.select(F.col("key").alias("a"), F.col("clat").alias("lat"), F.col("clon").alias("lon"))
    pairs = (
        ends.join(pairs_within(ends, places, max_miles), ["lat", "lon"])
        .where(F.col("a") < F.col("key"))
        .groupBy("a", F.col("key").alias("b"))
        .agg(F.min("miles").alias("miles"))
    )
    routes = route_fares(fares).where(F.col("avg_fare").isNotNull())
    from_a = routes.select(F.col("origin").alias("a"), "dest", F.col("avg_fare").alias("fare_a"))
    from_b = routes.select(F.col("origin").alias("b"), "dest", F.col("avg_fare").alias("fare_b"))
    both = (
        pairs.join(from_a, "a")
        .join(from_b, ["b", "dest"])
        .where((F.col("dest") != F.col("a")) & (F.col("dest") != F.col("b")))
        .groupBy("a", "b")
        .agg(
            F.count(F.lit(1)).alias("shared"),
            F.avg("fare_a").alias("fare_a"),
            F.avg("fare_b").alias("fare_b"),
            F.count_if(F.col("fare_b") < F.col("fare_a")).alias("b_cheaper"),
            F.count_if(F.col("fare_a") < F.col("fare_b")).alias("a_cheaper"),
        )
    )

    def seen_from(here: str, there: str) -> Column:
        return F.struct(
            F.col(here).alias("airport"),
            F.col(there).alias("alternative"),
            "miles",
            F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
            F.col(f"fare_{here}").alias("airport_fare"),
            F.col(f"fare_{there}").alias("alternative_fare"),
            F.coalesce(f"{there}_cheaper", F.lit(0)).cast("long").alias("cheaper"),
        )

    return pairs.join(both, ["a", "b"], "left").select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))


def airport_distance_table(rows: DataFrame, key: str, airports: DataFrame) -> DataFrame:
    """Miles from every row to every active airport, NULL where a
    coordinate is missing.  The airport side is the broadcast dimension."""
    act = active_airports(airports).select(
        "airport", F.col("latitude").alias("alat"), F.col("longitude").alias("alon")
    )
    return pair_table(rows.select(key, "lat", "lon"), act).select(
        key, "airport", haversine_miles("lat", "lon", "alat", "alon").alias("geodistance")
    )


def team_event_distances(teams: DataFrame, events: DataFrame) -> DataFrame:
    """Miles between every located team row and every located competition
    event row."""
    t = teams.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "team_number_yearly", "fk_program_seasons", F.col("lat").alias("tlat"), F.col("lon").alias("tlon")
    )
    e = competition_events(events).where("lat IS NOT NULL AND lon IS NOT NULL").select(
        F.col("id").alias("event_id"), "event_code", F.col("lat").alias("elat"), F.col("lon").alias("elon")
    )
    return pair_table(t, e).select(
        "team_number_yearly",
        "fk_program_seasons",
        "event_id",
        "event_code",
        haversine_miles("tlat", "tlon", "elat", "elon").alias("miles"),
    )


def team_travel_burden(teams: DataFrame, events: DataFrame, airports: DataFrame, fares: DataFrame) -> DataFrame:
    """Per team row: its nearest eligible event (planar degrees, the venue
    study's rule) and its nearest served airport (haversine miles), to spot
    teams far from any venue or airport.  Both are exact nearest-neighbour
    searches over distinct locations; rows without coordinates get NULLs."""
    ev = eligible_events(events).select(
        F.col("event_code").alias("key"), F.col("lat").alias("clat"), F.col("lon").alias("clon")
    )
    near_ev = nearest_neighbours(teams, ev, PLANAR).select(
        "lat", "lon", F.col("key").alias("event_code"), F.col("distance").alias("event_degrees")
    )
    cands = runtime.cut_lineage(_airport_candidates(airports, fares))
    near_air = nearest_neighbours(teams, cands, HAVERSINE).select(
        "lat", "lon", F.col("key").alias("airport"), F.col("distance").alias("airport_miles")
    )
    return (
        teams.select("team_number_yearly", "fk_program_seasons", "lat", "lon")
        .join(near_ev, ["lat", "lon"], "left")
        .join(near_air, ["lat", "lon"], "left")
        .select("team_number_yearly", "fk_program_seasons", "event_code", "event_degrees", "airport", "airport_miles")
    )
