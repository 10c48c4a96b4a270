"""References between the league and travel tables that lead nowhere.

Teams and events of match rows, airports of fares and city markets of routes
refer to other tables by value.  Every reference and every value that it may
refer to becomes a row tagged with its check, so that one aggregate over all
of them resolves all checks, whatever the number of tables.  References are
counted per value map-side first, so the many rows of a hub airport or a busy
team never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.keys import key_part, key_parses
from fieldhouse.operators.matches import SLOTS

CHECKS = ("match_team", "match_event", "fare_origin", "fare_dest", "route_market")


def _tagged(table: DataFrame, values: list[tuple[str, Column]], found: bool) -> DataFrame:
    """One row per value that is not NULL: ``check_name``, ``value``, whether
    it is a value to be found, and 1 if it is a reference."""
    entries = F.array(*[F.struct(F.lit(name).alias("check_name"), value.alias("value")) for name, value in values])
    return table.select(F.inline(entries)).where("value IS NOT NULL").select(
        "check_name", "value", F.lit(found).alias("found"), F.lit(0 if found else 1).alias("reference")
    )


def _number(value: str) -> Column:
    """A number as text, equal for equal numbers; NULL if it is none."""
    return F.col(value).try_cast("decimal(38,10)").cast("string")


def audit_references(
    raw: DataFrame, teams: DataFrame, events: DataFrame, airports: DataFrame, routes: DataFrame, fares: DataFrame
) -> DataFrame:
    """One row per check: references looked up, those without a partner, and
    the distinct values among these.

    * ``match_team``: all slots of the match rows, in the team profiles;
    * ``match_event``: year and event of the keys that parse, in the event
      listings, whose codes may differ in case;
    * ``fare_origin`` and ``fare_dest``: in the airport records;
    * ``route_market``: both city markets, as numbers, in the airport records.

    Repeated rows count each time and NULLs are not references.
    """

    def event(year: Column, code: Column) -> Column:
        return F.concat_ws("|", year, F.lower(code))

    played = F.when(key_parses("matchid"), event(key_part("matchid", "year"), key_part("matchid", "event")))
    season = F.format_string("%04d", "event_season")
    airport, market = F.col("airport"), _number("city_market_id")
    sources = [
        _tagged(raw, [*(("match_team", F.col(s)) for s in SLOTS), ("match_event", played)], False),
        _tagged(fares, [("fare_origin", F.col("origin")), ("fare_dest", F.col("dest"))], False),
        _tagged(routes, [("route_market", _number("citymarketid_1")), ("route_market", _number("citymarketid_2"))], False),
        _tagged(teams, [("match_team", F.concat(F.lit("frc"), "team_number_yearly"))], True),
        _tagged(events.where("event_season IS NOT NULL AND event_code IS NOT NULL"),
                [("match_event", event(season, F.col("event_code")))], True),
        _tagged(airports, [("fare_origin", airport), ("fare_dest", airport), ("route_market", market)], True),
    ]
    everything = sources[0]
    for more in sources[1:]:
        everything = everything.unionByName(more)
    per_value = everything.groupBy("check_name", "value").agg(
        F.sum("reference").alias("references"), F.max("found").alias("found")
    )
    lost = ~F.col("found")
    counts = per_value.groupBy("check_name").agg(
        F.sum("references").alias("checked"),
        F.sum(F.when(lost, F.col("references"))).alias("missing"),
        F.count(F.when(lost, F.lit(1))).alias("missing_values"),
    )
    checks = raw.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return checks.join(counts, "check_name", "left").select(
        "check_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked", "missing", "missing_values")]
    )
