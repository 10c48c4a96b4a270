import pytest

from compare import assert_matches_sql
from fieldhouse.plans import venues as V

CASES = [
    (V.team_dimension, V.TEAM_DIMENSION_SQL, False),
    (V.event_dimension, V.EVENT_DIMENSION_SQL, False),
    (V.competition_events, V.COMPETITION_EVENTS_SQL, False),
    (V.eligible_events, V.ELIGIBLE_EVENTS_SQL, False),
    (V.season_events, V.SEASON_EVENTS_SQL, False),
    (V.season_teams, V.SEASON_TEAMS_SQL, False),
    (V.event_week_calendar, V.EVENT_WEEK_CALENDAR_SQL, False),
    (V.team_location_gaps, V.TEAM_LOCATION_GAPS_SQL, False),
    (V.nearest_event_per_team, V.NEAREST_EVENT_PER_TEAM_SQL, False),
    (V.teams_per_event, V.TEAMS_PER_EVENT_SQL, False),
    (V.event_demand, V.EVENT_DEMAND_SQL, False),
    (V.venue_capacity, V.VENUE_CAPACITY_SQL, False),
    (V.venue_capacity_report, V.VENUE_CAPACITY_REPORT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql, ordered):
    assert_matches_sql(job(spark, tables), tables, sql, ordered)


def test_season_year_is_required(spark, tables):
    with pytest.raises(ValueError):
        V.season_events(spark, tables, year=None)
