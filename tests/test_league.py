import pytest

from compare import assert_matches_sql, assert_same_rows
from fieldhouse.plans import league as L

CASES = [
    (L.parse_match_keys, L.PARSE_MATCH_KEYS_SQL, False),
    (L.match_alliances, L.MATCH_ALLIANCES_SQL, False),
    (L.match_winner, L.MATCH_WINNER_SQL, False),
    (L.team_plays, L.TEAM_PLAYS_SQL, False),
    (L.team_wins, L.TEAM_WINS_SQL, False),
    (L.win_pct, L.WIN_PCT_SQL, False),
    (L.best_win_rate_report, L.BEST_WIN_RATE_SQL, True),
    (L.worst_win_rate_report, L.WORST_WIN_RATE_SQL, True),
    (L.most_wins_report, L.MOST_WINS_SQL, True),
    (L.season_leaderboard, L.SEASON_LEADERBOARD_SQL, False),
    (L.event_level_summary, L.EVENT_LEVEL_SUMMARY_SQL, False),
    (L.alliance_side_advantage, L.ALLIANCE_SIDE_ADVANTAGE_SQL, False),
    (L.team_event_participation, L.TEAM_EVENT_PARTICIPATION_SQL, False),
    (L.head_to_head, L.HEAD_TO_HEAD_SQL, False),
    (L.alliance_partner_counts, L.ALLIANCE_PARTNER_COUNTS_SQL, False),
    (L.team_score_stats, L.TEAM_SCORE_STATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql, ordered):
    assert_matches_sql(job(spark, tables), tables, sql, ordered)


def test_build_match_table_overwrites(spark, tables, tmp_path):
    out = str(tmp_path / "matches")
    first = L.build_match_table(spark, tables, out).count()
    again = L.build_match_table(spark, tables, out)
    assert again.count() == first
    assert_matches_sql(again, tables, L.MATCH_TABLE_SQL)
