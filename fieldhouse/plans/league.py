"""League jobs over the raw match table: parsed matches, leaderboards and
per-team, per-event and per-pair statistics.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the tables (DuckDB dialect); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.keys import MATCH_KEY_PATTERN
from fieldhouse.operators import matches as M
from fieldhouse.operators.elo import elo_ratings
from fieldhouse.sources.snapshots import write_snapshot
from fieldhouse.sources.tables import MATCH_ROWS, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MATCH_ROWS)


def parse_match_keys(spark: SparkSession, root: str, truncate_match: bool = False) -> DataFrame:
    """Key parts of every parsed match row."""
    return M.parse_match_keys(_raw(spark, root), truncate_match).select(
        "matchid", "year", "event", "level", "match"
    )


def match_alliances(spark: SparkSession, root: str) -> DataFrame:
    """Team arrays of every raw match row, parsed or not."""
    return M.with_alliances(_raw(spark, root)).select(
        "matchid", "redteams", "blueteams", "allteams"
    )


def match_winner(spark: SparkSession, root: str) -> DataFrame:
    """Winning alliance of every raw match row."""
    return M.with_winner(_raw(spark, root)).select("matchid", "redscore", "bluescore", "winner")


def build_match_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the parsed match table as a snapshot, replacing the previous one,
    and return the stored table."""
    path = out or runtime.scratch_path(spark, "matches")
    return write_snapshot(M.build_matches(_raw(spark, root)), path)


def team_wins(spark: SparkSession, root: str) -> DataFrame:
    """Wins per team, most first."""
    return M.team_wins(_raw(spark, root)).orderBy(F.desc("wins"), "team")


def team_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per team, most first."""
    return M.team_plays(_raw(spark, root)).orderBy(F.desc("plays"), "team")


def win_pct(
    spark: SparkSession, root: str, min_plays: int = 30, include_winless: bool = False
) -> DataFrame:
    return M.win_pct(_raw(spark, root), min_plays, include_winless)


def best_win_rate_report(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` best win rates among teams with more than 30 plays."""
    return M.top_win_pct(_raw(spark, root), k)


def worst_win_rate_report(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` worst win rates among teams with more than 30 plays and a win."""
    return M.bottom_win_pct(_raw(spark, root), k)


def most_wins_report(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    return M.top_wins(_raw(spark, root), k)


def season_leaderboard(spark: SparkSession, root: str, min_plays: int = 10) -> DataFrame:
    return M.season_leaderboard(_raw(spark, root), min_plays)


def event_champions(spark: SparkSession, root: str) -> DataFrame:
    """The alliance that won each event's finals, and its teams."""
    return M.event_champions(_raw(spark, root))


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rating at the end of an event, moved match by match."""
    return elo_ratings(_raw(spark, root))


def event_level_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.event_level_summary(_raw(spark, root))


def alliance_side_advantage(spark: SparkSession, root: str) -> DataFrame:
    return M.alliance_side_advantage(_raw(spark, root))


def team_event_participation(spark: SparkSession, root: str) -> DataFrame:
    return M.team_event_participation(_raw(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return M.head_to_head(_raw(spark, root))


def alliance_partner_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.alliance_partner_counts(_raw(spark, root))


def team_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.team_score_stats(_raw(spark, root))


# ---------------------------------------------------------------------------
# The same results in SQL, over the raw table registered as ``match_rows``.

_P = MATCH_KEY_PATTERN

PARSED_MATCHES_CTE = f"""
parsed AS (
  SELECT m.*,
         regexp_extract(matchid, '{_P}', 1) AS year,
         regexp_extract(matchid, '{_P}', 2) AS event,
         regexp_extract(matchid, '{_P}', 3) AS level,
         regexp_extract(matchid, '{_P}', 4) AS match,
         coalesce(redscore > bluescore, false) AS red_won,
         coalesce(bluescore > redscore, false) AS blue_won
  FROM match_rows m
  WHERE regexp_matches(matchid, '{_P}')
)"""

SLOT_ROWS_CTE = """
slots AS (
  SELECT year, event, posted_at, red1 AS team, red_won AS won, redscore AS score, bluescore AS conceded FROM parsed
  UNION ALL SELECT year, event, posted_at, red2, red_won, redscore, bluescore FROM parsed
  UNION ALL SELECT year, event, posted_at, red3, red_won, redscore, bluescore FROM parsed
  UNION ALL SELECT year, event, posted_at, blue1, blue_won, bluescore, redscore FROM parsed
  UNION ALL SELECT year, event, posted_at, blue2, blue_won, bluescore, redscore FROM parsed
  UNION ALL SELECT year, event, posted_at, blue3, blue_won, bluescore, redscore FROM parsed
)"""

WITH_MATCH_SLOTS = f"WITH {PARSED_MATCHES_CTE},{SLOT_ROWS_CTE}"

PARSE_MATCH_KEYS_SQL = f"""
WITH {PARSED_MATCHES_CTE}
SELECT matchid, year, event, level, match FROM parsed
"""

MATCH_ALLIANCES_SQL = """
SELECT matchid, [red1, red2, red3] AS redteams, [blue1, blue2, blue3] AS blueteams,
       [red1, red2, red3, blue1, blue2, blue3] AS allteams
FROM match_rows
"""

MATCH_WINNER_SQL = """
SELECT matchid, redscore, bluescore,
       CASE WHEN redscore > bluescore THEN [red1, red2, red3]
            WHEN bluescore > redscore THEN [blue1, blue2, blue3] END AS winner
FROM match_rows
"""

MATCH_TABLE_SQL = f"""
WITH {PARSED_MATCHES_CTE}
SELECT matchid, year, event, level, match,
       [red1, red2, red3] AS redteams, [blue1, blue2, blue3] AS blueteams,
       [red1, red2, red3, blue1, blue2, blue3] AS allteams,
       CASE WHEN redscore > bluescore THEN [red1, red2, red3]
            WHEN bluescore > redscore THEN [blue1, blue2, blue3] END AS winner
FROM parsed
"""

TEAM_PLAYS_SQL = f"""{WITH_MATCH_SLOTS}
SELECT team, count(*) AS plays FROM slots GROUP BY team
"""

TEAM_WINS_SQL = f"""{WITH_MATCH_SLOTS}
SELECT team, count(*) AS wins FROM slots WHERE won GROUP BY team
"""

_RECORDS = """
records AS (
  SELECT team, count(*) AS plays, CAST(sum(CAST(won AS INTEGER)) AS BIGINT) AS wins
  FROM slots WHERE team IS NOT NULL GROUP BY team
)"""

WIN_PCT_SQL = f"""{WITH_MATCH_SLOTS},{_RECORDS}
SELECT team, CAST(wins AS DOUBLE) / plays * 100.0 AS win_pct, plays AS matches, wins AS match_wins
FROM records WHERE plays > 30 AND wins >= 1
"""

BEST_WIN_RATE_SQL = f"""{WITH_MATCH_SLOTS},{_RECORDS}
SELECT team, CAST(wins AS DOUBLE) / plays * 100.0 AS win_pct, plays AS matches, wins AS match_wins
FROM records WHERE plays > 30 AND wins >= 1
ORDER BY win_pct DESC, team LIMIT 25
"""

WORST_WIN_RATE_SQL = f"""{WITH_MATCH_SLOTS},{_RECORDS}
SELECT team, CAST(wins AS DOUBLE) / plays * 100.0 AS win_pct, plays AS matches, wins AS match_wins
FROM records WHERE plays > 30 AND wins >= 1
ORDER BY win_pct, team LIMIT 25
"""

MOST_WINS_SQL = f"""{WITH_MATCH_SLOTS}
SELECT team, count(*) AS wins FROM slots WHERE won AND team IS NOT NULL
GROUP BY team ORDER BY wins DESC, team LIMIT 25
"""

SEASON_LEADERBOARD_SQL = f"""{WITH_MATCH_SLOTS},
rec AS (
  SELECT year, team, count(*) AS plays, CAST(sum(CAST(won AS INTEGER)) AS BIGINT) AS wins
  FROM slots WHERE team IS NOT NULL GROUP BY year, team
)
SELECT year, team, plays, wins, CAST(wins AS DOUBLE) / plays * 100.0 AS win_pct,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY CAST(wins AS DOUBLE) / plays * 100.0 DESC) AS INTEGER) AS rank
FROM rec WHERE plays > 10
"""

EVENT_LEVEL_SUMMARY_SQL = f"""
WITH {PARSED_MATCHES_CTE},
s AS (
  SELECT *, (redscore IS NULL OR bluescore IS NULL OR redscore = -1 OR bluescore = -1) AS unscored
  FROM parsed
)
SELECT year, event, level, count(*) AS matches,
       count_if(unscored) AS unscored,
       count_if(NOT unscored AND redscore = bluescore) AS ties,
       count_if(NOT unscored AND redscore > bluescore) AS red_wins,
       count_if(NOT unscored AND bluescore > redscore) AS blue_wins,
       avg(CASE WHEN NOT unscored AND redscore <> bluescore THEN abs(redscore - bluescore) END) AS avg_margin
FROM s GROUP BY year, event, level
"""

ALLIANCE_SIDE_ADVANTAGE_SQL = f"""
WITH {PARSED_MATCHES_CTE}
SELECT year, level, count(*) AS decided, count_if(redscore > bluescore) AS red_wins,
       CAST(count_if(redscore > bluescore) AS DOUBLE) / count(*) AS red_share
FROM parsed
WHERE redscore IS NOT NULL AND bluescore IS NOT NULL AND redscore >= 0 AND bluescore >= 0
  AND redscore <> bluescore
GROUP BY year, level
"""

TEAM_EVENT_PARTICIPATION_SQL = f"""{WITH_MATCH_SLOTS}
SELECT year, event, team, count(*) AS plays, CAST(sum(CAST(won AS INTEGER)) AS BIGINT) AS wins,
       max(posted_at) AS last_posted
FROM slots WHERE team IS NOT NULL GROUP BY year, event, team
"""

HEAD_TO_HEAD_SQL = f"""
WITH {PARSED_MATCHES_CTE},
reds AS (
  SELECT unnest([red1, red2, red3]) AS rteam, [blue1, blue2, blue3] AS blues, red_won, blue_won
  FROM parsed
),
pairs AS (SELECT rteam, unnest(blues) AS bteam, red_won, blue_won FROM reds),
emitted AS (
  SELECT rteam AS team, bteam AS opponent, red_won AS team_won, blue_won AS opponent_won FROM pairs
  UNION ALL
  SELECT bteam, rteam, blue_won, red_won FROM pairs
)
SELECT team, opponent, count(*) AS meetings,
       CAST(sum(CAST(team_won AS INTEGER)) AS BIGINT) AS team_wins,
       CAST(sum(CAST(opponent_won AS INTEGER)) AS BIGINT) AS opponent_wins
FROM emitted
WHERE team IS NOT NULL AND opponent IS NOT NULL AND team <> opponent
GROUP BY team, opponent
"""

ALLIANCE_PARTNER_COUNTS_SQL = f"""
WITH {PARSED_MATCHES_CTE},
alliances AS (
  SELECT list_distinct(list_filter([red1, red2, red3], lambda x: x IS NOT NULL)) AS teams, red_won AS won FROM parsed
  UNION ALL
  SELECT list_distinct(list_filter([blue1, blue2, blue3], lambda x: x IS NOT NULL)), blue_won FROM parsed
),
firsts AS (SELECT unnest(teams) AS team_a, teams, won FROM alliances),
pairs AS (SELECT team_a, unnest(teams) AS team_b, won FROM firsts)
SELECT team_a, team_b, count(*) AS together, CAST(sum(CAST(won AS INTEGER)) AS BIGINT) AS wins
FROM pairs WHERE team_a < team_b
GROUP BY team_a, team_b
"""

TEAM_SCORE_STATS_SQL = f"""{WITH_MATCH_SLOTS}
SELECT team, count(*) AS scored_matches, avg(score) AS avg_score, max(score) AS max_score,
       avg(conceded) AS avg_conceded
FROM slots
WHERE team IS NOT NULL AND score IS NOT NULL AND conceded IS NOT NULL AND score >= 0 AND conceded >= 0
GROUP BY team
"""

EVENT_CHAMPIONS_SQL = f"""
WITH {PARSED_MATCHES_CTE},
latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY year, event, level, match
    ORDER BY posted_at DESC, redscore DESC NULLS LAST, bluescore DESC NULLS LAST,
             red1 DESC NULLS LAST, red2 DESC NULLS LAST, red3 DESC NULLS LAST,
             blue1 DESC NULLS LAST, blue2 DESC NULLS LAST, blue3 DESC NULLS LAST) AS rn
  FROM parsed WHERE regexp_full_match(level, 'f[0-9]+')
),
finals AS (SELECT * FROM latest WHERE rn = 1),
sides AS (
  SELECT year, event, count_if(redscore > bluescore) AS red, count_if(bluescore > redscore) AS blue,
         flatten(list([red1, red2, red3])) AS reds, flatten(list([blue1, blue2, blue3])) AS blues
  FROM finals GROUP BY year, event
)
SELECT year, event, CASE WHEN red > blue THEN 'red' ELSE 'blue' END AS alliance,
       greatest(red, blue) AS wins, least(red, blue) AS losses,
       list_sort(list_distinct(CASE WHEN red > blue THEN reds ELSE blues END)) AS teams
FROM sides WHERE red <> blue
"""
