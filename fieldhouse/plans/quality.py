"""Match data quality jobs: quarantine, conflicting reports and the keyed
merge of current results.

``*_SQL`` constants state the same results in SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse import runtime
from fieldhouse.functions.keys import MATCH_KEY_PATTERN
from fieldhouse.operators import matches as M
from fieldhouse.operators import quality as Q
from fieldhouse.plans.league import PARSED_MATCHES_CTE
from fieldhouse.sources.tables import EVENT_LISTINGS, MATCH_ROWS, read_table


def _raw(spark, root):
    return read_table(spark, root, MATCH_ROWS)


def match_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined match rows apart; return the quarantine."""
    _, bad = Q.write_checked_matches(_raw(spark, root), out or runtime.scratch_path(spark, "match_check"))
    return bad.select("matchid", "posted_at", "reason")


def conflicting_match_results(spark: SparkSession, root: str) -> DataFrame:
    return Q.conflicting_results(_raw(spark, root))


def match_result_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the match rows into the current-results table and return it."""
    path = target or runtime.scratch_path(spark, "current_results")
    Q.merge_results(_raw(spark, root), path)
    return Q.read_results(spark, path)


def approx_teams_per_event(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_teams_per_event(_raw(spark, root))


def match_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Listed events whose match file is missing, has holes or stops early."""
    return Q.load_gaps(read_table(spark, root, EVENT_LISTINGS), _raw(spark, root))


# ---------------------------------------------------------------------------
# The same results in SQL.

MATCH_QUARANTINE_SQL = f"""
SELECT * FROM (
SELECT matchid, posted_at,
       CASE WHEN matchid IS NULL OR NOT regexp_matches(matchid, '{MATCH_KEY_PATTERN}') THEN 'bad_key'
            WHEN red1 IS NULL OR red2 IS NULL OR red3 IS NULL OR blue1 IS NULL OR blue2 IS NULL OR blue3 IS NULL
              THEN 'missing_slot'
            WHEN NOT (regexp_full_match(red1, 'frc[0-9]+') AND regexp_full_match(red2, 'frc[0-9]+')
                      AND regexp_full_match(red3, 'frc[0-9]+') AND regexp_full_match(blue1, 'frc[0-9]+')
                      AND regexp_full_match(blue2, 'frc[0-9]+') AND regexp_full_match(blue3, 'frc[0-9]+'))
              THEN 'bad_slot'
            WHEN redscore IS NULL OR bluescore IS NULL THEN 'missing_score' END AS reason
FROM match_rows
) WHERE reason IS NOT NULL
"""

CONFLICTING_MATCH_RESULTS_SQL = """
SELECT matchid, count(DISTINCT (red1, red2, red3, blue1, blue2, blue3, redscore, bluescore)) AS versions,
       count(*) AS rows, min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM match_rows GROUP BY matchid
HAVING count(DISTINCT (red1, red2, red3, blue1, blue2, blue3, redscore, bluescore)) > 1
"""

MATCH_RESULT_UPSERT_SQL = """
SELECT matchid, red1, red2, red3, blue1, blue2, blue3, redscore, bluescore, posted_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY matchid
    ORDER BY posted_at DESC, redscore DESC NULLS LAST, bluescore DESC NULLS LAST,
             red1 DESC NULLS LAST, red2 DESC NULLS LAST, red3 DESC NULLS LAST,
             blue1 DESC NULLS LAST, blue2 DESC NULLS LAST, blue3 DESC NULLS LAST) AS rn
  FROM match_rows
) WHERE rn = 1
"""

MATCH_LOAD_GAPS_SQL = f"""
WITH {PARSED_MATCHES_CTE},
m AS (
  SELECT CAST(year AS INTEGER) AS year, lower(event) AS event, level, match,
         CASE WHEN level = 'q' THEN nullif(TRY_CAST(substr(match, 2) AS BIGINT), 0) END AS n
  FROM parsed
)
SELECT e.year, e.event, count(DISTINCT n) AS loaded, max(n) AS last, max(n) - count(DISTINCT n) AS missing,
       count(DISTINCT CASE WHEN regexp_matches(level, '^f[0-9]+\\z') THEN level || ' ' || match END) AS finals
FROM (SELECT DISTINCT event_season AS year, lower(event_code) AS event FROM event_listings) e
LEFT JOIN m ON m.year = e.year AND m.event = e.event
GROUP BY e.year, e.event
"""
