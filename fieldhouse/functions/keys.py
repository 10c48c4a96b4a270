"""Match key parsing.

A match key such as ``2017waab_qm12`` holds the season year, the event
code, the competition level and the match number.  The key parses when it
contains four digits, later an underscore, and later a lower-case ``m``
followed by digits; the search is unanchored, so text around the key is
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match key pattern: four-digit year, event up to the next underscore, the
# level up to the last "m" + digits, and that "m" with its digits.  The text
# between may hold line breaks.
MATCH_KEY_PATTERN = r"(?s)([0-9]{4})(.*?)_(.*)(m[0-9]+)"

# The capture groups, in the order of the pattern.
KEY_PARTS = ("year", "event", "level", "match")


def key_parses(matchid: Column | str) -> Column:
    """True when the key matches the pattern; NULL keys give false."""
    c = F.col(matchid) if isinstance(matchid, str) else matchid
    return F.coalesce(c.rlike(MATCH_KEY_PATTERN), F.lit(False))


def key_part(matchid: Column | str, part: str) -> Column:
    """One named part of the key.  Only meaningful where ``key_parses``."""
    c = F.col(matchid) if isinstance(matchid, str) else matchid
    return F.regexp_extract(c, MATCH_KEY_PATTERN, KEY_PARTS.index(part) + 1)
