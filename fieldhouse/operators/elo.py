"""Elo ratings: teams gain and lose points match by match within an event.

A rating depends on every earlier match of the event, so an event is one
ordered fold.  Spark brings the matches of an event together and sorts them by
time; a task then streams through them and keeps only the ratings of the event
at hand.  Memory grows with the teams of one event, never with its matches, and
as many events run at once as there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.operators.matches import BLUE_SLOTS, RED_SLOTS, latest_matches

RATING_SCHEMA = "year string, event string, team string, rating double, matches long"
START = 1500.0
STEP = 32.0


class EventRatings:
    """Ratings and match counts of the teams of one event so far."""

    def __init__(self, start: float, step: float):
        self.start, self.step = start, step
        self.rating: dict[str, float] = {}
        self.matches: dict[str, int] = {}

    def play(self, red: list[str], blue: list[str], red_result: float) -> None:
        """Rate one match; ``red_result`` is 1 for a red win, 0.5 for a tie."""
        rating, start = self.rating, self.start
        r = sum(rating.get(t, start) for t in red) / len(red)
        b = sum(rating.get(t, start) for t in blue) / len(blue)
        change = self.step * (red_result - 1.0 / (1.0 + 10.0 ** ((b - r) / 400.0)))
        for team in red:
            rating[team] = rating.get(team, start) + change
        for team in blue:
            rating[team] = rating.get(team, start) - change
        for team in {*red, *blue}:
            self.matches[team] = self.matches.get(team, 0) + 1


def elo_ratings(raw: DataFrame, start: float = START, step: float = STEP) -> DataFrame:
    """Final rating and number of rated matches per ``year, event, team``.

    Every match counts once, by its latest posting, and in the order of these
    postings, then of ``level`` and ``match``.  Matches without two known
    scores of zero or more, or with an empty side, are not rated.  A team
    that fills two slots moves twice but played one match.
    """

    def side(slots: tuple[str, ...]):
        return F.filter(F.array(*slots), lambda t: t.isNotNull())

    rated = (
        latest_matches(raw)
        .where((F.col("redscore") >= 0) & (F.col("bluescore") >= 0))
        .select(
            "year", "event", "posted_at", "level", "match",
            side(RED_SLOTS).alias("red"),
            side(BLUE_SLOTS).alias("blue"),
            ((F.signum(F.col("redscore") - F.col("bluescore")) + 1) / 2).alias("red_result"),
        )
        .where((F.size("red") > 0) & (F.size("blue") > 0))
    )
    schema = pa.schema([("year", pa.string()), ("event", pa.string()), ("team", pa.string()),
                        ("rating", pa.float64()), ("matches", pa.int64())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        event, state = None, EventRatings(start, step)

        def finished() -> pa.RecordBatch:
            n = len(state.rating)
            columns = [[event[0]] * n, [event[1]] * n, list(state.rating), list(state.rating.values()),
                       [state.matches[t] for t in state.rating]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("year", "event", "red", "blue", "red_result"))
            for year, code, red, blue, red_result in zip(*columns):
                if event != (year, code):
                    if event:
                        yield finished()
                    event, state = (year, code), EventRatings(start, step)
                state.play(red, blue, red_result)
        if event:
            yield finished()

    return (
        rated.repartition("year", "event")
        .sortWithinPartitions("year", "event", "posted_at", "level", "match")
        .mapInArrow(fold, RATING_SCHEMA)
    )
