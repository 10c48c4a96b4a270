"""Offensive ratings: per event, team contributions whose alliance sums fit
the alliance scores in least squares.

Each qualification match gives two equations (red teams' ratings sum to
the red score, blue's to the blue score).  The design matrix has one row
per equation, which grows with the matches, so it is never gathered.
Instead Spark sums the normal equations ``A'A`` and ``A'b`` per event as an
ordinary distributed aggregate (each equation contributes at most 3 x 3
entries).  Their size depends only on the number of teams at the event.
A grouped pandas function then solves each event's small system for the
minimum-norm least-squares solution.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.operators.matches import BLUE_SLOTS, RED_SLOTS, SLOTS, parse_match_keys

RATING_SCHEMA = "year string, event string, team string, rating double"


def _sides(raw: DataFrame) -> DataFrame:
    """One row per equation: the alliance's three slots and its score."""
    usable = parse_match_keys(raw).where(
        (F.col("level") == "q") & (F.col("redscore") >= 0) & (F.col("bluescore") >= 0)
    )
    for s in SLOTS:
        usable = usable.where(F.col(s).isNotNull())
    sides = F.array(
        F.struct(F.array(*RED_SLOTS).alias("teams"), F.col("redscore").alias("score")),
        F.struct(F.array(*BLUE_SLOTS).alias("teams"), F.col("bluescore").alias("score")),
    )
    return usable.select("year", "event", F.inline(sides))


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["i"]).union(pdf["j"].dropna()))
    index = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    ata = np.zeros((n, n))
    atb = np.zeros(n)
    gram = pdf[pdf["kind"] == "a"]
    ata[gram["i"].map(index).to_numpy(), gram["j"].map(index).to_numpy()] = gram["value"].to_numpy()
    rhs = pdf[pdf["kind"] == "b"]
    atb[rhs["i"].map(index).to_numpy()] = rhs["value"].to_numpy()
    # Minimum-norm solution of the normal equations, which is the
    # minimum-norm least-squares solution of the full system.
    x = np.linalg.pinv(ata, rcond=1e-12, hermitian=True) @ atb
    return pd.DataFrame(
        {"year": pdf["year"].iloc[0], "event": pdf["event"].iloc[0], "team": teams, "rating": x}
    )


def offensive_ratings(raw: DataFrame) -> DataFrame:
    """Per year, event and team: the rating and the team's equation count.

    Summing over every ordered pair of slots of an equation gives ``A'A``
    directly (a team in two slots contributes 2 x 2), and summing the score
    over every slot gives ``A'b``; both fold map-side per event.
    """
    sides = _sides(raw)
    pairs = F.flatten(F.transform("teams", lambda a: F.transform("teams", lambda b: F.struct(a.alias("i"), b.alias("j")))))
    gram = (
        sides.select("year", "event", F.inline(pairs))
        .groupBy("year", "event", "i", "j")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select("year", "event", F.lit("a").alias("kind"), "i", "j", "value")
    )
    slots = sides.select("year", "event", "score", F.explode("teams").alias("i"))
    rhs = (
        slots.groupBy("year", "event", "i")
        .agg(F.sum(F.col("score").cast("double")).alias("value"))
        .select("year", "event", F.lit("b").alias("kind"), "i", F.lit(None).cast("string").alias("j"), "value")
    )
    counts = (
        sides.select("year", "event", F.explode(F.array_distinct("teams")).alias("team"))
        .groupBy("year", "event", "team")
        .agg(F.count(F.lit(1)).alias("equations"))
    )
    ratings = gram.unionByName(rhs).groupBy("year", "event").applyInPandas(_solve, RATING_SCHEMA)
    return ratings.join(counts, ["year", "event", "team"]).select("year", "event", "team", "rating", "equations")
