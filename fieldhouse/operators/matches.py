"""Match table and team results.

Raw match rows hold a key, six alliance slots (three red, three blue) and
the two alliance scores.  Everything here is a narrow projection or one
aggregation keyed by team, so each job costs at most one shuffle, and the
map-side partial aggregate keeps heavy teams from skewing it.

Rules shared by every job:

* a row counts only when its key parses (see ``functions.keys``);
* team values are compared as exact strings; a NULL slot is not a team;
* repeated rows and later corrections all count, like the raw table does;
* an alliance wins when its score is strictly greater than the other's, so
  ties and NULL scores give no winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.keys import KEY_PARTS, key_part, key_parses
from fieldhouse.operators.graph import connected_components

RED_SLOTS = ("red1", "red2", "red3")
BLUE_SLOTS = ("blue1", "blue2", "blue3")
SLOTS = RED_SLOTS + BLUE_SLOTS


def red_won() -> Column:
    return F.coalesce(F.col("redscore") > F.col("bluescore"), F.lit(False))


def blue_won() -> Column:
    return F.coalesce(F.col("bluescore") > F.col("redscore"), F.lit(False))


def parse_match_keys(raw: DataFrame, truncate_match: bool = False) -> DataFrame:
    """Keep rows whose key parses and add ``year, event, level, match``.

    With ``truncate_match`` the match number keeps one digit (``m12`` -> ``m1``).
    """
    parts = {p: key_part("matchid", p) for p in KEY_PARTS}
    if truncate_match:
        parts["match"] = F.substring(parts["match"], 1, 2)
    return raw.where(key_parses("matchid")).withColumns(parts)


def with_alliances(matches: DataFrame) -> DataFrame:
    """Add ``redteams``, ``blueteams`` and ``allteams`` in slot order, NULLs kept."""
    return matches.withColumns(
        {
            "redteams": F.array(*RED_SLOTS),
            "blueteams": F.array(*BLUE_SLOTS),
            "allteams": F.array(*SLOTS),
        }
    )


def with_winner(matches: DataFrame) -> DataFrame:
    """Add ``winner``: the slots of the higher-scoring alliance, else NULL."""
    return matches.withColumn(
        "winner",
        F.when(F.col("redscore") > F.col("bluescore"), F.array(*RED_SLOTS)).when(
            F.col("bluescore") > F.col("redscore"), F.array(*BLUE_SLOTS)
        ),
    )


MATCH_TABLE_COLUMNS = (
    "matchid",
    "year",
    "event",
    "level",
    "match",
    "redteams",
    "blueteams",
    "allteams",
    "winner",
)


def build_matches(raw: DataFrame, truncate_match: bool = False) -> DataFrame:
    """The parsed match table: key parts, team arrays and the winner."""
    return (
        raw.transform(parse_match_keys, truncate_match)
        .transform(with_alliances)
        .transform(with_winner)
        .select(*MATCH_TABLE_COLUMNS)
    )


def slot_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per slot of each match row: ``team``, ``side``, ``won`` and the
    alliance scores as ``score`` / ``conceded``, plus the ``keep`` columns.

    NULL slots are kept (as NULL teams); callers drop them where a NULL is not
    a team.
    """
    rw, bw = red_won(), blue_won()
    slots = [
        F.struct(
            F.col(s).alias("team"),
            F.lit("red" if s in RED_SLOTS else "blue").alias("side"),
            (rw if s in RED_SLOTS else bw).alias("won"),
            F.col("redscore" if s in RED_SLOTS else "bluescore").alias("score"),
            F.col("bluescore" if s in RED_SLOTS else "redscore").alias("conceded"),
        )
        for s in SLOTS
    ]
    return parsed.select(*keep, F.inline(F.array(*slots)))


def latest_matches(raw: DataFrame) -> DataFrame:
    """One row per match of an event: ``year, event, level, match``, the slots,
    scores and posting time of its latest posting.

    Postings at the same time are ranked by red score, blue score and then the
    slots, each the greater first and NULL last, so repeats and the order in
    which rows arrive never matter.  The winner is an aggregate and folds
    map-side, however often a match is posted.
    """
    ordered = F.struct("posted_at", "redscore", "bluescore", *SLOTS)
    latest = parse_match_keys(raw).groupBy(*KEY_PARTS).agg(F.max(ordered).alias("w"))
    return latest.select(*KEY_PARTS, "w.*")


def event_visits(raw: DataFrame) -> DataFrame:
    """The distinct ``year, event, team`` that played, over parsed rows."""
    return slot_rows(parse_match_keys(raw), keep=("year", "event")).where(F.col("team").isNotNull()).select(
        "year", "event", "team"
    ).distinct()


def event_champions(raw: DataFrame) -> DataFrame:
    """The alliance that won more matches of an event's finals (levels such as
    ``f1``) than the other, with all teams that stood on its side.

    Every match counts once, by its latest posting.  Events without finals, or
    with as many wins on both sides, give no row.
    """
    finals = latest_matches(raw).where(F.col("level").rlike(r"\Af[0-9]+\z"))
    slots = F.array(*[
        F.struct(F.col(r).alias("red"), F.col(b).alias("blue"), F.lit(i == 0).alias("first"))
        for i, (r, b) in enumerate(zip(RED_SLOTS, BLUE_SLOTS))
    ])

    def won(side: Column) -> Column:
        return F.count(F.when(side & F.col("first"), F.lit(1)))

    per_event = (
        finals.select("year", "event", red_won().alias("red_won"), blue_won().alias("blue_won"), F.inline(slots))
        .groupBy("year", "event")
        .agg(
            won(F.col("red_won")).alias("red_wins"),
            won(F.col("blue_won")).alias("blue_wins"),
            F.collect_set("red").alias("reds"),
            F.collect_set("blue").alias("blues"),
        )
        .where(F.col("red_wins") != F.col("blue_wins"))
    )
    red = F.col("red_wins") > F.col("blue_wins")
    return per_event.select(
        "year",
        "event",
        F.when(red, F.lit("red")).otherwise(F.lit("blue")).alias("alliance"),
        F.greatest("red_wins", "blue_wins").alias("wins"),
        F.least("red_wins", "blue_wins").alias("losses"),
        F.sort_array(F.when(red, F.col("reds")).otherwise(F.col("blues"))).alias("teams"),
    )


def team_plays(raw: DataFrame) -> DataFrame:
    """Slot occurrences per team over parsed rows; NULL slots form a NULL team."""
    return (
        slot_rows(parse_match_keys(raw))
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def team_wins(raw: DataFrame) -> DataFrame:
    """Winner-array occurrences per team; a NULL slot of a winning alliance
    forms a NULL team."""
    return (
        slot_rows(parse_match_keys(raw))
        .where("won")
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def team_records(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Plays and wins per real (non-NULL) team, optionally per ``by`` keys,
    from a single pass over the slots."""
    return (
        slot_rows(parse_match_keys(raw), keep=by)
        .where(F.col("team").isNotNull())
        .groupBy(*by, "team")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.col("won").cast("long")).alias("wins"),
        )
    )


def _pct(wins: str = "wins", plays: str = "plays") -> Column:
    return F.col(wins).cast("double") / F.col(plays) * F.lit(100.0)


def win_pct(raw: DataFrame, min_plays: int = 30, include_winless: bool = False) -> DataFrame:
    """Win percentage for teams with more than ``min_plays`` plays.

    Teams without a win are left out unless ``include_winless``.
    """
    rec = team_records(raw).where(F.col("plays") > min_plays)
    if not include_winless:
        rec = rec.where(F.col("wins") >= 1)
    return rec.select(
        "team",
        _pct().alias("win_pct"),
        F.col("plays").alias("matches"),
        F.col("wins").alias("match_wins"),
    )


def top_win_pct(raw: DataFrame, k: int = 25, min_plays: int = 30) -> DataFrame:
    """The ``k`` highest win percentages, ties by team."""
    return win_pct(raw, min_plays).orderBy(F.desc("win_pct"), F.asc("team")).limit(k)


def bottom_win_pct(
    raw: DataFrame, k: int = 25, min_plays: int = 30, include_winless: bool = False
) -> DataFrame:
    """The ``k`` lowest win percentages, ties by team."""
    return (
        win_pct(raw, min_plays, include_winless)
        .orderBy(F.asc("win_pct"), F.asc("team"))
        .limit(k)
    )


def top_wins(raw: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` teams with most wins, no minimum of plays, ties by team."""
    return (
        team_wins(raw)
        .where(F.col("team").isNotNull())
        .orderBy(F.desc("wins"), F.asc("team"))
        .limit(k)
    )


def season_leaderboard(raw: DataFrame, min_plays: int = 10) -> DataFrame:
    """Win percentage per team and year, with a dense rank within the year.

    The rank is computed over the distinct (year, win_pct) values only and
    joined back.  Their number is bounded by the distinct wins/plays
    fractions, not by the number of teams, so no task ever holds a whole
    season of teams.
    """
    rec = (
        team_records(raw, by=("year",))
        .where(F.col("plays") > min_plays)
        .withColumn("win_pct", _pct())
    )
    ranks = (
        rec.select("year", "win_pct")
        .distinct()
        .withColumn(
            "rank",
            F.dense_rank().over(Window.partitionBy("year").orderBy(F.desc("win_pct"))),
        )
    )
    return rec.join(ranks, ["year", "win_pct"]).select(
        "year", "team", "plays", "wins", "win_pct", F.col("rank").cast("int").alias("rank")
    )


def _scored() -> Column:
    return (
        F.col("redscore").isNotNull()
        & F.col("bluescore").isNotNull()
        & (F.col("redscore") >= 0)
        & (F.col("bluescore") >= 0)
    )


def event_level_summary(raw: DataFrame) -> DataFrame:
    """Per year, event and level: matches, unscored, ties, wins per side and
    the mean winning margin over decided matches.

    A NULL or -1 score marks the match unscored.
    """
    unscored = (
        F.col("redscore").isNull()
        | F.col("bluescore").isNull()
        | (F.col("redscore") == -1)
        | (F.col("bluescore") == -1)
    )
    scored = ~unscored
    decided = scored & (F.col("redscore") != F.col("bluescore"))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (
        parse_match_keys(raw)
        .groupBy("year", "event", "level")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            n(unscored).alias("unscored"),
            n(scored & (F.col("redscore") == F.col("bluescore"))).alias("ties"),
            n(scored & (F.col("redscore") > F.col("bluescore"))).alias("red_wins"),
            n(scored & (F.col("bluescore") > F.col("redscore"))).alias("blue_wins"),
            F.avg(F.when(decided, F.abs(F.col("redscore") - F.col("bluescore")))).alias(
                "avg_margin"
            ),
        )
    )


def alliance_side_advantage(raw: DataFrame) -> DataFrame:
    """Share of decided matches won by red, per year and level."""
    decided = _scored() & (F.col("redscore") != F.col("bluescore"))
    return (
        parse_match_keys(raw)
        .where(decided)
        .groupBy("year", "level")
        .agg(
            F.count(F.lit(1)).alias("decided"),
            F.count(F.when(F.col("redscore") > F.col("bluescore"), F.lit(1))).alias("red_wins"),
        )
        .withColumn("red_share", F.col("red_wins").cast("double") / F.col("decided"))
    )


def team_event_participation(raw: DataFrame) -> DataFrame:
    """Per year, event and team: plays, wins and the last posting time."""
    return (
        slot_rows(parse_match_keys(raw), keep=("year", "event", "posted_at"))
        .where(F.col("team").isNotNull())
        .groupBy("year", "event", "team")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.col("won").cast("long")).alias("wins"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def head_to_head(raw: DataFrame) -> DataFrame:
    """Meetings and wins for every ordered pair of opposing teams.

    Each match row yields at most 3 x 3 opposing pairs in both orders, so the
    expansion per row is bounded; the partial aggregate folds repeats before
    the shuffle.
    """
    rw, bw = red_won(), blue_won()
    pairs = []
    for r in RED_SLOTS:
        for b in BLUE_SLOTS:
            pairs.append(
                F.struct(
                    F.col(r).alias("team"),
                    F.col(b).alias("opponent"),
                    rw.alias("team_won"),
                    bw.alias("opponent_won"),
                )
            )
            pairs.append(
                F.struct(
                    F.col(b).alias("team"),
                    F.col(r).alias("opponent"),
                    bw.alias("team_won"),
                    rw.alias("opponent_won"),
                )
            )
    return (
        parse_match_keys(raw)
        .select(F.inline(F.array(*pairs)))
        .where(
            F.col("team").isNotNull()
            & F.col("opponent").isNotNull()
            & (F.col("team") != F.col("opponent"))
        )
        .groupBy("team", "opponent")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.sum(F.col("team_won").cast("long")).alias("team_wins"),
            F.sum(F.col("opponent_won").cast("long")).alias("opponent_wins"),
        )
    )


def _alliance_pairs(slots: tuple[str, ...], won: Column) -> Column:
    """Unordered pairs of the distinct non-NULL teams of one alliance."""
    teams = F.sort_array(F.array_distinct(F.filter(F.array(*slots), lambda x: x.isNotNull())))
    return F.array(
        *[
            F.struct(
                F.get(teams, i).alias("team_a"),
                F.get(teams, j).alias("team_b"),
                won.alias("won"),
            )
            for i, j in ((0, 1), (0, 2), (1, 2))
        ]
    )


def alliance_partner_counts(raw: DataFrame) -> DataFrame:
    """How often each pair of teams shared an alliance, and how often it won."""
    parsed = parse_match_keys(raw).select(
        F.concat(
            _alliance_pairs(RED_SLOTS, red_won()), _alliance_pairs(BLUE_SLOTS, blue_won())
        ).alias("pairs")
    )
    # ``get`` past the end of an array returns NULL, so pairs from alliances
    # with fewer than three distinct teams are dropped here.
    return (
        parsed.select(F.inline("pairs"))
        .where(F.col("team_b").isNotNull())
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("together"),
            F.sum(F.col("won").cast("long")).alias("wins"),
        )
    )


def team_score_stats(raw: DataFrame) -> DataFrame:
    """Per team over scored matches: count, mean and best alliance score and
    mean score conceded."""
    return (
        slot_rows(parse_match_keys(raw).where(_scored()))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("scored_matches"),
            F.avg("score").alias("avg_score"),
            F.max("score").alias("max_score"),
            F.avg("conceded").alias("avg_conceded"),
        )
    )


def approx_teams_per_event(raw: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct teams and exact parsed rows per year and event.

    Teams are counted with mergeable HyperLogLog sketches (``2**lg_k``
    registers, about 1.6% relative error at the default); small counts are
    held exactly by the sketch's list and set modes.  Sketches fold
    map-side, so a championship event with a large share of the rows costs
    no more shuffle than any other.
    """
    # Every parsed row yields exactly six slot rows (NULL slots included), so
    # one aggregate over the slots gives both the sketch and the row count;
    # the sketch skips NULL slots.  It takes hashes, as it would also skip
    # a team without a name.
    return (
        slot_rows(parse_match_keys(raw), keep=("year", "event"))
        .groupBy("year", "event")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("team").isNotNull(), F.xxhash64("team")), lg_k)).cast("long").alias("teams"),
            (F.count(F.lit(1)) / 6).cast("long").alias("rows"),
        )
    )


def team_components(raw: DataFrame) -> DataFrame:
    """Teams grouped into components linked by playing in one match row.

    Each row links its distinct teams to the row's smallest team, which
    keeps the edge list linear in the rows; the component label is the
    smallest team string of the component.
    """
    teams = F.array_distinct(F.filter(F.array(*SLOTS), lambda x: x.isNotNull()))
    per_row = parse_match_keys(raw).select(teams.alias("t")).where(F.size("t") > 0)
    hub = F.array_min("t")
    edges = per_row.select(hub.alias("u"), F.explode("t").alias("v")).where(F.col("u") != F.col("v")).distinct()
    nodes = per_row.select(F.explode("t").alias("node")).distinct()
    labels = connected_components(edges, nodes)
    sizes = runtime.lookup_side(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labels.join(sizes, "component").select(F.col("node").alias("team"), "component", "size")
