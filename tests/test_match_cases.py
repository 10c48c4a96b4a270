"""Hand-computed match cases: key parsing, winners, plays and wins."""

from fieldhouse.operators import matches as M
from fieldhouse.schemas import RAW_MATCHES

# Invented match rows: red slots, blue slots and scores.
ROWS = [
    ("2030aa_qm1", "t1", "t2", "t3", "t4", "t5", "t6", 50, 40),
    ("2030aa_qm12", "t1", "t4", "t5", "t2", "t3", "t6", 30, 30),
    ("2030aa2_sf1m2", "t2", "t5", "t6", "t1", "t3", "t4", 10, 20),
    ("2030bb_f1m1", "t1", "t2", None, "t4", "t5", "t6", 9, 3),
    ("2030bb_qm3", "t1", "t2", "t3", "t4", "t5", "t6", None, 7),
    ("junk", "t4", "t5", "t6", "t1", "t2", "t3", 1, 0),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_MATCHES)


def test_key_parts(spark):
    got = {
        r.matchid: (r.year, r.event, r.level, r.match)
        for r in M.parse_match_keys(raw(spark)).collect()
    }
    assert got == {
        "2030aa_qm1": ("2030", "aa", "q", "m1"),
        "2030aa_qm12": ("2030", "aa", "q", "m12"),
        "2030aa2_sf1m2": ("2030", "aa2", "sf1", "m2"),
        "2030bb_f1m1": ("2030", "bb", "f1", "m1"),
        "2030bb_qm3": ("2030", "bb", "q", "m3"),
    }
    short = {r.matchid: r.match for r in M.parse_match_keys(raw(spark), True).collect()}
    assert short["2030aa_qm12"] == "m1"


def test_plays_and_wins(spark):
    plays = {r.team: r.plays for r in M.team_plays(raw(spark)).collect()}
    assert plays == {"t1": 5, "t2": 5, "t3": 4, "t4": 5, "t5": 5, "t6": 5, None: 1}
    wins = {r.team: r.wins for r in M.team_wins(raw(spark)).collect()}
    assert wins == {"t1": 3, "t2": 2, "t3": 2, "t4": 1, None: 1}
    assert sum(plays.values()) == 6 * 5


def test_win_pct_thresholds(spark):
    pct = {r.team: r.win_pct for r in M.win_pct(raw(spark), min_plays=0).collect()}
    assert pct == {"t1": 60.0, "t2": 40.0, "t3": 50.0, "t4": 20.0}
    assert "t3" not in {r.team for r in M.win_pct(raw(spark), min_plays=4).collect()}
    winless = {r.team: r.win_pct for r in M.win_pct(raw(spark), 0, True).collect()}
    assert winless["t5"] == 0.0 and winless["t6"] == 0.0


def test_winner_arrays(spark):
    got = {r.matchid: r.winner for r in M.with_winner(raw(spark)).collect()}
    assert got["2030aa_qm1"] == ["t1", "t2", "t3"]
    assert got["2030aa_qm12"] is None
    assert got["2030aa2_sf1m2"] == ["t1", "t3", "t4"]
    assert got["2030bb_f1m1"] == ["t1", "t2", None]
    assert got["2030bb_qm3"] is None
