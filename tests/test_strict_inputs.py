"""Inputs that must fail a job, or be kept, rather than lose data.  All
values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fieldhouse.functions.keys import key_parses
from fieldhouse.operators import matches as M
from fieldhouse.operators import outcome
from fieldhouse.operators.quality import write_checked_matches
from fieldhouse.sources.csv_files import day_of, read_inferred

MATCH = "matchid string, red1 string, red2 string, red3 string, blue1 string, blue2 string, blue3 string, redscore int, bluescore int, posted_at timestamp"
TEAMS = ("frc1", "frc2", "frc3", "frc4", "frc5", "frc6")


def test_only_whole_dates_convert(spark):
    texts = ["2017-03-01", "2017-03-01T10:00:00", "2017-03-01 10:00", "2017-03-01xyz", "2017-03-011", "2017-13-01", "2017-03-01T25:00", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in rows.select("i", day_of(F.col("t")).cast("string").alias("d")).collect()}
    assert got == {i: "2017-03-01" if i < 3 else None for i in range(len(texts))}


def test_an_override_that_does_not_fit_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,n\n01a,1\n02b,2\n")
    assert read_inferred(spark, str(tmp_path), {"n": "string"}).count() == 2
    with pytest.raises(Exception, match="(?i)malformed"):
        read_inferred(spark, str(tmp_path), {"code": "int"}).collect()


def test_keys_may_hold_line_breaks(spark):
    assert spark.createDataFrame([("2017wa\nab_q\nm12",)], "k string").where(key_parses("k")).count() == 1


def test_quarantine_of_clean_rows_is_empty(spark, tmp_path):
    raw = spark.createDataFrame([("2017waab_qm1", *TEAMS, 3, 2, None)], MATCH)
    clean, bad = write_checked_matches(raw, str(tmp_path / "checked"))
    assert clean.count() == 1 and bad.count() == 0 and "reason" in bad.columns


def test_unplayed_matches_do_not_train(spark):
    raw = spark.createDataFrame([("2017waab_qm1", *TEAMS, -1, 2, None), ("2017waab_qm2", *TEAMS, 3, 2, None)], MATCH)
    assert outcome.match_features(raw).count() == 1


def test_a_team_without_a_name_counts(spark):
    raw = spark.createDataFrame([("2017waab_qm1", "", *TEAMS[1:], 3, 2, None)], MATCH)
    assert [r.teams for r in M.approx_teams_per_event(raw).collect()] == [6]
