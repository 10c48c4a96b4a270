import csv
import datetime as dt
import glob
import json
import os

import duckdb
import pytest

from compare import assert_matches_sql, assert_same_rows
from fieldhouse.operators.feeds import EVENT_LISTING_FIELDS, TEAM_LISTING_FIELDS
from fieldhouse.plans import feeds as FP


def _pages(root):
    return duckdb.sql(
        f"SELECT page_id, index_name, body FROM read_parquet('{root}/search_pages.parquet')"
    ).fetchall()


def _hits(root, index=None):
    for page_id, idx, body in _pages(root):
        if index and idx != index:
            continue
        for h in json.loads(body)["hits"]["hits"]:
            yield page_id, idx, h


def _first_loc(src):
    loc = src.get("location") or []
    return (loc[0].get("lat"), loc[0].get("lon")) if loc and loc[0] is not None else (None, None)


CASES = [
    (FP.flatten_event_feed, FP.FLATTEN_EVENT_FEED_SQL),
    (FP.geocode_events, FP.GEOCODE_EVENTS_SQL),
    (FP.export_geocoded_event_feed, FP.GEOCODED_FEED_SQL),
    (FP.feed_listing_reconcile, FP.FEED_LISTING_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def test_hit_locations(spark, tables):
    expected = []
    for page_id, idx, h in _hits(tables):
        src = h["_source"]
        key = src.get("team_number_yearly") if idx == "teams" else src.get("event_code")
        expected.append((page_id, idx, h["_id"], key, *_first_loc(src)))
    assert_same_rows(FP.search_hit_locations(spark, tables).collect(), expected)


def _sort_nulls_last(rows, i):
    return sorted(rows, key=lambda r: (r[i] is None, r[i] or ""))


def test_season_teams_export(spark, tables, tmp_path):
    expected = []
    for _, _, h in _hits(tables, "teams"):
        s = h["_source"]
        if s.get("team_type") == "FRC" and s.get("fk_program_seasons") in ("247", "249", "251", "253"):
            row = [s.get("countryCode") if f == "countrycode" else s.get(f) for f in TEAM_LISTING_FIELDS[:-2]]
            expected.append((*row, *_first_loc(s)))
    out = str(tmp_path / "teams")
    got = FP.export_season_teams(spark, tables, out=out).collect()
    assert [r.team_number_yearly for r in got] == [r[0] for r in _sort_nulls_last(expected, 0)]
    assert_same_rows(got, expected)
    with_header = sorted(glob.glob(os.path.join(out, "*.csv")))
    lines = [row for f in with_header for row in csv.reader(open(f, newline="", encoding="utf-8"))]
    assert lines[0] == list(TEAM_LISTING_FIELDS)
    assert len([r for r in lines if r != list(TEAM_LISTING_FIELDS)]) == len(expected)


def test_season_events_export(spark, tables, tmp_path):
    expected = []
    lo, hi = dt.date(2017, 1, 20), dt.date(2017, 8, 20)
    for _, _, h in _hits(tables, "events"):
        s = h["_source"]
        end = s.get("date_end")
        end = dt.date.fromisoformat(end[:10]) if end else None
        if s.get("event_type") == "FRC" and end is not None and lo <= end <= hi:
            expected.append(s.get("event_name"))
    got = FP.export_season_events(spark, tables, out=str(tmp_path / "ev")).collect()
    assert [r.event_name for r in got] == sorted(expected, key=lambda n: (n is None, n or ""))
    assert tuple(got[0].asDict()) == EVENT_LISTING_FIELDS if got else True
    with pytest.raises(ValueError):
        FP.export_season_events(spark, tables, year=None, out=str(tmp_path / "none"))
