"""Jobs that plan around a load or a season: what a reload changes, which
files have holes, where events lie, cheaper airports and new venues."""

import datetime as dt
import json
import math
import random

import pytest

from compare import assert_matches_sql, assert_same_rows, duck_rows
from fieldhouse.operators.feeds import team_listing_changes
from fieldhouse.operators.nearest import pairs_closer
from fieldhouse.operators.quality import load_gaps
from fieldhouse.operators.sites import new_venue_sites
from fieldhouse.plans import feeds, quality, travel, venues
from fieldhouse.schemas import RAW_TEAMS

CASES = [
    (feeds.event_location_repair, feeds.EVENT_LOCATION_REPAIR_SQL),
    (feeds.team_listing_changes, feeds.TEAM_LISTING_CHANGES_SQL),
    (quality.match_load_gaps, quality.MATCH_LOAD_GAPS_SQL),
    (travel.nearby_airport_savings, travel.NEARBY_AIRPORT_SAVINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def test_airport_savings_are_mirrored(spark, tables):
    rows = {(r.airport, r.alternative): r for r in travel.nearby_airport_savings(spark, tables, 400.0).collect()}
    assert rows
    for (a, b), r in rows.items():
        back = rows[b, a]
        assert (r.miles, r.shared, r.airport_fare, r.alternative_fare) == (
            back.miles, back.shared, back.alternative_fare, back.airport_fare)
        assert r.cheaper + back.cheaper <= r.shared


def test_load_gaps_of_made_up_files(spark):
    keys = ["2017AA_qm1", "2017aa_qm01", "2017aa_qm4", "2017aa_qm0", "2017aa_f1m1", "2017aa_f1m1", "2017aa_f1m2",
            "2017aa_fm3", "2017aa_sf1m9", "2017aa_qm99999999999999999999", "2017aa-qm2", "2016aa_qm3", "2017zz_qm1", None]
    raw = spark.createDataFrame([(k,) for k in keys], "matchid string")
    listed = spark.createDataFrame([(2017, "aa"), (2017, "AA"), (2017, "bb")], "event_season int, event_code string")
    got = sorted(tuple(r) for r in load_gaps(listed, raw).collect())
    assert got == [(2017, "aa", 2, 4, 2, 2), (2017, "bb", 0, None, None, 0)]


def test_changes_use_the_hit_fetched_last(spark):
    """Made-up pages: a later page, and a later hit on it, replace earlier ones."""
    def page(page_id, day, *docs):
        hits = [{"_id": "x", "_source": {"team_type": "FRC", "fk_program_seasons": "251", **d}} for d in docs]
        return page_id, "teams", dt.datetime(2018, 1, day), json.dumps({"took": 1, "hits": {"total": 9, "hits": hits}})

    one = {"team_number_yearly": "1", "team_nickname": "Robots ", "location": [{"lat": 1.0, "lon": 2.0}]}
    pages = spark.createDataFrame([
        page(9, 1, {**one, "team_nickname": "old"}),
        page(2, 2, {**one, "team_nickname": "older hit"}, one, {"team_nickname": "no number"}),
        page(1, 2, {**one, "team_nickname": "smaller page"}, {"team_number_yearly": "2"}, {"team_number_yearly": "3"}),
    ], "page_id long, index_name string, fetched_at timestamp, body string")
    base = {"team_type": "FRC", "fk_program_seasons": "251"}
    names = [p.split(" ")[0] for p in RAW_TEAMS.split(", ")]
    stored = [
        {**base, "team_number_yearly": "1", "team_nickname": "Robots", "lat": 1.0, "lon": 2.5},
        {**base, "team_number_yearly": "3"},
        {**base, "team_number_yearly": "4"},
    ]
    teams = spark.createDataFrame([tuple(t.get(n) for n in names) for t in stored], RAW_TEAMS)
    got = sorted(tuple(r) for r in team_listing_changes(pages, teams).collect())
    assert got == [
        ("1", "251", "changed", ["lon", "team_nickname"]), ("2", "251", "added", []), ("4", "251", "removed", []),
    ]
    assert {r.change for r in team_listing_changes(pages.limit(0), teams).collect()} == {"removed"}


def miles(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.sin((mo - lo) / 2) ** 2 * math.cos(la) * math.cos(lb)
    return 7926.3352 * math.asin(math.sqrt(min(h, 1.0)))


def plain_sites(teams, events, candidates, k):
    """Choose sites by trying every candidate for every team."""
    if not events:
        return []
    left, out = [min(miles(t, e) for e in events) for t in teams], []
    while len(out) < k:
        gains = [(round(-sum(max(0.0, d - miles(t, c)) for t, d in zip(teams, left)), 6), c) for c in candidates]
        saved, site = min(gains, default=(0.0, None))
        if saved >= 0:
            break
        after = [min(d, miles(t, site)) for t, d in zip(teams, left)]
        out.append((len(out) + 1, *site, sum(x < d for x, d in zip(after, left)), sum(left) - sum(after)))
        left = after
    return out


def assert_sites(got, expected):
    assert [tuple(r)[:4] for r in got] == [r[:4] for r in expected]
    assert [r.miles_saved for r in got] == pytest.approx([r[4] for r in expected], abs=1e-5)


def test_sites_equal_trying_every_venue(spark, tables):
    located = "lat IS NOT NULL AND lon IS NOT NULL"
    teams = duck_rows(tables, f"SELECT lat, lon FROM team_profiles WHERE countrycode = 'US' AND {located}")
    events = duck_rows(tables, f"SELECT lat, lon FROM event_listings WHERE ({venues.ELIGIBLE_WHERE}) AND {located}")
    known = duck_rows(tables, f"SELECT DISTINCT lat, lon FROM event_listings WHERE {located}")
    assert_sites(venues.new_venue_sites(spark, tables).collect(), plain_sites(teams, events, known, 10))


def test_no_event_gives_no_site(spark, tables):
    teams, events = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("team_profiles", "event_listings"))
    assert new_venue_sites(teams, events.where("event_subtype_moniker = 'Off-Season'")).collect() == []
    assert new_venue_sites(teams.limit(0), events).collect() == []


def test_pairs_closer_equal_all_pairs(spark):
    rng = random.Random(3)

    def place():
        return rng.choice([rng.uniform(-90, 90), 47 + rng.random() / 9, 90.0]), rng.choice([rng.uniform(-180, 180), 180.0, -180.0])

    points = [(*place(), rng.choice([0.0, 0.5, 1.0, 4.0, 90.0, 700.0, 5000.0, 12450.7, 12451.0])) for _ in range(150)]
    cands = [place() for _ in range(80)]
    got = pairs_closer(
        spark.createDataFrame(points, "lat double, lon double, reach double"),
        spark.createDataFrame(cands, "clat double, clon double"),
    )
    expected = [(*p, *c, miles(p[:2], c)) for p in points for c in cands if miles(p[:2], c) < p[2]]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_search_for_closer_places_is_compiled(spark):
    """Where code cannot be compiled, Spark goes on with slow, interpreted expressions."""
    points = spark.createDataFrame([(40.0, -75.0, 90.0)], "lat double, lon double, reach double")
    cands = spark.createDataFrame([(40.5, -75.0), (44.0, -75.0)], "clat double, clon double")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert [r.clat for r in pairs_closer(points, cands).collect()] == [40.5]
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
