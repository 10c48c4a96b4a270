"""Graph, rating and model jobs against brute-force versions."""

from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.keys import MATCH_KEY_PATTERN
from fieldhouse.operators.graph import connected_components
from fieldhouse.operators.matches import BLUE_SLOTS, RED_SLOTS
from fieldhouse.operators.outcome import fit_outcome_model
from fieldhouse.plans import models as MP


def _con(root):
    con = duckdb.connect()
    for t in ("match_rows", "fare_markets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _parsed_rows(root):
    return _con(root).execute(
        f"""SELECT regexp_extract(matchid, '{MATCH_KEY_PATTERN}', 1), regexp_extract(matchid, '{MATCH_KEY_PATTERN}', 2),
                   regexp_extract(matchid, '{MATCH_KEY_PATTERN}', 3), red1, red2, red3, blue1, blue2, blue3, redscore, bluescore
            FROM match_rows WHERE regexp_matches(matchid, '{MATCH_KEY_PATTERN}')"""
    ).fetchall()


def test_components_equal_union_find(spark, tables):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in _parsed_rows(tables):
        teams = [t for t in row[3:9] if t is not None]
        for t in teams:
            parent.setdefault(t, t)
        for t in teams[1:]:
            a, b = find(teams[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    expected = {t: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for t in g}
    got = {r.team: (r.component, r.size) for r in MP.team_connectivity_components(spark, tables).collect()}
    assert got == expected


def test_hops_equal_bfs(spark, tables):
    rows = _con(tables).execute("SELECT origin, dest, mktfare FROM fare_markets").fetchall()
    counts = defaultdict(int)
    adj = defaultdict(set)
    for o, d, f in rows:
        counts[o] += 1
        if f is not None:
            adj[o].add(d)
    source = sorted(counts, key=lambda o: (-counts[o], o))[0]
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r.airport: r.hops for r in MP.airport_hop_distance(spark, tables).collect()}
    assert got == dist


@pytest.mark.parametrize("broadcast_rows", [None, 0])
def test_one_very_large_component(spark, monkeypatch, broadcast_rows):
    """A centre with 20,000 neighbours, a chain that ends in it, and a pair
    of its own, with and without broadcast lookups."""
    if broadcast_rows is not None:
        monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", broadcast_rows)
    star = spark.range(1000, 21000).select(F.lit(500).cast("long").alias("u"), F.col("id").alias("v"))
    chain = spark.createDataFrame([(500, 30), (30, 20), (20, 10), (7, 8)], "u long, v long")
    edges = star.unionByName(chain)
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    sizes = {r.component: r["count"] for r in connected_components(edges, nodes).groupBy("component").count().collect()}
    assert sizes == {10: 20_004, 7: 2}


def test_ratings_equal_dense_least_squares(spark, tables):
    events = defaultdict(list)
    for y, e, level, *slots, rs, bs in _parsed_rows(tables):
        if level == "q" and rs is not None and bs is not None and rs >= 0 and bs >= 0 and None not in slots:
            events[(y, e)].append((slots[:3], rs))
            events[(y, e)].append((slots[3:], bs))
    got = {(r.year, r.event, r.team): (r.rating, r.equations) for r in MP.team_offensive_rating(spark, tables).collect()}
    n_expected = 0
    for (y, e), eqs in events.items():
        teams = sorted({t for ts, _ in eqs for t in ts})
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(eqs), len(teams)))
        b = np.zeros(len(eqs))
        for k, (ts, score) in enumerate(eqs):
            for t in ts:
                a[k, idx[t]] += 1
            b[k] = score
        x = np.linalg.lstsq(a, b, rcond=None)[0]
        for t in teams:
            n_expected += 1
            rating, equations = got[(y, e, t)]
            assert rating == pytest.approx(x[idx[t]], rel=1e-6, abs=1e-6)
            assert equations == sum(1 for ts, _ in eqs if t in ts)
    assert len(got) == n_expected


def test_outcome_model_learns_strong_teams(spark):
    """Made-up seasons in which team strength decides nine matches of ten."""
    draw = np.random.default_rng(5)
    rows = []
    for n in range(3000):
        teams = [int(t) for t in draw.choice(60, 6, replace=False)]
        red = sum(teams[:3]) > sum(teams[3:])
        red ^= bool(draw.random() < 0.1)
        year = 2014 + n % 4
        rows.append((f"{year}aa_qm{n}", *(f"frc{t}" for t in teams), 50 if red else 20, 20 if red else 50))
    # Unplayed matches have scores of -1 and must not count as decided.
    rows += [(f"2017aa_qm{n}", *(f"frc{t}" for t in range(6)), 10, -1) for n in range(5000, 5400)]
    raw = spark.createDataFrame(rows, f"matchid string, {', '.join(f'{s} string' for s in RED_SLOTS + BLUE_SLOTS)}, redscore int, bluescore int")
    res = fit_outcome_model(raw).first()
    assert res.train_rows + res.test_rows == 3000
    assert res.accuracy > res.majority_accuracy + 0.1 and res.auc > 0.7


def test_event_strength_matches_sql(spark, tables):
    from compare import assert_matches_sql

    assert_matches_sql(MP.event_strength_of_schedule(spark, tables), tables, MP.EVENT_STRENGTH_SQL)
