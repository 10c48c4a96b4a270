import pytest

from compare import assert_matches_sql
from fieldhouse.operators import travel as T
from fieldhouse.plans import fares as FP
from fieldhouse.plans import travel as TP

CASES = [
    (TP.active_airports, TP.ACTIVE_AIRPORTS_SQL),
    (TP.served_airports, TP.SERVED_AIRPORTS_SQL),
    (TP.nearest_team_airport, TP.NEAREST_TEAM_AIRPORT_SQL),
    (TP.nearest_event_airport, TP.NEAREST_EVENT_AIRPORT_SQL),
    (TP.airport_catchment, TP.AIRPORT_CATCHMENT_SQL),
    (TP.team_event_flight_costs, TP.TEAM_EVENT_FLIGHT_COSTS_SQL),
    (TP.flight_cost_lookup, TP.FLIGHT_COST_LOOKUP_SQL),
    (TP.cheapest_event_per_team, TP.CHEAPEST_EVENT_PER_TEAM_SQL),
    (TP.fare_distance_model, TP.FARE_DISTANCE_MODEL_SQL),
    (TP.flight_cost_with_estimate, TP.FLIGHT_COST_WITH_ESTIMATE_SQL),
    (TP.event_travel_budget, TP.EVENT_TRAVEL_BUDGET_SQL),
    (TP.team_event_distances, TP.TEAM_EVENT_DISTANCES_SQL),
    (TP.team_travel_burden, TP.TEAM_TRAVEL_BURDEN_SQL),
    (TP.build_event_airport_table, TP.EVENT_AIRPORT_TABLE_SQL),
    (TP.build_team_airport_table, TP.TEAM_AIRPORT_TABLE_SQL),
    (FP.route_avg_fare, FP.ROUTE_AVG_FARE_SQL),
    (FP.route_fare_by_carrier, FP.ROUTE_FARE_BY_CARRIER_SQL),
    (FP.route_weighted_fare, FP.ROUTE_WEIGHTED_FARE_SQL),
    (FP.route_fare_quarterly, FP.ROUTE_FARE_QUARTERLY_SQL),
    (FP.airport_departures, FP.AIRPORT_DEPARTURES_SQL),
    (FP.unknown_fare_airports, FP.UNKNOWN_FARE_AIRPORTS_SQL),
    (FP.route_fare_reconcile, FP.ROUTE_FARE_RECONCILE_SQL),
    (FP.approx_heavy_routes, FP.HEAVY_ROUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", [
    (TP.team_event_flight_costs, TP.TEAM_EVENT_FLIGHT_COSTS_SQL),
    (TP.flight_cost_with_estimate, TP.FLIGHT_COST_WITH_ESTIMATE_SQL),
    (TP.cheapest_event_per_team, TP.CHEAPEST_EVENT_PER_TEAM_SQL),
    (TP.event_travel_budget, TP.EVENT_TRAVEL_BUDGET_SQL),
])
def test_costs_need_no_airport_pairs(spark, data_root, monkeypatch, job, sql):
    """Airports grow with the tables, so their pairs would outgrow the fares."""
    def no_pairs(*args, **kwargs):
        raise AssertionError("all pairs of airports are built")

    monkeypatch.setattr(T, "pair_table", no_pairs)
    root = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, root), root, sql)


def test_fare_outliers(spark, tables):
    got = FP.route_fare_outliers(spark, tables).collect()
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW fare_markets AS SELECT * FROM read_parquet('{tables}/fare_markets.parquet')")
    for r in got:
        fares = sorted(
            x[0] for x in con.execute(
                "SELECT mktfare FROM fare_markets WHERE origin = ? AND dest = ? AND mktfare IS NOT NULL",
                [r.origin, r.dest],
            ).fetchall()
        )
        assert len(fares) == r.fares
        assert r.median_fare in fares
        rank = fares.index(r.median_fare)
        assert abs(rank - 0.5 * len(fares)) <= max(1, 0.01 * len(fares)) + fares.count(r.median_fare)
        assert r.outliers == sum(1 for f in fares if f >= 10 * r.median_fare) > 0


def test_sampled_origin_means_within_bound(spark, data_root):
    import os

    root = os.path.join(data_root, "sf0.1")
    got = {r.origin: (r.rows, r.est_fare) for r in FP.approx_origin_fare_means(spark, root).collect()}
    import duckdb

    con = duckdb.connect()
    exact = con.execute(
        f"""SELECT origin, count(*), avg(mktfare), count(mktfare) FROM read_parquet('{root}/fare_markets.parquet')
            GROUP BY origin HAVING count(mktfare) >= 1000"""
    ).fetchall()
    assert set(got) == {o for o, *_ in exact}
    within = sum(1 for o, n, mean, _ in exact if got[o][0] == n and abs(got[o][1] - mean) <= 0.02 * abs(mean))
    assert within >= 0.95 * len(exact)
    # The means come from samples, so hardly any can equal the exact one.
    assert sum(abs(got[o][1] - mean) < 1e-9 for o, _, mean, _ in exact) < 0.1 * len(exact)


def test_route_quantiles_within_rank_tolerance(spark, tables):
    import bisect

    import duckdb

    got = {(r.origin, r.dest): (r.fares, r.p50, r.p90) for r in FP.approx_route_fare_quantiles(spark, tables).collect()}
    rows = duckdb.connect().execute(
        f"""SELECT origin, dest, list(mktfare ORDER BY mktfare) FROM read_parquet('{tables}/fare_markets.parquet')
            WHERE mktfare IS NOT NULL GROUP BY origin, dest"""
    ).fetchall()
    assert len(rows) == len(got)
    for origin, dest, fares in rows:
        n, p50, p90 = got[(origin, dest)]
        assert n == len(fares)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.9, p90)):
            lo, hi = bisect.bisect_left(fares, v), bisect.bisect_right(fares, v)
            assert lo < hi, "the estimate is one of the route's fares"
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_fare_check_written_beside_snapshot(spark, tables, tmp_path):
    import os

    snap = str(tmp_path / "fare_markets")
    FP.unknown_fare_airports(spark, tables, fare_snapshot=snap)
    assert os.path.isdir(snap + "_airport_check")
