"""Physical plan checks: pruned and filtered scans, no Cartesian products
where a bounded broadcast or an equi-join is intended, and no row-at-a-time
Python functions."""

import pytest

from fieldhouse.plans import fares, league, travel, venues


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fare_scan_reads_only_needed_columns(spark, data_root):
    root = f"{data_root}/sf0.001"
    plan = _plan(fares.route_weighted_fare(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<origin:string,dest:string,bulkfare:double,passengers:string,mktfare:double>" in scan
    assert "GreaterThan(mktfare,0.0)" in scan and "EqualTo(bulkfare,0.0)" in scan


@pytest.mark.parametrize(
    "job",
    [venues.nearest_event_per_team, venues.venue_capacity_report, travel.team_event_flight_costs,
     travel.cheapest_event_per_team, travel.nearest_team_airport],
)
def test_no_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [league.best_win_rate_report, league.head_to_head, venues.venue_capacity, travel.team_event_flight_costs,
     fares.approx_route_fare_quantiles],
)
def test_no_python_functions(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_nearest_search_broadcasts_candidates(spark, data_root):
    plan = _plan(venues.nearest_event_per_team(spark, f"{data_root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" in plan


@pytest.mark.parametrize("job", [fares.approx_origin_fare_means, fares.route_fare_outliers])
def test_fare_rows_are_not_shuffled_by_hub(spark, data_root, job):
    """Only aggregates move: each shuffle sits on a partial aggregate."""
    lines = _plan(job(spark, f"{data_root}/sf0.001")).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles and all("partial_" in lines[i + 1] for i in shuffles)
    assert sum("fare_markets" in line for line in lines) == 1


def test_flight_cost_rows_stay_in_place(spark, data_root):
    plan = _plan(travel.team_event_flight_costs(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(origin" not in plan and "hashpartitioning(dest" not in plan
    assert "hashpartitioning(airport" not in plan


def test_single_route_is_filtered_in_the_scan(spark, data_root):
    root = f"{data_root}/sf0.001"
    team = travel.nearest_team_airport(spark, root).where("airport IS NOT NULL").first()[0]
    event = travel.nearest_event_airport(spark, root).where("airport IS NOT NULL").first()[0]
    plan = _plan(travel.flight_cost_lookup(spark, root, team, event))
    assert "EqualTo(origin," in plan and "EqualTo(dest," in plan
