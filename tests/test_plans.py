"""Physical plans: pruned scans, no Python evaluation, aggregation before joins, bounded top-k."""

from __future__ import annotations

import pytest

from ridelake import jobs as J
from ridelake.plans import approximate as AP
from ridelake.plans import model as M
from ridelake.sources import raw as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = ["trips_by_condition", "trip_share_by_condition", "revenue_by_condition", "avg_trip_by_condition",
            "trips_by_condition_hour", "trips_by_condition_hour_as_written", "total_trips",
            "revenue_by_affiliation", "revenue_by_affiliation_as_written", "trips_by_weekday",
            "trips_by_weekday_as_written", "top_pickup_zones", "dim_weather", "dim_datetime",
            "zone_pair_flows", "hourly_demand_weather", "weekday_hour_matrix", "trip_anomaly_report"]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(J, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trip_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(J.trips_by_condition(spark, sf001))
    trip_scans = [line for line in plan.splitlines() if "fhv_trips" in line and "ReadSchema" in line]
    assert trip_scans
    for line in trip_scans:
        schema = line.split("ReadSchema: ")[1]
        for unused in ("release_month", "wav_request_flag", "access_a_ride_flag", "on_scene_datetime"):
            assert unused not in schema


def test_weather_scan_prunes_unused_columns(spark, sf001):
    plan = _plan(M.weather_table(R.read_weather(spark, sf001), validate=False))
    line = [x for x in plan.splitlines() if "weather_obs" in x and "ReadSchema" in x][0]
    for unused in ("dew_point", "pressure", "precip", "wind_gust"):
        assert unused not in line.split("ReadSchema: ")[1]


def test_top_zones_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(J.top_pickup_zones(spark, sf001))


def test_weather_join_broadcasts_a_checked_small_side(spark, sf001):
    trips = M.clean_trips(R.read_trips(spark, sf001))
    weather = M.weather_table(R.read_weather(spark, sf001), validate=False)
    plan = _plan(AP.with_condition(trips, weather))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_analyses_join_per_key_rows_not_trips(spark, sf001):
    # The fact side of the weather join is a per-hour aggregate: the join input
    # sits above an aggregate, so no per-trip row crosses the join shuffle.
    df = J.trips_by_condition(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [weather" in plan[join_at:]
