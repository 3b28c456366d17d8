"""Laws that tie the analyses together, checked on the odd tables."""

from __future__ import annotations

import os

import pytest

from ridelake import jobs as J


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _total(df, col):
    return sum(r[col] for r in df.collect())


def test_weekday_counts_sum_to_the_fact(spark, odd):
    total = J.total_trips(spark, odd).first().total_trips
    assert _total(J.trips_by_weekday(spark, odd), "total_trips") == total


def test_weather_join_loses_exactly_the_unmatched_hours(spark, odd):
    total = J.total_trips(spark, odd).first().total_trips
    matched = _total(J.trips_by_condition(spark, odd), "trips")
    lost = _total(J.unmatched_weather_hours(spark, odd), "trips")
    assert matched + lost == total
    assert _total(J.trips_by_condition_hour(spark, odd), "num_trips") == matched


def test_shares_sum_to_a_hundred(spark, odd):
    shares = [r.trips_percentage for r in J.trip_share_by_condition(spark, odd).collect()]
    assert abs(sum(shares) - 100.0) <= 0.01 * len(shares)


def test_hourly_series_lists_every_weather_hour(spark, odd):
    series = J.hourly_demand_weather(spark, odd).collect()
    hours = J.dim_weather(spark, odd).count()
    assert len(series) == hours == len({r.weather_id for r in series})
    assert sum(r.trips for r in series) == _total(J.trips_by_condition(spark, odd), "trips")
    assert all((r.avg_miles is None) == (r.trips == 0) for r in series)
