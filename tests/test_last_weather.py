"""The last observation before a request, against a plain search through all observations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ridelake.plans import model as M
from ridelake.plans.last_weather import trips_with_last_weather
from rows import obs, trip, trips_df, weather_df

DAY = datetime(2023, 3, 11, 18)  # the next morning skips an hour where clocks change


def _clock(at: datetime) -> str:
    return at.strftime("%I:%M %p")


@pytest.mark.parametrize("age", [timedelta(hours=3), timedelta(minutes=50), timedelta(0), timedelta(minutes=150)])
def test_matches_a_plain_search(spark, age):
    draw = random.Random(7)
    seen = {}
    weather = []
    for _ in range(30):
        at = DAY + timedelta(minutes=draw.randrange(0, 1800, 10))
        temp, cond = draw.choice([None, 40, 41]), draw.choice([None, "Fair", "Rain"])
        weather.append(obs(f"{at:%Y-%m-%d}", _clock(at), temp=None if temp is None else f"{temp} °F", cond=cond))
        rank = (temp is not None, temp or 0, cond is not None, cond or "")
        own = (rank, temp, cond)
        seen[at] = min(seen.get(at, own), own, key=lambda s: s[0])
    weather += [weather[0], obs("2023-03-33", "1:51 PM"), obs("2023-03-11", None)]
    rows = [trip(DAY + timedelta(minutes=draw.randrange(-60, 2200, 5), seconds=draw.choice([0, 0, 59])), fare=float(n)) for n in range(150)]
    rows += [rows[0], trip(DAY, request_datetime=None, fare=-1.0)]
    got = trips_with_last_weather(M.distinct_trips(trips_df(spark, rows)), weather_df(spark, weather), age).collect()
    assert len(got) == 151
    for r in got:
        before = [at for at in seen if r.request_datetime and at <= r.request_datetime <= at + age]
        want = (max(before), seen[max(before)][2], seen[max(before)][1]) if before else (None, None, None)
        assert (r.observed_at, r.condition, r.temperature) == want


def test_without_observations_no_trip_is_lost(spark):
    trips = M.distinct_trips(trips_df(spark, [trip(DAY)]))
    none = weather_df(spark, [])
    assert [tuple(r)[-3:] for r in trips_with_last_weather(trips, none).collect()] == [(None, None, None)]
    assert trips_with_last_weather(trips.limit(0), none).count() == 0
    with pytest.raises(ValueError):
        trips_with_last_weather(trips, none, timedelta(hours=-1))
