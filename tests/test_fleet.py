"""Trips under way at the same moment, against a count at every second of interest."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ridelake.plans import model as M
from ridelake.plans.fleet import peak_trips_under_way
from rows import trip, trips_df


def test_peaks_match_a_plain_count(spark):
    draw = random.Random(4)
    start = datetime(2023, 3, 11)
    rows = []
    for _ in range(120):
        at = start + timedelta(minutes=draw.randrange(0, 4000, 20))
        rows.append(trip(at, licence=draw.choice(["HV0003", "HV0005", None]), wait_s=0, secs=60 * draw.choice([0, 20, 40, 1440, 9000, -20]), fare=draw.random()))
    rows += [rows[0], trip(start, dropoff_datetime=None), trip(start, pickup_datetime=None),
             trip(start + timedelta(days=30), licence="HV0009", wait_s=0, secs=86400)]  # ends at a midnight
    spans = {(r["hvfhs_license_num"], r["pickup_datetime"], r["dropoff_datetime"], r["base_passenger_fare"]) for r in rows if r["pickup_datetime"] and r["dropoff_datetime"]}
    want: dict = {}
    for licence in {s[0] for s in spans}:
        own = [s for s in spans if s[0] == licence and s[2] > s[1]]
        moment = min(s[1] for s in own).replace(hour=0, minute=0)
        while moment < max(s[2] for s in own):
            n = sum(s[1] <= moment < s[2] for s in own)
            if n > want.get((moment.date(), licence), (0,))[0]:
                want[moment.date(), licence] = (n, moment)
            moment += timedelta(minutes=20)
    got = peak_trips_under_way(M.distinct_trips(trips_df(spark, rows))).collect()
    assert {(r.trip_date, r.hvfhs_license_num): (r.peak, r.peak_time) for r in got} == want and len(got) == len(want)
    assert peak_trips_under_way(M.distinct_trips(trips_df(spark, rows).limit(0))).count() == 0
