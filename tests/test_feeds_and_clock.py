"""Feeds that share a table, wall-clock hours in any session time zone, and loops that must settle."""

from __future__ import annotations

from datetime import datetime

import pytest
from rows import obs, trip, trips_df, weather_df

from ridelake import schemas as S
from ridelake.operators import graph as G
from ridelake.plans import insights as I
from ridelake.plans import model as M
from ridelake.streaming import trips as T


def test_a_second_feed_loses_and_doubles_nothing(spark, tmp_path):
    table = str(tmp_path / "trip")
    january = [trip(datetime(2023, 1, 5, 8, i)) for i in range(5)]
    february = [trip(datetime(2023, 2, 5, 8, i)) for i in range(4)]

    def load(rows, feed):
        T.append_fact_batch(trips_df(spark, rows).select(*S.TRIP_SOURCE_COLUMNS), table, 0, feed)
        stored = [r.trip_id for r in spark.read.parquet(table).select("trip_id").collect()]
        assert len(stored) == len(set(stored))
        return len(stored)

    assert load(january, "first") == 5
    assert load(january + february, "second") == 9
    assert load(january + february, "second") == 9  # a replayed batch


def test_gaps_follow_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        weather = M.weather_table(weather_df(spark, [obs("2023-03-12", t) for t in ("12:51 AM", "1:51 AM", "4:51 AM")]), validate=False)
        trips = M.clean_trips(trips_df(spark, [trip(datetime(2023, 3, 12, 2, 30))]))
        gaps = {r["missing_hour"]: r["trips"] for r in I.weather_coverage_gaps(trips, weather).collect()}
        assert gaps == {"2023-03-12 02": 1, "2023-03-12 03": 0}
        assert [r["hour"] for r in I.rain_demand_lift(trips, weather).orderBy("hour").collect()] == list(range(24))
        full = M.datetime_table_extended(trips_df(spark, [trip(datetime(2023, 3, 12, 2, 30), wait_s=0, secs=0)])).collect()
        assert {r["full_datetime"] for r in full} == {"2023-03-12 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unsettled_ranks_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 2.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        G.pagerank(edges, max_iter=2)
