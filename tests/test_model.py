"""Table builders on small hand-built sources, odd rows included."""

from __future__ import annotations

from datetime import datetime

import pytest

from ridelake.operators.quality import DataQualityError
from ridelake.plans import model as M
from rows import obs, trip, trips_df, weather_df


def test_weather_table_parses_and_keeps_one_row_per_hour(spark):
    rows = [
        obs("2023-01-05", "1:51 PM", "45 °F", "Fair"),
        obs("2023-01-05", "1:51 PM", "45 °F", "Fair"),          # exact repeat
        obs("2023-01-05", "1:05 PM", "44 °F", "Light Rain"),    # earlier in the same hour: wins
        obs("2023-01-05", "12:51 AM", "30 °F", "Cloudy"),
        obs("2023-01-05", "12:51 pm", "50 °F", "Fair"),         # lower case meridiem
        obs("2023-01-05", "13:51", "50 °F", "Fair"),            # no meridiem: rejected
        obs("2023-06-33", "2:51 PM", "70 °F", "Fair"),          # not a calendar date: rejected
        obs("2023-01-06", None, "70 °F", "Fair"),               # no clock: rejected
        obs("2023-01-06", "3:51 AM", None, None, "--", "calm"),  # NULL measures stay NULL
    ]
    got = {r.weather_id: r for r in M.weather_table(weather_df(spark, rows)).collect()}
    assert sorted(got) == ["2023-01-05 00", "2023-01-05 12", "2023-01-05 13", "2023-01-06 03"]
    assert (got["2023-01-05 13"].temperature, got["2023-01-05 13"].condition) == (44, "Light Rain")
    assert (got["2023-01-05 00"].time, got["2023-01-05 00"].temperature) == ("00", 30)
    r = got["2023-01-06 03"]
    assert (r.temperature, r.humidity, r.wind_speed, r.condition) == (None, None, None, None)
    rejects = {(r.date, r.time): r.reason for r in M.weather_rejects(weather_df(spark, rows)).collect()}
    assert rejects == {
        ("2023-01-05", "13:51"): "bad_time",
        ("2023-06-33", "2:51 PM"): "bad_date",
        ("2023-01-06", None): "bad_time",
    }


def test_weather_table_validates(spark):
    with pytest.raises(DataQualityError):
        M.weather_table(weather_df(spark, [obs(None, "1:51 PM")]))


def test_fact_trip_dedups_fills_and_numbers(spark):
    t0 = datetime(2023, 1, 31, 23, 59, 30)
    rows = [
        trip(t0, origin=None, base="B00001", release="2023-02"),      # late row of the February release
        trip(t0, origin=None, base="B00001", release="2023-03"),      # resent: same 20 columns
        trip(t0, origin="B00001", base="B00001"),                     # equal only after the fill: both stay
        trip(datetime(2023, 2, 1, 0, 0), pu=88),
        trip(datetime(2023, 2, 1, 0, 0), pu=88),                      # exact repeat
        trip(datetime(2023, 2, 1, 10, 59, 59), do=0, miles=0.0, fare=-5.0),
    ]
    fact = M.fact_trip_table(trips_df(spark, rows)).orderBy("trip_id").collect()
    assert [r.trip_id for r in fact] == [1, 2, 3, 4]
    assert [r.originating_base_num for r in fact[:2]] == ["B00001", "B00001"]
    assert [r.weather for r in fact] == ["2023-01-31 23", "2023-01-31 23", "2023-02-01 00", "2023-02-01 10"]
    assert [(r.year, r.month) for r in fact] == [(2023, 1), (2023, 1), (2023, 2), (2023, 2)]
    assert M.clean_trips(trips_df(spark, rows)).count() == 4


def test_fact_trip_refuses_null_licence_and_missing_columns(spark):
    rows = [trip(datetime(2023, 1, 1, 1), licence=None)]
    with pytest.raises(DataQualityError):
        M.fact_trip_table(trips_df(spark, rows)).collect()
    with pytest.raises(DataQualityError):
        M.fact_trip_table(trips_df(spark, [trip(datetime(2023, 1, 1, 1))]).drop("tips")).collect()
    with pytest.raises(DataQualityError):
        M.fact_trip_table(trips_df(spark, [trip(datetime(2023, 1, 1, 1))]).limit(0)).collect()


def test_calendar_tables(spark):
    t = datetime(2023, 1, 7, 9, 30)
    rows = [trip(t, wait_s=0, secs=0), trip(t, pu=5)]
    raw = trips_df(spark, rows)
    cal = M.datetime_table(raw).collect()
    stamps = sorted(r.datetime_id for r in cal)
    assert stamps == sorted({t, datetime(2023, 1, 7, 9, 31), datetime(2023, 1, 7, 9, 41)})
    first = [r for r in cal if r.datetime_id == t][0]
    assert (first.year, first.month, first.dom, first.dow, first.hour, first.minute, first.is_weekend) == (
        2023, 1, 7, 7, 9, 30, 1,
    )
    assert M.datetime_table_as_written(raw).count() == 6
    m = {r.t: r.m for r in M.datetime_multiplicity(raw).collect()}
    assert m[t] == 2 + 2  # two requests at t, plus the drop-off of the zero-length trip twice
    ext = [r for r in M.datetime_table_extended(raw).collect() if r.datetime_id == t][0]
    assert (ext.full_datetime, str(ext.date), ext.week, ext.day_name) == ("2023-01-07 09:30:00", "2023-01-07", 1, "Sat")


def test_licence_table(spark):
    bases = spark.createDataFrame(
        [("HV0003", "B1", "Alpha", "Brand"), ("HV0003", "B1", "Alpha", "Brand"), ("HV0003", "B2", "Beta", "Brand")],
        "hv_license_number string, license_number string, base_name string, affiliation string",
    )
    out = M.licence_table(bases)
    assert out.columns == ["hv_license_number", "base_num", "base_name", "affiliation"]
    assert out.count() == 2
    assert M.licence_affiliations(bases).count() == 1
