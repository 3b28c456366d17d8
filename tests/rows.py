"""Small hand-built raw inputs for tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from ridelake import schemas as S

WEATHER_DDL = ", ".join(f"{c} string" for c in S.WEATHER_SOURCE_COLUMNS)


def trip(
    request: datetime,
    licence: str = "HV0003",
    base: str = "B00001",
    origin: str | None = None,
    pu: int = 1,
    do: int = 2,
    miles: float = 1.5,
    fare: float = 10.0,
    wait_s: int = 60,
    secs: int = 600,
    release: str | None = None,
    **extra,
) -> dict:
    pickup = request + timedelta(seconds=wait_s)
    row = {
        "hvfhs_license_num": licence,
        "dispatching_base_num": base,
        "originating_base_num": origin,
        "request_datetime": request,
        "on_scene_datetime": None,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=secs),
        "PULocationID": pu,
        "DOLocationID": do,
        "trip_miles": miles,
        "trip_time": secs,
        "base_passenger_fare": fare,
        "tolls": 0.0,
        "bcf": 0.25,
        "sales_tax": 0.9,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "tips": 1.0,
        "driver_pay": 7.5,
        "shared_request_flag": "N",
        "shared_match_flag": "N",
        "access_a_ride_flag": "N",
        "wav_request_flag": "N",
        "wav_match_flag": "N",
        "release_month": release or request.strftime("%Y-%m"),
    }
    row.update(extra)
    return row


def trips_df(spark, rows: list[dict]):
    cols = [c.split(" ")[0] for c in S.RAW_TRIP_SCHEMA_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], S.RAW_TRIP_SCHEMA_DDL)


def obs(date: str, time: str | None, temp: str | None = "45 °F", cond: str | None = "Fair", hum: str = "80 %",
        wind_speed: str = "7 mph") -> tuple:
    return (date, time, temp, "40 °F", hum, "NW", wind_speed, "0 mph", "29.92 in", "0.0 in", cond)


def weather_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, WEATHER_DDL)
