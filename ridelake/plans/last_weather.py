"""The weather last observed before each trip's request.

The weather table keeps one observation per clock hour, so trips in an hour
without one drop out of every join to it. Here each trip looks back instead, up
to a stated age, at the exact times of all observations.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators.relational import checked_broadcast, first_by_key
from ridelake.plans import model as M


def timed_observations(obs: DataFrame) -> DataFrame:
    """One observation per wall-clock minute that has any, with the minute as ``observed_at``.

    Rows with an invalid date or clock are left out. Of several in a minute the
    one with the smallest temperature, humidity, wind speed and condition counts,
    NULLs first.
    """
    valid = M.parse_weather(obs).where(F.col("_date_ok") & F.col("_time_ok"))
    clock = F.make_dt_interval(F.lit(0), F.col("_hour"), F.col("_minute"))
    timed = valid.select(
        (F.try_to_date("date", "yyyy-MM-dd").cast("timestamp_ntz") + clock).alias("observed_at"),
        *[X.strip_unit(F.col(c)).alias(c) for c in ("temperature", "humidity", "wind_speed")], "condition")
    order = ["temperature", "humidity", "wind_speed", "condition"]
    return first_by_key(timed, keys=["observed_at"], order=order, payload=order)


def trips_with_last_weather(trips: DataFrame, obs: DataFrame, greatest_age: timedelta = timedelta(hours=3)) -> DataFrame:
    """Distinct trips, each with the latest observation at or before its request.

    An observation older than ``greatest_age`` does not count; a trip without one,
    or without a request time, keeps NULLs. A NULL measure of the observation
    stays NULL.

    Each clock hour gets the list of the observations that its requests may look
    back to, at most one per minute of that span. A trip therefore meets one row
    of the weather side, whatever the number of observations, and the trips are
    neither sorted nor multiplied.
    """
    if greatest_age < timedelta(0):
        raise ValueError("greatest_age must not be negative")
    age = F.lit(greatest_age)
    reach = math.ceil(greatest_age / timedelta(hours=1))
    seen = timed_observations(obs).select("observed_at", "condition", "temperature")
    later = F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("later")
    hours = seen.select("*", later).groupBy(
        X.hour_key(F.col("observed_at") + F.make_dt_interval(F.lit(0), F.col("later"))).alias("request_hour")
    ).agg(F.sort_array(F.collect_list(F.struct("observed_at", "condition", "temperature"))).alias("seen"))

    asked = F.col("request_datetime")
    usable = F.filter("seen", lambda o: (o["observed_at"] <= asked) & (o["observed_at"] + age >= asked))
    joined = trips.join(checked_broadcast(hours), X.hour_key(asked) == F.col("request_hour"), "left")
    last = joined.select(*S.TRIP_SOURCE_COLUMNS, F.try_element_at(usable, F.lit(-1)).alias("last"))
    return last.select(*S.TRIP_SOURCE_COLUMNS, "last.observed_at", "last.condition", "last.temperature")


# Reference SQL (DuckDB): an as-of join to the observations of single minutes.
TRIPS_WITH_LAST_WEATHER_SQL = f"""WITH {M.WEATHER_CTE_SQL},
seen AS (
  SELECT CAST(weather_id || ':' || lpad(CAST(minute AS VARCHAR), 2, '0') || ':00' AS TIMESTAMP) AS observed_at, condition, temperature
  FROM weather_clean
  QUALIFY row_number() OVER (PARTITION BY weather_id, minute ORDER BY temperature NULLS FIRST, humidity NULLS FIRST,
                             wind_speed NULLS FIRST, condition NULLS FIRST) = 1),
trips AS (SELECT DISTINCT {", ".join(S.TRIP_SOURCE_COLUMNS)} FROM fhv_trips),
matched AS (SELECT trips.*, seen.* FROM trips ASOF LEFT JOIN seen ON trips.request_datetime >= seen.observed_at)
SELECT {", ".join(S.TRIP_SOURCE_COLUMNS)},
       CASE WHEN recent THEN observed_at END AS observed_at, CASE WHEN recent THEN condition END AS condition,
       CASE WHEN recent THEN temperature END AS temperature
FROM (SELECT *, observed_at + INTERVAL 3 HOUR >= request_datetime AS recent FROM matched)"""
