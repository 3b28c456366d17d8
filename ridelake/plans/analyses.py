"""The nine lake analyses: demand, revenue and trip length by weather, time, operator and place.

Each takes fact trips (as :func:`ridelake.plans.model.clean_trips` gives them,
with or without ``trip_id``) and the dimensions it needs.

Plan shape: trips are first aggregated by the join key (weather hour, licence,
zone or timestamp) with partial aggregation, and only those small per-key rows
are joined to the dimension. No fact-sized row is shuffled for a join, and the
dimension is never broadcast blindly: adaptive execution picks the join from
the measured size of the per-key rows.

Every analysis has a DuckDB statement over the raw tables stating the same
result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators.relational import share_of_total, top_k
from ridelake.plans.model import FACT_CTE_SQL, WEATHER_CTE_SQL, licence_affiliations


def mean_of_long(c: Column) -> Column:
    """Mean of an integer column with an exact sum; NULLs skipped."""
    return F.sum(c).cast("double") / F.count(c)


def by_weather_hour(trips: DataFrame, weather: DataFrame, partial: list[Column]) -> DataFrame:
    """Per-hour aggregates of trips joined to the weather row of that hour.

    ``partial`` are aggregates over trips grouped by their weather key; the
    result carries them with the hour's condition (and other weather columns).
    Trips whose hour has no weather row drop out.
    """
    hourly = trips.groupBy("weather").agg(*partial)
    return hourly.join(weather, hourly["weather"] == weather["weather_id"], "inner").drop("weather")


def trips_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per weather condition of the request hour; a NULL condition is its own group."""
    joined = by_weather_hour(trips, weather, [F.count(F.lit(1)).alias("n")])
    return joined.groupBy("condition").agg(F.sum("n").cast("long").alias("trips"))


def trip_share_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per condition and their percentage of all weather-matched trips."""
    counts = trips_by_condition(trips, weather).withColumnRenamed("trips", "trips_count")
    return share_of_total(counts, "trips_count", "trips_percentage")


def revenue_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Sum of the seven passenger money terms per condition; a trip with a NULL term adds nothing."""
    joined = by_weather_hour(trips, weather, [F.sum(X.money_total(S.REVENUE_TERMS)).alias("rev")])
    return joined.groupBy("condition").agg(F.sum("rev").cast("double").alias("total_revenue"))


def avg_trip_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean distance and duration per condition (NULLs skipped)."""
    joined = by_weather_hour(
        trips,
        weather,
        [
            F.sum(X.money(F.col("trip_miles"))).alias("miles"),
            F.count("trip_miles").alias("n_miles"),
            F.sum("trip_time").alias("secs"),
            F.count("trip_time").alias("n_time"),
        ],
    )
    return joined.groupBy("condition").agg(
        (F.sum("miles").cast("double") / F.sum("n_miles")).alias("avg_miles"),
        (F.sum("secs").cast("double") / F.sum("n_time")).alias("avg_time"),
    )


def trips_by_condition_hour(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per condition and request hour; the hour is read off the weather key."""
    joined = by_weather_hour(trips, weather, [F.count(F.lit(1)).alias("n")])
    return (
        joined.groupBy("condition", F.substring("weather_id", 12, 2).cast("int").alias("hour"))
        .agg(F.sum("n").cast("long").alias("num_trips"))
    )


def trips_by_condition_hour_as_written(trips: DataFrame, weather: DataFrame, multiplicity: DataFrame) -> DataFrame:
    """The condition-by-hour count as first written: each matched trip counts m times.

    m is the number of as-written calendar rows at its request time (see
    :func:`ridelake.plans.model.datetime_multiplicity`). Trips are counted per
    request timestamp first, so the join is between per-timestamp rows only.
    """
    per_ts = trips.groupBy("request_datetime", "weather").agg(F.count(F.lit(1)).alias("c"))
    weighted = per_ts.join(multiplicity, per_ts["request_datetime"] == multiplicity["t"], "inner").select(
        "weather", F.hour("t").alias("hour"), (F.col("c") * F.col("m")).alias("w")
    )
    hourly = weighted.groupBy("weather", "hour").agg(F.sum("w").alias("w"))
    joined = hourly.join(weather, hourly["weather"] == weather["weather_id"], "inner")
    return (
        joined.groupBy("condition", "hour")
        .agg(F.sum("w").cast("long").alias("num_trips"))
        .where(F.col("num_trips") > 0)
    )


def total_trips(trips: DataFrame) -> DataFrame:
    """Size of the trip fact."""
    return trips.agg(F.count(F.lit(1)).cast("long").alias("total_trips"))


def _revenue_per_licence(trips: DataFrame) -> DataFrame:
    return trips.groupBy("hvfhs_license_num").agg(F.sum(X.money_total(S.REVENUE_WITH_PAY_TERMS)).alias("rev"))


def revenue_by_affiliation(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Eight-term revenue (driver pay included) per operator brand, each trip once."""
    per_licence = _revenue_per_licence(trips)
    brands = licence_affiliations(bases)
    joined = per_licence.join(brands, per_licence["hvfhs_license_num"] == brands["hv_license_number"], "inner")
    return joined.groupBy("affiliation").agg(F.sum("rev").cast("double").alias("total_revenue"))


def revenue_by_affiliation_as_written(trips: DataFrame, licences: DataFrame) -> DataFrame:
    """Per-brand revenue as first written: a trip counts once per base row of its licence."""
    per_licence = _revenue_per_licence(trips)
    joined = per_licence.join(licences, per_licence["hvfhs_license_num"] == licences["hv_license_number"], "inner")
    return joined.groupBy("affiliation").agg(F.sum("rev").cast("double").alias("total_revenue"))


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday (1 = Sunday)."""
    return (
        trips.groupBy(F.dayofweek("pickup_datetime").alias("dow"))
        .agg(F.count(F.lit(1)).cast("long").alias("total_trips"))
        .where(F.col("dow").isNotNull())
    )


def trips_by_weekday_as_written(trips: DataFrame, multiplicity: DataFrame) -> DataFrame:
    """Weekday count as first written: a trip counts m times, m = calendar rows at its pickup time."""
    per_ts = trips.groupBy("pickup_datetime").agg(F.count(F.lit(1)).alias("c"))
    joined = per_ts.join(multiplicity, per_ts["pickup_datetime"] == multiplicity["t"], "inner")
    return (
        joined.groupBy(F.dayofweek("t").alias("dow"))
        .agg(F.sum(F.col("c") * F.col("m")).cast("long").alias("total_trips"))
        .where(F.col("total_trips") > 0)
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones with borough and name; ties by zone id, then name (NULLs first)."""
    per_zone = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).cast("long").alias("total_trips"))
    listed = zones.select(X.location_int(F.col("location_id")).alias("_id"), "borough", "zone")
    joined = per_zone.join(listed, per_zone["PULocationID"] == listed["_id"], "inner").select(
        "PULocationID", "borough", "zone", "total_trips"
    )
    return top_k(joined, k, [F.desc("total_trips"), F.asc("PULocationID"), F.asc_nulls_first("zone")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the raw tables
# ---------------------------------------------------------------------------

_WITH = f"WITH {FACT_CTE_SQL}, {WEATHER_CTE_SQL}"
_MATCHED = "fact f JOIN dim_weather w ON f.weather = w.weather_id"


def _money_sql(cols: list[str]) -> str:
    return " + ".join(f"CAST({c} AS DECIMAL(22,6))" for c in cols)


TRIPS_BY_CONDITION_SQL = f"""{_WITH}
SELECT w.condition, count(*) AS trips FROM {_MATCHED} GROUP BY w.condition"""

TRIP_SHARE_BY_CONDITION_SQL = f"""{_WITH},
c AS (SELECT w.condition, count(*) AS n FROM {_MATCHED} GROUP BY w.condition)
SELECT condition, n AS trips_count,
       CAST((n * 20000 + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS trips_percentage
FROM c"""

# SQL over the lake views gives the same answer as the share per condition.
SQL_OVER_VIEWS_SQL = f"""{_WITH}
SELECT z.borough, f.month, count(*) AS trips, round(avg(f.base_passenger_fare), 4) AS mean_fare
FROM fact f JOIN (SELECT CAST(location_id AS BIGINT) AS zone_id, max(borough) AS borough FROM taxi_zones GROUP BY 1) z ON z.zone_id = f.PULocationID
WHERE f.year = 2023 AND f.month <= 3 GROUP BY ALL"""

REVENUE_BY_CONDITION_SQL = f"""{_WITH}
SELECT w.condition, CAST(sum({_money_sql(S.REVENUE_TERMS)}) AS DOUBLE) AS total_revenue
FROM {_MATCHED} GROUP BY w.condition"""

AVG_TRIP_BY_CONDITION_SQL = f"""{_WITH}
SELECT w.condition,
       CAST(sum(CAST(trip_miles AS DECIMAL(22,6))) AS DOUBLE) / count(trip_miles) AS avg_miles,
       CAST(sum(trip_time) AS DOUBLE) / count(trip_time) AS avg_time
FROM {_MATCHED} GROUP BY w.condition"""

TRIPS_BY_CONDITION_HOUR_SQL = f"""{_WITH}
SELECT w.condition, CAST(hour(f.request_datetime) AS INTEGER) AS hour, count(*) AS num_trips
FROM {_MATCHED} GROUP BY ALL"""

_MULTIPLICITY_SQL = """mult AS (
  SELECT t, sum(w) AS m FROM (
    SELECT dropoff_datetime AS t, 2 AS w FROM fhv_trips UNION ALL
    SELECT request_datetime, 1 FROM fhv_trips) WHERE t IS NOT NULL GROUP BY t
)"""

TRIPS_BY_CONDITION_HOUR_AS_WRITTEN_SQL = f"""{_WITH}, {_MULTIPLICITY_SQL}
SELECT w.condition, CAST(hour(f.request_datetime) AS INTEGER) AS hour, CAST(sum(m.m) AS BIGINT) AS num_trips
FROM {_MATCHED} JOIN mult m ON f.request_datetime = m.t GROUP BY ALL HAVING sum(m.m) > 0"""

TOTAL_TRIPS_SQL = f"WITH {FACT_CTE_SQL} SELECT count(*) AS total_trips FROM fact"

REVENUE_BY_AFFILIATION_SQL = f"""WITH {FACT_CTE_SQL},
brands AS (SELECT DISTINCT hv_license_number, affiliation FROM hv_bases)
SELECT b.affiliation, CAST(sum({_money_sql(S.REVENUE_WITH_PAY_TERMS)}) AS DOUBLE) AS total_revenue
FROM fact f JOIN brands b ON f.hvfhs_license_num = b.hv_license_number GROUP BY b.affiliation"""

REVENUE_BY_AFFILIATION_AS_WRITTEN_SQL = f"""WITH {FACT_CTE_SQL},
hvl AS (SELECT DISTINCT hv_license_number, license_number, base_name, affiliation FROM hv_bases)
SELECT h.affiliation, CAST(sum({_money_sql(S.REVENUE_WITH_PAY_TERMS)}) AS DOUBLE) AS total_revenue
FROM fact f JOIN hvl h ON f.hvfhs_license_num = h.hv_license_number GROUP BY h.affiliation"""

TRIPS_BY_WEEKDAY_SQL = f"""WITH {FACT_CTE_SQL}
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS dow, count(*) AS total_trips
FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1"""

TRIPS_BY_WEEKDAY_AS_WRITTEN_SQL = f"""WITH {FACT_CTE_SQL}, {_MULTIPLICITY_SQL}
SELECT CAST(dayofweek(m.t) + 1 AS INTEGER) AS dow, CAST(sum(m.m) AS BIGINT) AS total_trips
FROM fact f JOIN mult m ON f.pickup_datetime = m.t GROUP BY 1 HAVING sum(m.m) > 0"""

TOP_PICKUP_ZONES_SQL = f"""WITH {FACT_CTE_SQL},
pz AS (SELECT PULocationID, count(*) AS total_trips FROM fact GROUP BY 1)
SELECT p.PULocationID, z.borough, z.zone, p.total_trips
FROM pz p JOIN taxi_zones z ON p.PULocationID = TRY_CAST(z.location_id AS BIGINT)
ORDER BY p.total_trips DESC, p.PULocationID ASC, z.zone ASC NULLS FIRST LIMIT 10"""
