"""Table builders of the star schema: one fact and four dimensions.

Each builder takes raw DataFrames and returns the table's DataFrame; writing is
left to :mod:`ridelake.sources.lake`. Builders that validate their input say so.

Grains:
  * trip      - one row per distinct 20-column source record, dense ``trip_id``
  * weather   - one row per observed local hour (``weather_id`` = 'yyyy-MM-dd HH')
  * datetime  - one row per distinct trip timestamp
  * location  - the zone lookup as delivered
  * hvl       - distinct licence/base rows
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators import quality as Q
from ridelake.operators.relational import dense_ids, first_by_key

# ---------------------------------------------------------------------------
# Dimensions from the lookups
# ---------------------------------------------------------------------------


def location_table(zones: DataFrame, validate: bool = True) -> DataFrame:
    """The zone lookup, validated and kept unchanged (repeated ids stay repeated)."""
    if validate:
        Q.validate_source(zones, S.LOCATION_REQUIRED, "location", "location_id")
    return zones


def licence_table(bases: DataFrame, validate: bool = True) -> DataFrame:
    """Licence and base lookup: four columns, ``license_number`` renamed ``base_num``, repeats dropped."""
    if validate:
        Q.validate_source(bases, S.LICENCE_REQUIRED, "hvl", "hv_license_number")
    return bases.select(
        "hv_license_number",
        F.col("license_number").alias("base_num"),
        "base_name",
        "affiliation",
    ).distinct()


def licence_affiliations(bases: DataFrame) -> DataFrame:
    """Distinct (licence, affiliation) pairs: each trip matches its operator once."""
    return bases.select("hv_license_number", "affiliation").distinct()


# ---------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------


def parse_weather(obs: DataFrame) -> DataFrame:
    """Parsed weather observations with validity flags, one row per input row."""
    return obs.select(
        "*",
        X.date_is_valid(F.col("date")).alias("_date_ok"),
        X.clock_is_valid(F.col("time")).alias("_time_ok"),
        X.clock_hour(F.col("time")).alias("_hour"),
        X.clock_minute(F.col("time")).alias("_minute"),
    )


def weather_table(obs: DataFrame, validate: bool = True) -> DataFrame:
    """One row per observed local hour, keyed ``'yyyy-MM-dd HH'``.

    Rows with an invalid date or clock are left out (see :func:`weather_rejects`).
    Measurements keep the integer before their unit. Within an hour the
    earliest observation wins; ties go to the smallest temperature, humidity,
    wind speed and condition, NULLs first.
    """
    if validate:
        Q.validate_source(obs, S.WEATHER_REQUIRED, "weather", "date")
    parsed = parse_weather(obs).where(F.col("_date_ok") & F.col("_time_ok"))
    cleaned = parsed.select(
        X.composite_key(F.col("date"), F.lpad(F.col("_hour").cast("string"), 2, "0")).alias("weather_id"),
        F.col("date"),
        F.lpad(F.col("_hour").cast("string"), 2, "0").alias("time"),
        F.col("_minute").alias("minute"),
        X.strip_unit(F.col("temperature")).alias("temperature"),
        X.strip_unit(F.col("humidity")).alias("humidity"),
        X.strip_unit(F.col("wind_speed")).alias("wind_speed"),
        F.col("condition"),
    )
    return first_by_key(
        cleaned,
        keys=["weather_id"],
        order=["minute", "temperature", "humidity", "wind_speed", "condition"],
        payload=["date", "time", "temperature", "humidity", "wind_speed", "condition"],
    ).select(*S.WEATHER_COLUMNS)


def weather_rejects(obs: DataFrame) -> DataFrame:
    """Observations left out of the weather table, with the reason.

    'bad_date' when the date is NULL or not a calendar date (checked first),
    else 'bad_time' when the clock does not parse. Repeats are kept.
    """
    source_cols = [c for c in obs.columns]
    parsed = parse_weather(obs)
    return parsed.where(~(F.col("_date_ok") & F.col("_time_ok"))).select(
        *source_cols,
        F.when(~F.col("_date_ok"), F.lit("bad_date")).otherwise(F.lit("bad_time")).alias("reason"),
    )


# ---------------------------------------------------------------------------
# Trips
# ---------------------------------------------------------------------------


def distinct_trips(raw: DataFrame, *about: Column) -> DataFrame:
    """The 20 source columns, whole-row duplicates removed (NULLs equal).

    ``about`` adds aggregates over the copies of each trip. Planned as a partial
    and final aggregate, so copies of one record are combined before the shuffle.
    """
    if about:
        return raw.groupBy(*S.TRIP_SOURCE_COLUMNS).agg(*about)
    return raw.select(*S.TRIP_SOURCE_COLUMNS).distinct()


def trip_digest(columns: Sequence[str] = S.TRIP_SOURCE_COLUMNS) -> Column:
    """SHA-256 of the 20 source columns, named in their order by ``columns``: the same for equal trips, NULLs equal.

    Jobs that compare trips sort, shuffle and keep these 32 bytes instead of the whole record.
    """
    values = []
    for name, kind in zip(columns, S.TRIP_SOURCE_TYPES.values()):
        value = F.col(name).cast(kind)
        if kind == "double":
            value = F.when(value == 0, 0.0).otherwise(value)  # -0.0 equals 0.0
        values.append(value.cast("string"))
    return F.unhex(F.sha2(F.to_json(F.array(*values)), 256))


def with_trip_keys(trips: DataFrame, keep_raw_base: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Fill a missing originating base from the dispatching base, add the weather hour key and partitions; ``keep`` names other columns to keep."""
    cols = []
    for c in S.TRIP_SOURCE_COLUMNS:
        if c == "originating_base_num":
            cols.append(X.fill_from(F.col(c), F.col("dispatching_base_num")).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col("originating_base_num").alias("_raw_originating_base_num")] if keep_raw_base else []
    return trips.select(
        *cols,
        X.hour_key(F.col("request_datetime")).alias("weather"),
        F.year("request_datetime").alias("year"),
        F.month("request_datetime").alias("month"),
        *extra,
        *keep,
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Trip fact rows without ids: the input of every analysis.

    Same rows and values as :func:`fact_trip_table` minus ``trip_id``, so
    analyses skip the numbering step entirely.
    """
    return with_trip_keys(distinct_trips(raw))


def trip_order_columns() -> list[str]:
    """Numbering order: request time, then the other source columns as read before the fill."""
    rest = [c for c in S.TRIP_SOURCE_COLUMNS if c != "request_datetime"]
    return ["request_datetime"] + ["_raw_originating_base_num" if c == "originating_base_num" else c for c in rest]


def validate_trips(raw: DataFrame) -> None:
    """Fail on a missing source column, an empty table or a NULL licence."""
    Q.validate_source(raw, S.TRIP_SOURCE_COLUMNS, "trip", "hvfhs_license_num")


def fact_trip_table(raw: DataFrame, validate: bool = True, partitions: int | None = None) -> DataFrame:
    """The trip fact with dense ids 1..N in request order.

    Steps: validate; keep the 20 source columns; drop whole-row repeats; fill
    the originating base (rows made equal by the fill both stay); add the
    weather hour key; number rows; add request year and month.
    """
    if validate:
        validate_trips(raw)
    return stored_trips(with_trip_keys(distinct_trips(raw), keep_raw_base=True), partitions=partitions).select(*S.FACT_COLUMNS)


def stored_trips(keyed: DataFrame, after: int = 0, partitions: int | None = None) -> DataFrame:
    """Rows of the trip table, numbered from ``after`` + 1 on, for trips with keys and their base as delivered."""
    numbered = dense_ids(keyed, trip_order_columns(), "trip_id", partitions)
    return numbered.withColumn("trip_id", F.col("trip_id") + F.lit(after)).withColumn(
        "base_missing", F.col("_raw_originating_base_num").isNull()
    ).select(*S.STORED_TRIP_COLUMNS)


def as_delivered(stored: DataFrame) -> DataFrame:
    """Stored trips with ``originating_base_num`` as it was before the fill."""
    return stored.withColumn("originating_base_num", F.when(~F.col("base_missing"), F.col("originating_base_num")))


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------


def calendar_parts(ts: str = "datetime_id") -> list:
    c = F.col(ts)
    return [
        c.alias("datetime_id"),
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("dom"),
        F.dayofweek(c).alias("dow"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        X.weekend_flag(c).alias("is_weekend"),
    ]


def datetime_table(raw: DataFrame) -> DataFrame:
    """One row per distinct non-NULL request, pickup or drop-off time, with calendar parts.

    The three roles are stacked with one explode (one scan), then made
    distinct with a partial aggregate before the shuffle.
    """
    stamps = raw.select(
        F.explode(F.array("request_datetime", "pickup_datetime", "dropoff_datetime")).alias("datetime_id")
    )
    return stamps.where(F.col("datetime_id").isNotNull()).distinct().select(*calendar_parts())


def datetime_table_as_written(raw: DataFrame) -> DataFrame:
    """The calendar as first designed: drop-off twice plus request for every raw row, repeats kept."""
    stamps = raw.select(
        F.explode(F.array("dropoff_datetime", "dropoff_datetime", "request_datetime")).alias("datetime_id")
    )
    return stamps.select(*calendar_parts())


def datetime_multiplicity(raw: DataFrame) -> DataFrame:
    """(timestamp, m) with m = rows of the as-written calendar carrying that timestamp.

    Equivalent to joining the as-written calendar but with one row per
    timestamp, so a join to it cannot multiply fact rows.
    """
    stamps = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("dropoff_datetime").alias("t"), F.lit(2).alias("w")),
                F.struct(F.col("request_datetime").alias("t"), F.lit(1).alias("w")),
            )
        ).alias("s")
    ).select("s.t", "s.w")
    return stamps.where(F.col("t").isNotNull()).groupBy("t").agg(F.sum("w").cast("long").alias("m"))


def datetime_table_extended(raw: DataFrame) -> DataFrame:
    """The calendar plus full text, date, ISO week and three-letter weekday name."""
    base = datetime_table(raw)
    c = F.col("datetime_id")
    return base.select(
        "*",
        F.substring(c.cast("string"), 1, 19).alias("full_datetime"),
        F.to_date(c).alias("date"),
        F.weekofyear(c).alias("week"),
        F.date_format(c, "EEE").alias("day_name"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the model, over views named after the raw tables.
# ---------------------------------------------------------------------------

_TRIP_COLS_SQL = ", ".join(S.TRIP_SOURCE_COLUMNS)
_FILLED_COLS_SQL = ", ".join(
    "coalesce(originating_base_num, dispatching_base_num) AS originating_base_num"
    if c == "originating_base_num"
    else c
    for c in S.TRIP_SOURCE_COLUMNS
)

# CTE: fact trips without ids.
FACT_CTE_SQL = f"""
fact AS (
  SELECT {_FILLED_COLS_SQL},
         strftime(request_datetime, '%Y-%m-%d %H') AS weather,
         CAST(year(request_datetime) AS INTEGER) AS year,
         CAST(month(request_datetime) AS INTEGER) AS month
  FROM (SELECT DISTINCT {_TRIP_COLS_SQL} FROM fhv_trips)
)"""

_ORDER_SQL = ", ".join(
    f"{'raw_obn' if c == 'originating_base_num' else c} ASC NULLS FIRST"
    for c in ["request_datetime"] + [c for c in S.TRIP_SOURCE_COLUMNS if c != "request_datetime"]
)

# CTE: fact trips with dense ids.
FACT_ID_CTE_SQL = f"""
fact_id AS (
  SELECT {_FILLED_COLS_SQL},
         strftime(request_datetime, '%Y-%m-%d %H') AS weather,
         CAST(row_number() OVER (ORDER BY {_ORDER_SQL}) AS BIGINT) AS trip_id,
         CAST(year(request_datetime) AS INTEGER) AS year,
         CAST(month(request_datetime) AS INTEGER) AS month
  FROM (SELECT DISTINCT {_TRIP_COLS_SQL}, originating_base_num AS raw_obn FROM fhv_trips)
)"""

_BLANK_RE = r"[\s\p{Z}]"
_CLOCK_RE = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AP]M)$"

# CTE: weather observations with validity and parsed parts.
WEATHER_PARSED_CTE_SQL = f"""
weather_parsed AS (
  SELECT *,
         coalesce(regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) AS date_ok,
         coalesce(regexp_matches(upper(regexp_replace(time, '^{_BLANK_RE}+|{_BLANK_RE}+$', '', 'g')), '{_CLOCK_RE}'), false) AS time_ok,
         upper(regexp_replace(time, '^{_BLANK_RE}+|{_BLANK_RE}+$', '', 'g')) AS t_norm
  FROM weather_obs
)"""

_INT_RE = r"^" + _BLANK_RE + r"*([+-]?[0-9]+)(" + _BLANK_RE + r"|$)"


def _strip_unit_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_INT_RE}') THEN TRY_CAST(regexp_extract({c}, '{_INT_RE}', 1) AS INTEGER) END"


# CTE: the weather dimension.
WEATHER_CTE_SQL = WEATHER_PARSED_CTE_SQL + f""",
weather_clean AS (
  SELECT date || ' ' || lpad(CAST(CAST(regexp_extract(t_norm, '{_CLOCK_RE}', 1) AS INTEGER) % 12
                         + CASE WHEN regexp_extract(t_norm, '{_CLOCK_RE}', 3) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0') AS weather_id,
         date,
         lpad(CAST(CAST(regexp_extract(t_norm, '{_CLOCK_RE}', 1) AS INTEGER) % 12
              + CASE WHEN regexp_extract(t_norm, '{_CLOCK_RE}', 3) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0') AS time,
         CAST(regexp_extract(t_norm, '{_CLOCK_RE}', 2) AS INTEGER) AS minute,
         {_strip_unit_sql('temperature')} AS temperature,
         {_strip_unit_sql('humidity')} AS humidity,
         {_strip_unit_sql('wind_speed')} AS wind_speed,
         condition
  FROM weather_parsed WHERE date_ok AND time_ok
),
dim_weather AS (
  SELECT weather_id, date, time, temperature, humidity, wind_speed, condition FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY minute NULLS FIRST, temperature NULLS FIRST,
           humidity NULLS FIRST, wind_speed NULLS FIRST, condition NULLS FIRST) AS rn
    FROM weather_clean) WHERE rn = 1
)"""

DIM_WEATHER_SQL = f"WITH {WEATHER_CTE_SQL} SELECT * FROM dim_weather"

WEATHER_PARSE_REJECTS_SQL = f"""WITH {WEATHER_PARSED_CTE_SQL}
SELECT date, time, temperature, dew_point, humidity, wind, wind_speed, wind_gust, pressure, precip, condition,
       CASE WHEN NOT date_ok THEN 'bad_date' ELSE 'bad_time' END AS reason
FROM weather_parsed WHERE NOT (date_ok AND time_ok)"""

FACT_TRIP_SQL = f"WITH {FACT_ID_CTE_SQL} SELECT * FROM fact_id"

DIM_LOCATION_SQL = "SELECT location_id, borough, zone, service_zone FROM taxi_zones"

DIM_LICENCE_SQL = """SELECT DISTINCT hv_license_number, license_number AS base_num, base_name, affiliation
FROM hv_bases"""

_CAL_PARTS_SQL = """t AS datetime_id,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS dom, CAST(dayofweek(t) + 1 AS INTEGER) AS dow,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend"""

DIM_DATETIME_SQL = f"""SELECT {_CAL_PARTS_SQL} FROM (
  SELECT request_datetime AS t FROM fhv_trips UNION
  SELECT pickup_datetime FROM fhv_trips UNION
  SELECT dropoff_datetime FROM fhv_trips) WHERE t IS NOT NULL"""

DIM_DATETIME_AS_WRITTEN_SQL = f"""SELECT {_CAL_PARTS_SQL} FROM (
  SELECT dropoff_datetime AS t FROM fhv_trips UNION ALL
  SELECT dropoff_datetime FROM fhv_trips UNION ALL
  SELECT request_datetime FROM fhv_trips)"""

DIM_DATETIME_EXTENDED_SQL = f"""SELECT {_CAL_PARTS_SQL},
       strftime(t, '%Y-%m-%d %H:%M:%S') AS full_datetime, CAST(t AS DATE) AS date,
       CAST(weekofyear(t) AS INTEGER) AS week, strftime(t, '%a') AS day_name
FROM (
  SELECT request_datetime AS t FROM fhv_trips UNION
  SELECT pickup_datetime FROM fhv_trips UNION
  SELECT dropoff_datetime FROM fhv_trips) WHERE t IS NOT NULL"""
