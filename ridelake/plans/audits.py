"""Audits of the raw sources and the lake: quality reports, key integrity, unmatched keys, releases.

Audits count; they never drop or cap rows. Fact-side counts are aggregated by
the audited key first, so each audit scans the trips once and joins only
per-key rows to the dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators import quality as Q
from ridelake.plans.model import FACT_CTE_SQL, FACT_ID_CTE_SQL, WEATHER_CTE_SQL


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Source checks
# ---------------------------------------------------------------------------


def source_quality_report(sources: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Quality report over the four raw sources.

    ``sources`` maps the logical names trip, weather, location and hvl to raw
    DataFrames. Every required column is reported; NULLs in a key column are
    errors, elsewhere warnings (errors everywhere when ``strict``).
    """
    frames = []
    for name, (_, required, key) in S.SOURCES.items():
        frames.append(Q.quality_report(sources[name], required, name, key, strict=strict))
    return _union(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and row count for every column of every given table."""
    return _union([Q.null_profile(df, name) for name, df in tables.items()])


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "long"
    return dt.simpleString()


def trip_schema_conformance(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Declared against found type of each of the 20 trip source columns.

    Only the schema is inspected (Parquet footers); no rows are read.
    """
    found = {f.name: _type_name(f.dataType) for f in raw.schema.fields}
    rows = []
    for name in S.TRIP_SOURCE_COLUMNS:
        expected = _type_name(T._parse_datatype_string(S.TRIP_SOURCE_TYPES[name]))
        got = found.get(name)
        rows.append((name, expected, got, got == expected))
    schema = "column_name string, expected string, found string, ok boolean"
    return spark.createDataFrame(rows, schema)


def enforce_trip_schema(spark: SparkSession, raw: DataFrame) -> None:
    """Refuse to load trips whose source types differ from the declared contract."""
    bad = [r for r in trip_schema_conformance(spark, raw).collect() if not r.ok]
    if bad:
        detail = ", ".join(f"{r.column_name}: expected {r.expected}, found {r.found}" for r in bad)
        raise Q.DataQualityError(f"Trip source does not conform: {detail}")


# ---------------------------------------------------------------------------
# Unmatched keys
# ---------------------------------------------------------------------------


def unmatched_weather_hours(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Request hours with trips but no weather row, and their trip counts."""
    hourly = trips.groupBy("weather").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    return hourly.where(F.col("weather").isNotNull()).join(
        weather.select(F.col("weather_id").alias("weather")), "weather", "left_anti"
    )


def zone_ids(zones: DataFrame) -> DataFrame:
    """Distinct integer zone ids of the lookup (non-integer ids match nothing)."""
    return zones.select(X.location_int(F.col("location_id")).alias("location_id")).where(
        F.col("location_id").isNotNull()
    ).distinct()


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per role and zone id that the zone lookup does not list."""
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    known = zone_ids(zones)
    return counts.join(known, counts["location_id"] == known["location_id"], "left_anti")


def unknown_base_trips(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per licence and dispatching base whose base the lookup does not list (exact text)."""
    counts = trips.groupBy("hvfhs_license_num", "dispatching_base_num").agg(
        F.count(F.lit(1)).cast("long").alias("trips")
    )
    listed = bases.select(F.col("license_number").alias("dispatching_base_num")).distinct()
    return counts.join(listed, counts["dispatching_base_num"] == listed["dispatching_base_num"], "left_anti")


# ---------------------------------------------------------------------------
# Key integrity of the lake
# ---------------------------------------------------------------------------


def _pk_violations(df: DataFrame, table: str, key_name: str, keys: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = per_key.where(has_null | (F.col("n") > 1))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "violations"
    )


# Foreign keys of the trip table: (column, referenced table.column).
TRIP_FOREIGN_KEYS = [
    ("hvfhs_license_num", "hvl.hv_license_number"),
    ("dispatching_base_num", "hvl.base_num"),
    ("originating_base_num", "hvl.base_num"),
    ("PULocationID", "location.location_id"),
    ("DOLocationID", "location.location_id"),
    ("weather", "weather.weather_id"),
    ("request_datetime", "datetime.datetime_id"),
    ("pickup_datetime", "datetime.datetime_id"),
    ("dropoff_datetime", "datetime.datetime_id"),
]


def key_integrity_audit(
    trip: DataFrame, weather: DataFrame, datetime: DataFrame, location: DataFrame, hvl: DataFrame
) -> DataFrame:
    """Violations of the lake's declared primary and foreign keys (14 rows).

    Foreign-key values of the trip table are exploded into (key, value) pairs
    in one scan and counted per distinct value with map-side partial
    aggregation, then anti-joined with the referenced values. Each value keeps
    its own type in one of three fields (text, zone id, timestamp; the other
    two NULL), so nothing is formatted as text and timestamps shuffle as
    eight-byte values.
    """
    pk = [
        _pk_violations(location, "location", "location_id", ["location_id"]),
        _pk_violations(hvl, "hvl", "hv_license_number+base_num", ["hv_license_number", "base_num"]),
        _pk_violations(weather, "weather", "weather_id", ["weather_id"]),
        _pk_violations(datetime, "datetime", "datetime_id", ["datetime_id"]),
        _pk_violations(trip, "trip", "trip_id", ["trip_id"]),
    ]
    fields = ("s", "z", "t")
    kinds = {"hvfhs_license_num": "s", "dispatching_base_num": "s", "originating_base_num": "s", "weather": "s",
             "PULocationID": "z", "DOLocationID": "z",
             "request_datetime": "t", "pickup_datetime": "t", "dropoff_datetime": "t"}
    types = {"s": "string", "z": "bigint", "t": "timestamp_ntz"}

    def typed(key: str, value) -> list:
        kind = kinds[key]
        return [F.lit(key).alias("k")] + [
            (value if f == kind else F.lit(None)).cast(types[f]).alias(f) for f in fields
        ]

    pairs = trip.select(
        F.explode(F.array(*[F.struct(*typed(c, F.col(c))) for c, _ in TRIP_FOREIGN_KEYS])).alias("p")
    ).select("p.*")
    present = F.coalesce(F.col("s").isNotNull(), F.lit(False)) | F.col("z").isNotNull() | F.col("t").isNotNull()
    counts = pairs.where(present).groupBy("k", *fields).agg(F.count(F.lit(1)).alias("n"))

    def ref(values: DataFrame, keys: list[str]) -> DataFrame:
        return _union([values.select(*typed(k, F.col("v"))) for k in keys])

    refs = _union(
        [
            ref(hvl.select(F.col("hv_license_number").alias("v")), ["hvfhs_license_num"]),
            ref(hvl.select(F.col("base_num").alias("v")), ["dispatching_base_num", "originating_base_num"]),
            ref(location.select(X.location_int(F.col("location_id")).alias("v")), ["PULocationID", "DOLocationID"]),
            ref(weather.select(F.col("weather_id").alias("v")), ["weather"]),
            ref(datetime.select(F.col("datetime_id").alias("v")), ["request_datetime", "pickup_datetime", "dropoff_datetime"]),
        ]
    ).where(present).distinct()
    cond = (counts["k"] == refs["k"]) & reduce(lambda a, b: a & b, [counts[f].eqNullSafe(refs[f]) for f in fields])
    missing = counts.join(refs, cond, "left_anti").groupBy("k").agg(F.sum("n").alias("n"))
    names = trip.sparkSession.createDataFrame([(c,) for c, _ in TRIP_FOREIGN_KEYS], "k string")
    fk = names.join(missing, "k", "left").select(
        F.lit("trip").alias("table_name"),
        F.col("k").alias("key_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations"),
    )
    return _union(pk + [fk])


# ---------------------------------------------------------------------------
# Releases
# ---------------------------------------------------------------------------


def release_audit(raw: DataFrame) -> DataFrame:
    """Per monthly release: rows, exact repeats, resent trips, late rows and new trips.

    Rows are grouped by all columns but ``release_month`` (one shuffle, with the
    per-key release list bounded by the number of releases) to find repeats,
    resends and late rows; a second grouping over the 20 trip source columns
    finds the release that first delivered each trip.
    """
    other = [c for c in raw.columns if c != "release_month"]
    per_release = raw.groupBy(*other, "release_month").agg(F.count(F.lit(1)).alias("n"))
    first = per_release.groupBy(*other).agg(
        F.min("release_month").alias("first_release"),
        F.collect_list(F.struct("release_month", "n")).alias("deliveries"),
    )
    late_flag = (F.date_format(F.col("request_datetime"), "yyyy-MM") < F.col("d.release_month"))
    exploded = first.select("request_datetime", "first_release", F.explode("deliveries").alias("d"))
    stats = exploded.groupBy(F.col("d.release_month").alias("release_month")).agg(
        F.sum("d.n").cast("long").alias("rows"),
        F.sum(F.col("d.n") - 1).cast("long").alias("exact_repeats"),
        F.sum(F.when(F.col("first_release") < F.col("d.release_month"), F.col("d.n")).otherwise(0))
        .cast("long")
        .alias("resent"),
        F.sum(F.when(late_flag, F.col("d.n")).otherwise(0)).cast("long").alias("late"),
    )
    new = (
        raw.groupBy(*S.TRIP_SOURCE_COLUMNS)
        .agg(F.min("release_month").alias("release_month"))
        .groupBy("release_month")
        .agg(F.count(F.lit(1)).cast("long").alias("new_trips"))
    )
    return stats.join(new, "release_month", "left").select(
        "release_month", "rows", "exact_repeats", "resent", "late",
        F.coalesce(F.col("new_trips"), F.lit(0)).cast("long").alias("new_trips"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

UNMATCHED_WEATHER_HOURS_SQL = f"""WITH {FACT_CTE_SQL}, {WEATHER_CTE_SQL}
SELECT weather, count(*) AS trips FROM fact
WHERE weather IS NOT NULL AND weather NOT IN (SELECT weather_id FROM dim_weather) GROUP BY weather"""

UNKNOWN_ZONE_TRIPS_SQL = f"""WITH {FACT_CTE_SQL},
ids AS (SELECT DISTINCT TRY_CAST(location_id AS BIGINT) AS id FROM taxi_zones WHERE TRY_CAST(location_id AS BIGINT) IS NOT NULL),
r AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM fact UNION ALL
      SELECT 'dropoff', DOLocationID FROM fact)
SELECT role, location_id, count(*) AS trips FROM r
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = r.location_id) GROUP BY ALL"""

UNKNOWN_BASE_TRIPS_SQL = f"""WITH {FACT_CTE_SQL}
SELECT hvfhs_license_num, dispatching_base_num, count(*) AS trips FROM fact
WHERE NOT EXISTS (SELECT 1 FROM hv_bases b WHERE b.license_number = fact.dispatching_base_num) GROUP BY ALL"""

_OTHER_COLS = "hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, shared_match_flag, wav_request_flag, wav_match_flag, access_a_ride_flag"
_SRC_COLS = ", ".join(S.TRIP_SOURCE_COLUMNS)

RELEASE_AUDIT_SQL = f"""WITH g0 AS (
  SELECT {_OTHER_COLS}, release_month, count(*) AS n FROM fhv_trips GROUP BY ALL
), g AS (
  SELECT *, min(release_month) OVER (PARTITION BY {_OTHER_COLS}) AS first_release FROM g0
), s AS (
  SELECT release_month, sum(n) AS rows, sum(n - 1) AS exact_repeats,
         sum(CASE WHEN first_release < release_month THEN n ELSE 0 END) AS resent,
         sum(CASE WHEN strftime(request_datetime, '%Y-%m') < release_month THEN n ELSE 0 END) AS late
  FROM g GROUP BY release_month
), nw AS (
  SELECT r AS release_month, count(*) AS new_trips FROM (SELECT {_SRC_COLS}, min(release_month) AS r FROM fhv_trips GROUP BY ALL) GROUP BY r
)
SELECT s.release_month, CAST(rows AS BIGINT), CAST(exact_repeats AS BIGINT), CAST(resent AS BIGINT), CAST(late AS BIGINT),
       CAST(coalesce(new_trips, 0) AS BIGINT)
FROM s LEFT JOIN nw USING (release_month)"""

_SRC_REQ = {
    "trip": ("fhv_trips", S.TRIP_SOURCE_COLUMNS, "hvfhs_license_num"),
    "weather": ("weather_obs", S.WEATHER_REQUIRED, "date"),
    "location": ("taxi_zones", S.LOCATION_REQUIRED, "location_id"),
    "hvl": ("hv_bases", S.LICENCE_REQUIRED, "hv_license_number"),
}


def _quality_sql() -> str:
    parts = []
    for name, (table, cols, key) in _SRC_REQ.items():
        parts.append(
            f"SELECT '{name}' AS table_name, 'row_count' AS \"check\", NULL::VARCHAR AS column_name, count(*) AS value, "
            f"CASE WHEN count(*) = 0 THEN 'error' ELSE 'ok' END AS level FROM {table}"
        )
        for c in cols:
            parts.append(
                f"SELECT '{name}', 'column_present', '{c}', 1, 'ok'"
            )
            bad = "error" if c == key else "warning"
            parts.append(
                f"SELECT '{name}', 'null_count', '{c}', count(*) FILTER (WHERE {c} IS NULL), "
                f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN '{bad}' ELSE 'ok' END FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = _quality_sql()

KEY_INTEGRITY_AUDIT_SQL = f"""WITH {FACT_ID_CTE_SQL}, {WEATHER_CTE_SQL},
hvl AS (SELECT DISTINCT hv_license_number, license_number AS base_num, base_name, affiliation FROM hv_bases),
dt AS (SELECT DISTINCT t AS datetime_id FROM (
  SELECT request_datetime AS t FROM fhv_trips UNION ALL SELECT pickup_datetime FROM fhv_trips UNION ALL
  SELECT dropoff_datetime FROM fhv_trips) WHERE t IS NOT NULL),
loc_ids AS (SELECT DISTINCT TRY_CAST(location_id AS BIGINT) AS id FROM taxi_zones)
SELECT 'location' AS table_name, 'location_id' AS key_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
  FROM (SELECT location_id, count(*) n FROM taxi_zones GROUP BY 1) WHERE location_id IS NULL OR n > 1
UNION ALL SELECT 'hvl', 'hv_license_number+base_num', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT hv_license_number, base_num, count(*) n FROM hvl GROUP BY 1, 2) WHERE hv_license_number IS NULL OR base_num IS NULL OR n > 1
UNION ALL SELECT 'weather', 'weather_id', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT weather_id, count(*) n FROM dim_weather GROUP BY 1) WHERE weather_id IS NULL OR n > 1
UNION ALL SELECT 'datetime', 'datetime_id', 0
UNION ALL SELECT 'trip', 'trip_id', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT trip_id, count(*) n FROM fact_id GROUP BY 1) WHERE trip_id IS NULL OR n > 1
UNION ALL SELECT 'trip', 'hvfhs_license_num', count(*) FROM fact_id WHERE hvfhs_license_num IS NOT NULL AND hvfhs_license_num NOT IN (SELECT hv_license_number FROM hvl WHERE hv_license_number IS NOT NULL)
UNION ALL SELECT 'trip', 'dispatching_base_num', count(*) FROM fact_id WHERE dispatching_base_num IS NOT NULL AND dispatching_base_num NOT IN (SELECT base_num FROM hvl WHERE base_num IS NOT NULL)
UNION ALL SELECT 'trip', 'originating_base_num', count(*) FROM fact_id WHERE originating_base_num IS NOT NULL AND originating_base_num NOT IN (SELECT base_num FROM hvl WHERE base_num IS NOT NULL)
UNION ALL SELECT 'trip', 'PULocationID', count(*) FROM fact_id WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT id FROM loc_ids WHERE id IS NOT NULL)
UNION ALL SELECT 'trip', 'DOLocationID', count(*) FROM fact_id WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT id FROM loc_ids WHERE id IS NOT NULL)
UNION ALL SELECT 'trip', 'weather', count(*) FROM fact_id WHERE weather IS NOT NULL AND weather NOT IN (SELECT weather_id FROM dim_weather)
UNION ALL SELECT 'trip', 'request_datetime', count(*) FROM fact_id WHERE request_datetime IS NOT NULL AND request_datetime NOT IN (SELECT datetime_id FROM dt)
UNION ALL SELECT 'trip', 'pickup_datetime', count(*) FROM fact_id WHERE pickup_datetime IS NOT NULL AND pickup_datetime NOT IN (SELECT datetime_id FROM dt)
UNION ALL SELECT 'trip', 'dropoff_datetime', count(*) FROM fact_id WHERE dropoff_datetime IS NOT NULL AND dropoff_datetime NOT IN (SELECT datetime_id FROM dt)"""

def null_profile_sql(columns: dict[str, list[str]]) -> str:
    """DuckDB statement for the NULL profile, given each table's column names."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Column names of the raw sources, as delivered.
RAW_SOURCE_COLUMNS = {
    "fhv_trips": [
        "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
        "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
        "congestion_surcharge", "airport_fee", "tips", "driver_pay", "shared_request_flag",
        "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "release_month",
    ],
    "weather_obs": S.WEATHER_SOURCE_COLUMNS,
    "taxi_zones": S.LOCATION_REQUIRED,
    "hv_bases": S.LICENCE_REQUIRED,
}

NULL_PROFILE_SQL = null_profile_sql(RAW_SOURCE_COLUMNS)
