"""Building and maintaining the stored lake.

* :func:`build_lake` - full rebuild of the five tables, validating every source first.
* :func:`write_fact` - the trip table alone, one folder per request year and month.
* :func:`quarantine_invalid_trips` - split the fact into valid and quarantined trips.

Writes replace whole tables, so a rerun after a stop repairs a partly written
lake. :mod:`ridelake.plans.releases` keeps a stored lake current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators import quality as Q
from ridelake.plans import audits as AU
from ridelake.plans import model as M
from ridelake.sources import commits
from ridelake.sources import lake as L
from ridelake.sources import raw as R


def build_lake(sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Rebuild location, hvl, weather, datetime and trip under ``root``.

    ``sources`` maps trip, weather, location and hvl to the raw DataFrames.
    All four are checked before the first write (one aggregate per source);
    any error-level finding raises and nothing is written. Returns one row per
    table with its row count as read back from storage.
    """
    report = AU.source_quality_report(sources)
    Q.enforce(report)
    trips_raw = sources["trip"]
    AU.enforce_trip_schema(trips_raw.sparkSession, trips_raw)
    tables = {
        "location": M.location_table(sources["location"], validate=False),
        "hvl": M.licence_table(sources["hvl"], validate=False),
        "weather": M.weather_table(sources["weather"], validate=False),
        "datetime": M.datetime_table(trips_raw),
    }
    for name, df in tables.items():
        L.write_table(df, root, name)
    replace_trips(trips_raw, root)
    return table_counts(trips_raw.sparkSession, root)


def build_lake_from_files(spark: SparkSession, files: dict[str, str], root: str) -> DataFrame:
    """Build the lake from delivered files; returns the rows and the NULL values of each table as stored.

    ``files`` maps trip to a glob of Parquet files, and weather, location and hvl
    to globs of headed CSV files.
    """
    required = {name: columns for name, (_, columns, _) in S.SOURCES.items()}
    sources = {name: R.read_parquet(spark, path) if name == "trip" else R.read_csv_by_header(spark, path, required[name]) for name, path in files.items()}
    build_lake(sources, root)
    reports = []
    for name in S.LAKE_TABLES:
        table = L.read_table(spark, root, name)
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in table.columns])
        reports.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells")))
    return reduce(lambda a, b: a.unionByName(b), reports)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the five lake tables, as stored."""
    counts = [
        L.read_table(spark, root, name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in S.LAKE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def replace_trips(raw: DataFrame, root: str) -> None:
    """Write the whole trip table. Its new ids void the record of deliveries and a change that was stopped."""
    spark = raw.sparkSession
    commits.void(spark, root)
    deliveries = L.stored_table(spark, root, S.DELIVERIES)
    if deliveries is not None:
        L.write_table(spark.createDataFrame([], deliveries.schema), root, S.DELIVERIES)
    L.write_table(M.stored_trips(M.with_trip_keys(M.distinct_trips(raw), keep_raw_base=True)), root, "trip")


def write_fact(raw: DataFrame, root: str) -> DataFrame:
    """Validate raw trips, write the trip table in year/month folders and read it back."""
    M.validate_trips(raw)
    AU.enforce_trip_schema(raw.sparkSession, raw)
    replace_trips(raw, root)
    return L.read_table(raw.sparkSession, root, "trip").select(*S.FACT_COLUMNS)


def write_dimension(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one dimension table and return it as read back."""
    L.write_table(df, root, name)
    return L.read_table(df.sparkSession, root, name)


def write_weather_rejects(obs: DataFrame, root: str) -> DataFrame:
    """Set aside the observations that the weather table leaves out, with the reason, and read them back."""
    path = f"{root.rstrip('/')}/weather_rejects"
    M.weather_rejects(obs).write.mode("overwrite").parquet(path)
    return obs.sparkSession.read.parquet(path)


def write_weather(obs: DataFrame, root: str) -> DataFrame:
    """Validate the observations, write the weather table and its rejects, and read the table back."""
    weather = M.weather_table(obs)
    write_weather_rejects(obs, root)
    return write_dimension(weather, root, "weather")


# ---------------------------------------------------------------------------
# Reading back, previews and quarantine
# ---------------------------------------------------------------------------


def trip_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """Trips with ids 1..n: the earliest requests. A filter on the id, not a scan-wide sort."""
    return fact.where(F.col("trip_id") <= F.lit(n)).select(
        "trip_id", "hvfhs_license_num", "request_datetime", "PULocationID", "DOLocationID",
        "trip_miles", "base_passenger_fare", "weather",
    )


# Clock and duration rules of the quarantine, in reporting order.
QUARANTINE_RULES = ["pickup_before_request", "dropoff_before_pickup", "missing_dropoff", "over_8h"]


def rule_checks() -> dict[str, F.Column]:
    return {
        "pickup_before_request": F.col("pickup_datetime") < F.col("request_datetime"),
        "dropoff_before_pickup": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "missing_dropoff": F.col("dropoff_datetime").isNull(),
        "over_8h": F.col("trip_time") > F.lit(28800),
    }


def with_reasons(fact: DataFrame) -> DataFrame:
    """The fact plus ``reasons``: names of the failed rules in rule order (empty when valid)."""
    checks = rule_checks()
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in QUARANTINE_RULES]
    return fact.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def quarantine_invalid_trips(fact: DataFrame, root: str) -> DataFrame:
    """Write valid trips and quarantined trips (with reasons) as two tables; return (trip_id, reasons).

    Every trip is tagged by the same deterministic rules in both writes, so
    the two tables partition the fact; pass the stored fact (read back from
    the lake) so that both writes read the same rows.
    """
    spark = fact.sparkSession
    tagged = with_reasons(fact)
    valid_dir = f"{root.rstrip('/')}/trip_valid"
    quarantine_dir = f"{root.rstrip('/')}/trip_quarantine"
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").partitionBy(
        *S.TRIP_PARTITION_COLUMNS
    ).parquet(valid_dir)
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).select("trip_id", "reasons")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

TRIP_PREVIEW_SQL = f"""WITH {M.FACT_ID_CTE_SQL}
SELECT trip_id, hvfhs_license_num, request_datetime, PULocationID, DOLocationID, trip_miles, base_passenger_fare, weather
FROM fact_id WHERE trip_id <= 20"""

LAKE_MONTH_SLICE_SQL = f"""WITH {M.FACT_ID_CTE_SQL}
SELECT * FROM fact_id WHERE year * 100 + month BETWEEN 202303 AND 202305"""

QUARANTINE_INVALID_TRIPS_SQL = f"""WITH {M.FACT_ID_CTE_SQL},
r AS (SELECT trip_id, list_filter([
   CASE WHEN pickup_datetime < request_datetime THEN 'pickup_before_request' END,
   CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
   CASE WHEN dropoff_datetime IS NULL THEN 'missing_dropoff' END,
   CASE WHEN trip_time > 28800 THEN 'over_8h' END], lambda x: x IS NOT NULL) AS reasons FROM fact_id)
SELECT trip_id, reasons FROM r WHERE len(reasons) > 0"""

BUILD_LAKE_SQL = f"""WITH {M.FACT_CTE_SQL}, {M.WEATHER_CTE_SQL}
SELECT 'location' AS table_name, count(*) AS rows FROM taxi_zones
UNION ALL SELECT 'hvl', count(*) FROM (SELECT DISTINCT hv_license_number, license_number, base_name, affiliation FROM hv_bases)
UNION ALL SELECT 'weather', count(*) FROM dim_weather
UNION ALL SELECT 'datetime', count(*) FROM (SELECT DISTINCT t FROM (
   SELECT request_datetime AS t FROM fhv_trips UNION ALL SELECT pickup_datetime FROM fhv_trips UNION ALL
   SELECT dropoff_datetime FROM fhv_trips) WHERE t IS NOT NULL)
UNION ALL SELECT 'trip', count(*) FROM fact"""
