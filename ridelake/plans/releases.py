"""Keeping a stored lake current, one monthly trip release at a time.

* :func:`monthly_refresh` - load a release into the trip table.
* :func:`release_correction` - replace a loaded release by its corrected publication.
* :func:`lake_monthly_refresh` - load a release, its calendar and weather, and renew the lookups.

Trips are compared in their 20 source columns as delivered, before the fill of a
missing originating base. A record beside the trip table tells which release
delivered which trip, so a correction knows which trips no release delivers any
more. Every load is one commit (see :mod:`ridelake.sources.commits`): a run that
stops is finished by the next one, and repeating a load changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators import quality as Q
from ridelake.operators.relational import checked_broadcast, reliable_checkpoint
from ridelake.plans import audits as AU
from ridelake.plans import lake_build as LB
from ridelake.plans import model as M
from ridelake.sources import commits
from ridelake.sources import lake as L


def monthly_refresh(raw: DataFrame, release: str, root: str) -> DataFrame:
    """Load release ``release`` (yyyy-MM) of the raw trips into the trip table under ``root``.

    Rows equal to a stored trip are skipped; the rest are numbered from the
    stored maximum + 1 in fact order. Only month folders that gain rows are
    rewritten. Returns trips per (year, month).
    """
    spark = raw.sparkSession
    batch = raw.where(F.col("release_month") == F.lit(release))
    requested = _checked(batch)
    commits.finish(spark, root)
    found, fresh = _compare(batch, requested, root)
    commits.commit(spark, root, _with_gained(spark, root, fresh) | _deliveries(found, fresh, release))
    return month_counts(spark, root)


def release_correction(corrected: DataFrame, release: str, root: str) -> DataFrame:
    """Replace the loaded release ``release`` by the rows of its corrected publication.

    Trips that neither the corrected rows nor another release deliver are
    removed; new ones are added with ids above the stored maximum; all others
    keep their ids and values. Months without such a change are not written.
    Needs a table whose releases were loaded by this module, and raises if the
    release is not among them. Returns trips and fares per (year, month).
    """
    spark = corrected.sparkSession
    requested = _checked(corrected)
    commits.finish(spark, root)
    record = L.stored_table(spark, root, S.DELIVERIES)
    loaded = record.where(F.col("release") == _number(release)) if record is not None else None
    if loaded is None or loaded.isEmpty():
        raise ValueError(f"Release {release} has not been loaded into {root}")
    found, fresh = _compare(corrected, requested, root)
    dropped = reliable_checkpoint(loaded.join(found.where("stored_id is not null").select(F.col("stored_id").alias("trip_id")), "trip_id", "left_anti"))
    # Few trips are withdrawn, so the record of the other releases is only filtered, not shuffled.
    elsewhere = record.where(F.col("release") != _number(release)).select("trip_id").join(checked_broadcast(dropped.select("trip_id")), "trip_id", "left_semi")
    gone = reliable_checkpoint(dropped.join(elsewhere.distinct(), "trip_id", "left_anti"))
    months = _months(gone.select("year", "month").union(fresh.select("year", "month")))
    trips = L.read_table(spark, root, "trip").where(L.in_months(months)).join(checked_broadcast(gone.select("trip_id")), "trip_id", "left_anti")
    trips = trips.select(*S.STORED_TRIP_COLUMNS).unionByName(fresh)
    commits.commit(spark, root, ({"trip": trips} if months else {}) | _deliveries(found, fresh, release), months)
    return L.read_table(spark, root, "trip").groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.sum(F.col("base_passenger_fare").cast("decimal(18,2)")).cast("double").alias("total_fare")
    )


def lake_monthly_refresh(sources: dict[str, DataFrame], release: str, root: str) -> DataFrame:
    """Bring all five tables up to date with release ``release``; returns the rows of each.

    ``sources`` maps trip, weather, location and hvl to the raw DataFrames. All
    are checked before any write. Trips are loaded as by :func:`monthly_refresh`.
    The calendar gains the release's new timestamps, weather dated in the release
    month replaces that month's stored rows, and both lookups are replaced.
    """
    spark = sources["trip"].sparkSession
    batch = sources["trip"].where(F.col("release_month") == F.lit(release))
    observed, requested = _with_months(batch)
    Q.enforce(AU.source_quality_report(sources | {"trip": observed}))
    AU.enforce_trip_schema(spark, batch)
    commits.finish(spark, root)
    found, fresh = _compare(batch, requested, root)
    weather = M.weather_table(sources["weather"].where(F.col("date").startswith(release)), validate=False)
    stored = L.stored_table(spark, root, "weather")
    if stored is not None:
        weather = stored.where(~F.col("date").startswith(release)).unionByName(weather)
    commits.commit(spark, root, _with_gained(spark, root, fresh) | _deliveries(found, fresh, release) | {
        "datetime": _calendar(found, root), "weather": weather,
        "location": M.location_table(sources["location"], validate=False), "hvl": M.licence_table(sources["hvl"], validate=False)})
    return LB.table_counts(spark, root)


def load_releases(raw: DataFrame, root: str) -> DataFrame:
    """Load every release of the raw trips in ascending order; returns trips per (year, month)."""
    for release in release_months(raw):
        monthly_refresh(raw, release, root)
    return month_counts(raw.sparkSession, root)


def load_lake_releases(sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the lake up to date with every release in ascending order; returns the rows of each table after each load."""
    log = [(release, r.table_name, r.rows) for release in release_months(sources["trip"]) for r in lake_monthly_refresh(sources, release, root).collect()]
    return sources["trip"].sparkSession.createDataFrame(log, "release_month string, table_name string, rows long")


def release_months(raw: DataFrame) -> list[str]:
    """The releases of the raw trips in ascending order: one value per monthly file.

    A row without release month would belong to no load, so it is an error.
    """
    releases = [r[0] for r in raw.select("release_month").distinct().collect()]
    if None in releases:
        raise Q.DataQualityError("Trips without release_month cannot be loaded by release")
    return sorted(releases)


def month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored trips per (year, month) of the trip table."""
    return L.read_table(spark, root, "trip").groupBy("year", "month").agg(F.count(F.lit(1)).cast("long").alias("trips"))


def _checked(batch: DataFrame) -> Observation:
    """Check a release; returns the months of its requests, which the same scan finds."""
    observed, requested = _with_months(batch)
    M.validate_trips(observed)
    AU.enforce_trip_schema(batch.sparkSession, batch)
    return requested


def _with_months(batch: DataFrame) -> tuple[DataFrame, Observation]:
    """A release that notes the months of its requests when it is read as a whole.

    One whose request times are missing or of another type is left as it is, for the checks to refuse.
    """
    requested = Observation()
    if dict(batch.dtypes).get("request_datetime") != S.TRIP_SOURCE_TYPES["request_datetime"]:
        return batch, requested
    month = F.struct(F.year("request_datetime").alias("year"), F.month("request_datetime").alias("month"))
    return batch.observe(requested, F.collect_set(month).alias("months")), requested


def _number(release: str) -> int:
    """A release month as a number, which folder names keep without loss."""
    return int(release.replace("-", ""))


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) pairs: a bounded list that prunes the stored folders."""
    return [(r.year, r.month) for r in rows.select("year", "month").distinct().collect()]


def _compare(batch: DataFrame, requested: Observation, root: str) -> tuple[DataFrame, DataFrame]:
    """The distinct trips of a release with the id of the equal stored trip, and those not stored yet as new rows.

    The comparison runs once and is checkpointed, so numbering and staging do not repeat its shuffle.
    """
    spark = batch.sparkSession
    delivered = batch.select(*S.TRIP_SOURCE_COLUMNS, F.lit(None).cast("long").alias("trip_id"))
    stored, compared = L.stored_table(spark, root, "trip"), Observation()
    if stored is not None:
        months = [(m.year, m.month) for m in requested.get["months"]]
        earlier = stored.where(L.in_months(months)).observe(compared, F.max("trip_id").alias("highest_id"))
        delivered = delivered.unionByName(M.as_delivered(earlier).select(*delivered.columns))
    # A stored trip has an id and a delivered one has none, so one aggregate tells which trips are both.
    trips = M.distinct_trips(delivered, F.max("trip_id").alias("stored_id"), F.bool_or(F.col("trip_id").isNull()).alias("is_delivered"))
    found = reliable_checkpoint(M.with_trip_keys(trips.where("is_delivered"), keep_raw_base=True, keep=["stored_id"]))
    start = 0 if stored is None else _highest_id(stored, compared.get["highest_id"] or 0)
    return found, M.stored_trips(found.where("stored_id is null"), after=start)


def _highest_id(stored: DataFrame, known: int) -> int:
    """The highest stored trip id, given the highest of some months: files without a higher one are not read."""
    return stored.where(F.col("trip_id") > known).agg(F.coalesce(F.max("trip_id"), F.lit(known))).first()[0]


def _with_gained(spark: SparkSession, root: str, fresh: DataFrame) -> dict[str, DataFrame]:
    """The month folders that gain new trips, with all their rows; nothing if there are none."""
    months = _months(fresh)
    if not months:
        return {}
    stored = L.stored_table(spark, root, "trip")
    return {"trip": fresh if stored is None else stored.where(L.in_months(months)).select(*S.STORED_TRIP_COLUMNS).unionByName(fresh)}


def _deliveries(found: DataFrame, fresh: DataFrame, release: str) -> dict[str, DataFrame]:
    """The ids of all trips that a release delivers."""
    known = found.where("stored_id is not null").select(F.col("stored_id").alias("trip_id"), "year", "month")
    return {S.DELIVERIES: known.union(fresh.select("trip_id", "year", "month")).withColumn("release", F.lit(_number(release)))}


def _calendar(found: DataFrame, root: str) -> DataFrame:
    """The months of the calendar that gain timestamps from a release's distinct trips, with all their rows."""
    stored = L.stored_table(found.sparkSession, root, "datetime")
    if stored is None:
        return M.datetime_table(found)
    delivered = reliable_checkpoint(M.datetime_table(found))
    new = reliable_checkpoint(delivered.join(stored.where(L.in_months(_months(delivered))).select("datetime_id"), "datetime_id", "left_anti").select(*S.DATETIME_COLUMNS))
    return stored.where(L.in_months(_months(new))).unionByName(new)


# Reference SQL (DuckDB) ------------------------------------------------------

MONTHLY_REFRESH_SQL = f"""WITH {M.FACT_CTE_SQL}
SELECT year, month, count(*) AS trips FROM fact GROUP BY ALL"""

_SOURCE = ", ".join(S.TRIP_SOURCE_COLUMNS)

LAKE_MONTHLY_REFRESH_SQL = f"""WITH {M.WEATHER_CTE_SQL},
releases AS (SELECT DISTINCT release_month FROM fhv_trips),
stamps AS (
  SELECT t, min(release_month) AS since FROM (
    SELECT request_datetime AS t, release_month FROM fhv_trips UNION ALL SELECT pickup_datetime, release_month FROM fhv_trips
    UNION ALL SELECT dropoff_datetime, release_month FROM fhv_trips) WHERE t IS NOT NULL GROUP BY t),
trips AS (SELECT {_SOURCE}, min(release_month) AS since FROM fhv_trips GROUP BY ALL)
SELECT release_month, 'location' AS table_name, (SELECT count(*) FROM taxi_zones) AS rows FROM releases
UNION ALL SELECT release_month, 'hvl', (SELECT count(*) FROM (SELECT DISTINCT hv_license_number, license_number, base_name, affiliation FROM hv_bases)) FROM releases
UNION ALL SELECT r.release_month, 'weather', (SELECT count(*) FROM dim_weather w WHERE w.date[:7] <= r.release_month AND w.date[:7] IN (SELECT release_month FROM releases)) FROM releases r
UNION ALL SELECT r.release_month, 'datetime', (SELECT count(*) FROM stamps WHERE since <= r.release_month) FROM releases r
UNION ALL SELECT r.release_month, 'trip', (SELECT count(*) FROM trips WHERE since <= r.release_month) FROM releases r"""
