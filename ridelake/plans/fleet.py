"""Vehicles in use: how many trips of an operator are under way at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake import schemas as S

_KEYS = ["hvfhs_license_num", "trip_date"]


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The largest number of trips under way at one moment, per date and licence, and the first such moment.

    Takes distinct trips. One is under way from pickup until just before
    drop-off; without a drop-off after the pickup it is left out. Trips that
    began on earlier dates count, however long they last.

    Pickups add one and drop-offs take one away. These changes are added up per
    licence and moment before any shuffle, then per hour; a running sum over the
    hours gives the level at which each hour starts, so the running sums over
    moments are confined to an hour and no licence is confined to one task.
    """
    rides = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    ends = F.array(F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))
    changes = _per_moment(rides.select("hvfhs_license_num", F.inline(ends)))
    changes = _per_moment(changes.unionByName(_midnights(changes)))

    hours = changes.groupBy(*_KEYS, "hour").agg(F.sum("change").alias("total"))
    before = Window.partitionBy("hvfhs_license_num").orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select(F.col("hvfhs_license_num").alias("licence"), F.col("trip_date").alias("date"), F.col("hour").alias("at"),
                          F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    same = F.col("hvfhs_license_num").eqNullSafe(F.col("licence")) & (F.col("trip_date") == F.col("date")) & (F.col("hour") == F.col("at"))
    within = Window.partitionBy(*_KEYS, "hour").orderBy("moment")
    level = (F.col("start") + F.sum("change").over(within)).alias("level")
    levels = changes.join(starts, same).select(*_KEYS, "moment", level)
    best = levels.groupBy(*_KEYS).agg(F.min(F.struct((-F.col("level")).alias("less"), "moment")).alias("best"))
    return best.where("best.less < 0").select("trip_date", "hvfhs_license_num", (-F.col("best.less")).alias("peak"), F.col("best.moment").alias("peak_time"))


def _per_moment(changes: DataFrame) -> DataFrame:
    total = changes.groupBy("hvfhs_license_num", "moment").agg(F.sum("change").alias("change"))
    return total.withColumn("trip_date", F.to_date("moment")).withColumn("hour", F.hour("moment")).select("hvfhs_license_num", "moment", "change", "trip_date", "hour")


def _midnights(changes: DataFrame) -> DataFrame:
    """A change of zero at each midnight that trips pass, so that their dates have a moment to report."""
    days = changes.groupBy(*_KEYS).agg(F.sum("change").alias("change"))
    order = Window.partitionBy("hvfhs_license_num").orderBy("trip_date")
    passed = days.select("hvfhs_license_num", "trip_date", F.sum("change").over(order).alias("level"), F.lead("trip_date").over(order).alias("next")).where("level > 0")
    midnight = F.explode(F.expr("sequence(date_add(trip_date, 1), next)")).alias("trip_date")
    return passed.select("hvfhs_license_num", midnight).select(
        "hvfhs_license_num", F.col("trip_date").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change"), "trip_date", F.lit(0).alias("hour"))


# Reference SQL (DuckDB): counts the trips under way at every pickup and every midnight.
PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH rides AS (
  SELECT hvfhs_license_num AS l, pickup_datetime AS p, dropoff_datetime AS d
  FROM (SELECT DISTINCT {", ".join(S.TRIP_SOURCE_COLUMNS)} FROM fhv_trips) WHERE dropoff_datetime > pickup_datetime),
moments AS (
  SELECT l, p AS m FROM rides
  UNION SELECT l, unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM rides),
counts AS (
  SELECT moments.l, m, count(*) AS n FROM moments JOIN rides ON moments.l IS NOT DISTINCT FROM rides.l AND p <= m AND m < d GROUP BY ALL)
SELECT CAST(m AS DATE) AS trip_date, l AS hvfhs_license_num, n AS peak, m AS peak_time
FROM counts QUALIFY row_number() OVER (PARTITION BY CAST(m AS DATE), l ORDER BY n DESC, m) = 1"""
