"""Small stored summaries of each month's trips, which answer questions about any range of months.

A summary holds, for one licence and request month, the exact number of trips, a
HyperLogLog sketch of the zone pairs served and a KLL sketch of the fares. Each
takes some tens of kilobytes however many trips it covers, and sketches of
several months merge into that of the whole range, so a question about years of
trips reads a few rows per month instead of the trip table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators.relational import checked_broadcast, reliable_checkpoint
from ridelake.sources import lake as L

_MONTH = S.TRIP_PARTITION_COLUMNS
_LG_BUCKETS = 14  # standard error of a distinct count: 0.8 %
_FARES_KEPT = 1000  # rank error of a quantile: about 0.3 %


def refresh_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored summaries in line with the trip table under ``root`` and return them.

    A month's summaries carry a mark of the files they were made from. Loads and
    corrections rewrite only the months whose trips change, so all other months
    are left alone, and a run that stops is repaired by the next one. Trips
    without a request time belong to no month.
    """
    current = [*_MONTH, "made_from"]
    marks = reliable_checkpoint(L.file_marks(spark, root).where("year is not null").withColumnRenamed("mark", "made_from"))
    stored = L.stored_table(spark, root, S.SUMMARIES)
    stale = marks if stored is None else marks.join(stored.select(*current).distinct(), current, "left_anti")
    months = [(r.year, r.month) for r in stale.select(*_MONTH).collect()]
    if months:
        trips = L.read_table(spark, root, "trip").where(L.in_months(months))
        L.write_table(summaries(trips).join(checked_broadcast(marks), _MONTH), root, S.SUMMARIES, only_given_folders=True)
    # A month that lost its last trip may still have summaries; they match no mark.
    return L.read_table(spark, root, S.SUMMARIES).join(checked_broadcast(marks), current, "left_semi")


def summaries(trips: DataFrame) -> DataFrame:
    """One row per licence and request month. Sketches are built before the shuffle, so a licence with most trips loads no task."""
    return trips.groupBy("hvfhs_license_num", *_MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(F.concat_ws(" ", F.col("PULocationID"), F.lit("to"), F.col("DOLocationID")), _LG_BUCKETS).alias("zone_pairs"),
        F.kll_sketch_agg_double("base_passenger_fare", _FARES_KEPT).alias("fares"))


def range_answers(summary: DataFrame) -> DataFrame:
    """Trips, distinct zone pairs and fare quantiles per licence for every range between two of its months.

    Reads the summaries alone. ``trips`` is exact, the others are estimates.
    """
    at = F.format_string("%04d-%02d", *_MONTH)
    own = summary.withColumn("at", at)
    ends = own.select(F.col("hvfhs_license_num").alias("licence"), F.col("at").alias("to_month"))
    begins = own.select(F.col("hvfhs_license_num").alias("from_licence"), F.col("at").alias("from_month"))
    ranges = begins.join(ends, F.col("from_licence").eqNullSafe(F.col("licence")) & (F.col("from_month") <= F.col("to_month"))).drop("from_licence")
    within = F.col("hvfhs_license_num").eqNullSafe(F.col("licence")) & F.col("at").between(F.col("from_month"), F.col("to_month"))
    merged = own.join(ranges, within).groupBy("hvfhs_license_num", "from_month", "to_month").agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("zone_pairs").alias("zone_pairs"), F.kll_merge_agg_double("fares").alias("fares"))
    return merged.select(
        "hvfhs_license_num", "from_month", "to_month", "trips", F.hll_sketch_estimate("zone_pairs").alias("est_zone_pairs"),
        *[F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(q))).alias(name)
          for q, name in ((0.5, "p50_fare"), (0.95, "p95_fare"))])
