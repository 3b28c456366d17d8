"""Merging the small files that streamed and monthly loads leave in the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators.relational import checked_broadcast
from ridelake.sources import commits
from ridelake.sources import lake as L

_MONTH = S.TRIP_PARTITION_COLUMNS


def compact_trip_table(spark: SparkSession, root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each month folder up to about ``target_bytes`` each; returns trips and files per month.

    A month smaller than that gets a single file. Months that are already merged
    are not written, so a second run changes no file. The merge is one commit
    (see :mod:`ridelake.sources.commits`): a run that stops is finished by the
    next one and loses or doubles no trip.
    """
    commits.finish(spark, root)
    trips = L.read_table(spark, root, "trip")
    plan = [(r.year, r.month, r.wanted) for r in _scattered(trips, target_bytes).collect()]  # a row for each month at most
    if plan:
        first, slots = 0, []
        for year, month, wanted in plan:
            slots.append((year, month, first, wanted))
            first += wanted
        places = spark.createDataFrame(slots, "y int, m int, first int, wanted int")
        merged = trips.join(checked_broadcast(places), F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")))
        file = F.col("first") + F.pmod(F.xxhash64("trip_id"), F.col("wanted"))
        commits.commit(spark, root, {"trip": merged.repartitionById(first, file.cast("int")).select(*trips.columns)})
        trips = L.read_table(spark, root, "trip")
    return trips.groupBy(*_MONTH).agg(F.count(F.lit(1)).alias("trips"), F.count_distinct(F.col("_metadata.file_path")).alias("files"))


def _scattered(trips: DataFrame, target_bytes: int) -> DataFrame:
    """Months whose files should be merged, and into how many.

    Merged data takes less space than its parts, so a month may need one file
    less afterwards; only more than twice the files needed count as scattered,
    or two and more where half a file would do.
    """
    files = trips.select(*_MONTH, "_metadata.file_path", "_metadata.file_size").distinct()
    months = files.groupBy(*_MONTH).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    wanted = F.ceil(F.col("bytes") / target_bytes).cast("int")
    return months.withColumn("wanted", wanted).where((F.col("files") > 2 * F.col("wanted")) | ((F.col("bytes") < target_bytes) & (F.col("files") > 1)))
