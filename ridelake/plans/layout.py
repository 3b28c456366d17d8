"""Arranging the trip table so that a question about one pickup zone or one day reads few of a month's files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators.relational import checked_broadcast
from ridelake.sources import commits
from ridelake.sources import lake as L

_MONTH = S.TRIP_PARTITION_COLUMNS
FEWEST_BLOCKS = 64


def cluster_trip_table(spark: SparkSession, root: str, block_trips: int = 1_000_000) -> DataFrame:
    """Rewrite the month folders that are not arranged yet; returns :func:`lookup_shares` of the whole table.

    A month gets at least 64 files (or one per trip) of equal size, none above
    ``block_trips`` trips. Parquet keeps the smallest and largest zone and time of
    each file, so Spark skips the files that a lookup cannot match.

    The change is one commit (see :mod:`ridelake.sources.commits`): a run that
    stops is finished by the next one and loses or doubles no trip. Arranged
    months are remembered by their files and rewritten only after a load has
    changed them. Merging small files undoes the arrangement; use one or the other.
    """
    commits.finish(spark, root)
    marks, done = L.file_marks(spark, root), L.stored_table(spark, root, S.LAYOUT)
    if done is not None:
        same = [marks[c].eqNullSafe(done[c]) for c in (*_MONTH, "mark")]
        marks = marks.join(done, same, "left_anti")
    months = [(r.year, r.month) for r in marks.collect()]  # a row for each month at most
    if months:
        commits.commit(spark, root, {"trip": _arranged(L.read_table(spark, root, "trip").where(L.in_months(months)), block_trips)})
        L.write_table(L.file_marks(spark, root), root, S.LAYOUT)
    return lookup_shares(L.read_table(spark, root, "trip"))


def _arranged(trips: DataFrame, block_trips: int) -> DataFrame:
    """Trips with the number of the file each belongs to.

    A month is cut into spans of time, and each span into blocks by zone, with
    about as many spans as blocks in one. Every second span runs through the
    zones backwards, so that a block across two spans still covers few zones.

    Places are worked out on trips counted per clock hour and zone, a table whose
    size the calendar bounds. Trips themselves are only numbered within such an
    hour and zone, so a zone with most trips is spread over many tasks.
    """
    cell = [*_MONTH, "weather", "PULocationID"]
    month = Window.partitionBy(*_MONTH)
    cells = trips.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.sum("n").over(month))
    blocks = F.least("total", F.greatest(F.lit(FEWEST_BLOCKS), F.ceil(F.col("total") / block_trips)))
    cells = cells.withColumn("blocks", blocks)
    span = F.floor(_before(month.orderBy("weather", "PULocationID")) / F.col("total") * F.round(F.sqrt("blocks")))
    cells = cells.withColumn("span", span)
    along = F.when(F.col("span") % 2 == 0, F.col("PULocationID")).otherwise(-F.col("PULocationID"))
    cells = cells.withColumn("before", _before(month.orderBy("span", along, "weather")))

    sizes = cells.select(*_MONTH, "blocks").distinct()
    first = F.coalesce(F.sum("blocks").over(Window.orderBy(*_MONTH).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select(*[F.col(c).alias(f"_first_{c}") for c in _MONTH], first.alias("first"))  # a row for each month
    cells = cells.join(checked_broadcast(firsts), _same(_MONTH, "_first_"))
    places = cells.select(*[F.col(c).alias(f"_cell_{c}") for c in cell], "total", "blocks", "before", "first")

    numbered = trips.withColumn("_place", F.row_number().over(Window.partitionBy(*cell).orderBy("trip_id")) - 1)
    block = F.floor((F.col("before") + F.col("_place")) * F.col("blocks") / F.col("total"))
    placed = numbered.join(checked_broadcast(places), _same(cell, "_cell_"))
    return placed.select(*trips.columns, (F.col("first") + block).cast("int").alias(S.FILE_NUMBER))


def _before(order: WindowSpec) -> Column:
    """Trips in the cells before this one."""
    return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _same(columns: list[str], prefix: str) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return same


def lookup_shares(trips: DataFrame) -> DataFrame:
    """Per month of a stored trip table: trips, files, and the share of trips in the files that a lookup has to read.

    ``zone_share`` is the mean over the month's pickup zones, ``day_share`` that
    over its request dates. A file has to be read if the value sought lies between
    its smallest and largest.
    """
    rows = trips.select(*_MONTH, F.col("PULocationID").alias("zone"), F.to_date("request_datetime").alias("day"), F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy(*_MONTH, "file").agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{end}_{c}") for c in ("zone", "day") for end, f in (("least", F.min), ("most", F.max))])
    out = per_file.groupBy(*_MONTH).agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("blocks"))
    for sought in ("zone", "day"):
        values = rows.select(*_MONTH, sought).distinct()
        read = values.join(per_file, _MONTH).where(F.col(sought).between(F.col(f"least_{sought}"), F.col(f"most_{sought}")))
        each = read.groupBy(*_MONTH, sought).agg(F.sum("n").alias("read")).groupBy(*_MONTH).agg(F.avg("read").alias(f"{sought}_read"))
        out = out.join(each, _MONTH, "left")
    return out.select(*_MONTH, "trips", "blocks", *[(F.col(f"{c}_read") / F.col("trips")).alias(f"{c}_share") for c in ("zone", "day")])
