"""Reading and writing the lake: five Parquet tables under one root.

The trip table is stored in one folder per request year and month, so readers
that filter on ``year``/``month`` only list and scan the folders they need.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.operators.relational import checkpoint_dir

WORK_DIR_CONF = "spark.ridelake.workDir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs whose location the caller did not choose.

    ``spark.ridelake.workDir`` when set, else a folder beside the cluster's
    checkpoint folder. Both must be on shared storage on a cluster.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ridelake-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused output folder under the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """The rows as a table in the work folder.

    Loops that join their own results use this instead of a checkpoint, which
    keeps Spark's size estimate of the plan behind it: that estimate multiplies
    with each join until planning takes longer than the work.
    """
    path = fresh_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{S.LAKE_TABLES.get(name, name)}"


def write_table(df: DataFrame, root: str, name: str, only_given_folders: bool = False) -> str:
    """Replace one lake table and return its folder.

    With ``only_given_folders``, a partitioned table keeps the folders that
    ``df`` has no rows for.
    """
    path = table_dir(root, name)
    mode = "dynamic" if only_given_folders and name in S.PARTITION_COLUMNS else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*S.PARTITION_COLUMNS.get(name, [])).parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lake table; partitioned ones recover columns such as ``year`` and ``month`` from their folder names."""
    table = spark.read.parquet(table_dir(root, name))
    return table.select(*S.DATETIME_COLUMNS) if name == "datetime" else table


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A lake table, or None when ``root`` does not hold it."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_trip_months(spark: SparkSession, root: str, from_month: str, to_month: str) -> DataFrame:
    """Stored trips whose request (year, month) lies in [from_month, to_month] (yyyy-MM).

    The bounds become a filter on the partition columns, which Spark applies
    while listing folders, so other months are never read.
    """
    fy, fm = (int(x) for x in from_month.split("-"))
    ty, tm = (int(x) for x in to_month.split("-"))
    trips = read_table(spark, root, "trip")
    ym = F.col("year") * 100 + F.col("month")
    return trips.where((ym >= fy * 100 + fm) & (ym <= ty * 100 + tm)).select(*S.FACT_COLUMNS)


def in_months(months: list[tuple[int, int]]) -> Column:
    """A filter on the folders of the given (year, month) pairs."""
    one = [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months]
    return reduce(lambda a, b: a | b, one, F.lit(False))


def file_marks(spark: SparkSession, root: str) -> DataFrame:
    """A value per month folder of the trip table that changes whenever one of its files does. Reads no column data."""
    files = read_table(spark, root, "trip").select(*S.TRIP_PARTITION_COLUMNS, F.col("_metadata.file_name").alias("file")).distinct()
    return files.groupBy(*S.TRIP_PARTITION_COLUMNS).agg(F.bit_xor(F.xxhash64("file")).alias("mark"))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the five lake tables to SQL as temporary views named after them."""
    names = []
    for name in S.LAKE_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    return names
