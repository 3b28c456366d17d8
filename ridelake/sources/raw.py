"""Readers for the four raw sources.

Sources arrive either as Parquet tables (one folder or file per source) or,
for the lookups and weather, as headed CSV text. Readers take any Hadoop URI;
nothing here names a particular folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.operators.quality import DataQualityError

RAW_TABLES = ("fhv_trips", "weather_obs", "taxi_zones", "hv_bases")


def table_path(root: str, name: str) -> str:
    """Location of a raw Parquet table under a source root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """One or many Parquet files (path, folder or glob); columns and filters are pushed to the scan."""
    return spark.read.parquet(path)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw source table stored as ``<root>/<name>.parquet``."""
    return read_parquet(spark, table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "fhv_trips")


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "weather_obs")


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "taxi_zones")


def read_bases(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "hv_bases")


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV (or glob of CSVs) with every column read as a string.

    ``enforceSchema=False`` makes Spark compare each file's header with the
    first one, so files whose columns are in another order fail instead of
    being bound by position.
    """
    return spark.read.options(header=True, enforceSchema=False, inferSchema=False).csv(path)


# How delivered CSV files keep text as it is: quotes are doubled, blanks stay, and NULL is an
# unquoted empty field while empty text is a quoted one.
CSV_TEXT = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Spark's reader takes quoted empty fields for NULL as well, unless it is told to read them as some text.
_EMPTY = "\x00(empty text)\x00"


def read_csv_by_header(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """All headed CSV files of a glob, each with its columns bound by its own header.

    Every column is read as text, unchanged. Files may have their columns in
    different orders; those with equal headers are read in one scan. Raises if
    there is no file, or if one lacks a required column. Columns beyond the
    required ones are NULL for the files without them.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(files):
        by_header.setdefault(tuple(spark.read.options(**CSV_TEXT).csv(file).columns), []).append(file)
    if not by_header:
        raise DataQualityError(f"There is no file at {path}")
    for header, own in by_header.items():
        missing = [c for c in required if c not in header]
        if missing:
            raise DataQualityError(f"File {own[0]} does not contain column {', '.join(missing)}")
    scans = [spark.read.options(**CSV_TEXT, emptyValue=_EMPTY).schema(StructType([StructField(c, StringType()) for c in header])).csv(own)
             for header, own in by_header.items()]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    return table.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in table.columns])
