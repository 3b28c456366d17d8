"""Changing several lake tables as one step that a later run can finish.

A change is written to a staging folder first. Then a log beside the tables names
that folder, the tables take over what it holds, and the log marks it as done. A
run that stops before the log entry leaves the lake as it was; one that stops
later leaves a change that :func:`finish` completes, as taking over the same
folder again gives the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.sources import lake as L

LOG = "commit_log"
_ENTRY = "staged string, tables array<string>, emptied array<struct<year: int, month: int>>, state string"


def commit(spark: SparkSession, root: str, changes: dict[str, DataFrame], months: list[tuple[int, int]] = ()) -> None:
    """Replace tables, or the folders of a partitioned table that ``changes`` has rows for.

    ``months`` names the month folders of the trip table that the change covers;
    those without rows in it become empty.
    """
    staged = L.fresh_dir(spark, "staging")
    for name, df in changes.items():
        df.write.partitionBy(*S.PARTITION_COLUMNS.get(name, [])).parquet(f"{staged}/{name}")
    written = [name for name in changes if _staged(spark, staged, name) is not None]
    held = {(r.year, r.month) for r in _staged(spark, staged, "trip").select("year", "month").distinct().collect()} if months and "trip" in written else set()
    entry = (staged, written, [m for m in months if m not in held])
    _log(spark, root, entry, "staged")
    _take_over(spark, root, *entry)
    _log(spark, root, entry, "done")


def finish(spark: SparkSession, root: str) -> None:
    """Complete a change that was stopped after it was staged."""
    for entry in _open(spark, root):
        _take_over(spark, root, *entry)
        _log(spark, root, entry, "done")


def void(spark: SparkSession, root: str) -> None:
    """Forget a stopped change, because its tables are about to be replaced."""
    for entry in _open(spark, root):
        _log(spark, root, entry, "done")


def _take_over(spark: SparkSession, root: str, staged: str, tables: list[str], emptied: list[tuple[int, int]]) -> None:
    for name in tables:
        L.write_table(_in_files(_staged(spark, staged, name)), root, name, only_given_folders=True)
    for month in emptied:
        trips = L.read_table(spark, root, "trip").drop(*S.TRIP_PARTITION_COLUMNS)
        folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(S.TRIP_PARTITION_COLUMNS, month))
        spark.createDataFrame([], trips.schema).write.mode("overwrite").parquet(f"{L.table_dir(root, 'trip')}/{folder}")


def _in_files(staged: DataFrame) -> DataFrame:
    """Rows gathered by the file they are meant for, where the change says so."""
    if S.FILE_NUMBER not in staged.columns:
        return staged
    files = staged.agg(F.max(S.FILE_NUMBER)).first()[0] + 1
    return staged.repartitionById(files, F.col(S.FILE_NUMBER)).drop(S.FILE_NUMBER)


def _staged(spark: SparkSession, staged: str, name: str) -> DataFrame | None:
    """A staged table, or None when the change had no rows for it."""
    return L.stored_table(spark, staged, name)


def _log(spark: SparkSession, root: str, entry: tuple, state: str) -> None:
    spark.createDataFrame([(*entry, state)], _ENTRY).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{LOG}")


def _open(spark: SparkSession, root: str) -> list[tuple]:
    """Staged changes that may not have reached all their tables: one at most, after a stop."""
    try:
        log = spark.read.schema(_ENTRY).json(f"{root.rstrip('/')}/{LOG}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    states = log.groupBy("staged").agg(F.first("tables").alias("tables"), F.first("emptied").alias("emptied"), F.bool_or(F.col("state") == "done").alias("done"))
    return [(r.staged, list(r.tables), [tuple(m) for m in r.emptied]) for r in states.where("not done").collect()]
