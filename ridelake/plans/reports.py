"""The nine standing questions, answered from the stored lake alone and kept as tables beside it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import analyses as A
from ridelake.sources import lake as L

FOLDER = "reports"

# Report -> its key columns and its plan over the lake's tables.
REPORTS: dict[str, tuple[list[str], Callable[[dict[str, DataFrame]], DataFrame]]] = {
    "trips_by_condition": (["condition"], lambda t: A.trips_by_condition(t["trip"], t["weather"])),
    "trip_share_by_condition": (["condition"], lambda t: A.trip_share_by_condition(t["trip"], t["weather"])),
    "revenue_by_condition": (["condition"], lambda t: A.revenue_by_condition(t["trip"], t["weather"])),
    "avg_trip_by_condition": (["condition"], lambda t: A.avg_trip_by_condition(t["trip"], t["weather"])),
    "trips_by_condition_hour": (["condition", "hour"], lambda t: A.trips_by_condition_hour(t["trip"], t["weather"])),
    "total_trips": ([], lambda t: A.total_trips(t["trip"])),
    "revenue_by_affiliation": (["affiliation"], lambda t: A.revenue_by_affiliation(t["trip"], t["hvl"])),
    "trips_by_weekday": (["dow"], lambda t: A.trips_by_weekday(t["trip"])),
    "top_pickup_zones": (["PULocationID", "borough", "zone"], lambda t: A.top_pickup_zones(t["trip"], t["location"])),
}


def lake_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Write each answer to ``<root>/reports/<name>``, replacing the old one, and return all as one list.

    The list has a row per report, answer row and measure. ``item`` holds the key
    values as text, joined by ' | ', with NULL for a missing one.
    """
    tables = {name: L.read_table(spark, root, name) for name in ("trip", "weather", "location", "hvl")}
    return reduce(lambda a, b: a.unionByName(b), [_as_list(name, keys, _stored(answer(tables), root, name)) for name, (keys, answer) in REPORTS.items()])


def _stored(answer: DataFrame, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{FOLDER}/{name}"
    answer.coalesce(1).write.mode("overwrite").parquet(path)  # a few hundred rows at most
    return answer.sparkSession.read.parquet(path)


def _as_list(name: str, keys: list[str], answer: DataFrame) -> DataFrame:
    item = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys else F.lit("")
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in answer.columns if c not in keys]
    return answer.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*values)))


def _list_sql(name: str, keys: list[str], measures: list[str]) -> str:
    sql = getattr(A, f"{name.upper()}_SQL")
    item = " || ' | ' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in keys) or "''"
    return " UNION ALL ".join(f"SELECT '{name}' AS report, {item} AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({sql})" for m in measures)


# Reference SQL (DuckDB): the statements of the nine questions, as one list.
LAKE_ANALYSIS_REPORT_SQL = " UNION ALL ".join(_list_sql(name, REPORTS[name][0], measures) for name, measures in {
    "trips_by_condition": ["trips"], "trip_share_by_condition": ["trips_count", "trips_percentage"], "revenue_by_condition": ["total_revenue"],
    "avg_trip_by_condition": ["avg_miles", "avg_time"], "trips_by_condition_hour": ["num_trips"], "total_trips": ["total_trips"],
    "revenue_by_affiliation": ["total_revenue"], "trips_by_weekday": ["total_trips"], "top_pickup_zones": ["total_trips"]}.items())
