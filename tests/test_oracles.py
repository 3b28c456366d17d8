"""Each job equals the DuckDB statement kept beside its code, on small and odd tables.

A job ``name`` in :mod:`ridelake.jobs` is compared with the constant
``NAME_SQL`` of the plan module that defines it. Jobs that validate the trip
source must refuse the odd tables, whose licence column holds NULLs.
"""

from __future__ import annotations

import inspect
import os

import pytest

from oracle import assert_same, duck
from ridelake import jobs as J
from ridelake.operators.quality import DataQualityError
from ridelake.plans import analyses, audits, fleet, insights, lake_build, last_weather, model, releases, reports

SQL_MODULES = (analyses, audits, fleet, insights, lake_build, last_weather, model, releases, reports)


def _sql(name: str) -> str | None:
    for mod in SQL_MODULES:
        sql = getattr(mod, name.upper() + "_SQL", None)
        if sql is not None:
            return sql
    return None


JOBS = sorted(
    n for n, f in inspect.getmembers(J, inspect.isfunction) if not n.startswith("_") and f.__module__ == J.__name__
)
WITH_SQL = [n for n in JOBS if _sql(n)]

# Jobs that check the trip source before writing and so must fail on NULL licences.
VALIDATING = {"build_lake", "fact_trip", "lake_month_slice", "monthly_refresh", "lake_monthly_refresh",
              "quarantine_invalid_trips", "source_quality_report", "trip_preview", "sql_over_views",
              "lake_analysis_report"}


def test_most_jobs_have_a_duckdb_statement():
    assert len(WITH_SQL) >= 55, sorted(set(JOBS) - set(WITH_SQL))


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in ("sf0.001", "odd")}


# Every job runs on the odd tables; jobs that must refuse them also run on the small clean tables.
CASES = [(n, "odd") for n in WITH_SQL] + [(n, "sf0.001") for n in WITH_SQL if n in VALIDATING]


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_sql(spark, data_root, ducks, name, folder):
    root = os.path.join(data_root, folder)
    job = getattr(J, name)
    if folder == "odd" and name in VALIDATING:
        with pytest.raises(DataQualityError):
            job(spark, root).collect()
        return
    assert_same(job(spark, root), ducks[folder], _sql(name))


@pytest.mark.parametrize("name", ["trips_by_condition", "trip_share_by_condition", "revenue_by_condition",
                                  "avg_trip_by_condition", "trips_by_condition_hour", "total_trips",
                                  "revenue_by_affiliation", "trips_by_weekday", "top_pickup_zones"])
def test_nine_analyses_at_sf001(spark, sf001, duck001, name):
    assert_same(getattr(J, name)(spark, sf001), duck001, _sql(name))


SORTED = {
    "trips_by_condition": "trips", "trip_share_by_condition": "trips_count", "revenue_by_condition": "total_revenue",
    "avg_trip_by_condition": "avg_time", "trips_by_condition_hour": "num_trips", "revenue_by_affiliation": "total_revenue",
    "trips_by_weekday": "total_trips", "top_pickup_zones": "total_trips",
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_analyses_come_sorted_by_their_measure(spark, sf001, name):
    values = [r[SORTED[name]] for r in getattr(J, name)(spark, sf001).collect()]
    assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
