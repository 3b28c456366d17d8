"""Writing and maintaining the lake: full build, refresh, month slices and quarantine."""

from __future__ import annotations

import os
import shutil
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake import jobs as J
from ridelake import schemas as S
from ridelake.operators.quality import DataQualityError
from ridelake.plans import lake_build as LB
from ridelake.plans import model as M
from ridelake.plans import releases as RE
from ridelake.sources import commits
from ridelake.sources import lake as L
from ridelake.sources import raw as R
from rows import obs, trip, trips_df, weather_df


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / f"lake-{uuid.uuid4().hex[:8]}")


def _sources(spark, trip_rows):
    zones = spark.createDataFrame(
        [("1", "Manhattan", "A", "Yellow Zone"), ("2", "Queens", "B", "Boro Zone"), ("88", "Queens", "C", "Airports")],
        "location_id string, borough string, zone string, service_zone string",
    )
    bases = spark.createDataFrame(
        [("HV0003", "B00001", "Alpha", "Brand"), ("HV0003", "B00001", "Alpha", "Brand")],
        "hv_license_number string, license_number string, base_name string, affiliation string",
    )
    weather = weather_df(spark, [obs("2023-01-05", "1:51 PM"), obs("2023-02-01", "12:51 AM", cond="Rain")])
    return {"trip": trips_df(spark, trip_rows), "weather": weather, "location": zones, "hvl": bases}


def _trip_rows():
    return [
        trip(datetime(2023, 1, 5, 13, 10)),
        trip(datetime(2023, 1, 31, 23, 59), release="2023-02"),
        trip(datetime(2023, 2, 1, 0, 20), pu=88),
        trip(datetime(2023, 2, 1, 0, 20), pu=88),
        trip(datetime(2023, 3, 3, 3, 3), origin="B00009"),
    ]


def test_build_lake_writes_five_tables(spark, root):
    out = {r.table_name: r.rows for r in LB.build_lake(_sources(spark, _trip_rows()), root).collect()}
    assert out == {"location": 3, "hvl": 1, "weather": 2, "datetime": 12, "trip": 4}
    months = sorted(d for d in os.listdir(os.path.join(root, "trip", "year=2023")))
    assert months == ["month=1", "month=2", "month=3"]
    again = {r.table_name: r.rows for r in LB.build_lake(_sources(spark, _trip_rows()), root).collect()}
    assert again == out


def test_build_lake_writes_nothing_on_a_failed_check(spark, root):
    rows = _trip_rows() + [trip(datetime(2023, 4, 1), licence=None)]
    with pytest.raises(DataQualityError):
        LB.build_lake(_sources(spark, rows), root)
    assert not os.path.exists(root)


def test_rerun_repairs_a_partial_lake(spark, root):
    srcs = _sources(spark, _trip_rows())
    L.write_table(M.location_table(srcs["location"]), root, "location")
    L.write_table(srcs["hvl"].limit(0), root, "hvl")
    out = {r.table_name: r.rows for r in LB.build_lake(srcs, root).collect()}
    assert out["hvl"] == 1 and out["trip"] == 4


def _fact_months(spark, raw):
    fact = M.fact_trip_table(raw)
    return sorted((r.year, r.month, r.n) for r in fact.groupBy("year", "month").agg(F.count("*").alias("n")).collect())


def test_monthly_refresh_is_repeatable_and_keeps_ids(spark, root):
    raw = trips_df(spark, _trip_rows())
    RE.monthly_refresh(raw, "2023-01", root)
    first = {r.trip_id: r.request_datetime for r in L.read_table(spark, root, "trip").collect()}
    jan = os.path.join(root, "trip", "year=2023", "month=1")
    jan_files = sorted(os.listdir(jan))
    RE.monthly_refresh(raw, "2023-03", root)
    assert sorted(os.listdir(jan)) == jan_files  # a month that gains nothing is not rewritten
    RE.monthly_refresh(raw, "2023-02", root)
    RE.monthly_refresh(raw, "2023-02", root)
    out = RE.monthly_refresh(raw, "2023-03", root)
    got = sorted((r.year, r.month, r.trips) for r in out.collect())
    assert got == _fact_months(spark, raw)
    stored = {r.trip_id: r.request_datetime for r in L.read_table(spark, root, "trip").collect()}
    assert all(stored[k] == v for k, v in first.items())
    assert sorted(stored) == list(range(1, len(stored) + 1))


def test_refresh_finishes_a_swap_that_was_stopped(spark, root, monkeypatch):
    raw = trips_df(spark, _trip_rows())
    RE.monthly_refresh(raw, "2023-01", root)
    before = {r.trip_id: r.request_datetime for r in L.read_table(spark, root, "trip").collect()}

    def stop_after_delete(spark, root, *entry):
        shutil.rmtree(os.path.join(root, "trip", "year=2023", "month=1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(commits, "_take_over", stop_after_delete)
        with pytest.raises(KeyboardInterrupt):
            RE.monthly_refresh(raw.where("release_month = '2023-01'").union(
                trips_df(spark, [trip(datetime(2023, 1, 9, 9, 9))])), "2023-01", root)
    RE.monthly_refresh(raw, "2023-01", root)
    after = {r.trip_id: r.request_datetime for r in L.read_table(spark, root, "trip").where("month = 1").collect()}
    assert datetime(2023, 1, 9, 9, 9) in after.values()
    assert all(after[k] == v for k, v in before.items() if v.month == 1)


def test_loads_refuse_a_wrongly_typed_source(spark, root):
    raw = trips_df(spark, _trip_rows()).withColumn("trip_miles", F.col("trip_miles").cast("string"))
    for load in (lambda: LB.write_fact(raw, root), lambda: RE.monthly_refresh(raw, "2023-01", root)):
        with pytest.raises(DataQualityError, match="trip_miles"):
            load()
    assert not os.path.exists(os.path.join(root, "trip"))


def test_analyses_read_a_stored_lake(spark, sf001, root):
    LB.build_lake({"trip": R.read_trips(spark, sf001), "weather": R.read_weather(spark, sf001),
                   "location": R.read_zones(spark, sf001), "hvl": R.read_bases(spark, sf001)}, root)
    for job in (J.trips_by_weekday, J.trips_by_condition, J.top_pickup_zones, J.revenue_by_affiliation):
        assert job(spark, root).collect() == job(spark, sf001).collect()
    plan = J.trips_by_weekday(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan


def test_dimension_jobs_write_their_tables(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "fresh_dir", lambda spark, label: str(tmp_path))
    for _ in range(2):
        weather, location = J.dim_weather(spark, sf001), J.dim_location(spark, sf001)
    assert L.read_table(spark, str(tmp_path), "weather").count() == weather.count() > 0
    assert L.read_table(spark, str(tmp_path), "location").count() == location.count() > 0
    assert spark.read.parquet(str(tmp_path / "weather_rejects")).count() == M.weather_rejects(R.read_weather(spark, sf001)).count()


def test_refresh_refuses_a_bad_release(spark, root):
    raw = trips_df(spark, [trip(datetime(2023, 1, 5), licence=None)])
    with pytest.raises(DataQualityError):
        RE.monthly_refresh(raw, "2023-01", root)
    assert not os.path.exists(os.path.join(root, "trip"))


def test_month_slice_prunes_folders(spark, root):
    LB.write_fact(trips_df(spark, _trip_rows()), root)
    sliced = L.read_trip_months(spark, root, "2023-02", "2023-03")
    assert sorted({(r.year, r.month) for r in sliced.collect()}) == [(2023, 2), (2023, 3)]
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan
    assert sliced.columns == S.FACT_COLUMNS


def test_quarantine_partitions_the_fact(spark, root):
    rows = _trip_rows() + [
        trip(datetime(2023, 5, 1, 12), wait_s=-60),                 # pickup before request
        trip(datetime(2023, 5, 1, 13), secs=30000),                 # over eight hours
        trip(datetime(2023, 5, 1, 14), dropoff_datetime=None),      # missing drop-off
    ]
    fact = LB.write_fact(trips_df(spark, rows), root)
    quarantined = {r.trip_id: list(r.reasons) for r in LB.quarantine_invalid_trips(fact, root).collect()}
    assert sorted(quarantined.values()) == [["missing_dropoff"], ["over_8h"], ["pickup_before_request"]]
    valid = spark.read.parquet(os.path.join(root, "trip_valid")).select("trip_id").collect()
    ids = {r.trip_id for r in valid}
    assert not ids & set(quarantined)
    assert len(ids) + len(quarantined) == fact.count()


def _trips(spark, root):
    """Stored trips as delivered, by id."""
    return {r.trip_id: tuple(r)[1:] for r in M.as_delivered(L.read_table(spark, root, "trip")).select("trip_id", *S.TRIP_SOURCE_COLUMNS).collect()}


def test_trips_made_equal_by_the_fill_both_stay(spark, root):
    rows = [trip(datetime(2023, 1, 5, 13), release="2023-01"), trip(datetime(2023, 1, 5, 13), origin="B00001", release="2023-02"),
            trip(datetime(2023, 1, 5, 13), release="2023-02"), trip(datetime(2023, 1, 6), release="2023-02")]
    for _ in range(2):
        RE.load_releases(trips_df(spark, rows), root)
    assert sorted(str(t[2]) for t in _trips(spark, root).values()) == ["B00001", "None", "None"]


def test_correction_removes_what_no_release_delivers(spark, root, monkeypatch):
    kept, resent, withdrawn = (trip(datetime(2023, 2, d), release="2023-02") for d in (1, 2, 3))
    lonely = trip(datetime(2022, 12, 31), release="2023-02")  # its month is empty afterwards
    rows = [trip(datetime(2023, 1, 1)), kept, resent, withdrawn, lonely, resent | {"release_month": "2023-03"}, trip(datetime(2023, 3, 1))]
    RE.load_releases(trips_df(spark, rows), root)
    before = _trips(spark, root)
    january = sorted(os.listdir(os.path.join(root, "trip", "year=2023", "month=1")))
    corrected = trips_df(spark, [kept, trip(datetime(2023, 2, 9), fare=5.5, release="2023-02")])
    with monkeypatch.context() as patch:  # a run that stops before the tables change is finished by the next load
        patch.setattr(commits, "_take_over", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            RE.release_correction(corrected, "2023-02", root)
    assert _trips(spark, root) == before
    for _ in range(2):
        out = {(r.year, r.month): (r.trips, r.total_fare) for r in RE.release_correction(corrected, "2023-02", root).collect()}
        assert out == {(2023, 1): (1, 10.0), (2023, 2): (3, 25.5), (2023, 3): (1, 10.0)}
    after = _trips(spark, root)
    gone = {withdrawn["request_datetime"], lonely["request_datetime"]}
    assert {k: v for k, v in before.items() if v[3] not in gone} == {k: v for k, v in after.items() if k <= max(before)}
    assert [v[3] for k, v in after.items() if k > max(before)] == [datetime(2023, 2, 9)]
    assert sorted(os.listdir(os.path.join(root, "trip", "year=2023", "month=1"))) == january
    with pytest.raises(ValueError, match="2023-07"):
        RE.release_correction(corrected, "2023-07", root)


@pytest.mark.parametrize("stop_at", ["trip", "datetime", "weather", "hvl"])
def test_lake_refresh_is_finished_after_a_stop_at_any_table(spark, root, tmp_path, monkeypatch, stop_at):
    sources = _sources(spark, _trip_rows())
    write = L.write_table

    def stopping(df, root, name, **options):
        if name == stop_at and options:
            raise KeyboardInterrupt
        return write(df, root, name, **options)

    RE.lake_monthly_refresh(sources, "2023-01", root)
    with monkeypatch.context() as patch:
        patch.setattr(L, "write_table", stopping)
        with pytest.raises(KeyboardInterrupt):
            RE.lake_monthly_refresh(sources, "2023-02", root)
    log = {(r.release_month, r.table_name): r.rows for r in RE.load_lake_releases(sources, root).collect()}
    assert len(log) == 15
    whole = str(tmp_path / "whole")
    LB.build_lake(sources, whole)
    for name in S.LAKE_TABLES:
        want, got = (L.read_table(spark, r, name).drop("trip_id") for r in (whole, root))
        assert want.exceptAll(got.select(*want.columns)).count() == 0 and want.count() == got.count() == log["2023-03", name]


def test_lake_refresh_reads_a_release_no_more_for_its_calendar(spark, root, tmp_path, monkeypatch):
    late = trip(datetime(2023, 1, 5, 13, 10), release="2023-02", dropoff_datetime=None)
    rows = [*_trip_rows(), late, late, trip(datetime(2023, 2, 3), release="2023-02") | {"request_datetime": None, "pickup_datetime": None}]
    sources, read, build = _sources(spark, rows), [], M.datetime_table
    sources["trip"].write.parquet(str(tmp_path / "raw"))
    sources["trip"] = spark.read.parquet(str(tmp_path / "raw"))
    monkeypatch.setattr(M, "datetime_table", lambda trips: read.extend(trips.inputFiles()) or build(trips))
    RE.load_lake_releases(sources, root)
    assert read == []
    want, got = build(sources["trip"]), L.read_table(spark, root, "datetime")
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_lake_refresh_parses_the_weather_of_its_month_only(spark, root, monkeypatch):
    sources, parsed, build = _sources(spark, _trip_rows()), [], M.weather_table
    twice = [obs("2023-02-01", "12:51 AM", cond="Rain"), obs("2023-02-01", "12:05 AM", cond=None), obs("2023-02-30", "1:00 AM"), obs("2023-02-02", None), obs(None, "1:00 AM")]
    sources["weather"] = sources["weather"].union(weather_df(spark, twice))
    monkeypatch.setattr(M, "weather_table", lambda seen, **options: parsed.append({r.date for r in seen.collect()}) or build(seen, **options))
    monkeypatch.setattr(RE.Q, "enforce", lambda report: report)  # observations without a date are refused; here they show that none is parsed
    RE.lake_monthly_refresh(sources, "2023-02", root)
    assert parsed == [{"2023-02-01", "2023-02-02", "2023-02-30"}]
    want, got = build(sources["weather"], validate=False).where("date like '2023-02%'"), L.read_table(spark, root, "weather")
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_releases_are_compared_without_a_join(spark, root, monkeypatch):
    nulls = dict.fromkeys(("request_datetime", "pickup_datetime", "trip_miles", "PULocationID"))
    odd = [trip(datetime(2023, 1, 5, 13)), trip(datetime(2023, 1, 5, 13)), trip(datetime(2023, 1, 6)) | nulls, trip(datetime(2023, 1, 7), fare=float("nan")), trip(datetime(2023, 1, 8), fare=-0.0)]
    again = [r | {"release_month": "2023-02"} for r in odd[:4]] + [trip(datetime(2023, 1, 8), fare=0.0, release="2023-02"), trip(datetime(2023, 2, 1))]
    plans, keep = [], RE.reliable_checkpoint
    monkeypatch.setattr(RE, "reliable_checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    RE.load_releases(trips_df(spark, odd + again), root)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    assert sorted(r.trip_id for r in L.read_table(spark, root, "trip").collect()) == [1, 2, 3, 4, 5]
    delivered = sorted((r.release, r.trip_id) for r in L.read_table(spark, root, S.DELIVERIES).collect())
    assert delivered == [(202301, i) for i in (1, 2, 3, 4)] + [(202302, i) for i in (1, 2, 3, 4, 5)]


def test_highest_id_is_found_without_reading_all_trips(spark, root, monkeypatch):
    rows, filters, find = _trip_rows(), [], RE._highest_id
    monkeypatch.setattr(RE, "_highest_id", lambda stored, known: filters.append(known) or find(stored, known))
    # January is loaded last, so March, which no trip of that release falls into, does not hold the highest id.
    for release, ids in (("2023-03", [1]), ("2023-01", [1, 2]), ("2023-02", [1, 2, 3, 4])):
        RE.monthly_refresh(trips_df(spark, rows), release, root)
        assert sorted(r.trip_id for r in L.read_table(spark, root, "trip").collect()) == ids
    assert filters == [0, 2]
    stored = L.read_table(spark, root, "trip")
    assert find(stored, 1) == find(stored, 4) == 4 and find(stored.where("false"), 0) == 0
