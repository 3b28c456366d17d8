"""Stream jobs over releases landing in a folder, with stops, restarts and replays."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.plans import model as M
from ridelake.streaming import trips as ST
from rows import obs, trip, trips_df, weather_df


def _rows():
    return [
        trip(datetime(2023, 1, 5, 13, 10), release="2023-01"),
        trip(datetime(2023, 1, 5, 13, 40), origin="B00001", release="2023-01"),  # equal to the next after the fill
        trip(datetime(2023, 1, 5, 13, 40), origin=None, release="2023-01"),
        trip(datetime(2023, 1, 31, 23, 59), release="2023-02"),                  # late row
        trip(datetime(2023, 2, 1, 0, 20), pu=88, release="2023-02"),
        trip(datetime(2023, 1, 5, 13, 10), release="2023-02"),                   # resent by the next release
        trip(datetime(2023, 3, 3, 3, 3), release="2023-03"),
    ]


def _land(spark, rows, landing, release):
    trips_df(spark, [r for r in rows if r["release_month"] == release]).coalesce(1).write.mode("append").parquet(
        landing
    )


def _months(df):
    return sorted((r.year, r.month, r.trips) for r in df.collect())


def test_fact_append_survives_restart_and_repeats(spark, tmp_path):
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "trip"), str(tmp_path / "ck")
    rows = _rows()
    for batch in (["2023-01"], ["2023-02", "2023-03", "2023-02"]):
        for rel in batch:
            _land(spark, rows, landing, rel)
        ST.start_fact_append(ST.release_stream(spark, landing, 1), table, ck).awaitTermination()
    fact = M.fact_trip_table(trips_df(spark, rows))
    want = sorted((r.year, r.month, r.n) for r in fact.groupBy("year", "month").agg(F.count("*").alias("n")).collect())
    assert _months(ST.month_counts(spark, table)) == want
    ids = [r.trip_id for r in spark.read.parquet(table).collect()]
    assert len(ids) == len(set(ids))


def test_replayed_batch_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "trip")
    batch = trips_df(spark, _rows()).select(*S.TRIP_SOURCE_COLUMNS).distinct()
    ST.append_fact_batch(batch, table, 0)
    ST.append_fact_batch(batch, table, 0)
    assert spark.read.parquet(table).count() == batch.count()


def test_dedup_keeps_first_release(spark, tmp_path):
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "dedup"), str(tmp_path / "ck")
    rows = _rows()
    for rel in ("2023-01", "2023-02", "2023-03"):
        _land(spark, rows, landing, rel)
        ST.start_dedup_trips(ST.release_stream(spark, landing, 1), table, ck).awaitTermination()
    got = ST.read_dedup_trips(spark, table).collect()
    assert len(got) == 6
    resent = [r for r in got if r.request_datetime == datetime(2023, 1, 5, 13, 10)]
    assert [r.first_release for r in resent] == ["2023-01"]


def test_running_aggregates(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = _rows()
    for rel in ("2023-01", "2023-02"):
        _land(spark, rows, landing, rel)
    weather = M.weather_table(weather_df(spark, [obs("2023-01-05", "1:51 PM", cond="Fair")]), validate=False)
    ST.start_trips_by_condition(
        ST.release_stream(spark, landing), weather, str(tmp_path / "cond"), str(tmp_path / "ck1")
    ).awaitTermination()
    assert [(r.condition, r.trips) for r in ST.read_trips_by_condition(spark, str(tmp_path / "cond")).collect()] == [
        ("Fair", 3)
    ]
    ST.start_hourly_demand(ST.release_stream(spark, landing), str(tmp_path / "hourly"), str(tmp_path / "ck2")).awaitTermination()
    hourly = {r.window_start: r.trips for r in ST.read_hourly_demand(spark, str(tmp_path / "hourly")).collect()}
    assert hourly == {datetime(2023, 1, 5, 13): 3, datetime(2023, 1, 31, 23): 1, datetime(2023, 2, 1, 0): 1}
    ST.start_weather_enriched_trips(
        ST.release_stream(spark, landing), weather, str(tmp_path / "sink"), str(tmp_path / "ck3")
    ).awaitTermination()
    enriched = ST.read_weather_enriched_trips(spark, str(tmp_path / "sink")).collect()
    assert len(enriched) == 5 and sum(r.condition is None for r in enriched) == 2


def test_late_rows_count_across_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "late"), str(tmp_path / "ck")
    rows = [*_rows(), trip(datetime(2022, 1, 1), release="2023-03"), trip(datetime(2022, 1, 1), release="2023-03"), trip(datetime(2023, 4, 1), release="2023-03")]
    for release in ("2023-01", "2023-02", "2023-03"):  # each run goes on from the checkpoint of the one before
        _land(spark, rows, landing, release)
        ST.start_late_release_rows(ST.release_stream(spark, landing, 1), out, ck).awaitTermination()
    assert {tuple(r) for r in ST.read_late_release_rows(spark, out).collect()} == {("2023-01", 3, 0), ("2023-02", 3, 2), ("2023-03", 4, 2)}


def test_fact_append_computes_a_batch_once(spark, tmp_path):
    batch, seen = trips_df(spark, _rows()).select(*S.TRIP_SOURCE_COLUMNS).distinct(), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    ST.append_fact_batch(batch.mapInArrow(counted, batch.schema), str(tmp_path / "trip"), 0)
    assert seen.value == batch.count()


def test_state_has_a_few_partitions_for_each_core(spark, tmp_path):
    landing, before = str(tmp_path / "landing"), spark.conf.get("spark.sql.shuffle.partitions")
    _land(spark, _rows(), landing, "2023-01")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        query = ST.start_hourly_demand(ST.release_stream(spark, landing), str(tmp_path / "hourly"), str(tmp_path / "ck"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = [s for p in query.recentProgress for s in p["stateOperators"]]
    assert states and all(s["numShufflePartitions"] <= 2 * spark.sparkContext.defaultParallelism for s in states)
    assert all(any(name.startswith("rocksdb") for name in s["customMetrics"]) for s in states)


def test_sliding_windows_keep_each_slot_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "sliding")
    times = [datetime(2023, 1, 5, 13, 0), datetime(2023, 1, 5, 13, 9), datetime(2023, 1, 5, 13, 10), datetime(2023, 1, 5, 13, 29)]
    _land(spark, [trip(t, release="2023-01") for t in [*times, times[0]]], landing, "2023-01")
    query = ST.start_sliding_zone_demand(ST.release_stream(spark, landing), out, str(tmp_path / "ck"))
    query.awaitTermination()
    want = {}
    for t in times:
        first = t.replace(minute=t.minute // 10 * 10)
        for k in range(3):
            start = first - timedelta(minutes=10 * k)
            want[start] = want.get(start, 0) + 1
    got = ST.read_sliding_zone_demand(spark, out).collect()
    assert {r.window_start: r.trips for r in got} == want and len(got) == len(want)
    assert all(r.window_end - r.window_start == timedelta(minutes=30) and r.PULocationID == 1 for r in got)
    # Four distinct trips and the three slots they fall into.
    states = query.recentProgress[0]["stateOperators"]
    assert sorted(s["numRowsTotal"] for s in states) == [3, 4]
