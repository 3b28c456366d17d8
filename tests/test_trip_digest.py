"""Trips compared by digest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.plans import model as M
from ridelake.streaming import trips as ST
from rows import trip, trips_df


def test_digests_are_equal_just_for_equal_trips(spark):
    at = datetime(2023, 1, 5, 13, 10)
    df = trips_df(spark, [trip(at, release="2023-01"), trip(at, release="2023-02"), trip(at, origin=None), trip(at, origin=""), trip(at.replace(microsecond=1))])
    zero, minus = (df.limit(1).withColumn("tolls", F.lit(v)) for v in (0.0, -0.0))
    rows = df.unionByName(zero).unionByName(minus).select(*S.TRIP_SOURCE_COLUMNS)
    assert rows.select(M.trip_digest()).distinct().count() == rows.distinct().count()


def test_state_keeps_a_digest_of_each_trip(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    trips_df(spark, [trip(datetime(2023, 1, 5, 13, 10), release="2023-01")]).write.parquet(landing)
    ST.start_hourly_demand(ST.release_stream(spark, landing), str(tmp_path / "hourly"), ck).awaitTermination()
    stores = spark.read.format("state-metadata").load(ck).where("operatorName = 'dedupe'")
    assert stores.count() == 1
    keys = spark.read.format("statestore").option("operatorId", stores.first().operatorId).load(ck).select("key.*")
    assert [f.dataType.simpleString() for f in keys.schema] == ["binary"] and keys.count() == 1


def test_a_trip_without_request_time_is_stored_once(spark, tmp_path):
    batch, table = trips_df(spark, [trip(datetime(2023, 1, 5), release="2023-01")]), str(tmp_path / "dedup")
    batch = batch.withColumn("request_datetime", F.lit(None).cast("timestamp_ntz"))
    for _ in range(2):
        ST.append_dedup_batch(batch, table)
    assert spark.read.parquet(table).count() == 1
