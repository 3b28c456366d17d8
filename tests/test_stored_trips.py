"""Month summaries, the arrangement by zone and time, and reports kept beside the stored trip table."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.plans import lake_build as LB
from ridelake.plans import releases as RE
from ridelake.plans import reports, summaries
from ridelake.plans.layout import cluster_trip_table
from ridelake.sources import commits
from ridelake.sources import lake as L
from ridelake.sources import raw as R
from rows import trip, trips_df


def _rows(months, n, seed=5):
    """Made-up trips; one zone has a third of them."""
    draw = random.Random(seed)
    return [trip(datetime(2023, m, 1) + timedelta(minutes=draw.randrange(28 * 1440)), licence=draw.choice(["HV0003", "HV0003", "HV0005"]),
                 pu=draw.choice([88, draw.randrange(1, 60), draw.randrange(1, 60)]), do=draw.randrange(1, 60), fare=round(draw.expovariate(0.05), 2))
            for m in months for _ in range(n)]


def _files(root, table):
    return {os.path.join(folder, f) for folder, _, files in os.walk(os.path.join(root, table)) for f in files if f.endswith(".parquet")}


def _check_answers(answers, trips):
    known = trips.select("hvfhs_license_num", F.date_format("request_datetime", "yyyy-MM").alias("at"), "PULocationID", "DOLocationID", "base_passenger_fare").collect()
    got = answers.collect()
    held = {(t.hvfhs_license_num, t.at) for t in known}
    assert {(r.hvfhs_license_num, r.from_month, r.to_month) for r in got} == {(a, b, d) for a, b in held for c, d in held if a == c and b <= d}
    for r in got:
        own = [t for t in known if t.hvfhs_license_num == r.hvfhs_license_num and r.from_month <= t.at <= r.to_month]
        pairs = len({(t.PULocationID, t.DOLocationID) for t in own})
        assert r.trips == len(own) and abs(r.est_zone_pairs - pairs) <= max(1, 0.05 * pairs)
        for q, value in ((0.5, r.p50_fare), (0.95, r.p95_fare)):
            below, upto = sum(t.base_passenger_fare < value for t in own), sum(t.base_passenger_fare <= value for t in own)
            assert below <= (q + 0.01) * len(own) and upto >= (q - 0.01) * len(own)


def test_summaries_follow_the_releases(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = _rows([1, 2], 1500) + [trip(datetime(2023, 2, 5, 5), licence=None)]
    LB.replace_trips(trips_df(spark, rows), root)
    _check_answers(summaries.range_answers(summaries.refresh_summaries(spark, root)), L.read_table(spark, root, "trip"))
    before = _files(root, S.SUMMARIES)
    summaries.refresh_summaries(spark, root)
    assert _files(root, S.SUMMARIES) == before
    # The next release has trips of March, and late ones of February.
    late = [r | {"release_month": "2023-03"} for r in _rows([3], 900, seed=6) + _rows([2], 20, seed=7)]
    RE.monthly_refresh(trips_df(spark, late), "2023-03", root)
    _check_answers(summaries.range_answers(summaries.refresh_summaries(spark, root)), L.read_table(spark, root, "trip"))
    kept = {f for f in before if "month=1" in f}
    assert kept and _files(root, S.SUMMARIES) & before == kept


def test_trips_are_arranged_once_and_none_is_lost(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    LB.replace_trips(trips_df(spark, _rows([1], 2000) + _rows([2], 20)), root)
    before = sorted(tuple(r) for r in L.read_table(spark, root, "trip").select(*S.STORED_TRIP_COLUMNS).fillna("", ["originating_base_num"]).collect())
    with monkeypatch.context() as patch:
        patch.setattr(commits, "_take_over", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cluster_trip_table(spark, root)
    january, february = sorted(cluster_trip_table(spark, root, block_trips=25).collect(), key=lambda r: r.month)
    assert (january.trips, february.trips, february.blocks) == (2000, 20, 20) and january.blocks >= 64
    assert january.zone_share <= 1 / 3 and january.day_share <= 1 / 3
    sizes = [r["count"] for r in L.read_table(spark, root, "trip").where("month = 1").groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    arranged = _files(root, "trip")
    cluster_trip_table(spark, root, block_trips=25)
    assert _files(root, "trip") == arranged
    assert sorted(tuple(r) for r in L.read_table(spark, root, "trip").select(*S.STORED_TRIP_COLUMNS).fillna("", ["originating_base_num"]).collect()) == before


def test_reports_need_the_lake_alone(spark, data_root, tmp_path):
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "lake")
    LB.build_lake({"trip": R.read_trips(spark, source), "weather": R.read_weather(spark, source),
                   "location": R.read_zones(spark, source), "hvl": R.read_bases(spark, source)}, root)
    first = {tuple(r) for r in reports.lake_analysis_report(spark, root).collect()}
    assert {r[0] for r in first} == set(reports.REPORTS) == set(os.listdir(os.path.join(root, reports.FOLDER)))
    assert {tuple(r) for r in reports.lake_analysis_report(spark, root).collect()} == first
    assert spark.read.parquet(os.path.join(root, reports.FOLDER, "total_trips")).columns == ["total_trips"]
