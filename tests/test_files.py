"""Delivered CSV files bound by their own headers, and merging small files of the trip table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from ridelake.operators.quality import DataQualityError
from ridelake.plans import releases as RE
from ridelake.plans.compaction import compact_trip_table
from ridelake.sources import commits
from ridelake.sources import lake as L
from ridelake.sources import raw as R
from rows import trip, trips_df


def test_csv_columns_are_bound_by_header_and_text_stays(spark, tmp_path):
    rows = [("007", 'a, "b"\nc', " x "), ("", None, "é "), (None, "", "'")]  # made-up text that CSV readers like to change
    df = spark.createDataFrame(rows, "id string, name string, note string")
    df.select("id", "name", "note").write.options(**R.CSV_TEXT).csv(str(tmp_path / "in" / "1"))
    df.select("note", "id", "name").write.options(**R.CSV_TEXT).csv(str(tmp_path / "in" / "2"))
    got = R.read_csv_by_header(spark, str(tmp_path / "in" / "*" / "*.csv"), ["id", "name"]).select("id", "name", "note").collect()
    assert sorted(map(tuple, got), key=str) == sorted(2 * rows, key=str)
    with pytest.raises(DataQualityError, match="zone"):
        R.read_csv_by_header(spark, str(tmp_path / "in" / "*" / "*.csv"), ["id", "zone"])


def _files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(os.path.join(root, "trip")) for f in files if f.endswith(".parquet")}


def test_small_files_are_merged_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    rows = [trip(datetime(2023, m, d, h), fare=h + d / 7) for m in (1, 2) for d in range(1, 20) for h in range(24)]
    RE.load_releases(trips_df(spark, rows), root)
    before = {tuple(r) for r in L.read_table(spark, root, "trip").collect()}
    assert len(_files(root)) > 2
    with monkeypatch.context() as patch:
        patch.setattr(commits, "_take_over", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact_trip_table(spark, root)
    out = {tuple(r) for r in compact_trip_table(spark, root).collect()}
    assert out == {(2023, 1, 456, 1), (2023, 2, 456, 1)}
    merged = _files(root)
    assert {tuple(r) for r in compact_trip_table(spark, root).collect()} == out and _files(root) == merged
    assert {tuple(r) for r in L.read_table(spark, root, "trip").collect()} == before
