"""Raw readers: headed CSV text read as strings, with headers checked across files."""

from __future__ import annotations

import pytest

from ridelake.sources import raw as R


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_csv_reads_every_column_as_text(spark, tmp_path):
    # Made-up weather lines in the scraped layout.
    _write(tmp_path / "w" / "a.csv", "date,time,temperature\n2023-01-05,1:51 PM,45 °F\n2023-01-05,2:51 PM,\n")
    df = R.read_csv_strings(spark, str(tmp_path / "w" / "*.csv"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    assert [tuple(r) for r in df.collect()] == [("2023-01-05", "1:51 PM", "45 °F"), ("2023-01-05", "2:51 PM", None)]


def test_csv_files_with_reordered_headers_fail(spark, tmp_path):
    _write(tmp_path / "w" / "a.csv", "date,time\n2023-01-05,1:51 PM\n")
    _write(tmp_path / "w" / "b.csv", "time,date\n2:51 PM,2023-01-06\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        R.read_csv_strings(spark, str(tmp_path / "w" / "*.csv")).collect()
