"""Quality checks: required columns, rows and NULLs, with severities and enforcement."""

from __future__ import annotations

import pytest

from ridelake.operators import quality as Q


def _report(df, strict=False):
    rows = Q.quality_report(df, ["a", "b", "c"], "t", "a", strict=strict).collect()
    return {(r.check, r.column_name): (r.value, r.level) for r in rows}


def test_report_levels(spark):
    df = spark.createDataFrame([("x", None), (None, "y"), ("z", "")], "a string, b string")
    rep = _report(df)
    assert rep[("row_count", None)] == (3, "ok")
    assert rep[("null_count", "a")] == (1, "error")
    assert rep[("null_count", "b")] == (1, "warning")
    assert rep[("column_present", "c")] == (0, "error")
    assert ("null_count", "c") not in rep
    strict = _report(df, strict=True)
    assert strict[("null_count", "b")] == (1, "error")


def test_empty_table_is_an_error(spark):
    df = spark.createDataFrame([], "a string, b string, c string")
    rep = _report(df)
    assert rep[("row_count", None)] == (0, "error")
    assert rep[("null_count", "a")] == (0, "ok")
    with pytest.raises(Q.DataQualityError):
        Q.validate_source(df, ["a", "b", "c"], "t", "a")


def test_validate_raises_on_missing_column_without_reading(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(Q.DataQualityError, match="column b"):
        Q.check_required_columns(df, ["a", "b"], "t")
    with pytest.raises(Q.DataQualityError):
        Q.validate_source(df, ["a", "b"], "t", "a")


def test_validate_passes_clean_input_with_extra_columns(spark):
    df = spark.createDataFrame([("x", "y", "z", 1)], "a string, b string, c string, extra int")
    Q.validate_source(df, ["a", "b", "c"], "t", "a")


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(None, 1), ("x", None), (None, None)], "a string, `odd name` int")
    got = {r.column_name: (r.null_count, r.rows) for r in Q.null_profile(df, "t").collect()}
    assert got == {"a": (2, 3), "odd name": (2, 3)}
    empty = spark.createDataFrame([], "a string")
    assert [(r.null_count, r.rows) for r in Q.null_profile(empty, "t").collect()] == [(0, 0)]
