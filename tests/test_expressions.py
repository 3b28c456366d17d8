"""Column expressions on small hand-built rows, odd text included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ridelake.functions import expressions as X


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_to_hour_covers_every_minute(spark):
    # Every minute of a day written as the scraped 12-hour clock.
    texts, want = [], []
    for h in range(24):
        for m in range(60):
            h12 = h % 12 or 12
            texts.append(f"{h12}:{m:02d} {'AM' if h < 12 else 'PM'}")
            want.append(f"{h:02d}")
    assert _one_col(spark, texts, X.clock_to_hour) == want


def test_clock_odd_forms(spark):
    # Made-up clock texts of the kinds that appear in scraped files.
    texts = ["12:51 AM", "12:51 PM", "1:51 pm", " 7:05 AM ", "7:05 AM", "13:51", "12:30", None, "", "0:10 AM", "1:60 PM"]
    hours = _one_col(spark, texts, X.clock_hour)
    assert hours == [0, 12, 13, 7, None, None, None, None, None, None, None]
    valid = _one_col(spark, texts, X.clock_is_valid)
    assert valid == [True, True, True, True, False, False, False, False, False, False, False]
    minutes = _one_col(spark, texts, X.clock_minute)
    assert minutes[:4] == [51, 51, 51, 5]


def test_strip_unit(spark):
    # Made-up measurement texts: units, a no-break space, words and placeholders.
    texts = ["45 °F", "45 °F", "-3 °F", "80 %", "calm", "--", None, "7 mph", "29.92 in", "12"]
    assert _one_col(spark, texts, X.strip_unit) == [45, 45, -3, 80, None, None, None, 7, None, 12]


def test_dates(spark):
    texts = ["2023-01-05", "2023-06-33", "2023-02-29", "2024-02-29", "23-01-05", None]
    assert _one_col(spark, texts, X.date_is_valid) == [True, False, False, True, False, False]
    assert _one_col(spark, texts, X.normalize_date) == ["2023-01-05", None, None, "2024-02-29", None, None]


def test_hour_key_truncates_and_ignores_session_zone(spark):
    stamps = [datetime(2023, 3, 12, 2, 30), datetime(2023, 1, 1, 10, 59, 59, 999999), datetime(2023, 11, 5, 1, 15)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one_col(spark, stamps, X.hour_key, "timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2023-03-12 02", "2023-01-01 10", "2023-11-05 01"]


def test_weekend_flag_and_fill(spark):
    stamps = [datetime(2023, 1, 7), datetime(2023, 1, 8), datetime(2023, 1, 9), None]
    assert _one_col(spark, stamps, X.weekend_flag, "timestamp_ntz") == [1, 1, 0, 0]
    df = spark.createDataFrame([(None, "B1"), ("B2", "B1")], "a string, b string")
    assert [r[0] for r in df.select(X.fill_from(F.col("a"), F.col("b"))).collect()] == ["B1", "B2"]


def test_money_total_is_exact_and_null_propagates(spark):
    df = spark.createDataFrame([(0.1, 0.2, 0.3), (1.0, None, 2.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(X.money_total(["a", "b", "c"]).cast("double")).collect()]
    assert got == [0.6, None]


def test_rounded_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0)], "p long, w long")
    got = [r[0] for r in df.select(X.rounded_percent(F.col("p"), F.col("w"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, None]


def test_seconds_between_keeps_fractions(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 1, 1, 10, 0, 0), datetime(2023, 1, 1, 10, 0, 1, 500000))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(X.seconds_between(F.col("a"), F.col("b"))).first()[0] == 1.5
