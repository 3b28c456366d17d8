"""Relational building blocks: dense ids, first row per key, shares, top-k, broadcast checks."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from ridelake.operators import relational as R


def test_dense_ids_follow_the_order_and_survive_repartitioning(spark):
    # A hot leading value (a third of all rows) and NULLs in the order columns.
    rows = [(0 if i % 3 == 0 else i, None if i % 7 == 0 else f"s{i % 11}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, s string").repartition(13)
    numbered = R.dense_ids(df, ["k", "s"], "id", partitions=7)
    got = numbered.orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 3001))
    key = [(r.k, r.s) for r in got]
    assert key == sorted(key, key=lambda t: (t[0], t[1] is not None, t[1] or ""))
    again = R.dense_ids(df.repartition(3), ["k", "s"], "id", partitions=5).orderBy("id").collect()
    assert [(r.k, r.s, r.id) for r in again] == [(r.k, r.s, r.id) for r in got]


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert R.dense_ids(df, ["k"], "id").count() == 0


def test_first_by_key_takes_smallest_order_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", 5, "x"), ("a", 2, "y"), ("a", None, "z"), ("b", 1, "p"), ("b", 1, "o")],
        "k string, o int, v string",
    )
    got = {r.k: (r.o, r.v) for r in R.first_by_key(df, ["k"], ["o", "v"], ["o", "v"]).collect()}
    assert got == {"a": (None, "z"), "b": (1, "o")}


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "g string, n long")
    got = {r.g: r.pct for r in R.share_of_total(df, "n", "pct").collect()}
    assert got == {"a": 33.33, "b": 33.33, "c": 33.33}


def test_top_k(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "id long, n long")
    got = R.top_k(df, 3, [F.desc("n"), F.asc("id")]).collect()
    assert [r.id for r in got] == [3, 7, 11]


def test_checked_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in R.checked_broadcast(small, max_rows=50)._jdf.queryExecution().analyzed().toString().lower()
    plan = R.checked_broadcast(big, max_rows=50)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plan


def test_checked_broadcast_bounds_estimated_bytes(spark):
    df = spark.range(100).selectExpr("id", "cast(id as string) AS s")
    assert R.row_width(df) == 8 + 32 + 8
    plan = R.checked_broadcast(df, max_bytes=10 * R.row_width(df))._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plan
    plan = R.checked_broadcast(df, max_bytes=200 * R.row_width(df))._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in plan


def test_checkpoint_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = files()
    rows = R.reliable_checkpoint(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before and rows.count() == 1000
