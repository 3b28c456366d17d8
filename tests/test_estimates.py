"""Jobs whose output is an estimate, a graph measure or a model, checked against exact brute force.

Exact values come from DuckDB over the same raw tables (the fact and weather
statements kept beside the table builders) and from plain Python graph walks.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import numpy as np
import pytest

from ridelake import jobs as J
from ridelake.plans.model import FACT_CTE_SQL, FACT_ID_CTE_SQL, WEATHER_CTE_SQL


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _matched(duck001, column):
    sql = f"""WITH {FACT_CTE_SQL}, {WEATHER_CTE_SQL}
    SELECT w.condition, f.{column} FROM fact f JOIN dim_weather w ON f.weather = w.weather_id"""
    out = defaultdict(list)
    for cond, v in duck001.execute(sql).fetchall():
        out[cond].append(v)
    return out


def _within_rank_error(values, v, q, eps=0.01):
    arr = np.asarray(values)
    n = len(arr)
    return (arr < v).sum() <= (q + eps) * n and (arr <= v).sum() >= (q - eps) * n


def test_trip_time_quantiles(spark, sf, duck001):
    exact = _matched(duck001, "trip_time")
    for r in J.approx_trip_time_quantiles_by_condition(spark, sf).collect():
        vals = [v for v in exact[r.condition] if v is not None]
        assert r.trips == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_error(vals, v, q), (r.condition, q, v)


def test_wait_quantiles(spark, sf, duck001):
    sql = f"""WITH {FACT_CTE_SQL}
    SELECT PULocationID, epoch_us(pickup_datetime) - epoch_us(request_datetime) AS w FROM fact"""
    waits = defaultdict(list)
    for z, w in duck001.execute(sql).fetchall():
        if w is not None and w >= 0:
            waits[z].append(w / 1e6)
    rows = J.approx_wait_quantiles_by_zone(spark, sf).collect()
    assert sorted(r.PULocationID for r in rows) == sorted(waits)
    for r in rows:
        assert r.trips == len(waits[r.PULocationID])
        assert _within_rank_error(waits[r.PULocationID], r.p50_wait_s, 0.5)
        assert _within_rank_error(waits[r.PULocationID], r.p95_wait_s, 0.95)


def test_distinct_zones_by_base(spark, sf, duck001):
    sql = f"""WITH {FACT_CTE_SQL}
    SELECT dispatching_base_num, count(*), count(DISTINCT DOLocationID) FROM fact GROUP BY 1"""
    exact = {b: (n, d) for b, n, d in duck001.execute(sql).fetchall()}
    rows = J.approx_distinct_zones_by_base(spark, sf).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[r.dispatching_base_num]
        assert r.trips == n
        assert abs(r.est_dropoff_zones - d) <= round(0.05 * d)


def test_heavy_zone_pairs(spark, sf, duck001):
    sql = f"WITH {FACT_CTE_SQL} SELECT PULocationID, DOLocationID, count(*) FROM fact GROUP BY 1, 2"
    exact = {(a, b): c for a, b, c in duck001.execute(sql).fetchall()}
    n = sum(exact.values())
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in J.approx_heavy_zone_pairs(spark, sf).collect()}
    for pair, c in exact.items():
        if c >= 0.001 * n:
            assert pair in got
        if c < 0.0005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0005 * n


def test_sampled_revenue(spark, data_root):
    from oracle import duck
    from ridelake.plans.analyses import REVENUE_BY_CONDITION_SQL

    root = os.path.join(data_root, "sf0.1")
    con = duck(root)
    exact = dict(con.execute(REVENUE_BY_CONDITION_SQL).fetchall())
    big = dict(con.execute(f"""WITH {FACT_CTE_SQL}, {WEATHER_CTE_SQL}
        SELECT w.condition, count(*) FROM fact f JOIN dim_weather w ON f.weather = w.weather_id
        WHERE base_passenger_fare IS NOT NULL AND tolls IS NOT NULL AND bcf IS NOT NULL AND sales_tax IS NOT NULL
          AND congestion_surcharge IS NOT NULL AND airport_fee IS NOT NULL AND tips IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 10000""").fetchall())
    rows = {r.condition: r for r in J.sampled_revenue_by_condition(spark, root).collect()}
    assert set(rows) == set(exact)
    assert big
    for cond in big:
        assert abs(rows[cond].est_revenue - exact[cond]) <= 0.02 * abs(exact[cond]), cond


def _edges(duck001):
    sql = f"WITH {FACT_CTE_SQL} SELECT PULocationID, DOLocationID, count(*) FROM fact GROUP BY 1, 2"
    return duck001.execute(sql).fetchall()


def test_zone_flow_rank_equals_power_iteration(spark, sf, duck001):
    edges = _edges(duck001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * rank[out == 0].sum() / n
        for a, b, w in edges:
            new[idx[b]] += 0.85 * rank[idx[a]] * w / out[idx[a]]
        done = np.abs(new - rank).sum() < 1e-13
        rank = new
        if done:
            break
    got = {r.location_id: r.rank for r in J.zone_flow_rank(spark, sf).collect()}
    assert sorted(got) == nodes
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], rank[idx[v]], rel_tol=1e-6, abs_tol=1e-9)


def test_zone_hops_equal_breadth_first_search(spark, sf, duck001):
    adj = defaultdict(set)
    for a, b, _ in _edges(duck001):
        adj[a].add(b)
    hops, todo = {88: 0}, deque([88])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                todo.append(v)
    got = {r.location_id: r.hops for r in J.zone_hops_from_hub(spark, sf).collect()}
    assert got == hops


def test_zone_communities_cover_every_zone_once(spark, sf, duck001):
    edges = _edges(duck001)
    nodes = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    rows = J.zone_flow_communities(spark, sf).collect()
    assert sorted(r.location_id for r in rows) == sorted(nodes)
    size = defaultdict(int)
    for r in rows:
        size[r.community] += 1
    for r in rows:
        assert r.zones == size[r.community]
        assert r.internal_share is None or 0.0 <= r.internal_share <= 1.0
    assert len(size) < len(nodes)


def test_hourly_demand_model_beats_the_weekday_hour_mean(spark, sf):
    rows = J.hourly_demand_model(spark, sf)
    feats = J.ML.demand_features(J._trips(spark, sf), J._weather(spark, sf)).collect()
    train = [r for r in feats if r.date < "2023-11-01"]
    base = defaultdict(list)
    for r in train:
        base[(r.dow, r.hour)].append(r.trips)
    means = {k: sum(v) / len(v) for k, v in base.items()}
    by_id = {r.weather_id: r for r in feats}
    out = rows.collect()
    assert len(out) == sum(1 for r in feats if r.date >= "2023-11-01")
    mae = sum(abs(r.predicted - r.trips) for r in out) / len(out)
    base_mae = sum(abs(means.get((by_id[r.weather_id].dow, by_id[r.weather_id].hour), 0.0) - r.trips) for r in out) / len(out)
    assert all(r.predicted >= 0 for r in out)
    assert mae <= base_mae


def test_fare_model_explains_most_of_the_fare(spark, sf, duck001):
    out = J.fare_estimate_model(spark, sf).collect()
    want = duck001.execute(f"""WITH {FACT_ID_CTE_SQL}
        SELECT count(*) FROM fact_id WHERE base_passenger_fare > 0 AND request_datetime >= TIMESTAMP '2023-11-01'""").fetchone()[0]
    assert len(out) == want
    y = np.array([r.base_passenger_fare for r in out])
    p = np.array([r.predicted for r in out])
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.75


def test_schema_conformance(spark, sf):
    rows = {r.column_name: r for r in J.trip_schema_conformance(spark, sf).collect()}
    assert len(rows) == 20 and all(r.ok for r in rows.values())
    assert (rows["trip_time"].expected, rows["request_datetime"].found) == ("long", "timestamp_ntz")
