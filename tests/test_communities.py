"""Communities of a weighted graph with planted groups."""

from __future__ import annotations

import random

from ridelake.operators.graph import communities

EDGES = "src long, dst long, weight double"


def _groups(spark, edges):
    found: dict = {}
    for r in communities(spark.createDataFrame(edges, EDGES)).collect():
        found.setdefault(r.community, set()).add(r.node)
    assert all(name == min(nodes) for name, nodes in found.items())
    return sorted(map(sorted, found.values()))


def test_planted_groups_are_found(spark):
    draw = random.Random(3)
    planted = [list(range(1, 9)), list(range(10, 22)), list(range(30, 36))]
    group = {n: g for g, nodes in enumerate(planted) for n in nodes}
    # Node 1 has many trips to everywhere, as an airport has.
    edges = [(a, b, float((draw.randrange(20, 30) if group[a] == group[b] else draw.randrange(0, 3)) * (4 if a == 1 else 1))) for a in group for b in group]
    assert _groups(spark, edges) == planted


def test_odd_graphs(spark):
    assert _groups(spark, []) == []
    assert _groups(spark, [(5, 5, 3.0)]) == [[5]]
    assert _groups(spark, [(1, 2, 1.0), (2, 1, 1.0), (7, 8, 1.0), (9, 9, 2.0)]) == [[1, 2], [7, 8], [9]]
