"""Connected groups over links too many for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.relational import checked_broadcast, reliable_checkpoint

# Links that one task may join up in memory (about 100 bytes each).
TASK_LINKS = 1_000_000

# Cheap passes over shared buckets before the one that tests all pairs left; any number gives the same groups.
PASSES = 3


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has columns ``a`` and ``b`` (direction and repeats do not matter,
    rows with a NULL end are left out). Returns ``id`` and ``component``, one
    row per id that appears in a link between different ids.

    Alternates two steps that keep reachability: link each larger neighbour to
    the smallest id around a vertex, then each smaller one. Every id ends with
    a single link, to the smallest id of its group. Distances shrink by half or
    more in each round, so long chains take few rounds; each round's links are
    checkpointed in the shared folder. Links that fit one task (``task_links``)
    are joined up there instead, with the same result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = reliable_checkpoint(links), None
    if links.limit(task_links + 1).count() <= task_links:
        kind = dict(links.dtypes)["a"]
        return reliable_checkpoint(links.coalesce(1).mapInArrow(_join_up, f"id {kind}, component {kind}"))
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # The neighbours larger than a vertex move to the lowest id around it.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then the smaller ones do, and the vertex itself.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.a", "link.b").where("a <> b").distinct()
        links = reliable_checkpoint(small)


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over all links of one task; the smaller root wins."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if parent:
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array(list(parent), kind), pa.array([root(x) for x in list(parent)], kind)], names=["id", "component"])


def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket and id, keep the buckets with two ids or more, each id once.

    Holds back one row between batches, whatever the size of a bucket.
    """
    held, sent = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        bucket, ids = (table.column(c).to_numpy() for c in ("bucket", "id"))
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1])]
        table, bucket = table.filter(pa.array(new)), bucket[new]
        same = bucket[1:] == bucket[:-1]
        keep = np.r_[False, same] | np.r_[same, False]
        last = bool(keep[-1]) or (len(keep) == 1 and sent and held is not None)
        keep[0] &= held is None or not sent
        yield table.filter(pa.array(keep))
        held, sent = table.slice(table.num_rows - 1), last


def link_buckets(
    buckets: DataFrame, may_link: Callable[[str, str], F.Column], verify: Callable[[DataFrame], DataFrame],
    sketches: DataFrame | None = None, alike: Callable[[str, str], F.Column] = lambda x, y: F.lit(True),
) -> DataFrame:
    """Find the connected groups among ids that share buckets, without all pairs of a large bucket.

    ``buckets`` has columns ``bucket``, ``id``, ``size`` and what ``may_link``
    needs; two ids can only be linked when they share a bucket and
    ``may_link(one, other)`` holds, a cheap test on the rows' aliases.
    ``verify`` takes distinct pairs ``a < b`` and returns those truly linked.
    ``sketches`` may hold more columns for each ``id``; the last pass adds them to
    the few rows it compares and keeps only pairs for which ``alike`` holds as well.

    The first passes test each id only against one partner in another group,
    the one met in most of its buckets among those that stand before it or first; later
    passes shuffle the order. That joins most members of large groups of copies. After that,
    only pairs whose ends are still in different groups can change the result;
    the last pass tests every one of them. No pair is tested twice, and no link
    that would join two groups is lost.
    Returns ``id`` and ``component`` for all ids that are linked.
    """
    links = tested = None
    rows = buckets.withColumn("component", F.col("id"))
    for turn in range(PASSES):
        order = Window.partitionBy("bucket").orderBy(*([F.xxhash64("id", F.lit(turn))] if turn else ["size", "id"]))
        row = F.struct(*rows.columns)
        near = rows.select(row.alias("y"), F.lag(row).over(order).alias("before"), F.first(row).over(order).alias("hub"))
        near = near.select("y", F.explode(F.array("before", "hub")).alias("x")).where("x.component <> y.component").where(may_link("x", "y"))
        near = near.groupBy(F.col("y.id").alias("y"), F.col("x.id").alias("x")).agg(F.count(F.lit(1)).alias("n"))
        near = near.withColumns({"a": F.least("x", "y"), "b": F.greatest("x", "y")})
        if tested is not None:
            near = near.join(checked_broadcast(tested), ["a", "b"], "left_anti")
        near = near.groupBy("y").agg(F.max(F.struct("n", "x", "a", "b")).alias("best")).select("best.a", "best.b")
        near = reliable_checkpoint(near.distinct())
        tested = near if tested is None else tested.union(near)
        found = reliable_checkpoint(verify(near))
        if links is not None and found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        rows = _open_rows(rows.drop("component", "main"), groups)

    # In each bucket, only ids outside its largest group have to be compared with others.
    if sketches is not None:
        rows = reliable_checkpoint(rows.join(sketches, "id"))
    x, y = rows.where("component <> main").alias("x"), rows.alias("y")
    apart = F.expr("x.bucket = y.bucket and x.component <> y.component and (y.component = y.main or x.id < y.id)")
    rest = x.join(y, apart & may_link("x", "y") & alike("x", "y"))
    rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    rest = rest.distinct().join(checked_broadcast(tested), ["a", "b"], "left_anti")
    return connected_components(links.union(verify(rest)))


def _open_rows(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets that hold several groups, with each id's group and the bucket's largest one (``main``)."""
    # Joined twice instead of stored: a copy of all rows would stay on disk until the end of the pass.
    known = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = known.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return reliable_checkpoint(known.join(parts.select("bucket", F.col("most.component").alias("main")), "bucket"))
