"""Iterative graph algorithms over edge DataFrames.

Edges are ``(src, dst, weight)`` rows. Every iteration is a join of the edge
list with the current per-node state followed by an aggregation by node, so
the work is spread over tasks by node id. Lineage is cut every few iterations
with a reliable checkpoint so a long loop neither grows its plan nor recomputes
earlier rounds after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.relational import reliable_checkpoint
from ridelake.sources.lake import written

CHECKPOINT_EVERY = 5


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id that occurs as a source or a destination."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200
) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    rank(v) = (1 - d) / n + d * (sum over u of rank(u) * w(u, v) / out(u)
                                 + sum over dangling nodes x of rank(x) / n).
    Iterates until the L1 change is below ``tol`` and raises if that takes more than ``max_iter`` rounds.
    """
    nodes = reliable_checkpoint(graph_nodes(edges))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = reliable_checkpoint(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    dangling = reliable_checkpoint(nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti"))
    ranks = reliable_checkpoint(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for i in range(max_iter):
        contrib = trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        # Rank mass on nodes without outgoing trips: one number per round.
        lost = dangling.join(ranks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        new = nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(lost / n))).alias(
                "rank"
            ),
        )
        new = reliable_checkpoint(new) if (i + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        ranks.unpersist()
        ranks = new
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """(node, hops): length of the shortest directed path from ``source``; the source has 0.

    Frontier expansion: each round joins the frontier with the edge list,
    keeps destinations not seen before and stops when the frontier is empty.
    """
    spark = edges.sparkSession
    links = reliable_checkpoint(edges.select("src", "dst").distinct())
    seen = spark.createDataFrame([(source, 0)], "node long, hops int")
    frontier = seen
    hops = 0
    while True:
        hops += 1
        nxt = (
            frontier.join(links, frontier["node"] == links["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
        )
        nxt = reliable_checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen = reliable_checkpoint(seen.unionByName(nxt))
        frontier = nxt
    return seen


def communities(edges: DataFrame) -> DataFrame:
    """(node, community): groups whose nodes share more weight than their totals let expect.

    Edges count in both directions. Every node starts as its own group. Two groups
    gain from a merge when the weight between them exceeds the product of their
    total weights over the weight of the graph, which is what chance would give
    (the measure known as modularity). In each round every group picks the partner
    of largest gain for their size, and pairs that pick each other merge. Gains of
    separate pairs add up, and the best pair of all always merges, so the rounds
    end by themselves when no merge gains anything. Measured by size, small groups
    do not all wait for the largest one, which keeps the rounds few. A community is
    named after its smallest node.
    """
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    links = written(edges.select("weight", F.inline(ends)).groupBy("a", "b").agg(F.sum("weight").alias("w")))
    members = written(graph_nodes(edges).select("node", F.col("node").alias("community")))
    whole = links.agg(F.coalesce(F.sum("w"), F.lit(0.0))).first()[0]
    while True:
        totals = links.groupBy("a").agg(F.sum("w").alias("total"))
        gain = F.col("w") - F.col("total_a") * F.col("total_b") / F.lit(whole)
        gains = links.where("a <> b").join(totals.withColumnRenamed("total", "total_a"), "a").join(
            totals.select(F.col("a").alias("b"), F.col("total").alias("total_b")), "b").withColumn("gain", gain).where("gain > 0")
        pair = F.struct((F.col("gain") / F.sqrt(F.col("total_a") * F.col("total_b"))).alias("for_size"), (-F.least("a", "b")).alias("low"), (-F.greatest("a", "b")).alias("high"))
        picks = gains.groupBy("a").agg(F.max(pair).alias("pick")).groupBy("pick").agg(F.count(F.lit(1)).alias("sides"))
        merges = written(picks.where("sides = 2").select((-F.col("pick.high")).alias("old"), (-F.col("pick.low")).alias("new")))
        if merges.isEmpty():
            return members
        links = written(_renamed(_renamed(links, "a", merges), "b", merges).groupBy("a", "b").agg(F.sum("w").alias("w")))
        members = written(_renamed(members, "community", merges))


def _renamed(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Rows whose group was merged take the new group's name."""
    return rows.join(merges, F.col(column) == F.col("old"), "left").withColumn(column, F.coalesce("new", column)).drop("old", "new")
