"""The zone flow graph: zones are nodes, trips are weighted directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators import graph as G
from ridelake.operators.relational import reliable_checkpoint


def zone_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): trips from pickup zone to drop-off zone, self-loops included.

    One row per zone pair, aggregated map-side first, so the graph is bounded
    by zones squared whatever the number of trips.
    """
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every zone in the flow graph (unknown zone ids included)."""
    ranks = G.pagerank(reliable_checkpoint(zone_edges(trips)), damping=damping)
    return ranks.select(F.col("node").cast("long").alias("location_id"), F.col("rank").cast("double"))


def zone_hops_from_hub(trips: DataFrame, hub: int = 88) -> DataFrame:
    """Fewest trips needed to reach each zone from ``hub`` along observed trip directions."""
    hops = G.bfs_hops(zone_edges(trips), int(hub))
    return hops.select(F.col("node").cast("long").alias("location_id"), F.col("hops").cast("int"))


def zone_flow_communities(trips: DataFrame) -> DataFrame:
    """Communities of zones that trade more trips among themselves than their totals let expect.

    Columns: location_id, community (its smallest zone id), zones (members of the community) and internal_share (share of the
    community's trip ends that stay inside it).
    """
    edges = reliable_checkpoint(zone_edges(trips))
    labels = G.communities(edges).select(F.col("node").alias("location_id"), "community")
    size = labels.groupBy("community").agg(F.count(F.lit(1)).cast("long").alias("zones"))
    src = labels.select(F.col("location_id").alias("src"), F.col("community").alias("c_src"))
    dst = labels.select(F.col("location_id").alias("dst"), F.col("community").alias("c_dst"))
    flows = edges.join(src, "src").join(dst, "dst")
    inside = flows.groupBy(F.col("c_src").alias("community")).agg(
        F.sum(F.when(F.col("c_src") == F.col("c_dst"), F.col("weight")).otherwise(0.0)).alias("_in"),
        F.sum("weight").alias("_all"),
    )
    return labels.join(size, "community").join(inside, "community", "left").select(
        F.col("location_id").cast("long"),
        F.col("community").cast("long"),
        "zones",
        F.try_divide(F.col("_in"), F.col("_all")).alias("internal_share"),
    )
