"""Approximate statistics with stated error bounds, and sample-based estimates.

Quantiles use ``percentile_approx`` (a mergeable sketch with partial
aggregation), distinct counts use HyperLogLog++ (``approx_count_distinct``).
Both run map-side, so a hot key cannot gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators.relational import checked_broadcast
from ridelake.plans.analyses import by_weather_hour

# Sketch accuracy of percentile_approx: relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01


def with_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips matched to the condition of their request hour, row by row.

    The weather table has one row per clock hour of its period, so it is
    broadcast after a size check and trip rows are never shuffled for the join.
    """
    w = checked_broadcast(weather.select("weather_id", "condition"))
    return trips.join(w, trips["weather"] == w["weather_id"], "inner")


def approx_trip_time_quantiles_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip duration per condition."""
    matched = with_condition(trips, weather).where(F.col("trip_time").isNotNull())
    q = F.percentile_approx("trip_time", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = matched.groupBy("condition").agg(F.count(F.lit(1)).cast("long").alias("trips"), q.alias("q"))
    return out.select(
        "condition", "trips",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_wait_quantiles_by_zone(trips: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of non-negative rider wait per pickup zone."""
    wait = X.seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))
    waits = trips.select("PULocationID", wait.alias("wait")).where(F.col("wait") >= 0)
    q = F.percentile_approx("wait", [0.5, 0.95], QUANTILE_ACCURACY)
    out = waits.groupBy("PULocationID").agg(F.count(F.lit(1)).cast("long").alias("trips"), q.alias("q"))
    return out.select(
        "PULocationID", "trips",
        F.col("q")[0].cast("double").alias("p50_wait_s"),
        F.col("q")[1].cast("double").alias("p95_wait_s"),
    )


def approx_distinct_zones_by_base(trips: DataFrame) -> DataFrame:
    """Trips and estimated distinct drop-off zones per dispatching base."""
    return trips.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.approx_count_distinct("DOLocationID", DISTINCT_RSD).cast("long").alias("est_dropoff_zones"),
    )


def approx_heavy_zone_pairs(trips: DataFrame, support: float = 0.001) -> DataFrame:
    """Origin-destination pairs holding at least ``support`` of all trips.

    Pairs are counted with partial aggregation (their number is bounded by
    zones squared, not by trips), so the reported counts are exact and every
    pair at or above the support is found.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return pairs.withColumn("_total", total).where(F.col("n") >= F.lit(support) * F.col("_total")).select(
        "PULocationID", "DOLocationID", F.col("n").cast("long").alias("est_trips")
    )


def sampled_revenue_by_condition(
    trips: DataFrame, weather: DataFrame, fraction: float = 0.5, seed: int = 17
) -> DataFrame:
    """Revenue per condition estimated from a uniform Bernoulli sample of trips.

    Each trip is drawn with probability ``fraction`` by a hash of its values, so
    the sample does not depend on how rows are partitioned. The sampled
    seven-term revenue is scaled by the share of the condition's trips that was
    drawn. Every condition with matched trips gets a row, with a NULL estimate
    when none of its trips was drawn.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *S.TRIP_SOURCE_COLUMNS), F.lit(1 << 30))
    flagged = trips.withColumn("_drawn", draw < F.lit(fraction * (1 << 30)))
    rev = X.money_total(S.REVENUE_TERMS)
    joined = by_weather_hour(
        flagged, weather,
        [F.count_if(F.col("_drawn")).alias("k"), F.sum(F.when(F.col("_drawn"), rev)).alias("r"),
         F.count(rev).alias("n_all"), F.count(F.when(F.col("_drawn"), rev)).alias("n_drawn")],
    )
    out = joined.groupBy("condition").agg(
        F.sum("k").cast("long").alias("sampled_trips"), F.sum("r").alias("_r"), F.try_divide(F.sum("n_all"), F.sum("n_drawn")).alias("_scale"))
    return out.select("condition", "sampled_trips", (F.col("_r").cast("double") * F.col("_scale")).alias("est_revenue"))

