"""Runnable jobs: each takes a SparkSession and the folder holding the raw sources.

Raw sources are Parquet tables named ``fhv_trips``, ``weather_obs``,
``taxi_zones`` and ``hv_bases`` under ``root``. Each job reads them, builds
what it needs of the lake model and returns a DataFrame. Analyses also take the
root of a stored lake and then read its tables, which saves cleaning all trips
for each question. Jobs that write take
their output folder from the session (see :func:`ridelake.sources.lake.work_dir`)
and return the written rows as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import quality as Q
from ridelake.plans import analyses as A
from ridelake.plans import approximate as AP
from ridelake.plans import audits as AU
from ridelake.plans import fleet as FL
from ridelake.plans import insights as I
from ridelake.plans import lake_build as LB
from ridelake.plans import lake_sql as LS
from ridelake.plans import last_weather as LW
from ridelake.plans import layout as LY
from ridelake.plans import model as M
from ridelake.plans import models as ML
from ridelake.plans import releases as RE
from ridelake.plans import reports as RP
from ridelake.plans import summaries as SU
from ridelake.plans import zone_graph as ZG
from ridelake.sources import lake as L
from ridelake.sources import raw as R


def _trips(spark: SparkSession, root: str) -> DataFrame:
    stored = L.stored_table(spark, root, "trip")
    return M.clean_trips(R.read_trips(spark, root)) if stored is None else stored


def _weather(spark: SparkSession, root: str) -> DataFrame:
    stored = L.stored_table(spark, root, "weather")
    return M.weather_table(R.read_weather(spark, root), validate=False) if stored is None else stored


def _zones(spark: SparkSession, root: str) -> DataFrame:
    stored = L.stored_table(spark, root, "location")
    return R.read_zones(spark, root) if stored is None else stored


def _bases(spark: SparkSession, root: str) -> DataFrame:
    stored = L.stored_table(spark, root, "hvl")
    return R.read_bases(spark, root) if stored is None else stored.withColumnRenamed("base_num", "license_number")


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a lake table to a fresh lake folder and return it as stored."""
    return LB.write_dimension(df, L.fresh_dir(df.sparkSession, "lake"), name)


# --- the nine analyses -------------------------------------------------------
#
# Each returns its whole result sorted by its measure, largest first, with the
# group keys breaking ties. The results are small (one row per condition,
# hour, weekday or brand), so the final sort is cheap.


def _by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_first(k) for k in keys])


def trips_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.trips_by_condition(_trips(spark, root), _weather(spark, root)),
        "trips", "condition",
    )


def trip_share_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.trip_share_by_condition(_trips(spark, root), _weather(spark, root)),
        "trips_count", "condition",
    )


def revenue_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.revenue_by_condition(_trips(spark, root), _weather(spark, root)),
        "total_revenue", "condition",
    )


def avg_trip_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.avg_trip_by_condition(_trips(spark, root), _weather(spark, root)),
        "avg_time", "condition",
    )


def trips_by_condition_hour(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.trips_by_condition_hour(_trips(spark, root), _weather(spark, root)),
        "num_trips", "condition", "hour",
    )


def trips_by_condition_hour_as_written(spark: SparkSession, root: str) -> DataFrame:
    raw = R.read_trips(spark, root)
    return _by_measure(
        A.trips_by_condition_hour_as_written(M.clean_trips(raw), _weather(spark, root), M.datetime_multiplicity(raw)),
        "num_trips", "condition", "hour",
    )


def total_trips(spark: SparkSession, root: str) -> DataFrame:
    return A.total_trips(_trips(spark, root))


def revenue_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.revenue_by_affiliation(_trips(spark, root), _bases(spark, root)),
        "total_revenue", "affiliation",
    )


def revenue_by_affiliation_as_written(spark: SparkSession, root: str) -> DataFrame:
    licences = M.licence_table(R.read_bases(spark, root), validate=False)
    return _by_measure(
        A.revenue_by_affiliation_as_written(_trips(spark, root), licences),
        "total_revenue", "affiliation",
    )


def trips_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return _by_measure(
        A.trips_by_weekday(_trips(spark, root)),
        "total_trips", "dow",
    )


def trips_by_weekday_as_written(spark: SparkSession, root: str) -> DataFrame:
    raw = R.read_trips(spark, root)
    return _by_measure(
        A.trips_by_weekday_as_written(M.clean_trips(raw), M.datetime_multiplicity(raw)),
        "total_trips", "dow",
    )


def top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return A.top_pickup_zones(_trips(spark, root), _zones(spark, root))


# --- model tables --------------------------------------------------------------


def dim_weather(spark: SparkSession, root: str) -> DataFrame:
    return LB.write_weather(R.read_weather(spark, root), L.fresh_dir(spark, "lake"))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _written(M.location_table(R.read_zones(spark, root)), "location")


def dim_licence(spark: SparkSession, root: str) -> DataFrame:
    return _written(M.licence_table(R.read_bases(spark, root)), "hvl")


def dim_datetime(spark: SparkSession, root: str) -> DataFrame:
    return _written(M.datetime_table(R.read_trips(spark, root)), "datetime")


def dim_datetime_as_written(spark: SparkSession, root: str) -> DataFrame:
    return M.datetime_table_as_written(R.read_trips(spark, root))


def dim_datetime_extended(spark: SparkSession, root: str) -> DataFrame:
    return M.datetime_table_extended(R.read_trips(spark, root))


def weather_parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return LB.write_weather_rejects(R.read_weather(spark, root), L.fresh_dir(spark, "lake"))


# --- lake building ---------------------------------------------------------------


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "trip": R.read_trips(spark, root),
        "weather": R.read_weather(spark, root),
        "location": R.read_zones(spark, root),
        "hvl": R.read_bases(spark, root),
    }


def _stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the trip table in a fresh lake folder and return it as stored."""
    return LB.write_fact(R.read_trips(spark, root), L.fresh_dir(spark, "lake"))


def fact_trip(spark: SparkSession, root: str) -> DataFrame:
    return _stored_fact(spark, root)


def build_lake(spark: SparkSession, root: str) -> DataFrame:
    return LB.build_lake(_sources(spark, root), L.fresh_dir(spark, "lake"))


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake in a fresh folder and ask for winter fares by borough in SQL over its views."""
    lake_root = L.fresh_dir(spark, "lake")
    LB.build_lake(_sources(spark, root), lake_root).collect()
    return LS.sql_over_lake(spark, lake_root, LS.WINTER_FARES_BY_BOROUGH)


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return RE.load_releases(R.read_trips(spark, root), L.fresh_dir(spark, "lake"))


def lake_monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load all releases into an empty lake, one after the other; rows of each table after each load."""
    return RE.load_lake_releases(_sources(spark, root), L.fresh_dir(spark, "lake"))


def lake_month_slice(spark: SparkSession, root: str, from_month: str = "2023-03", to_month: str = "2023-05") -> DataFrame:
    lake_root = L.fresh_dir(spark, "lake")
    LB.write_fact(R.read_trips(spark, root), lake_root)
    return L.read_trip_months(spark, lake_root, from_month, to_month)


def trip_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return LB.trip_preview(_stored_fact(spark, root), n)


def quarantine_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    lake_root = L.fresh_dir(spark, "lake")
    fact = LB.write_fact(R.read_trips(spark, root), lake_root)
    return LB.quarantine_invalid_trips(fact, lake_root)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    stored = L.stored_table(spark, root, "trip")
    return FL.peak_trips_under_way(M.distinct_trips(R.read_trips(spark, root)) if stored is None else stored)


def trips_with_last_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw trip with the weather last observed before its request."""
    return LW.trips_with_last_weather(M.distinct_trips(R.read_trips(spark, root)), R.read_weather(spark, root))


def monthly_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store the trip table in a fresh lake folder, sum up its months and answer every range of months."""
    lake_root = L.fresh_dir(spark, "lake")
    LB.replace_trips(R.read_trips(spark, root), lake_root)
    return SU.range_answers(SU.refresh_summaries(spark, lake_root))


def clustered_trip_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the trip table in a fresh lake folder, arrange it by zone and time and report what lookups have to read."""
    lake_root = L.fresh_dir(spark, "lake")
    LB.replace_trips(R.read_trips(spark, root), lake_root)
    return LY.cluster_trip_table(spark, lake_root)


def lake_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake in a fresh folder and answer the nine standing questions from its tables."""
    lake_root = L.fresh_dir(spark, "lake")
    LB.build_lake(_sources(spark, root), lake_root)
    return RP.lake_analysis_report(spark, lake_root)


# --- audits ------------------------------------------------------------------------


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.enforce(AU.source_quality_report(_sources(spark, root)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return AU.null_profile({name: R.read_source(spark, root, name) for name in R.RAW_TABLES})


def trip_schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    return AU.trip_schema_conformance(spark, R.read_trips(spark, root))


def unmatched_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    return AU.unmatched_weather_hours(_trips(spark, root), _weather(spark, root))


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return AU.unknown_zone_trips(_trips(spark, root), _zones(spark, root))


def unknown_base_trips(spark: SparkSession, root: str) -> DataFrame:
    return AU.unknown_base_trips(_trips(spark, root), _bases(spark, root))


def release_audit(spark: SparkSession, root: str) -> DataFrame:
    return AU.release_audit(R.read_trips(spark, root))


def key_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = R.read_trips(spark, root)
    return AU.key_integrity_audit(
        trip=M.fact_trip_table(raw, validate=False),
        weather=_weather(spark, root),
        datetime=M.datetime_table(raw),
        location=R.read_zones(spark, root),
        hvl=M.licence_table(R.read_bases(spark, root), validate=False),
    )


# --- further questions -----------------------------------------------------------


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return I.weather_coverage_gaps(_trips(spark, root), _weather(spark, root))


def weather_condition_stats(spark: SparkSession, root: str) -> DataFrame:
    return I.weather_condition_stats(_weather(spark, root))


def trips_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    return I.trips_by_temperature(_trips(spark, root), _weather(spark, root))


def rain_demand_lift(spark: SparkSession, root: str) -> DataFrame:
    return I.rain_demand_lift(_trips(spark, root), _weather(spark, root))


def hourly_demand_weather(spark: SparkSession, root: str) -> DataFrame:
    return I.hourly_demand_weather(_trips(spark, root), _weather(spark, root))


def demand_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    return I.demand_anomaly_hours(_trips(spark, root), _weather(spark, root))


def weather_spell_demand(spark: SparkSession, root: str) -> DataFrame:
    return I.weather_spell_demand(_trips(spark, root), _weather(spark, root))


def fare_rainy_vs_sunny(spark: SparkSession, root: str) -> DataFrame:
    return I.fare_rainy_vs_sunny(_trips(spark, root), _weather(spark, root))


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.daily_trip_summary(_trips(spark, root), _weather(spark, root))


def weekly_affiliation_trend(spark: SparkSession, root: str) -> DataFrame:
    return I.weekly_affiliation_trend(_trips(spark, root), _bases(spark, root))


def operator_market_share(spark: SparkSession, root: str) -> DataFrame:
    return I.operator_market_share(_trips(spark, root), _bases(spark, root))


def monthly_operator_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.monthly_operator_summary(_trips(spark, root), _bases(spark, root))


def shared_match_rate_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    return I.shared_match_rate_by_affiliation(_trips(spark, root), _bases(spark, root))


def driver_pay_share_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    return I.driver_pay_share_by_affiliation(_trips(spark, root), _bases(spark, root))


def base_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    return I.base_activity_by_month(_trips(spark, root), _bases(spark, root))


def congestion_fee_by_month(spark: SparkSession, root: str) -> DataFrame:
    return I.congestion_fee_by_month(_trips(spark, root))


def wait_time_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.wait_time_by_condition(_trips(spark, root), _weather(spark, root))


def zone_wait_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.zone_wait_by_condition(_trips(spark, root), _weather(spark, root))


def fare_per_mile_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.fare_per_mile_by_condition(_trips(spark, root), _weather(spark, root))


def tip_rate_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.tip_rate_by_condition(_trips(spark, root), _weather(spark, root))


def trip_length_histogram_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.trip_length_histogram_by_condition(_trips(spark, root), _weather(spark, root))


def airport_trips_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.airport_trips_by_condition(_trips(spark, root), _weather(spark, root), _zones(spark, root))


def service_zone_demand_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return I.service_zone_demand_by_condition(_trips(spark, root), _weather(spark, root), _zones(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return I.borough_flow_matrix(_trips(spark, root), _zones(spark, root))


def trip_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return I.trip_speed_by_hour(_trips(spark, root), _zones(spark, root))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return I.zone_pair_flows(_trips(spark, root))


def trips_rollup_borough_zone(spark: SparkSession, root: str) -> DataFrame:
    return I.trips_rollup_borough_zone(_trips(spark, root), _zones(spark, root))


def zone_rank_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return I.zone_rank_by_hour(_trips(spark, root))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return I.weekday_hour_matrix(_trips(spark, root))


def trip_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    return I.trip_anomaly_report(_trips(spark, root), _zones(spark, root))


# --- approximate statistics, zone graph and models ----------------------------------


def approx_trip_time_quantiles_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_trip_time_quantiles_by_condition(_trips(spark, root), _weather(spark, root))


def approx_wait_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_wait_quantiles_by_zone(_trips(spark, root))


def approx_distinct_zones_by_base(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_zones_by_base(_trips(spark, root))


def approx_heavy_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_heavy_zone_pairs(_trips(spark, root))


def sampled_revenue_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return AP.sampled_revenue_by_condition(_trips(spark, root), _weather(spark, root))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return ZG.zone_flow_rank(_trips(spark, root))


def zone_hops_from_hub(spark: SparkSession, root: str, hub: int = 88) -> DataFrame:
    return ZG.zone_hops_from_hub(_trips(spark, root), hub)


def zone_flow_communities(spark: SparkSession, root: str) -> DataFrame:
    return ZG.zone_flow_communities(_trips(spark, root))


def hourly_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return ML.hourly_demand_model(_trips(spark, root), _weather(spark, root))


def fare_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    fact = M.fact_trip_table(R.read_trips(spark, root), validate=False)
    return ML.fare_estimate_model(fact, _weather(spark, root))
