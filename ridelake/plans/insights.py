"""Further questions over the lake: weather, operators, places, time and anomalies.

Same plan shape as :mod:`ridelake.plans.analyses`: trips are aggregated by the
key that links them to a dimension (weather hour, licence, zone, date) with
partial aggregation before any join, so only per-key rows meet the small
dimensions. Money and distance sums are exact decimals cast to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import expressions as X
from ridelake.operators.relational import checked_broadcast, share_of_total
from ridelake.plans.analyses import by_weather_hour
from ridelake.plans.model import FACT_CTE_SQL, WEATHER_CTE_SQL, licence_affiliations


def _one() -> Column:
    return F.lit(1)


def _count(name: str) -> Column:
    return F.count(_one()).cast("long").alias(name)


def _sum_long(c: str, name: str) -> Column:
    return F.sum(c).cast("long").alias(name)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def hourly_trips(trips: DataFrame) -> DataFrame:
    """Trips per weather hour key."""
    return trips.groupBy("weather").agg(_count("trips"))


def weather_with_trips(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every weather row with its trip count (0 when no trip falls in that hour)."""
    hourly = hourly_trips(trips)
    joined = weather.join(hourly, weather["weather_id"] == hourly["weather"], "left")
    return joined.drop("weather").withColumn("trips", F.coalesce(F.col("trips"), F.lit(0)).cast("long"))


def is_wet(condition: Column) -> Column:
    """Rain in the condition text, case ignored."""
    return F.lower(condition).contains("rain")


# ---------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------


def hour_number(key: F.Column) -> F.Column:
    """Clock hours from 1970 to a weather key, by the wall clock and so without any time zone."""
    days = F.datediff(F.substring(key, 1, 10).cast("date"), F.lit("1970-01-01").cast("date"))
    return days.cast("long") * 24 + F.substring(key, 12, 2).cast("long")


def weather_coverage_gaps(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Clock hours between the first and last weather hour that have no weather row.

    The period's hours are generated with ``range`` over hour offsets (only the
    two bounds go through the driver), anti-joined with the weather keys, and
    matched with trip counts per hour.
    """
    spark = weather.sparkSession
    bounds = weather.agg(F.min(hour_number(F.col("weather_id"))).alias("lo"), F.max(hour_number(F.col("weather_id"))).alias("hi")).first()
    if bounds.lo is None:
        return spark.createDataFrame([], "missing_hour string, trips long")
    number = F.col("id").cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(number / 24).cast("int")).cast("string")
    hours = spark.range(bounds.lo, bounds.hi + 1).select(
        F.concat(day, F.lit(" "), F.lpad((number % 24).cast("string"), 2, "0")).alias("missing_hour")
    )
    gaps = hours.join(weather.select(F.col("weather_id").alias("missing_hour")), "missing_hour", "left_anti")
    counts = hourly_trips(trips).withColumnRenamed("weather", "missing_hour")
    return gaps.join(counts, "missing_hour", "left").select(
        "missing_hour", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def weather_condition_stats(weather: DataFrame) -> DataFrame:
    """Hours and mean temperature, humidity and wind speed per condition."""
    def mean(c):
        return (F.sum(c).cast("double") / F.count(c)).alias(f"avg_{c}")

    return weather.groupBy("condition").agg(
        _count("hours"), mean("temperature"), mean("humidity"), mean("wind_speed")
    )


def trips_by_temperature(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips and observed hours per 10-degree band; hours without trips count."""
    rows = weather_with_trips(trips, weather).where(F.col("temperature").isNotNull())
    band = (F.floor(F.col("temperature") / 10) * 10).cast("int")
    return rows.groupBy(band.alias("band")).agg(_count("hours"), _sum_long("trips", "trips")).withColumn(
        "trips_per_hour", F.col("trips") / F.col("hours")
    )


def rain_demand_lift(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean trips per wet and per dry weather hour, and their ratio, for each of the 24 hours of day."""
    rows = weather_with_trips(trips, weather).where(F.col("condition").isNotNull())
    wet = is_wet(F.col("condition"))
    clock = weather.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    observed = rows.groupBy(F.substring("weather_id", 12, 2).cast("int").alias("hour")).agg(
        F.count_if(wet).cast("long").alias("wet_hours"),
        F.count_if(~wet).cast("long").alias("dry_hours"),
        F.sum(F.when(wet, F.col("trips"))).alias("_wet_trips"),
        F.sum(F.when(~wet, F.col("trips"))).alias("_dry_trips"),
    )
    per_hour = clock.join(F.broadcast(observed), "hour", "left").fillna(0, ["wet_hours", "dry_hours"])
    wet_avg = _ratio(F.col("_wet_trips"), F.col("wet_hours"))
    dry_avg = _ratio(F.col("_dry_trips"), F.col("dry_hours"))
    return per_hour.select(
        "hour", "wet_hours", "dry_hours",
        F.when(F.col("wet_hours") > 0, wet_avg).alias("wet_avg"),
        F.when(F.col("dry_hours") > 0, dry_avg).alias("dry_avg"),
    ).withColumn("lift", F.when(F.col("dry_avg") != 0, F.col("wet_avg") / F.col("dry_avg")))


def hourly_demand_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every weather hour with its trips, fare total and mean distance."""
    hourly = trips.groupBy("weather").agg(
        _count("trips"),
        F.sum(X.money(F.col("base_passenger_fare"))).alias("_fare"),
        F.sum(X.money(F.col("trip_miles"))).alias("_miles"),
        F.count("trip_miles").alias("_n_miles"),
    )
    joined = weather.join(hourly, weather["weather_id"] == hourly["weather"], "left")
    return joined.select(
        "weather_id", "condition", "temperature",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("_fare").cast("double"), F.lit(0.0)).alias("total_fare"),
        _ratio(F.col("_miles"), F.col("_n_miles")).alias("avg_miles"),
    )


def demand_anomaly_hours(trips: DataFrame, weather: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Weather hours whose trips deviate more than ``threshold`` population sds from their weekday-hour norm."""
    rows = weather_with_trips(trips, weather).select(
        "weather_id", "condition", "trips",
        F.dayofweek(F.to_date("date")).alias("_dow"),
        F.substring("weather_id", 12, 2).cast("int").alias("_hour"),
    )
    norm = rows.groupBy("_dow", "_hour").agg(
        F.avg(F.col("trips").cast("double")).alias("expected"), F.stddev_pop(F.col("trips").cast("double")).alias("_sd")
    )
    scored = rows.join(norm, ["_dow", "_hour"])
    return scored.where(
        (F.col("_sd") > 0) & (F.abs(F.col("trips") - F.col("expected")) > F.lit(threshold) * F.col("_sd"))
    ).select("weather_id", "condition", "trips", "expected", ((F.col("trips") - F.col("expected")) / F.col("_sd")).alias("z"))


def weather_spell_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Demand in each maximal run of consecutive wet clock hours.

    Gaps and islands over the wet hours of the weather table: the hour index
    minus the row number is constant within a run. The window orders the
    weather dimension only (one row per clock hour), never trip rows.
    """
    wet = weather_with_trips(trips, weather).where(F.coalesce(is_wet(F.col("condition")), F.lit(False)))
    ordered = wet.select("weather_id", "trips", hour_number(F.col("weather_id")).alias("_h"))
    island = ordered.withColumn("_g", F.col("_h") - F.row_number().over(Window.orderBy("_h")))
    return island.groupBy("_g").agg(
        F.min("weather_id").alias("spell_start"),
        F.max("weather_id").alias("spell_end"),
        _count("hours"),
        _sum_long("trips", "trips"),
    ).select("spell_start", "spell_end", "hours", "trips", (F.col("trips") / F.col("hours")).alias("trips_per_hour"))


# ---------------------------------------------------------------------------
# Days and weeks
# ---------------------------------------------------------------------------


def day_types(weather: DataFrame) -> DataFrame:
    """Per weather date: 'rainy' if any hour mentions rain; else 'sunny' when the most frequent
    condition (ties alphabetical) is Fair, Sunny or Clear; else 'other'. Also the date's hours."""
    per_cond = weather.where(F.col("condition").isNotNull()).groupBy("date", "condition").agg(F.count(_one()).alias("n"))
    modal = per_cond.groupBy("date").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("condition"))).alias("m"))
    per_date = weather.groupBy("date").agg(
        F.max(F.coalesce(is_wet(F.col("condition")), F.lit(False)).cast("int")).alias("_wet"), _count("weather_hours")
    )
    joined = per_date.join(modal, "date", "left")
    kind = (
        F.when(F.col("_wet") == 1, "rainy")
        .when(F.col("m.condition").isin("Fair", "Sunny", "Clear"), "sunny")
        .otherwise("other")
    )
    return joined.select("date", kind.alias("day_type"), "weather_hours")


def fare_rainy_vs_sunny(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips and mean base fare per day type of the request date."""
    daily = trips.groupBy(F.substring("weather", 1, 10).alias("date")).agg(
        _count("trips"),
        F.sum(X.money(F.col("base_passenger_fare"))).alias("_fare"),
        F.count("base_passenger_fare").alias("_n_fare"),
    )
    joined = daily.join(day_types(weather), "date")
    return joined.groupBy("day_type").agg(
        _sum_long("trips", "trips"), _ratio(F.sum("_fare"), F.sum("_n_fare")).alias("avg_fare")
    )


def daily_trip_summary(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per request date: demand, fares, distance, duration and the day's weather type."""
    daily = trips.groupBy(F.to_date("request_datetime").alias("trip_date")).agg(
        _count("trips"),
        F.sum(X.money(F.col("base_passenger_fare"))).cast("double").alias("total_fare"),
        _ratio(F.sum(X.money(F.col("trip_miles"))), F.count("trip_miles")).alias("avg_miles"),
        _ratio(F.sum("trip_time"), F.count("trip_time")).alias("avg_time"),
    ).where(F.col("trip_date").isNotNull())
    days = day_types(weather).select(F.to_date("date").alias("trip_date"), "day_type", "weather_hours")
    return daily.join(days, "trip_date", "left").select(
        "trip_date", "trips", "total_fare", "avg_miles", "avg_time", "day_type",
        F.coalesce(F.col("weather_hours"), F.lit(0)).cast("long").alias("weather_hours"),
    )


def iso_week_start(ts: Column) -> Column:
    """Monday of the ISO week of a timestamp's wall-clock date."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_affiliation_trend(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Weekly trips per brand and change against the preceding ISO week."""
    per = trips.groupBy(iso_week_start(F.col("request_datetime")).alias("monday"), "hvfhs_license_num").agg(
        F.count(_one()).alias("n")
    )
    brands = licence_affiliations(bases)
    weekly = per.join(brands, per["hvfhs_license_num"] == brands["hv_license_number"]).groupBy(
        "monday", "affiliation"
    ).agg(_sum_long("n", "trips"))
    prev = weekly.select(
        F.date_add("monday", 7).alias("monday"), "affiliation", F.col("trips").alias("prev_trips")
    )
    out = weekly.join(prev, ["monday", "affiliation"], "left")
    thursday = F.date_add("monday", 3)
    return out.select(
        F.year(thursday).alias("week_year"),
        F.weekofyear("monday").alias("week"),
        "affiliation", "trips", "prev_trips",
        F.when(F.col("prev_trips").isNotNull(), (F.col("trips") - F.col("prev_trips")) * 100.0 / F.col("prev_trips")).alias(
            "change_pct"
        ),
    )


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------


def _per_brand(trips: DataFrame, bases: DataFrame, keys: list, partial: list[Column]) -> DataFrame:
    per = trips.groupBy(*keys, "hvfhs_license_num").agg(*partial)
    brands = licence_affiliations(bases)
    return per.join(brands, per["hvfhs_license_num"] == brands["hv_license_number"])


def operator_market_share(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per brand and their share of all brand-matched trips."""
    joined = _per_brand(trips, bases, [], [F.count(_one()).alias("n")])
    counts = joined.groupBy("affiliation").agg(_sum_long("n", "trips"))
    return share_of_total(counts, "trips", "share_pct")


def monthly_operator_summary(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Monthly trips, fares, driver pay and tips per brand (request month)."""
    joined = _per_brand(
        trips, bases, ["year", "month"],
        [
            F.count(_one()).alias("n"),
            F.sum(X.money(F.col("base_passenger_fare"))).alias("f"),
            F.sum(X.money(F.col("driver_pay"))).alias("p"),
            F.sum(X.money(F.col("tips"))).alias("t"),
        ],
    )
    return joined.groupBy("year", "month", "affiliation").agg(
        _sum_long("n", "trips"),
        F.sum("f").cast("double").alias("total_fare"),
        F.sum("p").cast("double").alias("total_driver_pay"),
        F.sum("t").cast("double").alias("total_tips"),
    )


def shared_match_rate_by_affiliation(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Shared-ride requests, matches and match rate per brand."""
    req = F.col("shared_request_flag") == "Y"
    match = req & (F.col("shared_match_flag") == "Y")
    joined = _per_brand(
        trips, bases, [],
        [F.count(_one()).alias("n"), F.count_if(F.coalesce(req, F.lit(False))).alias("r"), F.count_if(F.coalesce(match, F.lit(False))).alias("m")],
    )
    out = joined.groupBy("affiliation").agg(
        _sum_long("n", "trips"), _sum_long("r", "shared_requests"), _sum_long("m", "shared_matches")
    )
    return out.withColumn(
        "match_rate", F.when(F.col("shared_requests") > 0, F.col("shared_matches") / F.col("shared_requests"))
    )


def driver_pay_share_by_affiliation(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Share of positive base fares paid to drivers, per brand."""
    used = trips.where((F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
    joined = _per_brand(
        used, bases, [],
        [F.count(_one()).alias("n"), F.sum(X.money(F.col("base_passenger_fare"))).alias("f"),
         F.sum(X.money(F.col("driver_pay"))).alias("p")],
    )
    out = joined.groupBy("affiliation").agg(
        _sum_long("n", "trips_used"), F.sum("f").alias("_f"), F.sum("p").alias("_p")
    )
    return out.select(
        "affiliation", "trips_used",
        F.col("_f").cast("double").alias("total_fare"),
        F.col("_p").cast("double").alias("total_driver_pay"),
        _ratio(F.col("_p"), F.col("_f")).alias("pay_share"),
    )


def base_activity_by_month(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Monthly trips per dispatching base, its share of the month, and whether the lookup lists it."""
    per = trips.groupBy("year", "month", "dispatching_base_num").agg(_count("trips"))
    listed = bases.select(F.col("license_number").alias("dispatching_base_num"), F.lit(True).alias("listed")).distinct()
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return per.join(listed, "dispatching_base_num", "left").select(
        "year", "month", "dispatching_base_num", "trips",
        (F.col("trips") / month_total).alias("month_share"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


# ---------------------------------------------------------------------------
# Months
# ---------------------------------------------------------------------------


def congestion_fee_by_month(trips: DataFrame) -> DataFrame:
    """Congestion surcharge per request month with surcharged and missing counts."""
    return trips.groupBy("year", "month").agg(
        _count("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).cast("long").alias("surcharged_trips"),
        F.sum(X.money(F.col("congestion_surcharge"))).cast("double").alias("total_surcharge"),
        F.count_if(F.col("congestion_surcharge").isNull()).cast("long").alias("missing"),
    )


# ---------------------------------------------------------------------------
# Weather conditions, trip level
# ---------------------------------------------------------------------------


def wait_time_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rider wait (pickup minus request) per condition; negative waits counted apart."""
    wait_us = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime"))
    ok = wait_us >= 0
    joined = by_weather_hour(
        trips, weather,
        [
            F.count_if(ok).alias("u"),
            F.sum(F.when(ok, wait_us)).alias("s"),
            F.max(F.when(ok, wait_us)).alias("mx"),
            F.count_if(wait_us < 0).alias("b"),
        ],
    )
    out = joined.groupBy("condition").agg(
        _sum_long("u", "trips_used"), F.sum("s").alias("_s"), F.max("mx").alias("_mx"), _sum_long("b", "bad_clock")
    )
    return out.select(
        "condition", "trips_used",
        _ratio(F.col("_s"), F.col("trips_used") * 1_000_000).alias("avg_wait_s"),
        (F.col("_mx") / 1_000_000.0).alias("max_wait_s"),
        "bad_clock",
    )


def zone_wait_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean rider wait per pickup zone under each weather condition of the request hour.

    Waits are pickup minus request (fractions kept); negative waits are clock
    errors and left out. Trips are summed per (weather hour, zone) before the
    weather join, so the join sees one row per hour and zone.
    """
    wait_us = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime"))
    ok = trips.select("weather", "PULocationID", wait_us.alias("_us")).where(F.col("_us") >= 0)
    hourly = ok.groupBy("weather", "PULocationID").agg(F.count(_one()).alias("n"), F.sum("_us").alias("s"))
    joined = hourly.join(weather, hourly["weather"] == weather["weather_id"])
    out = joined.groupBy("PULocationID", "condition").agg(_sum_long("n", "trips"), F.sum("s").alias("_s"))
    return out.select(
        "PULocationID", "condition", "trips", _ratio(F.col("_s"), F.col("trips") * 1_000_000).alias("avg_wait_s")
    )


def fare_per_mile_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Ratio of summed base fare to summed miles per condition (trips with positive miles)."""
    used = trips.where((F.col("trip_miles") > 0) & F.col("base_passenger_fare").isNotNull())
    joined = by_weather_hour(
        used, weather,
        [F.count(_one()).alias("n"), F.sum(X.money(F.col("base_passenger_fare"))).alias("f"),
         F.sum(X.money(F.col("trip_miles"))).alias("m")],
    )
    return joined.groupBy("condition").agg(
        _sum_long("n", "trips_used"), _ratio(F.sum("f"), F.sum("m")).alias("fare_per_mile")
    )


def tip_rate_by_condition(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """How often and how much riders tip per condition."""
    joined = by_weather_hour(
        trips, weather,
        [
            F.count(_one()).alias("n"),
            F.count_if(F.col("tips") > 0).alias("k"),
            F.sum(X.money(F.col("tips"))).alias("t"),
            F.sum(F.when(F.col("base_passenger_fare") > 0, X.money(F.col("base_passenger_fare")))).alias("f"),
        ],
    )
    out = joined.groupBy("condition").agg(
        _sum_long("n", "trips"), _sum_long("k", "tipped_trips"), F.sum("t").alias("_t"), F.sum("f").alias("_f")
    )
    return out.select(
        "condition", "trips", "tipped_trips",
        (F.col("tipped_trips") / F.col("trips")).alias("tipped_share"),
        F.col("_t").cast("double").alias("total_tips"),
        F.when(F.col("_f") != 0, _ratio(F.col("_t"), F.col("_f"))).alias("tip_to_fare"),
    )


def trip_length_histogram_by_condition(trips: DataFrame, weather: DataFrame, top_bin: int = 30) -> DataFrame:
    """Trips per one-mile distance bin (0..top_bin, the last open-ended) per condition."""
    b = F.least(F.greatest(F.floor(F.col("trip_miles")), F.lit(0)), F.lit(top_bin)).cast("int")
    hourly = trips.groupBy("weather", b.alias("miles_bin")).agg(F.count(_one()).alias("n"))
    joined = hourly.join(weather, hourly["weather"] == weather["weather_id"])
    return joined.groupBy("condition", "miles_bin").agg(_sum_long("n", "trips"))


def airport_ids(zones: DataFrame) -> DataFrame:
    """Integer ids of zones listed with service zone 'Airports' in any row."""
    return zones.where(F.col("service_zone") == "Airports").select(
        X.location_int(F.col("location_id")).alias("_aid")
    ).where(F.col("_aid").isNotNull()).distinct()


def airport_trips_by_condition(trips: DataFrame, weather: DataFrame, zones: DataFrame) -> DataFrame:
    """All and airport trips per condition, the airport share and airport fees.

    The airport id list (a handful of zones from the lookup) is broadcast after
    a size check, so tagging trips needs no shuffle.
    """
    ids = checked_broadcast(airport_ids(zones))
    pu = ids.select(F.col("_aid").alias("_pu"), F.lit(True).alias("_pu_air"))
    do = ids.select(F.col("_aid").alias("_do"), F.lit(True).alias("_do_air"))
    tagged = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left"
    )
    air = F.coalesce(F.col("_pu_air"), F.lit(False)) | F.coalesce(F.col("_do_air"), F.lit(False))
    joined = by_weather_hour(
        tagged, weather,
        [F.count(_one()).alias("n"), F.count_if(air).alias("a"), F.sum(F.when(air, X.money(F.col("airport_fee")))).alias("fee")],
    )
    out = joined.groupBy("condition").agg(
        _sum_long("n", "all_trips"), _sum_long("a", "airport_trips"), F.sum("fee").alias("_fee")
    )
    return out.select(
        "condition", "all_trips", "airport_trips",
        (F.col("airport_trips") / F.col("all_trips")).alias("airport_share"),
        F.coalesce(F.col("_fee").cast("double"), F.lit(0.0)).alias("total_airport_fee"),
    )


# ---------------------------------------------------------------------------
# Places
# ---------------------------------------------------------------------------


def zone_attribute(zones: DataFrame, attr: str) -> DataFrame:
    """Integer zone id -> alphabetically smallest non-NULL value of ``attr`` among its listings."""
    return zones.select(X.location_int(F.col("location_id")).alias("_id"), F.col(attr)).where(
        F.col("_id").isNotNull()
    ).groupBy("_id").agg(F.min(attr).alias(attr))


def service_zone_demand_by_condition(trips: DataFrame, weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup service zone and weather condition."""
    hourly = trips.groupBy("weather", "PULocationID").agg(F.count(_one()).alias("n"))
    with_cond = hourly.join(weather, hourly["weather"] == weather["weather_id"])
    svc = zone_attribute(zones, "service_zone")
    joined = with_cond.join(svc, with_cond["PULocationID"] == svc["_id"], "left")
    return joined.groupBy("condition", "service_zone").agg(_sum_long("n", "trips"))


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs (NULL for unlisted ids)."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(_one()).alias("n"))
    b = zone_attribute(zones, "borough")
    pu = b.select(F.col("_id").alias("_pu"), F.col("borough").alias("pickup_borough"))
    do = b.select(F.col("_id").alias("_do"), F.col("borough").alias("dropoff_borough"))
    joined = pairs.join(pu, pairs["PULocationID"] == pu["_pu"], "left").join(
        do, pairs["DOLocationID"] == do["_do"], "left"
    )
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(_sum_long("n", "trips"))


def trip_speed_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean travel speed per request hour of day and pickup borough, a congestion indicator.

    Only trips with positive distance and duration count. avg_mph is total
    miles over total driving hours, so long trips weigh by their length.
    Trips are summed per (hour, pickup zone) before the borough lookup is
    joined, and unlisted zones form a NULL borough.
    """
    moving = trips.where((F.col("trip_time") > 0) & (F.col("trip_miles") > 0))
    per_zone = moving.groupBy(F.hour("request_datetime").alias("hour"), "PULocationID").agg(
        F.count(_one()).alias("n"),
        F.sum(X.money(F.col("trip_miles"))).alias("miles"),
        F.sum("trip_time").alias("secs"),
    )
    b = zone_attribute(zones, "borough")
    joined = per_zone.join(b, per_zone["PULocationID"] == b["_id"], "left")
    out = joined.groupBy("hour", F.col("borough").alias("pickup_borough")).agg(
        _sum_long("n", "trips"), F.sum("miles").alias("_miles"), F.sum("secs").alias("_secs")
    )
    return out.select(
        F.col("hour").cast("int"), "pickup_borough", "trips",
        (F.col("_miles").cast("double") / (F.col("_secs").cast("double") / F.lit(3600.0))).alias("avg_mph"),
    )


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix with mean distance and fare per pair."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        _count("trips"),
        _ratio(F.sum(X.money(F.col("trip_miles"))), F.count("trip_miles")).alias("avg_miles"),
        _ratio(F.sum(X.money(F.col("base_passenger_fare"))), F.count("base_passenger_fare")).alias("avg_fare"),
    )


def trips_rollup_borough_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone listing with borough subtotals and a grand total (grouping sets)."""
    per_zone = trips.groupBy("PULocationID").agg(F.count(_one()).alias("n"))
    listed = zones.select(X.location_int(F.col("location_id")).alias("location_id"), "borough", "zone")
    joined = per_zone.join(listed, per_zone["PULocationID"] == listed["location_id"])
    joined.createOrReplaceTempView("_ridelake_zone_pickups")
    rolled = joined.sparkSession.sql(
        """SELECT borough, zone, location_id, grouping_id(borough, zone, location_id) AS g, sum(n) AS trips
           FROM _ridelake_zone_pickups
           GROUP BY GROUPING SETS ((borough, zone, location_id), (borough), ())"""
    )
    level = F.when(F.col("g") == 0, "zone").when(F.col("g") == 3, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "borough", "zone", "location_id", F.col("trips").cast("long"))


def zone_rank_by_hour(trips: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest pickup zones per request hour by dense rank (ties kept)."""
    per = trips.groupBy(F.hour("request_datetime").alias("hour"), "PULocationID").agg(_count("trips"))
    ranked = per.withColumn("rank", F.dense_rank().over(Window.partitionBy("hour").orderBy(F.desc("trips"))))
    return ranked.where(F.col("rank") <= k)


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Seven weekday rows (1 = Sunday) by 24 hour columns h00..h23 of trip counts."""
    spark = trips.sparkSession
    cells = trips.groupBy(
        F.dayofweek("request_datetime").alias("dow"), F.hour("request_datetime").alias("hour")
    ).agg(F.count(_one()).alias("n"))
    wide = cells.groupBy("dow").pivot("hour", list(range(24))).agg(F.sum("n"))
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("dow"))
    out = days.join(wide, "dow", "left")
    return out.select(
        "dow", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)]
    )


# ---------------------------------------------------------------------------
# Anomalies
# ---------------------------------------------------------------------------

ANOMALY_KINDS = [
    "zero_miles",
    "negative_fare",
    "pickup_before_request",
    "dropoff_before_pickup",
    "missing_dropoff",
    "over_8h",
    "unknown_pickup_zone",
]


def trip_anomaly_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Counts and shares of implausible trips per kind (a trip may count under several).

    Row-level rules are counted in one aggregate; the unknown-zone rule uses
    per-zone counts anti-joined with the lookup.
    """
    rules = {
        "zero_miles": F.col("trip_miles") == 0,
        "negative_fare": F.col("base_passenger_fare") < 0,
        "pickup_before_request": F.col("pickup_datetime") < F.col("request_datetime"),
        "dropoff_before_pickup": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "missing_dropoff": F.col("dropoff_datetime").isNull(),
        "over_8h": F.col("trip_time") > 28800,
    }
    per_zone = trips.groupBy("PULocationID").agg(
        F.count(_one()).alias("n"), *[F.count_if(c).alias(k) for k, c in rules.items()]
    )
    known = zone_attribute(zones, "borough").select(F.col("_id").alias("PULocationID"), F.lit(1).alias("_known"))
    tagged = per_zone.join(known, "PULocationID", "left")
    totals = tagged.agg(
        F.sum("n").alias("_total"),
        *[F.sum(k).alias(k) for k in rules],
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_pickup_zone"),
    )
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("trips")) for k in ANOMALY_KINDS])
    return totals.select(F.col("_total"), F.inline(rows)).select(
        "kind", "trips", F.try_divide(F.col("trips").cast("double"), F.col("_total").cast("double")).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_W = f"WITH {FACT_CTE_SQL}, {WEATHER_CTE_SQL}"
_M = "fact f JOIN dim_weather w ON f.weather = w.weather_id"


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(22,6))"


_WT = """wt AS (
  SELECT w.*, coalesce(h.trips, 0) AS trips FROM dim_weather w
  LEFT JOIN (SELECT weather, count(*) AS trips FROM fact GROUP BY 1) h ON h.weather = w.weather_id)"""

_DAYTYPE = """dmode AS (
  SELECT date, arg_min(condition, (-n, condition)) AS modal FROM (
    SELECT date, condition, count(*) n FROM dim_weather WHERE condition IS NOT NULL GROUP BY ALL) GROUP BY date),
dtype AS (
  SELECT d.date, CASE WHEN d.wet THEN 'rainy' WHEN m.modal IN ('Fair', 'Sunny', 'Clear') THEN 'sunny' ELSE 'other' END AS day_type,
         d.hours AS weather_hours
  FROM (SELECT date, bool_or(coalesce(lower(condition) LIKE '%rain%', false)) AS wet, count(*) AS hours
        FROM dim_weather GROUP BY date) d LEFT JOIN dmode m USING (date))"""

_BRANDS = "brands AS (SELECT DISTINCT hv_license_number, affiliation FROM hv_bases)"
_FB = "fact f JOIN brands b ON f.hvfhs_license_num = b.hv_license_number"

WEATHER_CONDITION_STATS_SQL = f"""WITH {WEATHER_CTE_SQL}
SELECT condition, count(*) AS hours, CAST(sum(temperature) AS DOUBLE) / count(temperature) AS avg_temperature,
       CAST(sum(humidity) AS DOUBLE) / count(humidity) AS avg_humidity,
       CAST(sum(wind_speed) AS DOUBLE) / count(wind_speed) AS avg_wind_speed
FROM dim_weather GROUP BY condition"""

WEATHER_COVERAGE_GAPS_SQL = f"""{_W},
b AS (SELECT strptime(min(weather_id), '%Y-%m-%d %H') AS lo, strptime(max(weather_id), '%Y-%m-%d %H') AS hi FROM dim_weather),
hrs AS (SELECT strftime(unnest(generate_series(lo, hi, INTERVAL 1 HOUR)), '%Y-%m-%d %H') AS missing_hour FROM b)
SELECT missing_hour, (SELECT count(*) FROM fact WHERE fact.weather = hrs.missing_hour) AS trips
FROM hrs WHERE missing_hour NOT IN (SELECT weather_id FROM dim_weather)"""

TRIPS_BY_TEMPERATURE_SQL = f"""{_W}, {_WT}
SELECT CAST(floor(temperature / 10) * 10 AS INTEGER) AS band, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips,
       sum(trips) / count(*) AS trips_per_hour
FROM wt WHERE temperature IS NOT NULL GROUP BY 1"""

RAIN_DEMAND_LIFT_SQL = f"""{_W}, {_WT},
x AS (SELECT CAST(substr(weather_id, 12, 2) AS INTEGER) AS hour, lower(condition) LIKE '%rain%' AS wet, trips FROM wt WHERE condition IS NOT NULL)
SELECT CAST(c.hour AS INTEGER) AS hour, count(*) FILTER (WHERE wet) AS wet_hours, count(*) FILTER (WHERE NOT wet) AS dry_hours,
       avg(trips) FILTER (WHERE wet) AS wet_avg, avg(trips) FILTER (WHERE NOT wet) AS dry_avg,
       CASE WHEN avg(trips) FILTER (WHERE NOT wet) <> 0 THEN avg(trips) FILTER (WHERE wet) / avg(trips) FILTER (WHERE NOT wet) END AS lift
FROM range(24) c(hour) LEFT JOIN x ON x.hour = c.hour GROUP BY c.hour"""

HOURLY_DEMAND_WEATHER_SQL = f"""{_W}
SELECT w.weather_id, w.condition, w.temperature, count(f.weather) AS trips,
       coalesce(CAST(sum({_dec('f.base_passenger_fare')}) AS DOUBLE), 0) AS total_fare,
       CAST(sum({_dec('f.trip_miles')}) AS DOUBLE) / count(f.trip_miles) AS avg_miles
FROM dim_weather w LEFT JOIN fact f ON f.weather = w.weather_id GROUP BY ALL"""

DEMAND_ANOMALY_HOURS_SQL = f"""{_W}, {_WT},
x AS (SELECT *, dayofweek(CAST(date AS DATE)) AS dw, substr(weather_id, 12, 2) AS hh FROM wt),
n AS (SELECT dw, hh, avg(trips) AS expected, stddev_pop(trips) AS sd FROM x GROUP BY ALL)
SELECT weather_id, condition, trips, expected, (trips - expected) / sd AS z
FROM x JOIN n USING (dw, hh) WHERE sd > 0 AND abs(trips - expected) > 3 * sd"""

WEATHER_SPELL_DEMAND_SQL = f"""{_W}, {_WT},
x AS (SELECT weather_id, trips, CAST(epoch(strptime(weather_id, '%Y-%m-%d %H')) / 3600 AS BIGINT) AS h
      FROM wt WHERE lower(condition) LIKE '%rain%'),
g AS (SELECT *, h - row_number() OVER (ORDER BY h) AS grp FROM x)
SELECT min(weather_id) AS spell_start, max(weather_id) AS spell_end, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips,
       sum(trips) / count(*) AS trips_per_hour
FROM g GROUP BY grp"""

FARE_RAINY_VS_SUNNY_SQL = f"""{_W}, {_DAYTYPE}
SELECT t.day_type, count(*) AS trips,
       CAST(sum({_dec('f.base_passenger_fare')}) AS DOUBLE) / count(f.base_passenger_fare) AS avg_fare
FROM fact f JOIN dtype t ON substr(f.weather, 1, 10) = t.date GROUP BY 1"""

DAILY_TRIP_SUMMARY_SQL = f"""{_W}, {_DAYTYPE}
SELECT CAST(f.request_datetime AS DATE) AS trip_date, count(*) AS trips,
       CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) AS total_fare,
       CAST(sum({_dec('trip_miles')}) AS DOUBLE) / count(trip_miles) AS avg_miles,
       CAST(sum(trip_time) AS DOUBLE) / count(trip_time) AS avg_time,
       any_value(t.day_type) AS day_type, coalesce(any_value(t.weather_hours), 0) AS weather_hours
FROM fact f LEFT JOIN dtype t ON CAST(f.request_datetime AS DATE) = CAST(t.date AS DATE)
WHERE f.request_datetime IS NOT NULL GROUP BY 1"""

WEEKLY_AFFILIATION_TREND_SQL = f"""WITH {FACT_CTE_SQL}, {_BRANDS},
wk AS (SELECT CAST(date_trunc('week', f.request_datetime) AS DATE) AS monday, b.affiliation, count(*) AS trips
       FROM {_FB} GROUP BY ALL)
SELECT CAST(isoyear(a.monday) AS INTEGER) AS week_year, CAST(weekofyear(a.monday) AS INTEGER) AS week, a.affiliation, a.trips,
       p.trips AS prev_trips, (a.trips - p.trips) * 100.0 / p.trips AS change_pct
FROM wk a LEFT JOIN wk p ON p.affiliation = a.affiliation AND p.monday = a.monday - INTERVAL 7 DAY"""

OPERATOR_MARKET_SHARE_SQL = f"""WITH {FACT_CTE_SQL}, {_BRANDS},
c AS (SELECT b.affiliation, count(*) AS n FROM {_FB} GROUP BY 1)
SELECT affiliation, n AS trips, CAST((n * 20000 + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS share_pct FROM c"""

MONTHLY_OPERATOR_SUMMARY_SQL = f"""WITH {FACT_CTE_SQL}, {_BRANDS}
SELECT f.year, f.month, b.affiliation, count(*) AS trips,
       CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) AS total_fare,
       CAST(sum({_dec('driver_pay')}) AS DOUBLE) AS total_driver_pay,
       CAST(sum({_dec('tips')}) AS DOUBLE) AS total_tips
FROM {_FB} GROUP BY ALL"""

SHARED_MATCH_RATE_BY_AFFILIATION_SQL = f"""WITH {FACT_CTE_SQL}, {_BRANDS}
SELECT b.affiliation, count(*) AS trips,
       count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches,
       CASE WHEN count(*) FILTER (WHERE shared_request_flag = 'Y') > 0 THEN
         count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') / count(*) FILTER (WHERE shared_request_flag = 'Y') END AS match_rate
FROM {_FB} GROUP BY 1"""

DRIVER_PAY_SHARE_BY_AFFILIATION_SQL = f"""WITH {FACT_CTE_SQL}, {_BRANDS}
SELECT b.affiliation, count(*) AS trips_used,
       CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) AS total_fare,
       CAST(sum({_dec('driver_pay')}) AS DOUBLE) AS total_driver_pay,
       CAST(sum({_dec('driver_pay')}) AS DOUBLE) / CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) AS pay_share
FROM {_FB} WHERE base_passenger_fare > 0 AND driver_pay IS NOT NULL GROUP BY 1"""

BASE_ACTIVITY_BY_MONTH_SQL = f"""WITH {FACT_CTE_SQL},
c AS (SELECT year, month, dispatching_base_num, count(*) AS trips FROM fact GROUP BY ALL)
SELECT year, month, dispatching_base_num, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS month_share,
       EXISTS (SELECT 1 FROM hv_bases b WHERE b.license_number = c.dispatching_base_num) AS listed
FROM c"""

CONGESTION_FEE_BY_MONTH_SQL = f"""WITH {FACT_CTE_SQL}
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS surcharged_trips,
       CAST(sum({_dec('congestion_surcharge')}) AS DOUBLE) AS total_surcharge,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing
FROM fact GROUP BY ALL"""

WAIT_TIME_BY_CONDITION_SQL = f"""{_W},
x AS (SELECT w.condition, epoch_us(f.pickup_datetime) - epoch_us(f.request_datetime) AS us FROM {_M})
SELECT condition, count(*) FILTER (WHERE us >= 0) AS trips_used,
       CAST(sum(us) FILTER (WHERE us >= 0) AS DOUBLE) / (count(*) FILTER (WHERE us >= 0) * 1000000) AS avg_wait_s,
       max(us) FILTER (WHERE us >= 0) / 1000000.0 AS max_wait_s,
       count(*) FILTER (WHERE us < 0) AS bad_clock
FROM x GROUP BY 1"""

ZONE_WAIT_BY_CONDITION_SQL = f"""{_W},
x AS (SELECT f.PULocationID, w.condition, epoch_us(f.pickup_datetime) - epoch_us(f.request_datetime) AS us FROM {_M})
SELECT PULocationID, condition, count(*) AS trips, CAST(sum(us) AS DOUBLE) / (count(*) * 1000000) AS avg_wait_s
FROM x WHERE us >= 0 GROUP BY ALL"""

FARE_PER_MILE_BY_CONDITION_SQL = f"""{_W}
SELECT w.condition, count(*) AS trips_used,
       CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) / CAST(sum({_dec('trip_miles')}) AS DOUBLE) AS fare_per_mile
FROM {_M} WHERE trip_miles > 0 AND base_passenger_fare IS NOT NULL GROUP BY 1"""

TIP_RATE_BY_CONDITION_SQL = f"""{_W}
SELECT w.condition, count(*) AS trips, count(*) FILTER (WHERE tips > 0) AS tipped_trips,
       count(*) FILTER (WHERE tips > 0) / count(*) AS tipped_share,
       CAST(sum({_dec('tips')}) AS DOUBLE) AS total_tips,
       CASE WHEN sum({_dec('base_passenger_fare')}) FILTER (WHERE base_passenger_fare > 0) <> 0 THEN
         CAST(sum({_dec('tips')}) AS DOUBLE) / CAST(sum({_dec('base_passenger_fare')}) FILTER (WHERE base_passenger_fare > 0) AS DOUBLE) END AS tip_to_fare
FROM {_M} GROUP BY 1"""

TRIP_LENGTH_HISTOGRAM_BY_CONDITION_SQL = f"""{_W}
SELECT w.condition, CAST(least(greatest(floor(trip_miles), 0), 30) AS INTEGER) AS miles_bin, count(*) AS trips
FROM {_M} GROUP BY ALL"""

_AIR = "air AS (SELECT DISTINCT TRY_CAST(location_id AS BIGINT) AS id FROM taxi_zones WHERE service_zone = 'Airports' AND TRY_CAST(location_id AS BIGINT) IS NOT NULL)"

AIRPORT_TRIPS_BY_CONDITION_SQL = f"""{_W}, {_AIR},
x AS (SELECT w.condition, f.airport_fee, (f.PULocationID IN (SELECT id FROM air) OR f.DOLocationID IN (SELECT id FROM air)) AS is_air FROM {_M})
SELECT condition, count(*) AS all_trips, count(*) FILTER (WHERE is_air) AS airport_trips,
       count(*) FILTER (WHERE is_air) / count(*) AS airport_share,
       coalesce(CAST(sum({_dec('airport_fee')}) FILTER (WHERE is_air) AS DOUBLE), 0) AS total_airport_fee
FROM x GROUP BY 1"""

_ZATTR = "za AS (SELECT TRY_CAST(location_id AS BIGINT) AS id, min(borough) AS borough, min(service_zone) AS service_zone FROM taxi_zones WHERE TRY_CAST(location_id AS BIGINT) IS NOT NULL GROUP BY 1)"

SERVICE_ZONE_DEMAND_BY_CONDITION_SQL = f"""{_W}, {_ZATTR}
SELECT w.condition, z.service_zone, count(*) AS trips
FROM {_M} LEFT JOIN za z ON f.PULocationID = z.id GROUP BY ALL"""

BOROUGH_FLOW_MATRIX_SQL = f"""WITH {FACT_CTE_SQL}, {_ZATTR}
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips
FROM fact f LEFT JOIN za p ON f.PULocationID = p.id LEFT JOIN za d ON f.DOLocationID = d.id GROUP BY ALL"""

TRIP_SPEED_BY_HOUR_SQL = f"""WITH {FACT_CTE_SQL}, {_ZATTR}
SELECT CAST(hour(f.request_datetime) AS INTEGER) AS hour, z.borough AS pickup_borough, count(*) AS trips,
       CAST(sum({_dec('f.trip_miles')}) AS DOUBLE) / (CAST(sum(f.trip_time) AS DOUBLE) / 3600.0) AS avg_mph
FROM fact f LEFT JOIN za z ON f.PULocationID = z.id
WHERE f.trip_time > 0 AND f.trip_miles > 0 GROUP BY ALL"""

ZONE_PAIR_FLOWS_SQL = f"""WITH {FACT_CTE_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips,
       CAST(sum({_dec('trip_miles')}) AS DOUBLE) / count(trip_miles) AS avg_miles,
       CAST(sum({_dec('base_passenger_fare')}) AS DOUBLE) / count(base_passenger_fare) AS avg_fare
FROM fact GROUP BY ALL"""

TRIPS_ROLLUP_BOROUGH_ZONE_SQL = f"""WITH {FACT_CTE_SQL},
m AS (SELECT z.borough, z.zone, TRY_CAST(z.location_id AS BIGINT) AS location_id
      FROM fact f JOIN taxi_zones z ON f.PULocationID = TRY_CAST(z.location_id AS BIGINT))
SELECT CASE grouping(borough, zone, location_id) WHEN 0 THEN 'zone' WHEN 3 THEN 'borough' ELSE 'all' END AS level,
       borough, zone, location_id, count(*) AS trips
FROM m GROUP BY GROUPING SETS ((borough, zone, location_id), (borough), ())"""

ZONE_RANK_BY_HOUR_SQL = f"""WITH {FACT_CTE_SQL},
c AS (SELECT CAST(hour(request_datetime) AS INTEGER) AS hour, PULocationID, count(*) AS trips FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY hour ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {FACT_CTE_SQL},
d AS (SELECT CAST(range + 1 AS INTEGER) AS dow FROM range(7))
SELECT d.dow, {", ".join(f"count(f.request_datetime) FILTER (WHERE hour(f.request_datetime) = {h}) AS h{h:02d}" for h in range(24))}
FROM d LEFT JOIN fact f ON dayofweek(f.request_datetime) + 1 = d.dow GROUP BY d.dow"""

TRIP_ANOMALY_REPORT_SQL = f"""WITH {FACT_CTE_SQL},
ids AS (SELECT DISTINCT TRY_CAST(location_id AS BIGINT) AS id FROM taxi_zones WHERE TRY_CAST(location_id AS BIGINT) IS NOT NULL),
t AS (SELECT count(*) AS n FROM fact),
k AS (
  SELECT 'zero_miles' AS kind, count(*) FILTER (WHERE trip_miles = 0) AS trips FROM fact UNION ALL
  SELECT 'negative_fare', count(*) FILTER (WHERE base_passenger_fare < 0) FROM fact UNION ALL
  SELECT 'pickup_before_request', count(*) FILTER (WHERE pickup_datetime < request_datetime) FROM fact UNION ALL
  SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) FROM fact UNION ALL
  SELECT 'missing_dropoff', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM fact UNION ALL
  SELECT 'over_8h', count(*) FILTER (WHERE trip_time > 28800) FROM fact UNION ALL
  SELECT 'unknown_pickup_zone', count(*) FILTER (WHERE PULocationID NOT IN (SELECT id FROM ids)) FROM fact)
SELECT kind, trips, trips / n AS share FROM k, t"""

