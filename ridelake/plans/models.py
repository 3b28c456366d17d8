"""Learned estimates: hourly demand and base fare, trained and scored with Spark ML.

Both train on requests before a cut-off date and score the later ones, so the
quality figures are held-out. Features are built with DataFrame expressions;
training and scoring are distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.relational import checked_broadcast
from ridelake.plans.insights import is_wet, weather_with_trips

CUTOFF = "2023-11-01"


def demand_features(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per weather hour: the trip count label and calendar/weather features."""
    rows = weather_with_trips(trips, weather)
    return rows.select(
        "weather_id",
        "date",
        "trips",
        F.substring("weather_id", 12, 2).cast("int").alias("hour"),
        F.dayofweek(F.to_date("date")).alias("dow"),
        F.coalesce(is_wet(F.col("condition")), F.lit(False)).cast("double").alias("wet"),
    )


def hourly_demand_model(trips: DataFrame, weather: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predict trips per weather hour for hours dated on or after ``cutoff``.

    Demand follows the mean of its weekday and hour in the training period, and
    wet hours depart from it in proportion: a linear regression on profile and
    profile x wet through the origin. Predictions are clipped at zero.
    """
    rows = demand_features(trips, weather)
    train = rows.where(F.col("date") < cutoff)
    test = rows.where(F.col("date") >= cutoff)
    profile = train.groupBy("dow", "hour").agg(F.avg(F.col("trips").cast("double")).alias("profile"))

    def prepare(df: DataFrame) -> DataFrame:
        return df.join(profile, ["dow", "hour"], "left").fillna(0.0, ["profile"]).withColumn(
            "profile_wet", F.col("profile") * F.col("wet")
        )

    assembler = VectorAssembler(inputCols=["profile", "profile_wet"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="trips", fitIntercept=False).fit(
        assembler.transform(prepare(train))
    )
    scored = model.transform(assembler.transform(prepare(test)))
    return scored.select(
        "weather_id", F.col("trips").cast("long"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted")
    )


def fare_features(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips with a positive base fare and their numeric features.

    The hourly weather table is broadcast after a size check, so trip rows are
    not shuffled by hour (a busy hour cannot gather in one task).
    """
    w = checked_broadcast(weather.select("weather_id", "condition"))
    rows = fact.where(F.col("base_passenger_fare") > 0).join(w, fact["weather"] == w["weather_id"], "left")
    return rows.select(
        "trip_id",
        "request_datetime",
        "base_passenger_fare",
        F.coalesce(F.col("trip_miles"), F.lit(0.0)).alias("trip_miles"),
        F.coalesce(F.col("trip_time"), F.lit(0)).cast("double").alias("trip_time"),
        F.hour("request_datetime").cast("double").alias("hour"),
        F.dayofweek("request_datetime").cast("double").alias("dow"),
        F.coalesce(is_wet(F.col("condition")), F.lit(False)).cast("double").alias("wet"),
    )


def fare_estimate_model(fact: DataFrame, weather: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predict base fare of trips requested on or after ``cutoff`` from distance, duration, hour, weekday and rain."""
    rows = fare_features(fact, weather)
    train = rows.where(F.col("request_datetime") < F.to_timestamp_ntz(F.lit(cutoff)))
    test = rows.where(F.col("request_datetime") >= F.to_timestamp_ntz(F.lit(cutoff)))
    assembler = VectorAssembler(inputCols=["trip_miles", "trip_time", "hour", "dow", "wet"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="base_passenger_fare").fit(assembler.transform(train))
    scored = model.transform(assembler.transform(test))
    return scored.select("trip_id", "base_passenger_fare", F.col("prediction").alias("predicted"))
