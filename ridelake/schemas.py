"""Source contracts, table grains and lake layout."""

from __future__ import annotations

# The 20 trip source columns kept by the trip fact, in their stored order.
TRIP_SOURCE_COLUMNS = [
    "hvfhs_license_num",
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
    "shared_request_flag",
    "shared_match_flag",
]

# Declared type of each trip source column, in Spark's simple type names.
TRIP_SOURCE_TYPES = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
}

FACT_COLUMNS = TRIP_SOURCE_COLUMNS + ["weather", "trip_id", "year", "month"]
# As stored, a trip also tells whether it came without ``originating_base_num``.
STORED_TRIP_COLUMNS = FACT_COLUMNS + ["base_missing"]

# Required columns of each raw source and the column whose NULLs are fatal.
WEATHER_REQUIRED = ["date", "time", "temperature", "humidity", "wind_speed", "condition"]
WEATHER_SOURCE_COLUMNS = [
    "date", "time", "temperature", "dew_point", "humidity", "wind",
    "wind_speed", "wind_gust", "pressure", "precip", "condition",
]
LOCATION_REQUIRED = ["location_id", "borough", "zone", "service_zone"]
LICENCE_REQUIRED = ["hv_license_number", "license_number", "base_name", "affiliation"]

# Logical source name -> (raw table name, required columns, key column).
SOURCES = {
    "trip": ("fhv_trips", TRIP_SOURCE_COLUMNS, "hvfhs_license_num"),
    "weather": ("weather_obs", WEATHER_REQUIRED, "date"),
    "location": ("taxi_zones", LOCATION_REQUIRED, "location_id"),
    "hvl": ("hv_bases", LICENCE_REQUIRED, "hv_license_number"),
}

WEATHER_COLUMNS = ["weather_id", "date", "time", "temperature", "humidity", "wind_speed", "condition"]
DATETIME_COLUMNS = ["datetime_id", "year", "month", "dom", "dow", "hour", "minute", "is_weekend"]
LICENCE_COLUMNS = ["hv_license_number", "base_num", "base_name", "affiliation"]

# Seven money terms of passenger revenue; the operator view adds driver pay.
REVENUE_TERMS = [
    "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips",
]
REVENUE_WITH_PAY_TERMS = REVENUE_TERMS + ["driver_pay"]

# Lake layout: table name -> folder under the lake root.
LAKE_TABLES = {
    "location": "location",
    "hvl": "hvl",
    "weather": "weather",
    "datetime": "datetime",
    "trip": "trip",
}
TRIP_PARTITION_COLUMNS = ["year", "month"]
# Beside them: which release delivered which trip.
DELIVERIES = "trip_deliveries"
# Sketches of each month's trips.
SUMMARIES = "trip_summaries"
# Months whose files are arranged by zone and time.
LAYOUT = "trip_layout"
# A staged table may name the file of each row in this column; the stored table then has those files.
FILE_NUMBER = "_file_number"
# Tables stored in one folder per value of these columns.
PARTITION_COLUMNS = {"trip": TRIP_PARTITION_COLUMNS, "datetime": ["year", "month"], DELIVERIES: ["release"], SUMMARIES: TRIP_PARTITION_COLUMNS}

# Full schema of raw trip records as delivered in monthly release files; a file
# stream needs it declared up front.
RAW_TRIP_SCHEMA_DDL = ", ".join(
    [
        "hvfhs_license_num string",
        "dispatching_base_num string",
        "originating_base_num string",
        "request_datetime timestamp_ntz",
        "on_scene_datetime timestamp_ntz",
        "pickup_datetime timestamp_ntz",
        "dropoff_datetime timestamp_ntz",
        "PULocationID bigint",
        "DOLocationID bigint",
        "trip_miles double",
        "trip_time bigint",
        "base_passenger_fare double",
        "tolls double",
        "bcf double",
        "sales_tax double",
        "congestion_surcharge double",
        "airport_fee double",
        "tips double",
        "driver_pay double",
        "shared_request_flag string",
        "shared_match_flag string",
        "access_a_ride_flag string",
        "wav_request_flag string",
        "wav_match_flag string",
        "release_month string",
    ]
)
