"""Structured Streaming jobs over monthly trip releases as they land in a folder.

Releases arrive as Parquet files in a landing folder (any Hadoop URI). Each
job reads them with a file stream, keeps its progress in a checkpoint folder
and writes to an output folder, so a stopped job restarts where it left off.

Two kinds of jobs:

* Table feeds (:func:`start_fact_append`, :func:`start_dedup_trips`) use
  ``foreachBatch``. The table itself tells which trips have arrived: every
  micro-batch is anti-joined with the stored rows of the request months it
  touches. The trip feed numbers each batch from an offset recorded before
  writing, so a replayed batch skips the ids it already wrote. Either way,
  replaying a batch after a failure adds nothing twice.
* Running aggregates (:func:`start_trips_by_condition`,
  :func:`start_hourly_demand`, :func:`start_sliding_zone_demand`) drop repeated
  trips with the stateful ``dropDuplicates`` (exact: repeats anywhere in the
  stream count once, so no watermark bounds the state) and keep their
  aggregation state in the checkpoint; each trigger replaces the result
  table with the complete, current answer.
* :func:`start_weather_enriched_trips` appends each new distinct trip with
  its hour's weather to a Parquet sink (exactly once through the sink log).

The de-duplication state holds a digest of every distinct trip, so it lives in the
RocksDB state store, on disk instead of in the executors' memory, unless the session
names another one (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake import schemas as S
from ridelake.functions import expressions as X
from ridelake.operators.relational import checked_broadcast, reliable_checkpoint
from ridelake.plans import model as M
from ridelake.sources import lake as L


_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch stores what it changed, not the whole state again.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All stores of an executor share one bounded cache and write buffer.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_STATES_PER_CORE = 2


def release_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip records from the release files in ``landing``, oldest files first."""
    reader = spark.readStream.schema(S.RAW_TRIP_SCHEMA_DDL).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(spark: SparkSession, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings it starts with; the session gets its own back.
    before = spark.conf.getAll
    settings = {name: value for name, value in _STATE_STORE.items() if name not in before}
    # Every batch opens and stores each partition of the state, however little it changed: a few for each core will do.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings["spark.sql.shuffle.partitions"] = str(min(partitions, _STATES_PER_CORE * spark.sparkContext.defaultParallelism))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name in settings:
            spark.conf.set(name, before[name]) if name in before else spark.conf.unset(name)


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _not_stored(batch: DataFrame, rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Those of ``rows``, the distinct trips of ``batch``, with no equal trip among the stored months that the batch touches."""
    if stored is None:
        return rows
    requested = batch.select(*_request_month()).distinct()
    prior = stored.where(L.in_months([(r.year, r.month) for r in requested.collect()])).select(M.trip_digest().alias("_digest"))
    return rows.withColumn("_digest", M.trip_digest()).join(prior, "_digest", "left_anti").drop("_digest")


def _request_month() -> list[Column]:
    return [F.year("request_datetime").alias("year"), F.month("request_datetime").alias("month")]


# ---------------------------------------------------------------------------
# Table feeds
# ---------------------------------------------------------------------------


def _batch_start(spark: SparkSession, table: str, batch_id: int, stored: DataFrame | None, feed: str) -> int:
    """First id offset of a micro-batch, recorded before its rows are written.

    A replayed batch (after a failure between writing and committing) finds
    its marker and reuses the same offset, so it numbers its rows exactly as
    the first attempt did. Markers belong to one feed, as every feed counts its
    batches from zero, and live in a hidden folder that table readers skip.
    """
    marker = f"{table}/_stream_batches/{feed}/{batch_id}"
    seen = _read_or_none(spark, marker, fmt="json")
    if seen is not None:
        row = seen.first()
        if row is not None:
            return int(row["start"])
    start = 0 if stored is None else int(stored.agg(F.max("trip_id")).first()[0] or 0)
    spark.createDataFrame([(batch_id, start)], "batch long, start long").write.mode("overwrite").json(marker)
    return start


def append_fact_batch(batch: DataFrame, table: str, batch_id: int, feed: str = "feed") -> None:
    """Clean the new trips of one micro-batch as for the trip fact and append them.

    Trips that the table holds already, from this feed or another one, are left
    out. The others are numbered after the stored maximum id (unique, not
    necessarily dense across batches) and written into request year/month
    folders. If the batch is replayed, ids it already wrote are skipped, so no
    trip is stored twice.
    """
    spark = batch.sparkSession
    stored = _read_or_none(spark, table)
    start = _batch_start(spark, table, batch_id, stored, feed)
    earlier = M.as_delivered(stored.where(F.col("trip_id") <= F.lit(start))) if start else None
    delivered = reliable_checkpoint(_not_stored(batch, M.distinct_trips(batch), earlier))  # numbering reads it twice
    numbered = M.stored_trips(M.with_trip_keys(delivered, keep_raw_base=True), after=start)
    if stored is not None:
        written = stored.where(F.col("trip_id") > F.lit(start)).select("trip_id")
        numbered = numbered.join(written, "trip_id", "left_anti")
    numbered.write.mode("append").partitionBy(*S.TRIP_PARTITION_COLUMNS).parquet(table)


def start_fact_append(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Feed the partitioned trip table from the release stream.

    Trips are compared with the stored ones in the 20 source columns as
    delivered (before the base fill), so a trip resent by a later release or
    replayed after a restart is stored once.
    """
    feed = sha256(checkpoint.encode()).hexdigest()[:16]
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: append_fact_batch(df, table, batch_id, feed)
    )
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def append_dedup_batch(batch: DataFrame, table: str) -> None:
    """Append each trip not stored yet, with the earliest release delivering it in this batch."""
    spark = batch.sparkSession
    # The smallest text is found by sorting, which is quickest with the column first that tells most trips apart.
    keys = sorted(S.TRIP_SOURCE_COLUMNS, key=lambda c: c != "request_datetime")
    firsts = batch.groupBy(*keys).agg(F.min("release_month").alias("first_release")).select(
        *S.TRIP_SOURCE_COLUMNS, "first_release", *_request_month()
    )
    fresh = _not_stored(batch, firsts, _read_or_none(spark, table))
    fresh.write.mode("append").partitionBy(*S.TRIP_PARTITION_COLUMNS).parquet(table)


def start_dedup_trips(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each distinct trip once, with the release that first delivered it."""
    writer = stream.writeStream.foreachBatch(lambda df, _id: append_dedup_batch(df, table))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def distinct_trip_stream(stream: DataFrame, columns: Sequence[str] = S.TRIP_SOURCE_COLUMNS) -> DataFrame:
    """The given columns of each distinct trip (in all 20 source columns), with repeats anywhere in the stream removed (stateful)."""
    return stream.select(M.trip_digest().alias("_digest"), *columns).dropDuplicates(["_digest"]).drop("_digest")


def _replace_result(result: str):
    def write(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").parquet(result)

    return write


def start_trips_by_condition(
    stream: DataFrame, weather: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running trips per weather condition of the request hour (stream-static join to the weather table)."""
    trips = distinct_trip_stream(stream, ["request_datetime"]).select(X.hour_key(F.col("request_datetime")).alias("weather"))
    w = checked_broadcast(weather.select("weather_id", "condition"))
    counts = trips.join(w, trips["weather"] == w["weather_id"], "inner").groupBy("condition").agg(
        F.count(F.lit(1)).alias("trips")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_result(result))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def start_hourly_demand(stream: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct trips per one-hour tumbling window of request time; late rows still count."""
    trips = distinct_trip_stream(stream, ["request_datetime"])
    counts = trips.groupBy(F.window("request_datetime", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("trips"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_result(result))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def start_sliding_zone_demand(
    stream: DataFrame, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct pickups per zone in 30-minute windows sliding every 10 minutes.

    A window consists of three slots of 10 minutes. The state and the result table
    hold each slot once; :func:`read_sliding_zone_demand` adds them up to windows.
    """
    trips = distinct_trip_stream(stream, ["request_datetime", "PULocationID"])
    counts = trips.groupBy(F.window("request_datetime", "10 minutes").alias("w"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_result(result))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def start_late_release_rows(stream: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count per release of all delivered rows and of those requested before the release month.

    Every row counts, also repeats. The watermark tracks how far requests have
    come; as the counts are kept per release and not per time window, a row
    behind it still counts, however old its request is.
    """
    month = F.substring(X.hour_key(F.col("request_datetime")), 1, 7)
    counts = stream.withColumn("requested", F.col("request_datetime").cast("timestamp")).withWatermark("requested", "31 days").groupBy("release_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(month < F.col("release_month")).alias("late")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_result(result))
    return _run(stream.sparkSession, writer, checkpoint, available_now)


def start_weather_enriched_trips(
    stream: DataFrame, weather: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct trip with its request hour's condition and temperature (NULL when none)."""
    trips = distinct_trip_stream(stream).withColumn("weather", X.hour_key(F.col("request_datetime")))
    w = checked_broadcast(weather.select("weather_id", "condition", "temperature"))
    enriched = trips.join(w, trips["weather"] == w["weather_id"], "left").drop("weather_id")
    writer = enriched.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(stream.sparkSession, writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Reading results
# ---------------------------------------------------------------------------


def month_counts(spark: SparkSession, table: str) -> DataFrame:
    """Stored trips per request (year, month) of a table fed by a stream."""
    return spark.read.parquet(table).groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).cast("long").alias("trips"))


def read_dedup_trips(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*S.TRIP_SOURCE_COLUMNS, "first_release")


def read_trips_by_condition(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).select("condition", F.col("trips").cast("long"))


def read_late_release_rows(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).select("release_month", "rows", "late")


def read_hourly_demand(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        F.col("trips").cast("long"),
    )


def read_sliding_zone_demand(spark: SparkSession, result: str) -> DataFrame:
    slot = F.col("w.start").cast("timestamp_ntz")
    starts = F.array(*[slot - F.expr(f"INTERVAL {minutes} MINUTES") for minutes in (0, 10, 20)])
    windows = spark.read.parquet(result).select(F.explode(starts).alias("window_start"), "PULocationID", "trips")
    return windows.groupBy("window_start", "PULocationID").agg(F.sum("trips").alias("trips")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 30 MINUTES")).alias("window_end"), "PULocationID", "trips"
    )


def read_weather_enriched_trips(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*S.TRIP_SOURCE_COLUMNS, "weather", "condition", "temperature")
