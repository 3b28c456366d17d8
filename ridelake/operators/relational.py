"""Relational building blocks: keyed de-duplication, dense ids, shares, top-k.

Each takes and returns DataFrames. The ones that need a global order (dense ids)
are written so that only per-partition counts, never fact rows, pass through a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bounds under which a dimension is broadcast to every task: rows, and estimated bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Estimated bytes per value of each column type (strings and others: an average width).
_TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "int": 4, "date": 4, "float": 4,
               "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8}
_OTHER_BYTES = 32

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Read from ``spark.checkpoint.dir`` (or the SparkContext). Jobs that cut
    lineage need it; it must be a shared file system path on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder before running jobs that cut lineage"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing
    (possibly non-deterministic) upstream stages. The shuffles behind it are of no
    more use, so their files go at once and do not pile up over the steps of a job.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a DataFrame keeps the setting it was made with
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row of a DataFrame, from its column types."""
    return sum(_TYPE_BYTES.get(f.dataType.simpleString(), _OTHER_BYTES) for f in df.schema.fields) + 8


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Counts the side (a cheap job over a dimension, stopped after the bound)
    and returns it with a broadcast hint when it has at most ``max_rows`` rows
    and their estimated size is at most ``max_bytes``; otherwise returns it
    unchanged so that the planner picks a shuffle join.
    """
    bound = min(max_rows, max_bytes // row_width(df))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (ascending, NULLs first).

    Planned as a partial and final aggregate of ``min(struct(order..., payload...))``,
    so repeated keys are combined before the shuffle and a hot key cannot
    overload one task.
    """
    fields = list(order) + [c for c in payload if c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_first"))
    return picked.select(*keys, *[F.col("_first." + c).alias(c) for c in payload])


def share_of_total(df: DataFrame, part: str, out: str) -> DataFrame:
    """Add part x 100 / sum(part), rounded half up to two places, to a grouped table.

    The window spans the whole (already aggregated, hence small) table.
    """
    from ridelake.functions.expressions import rounded_percent

    total = F.sum(F.col(part)).over(Window.partitionBy())
    return df.withColumn(out, rounded_percent(F.col(part), total))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in the given order (ascending, NULLs first).

    The rows are range-partitioned on the full order and sorted within each
    partition, so one hot value of the leading column is spread over several
    tasks. The sorted rows are checkpointed together with their partition
    index and position, which fixes the numbering even if a task is retried.
    Only one (partition, count) row per partition goes through a single task
    to form running offsets, and that small table is broadcast back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    tagged = reliable_checkpoint(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_pos", "_first", "_offset")
