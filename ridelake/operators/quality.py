"""Data quality checks: required columns, row presence and NULL counts.

Checks return report DataFrames; :func:`enforce` raises on a failed report.
All counts for one table come from a single aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataQualityError(ValueError):
    """Raised when a source fails an error-level check; ``report`` holds all rows of the report behind it, if there is one."""

    report: DataFrame | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("level", T.StringType()),
    ]
)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from the schema (case-sensitive); no data is read."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise on the first required column that is missing; extra columns pass."""
    for c in missing_columns(df, required):
        raise DataQualityError(f"Source {table_name} does not contain column {c}")


def quality_report(
    df: DataFrame, required: Sequence[str], table_name: str, key_column: str, strict: bool = False
) -> DataFrame:
    """One report row per check of a source table.

    Rows: a 'row_count' row; per required column a 'column_present' row and,
    when present, a 'null_count' row. Levels: 'error' for a missing column,
    zero rows, or NULLs in the key column (every column when ``strict``);
    'warning' for NULLs elsewhere; otherwise 'ok'. One aggregate computes all
    counts, so the table is scanned once.
    """
    present = [c for c in required if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(present)
    ]
    counts = df.agg(*aggs)
    rows_col = F.col("_rows")
    entries = [
        F.struct(
            F.lit("row_count").alias("check"),
            F.lit(None).cast("string").alias("column_name"),
            rows_col.cast("long").alias("value"),
            F.when(rows_col == 0, "error").otherwise("ok").alias("level"),
        )
    ]
    for c in required:
        if c in present:
            entries.append(
                F.struct(
                    F.lit("column_present").alias("check"),
                    F.lit(c).alias("column_name"),
                    F.lit(1).cast("long").alias("value"),
                    F.lit("ok").alias("level"),
                )
            )
            nulls = F.col(f"_null_{present.index(c)}").cast("long")
            bad = "error" if (strict or c == key_column) else "warning"
            entries.append(
                F.struct(
                    F.lit("null_count").alias("check"),
                    F.lit(c).alias("column_name"),
                    nulls.alias("value"),
                    F.when(nulls > 0, bad).otherwise("ok").alias("level"),
                )
            )
        else:
            entries.append(
                F.struct(
                    F.lit("column_present").alias("check"),
                    F.lit(c).alias("column_name"),
                    F.lit(0).cast("long").alias("value"),
                    F.lit("error").alias("level"),
                )
            )
    return counts.select(F.inline(F.array(*entries))).select(
        F.lit(table_name).alias("table_name"), "check", "column_name", "value", "level"
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`DataQualityError` if any report row has level 'error'.

    Returns the report as a table of its (few) rows, so that reading it does
    not scan the source again. The error carries the same table.
    """
    report = report.sparkSession.createDataFrame(report.collect(), REPORT_SCHEMA)
    errors = report.where(F.col("level") == "error").collect()
    if errors:
        detail = "; ".join(f"{r.table_name}.{r.column_name or '*'} {r.check}={r.value}" for r in errors)
        error = DataQualityError(f"Data quality check failed: {detail}")
        error.report = report
        raise error
    return report


def validate_source(df: DataFrame, required: Sequence[str], table_name: str, key_column: str) -> None:
    """Fail fast: missing column, empty table, or NULL key raise before any write."""
    check_required_columns(df, required, table_name)
    enforce(quality_report(df, required, table_name, key_column))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count for every column of a table, plus the table's row count.

    One aggregate over the table, then an unpivot into one row per column;
    an empty table gives 0 NULLs, not NULL.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count")) for i, c in enumerate(cols)]
    )
    return wide.select(F.col("_rows").cast("long").alias("rows"), F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count", "rows"
    )


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
