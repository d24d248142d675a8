"""Detect bursts of repeated load failures for the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.measures import seconds_between

GAP_SECONDS = 300
MIN_ERRORS = 3


def find_failure_bursts(
    failures: DataFrame, gap_seconds: int = GAP_SECONDS, min_errors: int = MIN_ERRORS
) -> DataFrame:
    """Sessionize each file's failures by ``started_at``, keeping bursts of at least ``min_errors``.

    Failures in the same ``gap_seconds`` time bucket always belong to the same burst, so each
    bucket is pre-aggregated to one row. The size of a file's window partition is then bounded by
    the time span rather than by the number of failures.
    """
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ'1970-01-01'"), F.col("started_at")
    )
    time_bucket = F.floor(F.floor(epoch_seconds) / gap_seconds).alias("slot")
    buckets = failures.groupBy("file", time_bucket).agg(
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
        F.count("*").alias("n_errors"),
    )
    file_window = Window.partitionBy("file").orderBy("slot")
    gap = seconds_between(F.lag("last_at").over(file_window), F.col("first_at"))
    return (
        buckets.withColumn(
            "opens_at", F.when(gap < gap_seconds, None).otherwise(F.col("first_at"))
        )
        .withColumn("burst_start", F.max("opens_at").over(file_window))
        .groupBy("file", "burst_start")
        .agg(F.max("last_at").alias("burst_end"), F.sum("n_errors").alias("n_errors"))
        .filter(F.col("n_errors") >= min_errors)
    )
