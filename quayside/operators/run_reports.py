"""Reports on watcher runs: health, schema drift, retries, ingest latency and ledger audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import seconds_between
from quayside.functions.quoting import literal
from quayside.operators.discovery import filter_event_files, get_last_load_times
from quayside.operators.scaling import enable_skew_join


def summarize_daily_health(runs: DataFrame) -> DataFrame:
    """Summarize attempts, failures, files, rows loaded, run time and the top error per day.

    A run that was part of a batch contributes its share of the batch's duration.
    """
    runs = runs.withColumn("day", F.col("started_at").cast("date"))
    succeeded = F.col("status") == "success"
    failed = F.col("status") == "error"
    elapsed_seconds = seconds_between(F.col("started_at"), F.col("completed_at"))
    share_seconds = F.col("share_seconds").try_cast("decimal(20, 6)")
    totals = runs.groupBy("day").agg(
        F.count("*").alias("n_runs"),
        F.count_if(succeeded).alias("n_success"),
        F.count_if(failed).alias("n_errors"),
        F.count_distinct("file").alias("n_files"),
        F.coalesce(F.sum(F.when(succeeded, F.col("rows_staged"))), F.lit(0)).alias(
            "rows_staged"
        ),
        F.sum(F.coalesce(share_seconds, elapsed_seconds))
        .cast("double")
        .alias("run_seconds"),
    )
    top_errors = (
        runs.filter(failed & F.isnotnull("error"))
        .groupBy("day", "error")
        .count()
        .groupBy("day")
        .agg(F.min_by("error", F.struct(-F.col("count"), "error")).alias("top_error"))
    )
    return totals.join(top_errors, "day", "left")


def detect_logged_schema_drift(
    attempts: DataFrame, table_types: list[str]
) -> DataFrame:
    """Compare each attempt's inferred column types with the table's types, by position."""
    table_type = F.try_element_at(F.lit(table_types), "column.position")
    is_drifted = ~F.col("column.type").eqNullSafe(table_type)
    return attempts.withColumn("column", F.explode_outer("columns")).select(
        "upload_id",
        "status",
        "column.position",
        F.col("column.name").alias("column_name"),
        F.col("column.type").alias("column_type"),
        table_type.alias("table_type"),
        F.when(F.isnotnull("column"), is_drifted).alias("drifted"),
    )


def summarize_retries(runs: DataFrame) -> DataFrame:
    """Report the error count, recovery status and time to recover for each file that ever failed.

    Uses aggregates rather than a per-file window, since a file that keeps failing has a run in
    every poll and would skew its partition.
    """
    succeeded = F.col("status") == "success"
    failed = F.col("status") == "error"
    run_order = F.struct("started_at", "upload_id")
    first_errors = (
        runs.filter(failed).groupBy("file").agg(F.min(run_order).alias("first_error"))
    )

    first_error_at = F.min("started_at")
    recovered_at = F.min_by("completed_at", F.when(succeeded, run_order))
    seconds_to_recover = seconds_between(first_error_at, recovered_at)
    return (
        runs.join(enable_skew_join(first_errors), "file")
        .filter(run_order >= F.col("first_error"))
        .groupBy("file")
        .agg(
            F.count_if(failed).alias("n_errors"),
            first_error_at.alias("first_error_at"),
            F.max_by("error", F.when(failed, run_order)).alias("last_error"),
            recovered_at.alias("recovered_at"),
            seconds_to_recover.cast("double").alias("seconds_to_recover"),
            F.max_by(failed, run_order).alias("still_failing"),
        )
    )


def compute_ingest_latency(
    uploads: DataFrame, runs: DataFrame, now: datetime, poll_seconds: int
) -> DataFrame:
    """Compute each event file's latency from first upload to load, or to ``now`` if not loaded."""
    first_uploads = (
        filter_event_files(uploads)
        .groupBy("object_name")
        .agg(F.min("uploaded_at").alias("first_uploaded_at"))
    )
    first_loads = (
        runs.filter("status = 'success'")
        .withColumnRenamed("file", "object_name")
        .join(enable_skew_join(first_uploads), "object_name")
        .filter("started_at >= first_uploaded_at")
        .groupBy("object_name")
        .agg(F.min("completed_at").alias("loaded_at"))
    )
    end_time = F.coalesce("loaded_at", F.expr(literal(now)))
    latency = seconds_between(F.col("first_uploaded_at"), end_time)
    return first_uploads.join(first_loads, "object_name", "left").withColumns(
        {
            "wait_seconds": latency.cast("double"),
            "within_one_poll": F.isnotnull("loaded_at") & (latency <= poll_seconds),
        }
    )


def audit_rebuilt_ledger(
    rebuilt_ledger: DataFrame,
    previous_ledger: DataFrame,
    runs: DataFrame,
    uploads: DataFrame,
) -> DataFrame:
    """Report each entry's source (previous ledger, run log or both) and if it is in the bucket."""
    previous_entries = previous_ledger.select(
        "object_name", F.lit(True).alias("was_listed")
    )
    bucket_objects = uploads.select(
        "object_name", F.lit(True).alias("in_bucket")
    ).distinct()
    evidence = (
        F.when(F.isnull("last_success_at"), "ledger_only")
        .when(F.col("was_listed"), "both")
        .otherwise("log_only")
    )
    return (
        rebuilt_ledger.select("object_name")
        .join(previous_entries, "object_name", "left")
        .join(get_last_load_times(runs), "object_name", "left")
        .join(bucket_objects, "object_name", "left")
        .select(
            "object_name", evidence.alias("evidence"), "last_success_at", "in_bucket"
        )
        .fillna({"in_bucket": False})
    )
