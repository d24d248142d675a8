"""Cost and audit reports over a history of tagged statements."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import literal
from quayside.operators.scaling import (
    sort_with_index,
    add_running_totals,
    enable_skew_join,
)
from quayside.scratch import Scratch

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The rank error of a quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def recent_statements(history: DataFrame, tag: str, limit: int = 10) -> DataFrame:
    """Return the latest statements with the given tag and their durations in seconds."""
    seconds = (F.col("total_elapsed_time") / 1000).alias("seconds")
    return (
        _filter_by_tag(history, tag)
        .orderBy(F.desc("start_time"), F.desc("query_id"))
        .limit(limit)
        .select("query_id", "query_text", "start_time", seconds)
    )


def recent_cost(
    history: DataFrame, tag: str, now: datetime, days: int = 7
) -> DataFrame:
    """Return the tag's statement count and total minutes over the last ``days`` days.

    The result is empty if no statements match.
    """
    minutes = F.sum("total_elapsed_time").cast("decimal(20, 0)") / 60_000
    return (
        _filter_by_tag(history, tag)
        .filter(f"start_time > {literal(now - timedelta(days=days))}")
        .groupBy("query_tag")
        .agg(
            F.count("*").alias("query_count"),
            F.round(minutes, 2).cast("double").alias("total_minutes"),
        )
    )


def history_totals(history: DataFrame, imported: DataFrame, tag: str) -> DataFrame:
    """Return a single row with the tag's statement count and elapsed time, split by source.

    ``given_*`` columns cover imported statements and ``own_*`` columns cover locally recorded
    ones. ``repeated_ids`` counts duplicated query ids across all tags.
    """
    is_tagged = F.col("query_tag") == tag
    by_id = history.groupBy("query_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_tagged).alias("count"),
        F.sum(F.when(is_tagged, F.col("total_elapsed_time"))).alias("ms"),
    )
    flagged = by_id.join(
        imported.select("query_id", F.lit(True).alias("given")), "query_id", "left"
    )
    totals = [
        F.coalesce(F.sum(F.when(condition, F.col(metric))), F.lit(0)).alias(
            f"{source}_{metric}"
        )
        for source, condition in {
            "given": F.isnotnull("given"),
            "own": F.isnull("given"),
        }.items()
        for metric in ("count", "ms")
    ]
    return flagged.agg(*totals, F.count_if(F.col("n_rows") > 1).alias("repeated_ids"))


def cost_by_statement(history: DataFrame) -> DataFrame:
    """Aggregate elapsed time by day, tag and leading keyword, with its share of the daily total."""
    history = history.withColumn("day", F.col("start_time").cast("date"))
    first_word = F.upper(F.regexp_extract("query_text", r"^\s*([A-Za-z]+)", 1))
    statement = (
        F.when(first_word != "", first_word).otherwise("OTHER").alias("statement")
    )
    costs = history.groupBy("day", "query_tag", statement).agg(
        F.count("*").alias("query_count"),
        F.sum("total_elapsed_time").alias("total_ms"),
        F.max("total_elapsed_time").alias("max_ms"),
    )
    daily_totals = history.groupBy("day").agg(
        F.sum("total_elapsed_time").alias("day_ms")
    )
    day_share = F.try_divide("total_ms", "day_ms").alias("day_share")
    return costs.join(enable_skew_join(daily_totals), "day").select(
        *costs.columns, day_share
    )


def hourly_cost(history: DataFrame) -> DataFrame:
    """Aggregate statement count and elapsed time by tag and start hour. Supports streaming."""
    # Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
    midnight = F.col("start_time").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("start_time"), midnight).alias(
        "hour_start"
    )
    return history.groupBy(hour_start, "query_tag").agg(
        F.count("*").alias("query_count"), F.sum("total_elapsed_time").alias("total_ms")
    )


def estimate_duration_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of elapsed time per tag with mergeable sketches."""
    probabilities = list(QUANTILES.values())
    estimates = F.percentile_approx(
        "total_elapsed_time", probabilities, QUANTILE_ACCURACY
    )
    return (
        history.filter("total_elapsed_time IS NOT NULL")
        .groupBy("query_tag")
        .agg(
            F.count("*").alias("query_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def cost_per_run(
    runs: DataFrame, history: DataFrame, tag: str, scratch: Scratch
) -> DataFrame:
    """Return the count and elapsed time of the tagged statements that started during each run.

    Run boundaries are inclusive. Overlapping runs would make a range join quadratic, so statements
    and run boundaries are sorted into one timeline instead. A run's cost is the running total at
    its end (``side`` 1) minus the running total at its start (``side`` -1).
    """
    statements = (
        _filter_by_tag(history, tag)
        .groupBy(F.col("start_time").alias("time"))
        .agg(F.count("*").alias("n"), F.sum("total_elapsed_time").alias("ms"))
        .withColumn("side", F.lit(0))
    )
    run_boundaries = runs.selectExpr(
        "upload_id",
        "file",
        "status",
        "started_at <= completed_at AS has_span",
        "stack(2, started_at, -1, completed_at, 1) AS (time, side)",
    )
    points = run_boundaries.unionByName(statements, allowMissingColumns=True)
    timeline = sort_with_index(points, ["time", "side", "upload_id"], scratch)

    sign = F.when(F.col("has_span"), F.col("side")).otherwise(0)
    totals = {"n_so_far": F.col("n"), "ms_so_far": F.col("ms")}
    return (
        add_running_totals(timeline.rows, timeline.n_ranges, totals)
        .filter("side <> 0")
        .groupBy("upload_id", "file", "status")
        .agg(
            F.sum(sign * F.col("n_so_far")).alias("query_count"),
            F.sum(sign * F.col("ms_so_far")).alias("total_ms"),
        )
    )


def _filter_by_tag(history: DataFrame, tag: str) -> DataFrame:
    return history.filter(F.col("query_tag") == tag)
