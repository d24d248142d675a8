"""Business metrics computed from typed events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.measures import (
    distinct_sketch,
    to_money,
    oversized_amount_or_zero,
)
from quayside.operators.scaling import with_pushdown_barrier

GROUP_COLUMNS = ["country", "event_type"]
_ADDITIVE_COLUMNS = ("n_events", "n_amounts", "exact_amount", "oversized_amount")


def daily_country_summary(df: DataFrame) -> DataFrame:
    """Aggregate events, signups, purchases, users, revenue and mean session duration.

    Returns one row per day and country.
    """
    is_signup = _is_event_type("signup")
    is_purchase = _is_event_type("purchase")
    return (
        _with_metadata_fields(df, "user_id", "session_duration", "amount")
        .groupBy("event_date", "country")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_signup).alias("n_signups"),
            F.count_if(is_purchase).alias("n_purchases"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(F.when(is_purchase, F.col("amount"))).alias("revenue"),
            F.avg(F.when(is_signup, F.col("session_duration"))).alias(
                "avg_session_duration"
            ),
        )
    )


def signup_conversion(df: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute the share of users who purchase within ``within_days``, by first signup date.

    Events are first deduplicated by user, day and event type, so window partition size is bounded
    by the date range even for the most active user.
    """
    daily_activity_df = (
        _with_metadata_fields(
            df.filter(_is_event_type("signup") | _is_event_type("purchase")), "user_id"
        )
        .select("user_id", "event_date", "event_type")
        .dropna()
        .distinct()
    )
    first_signup = F.min(F.when(_is_event_type("signup"), F.col("event_date")))
    in_conversion_window = F.datediff("event_date", "signup_date").between(
        0, within_days
    )
    return (
        daily_activity_df.withColumn(
            "signup_date", first_signup.over(Window.partitionBy("user_id"))
        )
        .filter("signup_date IS NOT NULL")
        .groupBy("user_id", "signup_date")
        .agg(
            F.bool_or(_is_event_type("purchase") & in_conversion_window).alias(
                "converted"
            )
        )
        .groupBy("signup_date")
        .agg(
            F.count("*").alias("n_users"), F.count_if("converted").alias("n_converted")
        )
        .withColumn("conversion_rate", F.col("n_converted") / F.col("n_users"))
    )


def top_spenders(df: DataFrame, per_country: int = 10) -> DataFrame:
    """Return the users with the highest purchase totals in each country.

    Spark also applies the rank limit before the shuffle, so large countries do not cause skew.
    """
    totals_df = (
        _with_metadata_fields(
            df.filter(_is_event_type("purchase")), "user_id", "amount"
        )
        .dropna(subset=["country", "user_id", "amount"])
        .groupBy("country", "user_id")
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum(to_money("amount")).alias("exact"),
            F.sum(oversized_amount_or_zero("amount")).alias("oversized"),
        )
    )
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("oversized"), F.desc("exact"), "user_id"
    )
    return totals_df.select(
        "country",
        F.row_number().over(rank_window).alias("spend_rank"),
        "user_id",
        "n_purchases",
        (F.col("exact") + F.col("oversized")).alias("total_amount"),
    ).filter(F.col("spend_rank") <= per_country)


def estimate_distinct_users(df: DataFrame) -> DataFrame:
    """Estimate distinct users per country and month, per country, per month and overall.

    HLL sketches are built once at the finest grain, then unioned for the coarser levels.
    """
    levels = F.lit(["country_month", "country", "month", "all"])
    return (
        _with_metadata_fields(df.filter("event_date IS NOT NULL"), "user_id")
        .filter("user_id IS NOT NULL")
        .groupBy("country", F.trunc("event_date", "month").alias("month"))
        .agg(F.count("*").alias("n_events"), distinct_sketch("user_id").alias("users"))
        .cube("country", "month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .select("level", "country", "month", "n_events", "approx_users")
    )


def compute_deltas(df: DataFrame, weight: Column) -> DataFrame:
    """Return each event's delta to its group totals, scaled by ``weight`` (-1 retracts it)."""
    return _with_metadata_fields(
        df.withColumn("weight", weight.cast("bigint")), "amount"
    ).select(
        *GROUP_COLUMNS,
        F.col("weight").alias("n_events"),
        F.when(F.isnull("amount"), 0).otherwise(F.col("weight")).alias("n_amounts"),
        (to_money("amount") * F.col("weight")).alias("exact_amount"),
        (oversized_amount_or_zero("amount") * F.col("weight")).alias(
            "oversized_amount"
        ),
    )


def aggregate_group_totals(*dfs: DataFrame) -> DataFrame:
    """Sum previous totals and :func:`compute_deltas` output, dropping groups with no events."""
    total_amount = F.col("exact_amount") + F.col("oversized_amount")
    return (
        reduce(
            DataFrame.unionByName,
            (df.select(*GROUP_COLUMNS, *_ADDITIVE_COLUMNS) for df in dfs),
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS))
        .filter("n_events > 0")
        .withColumn("total_amount", F.when(F.col("n_amounts") > 0, total_amount))
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _with_metadata_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Add flattened metadata fields behind a pushdown barrier so filters do not re-parse JSON."""
    struct_expr = f"struct({', '.join(events.select_list(field_names))})"
    return with_pushdown_barrier(df, "members", struct_expr).select("*", "members.*")
