"""Queries that compute business metrics from the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import analytics
from quayside.queries.common import parent_events
from quayside.storage.warehouse import Warehouse

SUMMARY_TABLE = "DAILY_COUNTRY_SUMMARY"


def daily_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signups, purchases, revenue and session length by day and country.

    Overwrites the summary table. Null dates and countries form their own groups, so
    ``n_events`` sums to the event table's row count.
    """
    table = Warehouse.temporary(spark).table(SUMMARY_TABLE)
    table.overwrite(analytics.daily_country_summary(parent_events(spark, data_dir)))
    return table.read()


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of users who purchased within a week, by signup date.

    Each user is counted once, on the date of their first signup, and is joined to purchases on
    the user id in the metadata.
    """
    return analytics.signup_conversion(parent_events(spark, data_dir))


def top_spenders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest purchase total in each country.

    Amounts are rounded to cents and summed exactly. Ties go to the lower user id.
    """
    return analytics.top_spenders(parent_events(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country, both monthly and overall.

    ``level`` gives each row's aggregation level. A user is counted once per group, and the
    estimate is accurate to within a few percent.
    """
    return analytics.estimate_distinct_users(parent_events(spark, data_dir))
