"""Queries that create views and read from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.plans import default_views, view_tool
from quayside.queries.common import (
    EXPORTED_AT,
    format_result,
    open_warehouse,
    parent_events,
)
from quayside.sources.dataset import read_table, table_path
from quayside.storage.warehouse import Warehouse

EXPORT_DAY = EXPORTED_AT.date()

DEVICE_AND_BASKET_MEMBERS = (
    events.MetadataField("channel", "channel", "VARCHAR"),
    events.MetadataField("device_os", "device.os", "VARCHAR"),
    events.MetadataField("app_build", "device.app.build", "INTEGER"),
    events.MetadataField("first_sku", "basket[0].sku", "VARCHAR"),
    events.MetadataField("previous_page", "referrer.from.page", "VARCHAR"),
    events.MetadataField("seconds", "session_duration", "FLOAT"),
    events.MetadataField("user_id", "user_id", "INTEGER"),
)

LARGE_PURCHASES_BY_CHANNEL = """
    SELECT p.country,
           p.event_metadata:channel::VARCHAR AS channel,
           COUNT(*) AS n_purchases,
           COUNT(s.user_id) AS n_by_signed_up_users,
           MAX(p.event_metadata:amount::FLOAT) AS largest_amount
    FROM STAGING_DB.PUBLIC.PARENT_EVENTS p
    LEFT JOIN (SELECT /*+ REBALANCE */ DISTINCT user_id FROM RECENT_SIGNUPS) s
      ON p.event_metadata:user_id::INT = s.user_id
    WHERE p.event_type = 'purchase' AND p.event_metadata:amount > 100
    GROUP BY 1, 2
"""


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table with user ID, session duration and amount as typed columns.

    JSON numbers and strings containing only a decimal number are cast. Any other value becomes
    null instead of raising an error. User ID and duration are rounded half away from zero.
    """
    return format_result(events.flatten(parent_events(spark, data_dir)))


def flatten_chosen_members(
    spark: SparkSession,
    data_dir: str,
    members: Sequence[events.MetadataField] = DEVICE_AND_BASKET_MEMBERS,
) -> DataFrame:
    """Create a view of all events with the given JSON fields, at any depth, as typed columns.

    Missing paths and values that cannot be cast yield null.
    """
    views = open_warehouse(spark, data_dir).views
    columns = events.get_flat_columns(members)
    return format_result(
        views.create("CHOSEN_MEMBERS", "true", columns=columns, members=members)
    )


def view_germany_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the default view of German events.

    The country must be exactly 'DE'. Rows with malformed metadata are kept, with null fields.
    """
    return _create_default_view(spark, data_dir, default_views.GERMANY_EVENTS)


def view_recent_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the default view of signups, which has no date filter.

    The event type must be exactly 'signup'. User ID and session duration are flattened.
    """
    return _create_default_view(spark, data_dir, default_views.RECENT_SIGNUPS)


def view_recent_signups_7d(
    spark: SparkSession, data_dir: str, today: date | None = EXPORT_DAY
) -> DataFrame:
    """Create the rolling seven-day view of signups. ``today=None`` uses the current date."""
    warehouse = open_warehouse(spark, data_dir)
    default_views.deploy_rolling_signups(warehouse.views, today)
    return format_result(warehouse.read(default_views.ROLLING_SIGNUPS))


def view_date_range_unflattened(
    spark: SparkSession,
    data_dir: str,
    filter_text: str = "event_date BETWEEN '2025-01-01' AND '2025-01-31'",
) -> DataFrame:
    """Create a custom view of a date range that keeps the source table's columns."""
    views = open_warehouse(spark, data_dir).views
    return format_result(views.create("JAN_EVENTS", filter_text, columns=None))


def view_high_value(
    spark: SparkSession, data_dir: str, filter_text: str = "event_metadata:amount > 100"
) -> DataFrame:
    """Create a custom view that filters on a JSON field without an explicit cast.

    Comparing the field with a number casts it implicitly, so the string "100.01" also matches.
    """
    return format_result(
        open_warehouse(spark, data_dir).views.create("HIGH_VALUE", filter_text)
    )


def view_over_other_table(
    spark: SparkSession,
    data_dir: str,
    source: str = "events",
    filter_text: str = "event_type='purchase' AND props:k > 50",
) -> DataFrame:
    """Create a custom view of another table, filtering on a JSON string column."""
    warehouse = Warehouse.temporary(spark)
    column_types = dict(read_table(spark, data_dir, source).dtypes)
    warehouse.table(source).adopt(table_path(data_dir, source), column_types)
    return warehouse.views.create(
        f"FILTERED_{source}", filter_text, source=source, columns=None
    )


def view_set_counts(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str] = default_views.COMMON_FILTERS,
) -> DataFrame:
    """Create a set of custom views and count the rows and users in each.

    ``filters`` maps view names to filter expressions. Returns one row per view, even if empty.
    """
    return view_tool.create_views(open_warehouse(spark, data_dir), filters)


def view_tool_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the users' view requests and return the outcome of each.

    Requests with an invalid name, source or filter, a circular dependency or injected SQL are
    rejected without side effects. ``row_count`` is a new view's row count at creation time.
    """
    requests_df = read_table(spark, data_dir, "view_requests")
    return view_tool.apply_requests(open_warehouse(spark, data_dir), requests_df)


def view_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that exist after applying the view requests, numbered newest first."""
    return _open_warehouse_after_requests(spark, data_dir).views.listing()


def view_stack_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each view for dropped dependencies after applying the view requests.

    ``depth`` is the number of views in the dependency chain to the event table, or null if one
    of them is missing. ``row_count`` is -1 if the view can no longer be read.
    """
    return view_tool.check_view_dependencies(
        _open_warehouse_after_requests(spark, data_dir)
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = LARGE_PURCHASES_BY_CHANNEL
) -> DataFrame:
    """Run an ad hoc SQL query against the event table and its default views.

    JSON paths and casts use the ``column:path::TYPE`` shorthand. The default query counts large
    purchases by country and channel.
    """
    warehouse = open_warehouse(spark, data_dir)
    default_views.deploy_default_views(warehouse.views)
    return events.variants_to_json(warehouse.sql(query))


def _create_default_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    filter_text, columns = default_views.DEFAULT_VIEWS[name]
    views = open_warehouse(spark, data_dir).views
    return format_result(views.create(name, filter_text, columns=columns))


def _open_warehouse_after_requests(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir)
    requests_df = read_table(spark, data_dir, "view_requests")
    view_tool.apply_requests(warehouse, requests_df, preview_rows=0)
    return warehouse
