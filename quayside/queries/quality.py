"""Data quality checks on the event table and its upstream data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.files import Location
from quayside.operators import discovery, json_paths, quality
from quayside.plans import validation
from quayside.plans.default_views import DEFAULT_VIEWS, deploy_default_views
from quayside.queries.common import format_result, open_warehouse, parent_events
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sources.dataset import read_table, read_to_parse


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks. The text report is logged and written to the warehouse.

    Returns five rows: the row counts of the table and its two default views, the number of rows
    with JSON, and the number of sample rows. A check passes if its value is greater than 0.
    """
    warehouse = open_warehouse(spark, data_dir)
    deploy_default_views(warehouse.views)
    report = validation.validate(warehouse)
    Location(spark, f"{warehouse.root}/validation.txt").create_text(str(report))
    return report.to_frame(spark)


def validate_row_counts(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (events.PARENT_TABLE, *DEFAULT_VIEWS, "MISSING_TABLE"),
    minimum: int = 1,
) -> DataFrame:
    """Check tables and views against a minimum row count. Unreadable ones report -1 rows."""
    warehouse = open_warehouse(spark, data_dir)
    deploy_default_views(warehouse.views)
    schema = "table_name string, row_count bigint, ok boolean, error string"
    return create_local_df(
        spark, validation.count_rows(warehouse, names, minimum), schema
    )


def validate_sample_rows(
    spark: SparkSession, data_dir: str, table: str = events.PARENT_TABLE, size: int = 5
) -> DataFrame:
    """Return sample rows from a table for manual inspection."""
    return format_result(
        validation.sample_rows(open_warehouse(spark, data_dir), table, size)
    )


def validate_variant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the metadata column holds JSON from which the user id can be extracted."""
    return quality.check_variant_health(
        parent_events(spark, data_dir), events.PARENT_TABLE
    )


def validate_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null ids in the event table, whose primary key is not enforced.

    ``problem`` is 'null_id', 'exact_repeat' if all rows for an id are identical, or else 'conflict'.
    """
    return quality.find_key_violations(
        read_table(spark, data_dir, "parent_events"), Scratch(spark)
    )


def metadata_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metadata values that the views cannot cast, by field and JSON type.

    The views silently return null for these values, so this report surfaces them. Each row
    includes an example id.
    """
    return quality.count_cast_failures(parent_events(spark, data_dir))


def metadata_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path in the metadata, with its types and dates, to decide what to flatten.

    Returns one row per path and JSON type, at any depth: ``$`` is the root, ``.name`` an object
    field and ``[]`` any array element.
    """
    return json_paths.profile_json_paths(
        read_to_parse(spark, data_dir, "parent_events"), Scratch(spark)
    )


def load_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures and late-arriving or future-dated events per staged load.

    An event is late if it is dated more than seven days before it was staged. Loads that would
    fail are scored too.
    """
    return quality.build_load_scorecard(
        read_to_parse(spark, data_dir, "staging_events")
    )


def reconcile_files_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files in the ledger against the event table.

    Returns one row per processed file still in the bucket, with counts of its ids that are missing
    from the table, have matching values, or have different values (e.g. after a later update).
    """
    latest_uploads = discovery.get_latest_uploads(
        read_table(spark, data_dir, "bucket_uploads")
    )
    files = discovery.filter_in_ledger(
        latest_uploads, read_table(spark, data_dir, "processed_files")
    )
    lines = read_to_parse(spark, data_dir, "event_lines")
    return quality.reconcile_files(
        Scratch(spark).store(files), lines, parent_events(spark, data_dir)
    )
