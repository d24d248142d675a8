"""Queries that merge the staged loads into the event table, or report on that merge."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.quoting import literal
from quayside.operators import (
    conflicts,
    history,
    merge,
    merge_reports,
    quality,
    staging,
)
from quayside.plans import upsert, validation
from quayside.plans.default_views import deploy_default_views
from quayside.plans.maintenance import maintain_table
from quayside.plans.stage import STAGING_TABLE
from quayside.queries.common import (
    format_result,
    read_flat_events,
    open_warehouse,
    parent_events,
)
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sources.dataset import read_table, read_to_parse, table_path
from quayside.storage.history import LOAD_TAG
from quayside.storage.layout import REWRITE_RARELY
from quayside.storage.warehouse import Warehouse

HISTORY_TABLE = "EVENT_HISTORY"


def staging_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged rows to their target types: strictly for the id, leniently for dates and JSON.

    A load with an invalid id produces no rows and is recorded in a table of failed loads. An
    invalid date or malformed JSON just becomes null.
    """
    staged_df = read_to_parse(spark, data_dir, "staging_events").drop("staged_at")
    typed_df = staging.typed_rows(
        upsert.filter_valid_loads(Warehouse.temporary(spark), staged_df)
    )
    return format_result(
        typed_df.withColumn("has_metadata", F.isnotnull(events.METADATA_COLUMN))
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staging table by id, drop it, and return the flattened event table.

    The source is deduplicated by id, keeping the row with the highest load id and line number.
    That row overwrites the non-key columns of every matching row, or is inserted if none match.
    Rows with a null id are always inserted.
    """
    warehouse = _open_warehouse_with_staging(spark, data_dir)
    upsert.merge_staging_table(warehouse)
    return read_flat_events(warehouse)


def merge_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every column except name and country, which matched rows keep unchanged.

    Both columns are null in inserted rows. Returns the full event table, flattened.
    """
    warehouse = open_warehouse(spark, data_dir)
    columns = ("id", "event_type", "event_date", "event_metadata")
    upsert.merge_loads(
        warehouse, _read_staging_events(spark, data_dir), columns=columns
    )
    return read_flat_events(warehouse)


def merge_on_other_key(
    spark: SparkSession, data_dir: str, key: str = "name"
) -> DataFrame:
    """Upsert on a merge key other than the id.

    Matched rows keep their id. An unmatched row of the deduplicated source is inserted with its
    id, even if that id is already in the table. Returns the full event table, flattened.
    """
    warehouse = open_warehouse(spark, data_dir)
    upsert.merge_loads(warehouse, _read_staging_events(spark, data_dir), key=key)
    return read_flat_events(warehouse)


def merge_strict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the loads that pass the strict check, so no row gets an ambiguous update.

    Each load is checked against the pre-merge table, and rejected loads are recorded in a
    separate table. Returns the full event table, flattened.
    """
    warehouse = open_warehouse(spark, data_dir)
    upsert.merge_loads(warehouse, _read_staging_events(spark, data_dir), strict=True)
    return read_flat_events(warehouse)


def merge_without_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert using merge-on-read, as for a very large table: only changed rows are written.

    Existing data files are not rewritten. The result is the same as that of
    :func:`merge_upsert`.
    """
    warehouse = open_warehouse(spark, data_dir, policy=REWRITE_RARELY)
    upsert.merge_loads(warehouse, _read_staging_events(spark, data_dir))
    return read_flat_events(warehouse)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the same loads twice and return the metrics of each run.

    Returns one row per run: the rows inserted and updated, then the table's row, distinct id and
    null id counts. The merge is idempotent except for rows with a null id, which are reinserted.
    """
    warehouse = open_warehouse(spark, data_dir)
    table = warehouse.table(events.PARENT_TABLE)
    valid_df = upsert.filter_valid_loads(
        warehouse, _read_staging_events(spark, data_dir)
    )

    def run_merge(run_no: int) -> DataFrame:
        result = upsert.merge_accepted(table, valid_df)
        metric_cols = [
            F.lit(n).cast("bigint").alias(name) for name, n in vars(result).items()
        ]
        return quality.count_keys(table.read()).select(
            F.lit(run_no).alias("run_no"), *metric_cols, "*"
        )

    return run_merge(1).unionByName(run_merge(2))


def event_lookup_by_id(
    spark: SparkSession, data_dir: str, event_id: int = 1
) -> DataFrame:
    """Return the rows for one event id before and after the merge, as a spot check.

    ``phase`` is 'before' or 'after'. The id filter is pushed down to both scans.
    """
    warehouse = open_warehouse(spark, data_dir)

    def lookup_event(phase: str) -> DataFrame:
        event_df = read_flat_events(warehouse).filter(F.col("id") == event_id)
        return event_df.select(F.lit(phase).alias("phase"), "*")

    before_df = lookup_event("before")
    upsert.merge_loads(warehouse, _read_staging_events(spark, data_dir))
    return before_df.unionByName(lookup_event("after"))


def parent_rollback(
    spark: SparkSession, data_dir: str, undo_from: datetime = datetime(2025, 2, 26)
) -> DataFrame:
    """Merge the rows staged before ``undo_from``, then the rest, and roll back the second merge.

    The rollback is metadata-only: it restores the previous version, which the views also pick up.
    Returns the restored table, read by name and flattened.
    """
    warehouse = open_warehouse(spark, data_dir)
    deploy_default_views(warehouse.views)
    table = warehouse.table(events.PARENT_TABLE)
    valid_df = upsert.filter_valid_loads(
        warehouse, _read_staging_events(spark, data_dir)
    )
    upsert.merge_accepted(table, valid_df.filter(f"staged_at < {literal(undo_from)}"))
    upsert.merge_accepted(table, valid_df.filter(f"staged_at >= {literal(undo_from)}"))
    table.rollback()
    return read_flat_events(warehouse)


def parent_maintenance(
    spark: SparkSession, data_dir: str, keep_versions: int = 2
) -> DataFrame:
    """Merge the staged rows day by day using merge-on-read, then compact and expire old versions.

    Returns one row per version, where 0 is the initial table: its staging date, its row count at
    commit time and, for retained versions, its counts after maintenance.
    """
    warehouse = open_warehouse(spark, data_dir, policy=REWRITE_RARELY)
    deploy_default_views(warehouse.views)
    table = warehouse.table(events.PARENT_TABLE)
    valid_df = upsert.filter_valid_loads(
        warehouse, _read_staging_events(spark, data_dir)
    )
    staged_on = F.col("staged_at").cast("date")
    versions = [(0, None, table.row_count())]
    table_versions = [table.version().number]
    with Scratch(spark) as scratch:
        # Partition by day so each merge scans only its own rows, however many days there are.
        dated_df = staging.typed_rows(valid_df, only=[events.KEY_COLUMN]).withColumn(
            "staged_on", staged_on
        )
        partitioned_df = scratch.store_partitioned(
            dated_df.drop("staged_at"), "staged_on"
        )
        for (day,) in sorted(partitioned_df.select("staged_on").distinct().collect()):
            result = upsert.merge_accepted(
                table, partitioned_df.filter(F.col("staged_on") == day)
            )
            versions.append((len(versions), day, result.total_rows))
            table_versions.append(table.version().number)

    maintain_table(warehouse, table.name, keep_versions)
    table_versions[-1] = table.version().number
    retained_stats = [
        table.read(table_version).agg(
            F.lit(version_no).alias("version_no"),
            F.lit(True).alias("kept"),
            F.count("*").alias("rows_now"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("country") == "DE").alias("german_rows"),
        )
        for version_no, table_version in enumerate(table_versions)
        if table.has_version(table_version)
    ]
    versions_df = create_local_df(
        spark, versions, "version_no int, staged_on date, rows_published bigint"
    )
    return versions_df.join(
        reduce(DataFrame.union, retained_stats), "version_no", "left"
    ).fillna(False)


def views_follow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default views before and after the merge, without redeploying them.

    Returns one row per view, with its row counts before and after and the number of distinct ids
    added and removed.
    """
    warehouse = open_warehouse(spark, data_dir)
    views_before = {
        name: warehouse.read(name) for name in deploy_default_views(warehouse.views)
    }
    upsert.merge_loads(warehouse, _read_staging_events(spark, data_dir))

    def diff_view(name: str) -> DataFrame:
        counts = merge_reports.compare_view_snapshots(
            views_before[name], warehouse.read(name)
        )
        return counts.select(F.lit(name).alias("view_name"), "*")

    return reduce(DataFrame.unionByName, map(diff_view, views_before))


def tag_and_record_work(
    spark: SparkSession, data_dir: str, tag: str = LOAD_TAG
) -> DataFrame:
    """Run the load steps under a query tag and return the query history they recorded.

    Returns one row per statement, in the schema the audit reports read. The tag is also set on
    every Spark job of the load, so it can be used to search the cluster's job history.
    """
    warehouse = _open_warehouse_with_staging(spark, data_dir)
    with warehouse.work.tagged(tag):
        upsert.merge_staging_table(warehouse)
        deploy_default_views(warehouse.views)
        validation.validate(warehouse)
    return warehouse.work.history().filter(F.col("query_tag") == tag)


def merge_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which loads a strict merge would refuse: for unreadable ids, or for repeating a stored id.

    One row per load, checked alone against the table, with its counts and the verdict 'bad_id',
    'ambiguous' or 'ok'. Nothing is merged.
    """
    target_df = read_table(spark, data_dir, "parent_events")
    return merge_reports.check_strict_merge(
        _read_staging_events(spark, data_dir), target_df
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the merge, excluding no-op updates.

    Returns one row per inserted or modified table row, with its source line and the changed
    columns. Metadata is compared as JSON, so whitespace differences are ignored.
    """
    return merge_reports.build_change_feed(
        parent_events(spark, data_dir), _compute_changes(spark, data_dir)
    )


def merge_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loads that would overwrite existing values with null.

    Returns one row per flattened field and load left after deduplication, with the number of
    table rows that lose a value and their minimum id. Nothing is merged.
    """
    return merge_reports.count_null_overwrites(
        parent_events(spark, data_dir), _compute_changes(spark, data_dir)
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each staged event.

    An id gets a new version whenever a load's values differ from those of the previous load.
    ``to_load_id`` is null for the current version.
    """
    table = Warehouse.temporary(spark).table(HISTORY_TABLE)
    with Scratch(spark) as scratch:
        table.overwrite(
            history.build_version_history(_accepted(spark, data_dir, scratch), scratch)
        )
    columns = (
        "id",
        "version_no",
        "from_load_id",
        "to_load_id",
        *events.FLAT_COLUMNS[1:],
    )
    return format_result(events.flatten(table.read(), columns))


def load_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the staged loads so that no two groups share an id.

    Returns one row per valid load, with its group and its position in that group. Separate groups
    can be merged or replayed in any order; within a group the order matters.
    """
    scratch = Scratch(spark)
    return conflicts.assign_conflict_groups(
        _accepted(spark, data_dir, scratch), scratch
    )


def approx_hot_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys: ids frequent enough to skew the staged data.

    Every id that appears in at least 0.5% of the rows is returned, with an estimated row count.
    """
    return merge_reports.hot_keys(_read_staging_events(spark, data_dir))


def _read_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_events")


def _accepted(spark: SparkSession, data_dir: str, scratch: Scratch) -> DataFrame:
    """The rows of the loads without an unreadable id. Only the id is typed yet."""
    staged_df = _read_staging_events(spark, data_dir).drop("staged_at")
    valid_df = staging.exclude_loads(
        staged_df, scratch.store(staging.find_failed_loads(staged_df))
    )
    return staging.typed_rows(valid_df, only=[events.KEY_COLUMN])


def _compute_changes(spark: SparkSession, data_dir: str) -> merge.ChangeSet:
    """Compute the change set for the staged loads without applying it."""
    scratch = Scratch(spark)
    source_df = staging.with_lineage_columns(_accepted(spark, data_dir, scratch))
    changes_df = merge.resolve_changes(
        source_df, read_table(spark, data_dir, "parent_events"), events.KEY_COLUMN
    )
    return merge.ChangeSet.store(
        staging.typed_rows(changes_df), events.KEY_COLUMN, scratch
    )


def _open_warehouse_with_staging(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir)
    column_types = dict(_read_staging_events(spark, data_dir).dtypes)
    warehouse.table(STAGING_TABLE).adopt(
        table_path(data_dir, "staging_events"), column_types
    )
    return warehouse
