"""Streaming ingestion into the event table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import events
from quayside.operators import merge, staging
from quayside.operators.analytics import compute_deltas, aggregate_group_totals
from quayside.plans.watcher import Watcher
from quayside.scratch import Scratch
from quayside.session import run_concurrently
from quayside.storage.table import PendingMerge, StoredTable
from quayside.streaming.runner import BatchMarker, Schedule, start

log = logging.getLogger(__name__)


def watch_uploads(
    watcher: Watcher, uploads_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Run the watcher on a stream of upload notifications instead of directory listings."""

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        if marker.is_in(watcher.table):
            watcher.catch_up()
        else:
            watcher.take(batch_df, poll_no=marker.number + 1, notes=marker.notes)

    return start(uploads_df, process_batch, schedule)


def merge_any_order(
    table: StoredTable, loads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert a stream of complete staged loads that may arrive out of order or more than once.

    Each stored row records its source load and line number, so an older load never overwrites a
    newer one, and the upsert is idempotent for duplicate deliveries and replayed batches.
    """
    table.create_if_absent(events.TABLE_COLUMNS)

    def process_batch(staged_df: DataFrame, marker: BatchMarker) -> None:
        with table.merge_statement(events.KEY_COLUMN), Scratch(
            loads.sparkSession
        ) as scratch:
            pending_merge = _prepare_merge(table, staged_df, scratch, newer_only=True)
            if pending_merge.changes.n_rows:
                table.publish(table.write_merged(pending_merge))

    return start(loads, process_batch, schedule)


def merge_with_totals(
    table: StoredTable, totals: StoredTable, loads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert an ordered stream of complete loads and maintain totals per country and event type.

    The totals are computed from the full table once, then updated incrementally: each batch
    subtracts the rows it overwrites and adds the rows it writes, so this must be the table's only
    writer. The totals are committed before the table, while the overwritten rows can still be
    read after a crash.
    """
    spark = loads.sparkSession
    table.create_if_absent(events.TABLE_COLUMNS)
    if not totals.exists():
        totals.overwrite(aggregate_group_totals(compute_deltas(table.read(), F.lit(1))))

    def update_totals(pending_merge: PendingMerge, marker: BatchMarker) -> None:
        if marker.is_in(totals):
            return
        retractions_df = compute_deltas(
            table.overwritten_rows(pending_merge), F.lit(-1)
        )
        additions_df = compute_deltas(
            pending_merge.changes.rows, F.greatest(merge.MATCH_COUNT, F.lit(1))
        )
        totals.overwrite(
            aggregate_group_totals(totals.read(), retractions_df, additions_df),
            marker.notes,
        )

    def process_batch(staged_df: DataFrame, marker: BatchMarker) -> None:
        if marker.is_in(table):
            return
        with table.merge_statement(events.KEY_COLUMN), Scratch(spark) as scratch:
            pending_merge = _prepare_merge(table, staged_df, scratch, newer_only=False)
            writes = [
                lambda: table.write_merged(pending_merge),
                lambda: update_totals(pending_merge, marker),
            ]
            uncommitted_version, _ = run_concurrently(spark, writes)
        table.publish(uncommitted_version, marker.notes)

    return start(loads, process_batch, schedule)


def _prepare_merge(
    table: StoredTable, staged_df: DataFrame, scratch: Scratch, newer_only: bool
) -> PendingMerge:
    failed_loads_df, metrics = scratch.store_measured(
        staging.find_failed_loads(staged_df), n_loads=F.count("*")
    )
    if metrics["n_loads"]:
        log.warning(
            "%d loads have an unreadable id and were left out", metrics["n_loads"]
        )
        staged_df = staging.exclude_loads(staged_df, failed_loads_df)
    source_df = staging.with_lineage_columns(
        staged_df.select("load_id", "line_no", *events.COLUMNS)
    )
    return table.prepare_merge(
        staging.typed_rows(source_df, only=[events.KEY_COLUMN]),
        events.KEY_COLUMN,
        scratch,
        newer_only=newer_only,
        convert=staging.typed_rows,
    )
