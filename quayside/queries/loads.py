"""Queries that run the batch job or the watcher on the dataset's uploads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.operators.run_reports import detect_logged_schema_drift
from quayside.plans import installation
from quayside.plans.batch import RESULTS_SCHEMA, Batch
from quayside.plans.default_views import DEFAULT_VIEWS
from quayside.plans.load import LoadJob
from quayside.plans.validation import count_rows
from quayside.plans.watcher import Watcher
from quayside.queries.common import (
    EXPORTED_AT,
    read_flat_events,
    read_logged_runs,
    open_ledger,
    open_warehouse,
    open_upload_log,
)
from quayside.session import create_local_df
from quayside.sources.dataset import read_to_parse
from quayside.sources.landing import UploadLog
from quayside.storage.logs import RunLog
from quayside.storage.warehouse import Warehouse

NIGHTLY_POLLS = tuple(EXPORTED_AT - timedelta(days=days) for days in (2, 1, 0))


def etl_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every event file and return the stored load results.

    Returns one row per file, as if the files had been loaded sequentially: its status, the rows
    staged, inserted and updated, and the table's row count afterwards.
    """
    batch = _load_all_lines(open_warehouse(spark, data_dir), data_dir)
    results = (
        batch.results(spark) if batch else create_local_df(spark, [], RESULTS_SCHEMA)
    )
    return results.select(
        "upload_id", "status", "rows_staged", "inserted", "updated", "total_rows"
    )


def etl_logged_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every event file and return the schema recorded for each in the run log.

    Returns one row per loaded file and header column, with the table's type at that position and
    a schema drift flag. Files that were not loaded get a single row with no column.
    """
    warehouse = open_warehouse(spark, data_dir)
    _load_all_lines(warehouse, data_dir)
    return detect_logged_schema_drift(
        RunLog(warehouse).attempts(), list(events.EVENT_SCHEMA.values())
    )


def watch_retry_failed(
    spark: SparkSession, data_dir: str, poll_times: Sequence[datetime] = NIGHTLY_POLLS
) -> DataFrame:
    """Poll the bucket as of each poll time, retrying failed files, and return the run log.

    Returns one row per attempt. A failed file does not block others and is not added to the
    ledger, so every poll retries its latest upload until one succeeds.
    """
    warehouse = open_warehouse(spark, data_dir)
    open_ledger(warehouse, data_dir)
    landing = open_upload_log(spark, data_dir)
    for poll_no, poll_time in enumerate(poll_times, 1):
        Watcher(warehouse, landing.as_of(poll_time)).poll(poll_no)
    attempts = RunLog(warehouse).attempts()
    return attempts.select(
        "poll_no", "object_name", "upload_id", "status", "rows_staged"
    )


def watch_reload_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll once, also reloading files replaced since their last load, and return the event table.

    This picks up corrections uploaded under the same name. A reload only upserts, so rows missing
    from the new file are not deleted from the table.
    """
    warehouse = open_warehouse(spark, data_dir)
    open_ledger(warehouse, data_dir).rebuild(
        read_logged_runs(spark, data_dir), add_names=False
    )
    Watcher(warehouse, open_upload_log(spark, data_dir), reload_changed=True).poll()
    return read_flat_events(warehouse)


def teardown_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the views, tables and ledger, reload the whole bucket, and count rows in each phase.

    Returns one row per phase ('before', 'dropped', 'rebuilt') and table or view. A count of -1
    means the relation did not exist in that phase. Files in the landing area are never modified.
    """

    def collect_row_counts(phase: str, warehouse: Warehouse) -> list[tuple]:
        row_counts = count_rows(warehouse, [events.PARENT_TABLE, *DEFAULT_VIEWS])
        return [(phase, count.name, count.row_count) for count in row_counts]

    old_warehouse = open_warehouse(spark, data_dir)
    open_ledger(old_warehouse, data_dir)
    installation.set_up(old_warehouse)
    phase_counts = collect_row_counts("before", old_warehouse)

    installation.tear_down(old_warehouse)
    phase_counts += collect_row_counts("dropped", old_warehouse)

    new_warehouse = Warehouse(spark, old_warehouse.root, old_warehouse.namespace)
    installation.set_up(new_warehouse)
    Watcher(new_warehouse, open_upload_log(spark, data_dir)).poll()
    phase_counts += collect_row_counts("rebuilt", new_warehouse)
    return create_local_df(
        spark, phase_counts, "phase string, relation_name string, row_count bigint"
    )


def _load_all_lines(warehouse: Warehouse, data_dir: str) -> Batch | None:
    landing = UploadLog.of_lines(
        lambda: read_to_parse(warehouse.spark, data_dir, "event_lines")
    )
    return LoadJob(warehouse).run(landing, landing.uploads())
