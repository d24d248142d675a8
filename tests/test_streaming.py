"""Test streaming jobs with late and duplicate data, restarts, and micro-batch replays."""

import json
from datetime import datetime, timedelta

import pytest

from quayside import events
from quayside.plans.watcher import Watcher
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from quayside.sources.landing import UploadLog
from quayside.streaming import ingest, monitoring
from quayside.streaming.runner import Schedule, read_inbox
from tests.support import samples
from tests.support.compare import assert_same_rows

NOON = datetime(2025, 1, 1, 12)


class StreamHarness:
    """Write rows to a stream source and process them by restarting the job from its checkpoint."""

    def __init__(self, spark, folder, table, job):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._job = job

    def deliver(self, *rows):
        input_df = create_local_df(self._spark, rows, SCHEMAS[self._table])
        input_df.coalesce(1).write.mode("append").parquet(f"{self._folder}/inbox")
        self._run()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash after processing but before commit."""
        commits_dir = self._folder / "progress" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self._run()

    def _run(self):
        stream_df = read_inbox(self._spark, f"{self._folder}/inbox", self._table)
        self._job(stream_df, Schedule(f"{self._folder}/progress", once=True))


@pytest.fixture
def inbox(spark, tmp_path):
    def make_harness(table, job, *job_args):
        return StreamHarness(
            spark, tmp_path, table, lambda *stream_args: job(*job_args, *stream_args)
        )

    return make_harness


def make_staged_row(load_id, line_no, key, name, country="DE", amount=None):
    metadata = json.dumps({"amount": amount})
    return load_id, line_no, NOON, key, name, country, "purchase", None, metadata


def test_older_load_does_not_overwrite_newer_load(warehouse, inbox):
    table = warehouse.table(events.PARENT_TABLE)
    harness = inbox("staging_events", ingest.merge_any_order, table)
    newer_rows = [
        make_staged_row(2, 2, "1", "newer"),
        make_staged_row(2, 3, None, "keyless"),
    ]
    older_rows = [
        make_staged_row(1, 2, "01", "older"),
        make_staged_row(1, 3, "2", "older"),
    ]
    failed_load_rows = [
        make_staged_row(3, 2, "1", "lost"),
        make_staged_row(3, 3, "one", "lost"),
    ]

    harness.deliver(*newer_rows)
    harness.deliver(*older_rows, *newer_rows, *newer_rows, *failed_load_rows)
    harness.repeat_last_batch()
    assert samples.read_ids_and_names(warehouse) == [",keyless", "1,newer", "2,older"]


def test_totals_update_when_events_change_group(warehouse, inbox):
    samples.populate_event_table(
        warehouse, [samples.make_event_row(1, "FR", "purchase", "", {"amount": 5})] * 2
    )
    table = warehouse.table(events.PARENT_TABLE)
    totals_table = warehouse.table("totals")
    harness = inbox("staging_events", ingest.merge_with_totals, table, totals_table)

    harness.deliver(
        make_staged_row(1, 2, "1", "moved", amount=1.005),
        make_staged_row(1, 3, None, "keyless", None),
    )
    harness.repeat_last_batch()
    totals_df = totals_table.read().select(
        "country", "n_events", "n_amounts", "total_amount"
    )
    assert_same_rows(totals_df, [("DE", 2, 2, 2.02), (None, 1, 0, None)])
    assert table.row_count() == 3


def test_hourly_cost_counts_late_statements_once(warehouse, inbox):
    hourly_table = warehouse.table("hours")
    harness = inbox("query_history", monitoring.track_hourly_cost, hourly_table)
    # This hour falls in the daylight saving time gap of the session time zone.
    dst_gap_hour = datetime(2024, 3, 10, 2)

    harness.deliver(
        (1, "", "a", NOON, 10), (2, "", None, NOON + timedelta(minutes=59), None)
    )
    harness.deliver(
        (3, "", "a", NOON, 5), (4, "", "a", dst_gap_hour + timedelta(minutes=30), 1)
    )
    harness.repeat_last_batch()
    assert_same_rows(
        hourly_table.read(),
        [(NOON, "a", 2, 15), (NOON, None, 1, None), (dst_gap_hour, "a", 1, 1)],
    )


def test_column_type_widens_as_files_arrive(warehouse, inbox):
    types_table = warehouse.table("types")
    harness = inbox("feed_lines", monitoring.track_column_types, types_table)

    def read_column_types():
        return types_table.read().select(
            "column_name", "n_files", "n_values", "column_type"
        )

    harness.deliver((1, "t", 1, "price"), (1, "t", 2, "1"))
    assert_same_rows(read_column_types(), [("PRICE", 1, 1, "INTEGER")])
    harness.deliver((2, "t", 1, "Price"), (2, "t", 2, "1.5"))
    harness.repeat_last_batch()
    assert_same_rows(read_column_types(), [("PRICE", 2, 2, "FLOAT")])


def test_late_log_merges_two_failure_bursts(warehouse, inbox):
    def make_failure_log(offset_seconds):
        timestamp = (NOON + timedelta(seconds=offset_seconds)).isoformat()
        log = {
            "file": "a.csv",
            "status": "error",
            "started_at": timestamp,
            "completed_at": timestamp,
        }
        return offset_seconds, json.dumps(log)

    alerts_table = warehouse.table("alerts")
    harness = inbox(
        "run_logs",
        monitoring.track_failure_bursts,
        alerts_table,
        warehouse.table("failures"),
    )

    harness.deliver(*map(make_failure_log, [0, 1, 2, 302, 303, 304]))
    assert alerts_table.row_count() == 2
    harness.deliver(*map(make_failure_log, [150, 304]))
    harness.repeat_last_batch()
    assert_same_rows(
        alerts_table.read(), [("a.csv", NOON, NOON + timedelta(seconds=304), 7)]
    )


def test_streaming_watcher_loads_first_valid_upload_per_file_name(
    spark, warehouse, tmp_path
):
    uploads = [(upload_id, "a.csv", NOON, None) for upload_id in (1, 2, 3)]
    uploads = create_local_df(spark, uploads, SCHEMAS["bucket_uploads"])
    lines = [(1, 2, "x,bad,,,,"), (2, 2, "1,good,,,,"), (3, 2, "1,ignored,,,,")]
    upload_log = UploadLog.of_lines(
        lambda: create_local_df(spark, lines, SCHEMAS["event_lines"])
    )
    stream_df = read_inbox(spark, f"{tmp_path}/inbox", "bucket_uploads")
    schedule = Schedule(f"{tmp_path}/progress", interval_seconds=0.2)

    query = ingest.watch_uploads(
        Watcher(warehouse, upload_log, validate=False), stream_df, schedule
    )
    try:
        uploads.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        query.processAllAvailable()
    finally:
        query.stop()
    assert samples.read_ids_and_names(warehouse) == ["1,good"]
