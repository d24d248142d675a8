"""Streaming jobs that maintain reports. None uses a watermark, because late data must count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.type_tests import PROFILE_COUNTERS
from quayside.operators import audit, detection, merge
from quayside.operators.bursts import find_failure_bursts
from quayside.operators.scaling import enable_skew_join
from quayside.scratch import Scratch
from quayside.session import run_concurrently
from quayside.sources import run_logs
from quayside.storage.table import StoredTable
from quayside.streaming.runner import BatchMarker, Schedule, start

_HOUR_COLUMNS = {
    "hour_start": "TIMESTAMP_NTZ",
    "query_tag": "STRING",
    "query_count": "BIGINT",
    "total_ms": "BIGINT",
}
_TYPE_COLUMNS = {
    **dict.fromkeys(detection.TABLE_COLUMN_KEY, "STRING"),
    **dict.fromkeys(["n_files", *PROFILE_COUNTERS], "BIGINT"),
    "column_type": "STRING",
}
_FAILURE_COLUMNS = {"digest": "BINARY", "file": "STRING", "started_at": "TIMESTAMP_NTZ"}
_ALERT_COLUMNS = {
    "file": "STRING",
    "burst_start": "TIMESTAMP_NTZ",
    "burst_end": "TIMESTAMP_NTZ",
    "n_errors": "BIGINT",
}


def track_hourly_cost(
    hours: StoredTable, history: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain query counts and total duration per tag and hour.

    The state store holds one row per hour and tag, regardless of query volume. Each batch
    upserts the totals it changed, so a replayed batch does not double-count.
    """
    hours.create_if_absent(_HOUR_COLUMNS)

    def process_batch(totals_df: DataFrame, marker: BatchMarker) -> None:
        join_condition = F.expr(
            "old.hour_start = new.hour_start AND old.query_tag <=> new.query_tag"
        )
        with Scratch(history.sparkSession) as scratch:
            updates_df = scratch.store(totals_df)
            affected_hours_df = updates_df.select("hour_start").distinct()
            existing_df = merge.semi_join_keys(hours.read(), affected_hours_df).alias(
                "old"
            )
            unchanged_df = existing_df.join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            hours.append(
                unchanged_df.unionByName(updates_df), replacing=affected_hours_df
            )

    return start(
        audit.hourly_cost(history), process_batch, schedule, output_mode="update"
    )


def track_column_types(
    types: StoredTable, lines: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain the inferred type of every feed column from a stream of complete files.

    Profile counters are stored alongside each type. They are additive, so no file is read twice.
    """
    types.create_if_absent(_TYPE_COLUMNS)

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        if marker.is_in(types):
            return
        profiles_df = detection.aggregate_profiles(detection.profile_files(batch_df))
        if types.row_count():
            profiles_df = detection.merge_profiles(profiles_df, types.read())
        types.overwrite(detection.with_inferred_type(profiles_df), marker.notes)

    return start(lines, process_batch, schedule)


def track_failure_bursts(
    alerts: StoredTable, failures: StoredTable, logs: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain one alert per failure burst for each file, from a stream of run logs.

    A late log can extend a burst or merge two, so failures are persisted, keyed by log digest,
    and alerts are recomputed for the files in each batch. Both writes are idempotent.
    """
    spark = logs.sparkSession
    failures.create_if_absent(_FAILURE_COLUMNS)
    alerts.create_if_absent(_ALERT_COLUMNS)

    def process_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        errors_df = (
            run_logs.parse_logs(batch_df)
            .filter(run_logs.IS_READABLE)
            .filter("status = 'error'")
        )
        with Scratch(spark) as scratch:
            new_failures_df = scratch.store(
                errors_df.select(*_FAILURE_COLUMNS).distinct()
            )
            files_df = enable_skew_join(new_failures_df.select("file").distinct())
            bursts_df = find_failure_bursts(
                merge.semi_join_keys(failures.read(), files_df)
                .union(new_failures_df)
                .distinct()
            )
            writes = [
                lambda: failures.append(
                    new_failures_df, replacing=new_failures_df.select("digest")
                ),
                lambda: alerts.append(bursts_df, replacing=files_df),
            ]
            run_concurrently(spark, writes)

    return start(logs, process_batch, schedule)
