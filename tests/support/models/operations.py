"""Expected results for query history audits and pipeline run reports."""

from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from tests.support import rules
from tests.support.models.base import (
    NOW,
    DatasetModel,
    Run,
    most_frequent,
    group_by,
    is_event_file,
    drop_nulls,
    sum_or_none,
)


class OperationsQueriesMixin(DatasetModel):
    @cached_property
    def uploads(self):
        return sorted(
            self.table("bucket_uploads"),
            key=lambda upload: (upload.uploaded_at, upload.upload_id),
        )

    @cached_property
    def ledger(self):
        return {row.object_name for row in self.table("processed_files")}

    @cached_property
    def tagged(self):
        return [
            row for row in self.table("query_history") if row.query_tag == "event_etl"
        ]

    @cached_property
    def runs(self):
        runs_by_body = {}
        for upload_id, body in sorted(self.table("run_logs")):
            document = rules.to_json(body)

            def get_field(allowed_types, *path, document=document):
                value = rules.member(document, *path)
                return value if type(value) in allowed_types else None

            timestamps = [
                rules.to_timestamp(get_field([str], name))
                for name in ("started_at", "completed_at")
            ]
            required_fields = (
                get_field([str], "file"),
                get_field([str], "status"),
                *timestamps,
            )
            counts = [get_field([int], "etl_result", "rows_staged")]
            counts += [
                get_field([int], "etl_result", "merge_result", name)
                for name in ("merge_result", "total_rows")
            ]
            duration = rules.as_float(
                get_field([int, Decimal], "etl_result", "duration_seconds")
            )
            if None not in required_fields:
                runs_by_body.setdefault(
                    body,
                    Run(
                        upload_id,
                        *required_fields,
                        get_field([str], "error"),
                        *map(rules.as_integer, counts),
                        duration,
                    ),
                )
        return sorted(
            runs_by_body.values(), key=lambda run: (run.started_at, run.upload_id)
        )

    @cached_property
    def successes(self):
        return dict(
            group_by(
                (run for run in self.runs if run.status == "success"),
                lambda run: run.file,
            )
        )

    def audit_recent_queries(self):
        for row in sorted(self.tagged, key=lambda row: (row.start_time, row.query_id))[
            -10:
        ]:
            seconds = (
                None
                if row.total_elapsed_time is None
                else row.total_elapsed_time / 1000
            )
            yield row.query_id, row.query_text, row.start_time, seconds

    def audit_cost_7d(self):
        if rows := [
            row for row in self.tagged if row.start_time > NOW - timedelta(days=7)
        ]:
            total_ms = sum_or_none(row.total_elapsed_time for row in rows)
            minutes = total_ms and float(
                (Decimal(total_ms) / 60000).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            yield "event_etl", len(rows), minutes

    def audit_cost_by_statement(self):
        def get_group_key(row):
            statement_type = rules.full_match(
                r"\s*([A-Za-z]*).*", row.query_text or ""
            )[1]
            return (
                row.start_time.date(),
                row.query_tag,
                statement_type.upper() or "OTHER",
            )

        history = self.table("query_history")
        ms_by_day = Counter()
        for row in history:
            ms_by_day[row.start_time.date()] += row.total_elapsed_time or 0
        for group_key, rows in group_by(history, get_group_key).items():
            durations = drop_nulls(row.total_elapsed_time for row in rows)
            share = (
                sum(durations) / ms_by_day[group_key[0]]
                if durations and ms_by_day[group_key[0]]
                else None
            )
            yield *group_key, len(rows), sum_or_none(durations), max(
                durations, default=None
            ), share

    def stream_cost_hourly(self):
        def get_hour_and_tag(row):
            return (
                row.start_time.replace(minute=0, second=0, microsecond=0),
                row.query_tag,
            )

        for group_key, rows in group_by(
            self.table("query_history"), get_hour_and_tag
        ).items():
            yield *group_key, len(rows), sum_or_none(
                row.total_elapsed_time for row in rows
            )

    def run_log_read(self):
        return self.runs

    def run_daily_health(self):
        for day, runs in group_by(self.runs, lambda run: run.started_at.date()).items():
            by_status = group_by(runs, lambda run: run.status)
            n_files = len({run.file for run in runs})
            counts = (
                len(runs),
                len(by_status["success"]),
                len(by_status["error"]),
                n_files,
            )
            rows_staged = sum(run.rows_staged or 0 for run in by_status["success"])
            seconds = sum(
                (run.completed_at - run.started_at for run in runs), timedelta()
            ).total_seconds()
            yield day, *counts, rows_staged, seconds, most_frequent(
                run.error for run in by_status["error"]
            )

    def run_retry_history(self):
        for file, runs in group_by(self.runs, lambda run: run.file).items():
            if failed_runs := [run for run in runs if run.status == "error"]:
                runs_since_failure = runs[runs.index(failed_runs[0]) :]
                recovered_at = next(
                    (
                        run.completed_at
                        for run in runs_since_failure
                        if run.status == "success"
                    ),
                    None,
                )
                recovery_seconds = (
                    recovered_at
                    and (recovered_at - failed_runs[0].started_at).total_seconds()
                )
                yield (
                    file,
                    len(failed_runs),
                    failed_runs[0].started_at,
                    failed_runs[-1].error,
                    recovered_at,
                    recovery_seconds,
                    runs[-1] == failed_runs[-1],
                )

    def run_cost_attribution(self):
        for run in self.runs:
            run_queries = [
                row
                for row in self.tagged
                if run.started_at <= row.start_time <= run.completed_at
            ]
            yield *run[:3], len(run_queries), sum(
                row.total_elapsed_time or 0 for row in run_queries
            )

    def ledger_rebuild(self):
        uploaded_names = {upload.object_name for upload in self.uploads}
        for name in self.ledger | self.successes.keys():
            last_loaded_at = max(
                (run.completed_at for run in self.successes.get(name, [])), default=None
            )
            yield (
                name,
                (
                    "ledger_only"
                    if not last_loaded_at
                    else "both" if name in self.ledger else "log_only"
                ),
                last_loaded_at,
                name in uploaded_names,
            )

    def ingest_latency(self):
        for name, uploads in group_by(
            self.uploads, lambda upload: upload.object_name
        ).items():
            first_uploaded_at = uploads[0].uploaded_at
            loaded_at = min(
                (
                    run.completed_at
                    for run in self.successes.get(name, [])
                    if run.started_at >= first_uploaded_at
                ),
                default=None,
            )
            latency_seconds = ((loaded_at or NOW) - first_uploaded_at).total_seconds()
            if is_event_file(name):
                yield name, first_uploaded_at, loaded_at, latency_seconds, loaded_at is not None and latency_seconds <= 60

    def stream_failure_bursts(self):
        failed_runs = [run for run in self.runs if run.status == "error"]
        for file, runs in group_by(failed_runs, lambda run: run.file).items():
            bursts = []
            for run in runs:
                if not bursts or run.started_at - bursts[-1][-1] >= timedelta(
                    seconds=300
                ):
                    bursts.append([])
                bursts[-1].append(run.started_at)
            yield from (
                (file, timestamps[0], timestamps[-1], len(timestamps))
                for timestamps in bursts
                if len(timestamps) >= 3
            )
