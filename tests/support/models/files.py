"""Expected results for event files, the landing zone, the batch job and the file watcher."""

import gzip
import zlib
from collections import Counter
from datetime import datetime, timedelta
from functools import cached_property

from tests.support import rules
from tests.support.models.base import (
    COLUMNS,
    NOW,
    Staged,
    EventTableModel,
    group_by,
    has_bad_id,
    is_event_file,
    sum_or_none,
    typed,
    count_view_rows,
)
from tests.support.models.operations import OperationsQueriesMixin


def parse_staged_records(text):
    _, offset = rules.read_record(text)
    while offset < len(text):
        fields, offset = rules.read_record(text, offset)
        if staged_fields := rules.to_staged_fields(fields, 6):
            yield Staged(None, None, *staged_fields)


def parse_file_records(content):
    """Parse an uncompressed file into staged rows.

    Return None if the file is empty, is not valid UTF-8 or contains an invalid ID.
    """
    try:
        rows = list(parse_staged_records(content.decode()))
    except UnicodeDecodeError:
        return None
    return rows if content and not has_bad_id(rows) else None


class FileQueriesMixin(OperationsQueriesMixin):
    @cached_property
    def files(self):
        return dict(
            group_by(sorted(self.table("event_lines")), lambda row: row.upload_id)
        )

    @cached_property
    def staged_files(self):
        return {
            upload_id: [
                Staged(upload_id, row.line_no, *fields)
                for row in lines
                if row.line_no != 1
                and (fields := rules.to_staged_fields(rules.split_line(row.line), 6))
            ]
            for upload_id, lines in self.files.items()
        }

    def current(self, as_of=datetime.max):
        latest_by_name = {
            upload.object_name: upload
            for upload in self.uploads
            if upload.uploaded_at <= as_of
        }
        return [
            upload
            for upload in self.uploads
            if latest_by_name.get(upload.object_name) == upload
        ]

    def waiting(self, processed_files, as_of=datetime.max):
        return [
            u
            for u in self.current(as_of)
            if is_event_file(u.object_name) and u.object_name not in processed_files
        ]

    def loads_well(self, upload_id):
        return upload_id in self.staged_files and not has_bad_id(
            self.staged_files[upload_id]
        )

    def loaded(self, initial_rows, upload_ids):
        table = EventTableModel(initial_rows)
        for upload_id in filter(self.loads_well, upload_ids):
            table.merge(map(typed, self.staged_files[upload_id]))
        return table

    def csv_stage_load(self):
        return [row for rows in self.staged_files.values() for row in rows]

    def csv_reject_quarantine(self):
        for row in self.table("event_lines"):
            fields = rules.split_line(row.line)
            if row.line_no == 1 or not row.line:
                continue
            if fields is None:
                yield *row, "bad_quoting", None
            elif len(fields) != 6:
                yield *row, (
                    "too_few_fields" if len(fields) < 6 else "too_many_fields"
                ), len(fields)

    def csv_header_check(self):
        for upload_id, lines in self.files.items():
            header = next(
                (row.line for row in lines if row.line_no == 1), ""
            ).removeprefix("\ufeff")
            fields = rules.split_line(header) if header else None
            names = [field.strip(" ").lower() for field in fields or []]
            status_checks = {
                "unreadable": fields is None,
                "other_width": len(names) != 6,
                "ok": names == COLUMNS,
                "reordered": sorted(names) == sorted(COLUMNS),
                "other_names": True,
            }
            n_data_lines = sum(row.line_no != 1 and row.line != "" for row in lines)
            yield upload_id, next(filter(status_checks.get, status_checks)), len(
                names
            ) or None, n_data_lines

    def csv_gzip_stage_load(self):
        for file in self.table("stage_files"):
            try:
                text = gzip.decompress(file.content).decode()
            except (EOFError, OSError, ValueError, zlib.error):
                continue
            yield from (
                (file.file_name, *row[2:]) for row in parse_staged_records(text)
            )

    @cached_property
    def landed(self):
        return sorted(
            self.table("landed_files"),
            key=lambda file: (file.uploaded_at, file.file_id),
        )

    def etl_multiline_load(self):
        table = EventTableModel(self.parent)
        for file in self.landed:
            table.merge(map(typed, parse_file_records(file.content) or []))
        return table.flat()

    def watch_prefix(self):
        table = EventTableModel(self.parent)
        processed_files = set(self.ledger)
        latest_by_name = {file.object_name: file for file in self.landed}
        reserved_prefixes = "logs/", "metadata/"
        for prefix in (
            "partner",
            "partner/",
            "archive/",
            "archive/logs/",
            *reserved_prefixes,
            "",
        ):
            attempts = []
            for file in self.landed:
                name = file.object_name
                if (
                    latest_by_name[name] != file
                    or name in processed_files
                    or name.startswith(reserved_prefixes)
                ):
                    continue
                if not name.startswith(prefix) or not is_event_file(
                    name.removeprefix(prefix)
                ):
                    continue
                if (rows := parse_file_records(file.content)) is None:
                    attempts.append((name, file.file_id, "error", None))
                    continue
                table.merge(map(typed, rows))
                processed_files.add(name)
                attempts.append((name, file.file_id, "success", len(rows)))
            for attempt in attempts or [(None, None, "idle", None)]:
                yield prefix, *attempt, len(table.rows)

    def ledger_json_import(self):
        processed_files = set(self.ledger)
        for ledger_id, body in sorted(self.table("ledger_documents")):
            document = rules.to_json("[]" if body is None else body)
            if document is None or not isinstance(document.value, list):
                yield ledger_id, None, "refused", False
            elif names := {name for name in document.value if isinstance(name, str)}:
                yield from (
                    (ledger_id, name, "imported", name not in processed_files)
                    for name in names
                )
                processed_files |= names
            else:
                yield ledger_id, None, "empty", False

    def etl_logged_schemas(self):
        table_types = dict(enumerate(["INTEGER", *["VARCHAR"] * 3, "DATE", "VARIANT"]))
        for upload_id, lines in self.files.items():
            raw_lines = {row.line_no: row.line for row in lines}
            header = raw_lines.pop(1, "").removeprefix("\ufeff")
            status = "success" if self.loads_well(upload_id) else "error"
            names = rules.split_line(header) if header and status == "success" else None
            if not names:
                yield upload_id, status, *[None] * 5
                continue
            rows = [rules.split_line(line) or [] for line in raw_lines.values()]
            for index, name in enumerate(names):
                values = [row[index] for row in rows if index < len(row) <= len(names)]
                inferred_type = rules.column_type(
                    [
                        value
                        for value in values
                        if value not in rules.MISSING_VALUE_TOKENS
                    ]
                )
                expected_type = table_types.get(index)
                yield upload_id, status, index + 1, name, inferred_type, expected_type, inferred_type != expected_type

    def bucket_listing(self):
        for prefix in ("", "archive/", "logs/"):
            matching_uploads = [
                upload
                for upload in self.current()
                if upload.object_name.startswith(prefix)
            ]
            entries = [
                (upload.object_name.removeprefix(prefix).partition("/")[:2], upload)
                for upload in matching_uploads
            ]
            for (name, delimiter), group in group_by(
                entries, lambda entry: entry[0]
            ).items():
                objects = [upload for _, upload in group]
                total_bytes = sum_or_none(upload.size_bytes for upload in objects)
                yield (
                    prefix,
                    prefix + name + delimiter,
                    bool(delimiter),
                    len(objects),
                    total_bytes,
                    objects[-1].uploaded_at,
                )

    def new_file_discovery(self):
        return [
            (u.object_name, u.upload_id, u.uploaded_at, u.size_bytes)
            for u in self.waiting(self.ledger)
        ]

    def duplicate_uploads(self):
        first_id_by_content = {}
        for upload_id, lines in self.files.items():
            content = tuple(row.line for row in lines if row.line_no != 1 and row.line)
            if (
                content
                and first_id_by_content.setdefault(content, upload_id) != upload_id
            ):
                yield upload_id, first_id_by_content[content], len(content)

    def missed_reuploads(self):
        for name, uploads in group_by(
            self.uploads, lambda upload: upload.object_name
        ).items():
            if name in self.ledger and is_event_file(name) and name in self.successes:
                loaded_at = max(run.started_at for run in self.successes[name])
                if missed := [
                    upload for upload in uploads if upload.uploaded_at > loaded_at
                ]:
                    yield name, loaded_at, len(missed), missed[-1].upload_id, missed[
                        -1
                    ].uploaded_at

    def etl_first_load(self):
        return self.loaded([], self.files).flat()

    def etl_incremental_load(self):
        return self.loaded(self.parent, self.files).flat()

    def etl_run_results(self):
        table = EventTableModel(self.parent)
        for upload_id, rows in self.staged_files.items():
            counts = (0, 0) if has_bad_id(rows) else table.merge(map(typed, rows))
            yield (
                upload_id,
                "error" if has_bad_id(rows) else "success",
                len(rows),
                *counts,
                len(table.rows),
            )

    def watch_once(self):
        return self.loaded(
            self.parent, [upload.upload_id for upload in self.waiting(self.ledger)]
        ).flat()

    def watch_reload_changed(self):
        unchanged_files = self.ledger - {row[0] for row in self.missed_reuploads()}
        return self.loaded(
            self.parent, [upload.upload_id for upload in self.waiting(unchanged_files)]
        ).flat()

    def watch_retry_failed(self):
        processed_files = set(self.ledger)
        for poll_no in (1, 2, 3):
            for upload in self.waiting(
                processed_files, NOW - timedelta(days=3 - poll_no)
            ):
                attempt = poll_no, upload.object_name, upload.upload_id
                if self.loads_well(upload.upload_id):
                    processed_files.add(upload.object_name)
                    yield *attempt, "success", len(self.staged_files[upload.upload_id])
                else:
                    yield *attempt, "error", None

    def first_good_uploads(self):
        first_valid_ids = {}
        for upload in self.uploads:
            name = upload.object_name
            if (
                is_event_file(name)
                and name not in self.ledger
                and self.loads_well(upload.upload_id)
            ):
                first_valid_ids.setdefault(name, upload.upload_id)
        return first_valid_ids

    def watch_continuous(self):
        return self.loaded(self.parent, self.first_good_uploads().values()).flat()

    def watch_restart_recovery(self):
        first_valid_ids = self.first_good_uploads()
        rows_written = Counter(
            row.load_id
            for row in self.loaded(self.parent, first_valid_ids.values()).rows
        )
        return [
            (
                name,
                upload_id,
                len(self.staged_files[upload_id]),
                rows_written[upload_id],
            )
            for name, upload_id in first_valid_ids.items()
        ]

    def teardown_and_rebuild(self):
        rebuilt_table = self.loaded(
            [], [upload.upload_id for upload in self.waiting(set())]
        )
        counts_before = count_view_rows(self.parent)
        phases = {
            "before": counts_before,
            "dropped": dict.fromkeys(counts_before, -1),
            "rebuilt": count_view_rows(rebuilt_table.rows),
        }
        return [
            (phase, name, n_rows)
            for phase, counts in phases.items()
            for name, n_rows in counts.items()
        ]
