"""Expected results for the data quality checks."""

from collections import Counter, defaultdict

from tests.support import rules
from tests.support.models.base import (
    Flat,
    flat,
    group_by,
    drop_nulls,
    typed,
    count_view_rows,
)
from tests.support.models.files import FileQueriesMixin
from tests.support.models.merges import MergeQueriesMixin


class QualityQueriesMixin(FileQueriesMixin, MergeQueriesMixin):
    def validate_variant_column(self):
        documents = drop_nulls(row.event_metadata for row in self.parent)
        n_with_user_id = sum(
            isinstance(document.value, dict) and "user_id" in document.value
            for document in documents
        )
        return [
            (
                "PARENT_EVENTS",
                "EVENT_METADATA",
                len(self.parent),
                len(documents),
                n_with_user_id,
                bool(documents),
            )
        ]

    def validation_report(self):
        checks = [
            ("row_count", name, n_rows)
            for name, n_rows in count_view_rows(self.parent).items()
        ]
        checks.append(
            ("non_null_json", "PARENT_EVENTS", self.validate_variant_column()[0][3])
        )
        checks.append(("sample_rows", "PARENT_EVENTS", min(3, len(self.parent))))
        return [(*check, check[2] > 0) for check in checks]

    def validate_parent_keys(self):
        for event_id, rows in group_by(
            self.table("parent_events"), lambda row: row.id
        ).items():
            if event_id is None or len(rows) > 1:
                violation = (
                    "null_id"
                    if event_id is None
                    else "exact_repeat" if len(set(rows)) == 1 else "conflict"
                )
                yield event_id, len(rows), len(set(rows)), violation

    def metadata_cast_failures(self):
        failures = defaultdict(list)
        for row in self.flat_parent:
            for name in Flat._fields[5:8]:
                value = rules.member(row.event_metadata, name)
                if value is not None and getattr(row, name) is None:
                    failures[name, rules.json_type(value)].append(row.id)
        return [
            (*key, len(ids), min(drop_nulls(ids), default=None))
            for key, ids in failures.items()
        ]

    def metadata_path_census(self):
        def walk(path, value):
            yield path, rules.json_type(value)
            for name, child in value.items() if isinstance(value, dict) else ():
                yield from walk(f"{path}.{name}", child)
            for child in value if isinstance(value, list) else ():
                yield from walk(f"{path}[]", child)

        path_occurrences = defaultdict(list)
        for row in self.parent:
            for key, n in Counter(
                walk("$", row.event_metadata.value) if row.event_metadata else ()
            ).items():
                path_occurrences[key].append((n, row.event_date))
        for key, rows in path_occurrences.items():
            event_dates = drop_nulls(event_date for _, event_date in rows)
            yield (
                *key,
                sum(n for n, _ in rows),
                len(rows),
                min(event_dates, default=None),
                max(event_dates, default=None),
            )

    def load_quality_scorecard(self):
        for load_id, rows in self.loads.items():
            flags = []
            for row in rows:
                event = flat(typed(row))
                lag_days = (
                    (row.staged_at.date() - event.event_date).days
                    if event.event_date
                    else 0
                )
                bad_date = row.event_date is not None and event.event_date is None
                bad_json = (
                    row.event_metadata is not None and event.event_metadata is None
                )
                flags.append(
                    (
                        1,
                        row.id is None,
                        bad_date,
                        bad_json,
                        event.user_id is None,
                        lag_days > 7,
                        lag_days < 0,
                    )
                )
            yield load_id, *map(sum, zip(*flags, strict=True))

    def reconcile_files_to_parent(self):
        target_ids = {row.id for row in self.parent}
        target_rows = {row[:6] for row in self.parent}
        for upload in self.current():
            rows = map(typed, self.staged_files.get(upload.upload_id, []))
            source_by_id = {row.id: row[:6] for row in rows if row.id is not None}
            n_missing = len(source_by_id.keys() - target_ids)
            n_equal = sum(row in target_rows for row in source_by_id.values())
            if upload.object_name in self.ledger:
                yield (
                    upload.object_name,
                    upload.upload_id,
                    len(source_by_id),
                    n_missing,
                    n_equal,
                    len(source_by_id) - n_missing - n_equal,
                )
