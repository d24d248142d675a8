"""Shared code for the reference models: dataset access, an in-memory event table and helpers."""

from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from functools import cached_property

import pyarrow.parquet as pq

from tests.support import rules

NOW = datetime(2025, 3, 1)
COLUMNS = ["id", "name", "country", "event_type", "event_date", "event_metadata"]

Staged = namedtuple("Staged", ["load_id", "line_no", *COLUMNS])
Event = namedtuple("Event", [*COLUMNS, "load_id", "line_no"], defaults=[None, None])
Flat = namedtuple(
    "Flat", [*COLUMNS[:5], "user_id", "session_duration", "amount", "event_metadata"]
)
Run = namedtuple(
    "Run",
    "upload_id file status started_at completed_at error "
    "rows_staged inserted total_rows duration_seconds",
)

DEFAULT_VIEWS = {
    "GERMANY_EVENTS": lambda event: event.country == "DE",
    "RECENT_SIGNUPS": lambda event: event.event_type == "signup",
}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def sum_or_none(values):
    values = drop_nulls(values)
    return sum(values) if values else None


def most_frequent(values):
    counts = Counter(drop_nulls(values))
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def typed(row):
    parsed_fields = rules.to_date(row.event_date), rules.to_json(row.event_metadata)
    return Event(
        rules.to_id(row.id),
        row.name,
        row.country,
        row.event_type,
        *parsed_fields,
        row.load_id,
        row.line_no,
    )


def flat(event):
    user_id, duration, amount = (
        rules.member(event.event_metadata, name) for name in Flat._fields[5:8]
    )
    metadata_fields = (
        rules.as_integer(user_id),
        rules.as_integer(duration),
        rules.as_float(amount),
    )
    return Flat(*event[:5], *metadata_fields, event.event_metadata)


def has_bad_id(rows):
    return any(rules.is_bad_id(row.id) for row in rows)


def is_event_file(name):
    return name.endswith(".csv") and "/" not in name


def count_view_rows(rows):
    return {"PARENT_EVENTS": len(rows)} | {
        name: sum(map(predicate, rows)) for name, predicate in DEFAULT_VIEWS.items()
    }


class EventTableModel:
    """In-memory event table that upserts one load at a time."""

    def __init__(self, rows, key="id"):
        self.rows = list(rows)
        self.key = key
        self.places = group_by(
            range(len(self.rows)), lambda index: getattr(self.rows[index], key)
        )

    def merge(self, load, keep=("id",)):
        """Upsert pre-sorted rows and return the inserted and updated row counts."""
        initial_count = len(self.rows)
        updated_indices = set()
        for row in load:
            key = getattr(row, self.key)
            if key is None or key not in self.places:
                self.places[key].append(len(self.rows))
                self.rows.append(row)
                continue
            for index in self.places[key]:
                self.rows[index] = row._replace(
                    **{name: getattr(self.rows[index], name) for name in keep}
                )
                if index < initial_count:
                    updated_indices.add(index)
        return len(self.rows) - initial_count, len(updated_indices)

    def flat(self):
        return [flat(row) for row in self.rows]


class DatasetModel:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    @cached_property
    def parent(self):
        return [
            Event(*row[:5], rules.to_json(row.event_metadata))
            for row in self.table("parent_events")
        ]

    @cached_property
    def flat_parent(self):
        return EventTableModel(self.parent).flat()
