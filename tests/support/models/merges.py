"""Expected results for staged loads and merges."""

from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property

from tests.support import rules
from tests.support.models.base import (
    COLUMNS,
    DEFAULT_VIEWS,
    DatasetModel,
    Flat,
    EventTableModel,
    flat,
    group_by,
    has_bad_id,
    drop_nulls,
    typed,
)


class MergeQueriesMixin(DatasetModel):
    @cached_property
    def loads(self):
        rows = sorted(
            self.table("staging_events"), key=lambda row: (row.load_id, row.line_no)
        )
        return group_by(rows, lambda row: row.load_id)

    @cached_property
    def accepted_texts(self):
        return [
            row for rows in self.loads.values() if not has_bad_id(rows) for row in rows
        ]

    @cached_property
    def accepted(self):
        return [typed(row) for row in self.accepted_texts]

    @cached_property
    def winners(self):
        return {row.id: row for row in self.accepted if row.id is not None}

    def merged(self, source_rows, merge_key="id", keep=("id",)):
        table = EventTableModel(self.parent, merge_key)
        table.merge(source_rows, keep)
        return table

    def staging_typed_rows(self):
        return [
            (row.load_id, row.line_no, *row[:6], row.event_metadata is not None)
            for row in self.accepted
        ]

    def merge_upsert(self):
        return self.merged(self.accepted).flat()

    merge_without_rewrite = stream_merge_out_of_order = merge_upsert

    def parent_maintenance(self):
        table = EventTableModel(self.parent)
        snapshots = [(None, self.parent)]
        rows_by_day = group_by(self.accepted_texts, lambda row: row.staged_at.date())
        for day in sorted(rows_by_day):
            table.merge(map(typed, rows_by_day[day]))
            snapshots.append((day, list(table.rows)))
        for version, (day, rows) in enumerate(snapshots):
            is_retained, ids = version >= len(snapshots) - 2, set(
                drop_nulls(row.id for row in rows)
            )
            counts = len(rows), len(ids), sum(row.country == "DE" for row in rows)
            yield version, day, len(rows), is_retained, *(
                count if is_retained else None for count in counts
            )

    def merge_strict_upsert(self):
        valid_load_ids = {
            row[0] for row in self.merge_strict_check() if row[-1] == "ok"
        }
        return self.merged(
            row for row in self.accepted if row.load_id in valid_load_ids
        ).flat()

    def merge_partial_columns(self):
        source_rows = [row._replace(name=None, country=None) for row in self.accepted]
        return self.merged(source_rows, keep=("name", "country")).flat()

    def merge_on_other_key(self):
        latest_by_name = {
            row.name: row for row in self.accepted if row.name is not None
        }
        return self.merged(
            [
                *latest_by_name.values(),
                *(row for row in self.accepted if row.name is None),
            ],
            "name",
        ).flat()

    def merge_counts(self):
        table = EventTableModel(self.parent)
        for run_no in (1, 2):
            counts = table.merge(self.accepted)
            ids = drop_nulls(row.id for row in table.rows)
            yield run_no, *counts, len(table.rows), len(set(ids)), len(
                table.rows
            ) - len(ids)

    def merge_strict_check(self):
        existing_ids = {row.id for row in self.parent}
        for load_id, rows in self.loads.items():
            bad_id_lines = [row.line_no for row in rows if rules.is_bad_id(row.id)]
            duplicate_ids = {
                event_id
                for event_id, n in Counter(
                    drop_nulls(rules.to_id(row.id) for row in rows)
                ).items()
                if n > 1
            }
            status = (
                "bad_id"
                if bad_id_lines
                else "ambiguous" if duplicate_ids & existing_ids else "ok"
            )
            yield (
                load_id,
                len(rows),
                len(bad_id_lines),
                min(bad_id_lines, default=None),
                len(duplicate_ids),
                len(duplicate_ids & existing_ids),
                status,
            )

    def merge_change_feed(self):
        for row in self.merged(self.accepted).rows[len(self.parent) :]:
            yield row.id, "insert", row.load_id, row.line_no, None
        for old in self.parent:
            new = self.winners.get(old.id, old)
            if changed_columns := [
                name for name in COLUMNS if getattr(old, name) != getattr(new, name)
            ]:
                yield old.id, "update", new.load_id, new.line_no, ",".join(
                    changed_columns
                )

    def merge_overwrite_losses(self):
        nulled_ids = defaultdict(list)
        for old in self.parent:
            new = self.winners.get(old.id, old)
            for field, before, after in list(
                zip(Flat._fields, flat(old), flat(new), strict=True)
            )[1:-1]:
                if before is not None and after is None:
                    nulled_ids[new.load_id, field].append(old.id)
        return [(*key, len(ids), min(ids)) for key, ids in nulled_ids.items()]

    def event_version_history(self):
        for event_id, rows in group_by(self.accepted, lambda row: row.id).items():
            versions = []
            for row in {
                row.load_id: row for row in rows if event_id is not None
            }.values():
                if not versions or versions[-1][:6] != row[:6]:
                    versions.append(row)
            for version_no, row in enumerate(versions, 1):
                yield (
                    event_id,
                    version_no,
                    row.load_id,
                    (
                        versions[version_no].load_id
                        if version_no < len(versions)
                        else None
                    ),
                    *flat(row)[1:],
                )

    def event_lookup_by_id(self):
        phases = {"before": self.flat_parent, "after": self.merge_upsert()}
        return [
            (phase, *row)
            for phase, rows in phases.items()
            for row in rows
            if row.id == 1
        ]

    def parent_rollback(self):
        return self.merged(
            typed(row)
            for row in self.accepted_texts
            if row.staged_at < datetime(2025, 2, 26)
        ).flat()

    def views_follow_merge(self):
        for name, predicate in DEFAULT_VIEWS.items():
            ids_before, ids_after = (
                [row.id for row in rows if predicate(row)]
                for rows in (self.parent, self.merge_upsert())
            )
            yield (
                name,
                len(ids_before),
                len(ids_after),
                len({*ids_after} - {*ids_before, None}),
                len({*ids_before} - {*ids_after, None}),
            )

    def stream_view_totals(self):
        for group_key, rows in group_by(
            self.merge_upsert(), lambda row: (row.country, row.event_type)
        ).items():
            amounts = drop_nulls(row.amount for row in rows)
            yield (
                *group_key,
                len(rows),
                len(amounts),
                sum(map(rules.cents, amounts)) / 100 if amounts else None,
            )

    def load_conflict_groups(self):
        groups = []
        for load_id, rows in group_by(self.accepted, lambda row: row.load_id).items():
            load_ids, event_ids = [load_id], set(drop_nulls(row.id for row in rows))
            for overlapping in [
                group for group in groups if not group[1].isdisjoint(event_ids)
            ]:
                groups.remove(overlapping)
                load_ids, event_ids = (
                    load_ids + overlapping[0],
                    overlapping[1] | event_ids,
                )
            groups.append((sorted(load_ids), event_ids))
        return [
            (load_id, load_ids[0], len(load_ids), position)
            for load_ids, _ in groups
            for position, load_id in enumerate(load_ids, 1)
        ]
