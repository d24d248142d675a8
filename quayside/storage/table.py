"""A versioned Parquet table with atomic writes.

Spark can neither MERGE into Parquet nor overwrite a folder it is reading, so every change
writes new folders and then publishes a version that references them. Folders are immutable,
so running queries and earlier versions can read them until those versions expire.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MissingTableError
from quayside.files import Location
from quayside.functions.quoting import literal, quote
from quayside.operators import merge, scaling
from quayside.scratch import Scratch
from quayside.storage.history import QueryHistoryLog
from quayside.storage.journal import Journal
from quayside.storage.layout import RewritePolicy, TableFiles
from quayside.storage.naming import CatalogName
from quayside.storage.versions import Folder, Version

# Key in notes that records the retained versions: all from "first" onward, plus those in "spared".
_RETENTION = "retention"


@dataclass(frozen=True)
class PendingMerge:
    """A change set and the table version it was computed against."""

    changes: merge.ChangeSet
    version: Version


@dataclass(frozen=True)
class MergeResult:
    inserted: int
    updated: int
    total_rows: int


class StoredTable:
    """A single-writer table in a :class:`~quayside.storage.warehouse.Warehouse`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str,
        name: str,
        policy: RewritePolicy,
        query_history: QueryHistoryLog,
    ):
        self.name = name
        self._spark = spark
        self._work = query_history
        self._journal = Journal(spark, f"{folder}/versions")
        self._catalog_name = CatalogName(spark, namespace, name, folder)
        self._files = TableFiles(spark, f"{folder}/data", self._catalog_name, policy)

    # Read operations

    def exists(self) -> bool:
        return bool(self._journal.latest()[1])

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        latest_number, record = self._journal.latest()
        if version_number not in (None, latest_number):
            record = (
                self._journal.read(version_number)
                if self.has_version(version_number)
                else None
            )
        if not record:
            label = (
                self.name
                if version_number is None
                else f"version {version_number} of {self.name}"
            )
            raise MissingTableError(f"{label} does not exist")
        return Version.from_record(record)

    def has_version(self, version_number: int) -> bool:
        """Return whether the version has been published and has not expired."""
        retention = self.notes().get(_RETENTION, {"first": 0, "spared": []})
        return (
            retention["first"] <= version_number <= self._journal.latest()[0]
            or version_number in retention["spared"]
        )

    def notes(self) -> dict:
        """Return the metadata published with the data, or an empty dict if the table is missing."""
        return self._journal.latest()[1].get("notes", {})

    def read(
        self, version_number: int | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Return a snapshot of a version (the current by default), unaffected by later writes."""
        df = self._files.read(self.version(version_number))
        return df if with_origin else df.drop(*merge.LINEAGE_COLUMNS)

    def row_count(self, version_number: int | None = None) -> int:
        recorded_count = self.version(version_number).n_rows
        return (
            self.read(version_number).count()
            if recorded_count is None
            else recorded_count
        )

    # Write operations, which publish a version and are logged in the query history

    def create_if_absent(self, columns: Mapping[str, str]) -> bool:
        """Create an empty table from column names and SQL types, unless it already exists."""
        with self._work.statement(
            f"CREATE TABLE IF NOT EXISTS {self._definition(columns)}"
        ):
            if self.exists():
                return False
            self.publish(self._files.empty(self._empty_draft(columns)))
        return True

    def adopt(self, path: str, columns: Mapping[str, str]) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them.

        The files must store VARIANT columns as JSON strings. Missing columns are read as null.
        """
        sql = f"CREATE OR REPLACE TABLE {self._definition(columns)} LOCATION {literal(path)}"
        with self._work.statement(sql):
            draft = self._empty_draft(columns)
            location = Location(self._spark, path)
            file_schema = draft.stored_columns | dict.fromkeys(
                draft.variant_columns(), "STRING"
            )
            base = Folder(location.absolute(), location.size(), file_schema)
            self.publish(replace(draft, base=base, n_rows=None))

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> int:
        """Create or replace the table from ``df`` and return the row count."""
        with self._work.statement(
            f"CREATE OR REPLACE TABLE {self.name} AS {_build_select_sql(df)}"
        ):
            draft = self._files.with_base(self._empty_draft(dict(df.dtypes)), df)
            self.publish(draft, notes)
        return draft.n_rows

    def append(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Append rows. ``replacing`` is one column of distinct keys to delete from the table."""
        current = self.version()
        key = None if replacing is None else replacing.columns[0]
        replace_clause = f" REPLACE USING ({quote(key)})" if key else ""
        with self._work.statement(
            f"INSERT INTO {self.name}{replace_clause} {_build_select_sql(df)}"
        ):
            if self._files.takes_layer(current, key):
                conformed_df = merge.conform_to_schema(
                    df, current.stored_columns.items()
                )
                draft = replace(_draft_next_version(current), n_rows=None)
                draft = self._files.with_layer(draft, conformed_df, replacing)
            else:
                target_df = self._files.read(current)
                retained_df = (
                    merge.anti_join_keys(target_df, replacing) if key else target_df
                )
                draft = self._files.with_base(
                    _draft_next_version(current), merge.append(retained_df, df), key
                )
            self.publish(draft, notes)

    def upsert(
        self, source_df: DataFrame, key: str, keep: Collection[str] = (), **options
    ) -> MergeResult:
        """Upsert the latest row for each key. ``options`` are passed to :meth:`prepare_merge`."""
        with self.merge_statement(key), Scratch(self._spark) as scratch:
            pending = self.prepare_merge(source_df, key, scratch, **options)
            draft = self.write_merged(pending, keep)
            self.publish(draft)
        return MergeResult(
            pending.changes.inserted, pending.changes.updated, draft.n_rows
        )

    def rollback(self) -> int:
        """Undo the last change without rewriting data and return the restored version number."""
        current = self.version()
        if current.previous is None:
            raise MissingTableError(f"{self.name} has no earlier version")
        with self._work.statement(
            f"RESTORE TABLE {self.name} TO VERSION {current.previous}"
        ):
            restored = self.version(current.previous)
            self.publish(
                replace(restored, number=current.number + 1, notes=current.notes)
            )
        return current.previous

    def drop(self) -> None:
        """Drop the table if it exists. As with any external table, its files are not deleted."""
        if self.exists():
            with self._work.statement(f"DROP TABLE {self.name}"):
                self._journal.add(self.version().number + 1, {})
                self._catalog_name.drop()

    # Maintenance operations, which do not change the table's contents

    def compact(self) -> None:
        """Compact the delta layers added by merges into a new base immediately."""
        draft = self.unchanged()
        if draft.bytes_since_base:
            with self._work.statement(
                f"INSERT OVERWRITE {self.name} SELECT * FROM {self.name}"
            ):
                self.publish(self._files.compacted(draft))

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the folders referenced only by versions older than the last ``keep_versions``.

        Intended for a retention job. Adopted files are not owned by the table and are never listed.
        """
        end = self._journal.latest()[0] + 1
        return self._folders_outside(range(end - max(keep_versions, 1), end))

    def expire(self, keep_versions: int) -> list[str]:
        """Expire all but the last ``keep_versions`` snapshots.

        Compactions and metadata-only versions do not count as new snapshots. The expiry is
        published before any folder is deleted, so an interruption cannot break readers. Only
        folders written by this process are deleted; the rest are returned for a retention job.
        """
        retained = [self.version()]
        while len(retained) < keep_versions and retained[-1].previous is not None:
            if not self.has_version(retained[-1].previous):
                break
            retained.append(self.version(retained[-1].previous))
        retained_numbers = [version.number for version in retained]
        self.publish(
            self.unchanged(),
            {
                _RETENTION: {
                    "first": retained_numbers[0],
                    "spared": retained_numbers[1:],
                }
            },
        )
        unused_paths = self._folders_outside(retained_numbers)
        return [path for path in unused_paths if not self._files.remove_if_own(path)]

    # Individual merge steps, for jobs that run their own logic between them

    def merge_statement(self, key: str) -> AbstractContextManager:
        """Return a context manager that logs its block as a single MERGE into this table."""
        return self._work.statement(
            f"MERGE INTO {self.name} AS target USING source "
            f"ON target.{quote(key)} = source.{quote(key)} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )

    def prepare_merge(
        self,
        source_df: DataFrame,
        key: str,
        scratch: Scratch,
        order: Sequence[str] = merge.LINEAGE_COLUMNS,
        newer_only: bool = False,
        convert: Callable[[DataFrame], DataFrame] | None = None,
        keyless: DataFrame | None = None,
    ) -> PendingMerge:
        """Compute the change set for ``source_df``. ``convert`` is applied after deduplication.

        Only the key column is read from the target, plus the lineage columns with ``newer_only``.
        Pass the null-key source rows as ``keyless`` if they are cheaper to read than all rows.
        """
        current = self.version()
        target_df = self._contested_rows(
            current, source_df, key, scratch, keyless_too=newer_only
        )
        resolved_df = merge.resolve_changes(
            source_df, target_df, key, order, newer_only, keyless
        )
        changes = merge.ChangeSet.store(
            convert(resolved_df) if convert else resolved_df, key, scratch
        )
        return PendingMerge(changes, current)

    def overwritten_rows(self, pending: PendingMerge) -> DataFrame:
        """Return the target rows that the merge will overwrite."""
        changes = pending.changes
        version = pending.version
        if changes.has_few_keys:
            return changes.matched_rows(self._files.read(version))
        return changes.matched_rows(
            self._files.read_around(version, changes.updated_keys())
        )

    def write_merged(
        self, pending: PendingMerge, keep: Collection[str] = ()
    ) -> Version:
        """Write the merge result and return its draft. Matched rows retain ``keep`` columns."""
        changes = pending.changes
        current = pending.version
        if not self._files.takes_layer(current, changes.key):
            merged_df = changes.apply_to(
                self._files.read(current, whole_rows=True), keep
            )
            # Reuse the hot keys: the change set counted all target keys, and new keys are unique.
            return self._files.with_base(
                _draft_next_version(current), merged_df, changes.key, changes.hot_keys
            )

        n_rows = self.row_count(current.number) + changes.inserted
        hot_keys = tuple({*current.hot_keys, *changes.hot_keys})
        draft = replace(_draft_next_version(current), n_rows=n_rows, hot_keys=hot_keys)
        schema = current.stored_columns.items()
        if not changes.updated:
            return self._files.with_layer(
                draft, merge.conform_to_schema(changes.rows, schema), None
            )
        # Read hot-key rows from the target; otherwise a single task would generate all of them.
        if (
            changes.replace_whole_rows(current.stored_columns, keep)
            and not changes.hot_keys
        ):
            merged_df = merge.conform_to_schema(changes.once_per_match(), schema)
        else:
            # Prune the columns that will be overwritten so they are not read.
            matched_df = self.overwritten_rows(pending).drop(
                *changes.overwritten_columns(keep)
            )
            merged_df = changes.apply_to(
                merge.conform_to_schema(matched_df, schema), keep
            )
        return self._files.with_layer(draft, merged_df, changes.updated_keys())

    def unchanged(self) -> Version:
        """Return a draft of the current data for metadata-only updates. Rollback skips it."""
        current = self.version()
        return replace(current, number=current.number + 1)

    def publish(self, draft: Version, notes: dict | None = None) -> None:
        """Commit a draft as the current version. Fails if the table changed since its creation."""
        version = replace(draft, notes=draft.notes | (notes or {}))
        self._journal.add(version.number, asdict(version))
        self._catalog_name.point_to(version)
        # Keep the previous version in the catalog for queries that are still being analysed.
        self._catalog_name.release_all_but(
            [version, *self._versions([version.number - 1])]
        )

    def attach(self) -> None:
        """Register the table in this session's catalog."""
        self._catalog_name.point_to(self.version())

    def _versions(self, version_numbers: Iterable[int]) -> list[Version]:
        records = (
            self._journal.read(number) for number in version_numbers if number >= 0
        )
        return [Version.from_record(record) for record in records if record]

    def _folders_outside(self, retained_numbers: Iterable[int]) -> list[str]:
        def get_folder_paths(version_numbers: Iterable[int]) -> set[str]:
            return {
                folder.path
                for version in self._versions(version_numbers)
                for folder in version.folders
            }

        unused_paths = get_folder_paths(
            range(self._journal.latest()[0] + 1)
        ) - get_folder_paths(retained_numbers)
        managed_paths = (
            path for path in unused_paths if path.startswith(f"{self._files.folder}/")
        )
        return sorted(
            path for path in managed_paths if Location(self._spark, path).exists()
        )

    def _definition(self, columns: Mapping[str, str]) -> str:
        columns_ddl = ", ".join(
            f"{quote(name)} {sql_type}" for name, sql_type in columns.items()
        )
        return f"{self.name} ({columns_ddl})"

    def _empty_draft(self, columns: Mapping[str, str]) -> Version:
        latest_number, record = self._journal.latest()
        if not record:
            return Version(latest_number + 1, dict(columns))
        return Version(
            latest_number + 1,
            dict(columns),
            previous=latest_number,
            notes=record["notes"],
        )

    def _contested_rows(
        self,
        current: Version,
        source_df: DataFrame,
        key: str,
        scratch: Scratch,
        keyless_too: bool,
    ) -> DataFrame:
        """Return a superset of the target rows that match a source key.

        With ``keyless_too``, also include null-key target rows from the loads in the source.
        A large table is filtered without shuffling it, using a broadcast or bucketed join.
        """
        target_df = self._files.read(current)
        if not self._files.takes_layer(current, key):
            return target_df
        distinct_keys_df = source_df.select(quote(key)).distinct()
        keys_df, key_stats = scratch.store_measured(
            distinct_keys_df, **scaling.key_size_aggregates(F.col(quote(key)))
        )
        if scaling.can_broadcast(**key_stats):
            matched_df = merge.semi_join_keys(target_df, F.broadcast(keys_df))
        else:
            matched_df = self._files.read_around(current, keys_df).filter(
                F.isnotnull(quote(key))
            )
        if not keyless_too:
            return matched_df
        load_id = F.col(merge.LINEAGE_COLUMNS[0])
        in_source_load_range = load_id.between(
            *source_df.agg(F.min(load_id), F.max(load_id)).first()
        )
        return matched_df.union(
            target_df.filter(F.isnull(quote(key)) & in_source_load_range)
        )


def _build_select_sql(df: DataFrame) -> str:
    return f"SELECT {', '.join(map(quote, df.columns))} FROM source"


def _draft_next_version(version: Version) -> Version:
    """Return a draft of the next version, with ``version`` as its rollback target."""
    return replace(version, number=version.number + 1, previous=version.number)
