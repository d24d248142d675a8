"""The ledger in which the watcher tracks the names of loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.files import Location
from quayside.operators.discovery import get_last_load_times, filter_not_in_ledger
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sources.name_lists import read_names
from quayside.storage.warehouse import Warehouse

LEDGER_TABLE = "PROCESSED_FILES"

# Imported entries may have only object_name populated.
COLUMNS = {
    "object_name": "STRING",
    "upload_id": "BIGINT",
    "loaded_at": "TIMESTAMP_NTZ",
    "rows_staged": "BIGINT",
}


class Ledger:
    """Tracks processed files. A missing ledger is treated as empty; an unreadable one raises."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse.table(LEDGER_TABLE)

    def entries(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return create_local_df(
            self._spark, [], ", ".join(map(" ".join, COLUMNS.items()))
        )

    def notes(self) -> dict:
        return self._table.notes()

    def mark(self, loaded_df: DataFrame, notes: dict | None = None) -> None:
        """Upsert entries. Expects one row per ``object_name``; other ``COLUMNS`` are optional."""
        self._table.create_if_absent(COLUMNS)
        self._table.append(
            loaded_df, replacing=loaded_df.select("object_name"), notes=notes
        )

    def add_notes(self, notes: dict) -> None:
        """Publish metadata notes without writing any entries."""
        self._table.create_if_absent(COLUMNS)
        self._table.publish(self._table.unchanged(), notes)

    def adopt(self, path: str) -> None:
        """Initialize from a Parquet table of distinct ``object_name`` values, if it exists."""
        if Location(self._spark, path).exists():
            self._table.adopt(path, COLUMNS)

    def import_json(self, path: str) -> None:
        """Import file names from a JSON array. If the file is invalid, raise and import nothing."""
        file_rows = [(0, Location(self._spark, path).absolute())]
        report_df = self.import_files(
            create_local_df(self._spark, file_rows, "ledger_id bigint, uri string")
        )
        if rejected_row := report_df.filter("status = 'refused'").first():
            raise QuaysideError(f"{path} was not imported: {rejected_row.damage}")

    def import_files(self, files_df: DataFrame) -> DataFrame:
        """Import file names from the JSON ledger at each ``uri``, as if in ``ledger_id`` order.

        Returns one row with ``status`` "imported" per document and name, where ``added`` indicates
        whether that document added the name. Every other document has a single row: "empty" (which
        includes missing files) or "refused", with the error in ``damage``. Refused documents add
        no names.
        """
        scratch = Scratch(self._spark)
        parsed_df = scratch.store(read_names(files_df))
        documents_df = parsed_df.filter("object_name IS NULL").select(
            "ledger_id", "damage"
        )
        rejected_df = documents_df.filter("damage IS NOT NULL")
        names_df = parsed_df.filter("object_name IS NOT NULL").join(
            rejected_df, "ledger_id", "left_anti"
        )
        names_df = scratch.store(names_df.select("ledger_id", "object_name").distinct())
        first_seen_df = names_df.groupBy("object_name").agg(
            F.min("ledger_id").alias("ledger_id")
        )
        new_df = scratch.store(
            filter_not_in_ledger(first_seen_df, self.entries()).withColumn(
                "added", F.lit(True)
            )
        )
        self.mark(new_df.select("object_name"))

        imported_df = names_df.join(new_df, ["ledger_id", "object_name"], "left")
        not_imported_df = documents_df.join(
            names_df.select("ledger_id").distinct(), "ledger_id", "left_anti"
        )
        status_expr = """CASE WHEN object_name IS NOT NULL THEN 'imported'
            WHEN damage IS NULL THEN 'empty' ELSE 'refused' END AS status"""
        return imported_df.unionByName(
            not_imported_df, allowMissingColumns=True
        ).selectExpr(
            "ledger_id",
            "object_name",
            status_expr,
            "added IS NOT NULL AS added",
            "damage",
        )

    def rebuild(self, runs_df: DataFrame, add_names: bool = True) -> None:
        """Overwrite the ledger with its entries backfilled from successful runs.

        A missing load time is set to the start of the file's latest successful run. With
        ``add_names``, successfully loaded files that are not in the ledger are also added.
        """
        join_type = "full" if add_names else "left"
        joined_df = self.entries().join(
            get_last_load_times(runs_df), "object_name", join_type
        )
        backfilled_df = joined_df.withColumn(
            "loaded_at", F.coalesce("loaded_at", "last_loaded_at")
        )
        self._table.overwrite(backfilled_df.select(*COLUMNS))

    def clear(self) -> None:
        """Truncate the ledger so that the next poll reloads every file."""
        if self._table.exists():
            self._table.overwrite(self.entries().filter("false"))
