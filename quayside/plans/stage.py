"""Standalone staging jobs: load files into a raw staging table and quarantine invalid input."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from quayside.operators import staging
from quayside.scratch import Scratch
from quayside.session import run_concurrently
from quayside.sources import run_logs
from quayside.sources.landing import LandingFolder, read_files
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_TABLE = "STAGING_EVENTS"
QUARANTINE_TABLE = "REJECTED_LINES"
DAMAGED_FILES_TABLE = "DAMAGED_FILES"
RUNS_TABLE = "RUNS"
UNREADABLE_LOGS_TABLE = "UNREADABLE_RUN_LOGS"


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, quarantine: bool = False
) -> int:
    """Overwrite the staging table with the well-formed lines, and return the row count.

    If ``quarantine`` is set, also overwrite the quarantine table with the malformed lines.
    """
    parsed_df = staging.parse_lines(lines)
    dfs_by_table = {STAGING_TABLE: staging.filter_staged_rows(parsed_df)}
    if quarantine:
        dfs_by_table[QUARANTINE_TABLE] = staging.filter_rejected_lines(parsed_df)
    return _replace_tables(warehouse, dfs_by_table)[STAGING_TABLE]


def stage_archives(warehouse: Warehouse, folder: str) -> int:
    """Overwrite the staging table from a directory's ``.csv.gz`` files, and return the row count.

    Corrupt and empty files produce no rows and are recorded in ``DAMAGED_FILES_TABLE``.
    """
    with Scratch(warehouse.spark) as scratch:
        contents = read_files(
            LandingFolder(warehouse.spark, folder), scratch, [".csv.gz"]
        )
        records_df = contents.lines.selectExpr(
            "object_name AS file_name", "line_no", "line"
        )
        dfs_by_table = {
            STAGING_TABLE: staging.filter_staged_rows(staging.parse_lines(records_df)),
            DAMAGED_FILES_TABLE: contents.damaged.withColumnRenamed(
                "object_name", "file_name"
            ),
        }
        row_counts = _replace_tables(warehouse, dfs_by_table)
    if n_corrupt := row_counts[DAMAGED_FILES_TABLE]:
        log.warning(
            "%d damaged files were left out; see %s", n_corrupt, DAMAGED_FILES_TABLE
        )
    return row_counts[STAGING_TABLE]


def stage_run_logs(warehouse: Warehouse, logs: DataFrame) -> int:
    """Overwrite the runs table, quarantine unparseable logs, and return the number of runs."""
    with Scratch(warehouse.spark) as scratch:
        parsed_df = scratch.store(run_logs.parse_logs(logs))
        dfs_by_table = {
            RUNS_TABLE: run_logs.runs(parsed_df),
            UNREADABLE_LOGS_TABLE: run_logs.filter_unreadable_logs(parsed_df),
        }
        return _replace_tables(warehouse, dfs_by_table)[RUNS_TABLE]


def _replace_tables(
    warehouse: Warehouse, dfs_by_table: dict[str, DataFrame]
) -> dict[str, int]:
    write_tasks = [
        partial(warehouse.table(name).overwrite, df)
        for name, df in dfs_by_table.items()
    ]
    row_counts = dict(
        zip(dfs_by_table, run_concurrently(warehouse.spark, write_tasks), strict=True)
    )
    for name, n_rows in row_counts.items():
        log.info("%s now has %d rows", name, n_rows)
    return row_counts
