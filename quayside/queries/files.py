"""Queries on the landing area and the raw contents of event files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import discovery, duplicates, staging
from quayside.plans import stage
from quayside.queries.common import read_logged_runs, open_ledger
from quayside.scratch import Scratch
from quayside.sources.dataset import read_table, read_to_parse
from quayside.storage.warehouse import Warehouse


def csv_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the event files as six string columns, skipping headers and malformed lines.

    Returns one row per well-formed data line, with its upload and line number. Null tokens become
    null. Values are not trimmed or cast, so an invalid id or date does not reject a line here.
    """
    warehouse = Warehouse.temporary(spark)
    stage.stage_lines(warehouse, read_to_parse(spark, data_dir, "event_lines"))
    return warehouse.read(stage.STAGING_TABLE)


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined during staging, with a reason so senders can fix them.

    The reason is 'bad_quoting', 'too_few_fields' or 'too_many_fields'. Every non-empty line after
    the header ends up either here or in the staging table.
    """
    warehouse = Warehouse.temporary(spark)
    stage.stage_lines(
        warehouse, read_to_parse(spark, data_dir, "event_lines"), quarantine=True
    )
    return warehouse.read(stage.QUARANTINE_TABLE)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether loading each event file by position would misalign columns or drop its first row.

    The header status is 'ok', 'reordered', 'other_names', 'other_width' or 'unreadable'.
    Loading ignores headers, so this is the only place where header problems are detected.
    """
    return staging.check_headers(read_table(spark, data_dir, "event_lines"))


def bucket_listing(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("", "archive/", "logs/"),
) -> DataFrame:
    """List the landing area under each prefix, one level deep, with object counts and sizes.

    Only the latest upload of each object is counted. Nested objects are aggregated into one entry
    for their folder.
    """
    return discovery.list_entries(
        read_table(spark, data_dir, "bucket_uploads"), prefixes
    )


def new_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event files that are not yet in the ledger.

    Returns one row per top-level ``.csv`` name, with its latest upload. These are the files the
    next poll would try to load. A missing ledger is treated as empty.
    """
    ledger = open_ledger(Warehouse.temporary(spark), data_dir)
    return discovery.new_files(
        read_table(spark, data_dir, "bucket_uploads"), ledger.entries()
    )


def missed_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-uploaded after being loaded, which a default poll never picks up.

    Returns one row per file in the ledger with uploads after the start of its last successful
    run, including the count of those uploads and the latest one.
    """
    return discovery.missed_reuploads(
        read_table(spark, data_dir, "bucket_uploads"),
        read_table(spark, data_dir, "processed_files"),
        read_logged_runs(spark, data_dir),
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the content of an earlier upload.

    Headers and empty lines are ignored; all other lines must be equal and in the same order. Each
    duplicate references the lowest upload id with that content.
    """
    return duplicates.duplicate_uploads(
        read_table(spark, data_dir, "event_lines"), Scratch(spark)
    )
