"""Shared setup and read helpers for the queries."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.sources import run_logs
from quayside.sources.dataset import read_table, read_to_parse, table_path
from quayside.sources.landing import UploadLog
from quayside.storage.ledger import Ledger
from quayside.storage.warehouse import Warehouse

# Dataset export timestamp, used as the default as-of time for reports.
EXPORTED_AT = datetime(2025, 3, 1)


def open_warehouse(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    """Create a temporary warehouse with a zero-copy clone of the dataset's event table."""
    warehouse = Warehouse.temporary(spark, **options)
    events_path = table_path(data_dir, "parent_events")
    warehouse.table(events.PARENT_TABLE).adopt(events_path, events.TABLE_COLUMNS)
    return warehouse


def open_ledger(warehouse: Warehouse, data_dir: str) -> Ledger:
    """Initialize the warehouse's ledger from the dataset, or empty if the dataset has none."""
    ledger = Ledger(warehouse)
    ledger.adopt(table_path(data_dir, "processed_files"))
    return ledger


def open_upload_log(spark: SparkSession, data_dir: str) -> UploadLog:
    """Return a landing source backed by the dataset's uploads."""
    return UploadLog(
        partial(read_table, spark, data_dir, "bucket_uploads"),
        partial(read_to_parse, spark, data_dir, "event_lines"),
    )


def parent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's event table and parse its metadata."""
    return events.parse_metadata(read_to_parse(spark, data_dir, "parent_events"))


def read_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dataset's run logs into runs, skipping malformed logs."""
    return run_logs.runs(
        run_logs.parse_logs(read_to_parse(spark, data_dir, "run_logs"))
    )


def format_result(df: DataFrame) -> DataFrame:
    """Lowercase the column names and serialize VARIANT columns to JSON strings."""
    return events.variants_to_json(df.toDF(*map(str.lower, df.columns)))


def read_flat_events(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's event table by name and flatten it."""
    return format_result(events.flatten(warehouse.read(events.PARENT_TABLE)))
