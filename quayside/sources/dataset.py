"""Read a dataset: one deployment's files, tables and logs, exported as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.files import Location
from quayside.operators.scaling import repartition_small_input
from quayside.session import configure

SCHEMAS = {
    # All uploads to the landing zone, and the lines of the uploaded event files.
    "bucket_uploads": (
        "upload_id bigint, object_name string, uploaded_at timestamp_ntz, size_bytes bigint"
    ),
    "event_lines": "upload_id bigint, line_no bigint, line string",
    # Lines of CSV exports with other schemas, and the binary content of gzipped event files.
    "feed_lines": "file_id bigint, table_name string, line_no bigint, line string",
    "stage_files": "file_name string, content binary",
    # Uncompressed event files from a bucket with subdirectories, and other watchers' ledgers.
    "landed_files": "file_id bigint, object_name string, uploaded_at timestamp_ntz, content binary",
    "ledger_documents": "ledger_id bigint, body string",
    # Loads staged as raw strings, and the target table they will be merged into.
    "staging_events": (
        "load_id bigint, line_no bigint, staged_at timestamp_ntz, id string, name string, "
        "country string, event_type string, event_date string, event_metadata string"
    ),
    "parent_events": (
        "id bigint, name string, country string, event_type string, event_date date, "
        "event_metadata string"
    ),
    # A second table with a JSON column, for views over a source other than the event table.
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    # The watcher's processed-file ledger and run logs, the query history, and view tool requests.
    "processed_files": "object_name string",
    "run_logs": "upload_id bigint, body string",
    "query_history": (
        "query_id bigint, query_text string, query_tag string, start_time timestamp_ntz, "
        "total_elapsed_time bigint"
    ),
    "view_requests": (
        "request_id bigint, requested_at timestamp_ntz, command string, view_name string, "
        "source_table string, filter_text string, flatten_json boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_to_parse(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small, so that downstream parsing uses all cores."""
    size_bytes = Location(spark, table_path(data_dir, name)).size()
    return repartition_small_input(read_table(spark, data_dir, name), size_bytes)
