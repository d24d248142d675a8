"""Parse the watcher's JSON run logs into a typed table of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.conversions import to_timestamp
from quayside.functions.json_values import (
    extract_field,
    extract_field_text,
    strict_json,
)
from quayside.operators.scaling import with_pushdown_barrier
from quayside.session import configure

# Run log schema: maps each column name to its JSON path and SQL type.
SCHEMA = {
    "file": ("$.file", "STRING"),
    "status": ("$.status", "STRING"),
    "started_at": ("$.started_at", "TIMESTAMP_NTZ"),
    "completed_at": ("$.completed_at", "TIMESTAMP_NTZ"),
    "error": ("$.error", "STRING"),
    "rows_staged": ("$.etl_result.rows_staged", "BIGINT"),
    "inserted": ("$.etl_result.merge_result.merge_result", "BIGINT"),
    "total_rows": ("$.etl_result.merge_result.total_rows", "BIGINT"),
    "duration_seconds": ("$.etl_result.duration_seconds", "DOUBLE"),
    "share_seconds": ("$.share_seconds", "DOUBLE"),
}
REQUIRED_COLUMNS = ("file", "status", "started_at", "completed_at")
IS_READABLE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read each JSON file in a directory as one row with ``upload_id`` and ``body``."""
    files_df = configure(spark).read.text(
        log_dir, wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS upload_id", "value AS body"
    )


def parse_logs(logs_df: DataFrame) -> DataFrame:
    """Parse logs into ``SCHEMA`` columns and a ``digest``. Only invalid logs keep ``body``."""
    fields_sql = ", ".join(
        f"{_extract_field_sql(*SCHEMA[name])} AS {name}" for name in SCHEMA
    )
    documents_df = with_pushdown_barrier(logs_df, "document", strict_json("body"))
    return (
        with_pushdown_barrier(documents_df, "run", f"struct({fields_sql})")
        .select(
            "upload_id", "run.*", F.unhex(F.sha2("body", 256)).alias("digest"), "body"
        )
        .withColumn("body", F.when(~F.expr(IS_READABLE), F.col("body")))
    )


def runs(parsed_df: DataFrame) -> DataFrame:
    """Return the valid logs, deduplicated by body digest and keeping the lowest ``upload_id``."""
    return (
        parsed_df.filter(IS_READABLE)
        .groupBy("digest", *SCHEMA)
        .agg(F.min("upload_id").alias("upload_id"))
        .select("upload_id", *SCHEMA)
    )


def filter_unreadable_logs(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid logs, listing their missing or malformed required fields in ``lacks``."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS)
    )
    return parsed_df.filter(~F.expr(IS_READABLE)).select(
        "upload_id", "body", missing_fields.alias("lacks")
    )


def _extract_field_sql(json_path: str, sql_type: str) -> str:
    """Build a SQL expression that extracts a typed JSON field.

    A value of the wrong JSON type yields null, whereas Spark's JSON reader would coerce it.
    """
    field_sql = extract_field("document", json_path)
    if sql_type == "TIMESTAMP_NTZ":
        return to_timestamp(extract_field_text("document", json_path))
    if sql_type == "DOUBLE":
        return f"try_cast(to_json({field_sql}) AS DOUBLE)"
    return f"IF(schema_of_variant({field_sql}) = '{sql_type}', try_cast({field_sql} AS {sql_type}), NULL)"
