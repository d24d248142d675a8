"""Metadata for a batch of files loaded together, and the ledger and run log records it produces."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.quoting import literal
from quayside.operators.attempts import IS_SUCCESS
from quayside.operators.scaling import coalesce_if_small
from quayside.plans.default_views import default_view_names

RESULTS_SCHEMA = """upload_id bigint, object_name string, status string, error string, warning string,
    rows_staged bigint, rows_rejected bigint, inserted bigint, updated bigint, total_rows bigint"""
_COLUMN_TYPES_SCHEMA = (
    "upload_id bigint, columns array<struct<position: int, name: string, type: string>>"
)

# Maps each column name to its inferred type. A duplicated name uses its first occurrence.
_TYPES_BY_NAME = """map_from_entries(transform(
    array_distinct(columns.name),
    name -> struct(name, element_at(columns.type, int(array_position(columns.name, name))))))"""


@dataclass(frozen=True)
class Batch:
    """Batch metadata. It is committed with the table's new rows, so all values must be plain JSON.

    ``folder`` holds per-file results and column types, rejected lines and the validation report.
    """

    table: str
    folder: str
    started_at: str
    completed_at: str
    files_tried: int
    files_loaded: int
    rows_staged: int
    rows_rejected: int
    validated: bool
    poll_no: int | None

    @property
    def duration_seconds(self) -> float:
        started, completed = map(
            datetime.fromisoformat, (self.started_at, self.completed_at)
        )
        return (completed - started).total_seconds()

    @property
    def report_path(self) -> str | None:
        return f"{self.folder}/validation.txt" if self.validated else None

    def results(self, spark: SparkSession) -> DataFrame:
        """Return one row per file, with its status and row counts."""
        return spark.read.schema(RESULTS_SCHEMA).parquet(results_path(self.folder))

    def ledger_entries(self, spark: SparkSession) -> DataFrame:
        loaded_at = f"{literal(datetime.fromisoformat(self.started_at))} AS loaded_at"
        loaded_files = self.results(spark).filter(IS_SUCCESS)
        return loaded_files.selectExpr(
            "object_name", "upload_id", loaded_at, "rows_staged"
        )

    def run_log_documents(self, spark: SparkSession) -> DataFrame:
        """Build one JSON document per file, with its result on success or its error on failure.

        All files in a batch have the same start and end times. The batch duration is allocated
        across them, weighted by line count, so the shares sum to the total duration.
        """
        start = literal(self.started_at)
        end = literal(self.completed_at)
        total_weight = self.files_tried + self.rows_staged + self.rows_rejected
        file_weight = f"1 + IF({IS_SUCCESS}, rows_staged, 0) + rows_rejected"
        share_seconds = f"{self.duration_seconds}D * ({file_weight}) / {total_weight}"
        etl_result = f"""struct(
            {start} AS start_time,
            object_name AS csv_file,
            {literal(self.table)} AS parent_table,
            {_TYPES_BY_NAME} AS schema,
            columns,
            rows_staged,
            rows_rejected,
            warning,
            struct(inserted AS merge_result, updated, total_rows) AS merge_result,
            array({", ".join(map(literal, default_view_names(self.table)))}) AS views_created,
            {literal(self.report_path)} AS validation_report,
            {end} AS end_time,
            {share_seconds} AS duration_seconds)"""
        document = f"""struct(
            object_name AS file, upload_id, {literal(self.folder.rpartition("/")[2])} AS batch_id,
            {literal(self.poll_no)} AS poll_no, status, error,
            {start} AS started_at, {end} AS completed_at, {share_seconds} AS share_seconds,
            IF({IS_SUCCESS}, {etl_result}, NULL) AS etl_result)"""
        results = self.results(spark)
        column_types = spark.read.schema(_COLUMN_TYPES_SCHEMA).parquet(
            column_types_path(self.folder)
        )
        results, column_types = (
            coalesce_if_small(df, self.files_tried) for df in (results, column_types)
        )
        files = results.join(column_types.hint("merge"), "upload_id", "left")
        return files.selectExpr(f"to_json({document}) AS document")

    def __str__(self) -> str:
        return (
            f"loaded {self.files_loaded} of {self.files_tried} files into {self.table}: "
            f"{self.rows_staged} rows staged, {self.rows_rejected} lines rejected, "
            f"{self.duration_seconds:.1f} seconds"
        )


def results_path(batch_folder: str) -> str:
    return f"{batch_folder}/results"


def column_types_path(batch_folder: str) -> str:
    return f"{batch_folder}/column_types"


def rejected_lines_path(batch_folder: str) -> str:
    """Return the Parquet path for a batch's rejected lines. It exists only if there were any."""
    return f"{batch_folder}/rejected_lines"
