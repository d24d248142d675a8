"""The append-only run log of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.files import Location
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from quayside.storage.warehouse import Warehouse

_ATTEMPT_SCHEMA = """
    file string, upload_id bigint, poll_no int, status string, error string,
    started_at timestamp_ntz, completed_at timestamp_ntz,
    etl_result struct<
        columns: array<struct<position: int, name: string, type: string>>,
        rows_staged: bigint,
        rows_rejected: bigint,
        merge_result: struct<merge_result: bigint, updated: bigint, total_rows: bigint>,
        duration_seconds: double>"""


class RunLog:
    """A JSON Lines log with one document per file load attempt.

    Crash recovery may append a batch twice, so identical documents count as one attempt.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._work = warehouse.work
        self._folder = f"{warehouse.root}/run_log"

    def append(self, documents_df: DataFrame) -> None:
        with self._work.statement(
            "INSERT INTO run_log SELECT to_json(attempt) FROM source"
        ):
            documents_df.write.mode("append").text(self._folder)

    def documents(self) -> DataFrame:
        """Return the raw documents in the schema expected by :mod:`quayside.sources.run_logs`."""
        if not Location(self._spark, self._folder).exists():
            return create_local_df(self._spark, [], SCHEMAS["run_logs"])
        lines_df = self._spark.read.text(self._folder)
        return lines_df.select(
            F.xxhash64("value").alias("upload_id"), F.col("value").alias("body")
        )

    def attempts(self) -> DataFrame:
        """Return one row per attempt, with its upload and, if the load succeeded, row counts."""
        parsed_df = (
            self.documents()
            .select(F.from_json("body", _ATTEMPT_SCHEMA).alias("attempt"))
            .distinct()
        )
        return parsed_df.select("attempt.*").selectExpr(
            "poll_no",
            "file AS object_name",
            "upload_id",
            "status",
            "error",
            "etl_result.rows_staged",
            "etl_result.rows_rejected",
            "etl_result.merge_result.merge_result AS inserted",
            "etl_result.merge_result.updated",
            "etl_result.merge_result.total_rows",
            "started_at",
            "completed_at",
            "etl_result.duration_seconds",
            "etl_result.columns",
        )
