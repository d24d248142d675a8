"""Batch load job: stage landed event files, upsert them by id, deploy the views and validate."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.files import Location
from quayside.functions.conversions import to_integer
from quayside.functions.quoting import literal
from quayside.operators import attempts, detection, scaling, staging
from quayside.operators.scaling import (
    SORT_INDEX,
    SortedRows,
    join_file_metadata,
    coalesce_if_small,
)
from quayside.plans import validation
from quayside.plans.batch import (
    Batch,
    column_types_path,
    rejected_lines_path,
    results_path,
)
from quayside.plans.default_views import deploy_default_views
from quayside.scratch import Scratch
from quayside.session import run_concurrently, utc_now
from quayside.sources.landing import (
    ORDER_BY_NAME,
    LandingSource,
    LandingFolder,
    build_upload_queue,
)
from quayside.storage.logs import RunLog
from quayside.storage.versions import Version
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StagedBatch:
    """A batch whose files have been read and validated. ``lines`` holds the parsed lines.

    ``unusual_lines`` is the subset of headers, rejected lines and rows with a null id. Several
    steps need only that subset, so keeping it separately avoids a full scan of ``lines``.
    """

    lines: DataFrame
    unusual_lines: DataFrame
    attempts: DataFrame
    n_ranges: int
    totals: dict[str, int]

    def accepted_rows(self) -> DataFrame:
        """Return the staged rows of successful files, with the typed id and file sort index."""
        return self._accepted(self.lines)

    def keyless_rows(self) -> DataFrame:
        """Return the subset of :meth:`accepted_rows` with a null id."""
        return self._accepted(self.unusual_lines.filter(F.isnull(attempts.TYPED_KEY)))

    def _accepted(self, lines: DataFrame) -> DataFrame:
        successful_files_df = self.attempts.filter(attempts.IS_SUCCESS).select(
            "upload_id", SORT_INDEX
        )
        staged_df = staging.filter_staged_rows(lines).drop(events.KEY_COLUMN)
        keyed_df = staged_df.withColumnRenamed(attempts.TYPED_KEY, events.KEY_COLUMN)
        return join_file_metadata(
            keyed_df, successful_files_df, ["upload_id"], self.totals["files_loaded"]
        )


class LoadJob:
    """Loads event files into one table. Each file is loaded atomically.

    A batch runs in two phases. :meth:`merge` commits the new rows together with a
    :class:`Batch` record; :meth:`finish` depends only on that record and is safe to retry.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str = events.PARENT_TABLE,
        validate: bool = True,
        name: str = "load",
    ):
        self.table = warehouse.table(table)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._validate = validate
        self._name = name

    def run(self, landing: LandingSource, uploads: DataFrame) -> Batch | None:
        """Load the given uploads from the landing area. Return None if there are no uploads."""
        batch = self.merge(landing, uploads)
        if batch:
            self.finish(batch)
        return batch

    def merge(
        self,
        landing: LandingSource,
        uploads: DataFrame,
        poll_no: int | None = None,
        names_repeat: bool = False,
        notes: dict | None = None,
    ) -> Batch | None:
        """Stage, validate and merge the uploads. Staged data is cleaned up even on failure.

        If ``names_repeat`` is set, uploads of a file name after its first successful one are
        skipped. ``notes`` are committed together with the rows.
        """
        started_at, work = utc_now(), self._warehouse.work
        batch_dir = f"{self._warehouse.root}/batches/{uuid4().hex}"
        with Scratch(self._spark) as scratch:
            with work.statement(f"LIST {literal(landing.prefix)}"):
                queue = build_upload_queue(uploads, landing.order, scratch)
            if not queue.n_rows:
                return None
            column_list = ", ".join(events.COLUMNS)
            with work.statement(
                f"COPY INTO staging ({column_list}) FROM {queue.n_rows} files"
            ):
                staged = _stage_batch(landing, queue, names_repeat, scratch)
            self.table.create_if_absent(events.TABLE_COLUMNS)
            with self.table.merge_statement(events.KEY_COLUMN):
                write_tasks = [
                    lambda: self._write_merged(staged, batch_dir, scratch),
                    lambda: _write_column_types(staged, batch_dir),
                    lambda: _write_rejects(staged, batch_dir),
                ]
                pending_version = run_concurrently(self._spark, write_tasks)[0]

        batch = Batch(
            self.table.name,
            batch_dir,
            started_at.isoformat(),
            utc_now().isoformat(),
            **staged.totals,
            validated=self._validate,
            poll_no=poll_no,
        )
        self.table.publish(pending_version, {self._name: asdict(batch)} | (notes or {}))
        log.info("%s", batch)
        return batch

    def finish(self, batch: Batch) -> None:
        """Deploy the default views, validate, and log every load attempt of a committed batch."""

        def deploy_and_validate() -> None:
            deploy_default_views(self._warehouse.views, batch.table)
            if batch.validated:
                report = validation.validate(self._warehouse, batch.table)
                Location(self._spark, batch.report_path).create_text(str(report))

        def log_attempts() -> None:
            RunLog(self._warehouse).append(batch.run_log_documents(self._spark))

        run_concurrently(self._spark, [deploy_and_validate, log_attempts])

    def last_batch(self) -> Batch | None:
        """Return the latest batch committed to the table under this job name, if any."""
        batch_metadata = self.table.notes().get(self._name)
        return Batch(**batch_metadata) if batch_metadata else None

    def _write_merged(
        self, staged: _StagedBatch, batch_dir: str, scratch: Scratch
    ) -> Version:
        """Write the merged table and the per-file results, and return the uncommitted version."""
        if not staged.totals["rows_staged"]:
            results_df = attempts.empty_file_results(
                staged.attempts, self.table.row_count()
            )
            results_df.write.parquet(results_path(batch_dir))
            return self.table.unchanged()

        accepted_df = staged.accepted_rows()
        pending_merge = self.table.prepare_merge(
            staging.with_lineage_columns(accepted_df, "upload_id"),
            events.KEY_COLUMN,
            scratch,
            order=[SORT_INDEX, "_line_no"],
            convert=staging.typed_rows,
            keyless=staging.with_lineage_columns(staged.keyless_rows(), "upload_id"),
        )
        pending_version = self.table.write_merged(pending_merge)
        rows_before = pending_version.n_rows - pending_merge.changes.inserted
        results_df = attempts.compute_file_results(
            staged.attempts,
            staged.n_ranges,
            accepted_df,
            pending_merge.changes,
            rows_before,
        )
        results_df.write.parquet(results_path(batch_dir))
        return pending_version


def load_files(
    warehouse: Warehouse,
    path: str,
    table: str = events.PARENT_TABLE,
    validate: bool = True,
    multiline: bool = True,
) -> Batch | None:
    """Load one CSV file, or a directory's ``.csv`` and ``.csv.gz`` files in name order."""
    landing = LandingFolder(
        warehouse.spark, path, order=ORDER_BY_NAME, multiline=multiline
    )
    return LoadJob(warehouse, table, validate).run(landing, landing.csv_files())


def _stage_batch(
    landing: LandingSource, queue: SortedRows, names_repeat: bool, scratch: Scratch
) -> _StagedBatch:
    """Read and parse the files and cast their ids once, materializing the result for reuse."""
    parsed_df = staging.parse_lines(landing.read(queue))
    keyed_df = parsed_df.withColumn(
        attempts.TYPED_KEY, F.expr(to_integer(events.KEY_COLUMN))
    )
    lines, line_metrics = scratch.store_measured(keyed_df, n_rows=F.count("*"))
    lines = coalesce_if_small(lines, **line_metrics)
    header_or_null_key_df = lines.filter(
        F.expr(staging.IS_HEADER) | F.isnull(attempts.TYPED_KEY)
    )
    if line_metrics["n_rows"] > scaling.FEW_ROWS:
        header_or_null_key_df = scratch.store(header_or_null_key_df)
    attempts_df = attempts.validate_uploads(
        coalesce_if_small(queue.rows, queue.n_rows), lines
    )
    is_loaded = F.expr(attempts.IS_SUCCESS)
    rows_loaded = F.when(is_loaded, F.col("rows_staged")).otherwise(0)
    attempts_df, totals = scratch.store_measured(
        (
            attempts.drop_attempts_after_success(scratch.store(attempts_df))
            if names_repeat
            else attempts_df
        ),
        files_tried=F.count("*"),
        files_loaded=F.count_if(is_loaded),
        rows_staged=F.sum(rows_loaded),
        rows_rejected=F.sum("rows_rejected"),
    )
    attempts_df = coalesce_if_small(attempts_df, totals["files_tried"])
    return _StagedBatch(
        lines, header_or_null_key_df, attempts_df, queue.n_ranges, totals
    )


def _write_rejects(staged: _StagedBatch, batch_dir: str) -> None:
    if staged.totals["rows_rejected"]:
        staging.filter_rejected_lines(staged.unusual_lines).write.parquet(
            rejected_lines_path(batch_dir)
        )


def _write_column_types(staged: _StagedBatch, batch_dir: str) -> None:
    """Record each file's inferred types to track schema drift. They do not affect the load."""
    column_types_df = detection.infer_parsed_file_schemas(
        staged.lines, events.COLUMNS, staged.unusual_lines
    )
    column_types_df.write.parquet(column_types_path(batch_dir))
