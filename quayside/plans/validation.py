"""Post-load validation checks. Failures are reported but do not fail the load."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from quayside import events
from quayside.errors import SPARK_ERRORS, format_error
from quayside.operators.quality import check_variant_health
from quayside.plans.default_views import default_view_names
from quayside.session import run_concurrently, count_in_one_job, create_local_df
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

UNREADABLE_ROW_COUNT = -1
REPORT_SAMPLE_ROWS = 3


class RowCount(NamedTuple):
    name: str
    row_count: int
    ok: bool
    error: str | None


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for a table and its default views.

    ``metadata`` is the row returned by ``check_variant_health``, or None if it could not run.
    """

    table: str
    counts: list[RowCount]
    metadata: Row | None
    sample: list[Row]

    def checks(self) -> list[tuple[str, str, int, bool]]:
        """Return a ``(name, subject, value, passed)`` tuple for each check."""
        non_null_json = (
            self.metadata.non_null_json if self.metadata else UNREADABLE_ROW_COUNT
        )
        return [
            *(
                ("row_count", count.name, count.row_count, count.ok)
                for count in self.counts
            ),
            ("non_null_json", self.table, non_null_json, non_null_json > 0),
            ("sample_rows", self.table, len(self.sample), bool(self.sample)),
        ]

    @property
    def ok(self) -> bool:
        return all(passed for *_, passed in self.checks())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "check_name string, subject string, value bigint, ok boolean"
        return create_local_df(spark, self.checks(), schema)

    def __str__(self) -> str:
        lines = [f"Validation of {self.table}: {'passed' if self.ok else 'FAILED'}"]
        for check, subject, value, passed in self.checks():
            lines.append(
                f"  {'ok' if passed else 'FAILED':6}  {check:13}  {subject}: {value}"
            )
        lines += [
            f"{count.name}: {count.error}" for count in self.counts if count.error
        ]
        if health := self.metadata:
            lines.append(
                f"user_id is present in {health.has_user_id} of {health.total_rows} rows."
            )
        return "\n".join([*lines, "Sample:", *map(row_line, self.sample)])


def row_line(row: Row) -> str:
    """Format a row as an indented line of JSON for a report."""
    return "  " + json.dumps(row.asDict(), default=str, ensure_ascii=False)


def count_rows(
    warehouse: Warehouse, names: Iterable[str], minimum: int = 1
) -> list[RowCount]:
    """Count the rows of tables and views concurrently, using one job each to isolate failures."""

    def count_relation(name: str) -> RowCount:
        try:
            row_count = count_in_one_job(warehouse.read(name))
        except SPARK_ERRORS as error:
            return RowCount(name, UNREADABLE_ROW_COUNT, False, format_error(error))
        return _check_row_count(name, row_count, minimum)

    return run_concurrently(
        warehouse.spark, [partial(count_relation, name) for name in names]
    )


def sample_rows(
    warehouse: Warehouse, name: str = events.PARENT_TABLE, size: int = 5
) -> DataFrame:
    """Return up to ``size`` arbitrary rows of a table or view for manual inspection."""
    return events.variants_to_json(warehouse.read(name).limit(size))


def validate(
    warehouse: Warehouse, table: str = events.PARENT_TABLE, minimum: int = 1
) -> ValidationReport:
    """Check row counts of the table and its default views, check its metadata and take a sample."""
    checks = [
        lambda: count_rows(warehouse, default_view_names(table), minimum),
        lambda: _try_collect(
            lambda: check_variant_health(warehouse.read(table), table)
        ),
        lambda: _try_collect(lambda: sample_rows(warehouse, table, REPORT_SAMPLE_ROWS)),
    ]
    count_exprs = f"COUNT(*), COUNT({events.METADATA_COLUMN}), COUNT({events.METADATA_COLUMN}:user_id)"
    with warehouse.work.statement(f"SELECT {count_exprs} FROM {table}"):
        view_counts, metadata, sample = run_concurrently(warehouse.spark, checks)
        # Reuse the table's row count from the metadata check, unless that check could not run.
        if metadata:
            counts = [
                _check_row_count(table, metadata[0].total_rows, minimum),
                *view_counts,
            ]
        else:
            counts = count_rows(warehouse, [table], minimum) + view_counts
    report = ValidationReport(
        table, counts, metadata[0] if metadata else None, sample or []
    )
    log.log(logging.INFO if report.ok else logging.WARNING, "%s", report)
    return report


def _check_row_count(name: str, row_count: int, minimum: int) -> RowCount:
    if row_count < minimum:
        return RowCount(name, row_count, False, f"fewer than {minimum} rows")
    return RowCount(name, row_count, True, None)


def _try_collect(check: Callable[[], DataFrame]) -> list[Row] | None:
    try:
        return check().collect()
    except SPARK_ERRORS as error:
        log.warning("a check could not run: %s", format_error(error))
        return None
