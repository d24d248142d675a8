"""Standalone merge job: upsert staged loads into the event table.

Staged rows have ``load_id``, ``line_no`` and the event columns as strings. Rows are deduplicated
by key, keeping the highest ``(load_id, line_no)``. A load with an invalid id is skipped entirely.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside import events
from quayside.operators import staging
from quayside.operators.merge_reports import check_strict_merge
from quayside.plans.stage import STAGING_TABLE
from quayside.storage.table import MergeResult, StoredTable
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_LOADS_TABLE = "FAILED_LOADS"
REFUSED_LOADS_TABLE = "REFUSED_LOADS"


def merge_loads(
    warehouse: Warehouse,
    staged: DataFrame,
    table: str = events.PARENT_TABLE,
    key: str = events.KEY_COLUMN,
    columns: Sequence[str] = events.COLUMNS,
    strict: bool = False,
) -> MergeResult:
    """Upsert ``columns`` of the staged loads by ``key``.

    If ``strict`` is set, a load with multiple rows matching the same target id is also rejected,
    instead of being deduplicated to its last line.
    """
    target = warehouse.table(table)
    target.create_if_absent(events.TABLE_COLUMNS)
    staged = staged.select("load_id", "line_no", *columns)
    if strict:
        rejected_loads_df = check_strict_merge(staged, target.read()).filter(
            "verdict <> 'ok'"
        )
        accepted_df = _quarantine_loads(
            staged, rejected_loads_df, warehouse.table(REFUSED_LOADS_TABLE)
        )
    else:
        accepted_df = filter_valid_loads(warehouse, staged)
    return merge_accepted(target, accepted_df, key)


def merge_staging_table(warehouse: Warehouse, **options) -> MergeResult:
    """Run :func:`merge_loads` on the staging table, and drop it once the merge is committed."""
    staging_table = warehouse.table(STAGING_TABLE)
    staged = staging_table.read().withColumnRenamed("upload_id", "load_id")
    result = merge_loads(warehouse, staged, **options)
    staging_table.drop()
    return result


def filter_valid_loads(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """The rows of the loads without an unreadable id. The others are reported in a table."""
    return _quarantine_loads(
        staged, staging.find_failed_loads(staged), warehouse.table(FAILED_LOADS_TABLE)
    )


def merge_accepted(
    table: StoredTable, accepted_df: DataFrame, key: str = events.KEY_COLUMN
) -> MergeResult:
    """Cast and upsert accepted rows. Matched rows keep their id regardless of the merge key."""
    source_df = staging.typed_rows(
        staging.with_lineage_columns(accepted_df), only=[key.lower()]
    )
    return table.upsert(
        source_df, key.lower(), keep=[events.KEY_COLUMN], convert=staging.typed_rows
    )


def _quarantine_loads(
    staged: DataFrame, rejected_loads_df: DataFrame, report_table: StoredTable
) -> DataFrame:
    n_rejected = report_table.overwrite(rejected_loads_df)
    if not n_rejected:
        return staged
    log.warning("%d loads were left out; see %s", n_rejected, report_table.name)
    return staging.exclude_loads(staged, report_table.read())
