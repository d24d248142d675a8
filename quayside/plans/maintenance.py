"""Compaction and version expiry, to limit the read and storage cost of frequent small merges."""

from __future__ import annotations

import logging

from quayside import events
from quayside.errors import QuaysideError
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def maintain_table(
    warehouse: Warehouse, table: str = events.PARENT_TABLE, keep_versions: int = 2
) -> list[str]:
    """Compact the current version and expire all but the latest ``keep_versions`` versions.

    Retained rows are unchanged, and both steps are safe to interrupt or retry. Returns the
    directories written by another process that no retained version references. These are left
    for a retention job to delete.
    """
    if keep_versions < 1:
        raise QuaysideError("at least the current version must be kept")
    stored_table = warehouse.table(table)
    stored_table.compact()
    orphaned_dirs = stored_table.expire(keep_versions)
    if orphaned_dirs:
        log.info(
            "%d folders of %s are no longer needed",
            len(orphaned_dirs),
            stored_table.name,
        )
    return orphaned_dirs
