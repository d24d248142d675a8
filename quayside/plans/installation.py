"""Warehouse setup and teardown."""

from __future__ import annotations

from quayside import events
from quayside.plans.default_views import deploy_default_views
from quayside.storage.warehouse import Warehouse


def set_up(
    warehouse: Warehouse,
    table: str = events.PARENT_TABLE,
    existing_files: str | None = None,
) -> None:
    """Create the event table if it does not exist, and deploy its default views.

    A new table is empty unless ``existing_files`` is given. Those files must be Parquet, with
    the metadata column stored as a JSON string.
    """
    if existing_files and not warehouse.has_table(table):
        warehouse.table(table).adopt(existing_files, events.TABLE_COLUMNS)
    warehouse.table(table).create_if_absent(events.TABLE_COLUMNS)
    deploy_default_views(warehouse.views, table)


def tear_down(warehouse: Warehouse) -> None:
    """Drop the warehouse's own views, then its tables (including the ledger), then its namespace.

    Missing objects are ignored. No files are deleted: landing files, logs and the directories
    of dropped tables are left in place.
    """
    for view in warehouse.views.definitions():
        warehouse.views.drop(view)
    for table in warehouse.table_names():
        warehouse.table(table).drop()
    warehouse.drop_namespace()
