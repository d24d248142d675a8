"""Measure job costs from the statements that each job adds to the query history."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from quayside.operators.audit import history_totals
from quayside.session import create_local_df
from quayside.storage.history import HISTORY_VIEW, LOAD_TAG
from quayside.storage.warehouse import Warehouse

_PHASE_COST_SCHEMA = """phase string, given_count bigint, given_ms bigint, own_count bigint, own_ms bigint,
    recorded boolean, repeated_ids bigint"""


def measure_phase_costs(
    warehouse: Warehouse,
    imported: DataFrame,
    phases: Mapping[str, Callable[[], object]],
    tag: str = LOAD_TAG,
) -> DataFrame:
    """Run the named jobs in order and report the tag's cumulative totals after each.

    Totals are queried from the history view, as an analyst would see them. ``imported`` statements
    count toward the ``given_*`` columns. ``recorded`` is true if the job added its own statements.
    """
    rows, previous_count = [], 0
    for phase, job in phases.items():
        job()
        history = warehouse.sql(f"SELECT * FROM {HISTORY_VIEW}")
        totals = history_totals(history, imported, tag).first()
        rows.append(
            (
                phase,
                *totals[:-1],
                totals.own_count > previous_count,
                totals.repeated_ids,
            )
        )
        previous_count = totals.own_count
    return create_local_df(warehouse.spark, rows, _PHASE_COST_SCHEMA)
