"""View management: execute user requests to create or drop views, and report the results."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside import events
from quayside.errors import SPARK_ERRORS, InvalidViewError, format_error
from quayside.plans.validation import count_rows, row_line
from quayside.session import run_concurrently, create_local_df
from quayside.storage.views import ViewDefinition
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


@dataclass(frozen=True)
class Preview:
    name: str
    row_count: int
    rows: list[Row]

    def __str__(self) -> str:
        return "\n".join(
            [f"{self.name}: {self.row_count} rows", *map(row_line, self.rows)]
        )


def create_view(
    warehouse: Warehouse,
    name: str,
    filter_text: str,
    source: str = events.PARENT_TABLE,
    flatten: bool = True,
    members: Sequence[events.MetadataField] = events.DEFAULT_METADATA_FIELDS,
) -> Preview:
    """Create or replace a view, and return its row count and first rows."""
    columns = events.get_flat_columns(members) if flatten else None
    view = warehouse.views.define(name, filter_text, source, columns, members)
    return _preview_and_deploy(warehouse, view, PREVIEW_ROWS)


def create_views(
    warehouse: Warehouse, filters: Mapping[str, str], source: str = events.PARENT_TABLE
) -> DataFrame:
    """Deploy one flattened view per entry in ``filters``, and return its row and user counts.

    If any filter is invalid, no view is deployed. All counts come from one scan of the source.
    """
    views = [
        warehouse.views.define(name, filter_text, source)
        for name, filter_text in filters.items()
    ]
    run_concurrently(
        warehouse.spark, [partial(warehouse.views.deploy, view) for view in views]
    )

    matching_views = F.array(
        *(F.when(F.expr(view.condition), view.name) for view in views)
    )
    counts_df = (
        warehouse.read(source)
        .select(
            F.expr(events.METADATA_FIELD_EXPRS["user_id"]).alias("user_id"),
            matching_views.alias("passed"),
        )
        .select("user_id", F.explode_outer("passed").alias("view_name"))
        .filter("view_name IS NOT NULL")
        .groupBy("view_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    view_names_df = create_local_df(
        warehouse.spark, [(view.name,) for view in views], "view_name string"
    )
    return view_names_df.join(counts_df, "view_name", "left").fillna(0)


def apply_requests(
    warehouse: Warehouse, requests: DataFrame, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Execute a DataFrame of 'create' and 'drop' requests, and return the outcome of each.

    Requests are collected to the driver because they are catalog commands. Those that can affect
    each other run sequentially in ``request_id`` order, and the rest run concurrently. A rejected
    request has no effect and does not block the others.
    """

    def execute_group(group: list[Row]) -> list[tuple]:
        return [
            _get_request_outcome(warehouse, request, preview_rows) for request in group
        ]

    sorted_requests = sorted(requests.collect(), key=lambda request: request.request_id)
    groups = _group_related_requests(warehouse, sorted_requests)
    outcomes = run_concurrently(
        warehouse.spark, [partial(execute_group, group) for group in groups]
    )
    schema = "request_id bigint, view_name string, ok boolean, row_count bigint"
    return create_local_df(
        warehouse.spark, sorted(chain.from_iterable(outcomes)), schema
    )


def check_view_dependencies(warehouse: Warehouse) -> DataFrame:
    """Return each view's direct source, dependency depth from its base table, and row count.

    The depth is null if an upstream view was dropped. The row count is -1 if the view is
    unreadable.
    """
    report = []
    for view_count in count_rows(warehouse, warehouse.views.definitions()):
        sources = warehouse.views.sources_below(view_count.name)
        depth = len(sources) if warehouse.has_table(sources[-1]) else None
        report.append((view_count.name, sources[0], depth, view_count.row_count))
    schema = "view_name string, source_name string, depth int, row_count bigint"
    return create_local_df(warehouse.spark, report, schema)


def _preview_and_deploy(
    warehouse: Warehouse, view: ViewDefinition, preview_rows: int
) -> Preview:
    """Run the view's query, then deploy the view and return a preview.

    The query runs first so that a filter that only fails at runtime cannot replace a working view.
    """
    try:
        view_df = warehouse.spark.sql(view.query(warehouse.namespace))
        preview_df = events.variants_to_json(view_df).limit(preview_rows)
        row_count, sample = run_concurrently(
            warehouse.spark, [view_df.count, preview_df.collect]
        )
    except SPARK_ERRORS as error:
        raise InvalidViewError(format_error(error)) from error
    warehouse.views.deploy(view)
    return Preview(view.name, row_count, sample)


def _get_request_outcome(
    warehouse: Warehouse, request: Row, preview_rows: int
) -> tuple:
    try:
        ok, row_count = True, _execute_request(warehouse, request, preview_rows)
    except InvalidViewError as error:
        log.warning("request %s was refused: %s", request.request_id, error)
        ok, row_count = False, None
    return request.request_id, request.view_name.upper(), ok, row_count


def _execute_request(
    warehouse: Warehouse, request: Row, preview_rows: int
) -> int | None:
    if request.command == "drop":
        warehouse.views.drop(request.view_name)
        return None
    if request.command != "create":
        raise InvalidViewError(f"{request.command!r} is not a command")
    columns = events.FLAT_COLUMNS if request.flatten_json else None
    view = warehouse.views.define(
        request.view_name, request.filter_text, _get_source_table(request), columns
    )
    view = replace(
        view, created_at=request.requested_at.isoformat(), sequence=request.request_id
    )
    preview = _preview_and_deploy(warehouse, view, preview_rows)
    log.info("%s", preview)
    return preview.row_count


def _get_source_table(request: Row) -> str:
    return events.PARENT_TABLE if request.source_table is None else request.source_table


def _group_related_requests(
    warehouse: Warehouse, requests: list[Row]
) -> Collection[list[Row]]:
    """Group requests whose views are connected by existing or requested dependencies."""
    edges = [
        (view.name, view.source) for view in warehouse.views.definitions().values()
    ]
    edges += [
        (request.view_name.upper(), _get_source_table(request).upper())
        for request in requests
    ]
    components = _find_connected_components(edges, set(warehouse.table_names()))
    groups: dict[frozenset[str], list[Row]] = {}
    for request in requests:
        groups.setdefault(components[request.view_name.upper()], []).append(request)
    return groups.values()


def _find_connected_components(
    edges: Iterable[tuple[str, str]], tables: set[str]
) -> dict[str, frozenset[str]]:
    """Map each view to its connected component in the dependency graph, ignoring edges to tables."""
    components: dict[str, frozenset[str]] = {}
    for view, source in edges:
        nodes = [view] if source in tables else [view, source]
        component = frozenset().union(*(components.get(node, {node}) for node in nodes))
        components.update(dict.fromkeys(component, component))
    return components
