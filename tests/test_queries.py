"""Check built-in queries with exact results against a brute-force reference model and SQL."""

from functools import cache
from importlib.resources import files

import pytest

from quayside.queries import sql
from quayside.queries.index import discover_queries
from tests.support.compare import assert_same_multisets, run_sql
from tests.support.models import ReferenceModel

QUERIES = discover_queries()
QUERIES_WITH_MODEL = [name for name in QUERIES if hasattr(ReferenceModel, name)]
QUERIES_WITH_SQL = [name for name in QUERIES if (files(sql) / f"{name}.sql").is_file()]

# Queries that take a different code path, or still return rows, when their input tables are empty.
EMPTY_TABLE_SENSITIVE_QUERIES = [
    "etl_load_any_layout",
    "etl_run_results",
    "event_version_history",
    "load_conflict_groups",
    "merge_counts",
    "metadata_path_census",
    "parent_rollback",
    "schema_detect_staging",
    "teardown_and_rebuild",
    "validate_variant_column",
    "view_set_counts",
    "views_follow_merge",
]

get_reference_model = cache(ReferenceModel)


@pytest.mark.parametrize(
    ("name", "dataset"),
    [
        *((name, "odd_dataset") for name in QUERIES_WITH_MODEL),
        *((name, "empty_dataset") for name in EMPTY_TABLE_SENSITIVE_QUERIES),
    ],
)
def test_query_matches_reference_model(request, results, name, dataset):
    expected = getattr(get_reference_model(request.getfixturevalue(dataset)), name)()
    assert_same_multisets(*results[name, dataset].result(), expected)


@pytest.mark.parametrize("dataset", ["sample_dataset"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(request, results, name, dataset):
    sql_columns, expected = run_sql(
        sql.statement(name), request.getfixturevalue(dataset)
    )
    columns, rows = results[name, dataset].result()
    assert columns == sql_columns
    assert_same_multisets(columns, rows, expected)
