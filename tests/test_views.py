"""Tests for filters, nested views, the view tool and ad-hoc SQL. Malicious filters are synthetic."""

from datetime import date, datetime

import pytest

from quayside.errors import SPARK_ERRORS, InvalidViewError, QuaysideError
from quayside.events import MetadataField
from quayside.plans import view_tool
from quayside.plans.default_views import ROLLING_SIGNUPS, deploy_rolling_signups
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from quayside.storage.warehouse import Warehouse
from tests.support import samples
from tests.support.compare import assert_same_rows

EVENTS = [
    (
        1,
        "DE",
        "signup",
        "2025-01-01",
        {"amount": 100, "app": {"build": 9}, "paid": True},
    ),
    (
        2,
        "DE",
        "purchase",
        "2025-01-02",
        {"amount": "100.5", "app": {"build": 20}, "tags": ["a"]},
    ),
    (
        3,
        "FR",
        "purchase",
        "2025-01-03",
        {"amount": "n/a", "channel": "web", "on": "01/31/2025"},
    ),
    (
        4,
        "US",
        "signup",
        "2999-01-01",
        {"Amount": 500, "user_id": 3000000001, "odd key": 1},
    ),
    (5, "a:b > 1; --", "login", "junk", [1, 2]),
]

EXPECTED_IDS_BY_FILTER = {
    "TRUE": [1, 2, 3, 4, 5],
    "event_metadata:paid": [1],
    "NOT event_metadata:paid OR id = 2": [2],
    "parent_events.event_metadata:amount>1e2": [2],
    "event_metadata:amount != .5": [1, 2],
    "event_metadata:channel <> 'app'": [3],
    "event_metadata:channel IN ('web', 'app')": [3],
    "event_metadata:channel >= 'w'": [3],
    "upper(event_metadata:channel) = 'WEB'": [3],
    "id = 2 AND event_metadata:tags[0] = 'a'": [2],
    "id BETWEEN 1 AND 3 AND event_metadata:channel = 'web'": [3],
    "event_metadata:amount > 100": [2],
    "100 <= EVENT_METADATA:amount": [1, 2],
    "event_metadata:Amount > 100": [4],
    "(event_metadata:amount) > -1": [1, 2],
    "event_metadata:amount NOT BETWEEN 0 AND 100": [2],
    "event_metadata:amount IN (100, 7)": [1],
    "event_metadata:amount * 2 = 201": [2],
    "event_metadata:amount::INT = 101": [2],
    "event_metadata:amount = 'n/a'": [3],
    "event_metadata:amount > event_metadata:app.build": [1, 2],
    "event_metadata:amount > id": [1, 2],
    "event_metadata:amount <> id": [1, 2],
    "event_date < event_metadata:on": [3],
    "coalesce(event_metadata:amount, 0) < 1": [3, 4, 5],
    "CAST(event_metadata:amount AS FLOAT) > 100": [2],
    "CAST(event_metadata:user_id AS INT) = 3000000001": [4],
    "CAST(id AS VARCHAR) = '2'": [2],
    "event_date >= DATEADD('day', -7, CURRENT_DATE())": [4],
    "10 BETWEEN event_metadata:app.build AND event_metadata:amount": [1],
    "event_metadata:user_id::INTEGER = 3000000001": [4],
    "event_metadata:app.build >= 10": [2],
    "event_metadata:tags[0] = 'a'": [2],
    'event_metadata:"odd key" = 1': [4],
    "event_metadata:paid = TRUE": [1],
    "event_metadata:channel LIKE 'w%'": [3],
    "event_metadata:channel IS NULL AND id < 3": [1, 2],
    "event_metadata:on::DATE = '2025-01-31'": [3],
    "event_metadata:on > DATE '2025-01-30'": [3],
    "country = 'a:b > 1; --'": [5],
    "length('it''s:x') = 6 AND id = 1": [1],
    "country <> '${spark.app.name}' AND length('${spark.app.name}') = 17 AND id = 1": [
        1
    ],
    "\"COUNTRY\" = 'FR' -- a comment": [3],
    "event_date >= DATEADD('day', -1, '2025-01-03') AND id < 4": [2, 3],
}

INVALID_FILTERS = [
    None,
    " ",
    "country = 'FR' AND",
    "contry = 'FR'",
    "amount > 1",
    "id",
    "count(*) > 1",
    "id = 1; DROP VIEW KEPT",
    "id = 1) OR (true",
    "true) UNION ALL (SELECT * FROM PARENT_EVENTS",
    "id IN (/* hidden */ SELECT 1)",
    "reflect('java.lang.System', 'getenv', 'HOME') <> ''",
    "${spark.ui.enabled}",
    "1 / (id - 3) > 0",
]


def ids(df):
    return sorted(row[0] for row in df.select("id").collect())


@pytest.fixture(scope="module")
def shared(spark):
    warehouse = Warehouse.temporary(spark)
    samples.populate_event_table(
        warehouse, [samples.make_event_row(*event) for event in EVENTS]
    )
    warehouse.views.create("kept", "id = 1")
    return warehouse


@pytest.mark.parametrize("filter_text", EXPECTED_IDS_BY_FILTER)
def test_filter_returns_expected_rows(shared, filter_text):
    assert (
        ids(shared.views.create("tried", filter_text))
        == EXPECTED_IDS_BY_FILTER[filter_text]
    )


@pytest.mark.parametrize("filter_text", INVALID_FILTERS)
def test_invalid_filter_does_not_replace_existing_view(shared, filter_text):
    with pytest.raises(InvalidViewError):
        view_tool.create_view(shared, "kept", filter_text)
    assert ids(shared.read("kept")) == [1]


def test_view_is_registered_in_catalog_with_secure_property(spark, shared):
    name = f"{shared.namespace}.kept"
    assert spark.catalog.getTable(name).tableType == "VIEW"
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('secure')").first().value == "true"


def test_preview_includes_row_count_and_three_sample_rows(shared):
    preview = view_tool.create_view(shared, "most", "id > 1", flatten=False)
    assert (preview.name, preview.row_count, len(preview.rows)) == ("MOST", 4, 3)


def test_rolling_view_defaults_to_current_date(shared):
    deploy_rolling_signups(shared.views, date(2025, 1, 8))
    assert ids(shared.read(ROLLING_SIGNUPS)) == [1, 4]
    deploy_rolling_signups(shared.views)
    assert ids(shared.read(ROLLING_SIGNUPS)) == [4]


def test_ad_hoc_sql_supports_json_paths_in_any_clause(shared):
    query = """
        WITH paid AS (
            SELECT * FROM staging_db.public.parent_events p WHERE p.event_metadata:amount > 0)
        SELECT country, SUM(event_metadata:amount), MAX(event_metadata:app.build::INT)
        FROM paid GROUP BY 1;"""
    assert_same_rows(shared.sql(query), [("DE", 200.5, 20)])


@pytest.fixture(scope="module")
def numbers(spark):
    documents = [
        {"amount": 99.99, "user_id": 2**53, "note": "b"},
        {"amount": 250, "user_id": 2**53 + 1, "note": 10},
        {"amount": 1000, "user_id": "n/a", "note": 9},
        {"user_id": 4},
    ]
    warehouse = Warehouse.temporary(spark)
    rows = [
        samples.make_event_row(n, "DE", "purchase", "", doc)
        for n, doc in enumerate(documents, 1)
    ]
    samples.populate_event_table(warehouse, rows)
    return warehouse


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("SELECT MIN(m:amount), MAX(m:amount) FROM t", [(99.99, 1000)]),
        ("SELECT GREATEST(300, m:amount) FROM t WHERE id = 3", [(1000,)]),
        ("SELECT id FROM t ORDER BY m:amount DESC", [(3,), (2,), (1,), (4,)]),
        ("SELECT id FROM t ORDER BY country, m:note", [(4,), (3,), (2,), (1,)]),
        ("SELECT id FROM t ORDER BY m:user_id DESC LIMIT 3", [(3,), (2,), (1,)]),
        (
            "SELECT m:note FROM t GROUP BY m:note ORDER BY m:note LIMIT 2",
            [(None,), ("9",)],
        ),
        ("SELECT id, m:amount FROM t ORDER BY 2 DESC LIMIT 1", [(3, 1000)]),
        ("SELECT m:amount AS a FROM t ORDER BY a DESC LIMIT 1", [(1000,)]),
        ("SELECT COUNT(*) FROM (SELECT m:amount AS a FROM t) WHERE a > 100", [(2,)]),
        ("SELECT MAX(amount) FROM (SELECT id, m:amount FROM t)", [(1000,)]),
        ("SELECT id FROM t WHERE m:user_id = 9007199254740993", [(2,)]),
        ("SELECT id FROM t WHERE m:user_id IN (7, 9007199254740993)", [(2,)]),
        ("SELECT id FROM t WHERE m:user_id = id", [(4,)]),
    ],
)
def test_uncast_json_paths_compare_as_numbers(numbers, query, expected):
    query = query.replace("m:", "event_metadata:").replace(
        "FROM t", "FROM PARENT_EVENTS"
    )
    assert numbers.sql(query).collect() == expected


def test_max_of_mixed_types_requires_cast(numbers):
    with pytest.raises(SPARK_ERRORS, match="add a ::TYPE"):
        numbers.sql("SELECT MAX(event_metadata:note) FROM PARENT_EVENTS").collect()


def test_result_column_is_named_after_last_path_segment(numbers):
    query = "SELECT event_metadata:user_id::INT, event_metadata:a.b FROM PARENT_EVENTS"
    assert numbers.sql(query).columns == ["user_id", "b"]


def test_selected_metadata_fields_stay_flattened_after_reopening_warehouse(
    spark, shared
):
    fields = [
        MetadataField("build", "app.build", "integer"),
        MetadataField("tag", "tags[0]", "VARCHAR"),
    ]
    view_tool.create_view(shared, "chosen", "id < 4", members=fields)
    reopened_warehouse = Warehouse(spark, shared.root, f"{shared.namespace}_elsewhere")
    expected = [(9, None), (20, "a"), (None, None)]
    assert_same_rows(reopened_warehouse.read("chosen").select("build", "tag"), expected)


@pytest.mark.parametrize(
    "member", [("id", "a", "DATE"), ("a", "a..b", "DATE"), ("a", "a", "BLOB")]
)
def test_invalid_metadata_field_is_rejected(shared, member):
    with pytest.raises(InvalidViewError):
        view_tool.create_view(
            shared, "refused", "true", members=[MetadataField(*member)]
        )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW kept",
        "SELECT 1; DROP VIEW kept",
        "WITH one AS (SELECT 1) INSERT INTO kept SELECT * FROM one",
    ],
)
def test_ad_hoc_sql_rejects_ddl_and_dml(shared, statement):
    with pytest.raises(QuaysideError, match="PARSE_SYNTAX_ERROR"):
        shared.sql(statement)
    assert ids(shared.read("kept")) == [1]


def test_view_requests_are_applied_in_order(spark, warehouse):
    # Each step is (command, view name, source, filter, flatten flag, expected outcome).
    steps = [
        ("create", "buys", None, "event_type = 'purchase'", True, (True, 4)),
        ("create", "large", "BUYS", "amount > 100", False, (True, 2)),
        ("create", "top", "large", "country = 'DE'", True, (True, 1)),
        ("create", "Buys", "top", "id > 0", True, (False, None)),
        ("create", "BUYS", "parent_events", "id > 0", True, (True, 8)),
        ("create", "french", None, "country = 'FR'", False, (True, 2)),
        ("create", "early", "french", "id < 3", False, (True, 1)),
        ("drop", "FRENCH", None, None, True, (True, None)),
        ("create", "on_broken", "early", "true", True, (False, None)),
        ("create", "parent_events", None, "true", True, (False, None)),
        ("drop", "parent_events", None, None, True, (True, None)),
        ("create", "two words", None, "true", True, (False, None)),
        ("create", "orphan", "nowhere", "true", True, (False, None)),
        ("create", "itself", "itself", "true", True, (False, None)),
        ("rename", "top", None, "true", True, (False, None)),
    ]
    samples.populate_event_table(
        warehouse, samples.parse_event_rows(samples.FIRST_FILE)
    )
    requested_at = datetime(2025, 1, 1, 12)
    requests = [
        (request_no, requested_at, *step[:-1]) for request_no, step in enumerate(steps)
    ]

    outcomes_df = view_tool.apply_requests(
        warehouse, create_local_df(spark, reversed(requests), SCHEMAS["view_requests"])
    )

    expected = [
        (request_no, step[1].upper(), *step[-1])
        for request_no, step in enumerate(steps)
    ]
    assert_same_rows(outcomes_df, expected)
    newest_first = enumerate(["EARLY", "BUYS", "TOP", "LARGE"], 1)
    expected_listing = [(name, True, requested_at, rank) for rank, name in newest_first]
    expected_dependencies = [
        ("BUYS", "PARENT_EVENTS", 1, 8),
        ("LARGE", "BUYS", 2, 3),
        ("TOP", "LARGE", 3, 2),
        ("EARLY", "FRENCH", None, -1),
    ]
    reopened_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_elsewhere"
    )
    for instance in (warehouse, reopened_warehouse):
        assert_same_rows(instance.views.listing(), expected_listing)
        assert_same_rows(
            view_tool.check_view_dependencies(instance), expected_dependencies
        )

    reopened_warehouse.views.create("french", "id > 0")
    assert ids(reopened_warehouse.read("early")) == [1, 2]
