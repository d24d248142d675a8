"""Test stored tables: upserts, atomic commits, and rollback."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside import events
from quayside.errors import (
    SPARK_ERRORS,
    ConcurrentWriteError,
    MissingTableError,
    QuaysideError,
)
from quayside.operators import merge
from quayside.plans.maintenance import maintain_table
from quayside.queries.common import read_flat_events
from quayside.scratch import Scratch
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from quayside.storage.layout import REWRITE_RARELY, RewritePolicy
from quayside.storage.table import MergeResult
from quayside.storage.warehouse import Warehouse
from tests.support import rules
from tests.support.compare import assert_same_rows
from tests.support.models.base import Event, flat

TABLE_SCHEMA = "id bigint, colour string, size int"

# Filler rows that no merge modifies. They keep the base larger than the changes applied to it.
UNCHANGED_ROWS = [(number, f"colour {number}", number) for number in range(100, 2000)]
INITIAL_ROWS = [
    (1, "red", 10),
    (1, "blue", 11),
    (2, "green", 20),
    (None, "grey", 0),
    *UNCHANGED_ROWS,
]


def load(spark, load_id, rows, schema=TABLE_SCHEMA):
    rows_with_lineage = [
        (load_id, line_no, *row) for line_no, row in enumerate(rows, 2)
    ]
    return create_local_df(
        spark, rows_with_lineage, f"_load_id bigint, _line_no bigint, {schema}"
    )


def create_initial_table(warehouse):
    table = warehouse.table("things")
    table.overwrite(
        create_local_df(warehouse.spark, INITIAL_ROWS, TABLE_SCHEMA).coalesce(1)
    )
    return table


@pytest.fixture(params=[None, REWRITE_RARELY], ids=["small table", "large table"])
def any_warehouse(spark, request):
    return Warehouse.temporary(spark, policy=request.param)


@pytest.mark.parametrize(
    "min_hot_rows", [merge.MIN_HOT_ROWS, 1], ids=["no hot key", "hot key"]
)
def test_upsert_updates_inserts_and_rolls_back(
    spark, any_warehouse, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(merge, "MIN_HOT_ROWS", min_hot_rows)
    table = create_initial_table(any_warehouse)
    rows = [
        (1, "old", 1),
        (1, None, 12),
        (3, "new", 30),
        (None, "grey", 0),
        (None, "grey", 0),
    ]
    assert table.upsert(load(spark, 1, rows), "id") == MergeResult(
        3, 2, len(INITIAL_ROWS) + 3
    )
    expected_v1 = (
        [(1, None, 12)] * 2
        + [(2, "green", 20), (3, "new", 30)]
        + [(None, "grey", 0)] * 3
    )
    assert_same_rows(any_warehouse.read("things"), expected_v1 + UNCHANGED_ROWS)

    partial_df = load(
        spark, 2, [(2, "pink"), (3, "teal"), (4, "gold")], "id bigint, colour string"
    )
    assert table.upsert(partial_df, "ID") == MergeResult(1, 2, len(INITIAL_ROWS) + 4)
    expected_v2 = [
        *expected_v1[:2],
        (2, "pink", 20),
        (3, "teal", 30),
        (4, "gold", None),
        *expected_v1[4:],
    ]
    assert_same_rows(table.read(), expected_v2 + UNCHANGED_ROWS)

    any_warehouse.views.create("everything", "true", source="things", columns=None)
    assert (table.rollback(), table.rollback()) == (1, 0)
    assert_same_rows(any_warehouse.read("things"), INITIAL_ROWS)
    assert_same_rows(any_warehouse.read("everything"), INITIAL_ROWS)
    assert_same_rows(table.read(1), expected_v1 + UNCHANGED_ROWS)
    with pytest.raises(MissingTableError):
        table.rollback()


def test_newer_only_upsert_ignores_stale_and_replayed_rows(spark, any_warehouse):
    table = create_initial_table(any_warehouse)
    newer_df = load(spark, 5, [(2, "newer", 5), (None, "once", 5)])
    older_df = load(spark, 4, [(2, "older", 4), (3, "older", 4)])
    table.upsert(newer_df, "id", newer_only=True)
    assert table.upsert(older_df.union(newer_df), "id", newer_only=True).inserted == 1
    changed_df = table.read().filter("size IN (4, 5)")
    assert_same_rows(changed_df, [(2, "newer", 5), (None, "once", 5), (3, "older", 4)])


def test_append_with_and_without_key_replacement(spark, any_warehouse):
    table = create_initial_table(any_warehouse)
    table.append(
        create_local_df(spark, [(1, "only", 1)], TABLE_SCHEMA),
        replacing=spark.range(1, 2),
    )
    table.append(create_local_df(spark, [(2, "again", 2)], TABLE_SCHEMA))
    assert_same_rows(
        any_warehouse.read("things"),
        [(1, "only", 1), (2, "again", 2), *INITIAL_ROWS[2:]],
    )
    assert table.row_count() == len(INITIAL_ROWS)


def test_upsert_with_too_many_keys_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("quayside.operators.scaling.MAX_BROADCAST_ROWS", 1)
    table = create_initial_table(Warehouse.temporary(spark, policy=REWRITE_RARELY))
    rows = [(1, "pink", 1), (2, "teal", 2), (None, "gold", 3)]
    assert table.upsert(load(spark, 1, rows), "id") == MergeResult(
        1, 3, len(INITIAL_ROWS) + 1
    )
    assert_same_rows(table.read(), [rows[0], *rows, *INITIAL_ROWS[3:]])

    base = table.version().base
    assert base.n_buckets
    for load_id, colour in [(3, "newer"), (2, "older"), (4, "newest")]:
        table.upsert(
            load(spark, load_id, [(1, colour, 1), (2, colour, 2)]),
            "id",
            newer_only=True,
        )
    assert table.version().base == base
    changed_rows = [(1, "newest", 1), (1, "newest", 1), (2, "newest", 2), rows[2]]
    assert_same_rows(table.read(), [*changed_rows, *INITIAL_ROWS[3:]])


def test_small_batch_writes_only_delta_until_layers_are_compacted(spark):
    warehouse = Warehouse.temporary(
        spark, policy=replace(REWRITE_RARELY, max_layers=10)
    )
    table = warehouse.table("things")
    table.overwrite(
        spark.range(5000).selectExpr("id", "md5(string(id)) AS colour", "0 AS size")
    )
    bytes_written = []
    for n in range(1, 12):
        existing_files = set(
            Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        )
        batch_df = create_local_df(
            spark, [(0, "changed", n), (n, "changed", n)], TABLE_SCHEMA
        ).coalesce(1)
        table.append(batch_df, replacing=batch_df.select("id"))
        new_files = (
            set(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))
            - existing_files
        )
        bytes_written.append(sum(file.stat().st_size for file in new_files))
    assert bytes_written[9] == pytest.approx(bytes_written[0], rel=0.02)
    assert len(table.version().layers) == 1
    expected = [(0, 11), *((n, n) for n in range(1, 12))]
    assert_same_rows(
        warehouse.read("things").filter("id < 12").select("id", "size"), expected
    )


def test_maintenance_deletes_only_owned_folders_and_keeps_latest_rows(spark):
    warehouse = Warehouse.temporary(spark, policy=REWRITE_RARELY)
    table = create_initial_table(warehouse)
    for load_id, colour in enumerate(["pink", "teal"]):
        table.upsert(load(spark, load_id, [(2, colour, 2)]), "id")
    latest_layer_paths = sorted(
        folder.path for folder in table.version().layers[-1].folders
    )

    other_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_2", REWRITE_RARELY
    )
    assert (
        maintain_table(other_warehouse, "things", keep_versions=2) == latest_layer_paths
    )
    assert maintain_table(warehouse, "things", keep_versions=2) == []
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in latest_layer_paths
    )
    assert_same_rows(
        warehouse.read("things"), [*INITIAL_ROWS[:2], (2, "teal", 2), *INITIAL_ROWS[3:]]
    )
    table.rollback()
    assert_same_rows(warehouse.read("things").filter("id = 2"), [(2, "pink", 2)])
    with pytest.raises(MissingTableError):
        table.rollback()


def test_large_table_keeps_base_until_compaction(spark):
    table = create_initial_table(Warehouse.temporary(spark, policy=REWRITE_RARELY))
    base = table.version().base
    table.upsert(load(spark, 1, [(2, "pink", 2)]), "id")
    assert table.version().base == base
    assert spark.read.parquet(table.version().layers[0].rows.path).count() == 1

    pre_compaction_paths = sorted(folder.path for folder in table.version().folders)
    table.compact()
    assert not any(layer.hidden for layer in table.version().layers)
    assert_same_rows(
        table.read(), [*INITIAL_ROWS[:2], (2, "pink", 2), *INITIAL_ROWS[3:]]
    )
    assert table.unused_folders(keep_versions=1) == pre_compaction_paths
    assert table.unused_folders(keep_versions=2) == []


def test_large_table_is_rewritten_on_large_batch_or_merge_key_change(spark):
    table = create_initial_table(
        Warehouse.temporary(spark, policy=RewritePolicy(0, above_share=0.001))
    )

    def upsert_rewrites_base(load_id, rows, key="id"):
        base = table.version().base
        table.upsert(load(spark, load_id, rows), key, keep=["id"])
        return table.version().base != base

    assert not upsert_rewrites_base(1, [(3, "new", 30)])
    assert upsert_rewrites_base(2, [(2, "pink", 20), (4, "gold", 40)])
    assert not upsert_rewrites_base(3, [(2, "teal", 20)])
    assert upsert_rewrites_base(4, [(99, "teal", 21)], key="colour")
    changed_df = table.read().filter("id BETWEEN 2 AND 99")
    assert_same_rows(changed_df, [(2, "teal", 21), (3, "new", 30), (4, "gold", 40)])


@pytest.mark.parametrize(
    "documents",
    [
        ['{"user_id": 1}', '{"User_ID": 2}', '{"USER_ID": 3, "user_id": null}', None],
        [
            '{"": 1, "a.b": 2, "a b": 3, "`": 4, "é": 5, "value": 6, "typed_value": {"metadata": 7}}'
        ],
        [
            '{"amount": 9223372036854775807}',
            '{"amount": 0.00000000000000000000000000001}',
        ],
        [
            '{"amount": 1}',
            '{"amount": 1.50}',
            '{"amount": 0.001}',
            '{"amount": 10000000000000000}',
        ],
        [
            '{"amount": 1e-7}',
            '{"amount": "1"}',
            "[[], [1], [null, {}]]",
            "null",
            "7",
            "{}",
        ],
        ["[1, 2.5]", "[]", "[null]"],
    ],
    ids=["case", "names", "range", "scales", "kinds", "arrays"],
)
def test_json_round_trips_through_storage(spark, warehouse, documents):
    rows = [(key, "", "", "", None, text) for key, text in enumerate(documents)]
    raw_df = create_local_df(spark, rows, SCHEMAS["parent_events"]).coalesce(1)
    warehouse.table(events.PARENT_TABLE).overwrite(events.parse_metadata(raw_df))
    expected = [flat(Event(*row[:5], rules.to_json(row[5]))) for row in rows]
    assert_same_rows(read_flat_events(warehouse), expected)
    json_fields_df = read_flat_events(warehouse).select("id", "user_id", "amount")
    assert_same_rows(
        json_fields_df, [(row.id, row.user_id, row.amount) for row in expected]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = create_initial_table(warehouse)
    with pytest.raises(SPARK_ERRORS):
        table.overwrite(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('lost')) AS id")
        )
    assert_same_rows(warehouse.read("things"), INITIAL_ROWS)


def test_concurrent_write_is_rejected(spark, warehouse):
    table = create_initial_table(warehouse)
    changes = table.prepare_merge(
        load(spark, 1, [(2, "mine", 1)]), "id", Scratch(spark)
    )
    concurrent_writer = Warehouse(spark, warehouse.root, warehouse.namespace).table(
        "things"
    )
    concurrent_writer.upsert(load(spark, 2, [(2, "theirs", 2)]), "id")
    with pytest.raises(ConcurrentWriteError):
        table.publish(table.write_merged(changes))
    assert_same_rows(table.read().filter("id = 2"), [(2, "theirs", 2)])


def test_create_if_absent_preserves_existing_schema(warehouse):
    table = warehouse.table("Things")
    assert table.create_if_absent({"A": "BIGINT"})
    assert not warehouse.table("THINGS").create_if_absent({"B": "STRING"})
    assert warehouse.read("things").dtypes == [("A", "bigint")]


def test_drop_keeps_external_files_and_removes_catalog_entries(
    spark, warehouse, tmp_path
):
    create_local_df(spark, [('{"a": 1}',), ("{",)], "doc string").write.parquet(
        f"{tmp_path}/given"
    )
    external_files = sorted(tmp_path.rglob("*"))
    table = warehouse.table("things")
    table.adopt(f"{tmp_path}/given", {"doc": "VARIANT"})
    assert_same_rows(warehouse.sql("SELECT doc:a::INT FROM things"), [(1,), (None,)])
    for _ in range(3):
        table.publish(table.unchanged())
    table.drop()
    table.drop()
    assert table.unused_folders(keep_versions=1) == []
    assert not table.exists()
    assert spark.catalog.listTables(warehouse.namespace) == []
    assert sorted(tmp_path.rglob("*")) == external_files


@pytest.mark.parametrize("name", ["", "../outside", "a.b", "a b"])
def test_table_name_must_be_valid_identifier(warehouse, name):
    with pytest.raises(QuaysideError):
        warehouse.table(name)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark) as scratch:
        file = Path(
            scratch.store(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuaysideError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=context, conf={}))
