"""Test that jobs avoid redundant scans of large inputs and handle edge-case rows correctly."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from quayside import events
from quayside.operators import merge, scaling
from quayside.plans import validation
from quayside.plans.batch import column_types_path, rejected_lines_path
from quayside.plans.load import load_files
from quayside.queries import merges
from quayside.queries.common import open_warehouse
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS, table_path
from quayside.storage.layout import REWRITE_RARELY
from quayside.storage.table import MergeResult, StoredTable
from quayside.storage.warehouse import Warehouse
from tests.support import samples
from tests.support.compare import assert_same_rows
from tests.support.odd_dataset import write_dataset
from tests.test_table import INITIAL_ROWS, UNCHANGED_ROWS, load, create_initial_table


@pytest.fixture
def scans(monkeypatch, settings):
    """Record the FileScan nodes in the physical plan of every Parquet write."""
    file_scans = []
    original_parquet = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        file_scans.extend(line for line in plan.splitlines() if "FileScan" in line)
        original_parquet(writer, path)

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return file_scans


@pytest.fixture
def large_warehouse(spark):
    return Warehouse.temporary(spark, policy=REWRITE_RARELY)


def test_full_row_upsert_scans_large_table_once(spark, large_warehouse, scans):
    table = create_initial_table(large_warehouse)
    rows = [
        (1, "old", 1),
        (1, None, 12),
        (3, "", 30),
        (None, None, None),
        (None, None, None),
    ]
    assert table.upsert(load(spark, 1, rows), "id") == MergeResult(
        3, 2, len(INITIAL_ROWS) + 3
    )
    assert sum(table.version().base.path in scan for scan in scans) == 1
    assert_same_rows(table.read(), [rows[1], *rows[1:], *INITIAL_ROWS[2:]])


def test_upsert_preserves_negative_zero_key(spark, large_warehouse):
    table = large_warehouse.table("things")
    schema = "id double, colour string"
    table.overwrite(create_local_df(spark, [(-0.0, "red")], schema))
    table.upsert(load(spark, 1, [(0.0, "blue")], schema), "id")
    assert [(str(key), colour) for key, colour in table.read().collect()] == [
        ("-0.0", "blue")
    ]


def test_rewrite_reuses_hot_keys_from_merge(spark, large_warehouse, monkeypatch):
    monkeypatch.setattr(merge, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(
        merge, "hot_key_hashes", lambda *_: pytest.fail("keys counted again")
    )
    table = create_initial_table(large_warehouse)
    table.upsert(load(spark, 1, [(2, "green", 21)]), "colour")
    table.upsert(load(spark, 2, [(3, "new", 30), (None, None, None)]), "id")
    version = table.version()
    assert version.base.n_buckets and version.base.n_rows == len(UNCHANGED_ROWS) + 2
    hot_keys_df = version.layers[0].rows.read(spark).select("id")
    assert_same_rows(hot_keys_df, [(1,), (1,), (None,), (None,)])
    assert version.n_rows == table.read().count() == len(INITIAL_ROWS) + 2


def test_rewrite_counts_rows_correctly_with_empty_buckets(
    spark, large_warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "MIN_HOT_ROWS", 1)
    table = large_warehouse.table("things")
    table.overwrite(load(spark, 0, INITIAL_ROWS[:2]).drop(*merge.LINEAGE_COLUMNS))
    table.upsert(load(spark, 1, [(1, "new", 1), (None, "grey", 0)]), "id")
    table.compact()
    assert (table.version().base.n_rows, table.row_count(), table.read().count()) == (
        0,
        3,
        3,
    )


def test_daily_merges_use_partition_pruning(spark, tmp_path, scans):
    # Synthetic events: a duplicate id, null ids, a duplicate line, and a day whose only load fails.
    existing_rows = [(1, "US"), (1, "FR"), (None, "DE")]
    staged_rows = [
        (1, 2, "01", "DE"),
        (1, 3, None, None),
        (1, 3, None, None),
        (2, 2, "x", "DE"),
    ]
    staged_rows += [(3, 2, "2", "DE"), (3, 3, "1", None)]
    tables = {
        "parent_events": [
            (key, None, country, None, None, None) for key, country in existing_rows
        ],
        "staging_events": [
            (day, line_no, datetime(2025, 1, day), key, "", country, None, "", "{")
            for day, line_no, key, country in staged_rows
        ],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(tmp_path, name)
        )

    expected = [
        (0, None, 3, False, None, None, None),
        (1, date(2025, 1, 1), 5, True, 5, 1, 3),
        (2, date(2025, 1, 3), 6, True, 6, 2, 2),
    ]
    assert_same_rows(merges.parent_maintenance(spark, str(tmp_path)), expected)
    assert sum("staging_events.parquet" in scan for scan in scans) == 2
    daily_scans = [scan for scan in scans if "staged_on" in scan]
    assert daily_scans and not any(
        "PartitionFilters: []" in scan for scan in daily_scans
    )


def test_load_extracts_edge_case_lines_once(spark, tmp_path, monkeypatch, scans):
    monkeypatch.setattr(scaling, "FEW_ROWS", 0)
    monkeypatch.setattr(
        StoredTable, "row_count", lambda *_: pytest.fail("table counted")
    )
    # Synthetic files: null and duplicate ids, malformed lines, a data-like header, and a bad id.
    header = ",".join(events.COLUMNS)
    files = {
        "a.csv": [
            header,
            "1,a,,,,",
            "2,a,,,,",
            "2,b,,,,",
            ",c,,,,",
            ",c,,,,",
            "",
            "3,short",
        ],
        "b.csv": ["9,b,c,d,e,f", "2,d,,,,", "NULL,,,,,", '4,"open,,,,'],
        "c.csv": [header, "x,e,,,,", ",e,,,,"],
        "d.csv": [header, ",f,,,,"],
        "e.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    existing_rows = [(key, "old", None, None, None, None) for key in (1, 1, None)]
    warehouse = open_warehouse(
        spark, write_dataset(tmp_path / "tables", parent_events=existing_rows)
    )
    batch = load_files(warehouse, str(tmp_path), validate=False, multiline=False)

    expected_rows = [
        (1, "a"),
        (1, "a"),
        (2, "d"),
        *((None, name) for name in ("old", "c", "c", None, "f")),
    ]
    assert_same_rows(
        warehouse.read(events.PARENT_TABLE).select("id", "name"), expected_rows
    )
    results_df = batch.results(spark).orderBy("object_name")
    expected_counts = [(3, 2, 6), (1, 1, 7), (0, 0, 7), (1, 0, 8), (0, 0, 8)]
    assert (
        results_df.select("inserted", "updated", "total_rows").collect()
        == expected_counts
    )
    rejected_df = spark.read.parquet(rejected_lines_path(batch.folder)).select(
        "line_no", "reason"
    )
    assert_same_rows(rejected_df, [(8, "too_few_fields"), (4, "bad_quoting")])
    first_column_df = spark.read.parquet(column_types_path(batch.folder)).selectExpr(
        "columns[0].name"
    )
    assert_same_rows(first_column_df, [("id",)] * 3 + [("9",)])
    scans_per_path = Counter(re.search(r"paths\)\[(.*?)\]", scan)[1] for scan in scans)
    assert max(scans_per_path.values()) == 5


def test_validation_counts_rows_during_metadata_scan(spark, warehouse, monkeypatch):
    warehouse.table("plain").overwrite(spark.range(3))
    assert validation.validate(warehouse, "plain").counts[0] == ("plain", 3, True, None)

    monkeypatch.setattr(
        validation, "count_in_one_job", lambda _: pytest.fail("table counted")
    )
    samples.populate_event_table(
        warehouse, samples.parse_event_rows(samples.FIRST_FILE)
    )
    count_check = validation.validate(warehouse, minimum=9).counts[0]
    assert count_check == (events.PARENT_TABLE, 8, False, "fewer than 9 rows")
