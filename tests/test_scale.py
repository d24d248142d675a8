"""Test cluster-scale behaviour: scan pruning, shuffle avoidance, and skew handling."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quayside import events
from quayside.operators import conflicts, duplicates, history, merge, scaling, staging
from quayside.queries.index import discover_queries
from quayside.scratch import Scratch
from quayside.sources.dataset import read_table
from quayside.sources.landing import UploadLog, build_upload_queue
from quayside.storage.layout import REWRITE_RARELY
from quayside.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.models import ReferenceModel

QUERIES = discover_queries()

# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("view_germany_events", "EqualTo(COUNTRY,DE)"),
        ("view_recent_signups_7d", "GreaterThanOrEqual(EVENT_DATE,2025-02-22)"),
        ("view_date_range_unflattened", "LessThanOrEqual(EVENT_DATE,2025-01-31)"),
        ("view_over_other_table", "EqualTo(event_type,purchase)"),
    ],
)
def test_view_uses_single_scan_with_filter_pushdown(
    spark, sample_dataset, plan_of, name, pushed
):
    plan = plan_of(QUERIES[name](spark, sample_dataset))
    assert pushed in plan
    assert plan.count("PushedFilters") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def make_skewed_table_and_changes(spark, n_rows, crowded_id):
    """Return a table where a third of the rows share one id, and a change set for ids 0-99."""
    scratch = Scratch(spark)
    column_exprs = f"IF(id % 3 = 0, {crowded_id}, id) AS id", "md5(string(id)) AS value"
    target_df = scratch.store(spark.range(0, n_rows, 1, 8).selectExpr(*column_exprs))
    source_df = spark.range(100).selectExpr(
        "id", "'new' AS value", "1 AS _load_id", "id AS _line_no"
    )
    return target_df, merge.ChangeSet.store(
        merge.resolve_changes(source_df, target_df, "id"), "id", scratch
    )


def test_small_batch_does_not_shuffle_target(spark, plan_of):
    target_df, changes = make_skewed_table_and_changes(spark, 3000, crowded_id=0)
    assert not re.search(r"\bExchange", plan_of(changes.apply_to(target_df)))


def test_hot_key_rows_stay_distributed_across_partitions(spark, settings):
    target_df, changes = make_skewed_table_and_changes(spark, 60_000, crowded_id=0)
    settings(LARGE_SCALE_CONF | {"spark.sql.files.minPartitionNum": "8"})
    for df, expected_count in [
        (changes.apply_to(target_df), 60_033),
        (changes.matched_rows(target_df), 20_066),
    ]:
        rows = df.withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == expected_count
        assert max(Counter(row.task for row in rows if row.id == 0).values()) <= 5000
    assert changes.apply_to(target_df).filter("value = 'new'").count() == 20_099


def test_large_batch_splits_null_keys_with_skew_join(spark, settings, plan_of):
    target_df, changes = make_skewed_table_and_changes(spark, 30_000, crowded_id="NULL")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    settings(LARGE_SCALE_CONF | skew_join_conf)
    merged_df = changes.apply_to(target_df).withColumn("task", F.spark_partition_id())
    partition_counts = Counter(
        row.task for row in merged_df.collect() if row.id is None
    )
    assert "skew=true" in plan_of(merged_df, "simple")
    assert partition_counts.total() == 10_000
    assert len(partition_counts) > 1


@pytest.mark.parametrize("crowded_id", [-1, None], ids=["unmatched key", "null key"])
def test_unmatched_hot_key_stays_distributed_without_aqe(spark, settings, crowded_id):
    target_df, changes = make_skewed_table_and_changes(
        spark, 60_000, crowded_id or "NULL"
    )
    no_aqe_conf = {
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    settings(LARGE_SCALE_CONF | no_aqe_conf)
    rows = (
        changes.apply_to(target_df).withColumn("task", F.spark_partition_id()).collect()
    )
    partition_counts = Counter(row.task for row in rows if row.id == crowded_id)
    assert partition_counts.total() == 20_000
    assert max(partition_counts.values()) <= 5000


def test_metadata_join_does_not_shuffle_large_file_lines(spark, settings, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_LONG_FILES", 2)
    settings(LARGE_SCALE_CONF)
    lines_df = spark.range(0, 2400, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS file")
    files_df = spark.range(2400).selectExpr("id AS file", "-id AS turn")
    joined_df = scaling.join_file_metadata(
        lines_df, files_df, ["file"], scaling.MAX_BROADCAST_ROWS + 1
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.turn + row.file for row in rows] == [0] * 2400
    assert max(Counter(row.task for row in rows if row.file == 0).values()) == 100


def test_only_source_batch_uses_sort_aggregate(spark, plan_of):
    df = spark.range(10).selectExpr(
        "id", "'x' AS value", "id AS _load_id", "id AS _line_no"
    )
    plan = plan_of(merge.resolve_changes(df, df, "id", newer_only=True), "simple")
    sort_aggregates = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert sort_aggregates and not any("count(" in line for line in sort_aggregates)


def test_reading_large_merged_table_does_not_shuffle_base(
    spark, settings, monkeypatch, plan_of
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 10)
    settings(LARGE_SCALE_CONF)
    warehouse = Warehouse.temporary(spark, policy=REWRITE_RARELY)
    table = warehouse.table("things")
    table.overwrite(make_skewed_table_and_changes(spark, 60_000, crowded_id=-1)[0])
    source_df = spark.range(100).selectExpr(
        "id", "'new' AS value", "1 AS _load_id", "id AS _line_no"
    )
    for _ in range(2):
        table.upsert(source_df, "id")
    assert (table.version().base.n_rows, table.version().hides_few_keys) == (
        40_034,
        False,
    )

    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_reopened")
    view_df = reopened.views.create(
        "new", "value = 'new'", source="things", columns=None
    )
    plan_above_scan, _, plan_from_scan = plan_of(view_df, "simple").partition(
        "FileScan"
    )
    assert "Exchange" not in plan_above_scan
    assert "Bucketed: true" in plan_from_scan.splitlines()[0]
    assert (view_df.count(), reopened.read("things").count()) == (100, 60_034)


def test_batch_read_pushes_down_upload_id_range(spark, odd_dataset, plan_of):
    upload_log = UploadLog.of_lines(
        lambda: read_table(spark, odd_dataset, "event_lines")
    )
    queue = build_upload_queue(
        upload_log.uploads().filter("upload_id IN (7, 9)"),
        upload_log.order,
        Scratch(spark),
    )
    pushed_filters = "GreaterThanOrEqual(upload_id,7), LessThanOrEqual(upload_id,9)"
    assert pushed_filters in plan_of(upload_log.read(queue))


def test_running_totals_span_range_partitions(spark, settings):
    settings(LARGE_SCALE_CONF)
    df = spark.range(1000).selectExpr(
        "-id AS place", "IF(id < 300, NULL, id * 1000000000) AS n"
    )
    ordered = scaling.sort_with_index(df, ["place"], Scratch(spark))
    assert (ordered.n_rows, ordered.n_ranges) == (1000, 8)
    totals_df = scaling.add_running_totals(
        ordered.rows, ordered.n_ranges, {"total": F.col("n")}
    )
    rows = totals_df.orderBy("place").collect()
    assert [row.total for row in rows] == list(accumulate(row.n or 0 for row in rows))


@pytest.mark.parametrize("name", ["etl_run_results", "run_cost_attribution"])
def test_results_do_not_depend_on_partitioning(
    spark, settings, monkeypatch, odd_dataset, name
):
    monkeypatch.setattr(scaling, "FEW_ROWS", 0)
    settings(LARGE_SCALE_CONF)
    assert_same_rows(
        QUERIES[name](spark, odd_dataset), getattr(ReferenceModel(odd_dataset), name)()
    )


def test_hot_key_version_history_spans_range_partitions(spark, settings, odd_dataset):
    settings(LARGE_SCALE_CONF)
    staged_df = read_table(spark, odd_dataset, "staging_events")
    accepted_df = staging.exclude_loads(staged_df, staging.find_failed_loads(staged_df))
    history_df = history.build_version_history(
        accepted_df, Scratch(spark), max_ordinary_rows=4
    )
    expected = [
        (*row[:8], row[-1])
        for row in ReferenceModel(odd_dataset).event_version_history()
    ]
    assert_same_rows(events.variants_to_json(history_df), expected)


def test_keys_over_row_limit_are_not_broadcast_despite_size_estimate(spark, plan_of):
    keys_df = scaling.limit_broadcast(spark.range(5), scaling.MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" not in plan_of(merge.semi_join_keys(spark.range(10), keys_df))


def test_detects_duplicate_uploads_across_line_blocks(spark, odd_dataset):
    lines_df = read_table(spark, odd_dataset, "event_lines")
    duplicates_df = duplicates.duplicate_uploads(
        lines_df, Scratch(spark), lines_per_block=3
    )
    assert_same_rows(duplicates_df, ReferenceModel(odd_dataset).duplicate_uploads())


def test_long_conflict_chain_forms_one_connected_component(spark):
    def permute_id(id_expr):
        return f"({id_expr}) * 77 % 257"

    endpoints_df = spark.range(256).selectExpr(
        f"{permute_id('id')} AS a", f"{permute_id('id + 1')} AS b"
    )
    edges_df = endpoints_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    components_df = conflicts.connected_components(edges_df, Scratch(spark))
    assert_same_rows(components_df, [(node, 0) for node in range(257)])
