"""Tests for the watcher and its ledger of loaded files, using a real landing folder."""

import pytest

from quayside.errors import QuaysideError
from quayside.plans.installation import tear_down
from quayside.plans.watcher import Watcher, poll_folder
from quayside.sources.landing import LandingFolder
from quayside.storage.ledger import Ledger
from quayside.storage.logs import RunLog
from quayside.storage.table import StoredTable
from quayside.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    write_landing_file,
    make_signup_csv,
    read_ids_and_names,
)


def make_watcher(warehouse, folder, **options):
    return Watcher(
        warehouse,
        LandingFolder(warehouse.spark, str(folder)),
        validate=False,
        **options,
    )


def list_ledger_object_names(warehouse):
    return sorted(entry.object_name for entry in Ledger(warehouse).entries().collect())


def test_retries_failed_files_and_skips_loaded_files(warehouse, tmp_path):
    watcher = make_watcher(warehouse, tmp_path)
    write_landing_file(tmp_path, "a.csv", make_signup_csv("1,later"), second=2)
    write_landing_file(
        tmp_path, "b.csv", make_signup_csv("1,earlier", ",keyless"), second=1
    )
    write_landing_file(tmp_path, "bad.csv", make_signup_csv("two,wrong"), second=3)
    watcher.poll(1)
    assert read_ids_and_names(warehouse) == [",keyless", "1,later"]
    assert list_ledger_object_names(warehouse) == ["a.csv", "b.csv"]

    write_landing_file(tmp_path, "bad.csv", make_signup_csv("2,corrected"), second=4)
    write_landing_file(tmp_path, "a.csv", make_signup_csv("1,replaced"), second=5)
    watcher.poll(2)
    assert watcher.poll(3) is None
    assert read_ids_and_names(warehouse) == [",keyless", "1,later", "2,corrected"]

    reloading_watcher = make_watcher(warehouse, tmp_path, reload_changed=True)
    reloading_watcher.poll(4)
    assert reloading_watcher.poll(5) is None
    assert read_ids_and_names(warehouse) == [",keyless", "1,replaced", "2,corrected"]
    assert list_ledger_object_names(warehouse) == ["a.csv", "b.csv", "bad.csv"]
    assert_same_rows(
        RunLog(warehouse).attempts().select("poll_no", "object_name", "status"),
        [
            (1, "a.csv", "success"),
            (1, "b.csv", "success"),
            (1, "bad.csv", "error"),
            (2, "bad.csv", "success"),
            (4, "a.csv", "success"),
        ],
    )


def test_unreadable_file_does_not_block_other_files(warehouse, tmp_path, monkeypatch):
    original_read = LandingFolder.read

    def read_after_changes(folder, queue):
        (tmp_path / "moved.csv").rename(tmp_path / "moved.tmp")
        write_landing_file(
            tmp_path, "growing.csv", make_signup_csv("3,growing", "4,grown")
        )
        return original_read(folder, queue)

    for event_id, name in enumerate(["good", "moved", "growing"], 1):
        write_landing_file(
            tmp_path, f"{name}.csv", make_signup_csv(f"{event_id},{name}")
        )
    watcher = make_watcher(warehouse, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(LandingFolder, "read", read_after_changes)
        watcher.poll()
    assert (read_ids_and_names(warehouse), list_ledger_object_names(warehouse)) == (
        ["1,good"],
        ["good.csv"],
    )
    assert (
        RunLog(warehouse)
        .attempts()
        .filter("error LIKE 'the file cannot be read%'")
        .count()
        == 2
    )

    (tmp_path / "moved.tmp").rename(tmp_path / "moved.csv")
    watcher.poll()
    assert read_ids_and_names(warehouse) == [
        "1,good",
        "2,moved",
        "3,growing",
        "4,grown",
    ]


def test_polling_one_small_file_stays_within_spark_job_limit(
    spark, warehouse, tmp_path
):
    sc = spark.sparkContext
    for poll_no in (1, 2):
        write_landing_file(
            tmp_path, f"{poll_no}.csv", make_signup_csv(f"{poll_no},name")
        )
        sc.setJobGroup(f"{warehouse.namespace} {poll_no}", "one poll")
        assert poll_folder(warehouse, str(tmp_path)).validated
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(f"{warehouse.namespace} 2")) <= 26


def test_polls_with_only_failing_files_leave_table_unchanged(warehouse, tmp_path):
    write_landing_file(tmp_path, "bad.csv", make_signup_csv("one,wrong"))
    watcher = make_watcher(warehouse, tmp_path)
    watcher.run(interval_seconds=0, polls=2)
    assert (
        watcher.table.version().base.n_bytes,
        list_ledger_object_names(warehouse),
    ) == (0, [])
    attempts_df = (
        RunLog(warehouse)
        .attempts()
        .select("poll_no", "status", "inserted", "total_rows")
    )
    assert_same_rows(attempts_df, [(1, "error", None, None), (2, "error", None, None)])


@pytest.mark.parametrize(
    ("owner", "step"),
    [(StoredTable, "write_merged"), (RunLog, "append"), (Ledger, "mark")],
    ids=["before the merge", "before the log", "before the ledger"],
)
def test_crash_recovery_loads_rows_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, owner, step
):
    def simulate_crash(*args):
        raise InterruptedError

    write_landing_file(tmp_path, "a.csv", make_signup_csv("1,keyed", ",keyless"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, simulate_crash)
        make_watcher(warehouse, tmp_path).poll()

    reopened_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_restarted"
    )
    make_watcher(reopened_warehouse, tmp_path).poll()
    assert read_ids_and_names(reopened_warehouse, "GERMANY_EVENTS") == [
        ",keyless",
        "1,keyed",
    ]
    assert list_ledger_object_names(reopened_warehouse) == ["a.csv"]
    assert RunLog(reopened_warehouse).attempts().count() == 1


def test_loads_only_csv_files_directly_under_prefix_and_teardown_preserves_them(
    warehouse, tmp_path
):
    names = [
        "in/a.csv",
        "in/b.CSV",
        "in/c.csv.tmp",
        "in/_d.csv",
        "in/sub/e.csv",
        "f.csv",
    ]
    names += ["in/.g.csv", "in/h_10:00 [1].csv"]
    for event_id, name in enumerate(names):
        write_landing_file(tmp_path, name, make_signup_csv(f"{event_id},{name}"))
    assert poll_folder(warehouse, str(tmp_path), prefix="in/").files_tried == 4
    assert read_ids_and_names(warehouse) == [
        f"{event_id},{names[event_id]}" for event_id in (0, 3, 6, 7)
    ]

    tear_down(warehouse)
    tear_down(warehouse)
    assert not warehouse.spark.catalog.databaseExists(warehouse.namespace)
    assert list_ledger_object_names(warehouse) == []
    assert all((tmp_path / name).exists() for name in names)


def test_watcher_keeps_running_after_failed_poll(warehouse, tmp_path, monkeypatch):
    attempted_polls = []

    def failing_poll(poll_no):
        attempted_polls.append(poll_no)
        raise QuaysideError("the bucket is unreachable")

    watcher = make_watcher(warehouse, tmp_path)
    monkeypatch.setattr(watcher, "poll", failing_poll)
    watcher.run(interval_seconds=0, polls=3)
    assert attempted_polls == [1, 2, 3]


def test_json_ledger_is_imported_unless_truncated(warehouse, tmp_path):
    ledger = Ledger(warehouse)
    ledger.import_json(
        write_landing_file(
            tmp_path, "whole.json", '[\n "a.csv",\n "b\\u00fc.csv", "a.csv"\n]'
        )
    )
    with pytest.raises(QuaysideError, match="cut off"):
        ledger.import_json(write_landing_file(tmp_path, "cut.json", '["c.csv", "d.c'))
    assert list_ledger_object_names(warehouse) == ["a.csv", "bü.csv"]
    ledger.clear()
    assert list_ledger_object_names(warehouse) == []
