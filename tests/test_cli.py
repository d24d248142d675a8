"""End-to-end CLI tests, from warehouse setup to teardown."""

import gzip
import json
from datetime import datetime
from uuid import uuid4

import pytest

from quayside.cli import build_parser, main
from tests.support import samples
from tests.support.odd_dataset import write_dataset
from tests.support.samples import write_landing_file, make_signup_csv


@pytest.fixture
def run(spark, settings, tmp_path, capsys):
    """Provide a function that runs a command, checks its exit status, and returns its output."""
    settings({"spark.sql.session.timeZone": "UTC"})
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        f"cli_{uuid4().hex}",
    ]

    def run_command(*args, status=0):
        actual_status = main([*common_args, *map(str, args)])
        output = "".join(capsys.readouterr())
        assert actual_status == status, output
        return output

    return run_command


def test_warehouse_lifecycle(run, tmp_path):
    count_query = "SELECT COUNT(*) || ' events' FROM PARENT_EVENTS"
    run("setup")
    assert "FAILED" in run("validate", status=1)
    assert "loaded 1 of 1 files" in run(
        "load", write_landing_file(tmp_path, "a.csv", samples.FIRST_FILE)
    )
    assert "passed" in run("validate")

    write_landing_file(tmp_path / "bucket", "good.csv", make_signup_csv("9,new"))
    write_landing_file(tmp_path / "bucket", "bad.csv", make_signup_csv("nine,new"))
    assert "unreadable id" in run(
        "watch", tmp_path / "bucket", "--once", "--no-validation", status=1
    )
    assert "9 events" in run("sql", count_query)
    assert "bad.csv" in run("runs")
    assert "MERGE INTO" in run("audit")
    assert "|a.csv" in run("ledger", "--rebuild")

    run("rollback")
    run("compact")
    assert "8 events" in run("sql", count_query)
    assert run("unused", "--keep-versions", 1).count("/data/") == 2

    assert "RICH: 3 rows" in run(
        "view", "--name", "rich", "--filter", "event_metadata:amount > 100"
    )
    assert "error:" in run("view", "--name", "rich", "--filter", "nope = 1", status=2)
    assert "RICH" in run("view", "--list")
    run("view", "--drop", "rich")
    assert "RICH" not in run("view", "--list")

    run("teardown")
    assert "TABLE_OR_VIEW_NOT_FOUND" in run("sql", count_query, status=2)


def test_infers_schema_and_loads_feed_with_schema_drift(run, tmp_path):
    folder = tmp_path / "prices"
    write_landing_file(
        folder, "1.csv", "sku,unit price,since\n1,2.50,01/31/2025\n2,NA,02/01/2025\n"
    )
    write_landing_file(folder, "2.csv", "sku,cost,since\n2,4,2025-03-01\n")
    write_landing_file(folder, "3.csv", "sku,unit price,since\nthree,1.5,2025-03-01\n")

    output = run("detect", folder, "--table", "prices")
    assert (
        'PRICES (\n    "SKU" INTEGER,\n    "UNIT PRICE" FLOAT,\n    "SINCE" DATE\n)'
        in output
    )
    assert all(change in output for change in ("added", "missing", "retyped"))

    assert "3.csv" in run("feed", folder, "--table", "prices", status=1)
    assert "6.5" in run("sql", 'SELECT SUM("UNIT PRICE") FROM prices')


def test_feed_evolves_schema_and_reports_corrupt_file(run, tmp_path):
    folder = tmp_path / "prices"
    write_landing_file(folder, "1.csv", "sku,price\n1,2.50\n")
    write_landing_file(folder, "2.csv", "colour,SKU\nred,1\n")
    # This gzip file is intentionally truncated.
    write_landing_file(folder, "3.csv.gz", gzip.compress(b"sku,price\n2,4\n")[:-4])
    assert "3.csv.gz" in run("feed", folder, "--table", "prices", "--evolve", status=1)
    assert "[{1, 2.5, red}]" in run("sql", "SELECT collect_list(struct(*)) FROM prices")


def test_merges_and_streams_into_adopted_table(run, tmp_path):
    noon = datetime(2025, 1, 1, 12)
    data_dir = tmp_path / "data"
    write_dataset(
        data_dir,
        parent_events=[(1, "old", "DE", "signup", None, '{"user_id": 5}')],
        staging_events=[(1, 2, noon, "1", "new", "FR", "signup", None, None)],
        bucket_uploads=[(7, "a.csv", noon, None)],
        event_lines=[(7, 2, "2,announced,DE,signup,,")],
        query_history=[(1, "SELECT 1", "nightly", noon, 1500)],
    )
    for name in ("bucket_uploads", "query_history"):
        write_landing_file(
            tmp_path / name, "0.parquet", (data_dir / f"{name}.parquet").read_bytes()
        )

    run("setup", "--adopt", data_dir / "parent_events.parquet")
    merge_output = run(
        "merge", data_dir / "staging_events.parquet", "--columns", "name"
    )
    assert "0 rows inserted, 1 updated" in merge_output
    run(
        "listen",
        tmp_path / "bucket_uploads",
        "--lines",
        data_dir / "event_lines.parquet",
        "--once",
    )
    query_output = run(
        "sql", "SELECT concat_ws('=', name, user_id) FROM GERMANY_EVENTS"
    )
    assert "new=5" in query_output
    assert "announced" in query_output

    run("stream", "cost", tmp_path / "query_history", "--once")
    assert "nightly" in run("sql", "SELECT * FROM HOURLY_COST")


def test_rebuilds_ledger_from_run_log_files(run, tmp_path):
    timestamps = dict.fromkeys(("started_at", "completed_at"), "2025-01-01T12:00:00")
    log = json.dumps(
        {"file": "loaded.csv", "status": "success", **timestamps}, indent=2
    )
    write_landing_file(tmp_path / "logs", "run_1.json", log)
    write_landing_file(
        tmp_path / "logs", "run_2.json", log.replace("loaded", "cut_off")[:-1]
    )
    ledger_output = run("ledger", "--rebuild", "--log-folder", tmp_path / "logs")
    assert "loaded.csv" in ledger_output
    assert "cut_off.csv" not in ledger_output


def test_report_writes_query_result_to_output_folder(
    spark, run, sample_dataset, tmp_path
):
    run(
        "report",
        "audit_recent_queries",
        sample_dataset,
        "--output",
        tmp_path / "latest",
    )
    assert spark.read.parquet(str(tmp_path / "latest")).count() == 10


def test_watcher_polls_every_minute_by_default():
    options = build_parser().parse_args(["--warehouse", "w", "watch", "bucket"])
    assert (options.interval, options.once, options.reload_changed) == (
        60,
        False,
        False,
    )
