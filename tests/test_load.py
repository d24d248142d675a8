"""Test the batch load job on files on disk. Corrupt and malformed inputs are synthetic."""

import gzip
import json
import random

import pytest

from quayside.files import Location
from quayside.operators import attempts, audit, run_reports
from quayside.plans import stage
from quayside.plans.batch import rejected_lines_path
from quayside.plans.load import load_files
from quayside.scratch import Scratch
from quayside.session import utc_now
from quayside.sources import landing, records, run_logs
from quayside.storage.history import LOAD_TAG
from quayside.storage.logs import RunLog
from tests.support import rules, samples
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    write_landing_file,
    make_signup_csv,
    read_ids_and_names,
)

# Row counts per filter after loading the first file, the updated file, and the three later files.
EXPECTED_COUNTS = {
    "true": (8, 10, 22),
    "country='DE'": (5, 6, 6),
    "event_type='signup'": (4, 5, 11),
    "country='US'": (1, 1, 3),
    "country='FR'": (2, 2, 2),
    "event_type='purchase'": (4, 5, 11),
    "event_date >= '2025-01-05'": (4, 6, 18),
    "event_date BETWEEN '2025-01-01' AND '2025-01-31'": (8, 10, 10),
    "event_metadata:amount > 100": (3, 3, 7),
    "event_metadata:session_duration > 30": (2, 3, 8),
    "country='DE' AND event_type='signup'": (3, 3, 3),
    "country='US' AND event_metadata:amount > 50": (1, 1, 2),
    "event_metadata:user_id IS NOT NULL": (8, 10, 22),
}


def test_three_sequential_loads_end_to_end(spark, warehouse, tmp_path):
    def count_rows_by_filter():
        count_exprs = ", ".join(
            f"count_if({condition})" for condition in EXPECTED_COUNTS
        )
        return warehouse.sql(
            f"SELECT {count_exprs} FROM STAGING_DB.PUBLIC.PARENT_EVENTS"
        ).first()

    first_event_sql = "SELECT session_duration, amount FROM GERMANY_EVENTS WHERE id = 1"

    first_batch = load_files(
        warehouse, write_landing_file(tmp_path, "first.txt", samples.FIRST_FILE)
    )
    actual_counts = [count_rows_by_filter()]
    assert warehouse.sql(first_event_sql).first() == (45, 120.5)
    expected_types = ["INTEGER", "VARCHAR", "VARCHAR", "VARCHAR", "DATE", "VARIANT"]
    assert [
        column.type for column in RunLog(warehouse).attempts().first().columns
    ] == expected_types
    assert (
        "Validation of PARENT_EVENTS: passed"
        in Location(spark, first_batch.report_path).read_text()
    )

    load_files(
        warehouse, write_landing_file(tmp_path, "updated.csv", samples.UPDATED_FILE)
    )
    actual_counts.append(count_rows_by_filter())
    assert warehouse.sql(first_event_sql).first() == (90, None)

    for batch_no, content in enumerate(samples.LATER_FILES, 1):
        write_landing_file(tmp_path / "later", f"batch_{batch_no}.csv", content)
    load_files(warehouse, str(tmp_path / "later"), validate=False)
    actual_counts.append(count_rows_by_filter())
    assert (
        dict(zip(EXPECTED_COUNTS, zip(*actual_counts, strict=True), strict=True))
        == EXPECTED_COUNTS
    )

    runs_df = run_logs.runs(run_logs.parse_logs(RunLog(warehouse).documents()))
    assert_same_rows(
        runs_df.select("file", "status", "rows_staged", "inserted", "total_rows"),
        [
            ("first.txt", "success", 8, 8, 8),
            ("updated.csv", "success", 10, 2, 10),
            ("batch_1.csv", "success", 5, 5, 15),
            ("batch_2.csv", "success", 4, 4, 19),
            ("batch_3.csv", "success", 3, 3, 22),
        ],
    )
    history_df = warehouse.work.history()
    assert (
        history_df.filter("query_text LIKE 'MERGE%' AND total_elapsed_time > 0").count()
        == 3
    )
    assert (
        audit.recent_cost(history_df, LOAD_TAG, utc_now()).first().query_count
        == history_df.count()
    )


def test_failures_are_isolated_per_file(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "a b+ü%20.csv",
        make_signup_csv("1,a", '2,"open', "x,too,long").replace("\n", "\r\n"),
    )
    write_landing_file(tmp_path, "bad_id.csv", make_signup_csv("3,lost", "3.5,lost"))
    write_landing_file(
        tmp_path, "cut.csv.gz", gzip.compress(make_signup_csv("4,lost").encode())[:-4]
    )
    write_landing_file(tmp_path, "empty.csv", "")
    write_landing_file(tmp_path, "header_only.csv", make_signup_csv())
    write_landing_file(
        tmp_path,
        "packed.csv.gz",
        gzip.compress(make_signup_csv("001,b", '5,"two\nlines"').encode()),
    )
    write_landing_file(tmp_path, "ignored.txt", make_signup_csv("6,ignored"))
    write_landing_file(tmp_path, "folder/ignored.csv", make_signup_csv("7,ignored"))

    batch = load_files(
        warehouse, str(tmp_path), "other_events", validate=False, multiline=False
    )

    assert read_ids_and_names(warehouse, "OTHER_EVENTS_GERMANY_EVENTS") == [
        "1,b",
        "5,two\nlines",
    ]
    assert "GERMANY_EVENTS" not in warehouse.views.definitions()
    assert_same_rows(
        batch.results(spark).select(
            "object_name", "error", "inserted", "updated", "total_rows"
        ),
        [
            ("a b+ü%20.csv", None, 1, 0, 1),
            ("bad_id.csv", "unreadable id in line 3", 0, 0, 1),
            ("cut.csv.gz", "the file cannot be decompressed or decoded", 0, 0, 1),
            ("empty.csv", "the file is empty", 0, 0, 1),
            ("header_only.csv", None, 0, 0, 1),
            ("packed.csv.gz", None, 1, 1, 2),
        ],
    )
    rejected_df = spark.read.parquet(rejected_lines_path(batch.folder)).select(
        "line_no", "reason"
    )
    assert_same_rows(rejected_df, [(3, "bad_quoting"), (4, "too_many_fields")])


def test_empty_folder_loads_nothing(warehouse, tmp_path):
    assert load_files(warehouse, str(tmp_path)) is None
    assert warehouse.table_names() == []


def test_run_log_records_per_file_results(warehouse, tmp_path):
    write_landing_file(tmp_path, "bad.csv", make_signup_csv("one,wrong"))
    write_landing_file(
        tmp_path, "drifted.csv", f"{samples.HEADER}\n9,1,2,3.5,junk,junk\n"
    )
    write_landing_file(
        tmp_path, "semicolons.csv", make_signup_csv("1,a").replace(",", ";")
    )
    batch = load_files(warehouse, str(tmp_path), validate=False)

    raw_logs_df = RunLog(warehouse).documents()
    logs_by_file = {
        log["file"]: log
        for log in (json.loads(row.body) for row in raw_logs_df.collect())
    }
    assert "etl_result" not in logs_by_file["bad.csv"]
    expected_types = ["INTEGER", "INTEGER", "INTEGER", "FLOAT", "VARCHAR", "VARCHAR"]
    assert (
        list(logs_by_file["drifted.csv"]["etl_result"]["schema"].values())
        == expected_types
    )
    assert (
        logs_by_file["semicolons.csv"]["etl_result"]["warning"]
        == attempts.ALL_REJECTED_MESSAGE
    )
    health = run_reports.summarize_daily_health(
        run_logs.runs(run_logs.parse_logs(raw_logs_df))
    ).first()
    assert health.run_seconds == pytest.approx(batch.duration_seconds, abs=1e-4)


def test_stages_hidden_archives_and_reports_empty_archives(warehouse, tmp_path):
    write_landing_file(
        tmp_path, "_u.csv.gz", gzip.compress(make_signup_csv("1,a").encode())
    )
    write_landing_file(tmp_path, "empty.csv.gz", b"")
    assert stage.stage_archives(warehouse, str(tmp_path)) == 1
    corrupt_files_df = warehouse.read(stage.DAMAGED_FILES_TABLE)
    assert_same_rows(corrupt_files_df, [("empty.csv.gz", records.EMPTY_FILE_ERROR)])


def split_records(text, multiline):
    start = 0
    while start < len(text):
        end = (
            rules.read_record(text, start)[1]
            if multiline
            else text.find("\n", start) + 1
        )
        record = text[start : end or None]
        yield record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")
        start += len(record)


@pytest.mark.parametrize("multiline", [True, False])
def test_preserves_records_and_line_numbers_across_splits(
    spark, monkeypatch, tmp_path, multiline
):
    monkeypatch.setattr(records, "SPLIT_BYTES", 400)
    monkeypatch.setattr(records, "PIECE_BYTES", 30)
    rng = random.Random(1)
    tokens = ['"', '""', ',"', ",", "\n", "\r\n", "é", "text"]
    file_contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=n)) for n in (3, 700, 900, 1500)
    }
    file_contents["long.csv"] = (
        'a\n"' + "a line in a field\n" * 80 + '",b\n' + "c" * 900 + "\nd"
    )
    for name, text in file_contents.items():
        write_landing_file(tmp_path, name, text)

    folder = landing.LandingFolder(spark, str(tmp_path), multiline=multiline)
    lines_df = landing.read_files(folder, Scratch(spark)).lines

    expected = [
        (name, *numbered_record)
        for name, text in file_contents.items()
        for numbered_record in enumerate(split_records(text, multiline), 1)
    ]
    assert_same_rows(lines_df.select("object_name", "line_no", "line"), expected)


def test_uncompressed_files_are_multiline_by_default(spark, tmp_path):
    write_landing_file(tmp_path, "notes.csv", '\ufeffid,note\r\n1,"a\r\nb"\r\n2,c')
    feed = landing.read_feed(
        landing.LandingFolder(spark, str(tmp_path)), "notes", Scratch(spark)
    )
    expected = [(1, "id,note"), (2, '1,"a\r\nb"'), (3, "2,c")]
    assert_same_rows(feed.lines.select("line_no", "line"), expected)
