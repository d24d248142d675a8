"""Test that validation reports failures without raising and tagged jobs record query history."""

from collections import Counter

import pytest

from quayside.plans import validation
from quayside.queries import merges, quality
from tests.support import rules, samples
from tests.support.models import ReferenceModel
from tests.support.models.base import count_view_rows


def test_missing_table_does_not_block_other_row_counts(spark, odd_dataset):
    expected_counts = count_view_rows(ReferenceModel(odd_dataset).parent)
    min_rows = expected_counts["PARENT_EVENTS"]
    checks = quality.validate_row_counts(spark, odd_dataset, minimum=min_rows).collect()
    assert {row.table_name: row.row_count for row in checks} == expected_counts | {
        "MISSING_TABLE": -1
    }
    assert [row.table_name for row in checks if row.ok] == ["PARENT_EVENTS"]
    assert all(row.error is None if row.ok else row.error for row in checks)


def test_sample_rows_are_subset_of_table_rows(spark, odd_dataset):
    sample = quality.validate_sample_rows(spark, odd_dataset, size=7).collect()
    sample_counts = Counter(
        (*row[:5], rules.to_json(row.event_metadata)) for row in sample
    )
    assert sample_counts.total() == 7
    assert sample_counts <= Counter(
        row[:6] for row in ReferenceModel(odd_dataset).parent
    )


def test_report_lists_failed_checks(warehouse):
    assert [value for _, _, value, _ in validation.validate(warehouse).checks()] == [
        -1
    ] * 4 + [0]

    samples.populate_event_table(
        warehouse, samples.parse_event_rows(samples.FIRST_FILE)
    )
    report = validation.validate(warehouse)
    assert not report.ok
    assert [subject for _, subject, _, ok in report.checks() if not ok] == [
        "GERMANY_EVENTS",
        "RECENT_SIGNUPS",
    ]
    assert "user_id is present in 8 of 8 rows" in str(report)
    assert str(report).count("event_date") == 3


def test_jobs_are_tagged_and_failed_statement_is_recorded(spark, warehouse):
    query_log = warehouse.work
    with pytest.raises(ZeroDivisionError), query_log.tagged("nightly"):
        with query_log.statement("SELECT 1 / 0"):
            assert "nightly" in spark.sparkContext.getJobTags()
            raise ZeroDivisionError
    assert "nightly" not in spark.sparkContext.getJobTags()
    assert query_log.history().select("query_text", "query_tag").collect() == [
        ("SELECT 1 / 0", "nightly")
    ]


def test_tagged_load_records_statements_in_order(spark, sample_dataset):
    history = (
        merges.tag_and_record_work(spark, sample_dataset)
        .orderBy("start_time")
        .collect()
    )
    statement_types = [row.query_text.split()[0] for row in history]
    assert statement_types == ["CREATE"] * 4 + [
        "MERGE",
        "DROP",
        "CREATE",
        "CREATE",
        "SELECT",
    ]
    assert "country = 'DE'" in history[6].query_text
    assert len({row.query_id for row in history}) == 9
    assert all(
        row.query_tag == "event_etl" and row.total_elapsed_time > 0 for row in history
    )


def test_query_history_supports_recent_statement_and_cost_sql(warehouse):
    samples.populate_event_table(
        warehouse, samples.parse_event_rows(samples.FIRST_FILE)
    )
    warehouse.views.create("german", "country = 'DE'")
    latest_df = warehouse.sql("""
        SELECT query_text, total_elapsed_time / 1000 AS seconds FROM QUERY_HISTORY
        WHERE query_tag = 'event_etl' ORDER BY start_time DESC LIMIT 10""")
    assert [row.query_text.split()[3] for row in latest_df.collect()] == [
        "VIEW",
        "TABLE",
    ]
    cost_df = warehouse.sql("""
        WITH week AS (
            SELECT * FROM query_history WHERE start_time > DATEADD('day', -7, CURRENT_TIMESTAMP()))
        SELECT query_tag, COUNT(*) FROM week GROUP BY query_tag""")
    assert cost_df.collect() == [("event_etl", 2)]
