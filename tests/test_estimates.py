"""Test approximate aggregates against exact results and predictions against held-out rows."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from quayside.operators import feed_checks
from quayside.operators.durations import DurationModel
from quayside.queries import analytics, merges, operations, schemas
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from tests.support import rules
from tests.support.models import ReferenceModel
from tests.support.odd_dataset import write_dataset

NOON = datetime(2025, 2, 1, 12)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_users_at_every_grouping_level(spark, tmp_path):
    rng = random.Random(1)
    rows = [(None, "", "DE", "", None, '{"user_id": 1}')]
    users_by_group = defaultdict(list)
    for _ in range(60_000):
        country = rng.choice(["DE", "de", None])
        month = date(2025, rng.randint(1, 2), 1)
        user_id = rng.choice([1000, rng.randrange(2**40, 2**40 + 50_000), None])
        rows.append(
            (
                None,
                "",
                country,
                "",
                month.replace(day=9),
                json.dumps({"user_id": user_id}),
            )
        )
        groups = [("country_month", country, month), ("country", country, None)]
        for group in (
            [*groups, ("month", None, month), ("all", None, None)] if user_id else []
        ):
            users_by_group[group].append(user_id)

    actual = analytics.approx_distinct_users(
        spark, write_dataset(tmp_path, parent_events=rows)
    )
    actual = {tuple(row[:3]): row[3:] for row in actual.collect()}
    assert actual.keys() == users_by_group.keys()
    for group, (n_events, approx_users) in actual.items():
        assert n_events == len(users_by_group[group])
        assert is_within_tolerance(approx_users, len(set(users_by_group[group])))


def test_detects_hot_keys_among_many_rare_keys(spark, tmp_path):
    counts = {1: 30_000, 7: 500, 8: 399} | dict.fromkeys(range(100, 69_201), 1)
    ids = [
        f"{key:03}" if n % 2 else str(key)
        for n, key in enumerate(Counter(counts).elements())
    ]
    ids += [None, "x"] * 5000
    random.Random(2).shuffle(ids)
    rows = [(1, line_no, NOON, key, *[None] * 5) for line_no, key in enumerate(ids)]

    dataset = write_dataset(tmp_path, staging_events=rows)
    actual = dict(merges.approx_hot_merge_keys(spark, dataset).collect())
    assert actual.keys() == {1, 7}
    assert all(abs(actual[key] - counts[key]) <= 100 for key in actual)


def test_approx_quantiles_are_input_values_within_rank_error(spark, tmp_path):
    tag_counts = {"load": 50_000, "": 3, None: 1}
    rows = [
        (0, "", tag, NOON, rank**2)
        for tag, n in tag_counts.items()
        for rank in range(1, n + 1)
    ]
    rows += [(0, "", "unknown", NOON, None)]
    random.Random(3).shuffle(rows)

    dataset = write_dataset(tmp_path, query_history=rows)
    actual = operations.approx_query_time_quantiles(spark, dataset).collect()
    assert {row.query_tag: row.query_count for row in actual} == tag_counts
    for _, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (value**0.5).is_integer()
            assert abs(value**0.5 - probability * n) <= 0.005 * n + 1


def test_key_candidates_on_edge_case_feeds(spark, odd_dataset):
    column_values = {
        key: values
        for key, _, values in ReferenceModel(odd_dataset).pooled_columns()
        if values
    }
    actual = {
        tuple(row[:2]): row
        for row in schemas.approx_key_candidates(spark, odd_dataset).collect()
    }
    assert actual.keys() == column_values.keys()
    for key, row in actual.items():
        assert (row.n_cells, row.n_nulls) == (
            len(column_values[key]),
            column_values[key].count(None),
        )
        assert is_within_tolerance(
            row.approx_distinct, len(set(column_values[key]) - {None})
        )
        assert row.uniqueness == min(1, row.approx_distinct / row.n_cells)


def test_type_ratios_are_exact_for_small_feed(spark, odd_dataset):
    expected = {}
    for key, _, values in ReferenceModel(odd_dataset).pooled_columns():
        n, n_json, *date_format_counts, _, n_number, _ = rules.profile_column(values)
        expected[key] = tuple(
            count / n if n else None
            for count in (n_json, max(date_format_counts), n_number)
        )
    actual = schemas.approx_schema_shares(spark, odd_dataset).collect()
    assert {tuple(row[:2]): tuple(row[2:5]) for row in actual} == expected


def test_type_ratios_cover_all_lines_of_large_feed(spark):
    def make_line(n):
        return ",".join(
            ["{}" if n <= 54_000 else "7", "2025-01-01" if n == 31_337 else "", ""]
        )

    lines = [
        (1, "t", 1, "payload,rare,empty"),
        *((1, "t", n, make_line(n)) for n in range(2, 60_002)),
    ]
    feed_df = create_local_df(spark, lines, SCHEMAS["feed_lines"])
    ratios_df = feed_checks.estimate_type_ratios(feed_df)
    actual = {row.column_name: tuple(row[2:]) for row in ratios_df.collect()}
    assert actual["PAYLOAD"] == (53_999 / 60_000, 0, 6_001 / 60_000, "VARIANT")
    assert actual["RARE"] == (0, 1, 0, "DATE")
    assert actual["EMPTY"] == (None, None, None, "OTHER")


def make_run_log(upload_id, started_at, rows_staged, total_rows, seconds):
    result = {"rows_staged": rows_staged, "merge_result": {"total_rows": total_rows}}
    timestamps = dict.fromkeys(("started_at", "completed_at"), started_at.isoformat())
    log = {"file": f"{upload_id}.csv", "status": "success", **timestamps}
    return upload_id, json.dumps(
        log | {"etl_result": result | {"duration_seconds": seconds}}
    )


def test_duration_predictions_match_least_squares_fit_on_earlier_runs_only(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    features = np.column_stack(
        [rng.integers(1, 5000, 400), rng.integers(10**9, 10**12, 400)]
    )
    seconds = 3 + features @ [0.002, 1e-11] + rng.normal(0, 0.3, 400)
    logs = [
        make_run_log(
            n,
            NOON + timedelta(days=20 * (n >= 300)),
            *map(int, features[n]),
            seconds[n],
        )
        for n in range(400)
    ]

    predictions_df = operations.learn_run_duration(
        spark, write_dataset(tmp_path, run_logs=logs)
    )
    predicted = [
        row.predicted_seconds for row in predictions_df.orderBy("upload_id").collect()
    ]
    design_matrix = np.column_stack([np.ones(400), features / features.max(axis=0)])
    coefficients = np.linalg.lstsq(design_matrix[:300], seconds[:300])[0]
    assert predicted == pytest.approx(design_matrix[300:] @ coefficients)
    assert np.abs(predicted - seconds[300:]).mean() < 0.3


def test_prediction_is_null_without_training_data(spark, tmp_path):
    dataset = write_dataset(
        tmp_path, run_logs=[make_run_log(1, datetime(2025, 2, 12), 1, 1, 1.0)]
    )
    assert (
        operations.learn_run_duration(spark, dataset).first().predicted_seconds is None
    )


def test_constant_feature_gets_zero_coefficient(spark):
    schema = "rows_staged bigint, total_rows bigint, duration_seconds double"
    model = DurationModel.fit(
        create_local_df(spark, [(1, 9, 3.0), (2, 9, 5.0)], schema)
    )
    assert tuple(vars(model).values()) == pytest.approx((1, 2, 0))
