"""Compare results as multisets of rows: JSON by value, and doubles with a 1e-9 tolerance."""

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb

from tests.support.rules import JsonValue, to_json


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples."""
    return [tuple(row) for row in df.collect()]


def run_sql(sql, data_dir):
    """Run a SQL statement on a dataset with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(df, expected):
    assert_same_multisets(df.columns, collect_rows(df), expected)


def assert_same_multisets(columns, actual, expected):
    json_flags = [name.lower() == "event_metadata" for name in columns]

    def normalize_row(row):
        assert len(row) == len(columns), f"{row} does not fit {columns}"
        return tuple(
            (
                (to_json(value) or value)
                if is_json and not isinstance(value, JsonValue)
                else value
            )
            for is_json, value in zip(json_flags, row, strict=True)
        )

    actual = Counter(map(normalize_row, actual))
    expected = Counter(map(normalize_row, expected))
    unexpected = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    ), (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def _non_float_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _rows_approx_equal(left, right):
    return all(
        (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
