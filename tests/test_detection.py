"""Edge-case tests for column type inference."""

import pytest

from quayside.operators import detection
from quayside.session import create_local_df
from quayside.sources.dataset import SCHEMAS
from tests.support.odd_dataset import csv_line

TYPE_DETECTION_CASES = {
    "no values": (["NA", "null"], "VARCHAR"),
    "exactly 80% JSON": (["{}", "[1]", '{"a": 1}', " [] ", "x"], "VARIANT"),
    "just under 80% JSON": (["{}"] * 79 + ["x"] * 21, "VARCHAR"),
    "JSON scalars": (['"a"', "true"], "VARCHAR"),
    "exactly 80% dates": (["2025-01-01"] * 4 + ["soon"], "DATE"),
    "date shapes do not add up": (
        ["2025-01-01", "01/02/2025", "01-02-2025"],
        "VARCHAR",
    ),
    "the shape counts, not the calendar": (["99/99/9999"], "DATE"),
    "times": (["2025-01-01 10:00:00", "2025-01-02"], "DATE"),
    "times with one stray word": (["2025-01-01 10:00:00"] * 9 + ["now"], "VARCHAR"),
    "years": (["2024", "2025"], "INTEGER"),
    "whole in any spelling": (["007", "1.0", "1e3", " 5 ", "None"], "INTEGER"),
    "beyond 64 bits": (["1", "9223372036854775808"], "FLOAT"),
    "infinity": (["1", "-inf"], "FLOAT"),
    "one stray word": (["1"] * 99 + ["5d"], "VARCHAR"),
}


@pytest.fixture(scope="module")
def detected(spark):
    lines = [
        (1, case, line_no, csv_line([text]))
        for case, (values, _) in TYPE_DETECTION_CASES.items()
        for line_no, text in enumerate(["column", *values], 1)
    ]
    schemas_df = detection.infer_file_schemas(
        create_local_df(spark, lines, SCHEMAS["feed_lines"])
    )
    return dict(schemas_df.select("table_name", "column_type").collect())


@pytest.mark.parametrize("case", TYPE_DETECTION_CASES)
def test_infers_column_type(detected, case):
    assert detected[case] == TYPE_DETECTION_CASES[case][1]
