"""Infer the column types of CSV files with arbitrary schemas, for all files in a single pass.

The input has one row per line. ``table_name`` and ``file_id`` together identify a file, and
line 1 of each file is its header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.conversions import trim_whitespace
from quayside.functions.csv_fields import (
    NA_TOKENS,
    parse_field,
    parse_header_names,
    split_raw_fields,
)
from quayside.functions.quoting import is_in, quote
from quayside.functions.type_tests import (
    PROFILE_COUNTERS,
    infer_column_type,
    value_kind,
)
from quayside.operators.scaling import (
    with_pushdown_barrier,
    join_file_metadata,
    key_size_aggregates,
)
from quayside.operators.staging import (
    IS_DATA_LINE,
    IS_HEADER,
    explode_with_position,
    split_lines,
    strip_byte_order_mark,
)
from quayside.scratch import Scratch
from quayside.session import create_local_df

FILE = ["table_name", "file_id"]
FILE_COLUMN_KEY = [*FILE, "position", "column_name"]
TABLE_COLUMN_KEY = ["table_name", "column_name"]


def parse_headers(lines: DataFrame, file_key: Sequence[str] = FILE) -> DataFrame:
    """Return the column ``names`` of each file that has a non-empty, correctly quoted header."""
    valid_headers = split_lines(lines.filter(IS_HEADER)).filter(
        "line <> '' AND n_fields IS NOT NULL"
    )
    return valid_headers.select(
        *file_key, F.expr(parse_header_names("fields")).alias("names")
    )


def explode_header_columns(lines: DataFrame) -> DataFrame:
    """Return one row per file and header column, with the header's field count as ``width``."""
    return explode_with_position(
        parse_headers(lines).withColumn("width", F.size("names")),
        "names",
        "column_name",
    )


def join_headers(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Split data lines and add their file's header ``names``, dropping files without a header."""
    headers, size_metrics = scratch.store_measured(
        parse_headers(lines), **key_size_aggregates(F.col("names"))
    )
    return split_lines(
        join_file_metadata(lines.filter(IS_DATA_LINE), headers, FILE, **size_metrics)
    )


def explode_cells(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per data line and header column, with a null ``value`` if it is missing.

    Short lines are padded. Lines with malformed quoting or more fields than the header are skipped.
    """
    rows = (
        join_headers(lines, scratch)
        .filter("n_fields <= size(names)")
        .select(*FILE, "line_no", F.arrays_zip("names", "fields").alias("cells"))
    )
    return explode_with_position(rows, "cells", "cell").select(
        *FILE,
        "line_no",
        "position",
        F.col("cell.names").alias("column_name"),
        F.expr(parse_field("cell.fields", NA_TOKENS)).alias("value"),
    )


def profile_files(
    lines: DataFrame, classifier: Callable[[str], str] = value_kind
) -> DataFrame:
    """Compute the ``PROFILE_COUNTERS`` for every column of every file, including header-only files.

    Values are pre-aggregated by their line's field count before the join with the header, so only
    the counts are shuffled and joined, never the lines.
    """
    rows = split_lines(lines.filter(IS_DATA_LINE)).filter("n_fields IS NOT NULL")
    cells = explode_with_position(
        rows.select(*FILE, "n_fields", "fields"), "fields", "raw"
    )
    values = cells.withColumn("value", F.expr(parse_field("raw", NA_TOKENS)))
    kind_counts = _count_value_kinds(
        values, [*FILE, "position", "n_fields"], classifier
    )
    return (
        explode_header_columns(lines)
        .join(kind_counts, [*FILE, "position"], "left")
        .withColumn(
            "count", F.when(F.col("n_fields") <= F.col("width"), F.col("count"))
        )
        .groupBy(*FILE_COLUMN_KEY)
        .agg(*_counter_aggregates())
    )


def with_inferred_type(profiles: DataFrame) -> DataFrame:
    """Add the ``column_type`` inferred from each row's ``PROFILE_COUNTERS``."""
    return profiles.withColumn("column_type", F.expr(infer_column_type()))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the ``column_type`` of every column of every file from all of its values."""
    return with_inferred_type(profile_files(lines)).select(
        *FILE_COLUMN_KEY, "column_type"
    )


def infer_parsed_file_schemas(
    parsed_lines: DataFrame, columns: Sequence[str], header_lines: DataFrame
) -> DataFrame:
    """Infer schemas like :func:`infer_file_schemas`, for uploads already parsed into ``columns``.

    Returns one row per ``upload_id`` with a valid header, with a ``columns`` array of (position,
    name, type). Only the few lines with a different field count are split again. ``header_lines``
    must include all headers in ``parsed_lines``, so that the latter is scanned only once.
    """
    resplit_sql = f"transform({split_raw_fields('line')}, raw -> {parse_field('raw')})"
    fields_sql = f"IF(problem IS NULL, array({', '.join(map(quote, columns))}), {resplit_sql}) AS texts"
    rows = parsed_lines.filter("line_no <> 1 AND n_fields IS NOT NULL")
    cells = explode_with_position(
        rows.selectExpr("upload_id", "n_fields", fields_sql), "texts", "value"
    )
    values = cells.filter(f"NOT {is_in('value', NA_TOKENS)}")
    kind_counts = _count_value_kinds(values, ["upload_id", "position", "n_fields"])

    stripped_lines = strip_byte_order_mark(
        header_lines.select("upload_id", "line_no", "line")
    )
    headers = parse_headers(stripped_lines, ["upload_id"])
    header_positions = explode_with_position(headers, "names", "name").select(
        "upload_id", "position"
    )
    profiles = (
        kind_counts.unionByName(header_positions, allowMissingColumns=True)
        .join(headers.hint("merge"), "upload_id")
        .filter("n_fields IS NULL OR n_fields <= size(names)")
        .groupBy(
            "upload_id",
            "position",
            F.element_at("names", F.col("position")).alias("name"),
        )
        .agg(*_counter_aggregates())
    )
    column = F.struct("position", "name", F.expr(infer_column_type()).alias("type"))
    return profiles.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(column)).alias("columns")
    )


def aggregate_profiles(profiles: DataFrame) -> DataFrame:
    """Sum file profiles by table and upper-cased column name, and count the files."""
    return (
        profiles.withColumn("column_name", F.upper("column_name"))
        .groupBy(*TABLE_COLUMN_KEY)
        .agg(F.count_distinct("file_id").alias("n_files"), *_sums(PROFILE_COUNTERS))
    )


def merge_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two results of :func:`aggregate_profiles` that cover disjoint sets of files."""
    counters = ["n_files", *PROFILE_COUNTERS]
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*TABLE_COLUMN_KEY).agg(*_sums(counters))


def infer_table_schema(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the type of each string column of a table, with the supporting :func:`type_ratios`."""
    values = raw_df.unpivot([], list(map(quote, columns)), "column_name", "value")
    kind_counts = _count_value_kinds(
        values.filter(f"NOT {is_in('value', NA_TOKENS)}"), ["column_name"]
    )
    column_names = create_local_df(
        raw_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    profiles = (
        column_names.join(kind_counts, "column_name", "left")
        .groupBy("column_name")
        .agg(*_counter_aggregates())
    )
    return with_inferred_type(profiles).select(
        "column_name", "column_type", "n_values", *type_ratios()
    )


def type_ratios() -> list[Column]:
    """Return the fractions of values that are JSON, dates in one format, numbers and integers."""
    return [
        F.try_divide("n_json", "n_values").alias("json_share"),
        F.try_divide(F.greatest("n_iso", "n_us", "n_eu"), "n_values").alias(
            "date_share"
        ),
        F.try_divide("n_number", "n_values").alias("number_share"),
        F.try_divide("n_whole", "n_values").alias("whole_share"),
    ]


def _count_value_kinds(
    cells: DataFrame,
    group_columns: Sequence[str],
    classifier: Callable[[str], str] = value_kind,
) -> DataFrame:
    """Classify each ``value`` and count the cells per group and ``kind``."""
    trimmed = cells.withColumn("value", F.expr(trim_whitespace("value")))
    return (
        with_pushdown_barrier(trimmed, "kind", classifier("value"))
        .groupBy(*group_columns, "kind")
        .count()
    )


def _counter_aggregates() -> list[Column]:
    """Return aggregates that compute the ``PROFILE_COUNTERS`` from :func:`_count_value_kinds`."""
    return [
        F.expr(
            f"coalesce(sum(count) FILTER (WHERE {is_in('kind', kinds)}), 0) AS {name}"
        )
        for name, kinds in PROFILE_COUNTERS.items()
    ]


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
