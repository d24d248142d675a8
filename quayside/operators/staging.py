"""Parse CSV lines into staged rows, and cast staged string columns to their target types.

Each input row has ``line_no`` and ``line``, plus the columns that identify its file.
Fields are loaded by position: line 1 is always skipped, regardless of its content.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.conversions import convert, to_integer
from quayside.functions.csv_fields import (
    count_fields,
    parse_field,
    parse_header_names,
    split_raw_fields,
)
from quayside.functions.quoting import quote
from quayside.operators.merge import LINEAGE_COLUMNS
from quayside.operators.scaling import with_pushdown_barrier

IS_HEADER = "line_no = 1"
IS_DATA_LINE = "line_no <> 1 AND line <> ''"

# Predicates for valid and rejected data lines in the output of :func:`parse_lines`.
IS_STAGED = "line_no <> 1 AND problem IS NULL"
IS_REJECTED = "line_no <> 1 AND problem <> 'empty'"

BYTE_ORDER_MARK = "\ufeff"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, still quoted, and ``n_fields``, which is null for a badly quoted line."""
    split_df = with_pushdown_barrier(lines, "fields", split_raw_fields("line"))
    return with_pushdown_barrier(split_df, "n_fields", count_fields("line", "fields"))


def explode_with_position(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an array column into one row per element, with a 1-based ``position``."""
    exploded = df.select("*", F.posexplode(array_col).alias("position", element_col))
    return exploded.withColumn("position", F.col("position") + 1).drop(array_col)


def parse_lines(lines: DataFrame, columns: Sequence[str] = events.COLUMNS) -> DataFrame:
    """Parse each line into string columns, or record its parse error in ``problem``.

    The raw ``line`` is retained only for headers and for lines that fail to parse.
    """
    parse_error = f"""CASE
        WHEN line = '' THEN 'empty'
        WHEN n_fields IS NULL THEN IF(is_valid_utf8(line), 'bad_quoting', 'bad_encoding')
        WHEN n_fields < {len(columns)} THEN 'too_few_fields'
        WHEN n_fields > {len(columns)} THEN 'too_many_fields' END"""
    field_exprs = {
        name: F.expr(
            f"IF(problem IS NULL, {parse_field(f'get(fields, {index})')}, NULL)"
        )
        for index, name in enumerate(columns)
    }
    return (
        split_lines(lines)
        .withColumn("problem", F.expr(parse_error))
        .withColumn(
            "line", F.expr(f"IF(problem IS NOT NULL OR {IS_HEADER}, line, NULL)")
        )
        .withColumns(field_exprs)
        .drop("fields")
    )


def filter_staged_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed data lines from the output of :func:`parse_lines`."""
    return parsed.filter(IS_STAGED).drop("line", "n_fields", "problem", "damage")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed data lines from :func:`parse_lines`, with the rejection reason."""
    reason = F.col("problem").alias("reason")
    return parsed.filter(IS_REJECTED).select(
        "upload_id", "line_no", "line", reason, "n_fields"
    )


def strip_byte_order_mark(lines: DataFrame) -> DataFrame:
    has_bom = F.expr(IS_HEADER) & F.col("line").startswith(BYTE_ORDER_MARK)
    stripped = F.substr("line", F.lit(2))
    return lines.withColumn("line", F.when(has_bom, stripped).otherwise(F.col("line")))


def check_headers(
    lines: DataFrame, expected: Sequence[str] = events.COLUMNS
) -> DataFrame:
    """Validate each upload's header, ignoring case, surrounding spaces and a byte order mark."""
    headers = split_lines(strip_byte_order_mark(lines.filter(IS_HEADER)))
    names = F.transform(
        F.expr(parse_header_names("fields")), lambda name: F.lower(F.trim(name))
    )
    verdict = (
        F.when(F.col("n_fields") != len(expected), "other_width")
        .when(names == F.lit(list(expected)), "ok")
        .when(F.sort_array(names) == F.lit(sorted(expected)), "reordered")
        .otherwise("other_names")
    )
    readable_headers = headers.filter("line <> '' AND n_fields IS NOT NULL")
    verdicts = readable_headers.select(
        "upload_id", verdict.alias("verdict"), "n_fields"
    )
    return (
        lines.groupBy("upload_id")
        .agg(F.count_if(F.expr(IS_DATA_LINE)).alias("n_data_lines"))
        .join(verdicts, "upload_id", "left")
        .fillna({"verdict": "unreadable"})
        .select("upload_id", "verdict", "n_fields", "n_data_lines")
    )


def is_invalid_key(key: str = events.KEY_COLUMN) -> Column:
    """Return whether a staged key is non-null but cannot be parsed as a 64-bit integer."""
    return F.isnotnull(key) & F.expr(to_integer(key)).isNull()


def find_failed_loads(staged: DataFrame) -> DataFrame:
    """The loads that hold an unreadable id, with their first offending line."""
    return (
        staged.filter(is_invalid_key())
        .groupBy("load_id")
        .agg(
            F.count("*").alias("n_bad_ids"),
            F.min("line_no").alias("first_bad_line"),
            F.min_by(events.KEY_COLUMN, "line_no").alias("first_bad_id"),
        )
    )


def exclude_loads(staged: DataFrame, failed_loads: DataFrame) -> DataFrame:
    """Drop every staged row that belongs to one of the ``failed_loads``."""
    return staged.join(failed_loads.select("load_id"), "load_id", "left_anti")


def typed_rows(
    staged: DataFrame,
    layout: Mapping[str, str] = events.EVENT_SCHEMA,
    only: Collection[str] = (),
) -> DataFrame:
    """Cast the ``layout`` columns that are still strings. Values that fail to cast become null.

    A merge uses ``only`` to cast its key first and defer the costlier casts until after
    deduplication.
    """
    string_columns = {name for name, sql_type in staged.dtypes if sql_type == "string"}
    to_cast = [
        name
        for name in only or layout
        if name in string_columns and layout[name] != "VARCHAR"
    ]
    return staged.withColumns(
        {name: F.expr(convert(quote(name), layout[name])) for name in to_cast}
    )


def with_lineage_columns(df: DataFrame, load_col: str = "load_id") -> DataFrame:
    """Rename ``load_col`` and ``line_no`` to the hidden lineage columns used in tables."""
    return df.withColumnsRenamed(
        dict(zip((load_col, "line_no"), LINEAGE_COLUMNS, strict=True))
    )
