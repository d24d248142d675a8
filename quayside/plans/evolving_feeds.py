"""Rebuild feeds with schema drift as tables with the union of all columns, matched by name.

Positional loading fixes the schema to that of the first file, so a changed header drops or
misaligns values. This module reads each file with its own header instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.conversions import convert
from quayside.functions.csv_fields import parse_field
from quayside.functions.quoting import literal
from quayside.operators import detection
from quayside.operators.detection import TABLE_COLUMN_KEY
from quayside.plans.feeds import Feed, deduplicate_column_names, to_table_name
from quayside.scratch import Scratch
from quayside.session import run_concurrently, create_local_df
from quayside.storage.warehouse import Warehouse


def rebuild_feeds(warehouse: Warehouse, lines: DataFrame) -> list[Feed]:
    """Overwrite each feed's table, inferring column types from the values in all of its files.

    An INTEGER first column is used as the key. For each key, every column takes its value from
    the latest row whose file has that column. Values that fail to cast become null, including keys.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        with warehouse.work.statement("COPY INTO staging FROM the feed files"):
            layouts = _merge_layouts(lines, scratch).collect()
            feed_number_rows = [
                (layout.table_name, feed_no) for feed_no, layout in enumerate(layouts)
            ]
            feed_numbers_df = create_local_df(
                spark, feed_number_rows, "table_name string, feed_no int"
            )
            staged = scratch.store_partitioned(
                _stage_fields(lines, feed_numbers_df, scratch), "feed_no"
            )
        rebuild_tasks = [
            partial(
                _rebuild_table,
                warehouse,
                layout,
                staged.filter(F.col("feed_no") == feed_no),
            )
            for feed_no, layout in enumerate(layouts)
        ]
        return run_concurrently(spark, rebuild_tasks)


def _merge_layouts(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per table, with all of its ``columns`` in order of first occurrence."""
    profiles_df = scratch.store(detection.profile_files(lines))
    first_seen_df = profiles_df.groupBy(
        "table_name", F.upper("column_name").alias("column_name")
    ).agg(F.min(F.struct("file_id", "position")).alias("first"))
    column_struct = F.struct("first", "column_name", "column_type")
    return (
        detection.with_inferred_type(detection.aggregate_profiles(profiles_df))
        .join(first_seen_df, TABLE_COLUMN_KEY)
        .groupBy("table_name")
        .agg(F.sort_array(F.collect_list(column_struct)).alias("columns"))
    )


def _stage_fields(
    lines: DataFrame, feed_numbers_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``fields`` and header ``names`` for data lines with their header's field count."""
    valid_df = detection.join_headers(lines, scratch).filter("n_fields = size(names)")
    upper_names = F.transform("names", lambda name: F.upper(name)).alias("names")
    return valid_df.join(feed_numbers_df, "table_name").select(
        "file_id", "line_no", upper_names, "fields", "feed_no"
    )


def _rebuild_table(warehouse: Warehouse, layout: Row, staged: DataFrame) -> Feed:
    source_names = [column.column_name for column in layout.columns]
    column_types = [column.column_type for column in layout.columns]
    cells_df = staged.select(
        F.struct("file_id", "line_no").alias("turn"),
        *(_get_cell(name).alias(f"c{i}") for i, name in enumerate(source_names)),
    )
    if column_types[0] == "INTEGER":
        cells_df = _get_latest_per_key(cells_df, len(column_types))
    cast_exprs = [
        f"{convert(f'c{i}.text', column_type)} AS v{i}"
        for i, column_type in enumerate(column_types)
    ]
    column_names = deduplicate_column_names(source_names)
    table = warehouse.table(to_table_name(layout.table_name))
    table.overwrite(cells_df.selectExpr(*cast_exprs).toDF(*column_names))
    return Feed(
        layout.table_name,
        table,
        dict(zip(column_names, column_types, strict=True)),
        source_names,
    )


def _get_cell(column_name: str) -> Column:
    """Return a struct of the column's nullable text, or null if the row's file lacks the column."""
    position_expr = f"int(array_position(names, {literal(column_name)}))"
    text_expr = parse_field(f"get(fields, {position_expr} - 1)")
    return F.expr(f"IF({position_expr} > 0, named_struct('text', {text_expr}), NULL)")


def _get_latest_per_key(cells_df: DataFrame, n_columns: int) -> DataFrame:
    """Deduplicate by key, keeping the latest non-null cell of each column.

    Rows with a null key are grouped by file and line (``turn``), which keeps them all and
    avoids skew.
    """
    keyed_df = cells_df.withColumn("key", F.expr(convert("c0.text", "INTEGER")))
    latest_aggs = [
        F.max_by(f"c{i}", F.when(F.isnotnull(f"c{i}"), F.col("turn"))).alias(f"c{i}")
        for i in range(n_columns)
    ]
    return keyed_df.groupBy("key", F.when(F.isnull("key"), F.col("turn"))).agg(
        *latest_aggs
    )
