"""Load CSV exports with unknown schemas into tables created from their inferred types.

A table's schema comes from its first file and never changes. Later files are loaded by
position, regardless of their headers.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.conversions import SPARK_TYPES
from quayside.functions.csv_fields import parse_field
from quayside.functions.quoting import quote
from quayside.operators import merge, staging
from quayside.operators.layouts import infer_table_layouts
from quayside.scratch import Scratch
from quayside.session import run_concurrently, create_local_df
from quayside.storage.table import StoredTable
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_FILES_TABLE = "_FAILED_FEED_FILES"

_COLUMN_TYPES = {sql_type: column_type for column_type, sql_type in SPARK_TYPES.items()}


@dataclass(frozen=True)
class Feed:
    """A set of files with the same target table. An INTEGER first column is the merge key.

    ``headings`` are the column names in the source files, which may differ from the table's.
    """

    name: str
    table: StoredTable
    layout: dict[str, str]
    headings: list[str]

    @property
    def key(self) -> str | None:
        name, column_type = next(iter(self.layout.items()))
        return name if column_type == "INTEGER" else None


def create_tables(warehouse: Warehouse, layouts: DataFrame) -> list[Feed]:
    """Create an empty typed table for each layout. Existing tables keep their schema.

    Layouts are collected to the driver because each becomes a catalog command. There is only
    one per table, regardless of the number of files and lines.
    """
    create_tasks = [
        partial(_create_table, warehouse, layout) for layout in layouts.collect()
    ]
    return run_concurrently(warehouse.spark, create_tasks)


def load_feeds(warehouse: Warehouse, lines: DataFrame) -> list[Feed]:
    """Create any missing tables, then upsert into those with a key and append to the others.

    Lines are staged in a single pass for all tables. Files with an invalid key are skipped
    and recorded in ``FAILED_FILES_TABLE``.
    """
    with Scratch(warehouse.spark) as scratch:
        feeds = create_tables(warehouse, infer_table_layouts(lines, scratch))
        with warehouse.work.statement(
            f"COPY INTO staging FROM the files of {len(feeds)} feeds"
        ):
            staged = scratch.store_partitioned(_stage_fields(lines, feeds), "feed_no")

        file_key = ["table_name", "file_id"]
        failed_table = warehouse.table(FAILED_FILES_TABLE)
        invalid_files_df = (
            staged.filter(staging.is_invalid_key("key")).select(*file_key).distinct()
        )
        if n_failed := failed_table.overwrite(invalid_files_df):
            log.warning("%d files were left out; see %s", n_failed, failed_table.name)
            staged = staged.join(failed_table.read(), file_key, "left_anti")

        load_tasks = [
            partial(_load, feed, staged.filter(F.col("feed_no") == feed_no))
            for feed_no, feed in enumerate(feeds)
        ]
        run_concurrently(warehouse.spark, load_tasks)
    return feeds


def profile_feed_tables(warehouse: Warehouse, feeds: list[Feed]) -> DataFrame:
    """Return the row count, non-null count and distinct count for each feed table column."""
    row_counts = {feed.name: feed.table.row_count() for feed in feeds}
    columns_df = create_local_df(
        warehouse.spark,
        [
            (
                feed.name,
                position,
                feed.headings[position - 1],
                column_type,
                row_counts[feed.name],
            )
            for feed in feeds
            for position, column_type in enumerate(feed.layout.values(), 1)
        ],
        "table_name string, position int, column_name string, column_type string, n_rows bigint",
    )
    empty_df = create_local_df(
        warehouse.spark, [], "table_name string, position int, value string"
    )
    counts_df = (
        reduce(DataFrame.unionByName, map(_read_cells, feeds), empty_df)
        .groupBy("table_name", "position")
        .agg(
            F.count("value").alias("n_filled"),
            F.count_distinct("value").alias("n_distinct"),
        )
    )
    return (
        columns_df.join(counts_df, ["table_name", "position"], "left")
        .fillna(0)
        .withColumn(
            "n_distinct", F.when(F.col("column_type") != "VARIANT", F.col("n_distinct"))
        )
    )


def to_table_name(feed_name: str) -> str:
    """Return the table name for a feed.

    Names that would be invalid or ambiguous in the catalog are sanitized and get a hash suffix.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", feed_name):
        return feed_name
    sanitized_name = re.sub(r"[^A-Za-z0-9]+", "_", feed_name)[:60]
    return (
        f"feed_{sanitized_name}_{hashlib.sha256(feed_name.encode()).hexdigest()[:16]}"
    )


def _create_table(warehouse: Warehouse, detected: Row) -> Feed:
    column_names = deduplicate_column_names(column.name for column in detected.columns)
    sql_types = [SPARK_TYPES[column.column_type] for column in detected.columns]
    table = warehouse.table(to_table_name(detected.table_name))
    table.create_if_absent(dict(zip(column_names, sql_types, strict=True)))
    stored_schema = table.version().columns
    layout = {
        name: _COLUMN_TYPES[sql_type.upper()]
        for name, sql_type in stored_schema.items()
    }
    return Feed(detected.table_name, table, layout, list(layout))


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Return unique column names by appending the position to empty, reserved or duplicate ones."""
    used_names = {"", *merge.RESERVED_NAMES}
    names = []
    for position, raw_name in enumerate(header, 1):
        # Spark would apply variable substitution to ${...} wherever the name appears in SQL text.
        name = raw_name.replace("${", "$_{")
        while name.casefold() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.casefold())
        names.append(name)
    return names


def _stage_fields(lines: DataFrame, feeds: list[Feed]) -> DataFrame:
    """Return ``fields`` and ``key`` for data lines whose field count matches their table."""
    feed_metadata_df = create_local_df(
        lines.sparkSession,
        [
            (feed.name, feed_no, len(feed.layout), bool(feed.key))
            for feed_no, feed in enumerate(feeds)
        ],
        "table_name string, feed_no int, width int, keyed boolean",
    )
    key_col = F.when(F.col("keyed"), F.expr(parse_field("fields[0]"))).alias("key")
    return (
        staging.split_lines(
            lines.filter(staging.IS_DATA_LINE).join(feed_metadata_df, "table_name")
        )
        .filter("n_fields = width")
        .select("table_name", "file_id", "line_no", "fields", key_col, "feed_no")
    )


def _load(feed: Feed, staged: DataFrame) -> None:
    string_cols = [
        F.expr(parse_field(f"fields[{index}]")).alias(name)
        for index, name in enumerate(feed.layout)
    ]
    raw_df = staging.with_lineage_columns(staged, "file_id").select(
        *merge.LINEAGE_COLUMNS, *string_cols
    )
    cast_columns = partial(staging.typed_rows, layout=feed.layout)
    if feed.key:
        feed.table.upsert(
            cast_columns(raw_df, only=[feed.key]), feed.key, convert=cast_columns
        )
    else:
        feed.table.append(cast_columns(raw_df))


def _read_cells(feed: Feed) -> DataFrame:
    """Unpivot a feed's table to one row per cell, normalizing equal values to equal strings."""
    # Adding 0 normalizes -0.0 to 0.0. JSON values are only counted, so their text does not matter.
    cast_templates = {"FLOAT": "string({} + 0D)", "VARIANT": "IF({} IS NULL, NULL, '')"}
    string_cols = [
        F.expr(cast_templates.get(column_type, "string({})").format(quote(name)))
        for name, column_type in feed.layout.items()
    ]
    values_df = feed.table.read().select(F.array(*string_cols).alias("texts"))
    return staging.explode_with_position(values_df, "texts", "value").withColumn(
        "table_name", F.lit(feed.name)
    )
