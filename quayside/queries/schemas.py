"""Queries that infer schemas and use them to load feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.operators import detection, feed_checks, layouts
from quayside.plans import feeds
from quayside.plans.evolving_feeds import rebuild_feeds
from quayside.scratch import Scratch
from quayside.sources.dataset import read_table, read_to_parse
from quayside.storage.warehouse import QUALIFIER, Warehouse


def csv_scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every feed file into string cells, labeled by the file's own header.

    This is the input to type inference: common null tokens become null, short lines are padded,
    and lines with too many fields or malformed quoting are skipped.
    """
    return detection.explode_cells(_lines(spark, data_dir), Scratch(spark))


def schema_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that look like JSON, dates and numbers, per file and column.

    These counts explain every inferred type. A value may be included in several counts, and an
    empty column has all zeros.
    """
    return detection.profile_files(_lines(spark, data_dir))


def schema_detect_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every feed file.

    The first type that matches enough of a column's values is chosen, in the order VARIANT, DATE,
    INTEGER, FLOAT, falling back to VARCHAR.
    """
    return detection.infer_file_schemas(_lines(spark, data_dir))


def schema_detect_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each staging table column, with the underlying match ratios.

    Returns six rows, computed in one pass over all staged rows, including loads that would fail.
    """
    return detection.infer_table_schema(
        read_to_parse(spark, data_dir, "staging_events"), events.COLUMNS
    )


def ddl_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each feed's table from the schema of its first file, and return the DDL.

    Returns one CREATE TABLE statement per feed, with uppercase column names. Later files never
    change the schema.
    """
    table_layouts = _infer_table_layouts(spark, data_dir)
    feeds.create_tables(Warehouse.temporary(spark), table_layouts)
    return layouts.generate_table_ddl(table_layouts, QUALIFIER)


def etl_load_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed into a table with its inferred schema, and profile the stored columns.

    A feed whose first column is INTEGER is upserted on that column; other feeds are appended.
    Returns one row per table and column, with its row, non-null and distinct counts.
    """
    warehouse = Warehouse.temporary(spark)
    loaded_feeds = feeds.load_feeds(
        warehouse, read_table(spark, data_dir, "feed_lines")
    )
    return feeds.profile_feed_tables(warehouse, loaded_feeds).drop("column_name")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each feed's first file, which defines the table, and later files.

    Returns one row per later file, column and change: 'added', 'missing', 'moved' or 'retyped'.
    Columns are loaded by position, so any of these can put values in the wrong column.
    """
    return layouts.detect_schema_drift(
        Scratch(spark).store(layouts.infer_file_layouts(_lines(spark, data_dir)))
    )


def schema_misfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would be cast to null on load, per typed feed column.

    Also reports the affected files and the most frequent invalid value, which is usually a
    nonstandard null token that the sender should change.
    """
    return feed_checks.find_type_mismatches(
        _lines(spark, data_dir), _infer_table_layouts(spark, data_dir)
    )


def etl_evolve_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each feed with the merged schema of all its files, and profile the resulting tables.

    Columns are matched by uppercased name, so a header change loses no data. Returns one row per
    table and column, with its type and its row, non-null and distinct counts.
    """
    warehouse = Warehouse.temporary(spark)
    return feeds.profile_feed_tables(
        warehouse, rebuild_feeds(warehouse, _lines(spark, data_dir))
    )


def approx_schema_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate which feed columns hold JSON or dates.

    The JSON, date and numeric ratios cover all files of a table but use only inexpensive checks.
    Use this to decide where full type inference is worth the cost.
    """
    return feed_checks.estimate_type_ratios(_lines(spark, data_dir))


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of each feed column, to help choose a merge key.

    Cell and null counts are exact across all files of a table; distinct counts are accurate to
    within a few percent. A good key has a ``uniqueness`` near 1.
    """
    return feed_checks.profile_key_candidates(csv_scan_cells(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_to_parse(spark, data_dir, "feed_lines")


def _infer_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.infer_table_layouts(
        read_table(spark, data_dir, "feed_lines"), Scratch(spark)
    )
