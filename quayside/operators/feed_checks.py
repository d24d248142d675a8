"""Pre-load data quality checks for a feed: type mismatches, candidate keys and suggested types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.conversions import CONVERSIONS
from quayside.functions.csv_fields import parse_field
from quayside.functions.measures import distinct_sketch
from quayside.functions.type_tests import TYPE_INFERENCE_THRESHOLD, value_shape
from quayside.operators import detection
from quayside.operators.detection import FILE, TABLE_COLUMN_KEY
from quayside.operators.scaling import with_pushdown_barrier
from quayside.operators.staging import IS_DATA_LINE, explode_with_position, split_lines

_COLUMN_KEY = ["table_name", "position"]


def find_type_mismatches(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count the staged values that cannot be cast, for each non-VARCHAR column of each table.

    ``schemas`` has one row per table. ``top_misfit`` is the most frequent mismatched value, with
    ties going to the smallest. All valid values of a column collapse into one group, so only
    mismatches are shuffled. Grouping sets then count them by value and by file in one step.
    """
    is_mismatch = F.isnotnull("misfit")
    by_value = [*_COLUMN_KEY, "misfit"]
    by_file = [*_COLUMN_KEY, "file_id"]
    frequency_order = F.when(is_mismatch, F.struct(-F.col("n"), "misfit"))
    mismatch_stats = (
        _flag_type_mismatches(lines, schemas)
        .groupBy(*by_value, F.when(is_mismatch, F.col("file_id")).alias("file_id"))
        .agg(F.count("value").alias("n"))
        .groupingSets([by_value, by_file], *by_value, "file_id")
        .agg(F.when(F.grouping("misfit") == 0, F.sum("n")).alias("n"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_values"),
            F.sum(F.when(is_mismatch, F.col("n"))).alias("n_misfits"),
            F.count("file_id").alias("n_files"),
            F.min_by("misfit", frequency_order).alias("top_misfit"),
        )
    )
    return (
        schemas.select("table_name", F.inline("columns"))
        .filter("column_type <> 'VARCHAR'")
        .select(*_COLUMN_KEY, "column_type")
        .join(mismatch_stats, _COLUMN_KEY, "left")
        .fillna(0)
    )


def profile_key_candidates(cells: DataFrame) -> DataFrame:
    """Estimate each column's uniqueness across its table's files with a fixed-size HLL sketch."""
    return (
        cells.groupBy("table_name", F.upper("column_name").alias("column_name"))
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(F.isnull("value")).alias("n_nulls"),
            F.hll_sketch_estimate(distinct_sketch("value")).alias("approx_distinct"),
        )
        .withColumn(
            "uniqueness",
            F.least(F.col("approx_distinct") / F.col("n_cells"), F.lit(1.0)),
        )
    )


def estimate_type_ratios(lines: DataFrame) -> DataFrame:
    """Estimate each column's JSON, date and number ratios in a single pass, and suggest a type.

    This is cheaper than full schema inference, which also checks for integers and validates dates
    and times.
    """
    profiles = detection.aggregate_profiles(detection.profile_files(lines, value_shape))
    suggested_type = (
        F.when(F.col("json_share") >= TYPE_INFERENCE_THRESHOLD, "VARIANT")
        .when(F.col("date_share") >= TYPE_INFERENCE_THRESHOLD, "DATE")
        .otherwise("OTHER")
    )
    ratios = profiles.select(*TABLE_COLUMN_KEY, *detection.type_ratios()).drop(
        "whole_share"
    )
    return ratios.withColumn("suggested_type", suggested_type)


def _flag_type_mismatches(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each staged non-VARCHAR ``value``, copied to ``misfit`` if its cast fails."""
    column_types = schemas.select(
        "table_name", F.col("columns.column_type").alias("types")
    )
    rows = (
        split_lines(lines.filter(IS_DATA_LINE).join(column_types, "table_name"))
        .filter("n_fields = size(types)")
        .select(*FILE, F.arrays_zip("types", "fields").alias("cells"))
    )
    values = (
        explode_with_position(rows, "cells", "cell")
        .filter("cell.types <> 'VARCHAR'")
        .withColumn("value", F.expr(parse_field("cell.fields")))
    )
    cast_failure_cases = " ".join(
        f"WHEN '{column_type}' THEN {conversion('value')} IS NULL"
        for column_type, conversion in CONVERSIONS.items()
    )
    return with_pushdown_barrier(
        values, "misfit", f"IF(CASE cell.types {cast_failure_cases} END, value, NULL)"
    )
