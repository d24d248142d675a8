"""File layouts: the ordered columns of a file, each with its upper-cased name and inferred type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import detection
from quayside.operators.detection import FILE
from quayside.operators.scaling import enable_skew_join
from quayside.scratch import Scratch


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ordered ``columns``, bounded in size by the header line."""
    column = F.struct("position", F.upper("column_name").alias("name"), "column_type")
    columns = F.sort_array(F.collect_list(column)).alias("columns")
    return detection.infer_file_schemas(lines).groupBy(*FILE).agg(columns)


def infer_table_layouts(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Infer each table's layout by profiling only its first file with a readable header."""
    headers = detection.parse_headers(lines)
    first_files = headers.groupBy("table_name").agg(F.min("file_id").alias("file_id"))
    first_file_lines = lines.join(scratch.store(first_files), FILE, "left_semi")
    return scratch.store(infer_file_layouts(first_file_lines))


def generate_table_ddl(layouts: DataFrame, qualifier: str) -> DataFrame:
    """Generate a CREATE TABLE statement for each layout."""
    column_defs = F.transform(
        "columns",
        lambda column: F.format_string(
            '    "%s" %s', column["name"], column.column_type
        ),
    )
    ddl = F.format_string(
        "CREATE TABLE IF NOT EXISTS %s%s (\n%s\n)",
        F.lit(qualifier),
        "table_name",
        F.array_join(column_defs, ",\n"),
    )
    return layouts.select(*FILE, F.size("columns").alias("n_columns"), ddl.alias("ddl"))


def detect_schema_drift(layouts: DataFrame) -> DataFrame:
    """Report added, missing, moved and retyped columns relative to each table's first file.

    Columns are matched by name. If a name is duplicated, only its first occurrence is compared.
    """
    baselines = layouts.groupBy("table_name").agg(
        F.min_by("columns", "file_id").alias("first_columns")
    )
    column_pairs = (
        layouts.join(enable_skew_join(baselines), "table_name")
        .filter("columns <> first_columns")
        .withColumn(
            "column_name",
            F.explode(F.array_union("first_columns.name", "columns.name")),
        )
        .withColumns(
            {
                "old": _find_column_by_name("first_columns"),
                "new": _find_column_by_name("columns"),
            }
        )
    )
    changes = F.array(
        F.when(F.isnull("old"), "added"),
        F.when(F.isnull("new"), "missing"),
        F.when(F.col("old.position") != F.col("new.position"), "moved"),
        F.when(F.col("old.column_type") != F.col("new.column_type"), "retyped"),
    )
    return column_pairs.select(
        *FILE,
        "column_name",
        F.explode(F.array_compact(changes)).alias("change"),
        F.col("old.position").alias("first_position"),
        F.col("old.column_type").alias("first_type"),
        "new.position",
        "new.column_type",
    )


def _find_column_by_name(layout_col: str) -> Column:
    """Return the first entry of ``layout_col`` whose name equals ``column_name``, or null."""
    position = F.array_position(F.col(f"{layout_col}.name"), F.col("column_name"))
    return F.get(layout_col, position.cast("int") - 1)
