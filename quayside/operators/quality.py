"""Data quality checks for the event table and staged loads, and reconciliation between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.conversions import to_date
from quayside.functions.json_values import (
    json_type,
    extract_field,
    member_integer,
    strict_json,
)
from quayside.functions.quoting import quote
from quayside.operators import staging
from quayside.operators.comparison import with_fingerprint
from quayside.operators.scaling import enable_skew_join
from quayside.scratch import Scratch

LATE_AFTER_DAYS = 7


def check_variant_health(
    df: DataFrame, table: str, column: str = events.METADATA_COLUMN
) -> DataFrame:
    """Return one row counting a VARIANT column's non-null values and those with a ``user_id``."""
    return df.agg(
        F.lit(table.upper()).alias("table_name"),
        F.lit(column.upper()).alias("column_name"),
        F.count("*").alias("total_rows"),
        F.count(quote(column)).alias("non_null_json"),
        F.count(F.expr(extract_field(quote(column), "$.user_id"))).alias("has_user_id"),
    ).withColumn("valid", F.col("non_null_json") > 0)


def count_keys(df: DataFrame) -> DataFrame:
    """Return one row with the number of distinct ids and the number of rows with a null id."""
    return df.agg(
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.isnull("id")).alias("null_id_rows"),
    )


def find_key_violations(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each duplicate or null id with its row count and number of distinct versions.

    Duplicates are found from the id column first, so only violating rows are shuffled in full.
    """
    df = events.variants_to_json(df)
    duplicate_ids = (
        df.groupBy("id").count().filter("id IS NOT NULL AND count > 1").select("id")
    )
    violation_type = (
        F.when(F.isnull("id"), "null_id")
        .when(F.col("n_versions") == 1, "exact_repeat")
        .otherwise("conflict")
    )
    return (
        df.join(scratch.store(duplicate_ids), "id", "left_semi")
        .unionByName(df.filter("id IS NULL"))
        .groupBy(*events.COLUMNS)
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .withColumn("problem", violation_type)
    )


def count_cast_failures(df: DataFrame) -> DataFrame:
    """Count the metadata fields that are present and not JSON null, but flatten to null."""

    def build_failure_struct(name: str) -> Column:
        actual_type = F.expr(
            json_type(extract_field(events.METADATA_COLUMN, f"$.{name}"))
        )
        cast_failed = F.expr(events.METADATA_FIELD_EXPRS[name]).isNull()
        return F.struct(
            F.lit(name).alias("member"),
            F.when(cast_failed, actual_type).alias("json_type"),
        )

    return (
        df.select(
            "id",
            F.inline(F.array(*map(build_failure_struct, events.METADATA_FIELD_EXPRS))),
        )
        .filter("json_type <> 'null'")
        .groupBy("member", "json_type")
        .agg(F.count("*").alias("n_rows"), F.min("id").alias("example_id"))
    )


def build_load_scorecard(staged: DataFrame) -> DataFrame:
    """Count values that lenient casts would silently null, and late and future events, per load."""
    typed = staged.withColumns(
        {
            "day": F.expr(to_date("event_date")),
            "json": F.expr(strict_json(events.METADATA_COLUMN)),
        }
    )
    age_days = F.datediff(F.col("staged_at").cast("date"), "day")
    return typed.groupBy("load_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("id")).alias("n_null_ids"),
        (F.count("event_date") - F.count("day")).alias("n_bad_dates"),
        (F.count(events.METADATA_COLUMN) - F.count("json")).alias("n_bad_json"),
        F.count_if(F.expr(member_integer("json", "$.user_id")).isNull()).alias(
            "n_no_user"
        ),
        F.count_if(age_days > LATE_AFTER_DAYS).alias("n_late"),
        F.count_if(age_days < 0).alias("n_future"),
    )


def reconcile_files(files: DataFrame, lines: DataFrame, table: DataFrame) -> DataFrame:
    """Count each file's ids that are missing from the table, match it or differ from it.

    ``files`` has ``object_name`` and ``upload_id``. The last line for each valid id is compared.
    Only ids and fingerprints are shuffled, and the table is deduplicated before the joins.
    """
    parsed = staging.parse_lines(
        lines.join(files.select("upload_id"), "upload_id", "left_semi")
    )
    source_fingerprints = (
        with_fingerprint(staging.typed_rows(staging.filter_staged_rows(parsed)))
        .filter("id IS NOT NULL")
        .groupBy("upload_id", "id")
        .agg(F.max_by("fingerprint", "line_no").alias("fingerprint"))
    )
    table_ids = table.select("id", F.lit(True).alias("present")).distinct()
    table_fingerprints = with_fingerprint(table).select(
        "id", "fingerprint", F.lit(True).alias("equal")
    )
    counts = (
        source_fingerprints.join(
            enable_skew_join(table_ids).hint("merge"), "id", "left"
        )
        .join(
            enable_skew_join(table_fingerprints.distinct()).hint("merge"),
            ["id", "fingerprint"],
            "left",
        )
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("n_ids"),
            (F.count("*") - F.count("present")).alias("n_missing"),
            F.count("equal").alias("n_equal"),
            (F.count("present") - F.count("equal")).alias("n_different"),
        )
    )
    return (
        files.join(counts, "upload_id", "left")
        .fillna(0)
        .select("object_name", *counts.columns)
    )
