"""Compute per-file load results for a batch, as if the files had been loaded sequentially.

All files in a batch go into a single merge. This produces the same table as merging them one at
a time, and the per-file results can be derived from the file order. Uploads must have the columns
added by :func:`~quayside.operators.scaling.sort_with_index`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators import merge
from quayside.operators.scaling import (
    RANGE_ID,
    SORT_INDEX,
    limit_broadcast,
    add_running_totals,
    enable_skew_join,
)
from quayside.operators.staging import IS_REJECTED, IS_STAGED

IS_SUCCESS = "status = 'success'"

# Column holding each parsed line's id cast to a number, or null if the id is not numeric.
TYPED_KEY = "typed_id"

ALL_REJECTED_MESSAGE = (
    "every record was rejected: check the delimiter, the quoting and --multiline"
)


def validate_uploads(uploads: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add ``rows_staged``, ``rows_rejected``, ``status``, ``error`` and ``warning`` to each upload.

    A file fails if it is empty, is corrupt, or stages a row with an invalid id. Staged rows with
    a null id are counted in ``rows_keyless``.
    """
    is_staged = F.expr(IS_STAGED)
    upload_columns = ["object_name", SORT_INDEX, RANGE_ID]
    is_invalid_key = is_staged & F.isnotnull("id") & F.isnull(TYPED_KEY)
    line_stats = parsed_lines.groupBy("upload_id", "damage").agg(
        F.count_if(is_staged).alias("rows_staged"),
        F.count_if(is_staged & F.isnull("id")).alias("rows_keyless"),
        F.count_if(F.expr(IS_REJECTED)).alias("rows_rejected"),
        F.min(F.when(is_invalid_key, F.col("line_no"))).alias("first_bad_line"),
    )
    combined = line_stats.unionByName(
        uploads.select("upload_id", *upload_columns), True
    )
    error = F.coalesce(
        "damage",
        F.when(F.isnull("rows_staged"), "the file is empty"),
        F.concat(F.lit("unreadable id in line "), "first_bad_line"),
    )
    all_rejected = F.expr("error IS NULL AND rows_staged = 0 AND rows_rejected > 0")
    return (
        combined.groupBy("upload_id")
        .agg(*(F.max(name).alias(name) for name in combined.columns[1:]))
        .withColumn("error", error)
        .withColumn("status", F.when(F.isnull("error"), "success").otherwise("error"))
        .withColumn("warning", F.when(all_rejected, ALL_REJECTED_MESSAGE))
        .fillna(0, ["rows_staged", "rows_rejected"])
        .drop("first_bad_line", "damage")
    )


def drop_attempts_after_success(attempts: DataFrame) -> DataFrame:
    """Drop the attempts that follow the first successful one for each object name."""
    first_successes = (
        attempts.filter(IS_SUCCESS)
        .groupBy("object_name")
        .agg(F.min(SORT_INDEX).alias("loaded_in"))
    )
    return (
        attempts.join(enable_skew_join(first_successes), "object_name", "left")
        .filter(F.isnull("loaded_in") | (F.col(SORT_INDEX) <= F.col("loaded_in")))
        .drop("loaded_in")
    )


def compute_file_results(
    attempts: DataFrame,
    n_ranges: int,
    source_keys: DataFrame,
    changes: merge.ChangeSet,
    rows_before: int,
) -> DataFrame:
    """Add each attempt's ``inserted`` and ``updated`` counts and the resulting ``total_rows``.

    ``source_keys`` holds the sort index and ``id`` of the accepted rows, and ``changes`` is their
    change set when ordered by sort index. A new id counts as an insert for the first file that
    contains it, and as a single-row update for every later file.
    """
    matches = changes.rows.select("id", merge.MATCH_COUNT, merge.FIRST_SEEN)
    is_update = (F.col(merge.MATCH_COUNT) > 0) | (
        F.col(SORT_INDEX) > F.col(merge.FIRST_SEEN)
    )
    upsert_counts = (
        source_keys.select(SORT_INDEX, "id")
        .distinct()
        .join(limit_broadcast(matches, changes.n_rows), "id")
        .groupBy(SORT_INDEX)
        .agg(
            F.count_if(~is_update).alias("inserted"),
            F.sum(F.when(is_update, F.greatest(merge.MATCH_COUNT, F.lit(1)))).alias(
                "updated"
            ),
        )
    )
    null_key_inserts = F.when(F.expr(IS_SUCCESS), F.col("rows_keyless")).otherwise(0)
    results = (
        attempts.join(upsert_counts.hint("merge"), SORT_INDEX, "left")
        .fillna(0, ["inserted", "updated"])
        .withColumn("inserted", F.col("inserted") + null_key_inserts)
    )
    return (
        add_running_totals(results, n_ranges, {"grown_by": F.col("inserted")})
        .withColumn("total_rows", F.col("grown_by") + rows_before)
        .drop(SORT_INDEX, RANGE_ID, "rows_keyless", "grown_by")
    )


def empty_file_results(attempts: DataFrame, n_rows: int) -> DataFrame:
    """Return the equivalent of :func:`compute_file_results` for a batch with no accepted rows."""
    counts = {"inserted": 0, "updated": 0, "total_rows": n_rows}
    columns = {name: F.lit(count).cast("bigint") for name, count in counts.items()}
    return attempts.drop(SORT_INDEX, RANGE_ID, "rows_keyless").withColumns(columns)
