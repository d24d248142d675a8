"""Merge reports: validation, hot keys, change feed, null overwrites and impact on views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.conversions import to_integer
from quayside.operators.comparison import canonicalize_variants
from quayside.operators.merge import ChangeSet
from quayside.operators.scaling import with_pushdown_barrier, enable_skew_join

# The frequent-items sketch undercounts by at most 3.5 / 8192 of all rows with this capacity.
_TRACKED_KEYS = 4096
_SKETCH_ERROR = 0.0005

# A single task merges all per-partition sketches, so cap their number.
_MAX_SKETCHES = 2048


def check_strict_merge(staged: DataFrame, table: DataFrame) -> DataFrame:
    """Validate each staged load independently.

    The verdict is 'bad_id', 'ambiguous' (a duplicated id also exists in the table) or 'ok'.
    """
    bad_line = F.when(F.isnull("number") & F.isnotnull("id"), F.col("line_no"))
    total_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bad_ids").alias("n_bad_ids"),
        F.min("first_bad_line").alias("first_bad_line"),
    ]
    # Only duplicate ids need a lookup, so first aggregate all other ids into one row per load.
    duplicate_ids = (
        with_pushdown_barrier(staged, "number", to_integer("id"))
        .groupBy("load_id", "number")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(bad_line).alias("n_bad_ids"),
            F.min(bad_line).alias("first_bad_line"),
        )
        .groupBy("load_id", F.when(F.col("n_rows") > 1, F.col("number")).alias("id"))
        .agg(*total_aggs)
    )
    existing_ids = table.select("id", F.lit(True).alias("is_stored")).distinct()
    verdict = (
        F.when(F.col("n_bad_ids") > 0, "bad_id")
        .when(F.col("n_ambiguous_ids") > 0, "ambiguous")
        .otherwise("ok")
    )
    return (
        duplicate_ids.join(enable_skew_join(existing_ids).hint("merge"), "id", "left")
        .groupBy("load_id")
        .agg(
            *total_aggs,
            F.count("id").alias("n_repeated_ids"),
            F.count("is_stored").alias("n_ambiguous_ids"),
        )
        .withColumn("verdict", verdict)
    )


def hot_keys(staged: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the ids that make up at least ``min_share`` of the staged rows, without shuffling rows.

    ``approx_rows`` is accurate to within 0.05% of the total row count, so ids just below the
    threshold may also be returned.
    """
    top_k = F.expr(f"approx_top_k(id, {_TRACKED_KEYS}, {_TRACKED_KEYS})")
    is_hot = F.col("approx_rows") >= (min_share - _SKETCH_ERROR) * F.col("n_rows")
    return (
        staged.select(F.expr(to_integer("id")).alias("id"))
        .coalesce(_MAX_SKETCHES)
        .agg(F.count("id").alias("n_rows"), top_k.alias("frequent"))
        .select("n_rows", F.inline("frequent").alias("id", "approx_rows"))
        .filter(F.isnotnull("id") & is_hot)
        .drop("n_rows")
    )


def build_change_feed(table: DataFrame, changes: ChangeSet) -> DataFrame:
    """Return one record per inserted or updated table row, excluding no-op updates."""
    lineage = [F.col("_load_id").alias("load_id"), F.col("_line_no").alias("line_no")]
    old_rows = table.withColumnsRenamed(
        {name: f"old_{name}" for name in events.VALUE_COLUMNS}
    )
    matched = canonicalize_variants(
        changes.join(old_rows, lambda old, new: old.join(new, "id"))
    )
    diff_exprs = ", ".join(
        f"IF(old_{name} <=> {name}, NULL, '{name}')" for name in events.VALUE_COLUMNS
    )
    updated = (
        with_pushdown_barrier(
            matched, "changed_columns", f"concat_ws(',', {diff_exprs})"
        )
        .filter("changed_columns <> ''")
        .select("id", F.lit("update").alias("change_type"), *lineage, "changed_columns")
    )
    inserted = changes.inserts().select(
        "id", F.lit("insert").alias("change_type"), *lineage
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def count_null_overwrites(table: DataFrame, changes: ChangeSet) -> DataFrame:
    """Count the existing values that would be overwritten by null, per load and flattened field."""
    fields = {
        name: F.expr(events.METADATA_FIELD_EXPRS.get(name, name))
        for name in events.FLAT_COLUMNS[1:-1]
    }
    non_null_fields = F.array(
        *(F.when(value.isNotNull(), name) for name, value in fields.items())
    )
    updates = changes.updates().select(
        "id", "_load_id", non_null_fields.alias("still_filled")
    )
    existing = table.groupBy("id", non_null_fields.alias("filled")).count()
    return (
        existing.join(updates.hint("merge"), "id")
        .withColumn("field", F.explode(F.array_except("filled", "still_filled")))
        .filter("field IS NOT NULL")
        .groupBy(F.col("_load_id").alias("load_id"), "field")
        .agg(F.sum("count").alias("n_erased"), F.min("id").alias("example_id"))
    )


def compare_view_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row counting a view's rows before and after, and the ids added and removed."""
    tagged_ids = before.select("id", F.lit(True).alias("is_before")).union(
        after.select("id", F.lit(False))
    )
    id_counts = tagged_ids.groupBy("id").agg(
        F.count_if("is_before").alias("n_before"),
        F.count_if(~F.col("is_before")).alias("n_after"),
    )
    return id_counts.agg(
        F.sum("n_before").alias("rows_before"),
        F.sum("n_after").alias("rows_after"),
        F.count(F.when(F.col("n_before") == 0, F.col("id"))).alias("ids_entered"),
        F.count(F.when(F.col("n_after") == 0, F.col("id"))).alias("ids_left"),
    ).fillna(0)
