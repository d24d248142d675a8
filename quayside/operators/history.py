"""Build the version history (SCD Type 2) of each event, which the upsert alone would overwrite.

A regular key is handled with a single window over its few rows. A hot key may appear in every
load, so its loads are range-partitioned. Each *segment* (one key's rows within one range) is
processed independently, and a one-row summary per segment links it to the adjacent segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside import events
from quayside.operators import staging
from quayside.operators.comparison import with_fingerprint
from quayside.operators.scaling import RANGE_ID, sort_with_index
from quayside.scratch import Scratch

# An id with more staged rows than this is treated as a hot key.
HOT_KEY_ROW_THRESHOLD = 10_000

_SEGMENT_KEY = ["id", RANGE_ID]


def build_version_history(
    accepted: DataFrame,
    scratch: Scratch,
    max_ordinary_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per id and version, valid from its load until the next one that changes it."""
    rows = staging.typed_rows(accepted, only=["id"]).filter("id IS NOT NULL")
    hot_keys, metrics = scratch.store_measured(
        rows.groupBy("id").count().filter(F.col("count") > max_ordinary_rows),
        n_ids=F.count("*"),
    )
    if not metrics["n_ids"]:
        return _build_regular_key_versions(rows)
    regular_versions = _build_regular_key_versions(
        rows.join(hot_keys, "id", "left_anti")
    )
    return regular_versions.unionByName(
        _build_hot_key_versions(rows.join(hot_keys, "id", "left_semi"), scratch)
    )


def _build_regular_key_versions(rows: DataFrame) -> DataFrame:
    load_window = Window.partitionBy("id").orderBy("load_id")
    version_starts = _filter_changed_rows(
        _get_last_line_per_load(rows.repartition("id")), load_window
    )
    return _number_versions(
        version_starts, load_window, versions_before=F.lit(0), next_load=F.lit(None)
    )


def _build_hot_key_versions(rows: DataFrame, scratch: Scratch) -> DataFrame:
    load_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("load_id")
    sorted_loads = sort_with_index(
        rows.select("load_id").distinct(), ["load_id"], scratch
    )
    segmented = _get_last_line_per_load(rows).join(
        sorted_loads.rows.select("load_id", RANGE_ID), "load_id"
    )
    candidates = scratch.store(_filter_changed_rows(segmented, load_window))
    version_starts = candidates.join(
        _link_segments(candidates).hint("merge"), _SEGMENT_KEY
    ).filter(F.coalesce("changed", "starts_version"))
    return _number_versions(
        version_starts,
        load_window,
        F.col("versions_before"),
        F.col("next_version_load"),
    )


def _get_last_line_per_load(rows: DataFrame) -> DataFrame:
    event = F.max_by(F.struct(*events.VALUE_COLUMNS), "line_no").alias("event")
    last_lines = (
        rows.groupBy("id", "load_id").agg(event).select("id", "load_id", "event.*")
    )
    return staging.typed_rows(last_lines)


def _filter_changed_rows(rows: DataFrame, load_window: WindowSpec) -> DataFrame:
    """Keep rows that differ from the previous row, plus the first row (``changed`` is null)."""
    changed = F.col("fingerprint") != F.lag("fingerprint").over(load_window)
    return (
        with_fingerprint(rows)
        .withColumn("changed", changed)
        .filter("changed IS NOT false")
    )


def _number_versions(
    version_starts: DataFrame,
    load_window: WindowSpec,
    versions_before: Column,
    next_load: Column,
) -> DataFrame:
    """Assign a version number and validity range to each row that starts a version.

    ``versions_before`` is the number of versions before the window partition, and ``next_load``
    is the load that starts the first version after it.
    """
    return version_starts.select(
        "id",
        (versions_before + F.row_number().over(load_window).cast("bigint")).alias(
            "version_no"
        ),
        F.col("load_id").alias("from_load_id"),
        F.coalesce(F.lead("load_id").over(load_window), next_load).alias("to_load_id"),
        *events.VALUE_COLUMNS,
    )


def _link_segments(rows: DataFrame) -> DataFrame:
    """Summarize each segment relative to the other segments of the same id.

    Returns whether its first row starts a new version, the number of versions in earlier segments,
    and the load that starts the first version in a later segment.
    """
    segment_window = Window.partitionBy("id").orderBy(RANGE_ID)
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc(RANGE_ID))

    matches_previous = F.col("first_fingerprint").eqNullSafe(
        F.lag("last_fingerprint").over(segment_window)
    )
    n_versions = F.col("n_changes") + F.col("starts_version").cast("int")
    first_version_load = F.expr("IF(starts_version, first_load, first_change)")
    return (
        rows.groupBy(*_SEGMENT_KEY)
        .agg(
            F.min("load_id").alias("first_load"),
            F.min_by("fingerprint", "load_id").alias("first_fingerprint"),
            F.max_by("fingerprint", "load_id").alias("last_fingerprint"),
            F.count_if("changed").alias("n_changes"),
            F.min(F.when(F.col("changed"), F.col("load_id"))).alias("first_change"),
        )
        .withColumn("starts_version", ~matches_previous)
        .select(
            *_SEGMENT_KEY,
            "starts_version",
            F.coalesce(F.sum(n_versions).over(preceding_window), F.lit(0)).alias(
                "versions_before"
            ),
            F.min(first_version_load).over(following_window).alias("next_version_load"),
        )
    )
