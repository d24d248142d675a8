"""Partitioning, broadcast and skew helpers that keep query plans efficient at any data size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.scratch import Scratch

# Columns added by :func:`sort_with_index`.
SORT_INDEX = "_turn"
RANGE_ID = "_range"

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_LONG_FILES = 1000

# Up to this size a Parquet file is often a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20

# Below this much Parquet data, starting another task takes longer than parsing it.
MIN_TASK_BYTES = 128 << 10
FEW_ROWS = 5000


def with_pushdown_barrier(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown of later filters on it.

    The optimizer would inline an ordinary column's expression into each of those filters. It does
    not push them through a generator, which has negligible overhead for a single element.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that a join on its grouping key can use skew join optimization.

    Otherwise the join would reuse the aggregate's partitioning, and adaptive query execution (AQE)
    only splits skewed partitions when both sides come directly from a shuffle.
    """
    return aggregated.hint("rebalance")


def key_size_aggregates(key: Column) -> dict[str, Column]:
    """Return the count and byte size aggregates of a key column for :func:`can_broadcast`."""
    return {
        "n_rows": F.count(key),
        "n_bytes": F.sum(F.octet_length(key.cast("string"))),
    }


def can_broadcast(n_rows: int, n_bytes: int | None) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def limit_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    """Rule out a broadcast of more than ``MAX_BROADCAST_ROWS`` rows, for a sort-merge join.

    Spark takes a VARIANT for 2 KB, and so thinks the other columns of a stored table far smaller
    than they are.
    """
    return df if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_file_metadata(
    lines: DataFrame,
    files: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    n_bytes: int | None = 0,
) -> DataFrame:
    """Inner join lines to their file metadata, whose size is given by ``n_rows`` and ``n_bytes``.

    The join can be heavily skewed: one file may hold a third of the lines. If ``files`` is too
    large to broadcast, the files with the most lines are still broadcast, and only the lines of
    the remaining files are shuffled.
    """
    if can_broadcast(n_rows, n_bytes):
        return lines.join(F.broadcast(files), list(keys))
    line_counts = lines.groupBy(F.xxhash64(*keys)).count().orderBy(F.desc("count"))
    is_skewed = F.xxhash64(*keys).isin(
        [row[0] for row in line_counts.take(MAX_LONG_FILES)]
    )
    skewed_df = lines.filter(is_skewed).join(
        F.broadcast(files.filter(is_skewed)), list(keys)
    )
    return (
        lines.filter(~is_skewed).join(files.hint("merge"), list(keys)).union(skewed_df)
    )


def coalesce_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so grouping needs no shuffle or extra job."""
    return df.coalesce(1) if n_rows <= FEW_ROWS else df


def repartition_small_input(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition a small Parquet input across the available cores before parsing its text.

    A larger input is already read by multiple tasks and is returned unchanged.
    """
    n_partitions = min(
        n_bytes // MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes <= ROW_GROUP_BYTES
        else df
    )


@dataclass(frozen=True)
class SortedRows:
    """Materialized rows ordered by ``SORT_INDEX`` and evenly range-partitioned by ``RANGE_ID``."""

    rows: DataFrame
    n_rows: int
    n_ranges: int
    measured: dict


def sort_with_index(
    df: DataFrame, order: Sequence[str], scratch: Scratch, **metric_exprs: Column
) -> SortedRows:
    """Sort in parallel and add a monotonically increasing, but not consecutive, ``SORT_INDEX``.

    The ``order`` columns must uniquely identify each row.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumns(
        {SORT_INDEX: F.monotonically_increasing_id(), RANGE_ID: F.spark_partition_id()}
    )
    metric_exprs |= {"n_rows": F.count("*"), "last": F.max(RANGE_ID)}
    stored_df, metrics = scratch.store_measured(indexed_df, **metric_exprs)
    return SortedRows(stored_df, metrics["n_rows"], (metrics["last"] or 0) + 1, metrics)


def add_running_totals(
    df: DataFrame, n_ranges: int, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, in ``SORT_INDEX`` order, for each integer expression in ``totals``.

    ``df`` must have the columns added by :func:`sort_with_index`. An unpartitioned window would
    run in a single task, so each range is summed separately and offset by the total of the
    preceding ranges. Only the range totals are collected: at most one row per shuffle partition.
    """
    sums = [F.sum(value).alias(name) for name, value in totals.items()]
    range_sums = df.groupBy(RANGE_ID).agg(*sums).collect() if n_ranges > 1 else []
    window = (
        Window.partitionBy(RANGE_ID)
        .orderBy(SORT_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        sum_by_range = {row[RANGE_ID]: row[name] or 0 for row in range_sums}
        offsets = accumulate(
            (sum_by_range.get(index, 0) for index in range(n_ranges)), initial=0
        )
        offset = F.expr(f"array({', '.join(map(str, offsets))})[{RANGE_ID}]")
        return offset + F.coalesce(F.sum(totals[name]).over(window), F.lit(0))

    return df.withColumns({name: build_running_total(name) for name in totals})
