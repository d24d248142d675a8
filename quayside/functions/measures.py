"""Column expressions for deterministic aggregates that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts at or above this threshold would overflow a decimal sum. They have no fractional part
# and are summed as doubles.
OVERSIZED_AMOUNT_THRESHOLD = 1e24

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_PRECISION = 14


def to_money(amount_col: str) -> Column:
    """Round amounts half away from zero to two decimal places. Oversized amounts become 0."""
    in_range_amount = F.when(
        F.abs(amount_col) >= OVERSIZED_AMOUNT_THRESHOLD, 0.0
    ).otherwise(F.col(amount_col))
    return in_range_amount.cast("decimal(28, 2)")


def oversized_amount_or_zero(amount_col: str) -> Column:
    """Return the amount if it is too large for :func:`to_money`, and 0 otherwise."""
    return F.when(
        F.abs(amount_col) >= OVERSIZED_AMOUNT_THRESHOLD, F.col(amount_col)
    ).otherwise(0.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values as a microsecond-precision decimal."""
    return (end - start).cast("decimal(20, 6)")


def distinct_sketch(column: str) -> Column:
    """Build a fixed-size, mergeable HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(column, SKETCH_PRECISION)
