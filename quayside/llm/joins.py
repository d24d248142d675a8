"""Skew-aware joins that broadcast a DataFrame only when it is known to be small."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from quayside.scratch import Scratch

MAX_BROADCAST_BYTES = 16 << 20

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000

# Number of 64-bit cells in the Bloom filter used for key sets too large to broadcast. Above
# MAX_KEYS_PER_CELL, the false positive rate exceeds a third and the filter is not worth building.
BLOOM_FILTER_CELLS = 1 << 20
MAX_KEYS_PER_CELL = 28


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and approximate in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    @property
    def side(self) -> DataFrame:
        """The rows hinted as the right side of a join: broadcast if small, otherwise sort-merge."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def measured(df: DataFrame, scratch: Scratch) -> SizedDataFrame:
    row_bytes = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 4 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    stored_df, metrics = scratch.store_measured(
        df, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
    )
    return SizedDataFrame(stored_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def join_to_aggregate(
    df: DataFrame, aggregate: SizedDataFrame, key: str, size: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate of itself whose ``size`` column holds the row count per key.

    If the aggregate is too large to broadcast, only its hot keys are broadcast and the rows of
    the remaining keys are shuffled. ``how`` is "inner" or "left".
    """
    if aggregate.is_small:
        return df.join(aggregate.side, key, how)
    total_rows = aggregate.rows.agg(F.sum(size)).first()[0]
    hot_keys = F.broadcast(
        aggregate.rows.filter(F.col(size) * MAX_HOT_KEYS > total_rows)
    )
    non_skewed_df = df.join(hot_keys, key, "left_anti").join(aggregate.side, key, how)
    return df.join(hot_keys, key).unionByName(non_skewed_df)


def salted_join(
    df: DataFrame, other: SizedDataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Inner join ``df`` to ``other``, tolerating heavy key skew in ``df``.

    If ``other`` is too large to broadcast, each hot key is salted into groups small enough not to
    be hot, and the matching rows of ``other`` are replicated for every salt value.
    """
    if other.is_small:
        return df.join(other.side, key)
    stored = measured(
        df.withColumn("_serial", F.monotonically_increasing_id()), scratch
    )
    n_salts = F.ceil(F.count("*") * MAX_HOT_KEYS / max(stored.n_rows, MAX_HOT_KEYS))
    salt_counts = stored.rows.groupBy(key).agg(n_salts.alias("_n_parts"))
    hot_keys = F.broadcast(scratch.store(salt_counts.filter("_n_parts > 1")))

    salt_range = F.coalesce("_n_parts", F.lit(1))
    salted_df = stored.rows.join(hot_keys, key, "left")
    salted_df = salted_df.withColumn("_part", F.pmod(F.xxhash64("_serial"), salt_range))
    replicated_df = other.rows.join(hot_keys, key, "left")
    replicated_df = replicated_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), salt_range - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_part"]).drop(
        "_serial", "_part", "_n_parts"
    )


def bloom_prefilter(df: DataFrame, keys: SizedDataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys`` to shrink a later shuffle. False positives remain."""
    return _with_bloom_flag(df, keys, key).filter("_passes").drop("_passes")


def _with_bloom_flag(df: DataFrame, keys: SizedDataFrame, key: str) -> DataFrame:
    """Add a ``_passes`` flag from a fixed-size Bloom filter; always true if the filter is skipped."""
    if keys.is_small or keys.n_rows > BLOOM_FILTER_CELLS * MAX_KEYS_PER_CELL:
        return df.withColumn("_passes", F.lit(True))
    cell = F.pmod(F.xxhash64(key), F.lit(BLOOM_FILTER_CELLS)).alias("_cell")
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))" for shift in (40, 46, 52)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys.rows.groupBy(cell).agg(F.bit_or(bitmask).alias("_set_bits"))
    probed_df = df.select("*", cell).join(F.broadcast(bloom_filter), "_cell", "left")
    might_contain = F.col("_set_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.select(*df.columns, might_contain.alias("_passes"))


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Return a ``key`` column and the original columns as a ``row`` struct, avoiding name clashes."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def anti_join(
    docs: DataFrame, key: Column, excluded_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the documents, unchanged, whose key is not in the ``key`` column of ``excluded_df``.

    If the keys are too large to broadcast, documents ruled out by a Bloom filter skip the shuffle.
    """
    keys = measured(excluded_df.select("key").distinct(), scratch)
    flagged_df = _with_bloom_flag(keyed(docs, key), keys, "key")
    unmatched_df = flagged_df.filter("_passes").join(keys.side, "key", "left_anti")
    return unmatched_df.unionByName(flagged_df.filter("NOT _passes")).select("row.*")
