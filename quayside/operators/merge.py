"""Keyed upsert: deduplicate a batch to the latest row per key, then apply it with one join.

Key constraints are not enforced, so a table's keys may be null or duplicated. A change overwrites
every row with a matching key; null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import quote
from quayside.operators import scaling
from quayside.scratch import Scratch

# The load and line that wrote a row. Tables store them as hidden columns.
LINEAGE_COLUMNS = ("_load_id", "_line_no")

# Columns added by :func:`resolve_changes`.
MATCH_COUNT = "_matches"
FIRST_SEEN = "_first_sent"

# Column names used internally by the merge. A table's own columns must not use them.
RESERVED_NAMES = (
    *LINEAGE_COLUMNS,
    MATCH_COUNT,
    FIRST_SEEN,
    "_last_held",
    "_layer",
    "_winner",
)

# Hot keys are the MAX_HOT_KEYS most frequent keys among those with more than MIN_HOT_ROWS rows.
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000


def resolve_changes(
    source: DataFrame,
    target: DataFrame,
    key: str,
    order: Sequence[str] = LINEAGE_COLUMNS,
    newer_only: bool = False,
    keyless: DataFrame | None = None,
) -> DataFrame:
    """Return the changes to apply: the latest source row per key, plus all rows with a null key.

    ``order`` names the load and line columns, which uniquely identify a source row.
    ``MATCH_COUNT`` is the number of target rows with the key, and ``FIRST_SEEN`` is the key's
    lowest load. With ``newer_only``, the target must also have the ``order`` columns, and a change
    applies only if it is newer than the rows it overwrites.

    Unchanged hot keys in the target, including null, also get a row, with a null ``FIRST_SEEN``.
    Only the source rows are sorted, and both sides are partially aggregated before the shuffle.
    Pass the source's null-key rows as ``keyless``, if available, to avoid a second source scan.
    """
    key_column = F.col(quote(key))
    load_column = F.col(order[0])
    value_columns = [
        quote(name) for name in source.columns if name.lower() != key.lower()
    ]
    latest_records = (
        source.filter(key_column.isNotNull())
        .groupBy(key_column)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner"),
            F.min(load_column).alias(FIRST_SEEN),
        )
    )
    if keyless is None:
        keyless = source.filter(key_column.isNull())
    target_aggs = [F.count("*").alias(MATCH_COUNT)]
    is_change = F.col(FIRST_SEEN).isNotNull()
    if newer_only:
        target_aggs.append(F.max(_encode_position(*order)).alias("_last_held"))
        is_newer = _encode_position(*(f"_winner.{name}" for name in order)) > F.col(
            "_last_held"
        )
        is_change &= F.coalesce(is_newer, F.lit(True))
        target_keyless = target.filter(key_column.isNull()).select(*order)
        keyless = keyless.dropDuplicates(list(order)).join(
            target_keyless, list(order), "left_anti"
        )

    keyed = (
        latest_records.join(target.groupBy(key_column).agg(*target_aggs), [key], "full")
        .filter(is_change | (F.col(MATCH_COUNT) > MIN_HOT_ROWS))
        .select(
            key_column,
            "_winner.*",
            F.coalesce(MATCH_COUNT, F.lit(0)).alias(MATCH_COUNT),
            F.when(is_change, F.col(FIRST_SEEN)).alias(FIRST_SEEN),
        )
    )
    return keyed.union(
        keyless.select(key_column, *value_columns, F.lit(0), load_column)
    )


@dataclass(frozen=True)
class ChangeSet:
    """The materialized output of :func:`resolve_changes`, with stats for choosing a join strategy.

    ``inserted`` and ``updated`` count target rows. ``hot_keys`` holds the target's hot key hashes.
    """

    rows: DataFrame
    key: str
    n_rows: int
    inserted: int
    updated: int
    has_few_keys: bool
    hot_keys: tuple[int, ...]

    @classmethod
    def store(cls, resolved: DataFrame, key: str, scratch: Scratch) -> ChangeSet:
        is_change = F.col(FIRST_SEEN).isNotNull()
        match_count = F.col(MATCH_COUNT)
        df, metrics = scratch.store_measured(
            resolved,
            n_changes=F.count_if(is_change),
            inserted=F.count_if(match_count == 0),
            updated=F.sum(F.when(is_change, match_count)),
            n_hot=F.count_if(match_count > MIN_HOT_ROWS),
            **scaling.key_size_aggregates(F.when(match_count > 0, F.col(quote(key)))),
        )
        return cls(
            df.filter(is_change),
            key,
            *(metrics[name] or 0 for name in ("n_changes", "inserted", "updated")),
            has_few_keys=scaling.can_broadcast(
                metrics["n_rows"] or 0, metrics["n_bytes"]
            ),
            hot_keys=_find_hot_keys(df, key) if metrics["n_hot"] else (),
        )

    def inserts(self) -> DataFrame:
        return self.rows.filter(f"{MATCH_COUNT} = 0")

    def updates(self) -> DataFrame:
        return self.rows.filter(f"{MATCH_COUNT} > 0")

    def updated_keys(self) -> DataFrame:
        return self.updates().select(quote(self.key))

    def overwritten_columns(self, keep: Collection[str]) -> set[str]:
        """Return the lower-cased names of the columns that an update overwrites."""
        return set(map(str.lower, self.rows.columns)) - set(
            map(str.lower, (self.key, *keep))
        )

    def replace_whole_rows(
        self, columns: Mapping[str, str], keep: Collection[str]
    ) -> bool:
        """Return whether an update fully replaces a row with the given columns and SQL types.

        Always false for a floating-point key: 0.0 matches -0.0, so the target's key is preserved.
        """
        types = {name.lower(): sql_type.upper() for name, sql_type in columns.items()}
        key_type = types.pop(self.key.lower())
        return key_type not in ("FLOAT", "DOUBLE") and set(
            types
        ) <= self.overwritten_columns(keep)

    def once_per_match(self) -> DataFrame:
        """Return each update once per matching target row, and each insert once."""
        copies = F.explode(F.sequence(F.lit(1), F.greatest(MATCH_COUNT, F.lit(1))))
        return self.rows.withColumn(MATCH_COUNT, copies).drop(MATCH_COUNT)

    def join(
        self, target: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``join_fn(target, updates)``, joining hot and null keys separately if there is skew.

        Updates for those keys are broadcast, so their target rows are not shuffled. Adaptive query
        execution (AQE) cannot be relied on here: it detects skew by size in bytes, and once a key
        has been overwritten its rows are identical and compress to almost nothing.
        """
        updates = scaling.limit_broadcast(self.updates(), self.n_rows - self.inserted)
        if not self.hot_keys:
            return join_fn(target, updates)
        key = F.col(quote(self.key))
        is_skewed = key.isNull() | F.xxhash64(key).isin(*self.hot_keys)
        skewed_df = join_fn(
            target.filter(is_skewed), F.broadcast(self.updates().filter(is_skewed))
        )
        return join_fn(target.filter(~is_skewed), updates).union(skewed_df)

    def matched_rows(self, target: DataFrame) -> DataFrame:
        """Return the target rows that will be overwritten."""
        if self.has_few_keys:
            return semi_join_keys(target, F.broadcast(self.updated_keys()))
        return self.join(
            target,
            lambda df, updates: semi_join_keys(df, updates.select(quote(self.key))),
        )

    def apply_to(self, target: DataFrame, keep: Collection[str] = ()) -> DataFrame:
        """Upsert the changes into the target and return the result.

        A matched row takes every column present in the changes, including nulls, except those in
        ``keep``. Unlike a full outer join, the left join used here can broadcast a small batch,
        which avoids shuffling the target.
        """
        key = quote(self.key)
        overwritten = self.overwritten_columns(keep)

        def build_merge_expr(name: str) -> str:
            column = quote(name)
            if name.lower() not in overwritten:
                return f"old.{column}"
            return f"IF(new.{key} IS NULL, old.{column}, new.{column}) AS {column}"

        def apply_updates(df: DataFrame, updates: DataFrame) -> DataFrame:
            join_condition = F.expr(f"old.{key} = new.{key}")
            joined = df.alias("old").join(updates.alias("new"), join_condition, "left")
            return joined.selectExpr(*map(build_merge_expr, target.columns))

        return append(self.join(target, apply_updates), self.inserts())


def hot_key_hashes(df: DataFrame, key: str) -> tuple[int, ...]:
    return _find_hot_keys(
        df.groupBy(quote(key)).agg(F.count("*").alias(MATCH_COUNT)), key
    )


def conform_to_schema(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Select the given columns, cast to their SQL types. Missing columns are filled with null."""
    source_columns = {name.lower(): quote(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name.lower(), 'NULL')} AS {sql_type}) AS {quote(name)}"
            for name, sql_type in columns
        )
    )


def append(target: DataFrame, df: DataFrame) -> DataFrame:
    """Union the target with ``df``, aligned to its schema by :func:`conform_to_schema`."""
    return target.union(conform_to_schema(df, target.dtypes))


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, a single column of distinct values."""
    return df.join(keys, keys.columns, "left_semi").select(*map(quote, df.columns))


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the complement of :func:`semi_join_keys`."""
    return df.join(keys, keys.columns, "left_anti").select(*map(quote, df.columns))


def _find_hot_keys(key_counts: DataFrame, key: str) -> tuple[int, ...]:
    hot_keys = key_counts.filter(F.col(MATCH_COUNT) > MIN_HOT_ROWS).orderBy(
        F.desc(MATCH_COUNT)
    )
    return tuple(
        row[0] for row in hot_keys.select(F.xxhash64(quote(key))).take(MAX_HOT_KEYS)
    )


def _encode_position(load: str, line: str) -> Column:
    """Encode (load, line) as one order-preserving number. Unlike a struct, its max needs no sort."""
    return F.expr(f"CAST({load} AS DECIMAL(19, 0)) * 10000000000000000000BD + {line}")
