"""Physical table layout, designed so that write cost scales with the size of the batch.

A small table is a single *base* folder, rewritten on every change. A large table keeps its base,
and each batch adds a *delta layer* with the new rows and the delete keys of the rows they replace.
Layers are compacted as they accumulate, eventually into a new base bucketed by the key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.files import Location, ManagedFolder, write_parquet
from quayside.operators import merge
from quayside.operators.scaling import repartition_small_input
from quayside.storage.naming import CatalogName
from quayside.storage.versions import Folder, DeltaLayer, Version

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class RewritePolicy:
    """Thresholds for rewriting a table in full instead of adding a delta layer.

    A table is rewritten if it is small, a merge touches a large fraction of its rows, the bytes
    written since the base exceed the base size, or it is unbucketed and has too many delete keys
    to broadcast.
    """

    below_bytes: int = 256 << 20
    above_share: float = 0.1
    max_layers: int = 16
    bucket_bytes: int = 256 << 20


REWRITE_RARELY = RewritePolicy(below_bytes=0, above_share=float("inf"))


class TableFiles:
    """Reads table versions and writes drafts, which are not visible until they are published."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_name: CatalogName,
        policy: RewritePolicy,
    ):
        self.folder = folder
        self._spark = spark
        self._names = catalog_name
        self._policy = policy
        self._written: dict[str, ManagedFolder] = {}

    def read(self, version: Version, whole_rows: bool = False) -> DataFrame:
        """Return all rows with lineage columns. Set ``whole_rows`` if all columns will be used."""
        if version.layers:
            return self._query(version, version.query(self._names.table_of))
        df = version.base.read(self._spark)
        if whole_rows and version.json_texts(version.base):
            df = repartition_small_input(df, version.base.n_bytes)
        return df.selectExpr(*version.select_list(version.base))

    def read_around(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the given keys.

        Suitable for large key sets: the keys are shuffled to match the bucketing of the base.
        """
        if not version.base.n_buckets:
            return self.read(version)
        base_df = self._query(version, version.base_query(self._names.table_of))
        layers_df = self._query(version, version.layers_query(self._names.table_of))
        return merge.semi_join_keys(base_df, keys_df.hint("merge")).union(layers_df)

    def takes_layer(self, version: Version, key: str | None) -> bool:
        """Return whether a change should add a delta layer instead of rewriting the base.

        All delete keys in a version must use the same key column.
        """
        if key and version.key and key.lower() != version.key.lower():
            return False
        return version.base.n_bytes > max(
            self._policy.below_bytes, version.bytes_since_base
        )

    def empty(self, draft: Version) -> Version:
        path = self._new_path()
        Location(self._spark, path).make_folder()
        return replace(draft, base=Folder(path, 0, draft.stored_columns, 0))

    def with_base(
        self,
        draft: Version,
        df: DataFrame,
        key: str | None = None,
        hot_keys: tuple[int, ...] | None = None,
    ) -> Version:
        """Write all rows as a new base, bucketed if the table is large and has a key.

        If ``hot_keys`` is not provided, detecting them requires an extra pass over the data.
        """
        n_bytes = sum(folder.n_bytes for folder in draft.folders) if key else 0
        new_draft = replace(draft, layers=(), key=None, hot_keys=(), bytes_since_base=0)
        if n_bytes <= self._policy.below_bytes:
            base = self._write(df, draft.stored_columns)
            return replace(new_draft, base=base, n_rows=base.n_rows)

        if hot_keys is None:
            hot_keys = merge.hot_key_hashes(df, key)
        new_draft = replace(new_draft, key=key, hot_keys=hot_keys)
        parallelism = self._spark.sparkContext.defaultParallelism
        n_buckets = min(
            max(n_bytes // self._policy.bucket_bytes, parallelism), MAX_BUCKETS
        )
        base = Folder(self._new_path(), 0, draft.stored_columns, None, n_buckets)
        self._names.write_buckets(df.filter(f"NOT {new_draft.is_crowded}"), key, base)
        size = Location(self._spark, base.path).size()
        count = base.read(self._spark).count()
        skewed = self._write(
            df.filter(new_draft.is_crowded).hint("rebalance"), draft.stored_columns
        )
        base = replace(base, n_bytes=size, n_rows=count)
        return replace(
            new_draft,
            base=base,
            layers=(DeltaLayer(skewed),),
            n_rows=count + skewed.n_rows,
        )

    def with_layer(
        self, draft: Version, df: DataFrame, delete_keys_df: DataFrame | None
    ) -> Version:
        """Add a delta layer, masking existing rows matched by single-column ``delete_keys_df``."""
        layer = self._layer(draft, df, delete_keys_df)
        new_draft = replace(
            draft,
            layers=(*draft.layers, layer),
            key=draft.key if delete_keys_df is None else delete_keys_df.columns[0],
            bytes_since_base=draft.bytes_since_base + layer.n_bytes,
        )
        if self._is_due_for_rewrite(new_draft):
            return self.compacted(new_draft)
        return (
            self._folded(new_draft)
            if len(new_draft.layers) > self._policy.max_layers
            else new_draft
        )

    def compacted(self, draft: Version) -> Version:
        """Compact the base and all delta layers into a new base."""
        if not draft.base.n_buckets and not draft.hides_few_keys:
            base_hot_keys = merge.hot_key_hashes(
                draft.base.read(self._spark), draft.key
            )
            draft = replace(draft, hot_keys=draft.hot_keys + base_hot_keys)
        return self.with_base(draft, self.read(draft, whole_rows=True), draft.key)

    def remove_if_own(self, path: str) -> bool:
        """Delete a folder only if this instance wrote it, and return whether it was deleted."""
        managed_folder = self._written.pop(path, None)
        if managed_folder:
            managed_folder.remove()
        return bool(managed_folder)

    def _is_due_for_rewrite(self, draft: Version) -> bool:
        n_new_rows = draft.layers[-1].rows.n_rows
        n_rows = draft.n_rows
        return (
            (n_rows is not None and n_new_rows > self._policy.above_share * n_rows)
            or not (draft.base.n_buckets or draft.hides_few_keys)
            or len(draft.hot_keys) > 2 * merge.MAX_HOT_KEYS
        )

    def _folded(self, draft: Version) -> Version:
        """Compact the newest layers, stopping at one that is larger than their combined size.

        This limits write amplification, since each row is rarely rewritten.
        """
        sizes, n_retained = [layer.n_bytes for layer in draft.layers], len(
            draft.layers
        ) - 2
        while n_retained and sizes[n_retained - 1] <= sum(sizes[n_retained:]):
            n_retained -= 1
        df = self._query(
            draft, draft.layers_query(self._names.table_of, skipped=n_retained)
        )
        delete_folders = [
            layer.hidden for layer in draft.layers[n_retained:] if layer.hidden
        ]
        delete_keys_df = None
        if delete_folders:
            paths = [folder.path for folder in delete_folders]
            delete_keys_df = (
                self._spark.read.schema(delete_folders[0].schema)
                .parquet(*paths)
                .distinct()
            )
        return replace(
            draft,
            layers=(*draft.layers[:n_retained], self._layer(draft, df, delete_keys_df)),
        )

    def _layer(
        self, draft: Version, df: DataFrame, delete_keys_df: DataFrame | None
    ) -> DeltaLayer:
        data_folder = self._write(df.hint("rebalance"), draft.stored_columns)
        return DeltaLayer(
            data_folder,
            (
                None
                if delete_keys_df is None
                else self._write(delete_keys_df, dict(delete_keys_df.dtypes))
            ),
        )

    def _query(self, version: Version, query: str) -> DataFrame:
        self._names.register(version)
        return self._spark.sql(query)

    def _new_path(self) -> str:
        folder = ManagedFolder(self._spark, self.folder)
        self._written[folder.path] = folder
        return folder.path

    def _write(self, df: DataFrame, columns: dict[str, str]) -> Folder:
        path = self._new_path()
        n_rows = write_parquet(df, path, n_rows=F.count("*"))["n_rows"]
        return Folder(path, Location(self._spark, path).size(), columns, n_rows)
