"""Table snapshots: the Parquet folders that make up a version and the SQL that reads them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.json_values import strict_json
from quayside.functions.quoting import is_in, quote
from quayside.operators import merge, scaling


@dataclass(frozen=True)
class Folder:
    """An immutable folder of Parquet files, with its column names and SQL types.

    ``n_buckets`` is nonzero if the files are bucketed and sorted by the version's key.
    """

    path: str
    n_bytes: int
    columns: dict[str, str]
    n_rows: int | None = None
    n_buckets: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class DeltaLayer:
    """New rows, plus delete keys (``hidden``) for the base and earlier-layer rows they replace."""

    rows: Folder
    hidden: Folder | None = None

    @property
    def folders(self) -> list[Folder]:
        return [self.rows, self.hidden] if self.hidden else [self.rows]

    @property
    def n_bytes(self) -> int:
        return sum(folder.n_bytes for folder in self.folders)


TableNameResolver = Callable[[Folder], str]


@dataclass(frozen=True)
class Version:
    """A snapshot of ``base`` and ``layers``, excluding rows whose ``key`` a later layer deletes.

    A bucketed base contains neither null keys nor ``hot_keys`` (stored as hashes). Those rows
    would skew a single bucket, so they are stored in the first layer instead.

    ``previous`` is the rollback target. ``notes`` is metadata published atomically with the data
    and inherited by later versions. A job that checkpoints its progress there can determine after
    a crash whether its last batch was committed.
    """

    number: int
    columns: dict[str, str]
    base: Folder | None = None
    layers: tuple[DeltaLayer, ...] = ()
    key: str | None = None
    hot_keys: tuple[int, ...] = ()
    bytes_since_base: int = 0
    n_rows: int | None = 0
    previous: int | None = None
    notes: dict = field(default_factory=dict)

    @classmethod
    def from_record(cls, record: dict) -> Version:
        layers = tuple(
            DeltaLayer(
                **{
                    field_name: Folder(**folder)
                    for field_name, folder in layer.items()
                    if folder
                }
            )
            for layer in record["layers"]
        )
        nested_fields = {
            "base": Folder(**record["base"]),
            "hot_keys": tuple(record["hot_keys"]),
        }
        return cls(**record | nested_fields | {"layers": layers})

    @property
    def folders(self) -> list[Folder]:
        return [
            self.base,
            *(folder for layer in self.layers for folder in layer.folders),
        ]

    @property
    def stored_columns(self) -> dict[str, str]:
        """The names and SQL types of the table's data columns and lineage columns."""
        return self.columns | dict.fromkeys(merge.LINEAGE_COLUMNS, "BIGINT")

    @property
    def hides_few_keys(self) -> bool:
        delete_folders = [layer.hidden for layer in self.layers if layer.hidden]
        key_stats = sum(folder.n_rows for folder in delete_folders), sum(
            folder.n_bytes for folder in delete_folders
        )
        return scaling.can_broadcast(*key_stats)

    @property
    def is_crowded(self) -> str:
        """SQL predicate matching null and hot keys, which would cause skew if shuffled."""
        key = quote(self.key)
        is_hot = is_in(f"xxhash64({key})", self.hot_keys) if self.hot_keys else "false"
        return f"({key} IS NULL OR {is_hot})"

    def query(self, resolve_table: TableNameResolver) -> str:
        """Build the SQL that selects the ``stored_columns`` of all rows."""
        layer_queries = [self.layers_query(resolve_table)] if self.layers else []
        return _union_all([self.base_query(resolve_table), *layer_queries])

    def base_query(self, resolve_table: TableNameResolver) -> str:
        """Build the SQL that selects the base rows not deleted by any layer.

        To avoid shuffling the base, delete keys are broadcast if small enough and otherwise
        shuffled to match its buckets.
        """
        rows_sql = f"SELECT {', '.join(self.select_list(self.base))} FROM {resolve_table(self.base)}"
        delete_keys_sql = self._hidden_keys(resolve_table, after=0)
        if not delete_keys_sql:
            return rows_sql
        if not self.hides_few_keys and not self.base.n_buckets:
            # A draft in this state is never published. It is read once, to be rewritten in buckets.
            return self._without_hidden({0: self.base}, resolve_table)
        key = quote(self.key)
        join_hint = "BROADCAST" if self.hides_few_keys else "SHUFFLE_HASH"
        return (
            f"SELECT /*+ {join_hint}(later) */ own.* FROM ({rows_sql}) AS own "
            f"LEFT ANTI JOIN ({delete_keys_sql}) AS later ON own.{key} = later.{key}"
        )

    def layers_query(self, resolve_table: TableNameResolver, skipped: int = 0) -> str:
        folders = {
            layer_index: layer.rows
            for layer_index, layer in enumerate(self.layers, 1)
            if layer_index > skipped
        }
        return self._without_hidden(folders, resolve_table)

    def select_list(self, folder: Folder) -> list[str]:
        """Build SQL expressions for ``stored_columns``, parsing JSON strings in external files."""
        json_columns = self.json_texts(folder)
        return [
            (
                f"{strict_json(quote(name))} AS {quote(name)}"
                if name in json_columns
                else quote(name)
            )
            for name in self.stored_columns
        ]

    def variant_columns(self) -> list[str]:
        return [
            name
            for name, sql_type in self.columns.items()
            if sql_type.upper() == "VARIANT"
        ]

    def json_texts(self, folder: Folder) -> list[str]:
        return [
            name
            for name in self.variant_columns()
            if folder.columns[name].upper() == "STRING"
        ]

    def _hidden_keys(self, resolve_table: TableNameResolver, after: int) -> str:
        return _union_all(
            f"SELECT *, {layer_index} AS _layer FROM {resolve_table(layer.hidden)}"
            for layer_index, layer in enumerate(self.layers, 1)
            if layer.hidden and layer_index > after
        )

    def _without_hidden(
        self, folders: dict[int, Folder], resolve_table: TableNameResolver
    ) -> str:
        """Build the SQL that filters deleted rows out of all folders with a shared left join.

        Spark would push an anti-join down through the union, repeating it for each folder.
        """
        rows_sql = _union_all(
            f"SELECT {', '.join(self.select_list(folder))}, {layer_index} AS _layer FROM {resolve_table(folder)}"
            for layer_index, folder in folders.items()
        )
        columns = ", ".join(f"own.{quote(name)}" for name in self.stored_columns)
        delete_keys_sql = self._hidden_keys(resolve_table, after=min(folders))
        if not delete_keys_sql:
            return f"SELECT {columns} FROM ({rows_sql}) AS own"

        def build_join_sql(join_hint: str, condition: str = "true") -> str:
            key = quote(self.key)
            return f"""
                SELECT /*+ {join_hint}(later) */ {columns}
                FROM (SELECT * FROM ({rows_sql}) AS layers WHERE {condition}) AS own
                LEFT JOIN (
                    SELECT {key}, max(_layer) AS _layer FROM ({delete_keys_sql}) AS keys
                    WHERE {condition} GROUP BY {key}) AS later
                ON own.{key} = later.{key}
                WHERE coalesce(later._layer, 0) <= own._layer"""

        if self.hides_few_keys:
            return build_join_sql("BROADCAST")
        non_skewed_sql = build_join_sql("MERGE", f"NOT {self.is_crowded}")
        return _union_all(
            [non_skewed_sql, build_join_sql("BROADCAST", self.is_crowded)]
        )


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(queries)
