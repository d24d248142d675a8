"""Registration of a stored table in the Spark catalog.

The table is exposed as a view over one external table per folder of the current version.
Replacing the view switches all readers atomically, including dependent views, which reference
it by name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.quoting import literal, qualified_name, quote
from quayside.storage.versions import Folder, Version


class CatalogName:
    """Creates and drops a table's catalog entries. Never deletes data files."""

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, table_folder: str
    ):
        self._spark = spark
        self._namespace = namespace
        self._view = qualified_name(namespace, name)
        self._prefix = f"_files_{_short_hash(table_folder)}"
        self._registered: set[str] = set()

    def point_to(self, version: Version) -> None:
        self.register(version)
        columns = ", ".join(map(quote, version.columns))
        query = f"SELECT {columns} FROM ({version.query(self.table_of)})"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")

    def register(self, version: Version) -> None:
        """Register each folder as an external table, since only the catalog records bucketing."""
        for folder in version.folders:
            if self.table_of(folder) not in self._registered:
                bucket_clause = (
                    _bucket_clause(version.key, folder.n_buckets)
                    if folder.n_buckets
                    else ""
                )
                self._spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.table_of(folder)} ({folder.schema}) "
                    f"USING parquet {bucket_clause} LOCATION {literal(folder.path)}"
                )
                self._registered.add(self.table_of(folder))

    def write_buckets(self, df: DataFrame, key: str, folder: Folder) -> None:
        """Write a new folder with one sorted file per bucket."""
        writer = df.repartition(folder.n_buckets, quote(key)).write.option(
            "path", folder.path
        )
        bucketed_writer = writer.bucketBy(folder.n_buckets, key).sortBy(key)
        bucketed_writer.saveAsTable(self.table_of(folder), "parquet")
        self._registered.add(self.table_of(folder))

    def release_all_but(self, versions: Iterable[Version]) -> None:
        """Drop the external tables not referenced by any of the given versions."""
        referenced_tables = {
            self.table_of(folder) for version in versions for folder in version.folders
        }
        for table in self._registered - referenced_tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._registered &= referenced_tables

    def drop(self) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        self.release_all_but([])

    def table_of(self, folder: Folder) -> str:
        name = f"{self._prefix}_{_short_hash(folder.path + folder.schema)}"
        return qualified_name(self._namespace, name)


def _bucket_clause(key: str, n_buckets: int) -> str:
    return (
        f"CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) INTO {n_buckets} BUCKETS"
    )


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
