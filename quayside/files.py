"""File utilities for any file system that the Spark session can access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Spark partitions its input by size in bytes. Without this limit, millions of identical, highly
# compressible rows would all be read by a single task.
MAX_ROWS_PER_FILE = 4_000_000


class Location:
    """A path or URI, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by renaming a temp file. Return False if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = temp_file.move_to(self)
        if not created:
            self._files.delete(temp_file._path, False)
        return created

    def move_to(self, target: Location) -> bool:
        """Rename within one file system. Return False rather than overwrite an existing target."""
        return not target.exists() and self._files.rename(self._path, target._path)


class ManagedFolder(Location):
    """A directory with a unique random name. This is the only location type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def write_parquet(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Write Parquet to a new directory and return the metrics observed during the write."""
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path)
    return observation.get if metrics else {}
