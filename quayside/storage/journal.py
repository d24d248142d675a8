"""A commit log stored as a directory of versioned JSON records. The highest version is current."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from quayside.errors import ConcurrentWriteError
from quayside.files import Location


class Journal:
    """An append-only log of immutable, atomically written records. Versions start at 0.

    An empty record is a tombstone indicating that the table or view has been dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._latest: tuple[int, dict] = (-1, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its record, or ``(-1, {})`` if the journal is empty.

        Versions are contiguous, so exponential search finds the latest without a directory listing.
        """
        version, step = self._latest[0], 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._latest[0]:
            self._latest = (version, self.read(version))
        return self._latest

    def read(self, version: int) -> dict:
        return json.loads(self._file(version).read_text())

    def add(self, version: int, record: dict) -> None:
        """Commit a record as ``version``, which must directly follow the previous version.

        Raises ``ConcurrentWriteError`` if another writer has already committed that version.
        """
        if not self._file(version).create_text(json.dumps(record, indent=2)):
            raise ConcurrentWriteError(f"{self._folder} was changed by another writer")
        self._latest = (version, record)

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
