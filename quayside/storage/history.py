"""Warehouse query history, used by the audit reports to calculate statement costs."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.files import Location
from quayside.session import create_local_df, utc_now
from quayside.sources.dataset import SCHEMAS

LOAD_TAG = "event_etl"
HISTORY_VIEW = "QUERY_HISTORY"

# Stored as Spark local properties so that they propagate to child threads.
_TAG = "quayside.tag"
_STATEMENT = "quayside.statement"


class QueryHistoryLog:
    """Log of executed statements. Tables and views log their own changes, so jobs need not."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folders = {"json": folder, "parquet": f"{folder}_imported"}

    @contextmanager
    def tagged(self, tag: str) -> Iterator[None]:
        """Log statements inside the ``with`` block under ``tag`` instead of ``LOAD_TAG``."""
        with self._property(_TAG, tag):
            yield

    @contextmanager
    def statement(self, query_text: str) -> Iterator[None]:
        """Tag, time and log a statement, even if it fails. Nested statements are not logged."""
        sc = self._spark.sparkContext
        if sc.getLocalProperty(_STATEMENT):
            yield
            return
        tag = sc.getLocalProperty(_TAG) or LOAD_TAG
        record = {
            "query_id": uuid4().int >> 65,
            "query_text": query_text,
            "query_tag": tag,
            "start_time": utc_now().isoformat(),
        }
        start_time = time.monotonic()
        sc.addJobTag(tag)
        try:
            with self._property(_STATEMENT, "open"), self._property(
                "spark.job.description", query_text
            ):
                yield
        finally:
            sc.removeJobTag(tag)
            record["total_elapsed_time"] = round((time.monotonic() - start_time) * 1000)
            record_path = f"{self._folders['json']}/{record['query_id']}.json"
            Location(self._spark, record_path).create_text(json.dumps(record))

    def add_history(self, history_df: DataFrame) -> None:
        """Import query history that was recorded externally."""
        history_df.write.mode("append").parquet(self._folders["parquet"])

    def history(self) -> DataFrame:
        """Return all logged and imported statements, regardless of tag."""
        schema = SCHEMAS["query_history"]
        history_df = create_local_df(self._spark, [], schema)
        for file_format, folder in self._folders.items():
            if Location(self._spark, folder).exists():
                history_df = history_df.union(
                    self._spark.read.load(folder, file_format, schema)
                )
        return history_df

    @contextmanager
    def _property(self, key: str, value: str) -> Iterator[None]:
        sc = self._spark.sparkContext
        previous_value = sc.getLocalProperty(key)
        sc.setLocalProperty(key, value)
        try:
            yield
        finally:
            sc.setLocalProperty(key, previous_value)
