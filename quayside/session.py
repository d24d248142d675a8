"""SparkSession configuration and utilities shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    # Accept duplicate keys in JSON objects; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Allow unlimited view nesting; circular dependencies are rejected at view creation.
    "spark.sql.view.maxNestedViewDepth": str(2**31 - 1),
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON is parsed after shuffles, so even small shuffles benefit from multiple partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# These can only be set at session startup. Each poll runs many small Spark jobs, and these
# settings reduce per-job planning overhead without affecting results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8

_CONFIGURED_KEY = "spark.quayside.configured"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` once per session, so that later user overrides are preserved."""
    if spark.conf.get(_CONFIGURED_KEY, None) is None:
        for key, value in (SETTINGS | {_CONFIGURED_KEY: "true"}).items():
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "quayside") -> SparkSession:
    """Get or create the CLI's SparkSession. Master and resources come from ``spark-submit``."""
    options = STARTUP_SETTINGS | {"spark.sql.session.timeZone": "UTC"}
    return configure(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def count_in_one_job(df: DataFrame) -> int:
    """Count rows with an Observation, avoiding the extra shuffle and job of ``DataFrame.count``."""
    observation = Observation()
    observed_df = df.select(F.lit(1)).observe(observation, F.count("*").alias("n_rows"))
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get["n_rows"]


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions in a thread pool, inheriting the caller's job tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
