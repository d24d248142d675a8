"""Registry of streaming jobs, each with its input schema and target warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.events import PARENT_TABLE
from quayside.storage.warehouse import Warehouse
from quayside.streaming import ingest, monitoring
from quayside.streaming.runner import Schedule, read_inbox

TOTALS_TABLE = "EVENT_TOTALS"
TYPES_TABLE = "COLUMN_TYPES"
HOURS_TABLE = "HOURLY_COST"
ALERTS_TABLE = "FAILURE_ALERTS"
FAILURES_TABLE = "FAILED_RUNS"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. ``reads`` names the source dataset table and ``tables`` the targets."""

    function: Callable[..., StreamingQuery]
    reads: str
    tables: tuple[str, ...]
    has_state: bool = False

    def start(
        self, warehouse: Warehouse, input_dir: str, schedule: Schedule
    ) -> StreamingQuery:
        spark = (
            _get_streaming_session(warehouse.spark)
            if self.has_state
            else warehouse.spark
        )
        stream_df = read_inbox(spark, input_dir, self.reads)
        return self.function(*map(warehouse.table, self.tables), stream_df, schedule)


STREAM_JOBS = {
    "loads": StreamJob(ingest.merge_any_order, "staging_events", (PARENT_TABLE,)),
    "totals": StreamJob(
        ingest.merge_with_totals, "staging_events", (PARENT_TABLE, TOTALS_TABLE)
    ),
    "types": StreamJob(monitoring.track_column_types, "feed_lines", (TYPES_TABLE,)),
    "cost": StreamJob(
        monitoring.track_hourly_cost, "query_history", (HOURS_TABLE,), has_state=True
    ),
    "alerts": StreamJob(
        monitoring.track_failure_bursts, "run_logs", (ALERTS_TABLE, FAILURES_TABLE)
    ),
}


def _get_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with at most one shuffle partition per core.

    Every partition writes state store files in every micro-batch, so extra ones add overhead.
    """
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(config_key)), spark.sparkContext.defaultParallelism
    )
    session = spark.newSession()
    session.conf.set(config_key, num_partitions)
    return session
