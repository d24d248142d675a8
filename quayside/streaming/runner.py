"""Shared streaming utilities: file source, trigger settings and replayed batch detection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.files import Location
from quayside.plans.watcher import POLL_SECONDS
from quayside.session import configure
from quayside.sources.dataset import SCHEMAS
from quayside.storage.table import StoredTable


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With ``once``, the query processes all available data and stops. Otherwise it triggers at
    each interval until stopped.
    """

    checkpoint: str
    interval_seconds: float = POLL_SECONDS
    once: bool = False


@dataclass(frozen=True)
class BatchMarker:
    """Identifies a micro-batch, which Spark replays if the query stopped before it completed.

    A job with a non-idempotent write commits ``notes`` together with the data and skips any
    batch already committed to the table.
    """

    stream: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_in(self, table: StoredTable) -> bool:
        return table.notes().get(self.stream, -1) >= self.number


def read_inbox(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory recursively, using the schema of a dataset table.

    Files that must be ingested together, such as those of one load, are delivered atomically
    by renaming their directory into ``input_dir``.
    """
    Location(spark, input_dir).make_folder()
    reader = configure(spark).readStream.schema(SCHEMAS[table_name])
    return reader.option("recursiveFileLookup", True).parquet(input_dir)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchMarker], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``.

    With a run-once schedule, this blocks until the query terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, BatchMarker(f"stream {query_id}", batch_id))

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", schedule.checkpoint)
    )
    if not schedule.once:
        return writer.trigger(
            processingTime=f"{schedule.interval_seconds} seconds"
        ).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
