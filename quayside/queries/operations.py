"""Operational reports on the query history and the watcher's run logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import audit, durations, run_reports
from quayside.plans import stage
from quayside.plans.watcher import POLL_SECONDS
from quayside.queries.common import EXPORTED_AT, read_logged_runs, open_ledger
from quayside.scratch import Scratch
from quayside.sources.dataset import read_table, read_to_parse
from quayside.storage.history import LOAD_TAG
from quayside.storage.warehouse import Warehouse


def audit_recent_queries(
    spark: SparkSession, data_dir: str, tag: str = LOAD_TAG
) -> DataFrame:
    """Return the load job's ten most recent statements.

    Ties on start time go to the higher id.
    """
    return audit.recent_statements(_read_query_history(spark, data_dir), tag)


def audit_cost_7d(
    spark: SparkSession, data_dir: str, tag: str = LOAD_TAG, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the load job's statement count and runtime in minutes over the last seven days."""
    return audit.recent_cost(_read_query_history(spark, data_dir), tag, now)


def audit_cost_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runtime by day, tag and statement type to find the most expensive step.

    The type is the statement's first keyword, or 'OTHER'. ``day_share`` is the group's fraction
    of that day's total runtime.
    """
    return audit.cost_by_statement(_read_query_history(spark, data_dir))


def approx_query_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of statement duration per tag."""
    return audit.estimate_duration_quantiles(_read_query_history(spark, data_dir))


def run_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON run logs into a typed table of runs, quarantining malformed logs.

    A valid log has a file, a status and two valid timestamps. Logs are deduplicated.
    """
    warehouse = Warehouse.temporary(spark)
    stage.stage_run_logs(warehouse, read_to_parse(spark, data_dir, "run_logs"))
    return warehouse.read(stage.RUNS_TABLE).drop("share_seconds")


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the watcher's attempts, failures, row counts and most frequent error per day."""
    return run_reports.summarize_daily_health(_materialize_runs(spark, data_dir))


def run_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the retry history of every file that has failed at least once.

    Returns one row per file, with its errors, the time from its first error to the next success,
    and whether its last run failed.
    """
    return run_reports.summarize_retries(_materialize_runs(spark, data_dir))


def run_cost_attribution(
    spark: SparkSession, data_dir: str, tag: str = LOAD_TAG
) -> DataFrame:
    """Attribute tagged statements and their runtime to the runs during which they started.

    Returns one row per run. Where runs overlap, a statement is counted in full for each.
    """
    runs = read_logged_runs(spark, data_dir)
    return audit.cost_per_run(
        runs, _read_query_history(spark, data_dir), tag, Scratch(spark)
    )


def ingest_latency(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute the ingest latency of each landed file, including files still pending.

    Latency is measured from a file's first upload to the end of the next successful run, or to
    ``now`` if there is none. ``within_one_poll`` indicates whether the watcher kept up.
    """
    uploads = read_table(spark, data_dir, "bucket_uploads")
    return run_reports.compute_ingest_latency(
        uploads, read_logged_runs(spark, data_dir), now, POLL_SECONDS
    )


def ledger_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the run logs, so that files whose entry was lost are not reloaded.

    Returns one row per file in the rebuilt ledger. ``evidence`` is 'both', 'ledger_only' or
    'log_only'. Existing entries are never removed.
    """
    ledger = open_ledger(Warehouse.temporary(spark), data_dir)
    previous_entries = ledger.entries()
    runs = _materialize_runs(spark, data_dir)
    ledger.rebuild(runs)
    uploads = read_table(spark, data_dir, "bucket_uploads")
    return run_reports.audit_rebuilt_ledger(
        ledger.entries(), previous_entries, runs, uploads
    )


def learn_run_duration(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2025, 2, 12)
) -> DataFrame:
    """Train on earlier runs and predict the duration of later ones, to plan polling and capacity.

    The model is a linear regression on rows staged and table size. Returns one row per later run,
    with its predicted and actual duration.
    """
    return durations.predict_durations(_materialize_runs(spark, data_dir), learn_before)


def _read_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")


def _materialize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the runs so that reports that read them repeatedly parse the logs only once."""
    return Scratch(spark).store(read_logged_runs(spark, data_dir))
