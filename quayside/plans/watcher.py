"""Poll for files that are not in the ledger, load them, and record those that succeed.

A failed file is not recorded, does not block other files and is retried on the next poll.
A crash causes no data loss or duplicates: the table is unchanged until a batch is committed,
and after that the batch metadata stored with the table is used on restart to bring the run
log and the ledger up to date.
"""

from __future__ import annotations

import itertools
import logging
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.errors import SPARK_ERRORS, QuaysideError
from quayside.operators import discovery
from quayside.operators.attempts import IS_SUCCESS
from quayside.plans.batch import Batch
from quayside.plans.load import LoadJob
from quayside.session import create_local_df
from quayside.sources.landing import LandingSource, LandingFolder
from quayside.storage.ledger import Ledger
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

POLL_SECONDS = 60


class Watcher:
    """Load new files incrementally. ``reload_changed`` also reloads files replaced after loading."""

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingSource,
        table: str = events.PARENT_TABLE,
        validate: bool = True,
        reload_changed: bool = False,
    ):
        self.table = warehouse.table(table)
        self.ledger = Ledger(warehouse)
        self._warehouse = warehouse
        self._landing = landing
        self._job = LoadJob(warehouse, table, validate, name="watcher")
        self._discover = (
            discovery.new_or_changed_files if reload_changed else discovery.new_files
        )

    def poll(self, poll_no: int | None = None) -> Batch | None:
        """List the landing area and load pending files. Return None if there are none."""
        self.catch_up()
        uploads = self._landing.uploads()
        pending_files = self._discover(
            uploads, self.ledger.entries(), self._landing.prefix
        )
        return self._load(pending_files, poll_no=poll_no)

    def take(
        self, uploads: DataFrame, poll_no: int | None = None, notes: dict | None = None
    ) -> Batch | None:
        """Load the given uploads without listing. The first successful upload per name wins."""
        self.catch_up()
        files = discovery.filter_event_files(uploads, self._landing.prefix).distinct()
        pending_files = discovery.filter_not_in_ledger(files, self.ledger.entries())
        return self._load(
            pending_files, poll_no=poll_no, notes=notes, names_repeat=True
        )

    def catch_up(self) -> None:
        """Record the table's last batch in the run log and ledger, unless already checkpointed."""
        batch = self._job.last_batch()
        checkpoint_key = f"last batch of {self.table.name}"
        if batch is None or self.ledger.notes().get(checkpoint_key) == batch.folder:
            return
        self._job.finish(batch)
        if batch.files_loaded:
            self.ledger.mark(
                batch.ledger_entries(self._warehouse.spark),
                {checkpoint_key: batch.folder},
            )
        else:
            self.ledger.add_notes({checkpoint_key: batch.folder})

    def run(
        self, interval_seconds: float = POLL_SECONDS, polls: int | None = None
    ) -> None:
        """Poll in a loop, forever by default. A failed poll is logged and the next one retries."""
        for poll_no in itertools.islice(itertools.count(1), polls):
            if poll_no > 1:
                time.sleep(interval_seconds)
            try:
                self.poll(poll_no)
            except (QuaysideError, *SPARK_ERRORS):
                log.exception("poll %d failed", poll_no)

    def loaded_files(self) -> DataFrame:
        """Return the files a watcher has loaded, with the count of table rows each last wrote."""
        rows_per_upload = (
            self.table.read(with_origin=True)
            .groupBy(F.col("_load_id").alias("upload_id"))
            .agg(F.count("*").alias("rows_in_table"))
        )
        return (
            self.ledger.entries()
            .filter("upload_id IS NOT NULL")
            .join(rows_per_upload, "upload_id", "left")
            .select("object_name", "upload_id", "rows_staged", "rows_in_table")
            .fillna({"rows_in_table": 0})
        )

    def _load(self, pending_files: DataFrame, **options) -> Batch | None:
        batch = self._job.merge(self._landing, pending_files, **options)
        if batch is None:
            log.info("idle: no new files")
        self.catch_up()
        return batch


def poll_folder(
    warehouse: Warehouse,
    folder: str,
    prefix: str = "",
    validate: bool = True,
    **options,
) -> Batch | None:
    """Poll a landing folder once. ``options`` are passed to :class:`LandingFolder`."""
    landing = LandingFolder(warehouse.spark, folder, prefix, **options)
    return Watcher(warehouse, landing, validate=validate).poll()


def poll_prefixes(
    warehouse: Warehouse,
    folder: str,
    prefixes: Sequence[str],
    validate: bool = True,
    **options,
) -> DataFrame:
    """Poll each prefix of a bucket once, in order, and return one row per load attempt.

    ``total_rows`` is the table's row count after the whole poll. A poll that finds no files
    produces one row with status "idle".
    """
    spark = warehouse.spark
    table = warehouse.table(events.PARENT_TABLE)
    poll_results = []
    attempt_schema = (
        "object_name string, upload_id bigint, status string, rows_staged bigint"
    )
    rows_staged_expr = f"IF({IS_SUCCESS}, rows_staged, NULL) AS rows_staged"
    for prefix in prefixes:
        if batch := poll_folder(warehouse, folder, prefix, validate, **options):
            attempts = batch.results(spark).selectExpr(
                "object_name", "upload_id", "status", rows_staged_expr
            )
        else:
            attempts = create_local_df(
                spark, [(None, None, "idle", None)], attempt_schema
            )
        total_rows = F.lit(table.row_count() if table.exists() else 0).cast("long")
        poll_results.append(
            attempts.select(
                F.lit(prefix).alias("prefix"), "*", total_rows.alias("total_rows")
            )
        )
    return reduce(DataFrame.union, poll_results)
