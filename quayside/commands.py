"""CLI command implementations. A command returns False if a file or a check failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.operators import layouts, run_reports
from quayside.operators.audit import recent_cost, recent_statements
from quayside.plans import feeds, installation, maintenance, view_tool
from quayside.plans.batch import Batch
from quayside.plans.evolving_feeds import rebuild_feeds
from quayside.plans.load import load_files
from quayside.plans.upsert import merge_loads
from quayside.plans.validation import validate as run_checks
from quayside.plans.watcher import Watcher
from quayside.queries.index import discover_queries
from quayside.scratch import Scratch
from quayside.session import utc_now
from quayside.sources import run_logs
from quayside.sources.dataset import SCHEMAS
from quayside.sources.landing import (
    ORDER_BY_NAME,
    FolderContents,
    LandingFolder,
    UploadLog,
    read_feed,
)
from quayside.storage.ledger import Ledger
from quayside.storage.logs import RunLog
from quayside.storage.warehouse import QUALIFIER, Warehouse
from quayside.streaming.ingest import watch_uploads
from quayside.streaming.jobs import STREAM_JOBS
from quayside.streaming.runner import Schedule, read_inbox

# Maximum number of result rows printed to the terminal. Longer results get a truncation notice.
MAX_DISPLAY_ROWS = 50


def setup(warehouse: Warehouse, table: str, adopt: str | None) -> None:
    """Create the event table, if it does not exist, and its default views."""
    installation.set_up(warehouse, table, adopt)


def load(
    warehouse: Warehouse, path: str, table: str, validation: bool, multiline: bool
) -> bool:
    """Upsert event files by id, deploy the default views and validate."""
    return _show_batch_result(
        warehouse, load_files(warehouse, path, table, validation, multiline)
    )


def watch(
    warehouse: Warehouse,
    folder: str,
    prefix: str,
    table: str,
    validation: bool,
    multiline: bool,
    reload_changed: bool,
    interval: float,
    once: bool,
) -> bool | None:
    """Poll a landing folder and load new event files as they arrive."""
    landing = LandingFolder(warehouse.spark, folder, prefix, multiline=multiline)
    watcher = Watcher(warehouse, landing, table, validation, reload_changed)
    return (
        _show_batch_result(warehouse, watcher.poll()) if once else watcher.run(interval)
    )


def merge(
    warehouse: Warehouse,
    path: str,
    table: str,
    key: str,
    columns: list[str],
    strict: bool,
) -> None:
    """Upsert loads that are already staged in Parquet as string columns."""
    staged_df = warehouse.spark.read.schema(SCHEMAS["staging_events"]).parquet(path)
    columns = list(dict.fromkeys([events.KEY_COLUMN, key, *columns]))
    result = merge_loads(warehouse, staged_df, table, key, columns, strict)
    print(
        f"{result.inserted} rows inserted, {result.updated} updated, {result.total_rows} in all"
    )


def listen(
    warehouse: Warehouse,
    inbox: str,
    lines: str,
    table: str,
    validation: bool,
    interval: float,
    once: bool,
) -> None:
    """Consume a stream of upload notifications and load the uploaded files."""
    spark = warehouse.spark
    landing = UploadLog.of_lines(
        lambda: spark.read.schema(SCHEMAS["event_lines"]).parquet(lines)
    )
    watcher = Watcher(warehouse, landing, table, validation)
    schedule = Schedule(
        f"{warehouse.root}/streams/uploads/{watcher.table.name}", interval, once
    )
    watch_uploads(
        watcher, read_inbox(spark, inbox, "bucket_uploads"), schedule
    ).awaitTermination()


def stream(
    warehouse: Warehouse, job: str, inbox: str, interval: float, once: bool
) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a folder."""
    schedule = Schedule(f"{warehouse.root}/streams/{job}", interval, once)
    STREAM_JOBS[job].start(warehouse, inbox, schedule).awaitTermination()


def detect(warehouse: Warehouse, path: str, table: str, multiline: bool) -> bool:
    """Infer the schema of CSV files, then print the table DDL and any schema drift."""
    with Scratch(warehouse.spark) as scratch:
        lines_df, _, n_corrupt = _read_feed(
            warehouse, path, table.upper(), multiline, scratch
        )
        layouts_df = scratch.store(layouts.infer_file_layouts(lines_df))
        for row in (
            layouts.generate_table_ddl(layouts_df, QUALIFIER).orderBy("file_id").take(1)
        ):
            print(row.ddl)
        file_names_df = lines_df.select("file_id", "object_name").distinct()
        _show(
            file_names_df.join(layouts.detect_schema_drift(layouts_df), "file_id").drop(
                "file_id", "table_name"
            )
        )
        return not n_corrupt


def feed(
    warehouse: Warehouse, path: str, table: str, multiline: bool, evolve: bool
) -> bool:
    """Load arbitrary CSV files into a table with an inferred schema."""
    with Scratch(warehouse.spark) as scratch:
        lines_df, _, n_failed = _read_feed(
            warehouse, path, table.lower(), multiline, scratch
        )
        loaded_feeds = (rebuild_feeds if evolve else feeds.load_feeds)(
            warehouse, lines_df
        )
        _show(feeds.profile_feed_tables(warehouse, loaded_feeds).orderBy("position"))
        failed_files = warehouse.table(feeds.FAILED_FILES_TABLE)
        if not evolve and failed_files.row_count():
            _show(
                lines_df.join(failed_files.read(), "file_id")
                .select("object_name")
                .distinct()
            )
            n_failed += failed_files.row_count()
        return not n_failed


def view(
    warehouse: Warehouse,
    name: str | None,
    filter_text: str | None,
    table: str,
    flatten: bool,
    members: list[list[str]] | None,
    drop: str | None,
    show_list: bool,
) -> None:
    """Create, list or drop filtered views."""
    if show_list:
        _show(warehouse.views.listing())
    elif drop is not None:
        print(
            f"dropped {drop}"
            if warehouse.views.drop(drop)
            else f"there is no view {drop}"
        )
    else:
        fields = [
            events.MetadataField(*spec)
            for spec in members or events.DEFAULT_METADATA_FIELDS
        ]
        print(
            view_tool.create_view(warehouse, name, filter_text, table, flatten, fields)
        )


def sql(warehouse: Warehouse, query: str, output: str | None) -> None:
    """Run a query over the tables and views."""
    _write_or_show(warehouse.sql(query), output)


def report(warehouse: Warehouse, name: str, dataset: str, output: str | None) -> None:
    """Run a predefined query over an exported dataset."""
    _write_or_show(discover_queries()[name](warehouse.spark, dataset), output)


def validate(warehouse: Warehouse, table: str, min_rows: int) -> bool:
    """Check row counts, metadata and sample rows."""
    report = run_checks(warehouse, table, min_rows)
    print(report)
    return report.ok


def audit(warehouse: Warehouse, tag: str) -> None:
    """Show the latest tagged statements and their cost over seven days."""
    history_df = warehouse.work.history()
    _show(recent_statements(history_df, tag))
    _show(recent_cost(history_df, tag, utc_now()))


def runs(warehouse: Warehouse, log_folder: str | None) -> None:
    """Show daily load health and the files that have failed."""
    with Scratch(warehouse.spark) as scratch:
        runs_df = scratch.store(_read_run_logs(warehouse, log_folder))
        _show(run_reports.summarize_daily_health(runs_df).orderBy(F.desc("day")))
        _show(
            run_reports.summarize_retries(runs_df).orderBy(
                F.desc("still_failing"), "file"
            )
        )


def ledger(
    warehouse: Warehouse,
    import_json: str | None,
    rebuild: bool,
    log_folder: str | None,
    clear: bool,
) -> None:
    """Show, import, rebuild or clear the ledger of loaded files."""
    file_ledger = Ledger(warehouse)
    if import_json:
        file_ledger.import_json(import_json)
    elif rebuild:
        file_ledger.rebuild(_read_run_logs(warehouse, log_folder))
    elif clear:
        file_ledger.clear()
    _show(file_ledger.entries().orderBy(F.desc("loaded_at"), "object_name"))


def rollback(warehouse: Warehouse, table: str) -> None:
    """Roll back the last change to a table."""
    print(f"{table} is back at version {warehouse.table(table).rollback()}")


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a large table by merging its recent changes into the base data."""
    warehouse.table(table).compact()


def maintain(warehouse: Warehouse, table: str, keep_versions: int) -> None:
    """Compact a table, expire its old versions and list the folders that can be deleted."""
    for folder in maintenance.maintain_table(warehouse, table, keep_versions):
        print(folder)


def unused(warehouse: Warehouse, table: str, keep_versions: int) -> None:
    """List the data folders not referenced by a table's most recent versions."""
    for folder in warehouse.table(table).unused_folders(keep_versions):
        print(folder)


def teardown(warehouse: Warehouse) -> None:
    """Drop all views and tables and the ledger. No files are deleted."""
    installation.tear_down(warehouse)


def _show(df: DataFrame) -> None:
    events.variants_to_json(df).show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _show_batch_result(warehouse: Warehouse, batch: Batch | None) -> bool:
    if batch is None:
        print("idle: no files to load")
        return True
    print(batch)
    _show(
        batch.results(warehouse.spark)
        .drop("upload_id")
        .orderBy("status", "object_name")
    )
    return batch.files_loaded == batch.files_tried


def _read_feed(
    warehouse: Warehouse, path: str, table: str, multiline: bool, scratch: Scratch
) -> FolderContents:
    landing = LandingFolder(
        warehouse.spark, path, order=ORDER_BY_NAME, multiline=multiline
    )
    contents = read_feed(landing, table, scratch)
    if contents.n_damaged:
        _show(contents.damaged)
    return contents


def _read_run_logs(warehouse: Warehouse, folder: str | None) -> DataFrame:
    if folder is None:
        return run_logs.runs(run_logs.parse_logs(RunLog(warehouse).documents()))
    return run_logs.runs(
        run_logs.parse_logs(run_logs.read_log_files(warehouse.spark, folder))
    )
