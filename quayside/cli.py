"""The command line: its arguments, and the exit status. The work is in :mod:`quayside.commands`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from quayside import commands, events
from quayside.errors import SPARK_ERRORS, QuaysideError, format_error
from quayside.plans.default_views import COMMON_FILTERS
from quayside.plans.watcher import POLL_SECONDS
from quayside.queries.index import discover_queries
from quayside.session import get_session
from quayside.storage.history import LOAD_TAG
from quayside.storage.warehouse import DEFAULT_NAMESPACE, Warehouse
from quayside.streaming.jobs import STREAM_JOBS

CommandAdder = Callable[..., argparse.ArgumentParser]

VIEW_EXAMPLES_HELP = "examples:\n" + "\n".join(
    f'  --name {name} --filter "{filter_text}"'
    for name, filter_text in COMMON_FILTERS.items()
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if a file or check failed, 2 if nothing could be done."""
    options = vars(build_parser().parse_args(argv))
    command, root, namespace = map(options.pop, ("command", "warehouse", "namespace"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        succeeded = command(Warehouse(get_session(), root, namespace), **options)
    except (QuaysideError, *SPARK_ERRORS) as error:
        print(f"error: {format_error(error)}", file=sys.stderr)
        return 2
    return 1 if succeeded is False else 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside",
        description="Land CSV files, upsert them into tables and publish views.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of all tables and logs"
    )
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="their catalog namespace"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *shared: Callable, **options) -> argparse.ArgumentParser:
        summary = command.__doc__
        sub = subparsers.add_parser(
            command.__name__, help=summary, description=summary, **options
        )
        sub.set_defaults(command=command)
        for add_arguments in shared:
            add_arguments(sub)
        return sub

    _add_load_commands(add)
    _add_query_commands(add)
    _add_maintenance_commands(add)
    return parser


def _add_load_commands(add: CommandAdder) -> None:
    add(commands.load, _path, _table, _validation, _multiline)

    watch = add(commands.watch, _table, _validation, _multiline, _schedule)
    watch.add_argument("folder", help="the landing folder or bucket URI")
    watch.add_argument(
        "--prefix", default="", help="take only the names that start with this"
    )
    watch.add_argument(
        "--reload-changed", action="store_true", help="also load replaced files"
    )

    merge = add(commands.merge, _table)
    merge.add_argument("path", help="rows with load_id, line_no and the event columns")
    merge.add_argument("--key", choices=events.COLUMNS[:-1], default=events.KEY_COLUMN)
    merge.add_argument(
        "--columns", nargs="+", choices=events.COLUMNS, default=events.COLUMNS
    )
    merge.add_argument(
        "--strict", action="store_true", help="refuse loads that repeat a stored id"
    )

    listen = add(commands.listen, _table, _validation, _schedule)
    listen.add_argument(
        "inbox", help="the folder in which the notifications arrive, as Parquet"
    )
    listen.add_argument(
        "--lines", required=True, help="the Parquet table of the uploads' lines"
    )

    stream = add(commands.stream, _schedule)
    kept = "; ".join(
        f"{name}: {', '.join(job.tables)}" for name, job in STREAM_JOBS.items()
    )
    stream.add_argument("job", choices=STREAM_JOBS, help=kept)
    stream.add_argument("inbox", help="the folder in which the rows arrive")

    detect, feed = (
        add(command, _path, _multiline) for command in (commands.detect, commands.feed)
    )
    for parser in (detect, feed):
        parser.add_argument("--table", required=True, help="their table")
    feed.add_argument(
        "--evolve", action="store_true", help="rebuild it, matching columns by name"
    )


def _add_query_commands(add: CommandAdder) -> None:
    formatter = argparse.RawDescriptionHelpFormatter
    view = add(
        commands.view, _table, epilog=VIEW_EXAMPLES_HELP, formatter_class=formatter
    )
    action = view.add_mutually_exclusive_group(required=True)
    action.add_argument("--name", help="create or replace this view")
    action.add_argument("--drop", metavar="NAME", help="drop this view if it exists")
    action.add_argument(
        "--list", dest="show_list", action="store_true", help="list the views"
    )
    view.add_argument(
        "--filter", dest="filter_text", help="the SQL condition of the new view"
    )
    view.add_argument(
        "--no-flatten", dest="flatten", action="store_false", help="keep its columns"
    )
    view.add_argument(
        "--member",
        dest="members",
        action="append",
        nargs=3,
        metavar=("NAME", "PATH", "TYPE"),
        help="flatten this JSON member instead of the usual ones; may be repeated",
    )

    sql = add(commands.sql, _output)
    sql.add_argument(
        "query", help="for example: SELECT event_metadata:user_id::INT FROM a_view"
    )

    report = add(commands.report, _output)
    report.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument("dataset", help="the folder with the exported tables")

    add(commands.validate, _table).add_argument("--min-rows", type=int, default=1)
    add(commands.audit).add_argument("--tag", default=LOAD_TAG)
    add(commands.runs, _log_folder)


def _add_maintenance_commands(add: CommandAdder) -> None:
    setup = add(commands.setup, _table)
    setup.add_argument(
        "--adopt", metavar="PATH", help="start from these Parquet files, uncopied"
    )

    ledger = add(commands.ledger, _log_folder).add_mutually_exclusive_group()
    ledger.add_argument(
        "--import-json", metavar="FILE", help="add the names in a JSON array"
    )
    ledger.add_argument(
        "--rebuild", action="store_true", help="add the files that logs vouch for"
    )
    ledger.add_argument(
        "--clear", action="store_true", help="have every file loaded again"
    )

    add(commands.rollback, _table)
    add(commands.compact, _table)
    add(commands.maintain, _table).add_argument("--keep-versions", type=int, default=2)
    add(commands.unused, _table).add_argument("--keep-versions", type=int, default=10)
    add(commands.teardown)


def _schedule(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", type=float, default=POLL_SECONDS, help="seconds per poll"
    )
    parser.add_argument(
        "--once", action="store_true", help="take what has arrived and exit"
    )


def _path(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "path", help="a CSV file, or a folder of .csv and .csv.gz files"
    )


def _table(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", default=events.PARENT_TABLE, help="default: %(default)s"
    )


def _validation(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--no-validation", dest="validation", action="store_false")


def _multiline(parser: argparse.ArgumentParser) -> None:
    switch = argparse.BooleanOptionalAction
    parser.add_argument(
        "--multiline", action=switch, default=True, help="records may span lines"
    )


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")


def _log_folder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--log-folder", help="read these JSON run logs instead of the warehouse's"
    )
