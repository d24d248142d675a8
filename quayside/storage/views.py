"""Create, list and drop filtered views.

Views are logical definitions in the Spark catalog and are never materialized. The source is
resolved by name on every read. Each definition is also persisted to a journal, so sessions
without a metastore can restore it.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.errors import SPARK_ERRORS, InvalidViewError, format_error
from quayside.files import Location
from quayside.functions import shorthand
from quayside.functions.json_values import strict_json
from quayside.functions.quoting import is_identifier, literal, qualified_name, quote
from quayside.session import create_local_df, utc_now
from quayside.storage.history import QueryHistoryLog
from quayside.storage.journal import Journal

log = logging.getLogger(__name__)

# SQL that lets a filter access more than the current row: subqueries, script transforms,
# config variable substitution and JVM calls.
_UNSAFE_SQL_PATTERN = re.compile(
    r"\(\s*(SELECT|WITH|TABLE|FROM|VALUES)\b"
    r"|USING\s*'"
    r"|\$\{"
    r"|\b(IDENTIFIER|JAVA_METHOD|REFLECT|TRY_REFLECT)`?\s*\(",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class ViewDefinition:
    """Definition of a filtered view.

    ``condition`` is a Spark SQL predicate. If ``columns`` is None, all source columns are selected.
    ``sequence`` breaks ties between views with the same creation time. ``secure`` is a flag for
    the catalog's access control; Spark itself does not enforce it.
    """

    name: str
    source: str
    condition: str
    columns: Sequence[str] | None
    json_as_text: bool
    created_at: str
    sequence: int = 0
    secure: bool = True
    members: Sequence[Sequence[str]] = events.DEFAULT_METADATA_FIELDS

    def query(self, namespace: str) -> str:
        """Build the view's SELECT statement, resolving its source in the given namespace."""
        # Without an explicit alias, Spark would parse "WHERE (word)" as a table alias.
        source = f"{qualified_name(namespace, self.source)} AS {quote(self.source)}"
        base_query = f"SELECT * FROM {source} WHERE ({self.condition})"
        if self.columns is None:
            return base_query
        if self.json_as_text:
            metadata_expr = (
                f"{strict_json(events.METADATA_COLUMN)} AS {events.METADATA_COLUMN}"
            )
            base_query = f"SELECT * EXCEPT ({events.METADATA_COLUMN}), {metadata_expr} FROM ({base_query})"
        metadata_fields = [events.MetadataField(*field) for field in self.members]
        select_exprs = events.select_list(map(str.upper, self.columns), metadata_fields)
        return f"SELECT {', '.join(select_exprs)} FROM ({base_query})"


class ViewCatalog:
    """Manage the views of a warehouse.

    Names are case-insensitive. Threads may operate on unrelated views concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        namespace: str,
        table_exists: Callable[[str], bool],
        query_log: QueryHistoryLog,
    ):
        self._spark = spark
        self._work = query_log
        self._folder = folder
        self._namespace = namespace
        self._is_table = table_exists
        records = (
            self._journal(name).latest()[1]
            for name in Location(spark, folder).children()
        )
        self._views = {
            record["name"]: ViewDefinition(**record) for record in records if record
        }
        self._unattached = set(self._views)

    def definitions(self) -> dict[str, ViewDefinition]:
        """Return all view definitions, keyed by uppercase name."""
        return self._views.copy()

    def define(
        self,
        name: str,
        filter_expr: str | None,
        source: str = events.PARENT_TABLE,
        columns: Sequence[str] | None = events.FLAT_COLUMNS,
        members: Sequence[events.MetadataField] = events.DEFAULT_METADATA_FIELDS,
    ) -> ViewDefinition:
        """Validate a view's name, source and filter, and return its definition without creating it.

        ``columns`` may list event columns and the metadata fields in ``members``; None selects
        all source columns.
        """
        _validate_members(members)
        if not is_identifier(name) or self._is_table(name):
            raise InvalidViewError(f"{name!r} cannot be the name of a view")
        if not is_identifier(source):
            raise InvalidViewError(f"{source!r} is not the name of a table or view")
        name, source = name.upper(), source.upper()
        if name in (source, *self.sources_below(source)):
            raise InvalidViewError(f"{name} would read from itself")
        try:
            source_df = self._spark.table(qualified_name(self._namespace, source))
            condition = _compile_filter(filter_expr or "", source_df)
        except SPARK_ERRORS as error:
            raise InvalidViewError(format_error(error)) from error
        json_as_text = events.METADATA_COLUMN in _get_string_columns(source_df)
        now = utc_now().isoformat()
        return ViewDefinition(
            name, source, condition, columns, json_as_text, now, members=members
        )

    def deploy(self, view: ViewDefinition) -> None:
        """Create or replace a view."""
        try:
            with self._work.statement(self._create_statement(view)):
                self._create_in_catalog(view)
        except SPARK_ERRORS as error:
            raise InvalidViewError(format_error(error)) from error
        self._record(view.name, asdict(view))
        self._views[view.name] = view
        self._attach_above(view.name)

    def create(self, name: str, filter_expr: str, **options) -> DataFrame:
        """Create or replace a view and return it as a DataFrame. See :meth:`define` for options."""
        self.deploy(self.define(name, filter_expr, **options))
        return self._spark.table(qualified_name(self._namespace, name))

    def drop(self, name: str) -> bool:
        """Drop a view and return whether it existed. Dependent views remain but are unreadable."""
        if not is_identifier(name) or name.upper() not in self._views:
            return False
        self._record(name.upper(), {})
        del self._views[name.upper()]
        statement = f"DROP VIEW IF EXISTS {qualified_name(self._namespace, name)}"
        with self._work.statement(statement):
            self._spark.sql(statement)
        return True

    def listing(self) -> DataFrame:
        """List the views with their secure flag and creation time, ranked newest first."""
        entries = [
            (
                datetime.fromisoformat(view.created_at),
                view.sequence,
                view.name,
                view.secure,
            )
            for view in self.definitions().values()
        ]
        ranked = enumerate(sorted(entries, reverse=True), 1)
        return create_local_df(
            self._spark,
            [
                (name, secure, created_at, rank)
                for rank, (created_at, _, name, secure) in ranked
            ],
            "view_name string, is_secure boolean, created_at timestamp_ntz, list_position int",
        )

    def sources_below(self, name: str) -> list[str]:
        """Return a view's upstream lineage, ending with a table or an unresolved name."""
        lineage = []
        while view := self._views.get(name):
            name = view.source
            lineage.append(name)
        return lineage

    def attach(self) -> None:
        """Register persisted views in the session catalog, deferring any with a missing source."""
        for source in {
            view.source for view in self._views.values()
        } - self._views.keys():
            self._attach_above(source)

    def _attach_above(self, source: str) -> None:
        for view in self.definitions().values():
            if view.source == source and view.name in self._unattached:
                try:
                    self._create_in_catalog(view)
                except SPARK_ERRORS as error:
                    log.warning(
                        "view %s cannot be read: %s", view.name, format_error(error)
                    )
                else:
                    self._attach_above(view.name)

    def _create_statement(self, view: ViewDefinition) -> str:
        secure = literal(str(view.secure).lower())
        created_at = literal(view.created_at)
        return (
            f"CREATE OR REPLACE VIEW {qualified_name(self._namespace, view.name)} WITH SCHEMA EVOLUTION "
            f"TBLPROPERTIES ('secure' = {secure}, 'created_at' = {created_at}) "
            f"AS {view.query(self._namespace)}"
        )

    def _create_in_catalog(self, view: ViewDefinition) -> None:
        self._spark.sql(self._create_statement(view))
        self._unattached.discard(view.name)

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._folder}/{name}")

    def _record(self, name: str, record: dict) -> None:
        journal = self._journal(name)
        journal.add(journal.latest()[0] + 1, record)


def _validate_members(members: Sequence[events.MetadataField]) -> None:
    column_names = [name.lower() for name in events.get_flat_columns(members)]
    if len(set(column_names)) < len(column_names) or not all(
        map(is_identifier, column_names)
    ):
        raise InvalidViewError("each member needs a name that no other column has")
    try:
        events.select_list(column_names, members)
    except ValueError as error:
        raise InvalidViewError(str(error)) from error


def _get_string_columns(df: DataFrame) -> set[str]:
    return {name.lower() for name, sql_type in df.dtypes if sql_type == "string"}


def _compile_filter(filter_expr: str, df: DataFrame) -> str:
    column_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
    condition = shorthand.expand_shorthand(
        filter_expr, _get_string_columns(df), column_types=column_types
    )
    if _UNSAFE_SQL_PATTERN.search(shorthand.blank_string_literals(condition)):
        raise InvalidViewError("a filter may only use the columns of its source")
    # Check that it parses as a single expression, so it cannot escape the enclosing statement.
    df.filter(condition)
    return condition
