"""A directory of tables and views, registered under a single catalog namespace."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside import events
from quayside.errors import SPARK_ERRORS, QuaysideError, format_error
from quayside.files import Location
from quayside.functions import shorthand
from quayside.functions.conversions import SPARK_TYPES
from quayside.functions.quoting import is_identifier, literal, qualified_name, quote
from quayside.scratch import get_scratch_root
from quayside.session import configure
from quayside.storage.history import HISTORY_VIEW, QueryHistoryLog
from quayside.storage.layout import RewritePolicy
from quayside.storage.table import StoredTable
from quayside.storage.views import ViewCatalog

DEFAULT_NAMESPACE = "staging_db"

# Table definitions and analyst queries qualify object names with a database and schema.
QUALIFIER = "STAGING_DB.PUBLIC."

# The current namespace is session-wide, so query analysis must be serialized across threads.
_CURRENT_NAMESPACE_LOCK = Lock()


class Warehouse:
    """Tables and views stored under ``root``. Any session can open it, with or without a metastore.

    Without a metastore, the catalog reflects the state when the warehouse was opened plus this
    session's own changes. Reopen the warehouse to see changes from other sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        policy: RewritePolicy | None = None,
    ):
        self.spark = configure(spark)
        self.root = Location(spark, root).absolute()
        self.namespace = namespace
        self.work = QueryHistoryLog(spark, f"{self.root}/query_history")
        self.views = ViewCatalog(
            spark, f"{self.root}/views", namespace, self.has_table, self.work
        )
        self._policy = policy or RewritePolicy()
        self._tables: dict[str, StoredTable] = {}

        self._made_namespace = not spark.catalog.databaseExists(quote(namespace))
        if self._made_namespace:
            # Dropping a namespace deletes its directory, so point it at a dedicated empty one.
            location = literal(f"{self.root}/namespaces/{uuid4().hex}")
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION {location}"
            )
        for name in self.table_names():
            self.table(name).attach()
        self.views.attach()

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, with a unique namespace."""
        name = f"quayside_{uuid4().hex}"
        return cls(spark, f"{get_scratch_root(spark)}/{name}", name, **options)

    def table(self, name: str) -> StoredTable:
        """Return a table handle by case-insensitive name. The table need not exist yet."""
        if not self._can_name_table(name):
            raise QuaysideError(f"{name!r} cannot be the name of a table")
        name = name.upper()
        table_path = f"{self.root}/tables/{name}"
        table = StoredTable(
            self.spark, table_path, self.namespace, name, self._policy, self.work
        )
        return self._tables.setdefault(name, table)

    def has_table(self, name: str) -> bool:
        return self._can_name_table(name) and self.table(name).exists()

    def table_names(self) -> list[str]:
        return list(
            filter(
                self.has_table, Location(self.spark, f"{self.root}/tables").children()
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(qualified_name(self.namespace, name))

    def sql(self, query: str) -> DataFrame:
        """Run a query against the tables and views, expanding JSON path and cast shorthand.

        Previously logged statements are available as QUERY_HISTORY. The query is wrapped in
        parentheses so that Spark rejects any other statement type.
        """
        query = shorthand.expand_shorthand(
            query, qualifier=QUALIFIER, column_types=self._column_types()
        )
        query = query.rstrip("; \t\r\n")
        try:
            with _CURRENT_NAMESPACE_LOCK:
                return self._analyse(f"({query})")
        except SPARK_ERRORS as error:
            raise QuaysideError(format_error(error)) from error

    def drop_namespace(self) -> bool:
        """Drop the namespace if this instance created it and it is empty."""
        quoted_namespace = quote(self.namespace)
        if (
            not self._made_namespace
            or not self.spark.sql(f"SHOW TABLES IN {quoted_namespace}").isEmpty()
        ):
            return False
        self.spark.sql(f"DROP NAMESPACE IF EXISTS {quoted_namespace}")
        self._made_namespace = False
        return True

    def _can_name_table(self, name: str) -> bool:
        return is_identifier(name) and name.upper() not in (
            HISTORY_VIEW,
            *self.views.definitions(),
        )

    def _column_types(self) -> dict[str, str]:
        """Map lowercase column names to SQL types across all tables and flattened views."""
        column_types = {
            field.name: SPARK_TYPES[field.column_type]
            for field in events.DEFAULT_METADATA_FIELDS
        }
        for name in self.table_names():
            column_types |= self.table(name).version().columns
        return {name.lower(): sql_type for name, sql_type in column_types.items()}

    def _analyse(self, query: str) -> DataFrame:
        catalog = self.spark.catalog
        previous_namespace = self.spark.catalog.currentDatabase()
        temp_view_name = f"history_{uuid4().hex}"
        catalog.setCurrentDatabase(quote(self.namespace))
        try:
            if HISTORY_VIEW in query.upper():
                self.work.history().createTempView(temp_view_name)
                query = (
                    f"WITH {HISTORY_VIEW} AS (SELECT * FROM {temp_view_name}) {query}"
                )
            return self.spark.sql(query)
        finally:
            catalog.dropTempView(temp_view_name)
            catalog.setCurrentDatabase(previous_namespace)
