"""The event schema and helpers for flattening event metadata."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.conversions import SPARK_TYPES
from quayside.functions.json_values import strict_json
from quayside.functions.quoting import quote
from quayside.functions.shorthand import to_spark_json_path, extract_typed_field

PARENT_TABLE = "PARENT_EVENTS"
KEY_COLUMN = "id"
METADATA_COLUMN = "event_metadata"

# Column names and types of an event file, in load order.
EVENT_SCHEMA = {
    "id": "INTEGER",
    "name": "VARCHAR",
    "country": "VARCHAR",
    "event_type": "VARCHAR",
    "event_date": "DATE",
    "event_metadata": "VARIANT",
}
COLUMNS = tuple(EVENT_SCHEMA)
VALUE_COLUMNS = COLUMNS[1:]

# Schema of the stored table: the same columns with uppercase names and Spark types.
TABLE_COLUMNS = {
    name.upper(): SPARK_TYPES[column_type] for name, column_type in EVENT_SCHEMA.items()
}


class MetadataField(NamedTuple):
    """A column extracted from the metadata at a JSON path such as ``basket[0].sku``."""

    name: str
    path: str
    column_type: str

    def sql(self) -> str:
        """Return SQL that extracts the field, or null if it is missing or cannot be cast."""
        if self.column_type.upper() not in SPARK_TYPES:
            raise ValueError(
                f"the type of {self.name} must be one of {', '.join(SPARK_TYPES)}"
            )
        return extract_typed_field(
            METADATA_COLUMN,
            to_spark_json_path(self.path),
            SPARK_TYPES[self.column_type.upper()],
        )


# Metadata fields that are flattened into columns by default, and their SQL expressions.
DEFAULT_METADATA_FIELDS = (
    MetadataField("user_id", "user_id", "INTEGER"),
    MetadataField("session_duration", "session_duration", "INTEGER"),
    MetadataField("amount", "amount", "FLOAT"),
)
METADATA_FIELD_EXPRS = {field.name: field.sql() for field in DEFAULT_METADATA_FIELDS}


def get_flat_columns(fields: Iterable[MetadataField]) -> tuple[str, ...]:
    return *COLUMNS[:-1], *(field.name for field in fields), METADATA_COLUMN


FLAT_COLUMNS = get_flat_columns(DEFAULT_METADATA_FIELDS)


def select_list(
    columns: Iterable[str], fields: Iterable[MetadataField] = DEFAULT_METADATA_FIELDS
) -> list[str]:
    """Build SELECT expressions for ``columns``, extracting any in ``fields`` from the metadata."""
    field_exprs = {field.name.lower(): field.sql() for field in fields}
    return [
        f"{field_exprs.get(name.lower(), quote(name))} AS {quote(name)}"
        for name in columns
    ]


def flatten(events_df: DataFrame, columns: Iterable[str] = FLAT_COLUMNS) -> DataFrame:
    """Flatten the metadata of typed events into columns. Missing or invalid fields are null."""
    return events_df.selectExpr(*select_list(columns))


def parse_metadata(events_df: DataFrame) -> DataFrame:
    """Parse the metadata column from a JSON string into a VARIANT."""
    return events_df.withColumn(METADATA_COLUMN, F.expr(strict_json(METADATA_COLUMN)))


def variants_to_json(df: DataFrame) -> DataFrame:
    """Serialize every VARIANT column to a JSON string, for display or use outside Spark."""
    variant_columns = [name for name, sql_type in df.dtypes if sql_type == "variant"]
    return df.withColumns({name: F.to_json(quote(name)) for name in variant_columns})
